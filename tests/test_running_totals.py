"""Test running totals, ranks and quantiles against reference results under both execution plans."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, col, lit

from loanweave import settings
from loanweave.operators.quantiles import exact_quantiles, medians, trim_quantiles
from loanweave.operators.running import running_totals, with_range_index, with_rank
from loanweave.sources.tables import create_local_table
from tests.support import collect_by_key, get_physical_plan, rows


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_handle_skewed_values_and_null_group(
    spark, either_plan, descending
):
    rng = random.Random(1)
    choices = [0.5] * 5 + [None, 0.0, -0.0, math.inf, -math.inf]
    data = [
        (
            rng.choice(["a", "b", None]),
            rng.choice([rng.choice(choices), rng.gauss(0, 9)]),
            rng.randint(0, 3),
        )
        for _ in range(600)
    ]
    df = create_local_table(spark, data, "g string, x double, w int")
    expected = {}
    for group, x in {(group, x) for group, x, _ in data if x is not None}:
        group_rows = [
            (y, w) for row_group, y, w in data if row_group == group and y is not None
        ]
        running_total = sum(
            w for y, w in group_rows if (y >= x if descending else y <= x)
        )
        expected[group, x] = (
            sum(w for y, w in group_rows if y == x),
            running_total,
            sum(w for _, w in group_rows),
        )
    result = collect_by_key(
        running_totals(df, "x", {"w": col("w")}, ["g"], descending), ["g", "x"]
    )
    assert {
        key: (row.w, row.running_w, row.total_w) for key, row in result.items()
    } == expected


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_totals_range_partition_large_groups_and_scan_input_once(
    spark, small_limits, by
):
    totals_df = running_totals(
        spark.range(1000).selectExpr("id * 7 AS x", "id % 2 AS g"),
        "x",
        {"rows": lit(1)},
        by,
    )
    totals_df.collect()
    plan = get_physical_plan(totals_df).partition("== Initial Plan ==")[0]
    assert re.findall(r"windowspecdefinition\((\w+)[^)]*x#", plan) == ["_range"]
    assert plan.count("Range (0, 1000") == 1


def test_range_index_counts_boundaries_at_or_below_value(spark):
    df = create_local_table(
        spark, [(-1.0,), (-0.0,), (0.3,), (0.31,), (math.inf,)], "x double"
    )
    assert [
        index for _, index in rows(with_range_index(df, "x", [0.0, 0.3, 0.5], "index"))
    ] == [0, 1, 2, 2, 3]


def test_rank_follows_sort_order_across_partitions(spark, either_plan):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = with_rank(
            spark.range(500), [(col("id") % 7).desc(), asc("id")], "place"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows(ranked_df, "place", "id") == list(
        enumerate(sorted(range(500), key=lambda n: (-(n % 7), n)), 1)
    )


@pytest.mark.parametrize("rows_per_task", [1_000_000, 5_000])
def test_single_pass_and_two_pass_quantiles_are_exact(
    spark, small_limits, rows_per_task
):
    spark.conf.set(settings.ROWS_PER_TASK_KEY, rows_per_task)
    rng, n = np.random.default_rng(3), 40_000
    columns = {
        "smooth": rng.lognormal(0, 3, n),
        "one third equal": np.where(rng.random(n) < 1 / 3, 0.1, rng.normal(size=n)),
        "crowded": 1e9 + rng.random(n),
        "any size": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 307, n),
        "sparse": np.where(rng.random(n) < 0.999, np.nan, rng.normal(size=n)),
        "un.bounded": np.where(
            rng.random(n) < 0.05, rng.choice([-np.inf, np.inf], n), rng.normal(size=n)
        ),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(5)
    probabilities = {"low": 0.01, "median": 0.5, "odd": 0.777, "high": 0.99}
    result = collect_by_key(
        exact_quantiles(df, list(columns), probabilities), "column_name"
    )
    for name, values in columns.items():
        finite, row = values[np.isfinite(values)], result[name]
        expected = np.quantile(finite, list(probabilities.values()))
        assert [row[key] for key in probabilities] == pytest.approx(
            expected, rel=1e-12, abs=math.ulp(0.0)
        )
        assert (row.n_values, row.smallest, row.largest) == (
            len(finite),
            np.nanmin(values),
            np.nanmax(values),
        )


def test_medians_handle_null_and_infinite_values(spark, either_plan):
    inf = math.inf
    df = create_local_table(
        spark,
        [
            (1.0, None, inf, 1.0),
            (2.0, None, inf, 5.0),
            (3.0, None, None, inf),
            (10.0, None, None, inf),
        ],
        "plain double, empty double, infinite double, mixed double",
    )
    assert medians(df, df.columns) == {
        "plain": 2.5,
        "empty": None,
        "infinite": None,
        "mixed": 3.0,
    }
    assert medians(df, df.columns, finite_only=False) == {
        "plain": 2.5,
        "empty": None,
        "infinite": inf,
        "mixed": inf,
    }


def test_trim_quantiles_bounds_are_inclusive(spark):
    trimmed_df = trim_quantiles(spark.range(101), ["id"], lower=0.01, upper=0.95)
    assert rows(trimmed_df, "value") == [(float(n),) for n in range(1, 96)]
