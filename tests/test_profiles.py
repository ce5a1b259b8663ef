"""Test data profiling edge cases and compare approximate statistics with exact values."""

import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from loanweave.functions.scalar import bucketize
from loanweave.operators import categories, distributions
from loanweave.plans.exploration import tables
from loanweave.plans.exploration.report import explore_dataset
from loanweave.sources.schemas import COLUMN_TYPES, HISTORY_TABLES
from loanweave.sources.tables import create_local_table
from tests.support import collect_by_key, rows


def read_non_null_values(data_dir, table, column):
    return (
        pq.read_table(Path(data_dir) / f"{table}.parquet", columns=[column])[0]
        .drop_null()
        .to_numpy()
    )


def test_bucketize_supports_left_and_right_closed_intervals(spark):
    df = create_local_table(spark, [(None,), (0,), (1,), (50,), (51,)], "n int")
    edges = [0, 1, 3, 5, 10, 50]
    binned_df = df.select(
        "n", bucketize(col("n"), edges), bucketize(col("n"), edges, "left")
    )
    assert rows(binned_df) == [
        (None, None, None),
        (0, None, 0),
        (1, 0, 1),
        (50, 4, None),
        (51, None, None),
    ]


def test_describe_numeric_handles_small_constant_and_all_null_columns(spark):
    df = create_local_table(
        spark,
        [
            (1, 0.1, 7.0, None),
            (2, 0.1, math.inf, None),
            (3, 0.1, math.nan, None),
            (10, 0.1, None, None),
        ],
        "plain int, constant double, single double, empty double",
    )
    profile = collect_by_key(
        distributions.describe_numeric(df, df.columns), "column_name"
    )
    assert (
        profile["plain"].p01,
        profile["plain"].p99,
        profile["plain"].skew,
    ) == pytest.approx((1.03, 9.79, 1.763633))
    assert (profile["constant"].std_value, profile["constant"].skew) == (0.0, 0.0)
    assert (
        profile["single"].n_values,
        profile["single"].p50,
        profile["single"].std_value,
    ) == (1, 7.0, None)
    assert set(profile["empty"][1:]) == {0, None}


def test_histogram_handles_constant_values_and_ungrouped_input(spark):
    df = create_local_table(
        spark,
        [(None, 3.0), (None, 3.0), ("a", 0.0), ("a", 4.0), ("a", None)],
        "g string, x double",
    )
    assert rows(distributions.histogram(df, "x", ["g"], bins=2)) == [
        (None, 0, 2.5, 0.5, 0, 0.0),
        (None, 1, 3.0, 0.5, 2, 2.0),
        ("a", 0, 0.0, 2.0, 1, 0.25),
        ("a", 1, 2.0, 2.0, 1, 0.25),
    ]
    assert rows(distributions.histogram(df, "x", bins=2), "bin", "n_rows") == [
        (0, 1),
        (1, 3),
    ]


def test_density_curves_skip_constant_columns(spark):
    df = spark.range(300).selectExpr("id", "IF(id = 0, 9, 1) AS constant_after_cap")
    assert (
        rows(distributions.density_curves(df, df.columns, points=3), "feature")
        == [("id",)] * 3
    )


def test_categorical_mode_breaks_ties_by_code_point(spark):
    df = create_local_table(
        spark,
        [(text, None) for text in ("b", "Z", "b", "Z", "é", None)],
        "tied string, empty string",
    )
    assert rows(categories.categorical_summary(df, df.columns)) == [
        ("empty", 0, 100.0, "N/A", 0.0, "low"),
        ("tied", 3, pytest.approx(100 / 6), "Z", 40.0, "low"),
    ]


def test_imbalance_ratio_is_null_for_single_class(spark):
    assert rows(categories.class_balance(spark.range(4).selectExpr("0 AS y"), "y")) == [
        (0, 4, 100.0, None)
    ]


def test_approx_quantiles_are_within_rank_error(spark, untidy_dir):
    estimates = tables.approx_history_quantiles(spark, untidy_dir).toPandas()
    assert set(estimates.table_name) == set(HISTORY_TABLES)
    for (table, column), quantiles in estimates.sort_values("quantile_pct").groupby(
        ["table_name", "column_name"]
    ):
        values = np.sort(read_non_null_values(untidy_dir, table, column))
        probs = quantiles.quantile_pct / 100
        assert list(quantiles.n_values) == [len(values)] * 7
        assert quantiles.estimate.is_monotonic_increasing
        assert (
            values.searchsorted(quantiles.estimate, "left")
            <= (probs + 0.001) * len(values) + 1
        ).all()
        assert (
            values.searchsorted(quantiles.estimate, "right")
            >= (probs - 0.001) * len(values) - 1
        ).all()


def test_approx_distinct_key_counts_are_within_five_percent(spark, untidy_dir):
    estimates = tables.approx_distinct_keys(spark, untidy_dir).collect()
    assert len(estimates) == 14
    for table, key, n_rows, estimate in estimates:
        source_tables = [
            name
            for name in HISTORY_TABLES
            if table in (name, "all") and key in COLUMN_TYPES[name]
        ]
        ids = np.concatenate(
            [read_non_null_values(untidy_dir, name, key) for name in source_tables]
        )
        assert (n_rows, estimate) == (len(ids), pytest.approx(len(set(ids)), rel=0.05))


def test_explore_dataset_skips_missing_history_tables(spark, tiny_dir, tmp_path):
    for name in ("application_train", "application_test", "bureau"):
        shutil.copy(Path(tiny_dir) / f"{name}.parquet", tmp_path)
    (summary,) = explore_dataset(
        spark, str(tmp_path), str(tmp_path / "reports")
    ).collect()
    assert (summary.n_applicants, summary.late_payment_pct, summary.n_card_clients) == (
        120,
        None,
        None,
    )
    assert summary.credits_per_client > 1
    written_reports = {path.stem for path in (tmp_path / "reports").iterdir()}
    assert {
        "bureau_profile",
        "numeric_profile",
        "strongest_feature_matrix",
        "table_overview",
    } <= written_reports
    assert "delinquency_profile" not in written_reports
