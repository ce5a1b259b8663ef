"""Test pairwise-complete correlations, including inputs where sums of squares are numerically unstable."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanweave.operators.correlation import (
    flag_collinear_features,
    correlation_matrix,
    leakage_screen,
    target_correlation,
)
from tests.support import collect_by_key, rows


def reference_correlation(x, y):
    both_finite = np.isfinite(x) & np.isfinite(y)
    x, y = x[both_finite], y[both_finite]
    is_defined = len(set(x)) > 1 and len(set(y)) > 1
    return len(x), (
        pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8) if is_defined else None
    )


@pytest.fixture(scope="module")
def columns():
    rng, n = np.random.default_rng(5), 24_000
    base = rng.normal(size=n)
    mask = rng.random(n) < 0.4
    return {
        "base": base,
        "far_from_zero": 1e7 + base + rng.normal(size=n),
        "with_outlier": np.where(np.arange(n) == 17, 1e12, base),
        "only_in_half": np.where(mask, base**2, np.nan),
        "only_in_other_half": np.where(mask, np.inf, rng.normal(size=n)),
        "constant_in_half": np.where(mask, 0.1, 50 + base),
        "narrow_in_half": np.where(mask, 1e4 + 1e-3 * base**2, base),
        "constant": np.full(n, 0.3),
        "empty": np.full(n, np.nan),
        "label": (base > 1).astype(float),
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_correlation_matrix_matches_numpy_reference(spark, columns, partitions):
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    result = collect_by_key(
        correlation_matrix(df, list(columns)), ["column_a", "column_b"]
    )
    expected = {
        (a, b): reference_correlation(columns[a], columns[b])
        for a, b in combinations(columns, 2)
    }
    assert {pair: (row.n_rows, row.r) for pair, row in result.items()} == expected


def test_target_correlation_matches_numpy_reference(spark, columns):
    df = spark.createDataFrame(pa.table(columns)).repartition(7)
    result = collect_by_key(
        target_correlation(df, list(columns), "label"), "column_name"
    )
    expected = {
        name: reference_correlation(values, columns["label"])
        for name, values in columns.items()
    }
    assert {name: (row.n_rows, row.r) for name, row in result.items()} == expected


def test_label_copies_are_flagged_as_target_leakage(spark):
    df = spark.range(50).selectExpr(
        "id % 2 AS y", "1 - y AS opposite", "y AS copy", "id AS fair", "1 AS flat"
    )
    assert rows(
        leakage_screen(df, df.columns[1:], "y"), "corr_rank", "feature", "is_leak"
    ) == [
        (1, "copy", True),
        (2, "opposite", True),
        (3, "fair", False),
        (4, "flat", False),
    ]


def test_weaker_feature_of_each_collinear_pair_is_dropped(spark):
    df = spark.range(200).selectExpr(
        "int(id >= 150) AS y",
        "id AS early",
        "id AS twin",
        "id + 20 * int(id >= 150) AS sharper",
        "5 AS flat",
        "IF(id < 100, id * 37 % 11, NULL) AS unrelated_a",
        "IF(id < 100, -(id * 37 % 11), NULL) AS unrelated_b",
    )
    result = collect_by_key(flag_collinear_features(df, df.columns[1:], "y"), "feature")
    assert {name: (row.n_partners, row.dropped) for name, row in result.items()} == {
        "early": (2, True),
        "twin": (2, True),
        "sharper": (2, False),
        "flat": (0, False),
        "unrelated_a": (1, False),
        "unrelated_b": (1, True),
    }
