"""Test preprocessing steps and their fitted state against hand-computed values."""

import math
from dataclasses import replace

import pytest
from loanweave.preprocessing.imputation import (
    NumericImputer,
    TextImputer,
    count_infinite_values,
)
from loanweave.sources.tables import create_local_table
from tests.support import rows

INF = math.inf


def column(spark, values, column_type="double"):
    return create_local_table(spark, enumerate(values), f"id int, x {column_type}")


def collect_column(df, name="x"):
    return [value for _, value in rows(df, "id", name)]


def test_imputes_nulls_with_overall_median_and_infinities_with_finite_median(spark):
    train_df = column(spark, [1.0, 2.0, 6.0, INF, INF, None])
    imputer = NumericImputer.fit(train_df, ["x"])
    assert collect_column(
        imputer.transform(column(spark, [None, math.nan, -INF, 9.0]))
    ) == [6.0, 6.0, 4.0, 9.0]
    assert rows(count_infinite_values(train_df, ["x"])) == [("x", 2)]


def test_median_for_infinities_includes_zero_filled_values(spark):
    imputer = NumericImputer.fit(
        column(spark, [None, None, 4.0, 8.0]), ["x"], zero_filled=["x"]
    )
    assert collect_column(imputer.transform(column(spark, [None, INF]))) == [0.0, 2.0]


def test_infinite_median_is_not_used_as_fill_value(spark):
    train_df = column(spark, [3.0, INF, INF, None])
    assert (
        collect_column(NumericImputer.fit(train_df, ["x"]).transform(train_df))
        == [3.0] * 4
    )


def test_text_imputer_uses_mode_and_breaks_ties_by_smallest_value(spark):
    assert TextImputer.fit(
        column(spark, ["b", "a", "b", "a", None, None, None], "string"), ["x"]
    ).fills == {"x": "a"}
    assert TextImputer.fit(column(spark, [None], "string"), ["x"]).fills == {
        "x": "missing"
    }


@pytest.fixture(scope="module")
def train(spark):
    return spark.range(600).selectExpr(
        "id",
        "int(id % 10 = 0) AS y",
        "IF(id % 4 = 0, NULL, id * 7 % 101) AS area_avg",
        "id AS area_mode",
        "IF(id % 5 = 0, NULL, id % 7) AS loan_count",
        "int(id = 3) AS flag_rare",
        "id * id AS early_twin",
        "-id * id AS late_twin",
        "IF(id % 9 = 0, NULL, string(id % 401)) AS sector",
    )
