"""Test report thresholds and bin edges with hand-computed boundary values."""

import math

import pytest
from pyspark.sql.functions import col
from loanweave.operators import categories, distributions
from loanweave.plans.exploration import behaviour, risk_drivers
from loanweave.plans.scoring.predictions import early_stopping_rounds
from loanweave.sources.tables import read_table, create_local_table, write_table
from tests.support import rows

PAYMENTS_SCHEMA = (
    "sk_id_curr bigint, sk_id_prev bigint, days_instalment double, days_entry_payment double, "
    "amt_instalment double, amt_payment double"
)


@pytest.fixture
def folder_with(spark, tmp_path):
    """Return a factory that writes a history table alongside applicants 1 to 6, where odd IDs are defaulters."""

    def write_dataset(table_name, data, schema):
        applicants_df = spark.range(1, 7).selectExpr(
            "id AS sk_id_curr", "int(id % 2) AS target"
        )
        write_table(applicants_df, dataset_dir, "application_train")
        write_table(create_local_table(spark, data, schema), dataset_dir, table_name)
        return dataset_dir

    dataset_dir = str(tmp_path)
    return write_dataset


def test_value_counts_includes_nulls_in_denominator_and_breaks_ties_by_value(spark):
    df = create_local_table(
        spark, zip(["b", "a", None, "b", "a", "c", None, None]), "code string"
    )
    assert rows(categories.value_counts(df, "code")) == [
        ("a", 2, 25.0, 1),
        ("b", 2, 25.0, 2),
        ("c", 1, 12.5, 3),
    ]


def test_rate_by_bin_uses_right_closed_intervals(spark):
    ages_df = create_local_table(
        spark,
        [(20, 1), (21, 0), (25, 1), (35, 0), (36, 1), (None, 1)],
        "age int, y int",
    )
    rates_df = categories.rate_by_bin(ages_df, col("age"), [20, 25, 30, 35], "y")
    assert rows(rates_df) == [
        (20, 25, 2, 1, 50.0),
        (25, 30, 0, 0, None),
        (30, 35, 1, 0, 0.0),
    ]


def test_rate_by_category_requires_fifty_rows_and_flags_first_tied_category_as_riskiest(
    spark,
):
    df = spark.range(149).selectExpr(
        "char(97 + id DIV 50) AS job", "int(id % 50 < 5 OR id >= 100) AS y"
    )
    assert rows(categories.rate_by_category(df, ["job"], "y")) == [
        ("job", "a", 50, 5, 10.0, True),
        ("job", "b", 50, 5, 10.0, False),
    ]


def test_zero_days_overdue_is_not_overdue(spark, folder_with):
    dataset_dir = folder_with(
        "bureau",
        [(1, 0), (1, 1), (1, None), (2, 9)],
        "sk_id_curr bigint, credit_day_overdue bigint",
    )
    assert rows(behaviour.bureau_profile(spark, dataset_dir)) == [
        (4, 2, 2.0, 3, 2, 50.0, 5.0, 9)
    ]


def test_delinquency_threshold_boundaries(spark, folder_with):
    cases = [
        (1, 0.0, 10.0),
        (2, 30.0, 9.99),
        (3, 90.0, 11.0),
        (4, 120.0, 10.0),
        (5, 121.0, None),
    ]
    payments = [
        (client_id, 1, 0.0, days_late, 10.0, amount)
        for client_id, days_late, amount in cases
    ]
    dataset_dir = folder_with("installments_payments", payments, PAYMENTS_SCHEMA)
    profile = rows(behaviour.delinquency_profile(spark, dataset_dir))
    assert profile == [
        ("critical", 2, 40.0),
        ("late", 4, 80.0),
        ("serious", 3, 60.0),
        ("underpaid", 1, 20.0),
    ]
    by_client_df = behaviour.client_lateness_by_class(spark, dataset_dir).filter(
        "n_applicants > 0"
    )
    assert rows(by_client_df, "target", "bin", "n_applicants") == [
        (0, 0, 1),
        (0, 49, 1),
        (1, 25, 1),
    ]
    by_payment_df = risk_drivers.late_days_distribution(spark, dataset_dir).filter(
        "n_rows > 0"
    )
    assert rows(by_payment_df, "bin", "bin_low", "n_rows") == [
        (0, 30.0, 1),
        (40, 90.0, 1),
        (59, 118.5, 1),
    ]


def test_utilization_on_boundary_falls_in_higher_band(spark, folder_with):
    balances = [
        (1, 29.0, 99.0),
        (2, 30.0, 99.0),
        (3, 69.0, 99.0),
        (4, 70.0, 99.0),
        (5, 1.0, -1.0),
    ]
    schema = "sk_id_curr bigint, amt_balance double, amt_credit_limit_actual double"
    bands_df = behaviour.default_rate_by_utilization(
        spark, folder_with("credit_card_balance", balances, schema)
    )
    assert rows(bands_df) == [
        ("high", 1, 0, 0.0),
        ("low", 1, 1, 100.0),
        ("medium", 2, 1, 50.0),
    ]


def test_history_bands_exclude_clients_with_zero_or_over_fifty_applications(
    spark, folder_with
):
    previous_applications = [
        (client_id,)
        for client_id, n in {1: 1, 2: 3, 3: 50, 4: 51}.items()
        for _ in range(n)
    ]
    dataset_dir = folder_with(
        "previous_application", previous_applications, "sk_id_curr bigint"
    )
    bands = rows(
        behaviour.default_rate_by_history_count(spark, dataset_dir),
        "band_high",
        "n_applicants",
        "n_defaults",
    )
    assert bands == [(1, 1, 1), (3, 1, 0), (5, 0, 0), (10, 0, 0), (50, 1, 1)]


def test_outliers_must_strictly_exceed_quantile_multiple(spark):
    maxima = {"three": 297, "above_three": 298, "ten": 990, "above_ten": 991}
    df = spark.range(101).selectExpr(
        *(f"IF(id = 100, {maximum}, id) {name}" for name, maximum in maxima.items()),
        "7 flat",
    )
    extreme_df = distributions.skew_outlier_report(df, df.columns).filter("is_extreme")
    assert rows(extreme_df, "column_name", "grade_before", "grade_after") == [
        ("above_ten", "high", "low")
    ]
    assert rows(distributions.clip_report(df, ["three", "above_three", "flat"])) == [
        ("above_three", 1.0, 99.0, 1, 1, 0.0, 298.0, True),
        ("three", 1.0, 99.0, 1, 1, 0.0, 297.0, False),
    ]


def test_negative_value_audit_ignores_zero_and_includes_nulls_in_denominator(spark):
    df = create_local_table(
        spark,
        [(0.0, -0.5), (-0.0, None), (1.0, None), (2.0, 3.0)],
        "a double, b double",
    )
    audit = rows(distributions.negative_value_audit(df, ["a", "b"]))
    assert audit == [("a", 0.0, 0, 0.0, False), ("b", -0.5, 1, 25.0, True)]
