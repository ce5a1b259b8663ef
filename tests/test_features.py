"""Test application and history features against hand-computed values."""

import json
import math
from loanweave.plans.features import history
from loanweave.plans.features.application import (
    replace_employment_sentinel,
    with_application_features,
)
from loanweave.sources.schemas import COLUMN_TYPES, to_ddl
from loanweave.sources.tables import create_local_table
from tests.support import rows


def make_raw_df(spark, table_name, *records):
    """Build a DataFrame with the raw table's schema, using null for columns a record omits."""
    columns = COLUMN_TYPES[table_name]
    return create_local_table(
        spark,
        [[record.get(column) for column in columns] for record in records],
        to_ddl(columns),
    )


def test_application_features_handle_zero_and_null_denominators(spark):
    record = {
        "amt_income_total": -1,
        "amt_credit": 90,
        "amt_annuity": 8,
        "cnt_children": 0,
        "days_birth": -10_000,
    }
    row = with_application_features(
        make_raw_df(spark, "application_test", record | {"days_employed": 365243})
    ).first()
    assert (row.credit_income_ratio, row.credit_term) == (None, 10.0)
    assert (row.income_per_child, row.income_per_family) == (-1.0, None)
    assert (row.age_years, row.employed_years, row.has_car) == (27.4, -1000.0, 0)


def test_employment_sentinel_and_nulls_are_imputed_with_median_of_valid_values(spark):
    df = create_local_table(
        spark,
        enumerate([-100.0, -300.0, 365243.0, None]),
        "id int, days_employed double",
    )
    columns = ("id", "days_employed", "days_employed_anomaly")
    assert rows(replace_employment_sentinel(df), *columns) == [
        (0, -100, 0),
        (1, -300, 0),
        (2, -200, 1),
        (3, -200, 0),
    ]
    assert rows(replace_employment_sentinel(df.filter("id > 1")), *columns) == [
        (2, None, 1),
        (3, None, 0),
    ]
    assert rows(
        replace_employment_sentinel(df.filter("id > 1"), fill=-7.0), *columns
    ) == [(2, -7, 1), (3, -7, 0)]


def test_payment_features_with_unpaid_installment(spark):
    payments_df = create_local_table(
        spark,
        [
            (1, -30, -25, 100, 100),
            (1, -60, -65, 100, 99),
            (1, -90, -80, 100, 50),
            (1, -10, math.nan, 100, None),
        ],
        "sk_id_curr int, days_instalment float, days_entry_payment float, amt_instalment float, amt_payment float",
    )
    assert rows(history.INSTALLMENT_ROLLUP.aggregate(payments_df)) == [
        (
            1,
            4,
            5.0,
            10.0,
            15.0,
            2,
            0.5,
            -17.0,
            -50.0,
            1,
            0.25,
            83.0,
            249.0,
            400.0,
            0.6225,
        )
    ]


def test_null_credit_amounts_aggregate_to_zero_sum_and_null_mean(spark):
    row = history.BUREAU_ROLLUP.aggregate(
        make_raw_df(spark, "bureau", {"sk_id_curr": 1, "sk_id_bureau": 5})
    ).first()
    assert (
        row.bureau_credit_sum_total,
        row.bureau_debt_credit_ratio,
        row.bureau_has_overdue,
    ) == (0, 0, 0)
    assert (
        row.bureau_credit_count,
        row.bureau_credit_sum_mean,
        row.bureau_credit_sum_max,
    ) == (1, None, None)


def test_monthly_statuses_are_aggregated_across_credits(spark):
    monthly_statuses = [
        (1, -1, "0"),
        (1, -2, "3"),
        (1, -3, "C"),
        (2, -1, None),
        (3, -1, "5"),
    ]
    tables = {
        "bureau": create_local_table(
            spark, [(9, 1), (9, 1), (9, 2)], "sk_id_curr bigint, sk_id_bureau bigint"
        ),
        "bureau_balance": create_local_table(
            spark, monthly_statuses, to_ddl(COLUMN_TYPES["bureau_balance"])
        ),
    }
    assert rows(history.build_history_features(tables, "bureau_balance")) == [
        (9, 4, 0.75, 3, 1, 0.25, 1, 0.25, 0.25, 0.25, 0.0)
    ]
