"""End-to-end exploratory analysis that writes the report tables and returns summary metrics."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanweave.concurrency import map_concurrently
from loanweave.operators import missing
from loanweave.operators.categories import value_counts
from loanweave.operators.relational import distinct_keys, combine_single_rows
from loanweave.plans.exploration import applications, behaviour, risk_drivers
from loanweave.sources.schemas import (
    APPLICATION_TABLES,
    CLIENT_ID_COL,
    HISTORY_TABLES,
    LABEL_COL,
)
from loanweave.sources.scratch import new_scratch_path
from loanweave.sources.tables import load_tables, create_local_table, write_table

Report = Callable[[SparkSession, str], DataFrame]

_TRAIN = APPLICATION_TABLES["train"]

# Reports keyed by the source table they require.
_REPORTS: dict[str, tuple[Report, ...]] = {
    _TRAIN: (
        applications.numeric_profile,
        applications.histograms_by_class,
        applications.target_correlations,
        applications.class_balance,
        applications.default_rate_by_age,
        applications.default_rate_by_category,
        risk_drivers.applicant_distributions,
    ),
    "installments_payments": (
        behaviour.client_lateness_by_class,
        behaviour.delinquency_profile,
        risk_drivers.late_days_distribution,
    ),
    "bureau": (behaviour.bureau_profile,),
    "credit_card_balance": (
        behaviour.default_rate_by_utilization,
        risk_drivers.card_use_distribution,
    ),
    "previous_application": (behaviour.default_rate_by_history_count,),
}

_SUMMARY_SCHEMA = (
    "total_rows bigint, n_applicants bigint, default_pct double, imbalance_ratio bigint, n_sparse_columns int, "
    "top_positive_feature string, top_negative_feature string, credits_per_client double, "
    "late_payment_pct double, n_card_clients bigint, n_previous_clients bigint"
)

# SQL expressions that derive the summary columns, keyed by report name.
_SUMMARY_EXPRESSIONS = {
    "table_overview": ["sum(n_rows) AS total_rows"],
    "class_balance": [
        "coalesce(sum(n_rows), 0) AS n_applicants",
        f"sum(share_pct * {LABEL_COL}) AS default_pct",
        "floor(max(imbalance_ratio)) AS imbalance_ratio",
    ],
    "missing_by_table": [
        f"coalesce(max(n_high) FILTER (WHERE table_name = '{_TRAIN}'), 0) AS n_sparse_columns"
    ],
    "strongest_target_correlations": [
        "min_by(column_name, tail_rank) FILTER (WHERE tail = 'highest') AS top_positive_feature",
        "min_by(column_name, tail_rank) FILTER (WHERE tail = 'lowest') AS top_negative_feature",
    ],
    "bureau_profile": ["mean_credits AS credits_per_client"],
    "delinquency_profile": [
        "max(share_pct) FILTER (WHERE measure = 'late') AS late_payment_pct"
    ],
    "credit_card_balance_clients": ["n_distinct AS n_card_clients"],
    "previous_application_clients": ["n_distinct AS n_previous_clients"],
}


def _write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    return map_concurrently(
        spark, lambda name: write_table(reports[name](), folder, name), reports
    )


def explore_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile all raw tables, write one table per report, and return a single row of summary metrics.

    If a history table is missing, its reports are skipped and its summary metrics are null.
    """
    report_dir = output_dir or new_scratch_path(spark, "exploration")
    tables = load_tables(spark, data_dir, optional=HISTORY_TABLES)

    base_reports = {
        report.__name__: partial(report, spark, data_dir)
        for name, reports in _REPORTS.items()
        for report in reports
        if name in tables
    }
    base_reports["null_counts"] = partial(missing.null_counts, tables)
    for name in tables.keys() & behaviour.STATUS_COLUMNS:
        base_reports[f"{name}_statuses"] = partial(
            value_counts, tables[name], behaviour.STATUS_COLUMNS[name]
        )
    for name in tables.keys() & {"credit_card_balance", "previous_application"}:
        base_reports[f"{name}_clients"] = partial(
            distinct_keys, {name: tables[name]}, [CLIENT_ID_COL]
        )
    report_dfs = _write_reports(spark, base_reports, report_dir)

    strongest_correlations = applications.select_top_and_bottom_correlations(
        report_dfs["target_correlations"]
    )
    derived_reports = {
        "table_overview": partial(missing.table_overview, report_dfs["null_counts"]),
        "missing_value_report": partial(
            missing.missing_report, report_dfs["null_counts"]
        ),
        "missing_by_table": partial(
            missing.missing_by_table, report_dfs["null_counts"]
        ),
        "strongest_target_correlations": lambda: strongest_correlations,
        "strongest_feature_matrix": partial(
            applications.matrix_of_tails, tables[_TRAIN], strongest_correlations
        ),
    }
    report_dfs |= _write_reports(spark, derived_reports, report_dir)

    summary_dfs = [
        report_dfs[name].selectExpr(*exprs)
        for name, exprs in _SUMMARY_EXPRESSIONS.items()
        if name in report_dfs
    ]
    return combine_single_rows(
        [create_local_table(spark, [], _SUMMARY_SCHEMA), *summary_dfs]
    )
