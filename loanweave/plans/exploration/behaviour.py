"""Profiling reports for the history tables, including default rates by past client behaviour."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from loanweave.concurrency import map_concurrently
from loanweave.functions.scalar import bucketize, percent
from loanweave.operators.categories import rate_by_band, rate_by_bin, value_counts
from loanweave.operators.distributions import histogram
from loanweave.operators.relational import count_rows_per_key, union_with_source_name
from loanweave.plans.applicants import read_split
from loanweave.plans.features.history import installment_features
from loanweave.sources.schemas import CLIENT_ID_COL, LABEL_COL
from loanweave.sources.scratch import materialize
from loanweave.sources.tables import load_tables, read_table, create_local_table

# Status column name for each table.
STATUS_COLUMNS = {
    "bureau": "credit_active",
    "bureau_balance": "status",
    "previous_application": "name_contract_status",
}
# Exclusive lower bound on days past due for each delinquency level.
DAYS_LATE_THRESHOLDS = {"late": 0, "serious": 30, "critical": 90}
# Inclusive lower bound of each card utilization band.
UTILIZATION_BANDS = {"low": -math.inf, "medium": 0.3, "high": 0.7}
# Bin edges for the number of previous applications per client.
APPLICATION_COUNT_EDGES = (0, 1, 3, 5, 10, 50)
LATE_SHARE_BANDS = 10
MAX_CHARTED_DELAY = 30


def _join_to_labelled_applicants(
    spark: SparkSession, data_dir: str, per_client: DataFrame
) -> DataFrame:
    """Left join the labelled applicants to `per_client` on client ID."""
    return (
        read_split(spark, data_dir, "train")
        .select(CLIENT_ID_COL, LABEL_COL)
        .join(per_client, CLIENT_ID_COL, "left")
    )


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per status code in the bureau, bureau balance and previous application tables."""
    tables = load_tables(spark, data_dir, STATUS_COLUMNS)
    counts = map_concurrently(
        spark, lambda name: value_counts(tables[name], STATUS_COLUMNS[name]), tables
    )
    return union_with_source_name(counts, "table_name").withColumnRenamed(
        "value", "status_value"
    )


def bureau_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bureau credits per client and overdue statistics in a single row."""
    days_overdue = when(col("credit_day_overdue") > 0, col("credit_day_overdue"))
    per_client = (
        read_table(spark, data_dir, "bureau")
        .groupBy(CLIENT_ID_COL)
        .agg(
            count("*").alias("credits"),
            count(days_overdue).alias("overdue"),
            F.sum(days_overdue).alias("days_overdue"),
            F.max("credit_day_overdue").alias("longest"),
        )
    )
    return per_client.agg(
        coalesce(F.sum("credits"), lit(0)).alias("n_rows"),
        count(CLIENT_ID_COL).alias("n_clients"),
        avg("credits").alias("mean_credits"),
        F.max("credits").alias("max_credits"),
        coalesce(F.sum("overdue"), lit(0)).alias("n_overdue"),
        percent(F.sum("overdue"), F.sum("credits")).alias("overdue_pct"),
        try_divide(F.sum("days_overdue"), F.sum("overdue")).alias("mean_overdue_days"),
        F.max("longest").alias("max_overdue_days"),
    )


def delinquency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all payments that were late, seriously late, critically late or underpaid by any amount."""
    delay = col("days_entry_payment") - col("days_instalment")
    conditions = {name: delay > days for name, days in DAYS_LATE_THRESHOLDS.items()}
    conditions["underpaid"] = col("amt_instalment") > col("amt_payment")
    counts = read_table(spark, data_dir, "installments_payments").agg(
        count("*").alias("all_rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return counts.unpivot("all_rows", list(conditions), "measure", "n_rows").select(
        "measure", "n_rows", percent("n_rows", "all_rows").alias("share_pct")
    )


def client_lateness_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-class histograms of mean payment delay up to 30 days, using 0 for clients with no payments."""
    clients = _join_to_labelled_applicants(
        spark, data_dir, installment_features(spark, data_dir)
    )
    delays = clients.select(
        LABEL_COL, coalesce("inst_dpd_mean", lit(0.0)).alias("delay")
    )
    filtered_delays = materialize(
        delays.filter(col("delay") <= MAX_CHARTED_DELAY), "client-delays"
    )
    return histogram(filtered_delays, "delay", [LABEL_COL]).withColumnRenamed(
        "n_rows", "n_applicants"
    )


def default_rate_by_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by late-payment share in 10% bands; band 0 holds clients with no late payments."""
    clients = _join_to_labelled_applicants(
        spark, data_dir, installment_features(spark, data_dir)
    )
    # Use integer ceiling division so floating-point error cannot push a boundary value such as 3/10 into the next band.
    band_sql = f"int(({LATE_SHARE_BANDS} * inst_late_count + inst_payment_count - 1) div inst_payment_count)"
    bands = create_local_table(
        spark,
        [(band, band) for band in range(LATE_SHARE_BANDS + 1)],
        "band_index int, band int",
    )
    return rate_by_band(clients, expr(f"coalesce({band_sql}, 0)"), bands, LABEL_COL)


def card_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled applicants with their mean card utilization, balance / (limit + 1), in the `use` column."""
    utilization = try_divide("amt_balance", col("amt_credit_limit_actual") + 1)
    cardholders = (
        read_table(spark, data_dir, "credit_card_balance")
        .groupBy(CLIENT_ID_COL)
        .agg(avg(utilization).alias("use"))
    )
    return _join_to_labelled_applicants(spark, data_dir, cardholders)


def default_rate_by_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardholder default rate per utilization band, with utilization from `card_use`."""
    band = bucketize(col("use"), [*UTILIZATION_BANDS.values(), math.inf], closed="left")
    bands = create_local_table(
        spark, enumerate(UTILIZATION_BANDS), "band_index int, band string"
    )
    return rate_by_band(card_use(spark, data_dir), band, bands, LABEL_COL)


def default_rate_by_history_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by binned previous application count, for clients with 1 to 50 applications."""
    counts = count_rows_per_key(
        read_table(spark, data_dir, "previous_application"), CLIENT_ID_COL
    )
    return rate_by_bin(
        _join_to_labelled_applicants(spark, data_dir, counts),
        col("n_rows"),
        APPLICATION_COUNT_EDGES,
        LABEL_COL,
    )
