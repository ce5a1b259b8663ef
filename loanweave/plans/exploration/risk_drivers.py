"""Histograms of known risk drivers: age, income, credit amount, card utilization and late payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loanweave.concurrency import map_concurrently
from loanweave.operators.columns import to_long
from loanweave.operators.distributions import histogram
from loanweave.operators.quantiles import trim_quantiles
from loanweave.operators.relational import union_all
from loanweave.plans.applicants import read_split
from loanweave.plans.exploration.behaviour import card_use
from loanweave.plans.features.application import (
    DAYS_PER_YEAR,
    with_application_features,
)
from loanweave.sources.schemas import LABEL_COL
from loanweave.sources.scratch import materialize
from loanweave.sources.tables import read_table

# Inclusive upper bounds on the values included in the histograms.
MAX_AMOUNT_QUANTILE = 0.95
MAX_CARD_UTILIZATION = 2
MAX_LATE_DAYS = 120


def _build_histograms(cells: DataFrame, bins: int = 50) -> DataFrame:
    """Build a histogram per `column_name` and class from long-format input, using class 'all' if there is no label column."""
    client_class = (
        when(col(LABEL_COL) == 1, "default").otherwise("other")
        if LABEL_COL in cells.columns
        else lit("all")
    )
    values_df = cells.select(
        col("column_name").alias("measure"), client_class.alias("client_class"), "value"
    )
    return histogram(values_df, "value", ["measure", "client_class"], bins)


def applicant_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-class histograms of age in completed years, credit amount, income and credit-to-income ratio.

    The top 5% of income and credit-to-income values are excluded.
    """
    train = with_application_features(read_split(spark, data_dir, "train"))
    train = train.withColumn(
        "age_years", (-col("days_birth") / DAYS_PER_YEAR).try_cast("bigint")
    )
    ages, credit_amounts = (
        to_long(train, [name], [LABEL_COL]) for name in ("age_years", "amt_credit")
    )
    trimmed = trim_quantiles(
        train,
        ["amt_income_total", "credit_income_ratio"],
        [LABEL_COL],
        0.0,
        MAX_AMOUNT_QUANTILE,
    )
    return union_all(
        [
            _build_histograms(ages, bins=40),
            _build_histograms(credit_amounts),
            _build_histograms(trimmed),
        ]
    )


def card_use_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-class histograms of mean card utilization, excluding values above 200%."""
    cardholders = (
        card_use(spark, data_dir)
        .filter(col("use") <= MAX_CARD_UTILIZATION)
        .selectExpr(LABEL_COL, "use AS card_utilization")
    )
    return _build_histograms(
        to_long(materialize(cardholders, "card-use"), ["card_utilization"], [LABEL_COL])
    )


def late_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of days past due for late payments across all clients, up to 120 days."""
    delay = col("days_entry_payment") - col("days_instalment")
    late_payments = read_table(spark, data_dir, "installments_payments").filter(
        (delay > 0) & (delay <= MAX_LATE_DAYS)
    )
    return _build_histograms(
        to_long(late_payments.select(delay.alias("late_days")), ["late_days"]), bins=60
    )


def risk_driver_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all six risk driver histograms, identified by `measure` and `client_class`."""
    reports = (applicant_distributions, card_use_distribution, late_days_distribution)
    return union_all(
        map_concurrently(
            spark, lambda report: report(spark, data_dir), reports
        ).values()
    )
