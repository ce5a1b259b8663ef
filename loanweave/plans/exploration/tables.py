"""Row counts, missing values, key cardinality and quantiles for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from loanweave.operators import missing, relational
from loanweave.operators.columns import column_names
from loanweave.operators.distributions import PROFILE_PERCENTS
from loanweave.operators.quantiles import approx_quantiles
from loanweave.sources.schemas import (
    CLIENT_ID_COL,
    CREDIT_ID_COL,
    HISTORY_TABLES,
    LOAN_ID_COL,
)
from loanweave.sources.tables import load_tables

HISTORY_KEYS = (CLIENT_ID_COL, LOAN_ID_COL, CREDIT_ID_COL)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, column types and missing values of each raw table."""
    return missing.table_overview(missing.null_counts(load_tables(spark, data_dir)))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw columns with missing values, ranked within each table from most to least missing."""
    return missing.missing_report(missing.null_counts(load_tables(spark, data_dir)))


def missing_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values per raw table, counting columns by null-rate band to guide dropping or imputation."""
    return missing.missing_by_table(missing.null_counts(load_tables(spark, data_dir)))


def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of client, loan and bureau credit IDs in each history table."""
    return relational.distinct_keys(
        load_tables(spark, data_dir, HISTORY_TABLES), HISTORY_KEYS
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client, loan and bureau credit counts per history table and overall, without shuffling IDs."""
    return relational.approx_distinct_keys(
        load_tables(spark, data_dir, HISTORY_TABLES), HISTORY_KEYS
    )


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of all numeric non-ID history columns in one scan per table, with at most 0.1% rank error."""

    def compute_quantiles(df: DataFrame) -> DataFrame:
        columns = column_names(df, "numeric", exclude=column_names(df, prefix="sk_id_"))
        return approx_quantiles(df, columns, PROFILE_PERCENTS)

    tables = load_tables(spark, data_dir, HISTORY_TABLES)
    return relational.union_with_source_name(
        {name: compute_quantiles(df) for name, df in tables.items()}, "table_name"
    )
