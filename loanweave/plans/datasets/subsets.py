"""Dataset samples and cohort extracts that preserve each selected applicant's complete history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loanweave.concurrency import map_concurrently, run_concurrently
from loanweave.functions.aggregates import pearson
from loanweave.functions.scalar import percent
from loanweave.operators.missing import SPARSE_PCT, missing_above, null_counts
from loanweave.operators.relational import (
    join_features,
    semi_join,
    semi_join_via_bridge,
    count_rows_per_key,
    combine_single_rows,
)
from loanweave.operators.sampling import sample_related, sample_rows
from loanweave.plans.applicants import read_split, union_splits
from loanweave.plans.datasets.storage import copy_folder
from loanweave.sources import files
from loanweave.sources.schemas import (
    APPLICATION_TABLES,
    CLIENT_ID_COL,
    CREDIT_ID_COL,
    HISTORY_TABLES,
    LABEL_COL,
    NON_FEATURE_COLUMNS,
)
from loanweave.sources.tables import load_tables, write_table, write_tables

log = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.2
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

# Maps each history table that has a client ID to the output column for its per-applicant row count.
_ROW_COUNT_COLUMNS = {
    "bureau": "n_bureau",
    "previous_application": "n_previous",
    "installments_payments": "n_installments",
    "credit_card_balance": "n_card",
    "pos_cash_balance": "n_pos",
}


def sample_related_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Write a deterministic sample of all raw tables, and return the sampled applicants with their row counts.

    Both splits are sampled. History is kept for the sampled training applicants only, and bureau_balance,
    which has no client ID, is copied in full.
    """
    target_dir = copy_folder(spark, data_dir, output_dir)
    tables = load_tables(spark, data_dir)
    train_name, test_name = APPLICATION_TABLES.values()
    child_tables = {name: tables[name] for name in _ROW_COUNT_COLUMNS}
    (train_df, history_tables), test_df = run_concurrently(
        spark,
        lambda: sample_related(
            tables[train_name], child_tables, CLIENT_ID_COL, fraction
        ),
        lambda: sample_rows(tables[test_name], CLIENT_ID_COL, fraction),
    )
    sampled_tables = (
        tables | history_tables | {train_name: train_df, test_name: test_df}
    )
    written_tables = write_tables(spark, sampled_tables, target_dir)

    applicants = union_splits(
        {split: written_tables[name] for split, name in APPLICATION_TABLES.items()}
    )
    row_counts = [
        count_rows_per_key(written_tables[name], CLIENT_ID_COL, column)
        for name, column in _ROW_COUNT_COLUMNS.items()
    ]
    return join_features(
        applicants.select(*NON_FEATURE_COLUMNS),
        row_counts,
        CLIENT_ID_COL,
        _ROW_COUNT_COLUMNS.values(),
    )


def _compute_summary_metrics(applications: DataFrame, value_col: str) -> DataFrame:
    row_metrics = applications.agg(
        count("*").alias("n_rows"),
        percent(F.sum(LABEL_COL), count("*")).alias("default_pct"),
        *(
            pearson(col(name), col(LABEL_COL)).alias(f"{name}_corr")
            for name in EXTERNAL_SCORE_COLUMNS
        ),
    )
    null_metrics = null_counts({value_col: applications}).agg(
        count_if(missing_above(0)).alias("columns_with_missing"),
        count_if(missing_above(SPARSE_PCT)).alias("columns_over_half_missing"),
    )
    return combine_single_rows([row_metrics, null_metrics]).unpivot(
        [], None, "metric", value_col
    )


def sample_versus_full(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Compare summary metrics of the full training set and a sample, to check that the sample is representative."""
    train_df = read_split(spark, data_dir, "train")
    sample_df = sample_rows(train_df, CLIENT_ID_COL, fraction)
    return _compute_summary_metrics(train_df, "full_value").join(
        _compute_summary_metrics(sample_df, "sample_value"), "metric"
    )


def cohort_history_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Write the full history of a cohort, by default the new applicants, and return its bureau_balance rows.

    Rows are written unchanged, including duplicates. Per-table row counts are saved to cohort_report.json.
    """
    target_dir = copy_folder(spark, data_dir, output_dir)
    cohort_df = read_split(spark, data_dir, "test") if cohort is None else cohort
    tables = load_tables(spark, data_dir, HISTORY_TABLES)

    def extract_table(name: str) -> DataFrame:
        if CLIENT_ID_COL in tables[name].columns:
            return write_table(
                semi_join(tables[name], cohort_df, CLIENT_ID_COL), target_dir, name
            )
        return write_table(
            semi_join_via_bridge(
                tables[name], tables["bureau"], cohort_df, CREDIT_ID_COL, CLIENT_ID_COL
            ),
            target_dir,
            name,
        )

    written_tables = map_concurrently(spark, extract_table, tables)
    row_counts = map_concurrently(
        spark, lambda name: written_tables[name].count(), written_tables
    )
    files.write_json(spark, files.join(target_dir, "cohort_report.json"), row_counts)
    log.info("Rows kept for the cohort: %s", row_counts)
    return written_tables["bureau_balance"]
