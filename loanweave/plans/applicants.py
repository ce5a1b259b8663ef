"""Helpers for the two application tables: 'train' is labeled, and 'test' holds the new applicants."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanweave.operators.columns import column_names
from loanweave.operators.relational import union_with_source_name
from loanweave.sources.schemas import APPLICATION_TABLES, NON_FEATURE_COLUMNS, SPLIT_COL
from loanweave.sources.tables import load_tables, read_table, write_tables

Splits = Mapping[str, DataFrame]


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the raw application table for the 'train' or 'test' split."""
    return read_table(spark, data_dir, APPLICATION_TABLES[split])


def read_splits(spark: SparkSession, data_dir: str, stage: str | None = None) -> Splits:
    """Read both raw application tables, or train_STAGE and test_STAGE if `stage` is given."""
    table_names = {
        split: f"{split}_{stage}" if stage else raw_name
        for split, raw_name in APPLICATION_TABLES.items()
    }
    tables = load_tables(spark, data_dir, table_names.values())
    return {split: tables[name] for split, name in table_names.items()}


def write_splits(
    spark: SparkSession, splits: Splits, output_dir: str, stage: str
) -> Splits:
    """Overwrite train_STAGE and test_STAGE, and return the written tables."""
    written_tables = write_tables(
        spark, {f"{split}_{stage}": df for split, df in splits.items()}, output_dir
    )
    return dict(zip(splits, written_tables.values()))


def map_splits(transform: Callable[[DataFrame], DataFrame], splits: Splits) -> Splits:
    """Apply the same transformation to each split."""
    return {split: transform(df) for split, df in splits.items()}


def union_splits(splits: Splits) -> DataFrame:
    """Union the splits and add a `split` column. The label is null for unlabeled splits."""
    return union_with_source_name(splits, SPLIT_COL)


def get_numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the client ID and the label."""
    return column_names(df, "numeric", exclude=NON_FEATURE_COLUMNS)
