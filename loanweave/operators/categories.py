"""Counts and label rates per category or band. Strings are compared exactly and ordered by code point."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from loanweave.functions.scalar import bucketize, percent
from loanweave.operators.columns import column_list, name_at, to_long
from loanweave.operators.relational import count_rows_per_key
from loanweave.operators.running import with_rank
from loanweave.sources.tables import create_local_table

# Maximum number of distinct values in a low-cardinality column.
LOW_CARDINALITY_THRESHOLD = 4


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (position, value, n_rows) for each column's distinct values, including null, in a single scan."""
    long_df = to_long(df, columns, value_type="string")
    return long_df.groupBy("position", "value").agg(count("*").alias("n_rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return n_rows, share_pct and value_rank per non-null value. The share_pct denominator includes nulls."""
    counts_df = count_rows_per_key(df.select(col(column).alias("value")), "value")
    return with_rank(counts_df, [desc("n_rows"), asc("value")], "value_rank").select(
        "value",
        "n_rows",
        percent("n_rows", lit(df.count())).alias("share_pct"),
        col("value_rank").cast("int"),
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return the row count and percentage per class of a 0/1 label, plus the negative-to-positive ratio."""

    def count_class_rows(*classes: int) -> Column:
        class_count = when(col(label_col).isin(*classes), col("n_rows")).otherwise(0)
        return F.sum(class_count).over(Window.partitionBy())

    return (
        df.groupBy(label_col)
        .agg(count("*").alias("n_rows"))
        .withColumn("share_pct", percent("n_rows", count_class_rows(0, 1)))
        .withColumn(
            "imbalance_ratio", try_divide(count_class_rows(0), count_class_rows(1))
        )
    )


def categorical_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's distinct count, null percentage and mode (the smallest value on a tie)."""
    is_not_null = col("value").isNotNull()
    non_null_count = when(is_not_null, col("n_rows"))
    stats_df = (
        category_counts(df, columns)
        .groupBy("position")
        .agg(
            count("value").alias("n_distinct"),
            percent(
                F.sum(when(is_not_null, 0).otherwise(col("n_rows"))), F.sum("n_rows")
            ).alias("missing_pct"),
            F.min(when(is_not_null, struct(-col("n_rows"), "value")))["value"].alias(
                "top_value"
            ),
            percent(F.max(non_null_count), F.sum(non_null_count)).alias("top_pct"),
        )
    )
    return (
        column_list(df.sparkSession, columns)
        .join(stats_df, "position", "left")
        .drop("position")
        .fillna({"n_distinct": 0, "top_value": "N/A", "top_pct": 0.0})
        .withColumn(
            "cardinality_class",
            when(col("n_distinct") <= LOW_CARDINALITY_THRESHOLD, "low").otherwise(
                "high"
            ),
        )
    )


def _label_counts(label_col: str) -> list[Column]:
    return [
        count("*").alias("n_applicants"),
        count_if(col(label_col) == 1).alias("n_defaults"),
    ]


def rate_by_band(
    df: DataFrame, band_index: Column, bands_df: DataFrame, label_col: str
) -> DataFrame:
    """Return the label rate per band in `bands_df`, including empty bands. `band_index` maps each row to a band."""
    counts_df = df.groupBy(band_index.alias("band_index")).agg(
        *_label_counts(label_col)
    )
    filled_df = bands_df.join(counts_df, "band_index", "left").fillna(
        0, ["n_applicants", "n_defaults"]
    )
    return filled_df.drop("band_index").withColumn(
        "default_pct", percent("n_defaults", "n_applicants")
    )


def rate_by_bin(
    df: DataFrame, value: Column, edges: Sequence[float], label_col: str
) -> DataFrame:
    """Return the label rate per bin (band_low, band_high]. Rows outside all bins are excluded."""
    edge_type = "int" if all(isinstance(edge, int) for edge in edges) else "double"
    bands_df = create_local_table(
        df.sparkSession,
        [(index, low, high) for index, (low, high) in enumerate(pairwise(edges))],
        f"band_index int, band_low {edge_type}, band_high {edge_type}",
    )
    return rate_by_band(df, bucketize(value, edges), bands_df, label_col)


def rate_by_category(
    df: DataFrame, columns: Sequence[str], label_col: str, min_rows: int = 50
) -> DataFrame:
    """Return the label rate per category with at least `min_rows` rows, flagging each column's highest rate."""
    rates_df = (
        to_long(df, columns, [label_col], "string")
        .filter("value IS NOT NULL")
        .groupBy("position", col("value").alias("category"))
        .agg(*_label_counts(label_col))
        .filter(col("n_applicants") >= min_rows)
        .withColumn("default_pct", percent("n_defaults", "n_applicants"))
    )
    riskiest_category = min_by("category", struct(-col("default_pct"), "category"))
    riskiest_df = broadcast(
        rates_df.groupBy("position").agg(riskiest_category.alias("riskiest"))
    )
    return rates_df.join(riskiest_df, "position").select(
        name_at(columns).alias("column_name"),
        "category",
        "n_applicants",
        "n_defaults",
        "default_pct",
        (col("category") == col("riskiest")).alias("is_riskiest"),
    )
