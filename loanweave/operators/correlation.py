"""Pairwise-complete Pearson correlations, computed over rows where both values are non-null and finite."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, max_by

from loanweave.functions import sql_text
from loanweave.functions.aggregates import pearson
from loanweave.functions.batches import to_matrix
from loanweave.functions.scalar import null_as_false, is_finite
from loanweave.operators.columns import column_list, name_at, to_long
from loanweave.operators.relational import global_row_number, union_all
from loanweave.operators.sizing import collect_as_local_table

# Absolute correlation above which two columns are treated as near-duplicates.
LEAKAGE_THRESHOLD = 0.95
# Correlations equal to this many decimal places are tied, so floating-point noise does not affect the result.
TIE_DECIMALS = 9


def target_correlation(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return column_name, n_rows and the correlation r with the label for each column. r is null if undefined."""
    long_df = to_long(df, columns, [label_col]).filter(
        is_finite("value") & col(label_col).isNotNull()
    )
    corr_df = long_df.groupBy("position").agg(
        count("*").alias("n_rows"), pearson(col("value"), col(label_col)).alias("r")
    )
    all_columns_df = column_list(df.sparkSession, columns).join(
        corr_df, "position", "left"
    )
    return all_columns_df.selectExpr(
        "column_name", "coalesce(n_rows, 0) AS n_rows", "r"
    )


def leakage_screen(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    threshold: float = LEAKAGE_THRESHOLD,
) -> DataFrame:
    """Rank features by absolute correlation with the label, flagging those above `threshold` as target leakage."""
    abs_corr = F.abs("r")
    return target_correlation(df, columns, label_col).select(
        col("column_name").alias("feature"),
        abs_corr.alias("abs_target_corr"),
        global_row_number(
            F.round(abs_corr, TIE_DECIMALS).desc_nulls_last(), "column_name"
        ).alias("corr_rank"),
        null_as_false(abs_corr > threshold).alias("is_leak"),
    )


class _Moments(NamedTuple):
    """Square matrices of moments. Entry [i, j] describes column i over the rows where both i and j are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _batch_moments(values: np.ndarray) -> _Moments:
    is_valid = np.isfinite(values)
    # Centre on the median so that outliers do not cause precision loss in the sums of squares.
    sorted_values = np.sort(np.where(is_valid, values, np.nan), axis=0)
    centre = np.nan_to_num(
        sorted_values[is_valid.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    centred = np.where(is_valid, values - centre, 0.0)
    mask = is_valid.astype(float)

    n = mask.T @ mask
    sums = centred.T @ mask
    raw_squares = (centred**2).T @ mask
    offset = sums / np.maximum(n, 1)
    mean = centre[:, None] + offset
    squares = raw_squares - sums * offset
    products = centred.T @ centred - sums * offset.T

    # Recompute pairs affected by catastrophic cancellation directly from their pairwise-complete rows.
    for i, j in np.argwhere(squares < 1e-6 * raw_squares):
        both_valid = is_valid[:, i] & is_valid[:, j]
        x = values[both_valid, i]
        y = values[both_valid, j]
        mean[i, j] = x[0] + (x - x[0]).mean()
        squares[i, j] = np.square(x - mean[i, j]).sum()
        products[i, j] = products[j, i] = (x - mean[i, j]) @ (y - y.mean())
    return _Moments(n, mean, squares, products)


def _merge_moments(a: _Moments, b: _Moments) -> _Moments:
    """Merge moments using Chan, Golub and LeVeque's (1979) pairwise update. Constants keep exactly zero variance."""
    n = a.n + b.n
    delta = b.mean - a.mean
    weight_b = b.n / np.maximum(n, 1)
    return _Moments(
        n,
        a.mean + delta * weight_b,
        a.squares + b.squares + delta * delta * a.n * weight_b,
        a.products + b.products + delta * delta.T * a.n * weight_b,
    )


def _partition_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of partial moments per input partition and column pair x < y."""
    n_columns = len(columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            _batch_moments(to_matrix(batch.column(0), n_columns))
            for batch in batches
            if batch.num_rows
        )
        n, mean, squares, products = reduce(
            _merge_moments, partials, _Moments(*np.zeros((4, n_columns, n_columns)))
        )
        x, y = np.nonzero(np.triu(n, 1))
        yield pa.record_batch(
            {
                "x": x.astype(np.int32),
                "y": y.astype(np.int32),
                "n": n[x, y].astype(np.int64),
                "mean_x": mean[x, y],
                "mean_y": mean[y, x],
                "xx": squares[x, y],
                "yy": squares[y, x],
                "xy": products[x, y],
            }
        )

    schema = "x int, y int, n bigint, mean_x double, mean_y double, xx double, yy double, xy double"
    return df.selectExpr(f"{sql_text.column_array(columns)} AS cells").mapInArrow(
        aggregate_partition, schema
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_a, column_b, n_rows and r (null if undefined) per column pair, with the earlier column first.

    A missing value in another column never excludes a row from a pair. One aggregate per pair does not scale to
    thousands of pairs, so each task reduces its rows with a few matrix products, and only the resulting moments
    are shuffled, keyed by pair.
    """
    # Add a placeholder row per pair so that pairs with no complete rows still appear in the result.
    n_columns = len(columns)
    placeholder_df = df.sparkSession.range(
        n_columns * n_columns, numPartitions=1
    ).selectExpr(
        f"int(id div {n_columns}) AS x", f"int(id % {n_columns}) AS y", "0L AS n"
    )
    pair_window = Window.partitionBy("x", "y")
    partials_df = union_all(
        [_partition_moments(df, columns), placeholder_df.filter("x < y")]
    ).withColumns(
        {
            f"d{side}": col(f"mean_{side}")
            - max_by(f"mean_{side}", "n").over(pair_window)
            for side in "xy"
        }
    )
    pooled_df = partials_df.groupBy("x", "y").agg(
        F.sum("n").alias("n_rows"),
        *(
            expr(
                f"sum({a}{b} + n * d{a} * d{b}) - try_divide(sum(n * d{a}) * sum(n * d{b}), sum(n)) AS {a}{b}"
            )
            for a, b in ("xx", "yy", "xy")
        ),
    )
    r = sql_text.clip("xy / (sqrt(xx) * sqrt(yy))", "-1", "1")
    return pooled_df.select(
        name_at(columns, "x").alias("column_a"),
        name_at(columns, "y").alias("column_b"),
        "n_rows",
        expr(f"IF(xx > 0 AND yy > 0, {r}, NULL) AS r"),
    )


def collinear_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = LEAKAGE_THRESHOLD
) -> DataFrame:
    """Return the feature pairs whose absolute correlation is strictly above `threshold`."""
    pairs_df = correlation_matrix(df, columns).filter(F.abs("r") > threshold)
    return pairs_df.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


def flag_collinear_features(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    threshold: float = LEAKAGE_THRESHOLD,
) -> DataFrame:
    """Return abs_target_corr, n_partners (number of collinear features) and a `dropped` flag for each feature.

    In each collinear pair, the feature less correlated with the label is flagged, even if the other feature is
    flagged by another pair, so the result is independent of pair order. A tie flags the earlier column, and
    an undefined label correlation flags the later one.
    """
    corr_df = correlation_matrix(df, [*columns, label_col])
    is_label_pair = col("column_b") == label_col
    relevant_df = collect_as_local_table(
        corr_df.filter(is_label_pair | (F.abs("r") > threshold))
    )
    target_corr_df = relevant_df.filter(is_label_pair).selectExpr(
        "column_a AS feature", "abs(r) AS abs_target_corr"
    )
    pairs_df = (
        relevant_df.filter(~is_label_pair)
        .join(target_corr_df.toDF("column_a", "strength_a"), "column_a")
        .join(target_corr_df.toDF("column_b", "strength_b"), "column_b")
        .withColumn(
            "a_loses",
            null_as_false(col("strength_a") - col("strength_b") < 10.0**-TIE_DECIMALS),
        )
    )
    drop_flags_df = pairs_df.selectExpr(
        "stack(2, column_a, a_loses, column_b, NOT a_loses) AS (feature, loses)"
    )
    return (
        union_all([target_corr_df, drop_flags_df])
        .groupBy("feature")
        .agg(
            F.max("abs_target_corr").alias("abs_target_corr"),
            count("loses").cast("int").alias("n_partners"),
            null_as_false(bool_or("loses")).alias("dropped"),
        )
    )
