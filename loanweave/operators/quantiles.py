"""Multi-column quantiles, computed exactly without loading a whole column into one task, or estimated by sketch."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, posexplode, when

from loanweave import settings
from loanweave.functions import sql_text
from loanweave.functions.scalar import indicator, is_finite
from loanweave.functions.sql_text import quote
from loanweave.operators.columns import (
    compute_column_metrics,
    name_at,
    select_columns,
    to_long,
)
from loanweave.operators.running import running_totals
from loanweave.operators.sizing import (
    TableSize,
    collect_as_local_table,
    prepare_lookup_table,
    repartition_for_parallelism,
)
from loanweave.sources.scratch import materialize

# Veltkamp splitting with this factor rounds a double to nine significant bits; it would overflow above the limit.
_ROUNDING_FACTOR = 2.0**44 + 1
_ROUNDING_LIMIT = 2.0**960
# This sketch size keeps the rank error below 0.02% with 99% confidence.
_KLL_SIZE = 16_384


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    finite_only: bool = True,
) -> DataFrame:
    """Return position, column_name, n_values, the named quantiles, smallest and largest per non-empty column.

    Quantile p is linearly interpolated at the zero-based rank p * (n - 1). Nulls and NaN are always ignored,
    while smallest and largest always include infinities. Large tables are scanned twice so that only the
    values near a quantile have to be shuffled.
    """
    size = TableSize.of(df, len(columns))
    long_df = to_long(
        repartition_for_parallelism(select_columns(df, columns), len(columns), size),
        columns,
    )
    values_df = long_df.filter("value IS NOT NULL AND NOT isnan(value)")
    weight = indicator(is_finite("value")) if finite_only else lit(1)
    if size.group_rows <= settings.rows_per_task(df.sparkSession):
        ranked_df = running_totals(
            values_df, "value", {"rows": weight}, ["position"], size=size
        )
    else:
        weight = weight * col("count")
        counts_df = _compressed_value_counts(
            values_df, weight, {0.0, *probabilities.values(), 1.0}
        )
        ranked_df = running_totals(counts_df, "value", {"rows": weight}, ["position"])
    return ranked_df.groupBy("position").agg(
        name_at(columns).alias("column_name"),
        F.sum("rows").alias("n_values"),
        *(
            _interpolate(probability).alias(name)
            for name, probability in probabilities.items()
        ),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )


def _quantile_rank(probability: float) -> str:
    return f"{sql_text.number(probability)} * (total_rows - 1)"


def _interpolate(probability: float) -> Column:
    """Build an aggregate that interpolates a quantile. Rank k is the first value whose running total exceeds k."""
    rank = _quantile_rank(probability)
    low, high = (
        f"min(value) FILTER (WHERE rows > 0 AND running_rows > {round_fn}({rank}))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"({sql_text.number(probability)} * (sum(rows) - 1) % 1)"
    return expr(f"""CASE WHEN {low} = {high} THEN {low}
                 WHEN {sql_text.is_finite(f"{high} - {low}")} THEN {low} + ({high} - {low}) * {fraction}
                 ELSE {low} * (1 - {fraction}) + {high} * {fraction} END""")


def _compressed_value_counts(
    values_df: DataFrame, weight: Column, probabilities: Collection[float]
) -> DataFrame:
    """Return (position, value, count), rounding values wherever that cannot affect a requested quantile.

    Rounding is monotonic, so a histogram of rounded values identifies exactly which bins contain the target
    ranks. Only those bins are then counted by exact value.
    """
    scaled = col("value") * _ROUNDING_FACTOR
    rounded = when(
        F.abs("value") < _ROUNDING_LIMIT, scaled - (scaled - col("value"))
    ).otherwise(col("value"))
    binned_df = values_df.select(
        "position", rounded.alias("value"), col("value").alias("exact")
    )
    histogram_df = materialize(
        binned_df.groupBy("position", "value").count(), "histogram"
    )
    bins_df = running_totals(
        histogram_df, "value", {"rows": weight, "cells": col("count")}, ["position"]
    )

    ranks = sql_text.array(map(_quantile_rank, sorted(probabilities)))
    is_target_bin = expr(
        f"exists({ranks}, rank -> running_rows - rows <= ceil(rank) AND floor(rank) < running_rows)"
    )
    candidates_df = binned_df.join(
        prepare_lookup_table(bins_df.filter(is_target_bin).select("position", "value")),
        ["position", "value"],
    )
    exact_counts_df = candidates_df.groupBy(
        "position", col("exact").alias("value")
    ).count()
    rounded_counts_df = bins_df.filter(~is_target_bin).selectExpr(
        "position", "value", "cells AS count"
    )
    return materialize(exact_counts_df.unionByName(rounded_counts_df), "value-counts")


def medians(
    df: DataFrame, columns: Sequence[str], finite_only: bool = True
) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    rows = (
        exact_quantiles(df, columns, {"median": 0.5}, finite_only).collect()
        if columns
        else []
    )
    return dict.fromkeys(columns) | {row.column_name: row.median for row in rows}


def unpivot_with_bounds(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Unpivot the finite values and join each to its column's lower_bound and upper_bound quantiles."""
    bounds_df = exact_quantiles(
        df, columns, {"lower_bound": lower, "upper_bound": upper}
    )
    long_df = to_long(df, columns, id_columns).filter(is_finite("value"))
    return long_df.join(
        broadcast(
            collect_as_local_table(
                bounds_df.select("position", "lower_bound", "upper_bound")
            )
        ),
        "position",
    )


def trim_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Unpivot the columns and keep the values between each column's `lower` and `upper` quantiles, inclusive."""
    long_df = unpivot_with_bounds(df, columns, id_columns, lower, upper)
    return long_df.filter("value BETWEEN lower_bound AND upper_bound").drop(
        "lower_bound", "upper_bound"
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one estimate per column and quantile_pct from a single scan, with a rank error well below 0.1%.

    The randomized KLL sketch used here is about three times as fast as `percentile_approx`.
    """
    sketches_df = compute_column_metrics(
        select_columns(df, columns),
        {
            "n_values": lambda field: f"count({quote(field.name)})",
            "sketch": lambda field: f"kll_sketch_agg_double(double({quote(field.name)}), {_KLL_SIZE})",
        },
    )
    probabilities = sql_text.array(
        sql_text.number(percent / 100) for percent in percents
    )
    return (
        sketches_df.selectExpr(
            "*",
            f"IF(n_values > 0, kll_sketch_get_quantile_double(sketch, {probabilities}), NULL) AS found",
        )
        .select("*", posexplode(lit(list(percents))).alias("point", "quantile_pct"))
        .selectExpr(
            "column_name", "quantile_pct", "n_values", "get(found, point) AS estimate"
        )
    )
