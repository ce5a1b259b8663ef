"""Distribution statistics for numeric columns, computed over finite values only. Histograms and density curves
are returned as DataFrames rather than plotted."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    least,
    stddev_samp,
    struct,
    when,
)

from loanweave.functions import sql_text
from loanweave.functions.aggregates import adjusted_skew, sample_std
from loanweave.functions.scalar import (
    label_by_threshold,
    null_as_false,
    is_finite,
    percent,
)
from loanweave.functions.sql_text import quote
from loanweave.operators.columns import (
    column_list,
    compute_column_metrics,
    name_at,
    select_columns,
    to_long,
)
from loanweave.operators.quantiles import unpivot_with_bounds, exact_quantiles
from loanweave.operators.sizing import collect_as_local_table, prepare_lookup_table

PROFILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Absolute skewness above which each grade applies.
_SKEW_THRESHOLDS = {5.0: "high", 2.0: "moderate"}
# Outlier ratios: max to p99 for is_extreme, and absolute min or max to its clip bound for is_significant.
_EXTREME_FACTOR = 10
_SIGNIFICANT_FACTOR = 3
# Beyond this many bandwidths the Gaussian kernel is below 1e-31 of its peak.
_KERNEL_CUTOFF = 12


def describe_numeric(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int] = PROFILE_PERCENTS
) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max, exact percentiles (pNN), IQR, range and skewness."""
    value = col("value")
    moments_df = (
        to_long(df, columns)
        .filter(is_finite(value))
        .groupBy("position")
        .agg(
            avg(value).alias("mean_value"),
            sample_std(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            adjusted_skew(value).alias("skew"),
        )
    )
    probabilities = {f"p{pct:02d}": pct / 100 for pct in sorted({*percents, 25, 75})}
    quantiles_df = exact_quantiles(df, columns, probabilities).drop("column_name")
    return (
        column_list(df.sparkSession, columns)
        .join(moments_df.join(quantiles_df, "position"), "position", "left")
        .selectExpr(
            "column_name",
            "coalesce(n_values, 0) AS n_values",
            "mean_value",
            "std_value",
            "min_value",
            *probabilities,
            "max_value",
            "p75 - p25 AS iqr",
            "max_value - min_value AS value_range",
            "skew",
        )
    )


def skew_outlier_report(
    df: DataFrame, columns: Sequence[str], exempt_columns: Collection[str] = ()
) -> DataFrame:
    """Grade each column's skewness before and after clipping to [p01, p99], and flag extreme maximum values."""
    value = col("value")
    is_exempt = col("position").isin(
        [index for index, name in enumerate(columns) if name in exempt_columns]
    )
    clipped = when(is_exempt, value).otherwise(
        expr(sql_text.clip("value", "lower_bound", "upper_bound"))
    )
    stats_df = (
        unpivot_with_bounds(df, columns)
        .withColumn("clipped", clipped)
        .groupBy("position")
        .agg(
            adjusted_skew(value).alias("skew_before"),
            adjusted_skew(col("clipped")).alias("skew_after"),
            (F.max(value) > _EXTREME_FACTOR * F.max("upper_bound")).alias("is_extreme"),
        )
    )
    return (
        column_list(df.sparkSession, columns)
        .join(stats_df, "position", "left")
        .select(
            "column_name",
            "skew_before",
            label_by_threshold(F.abs("skew_before"), _SKEW_THRESHOLDS, "low").alias(
                "grade_before"
            ),
            null_as_false(col("is_extreme")).alias("is_extreme"),
            "skew_after",
            label_by_threshold(F.abs("skew_after"), _SKEW_THRESHOLDS, "low").alias(
                "grade_after"
            ),
        )
    )


def clip_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the columns changed by clipping to [p01, p99], with clipped row counts and a significant-outlier flag."""

    def is_significant_outlier(extreme_col: str, bound_col: str) -> Column:
        return F.abs(extreme_col) > _SIGNIFICANT_FACTOR * F.abs(bound_col)

    stats_df = (
        unpivot_with_bounds(df, columns)
        .groupBy("position")
        .agg(
            name_at(columns).alias("column_name"),
            F.max("lower_bound").alias("lower_bound"),
            F.max("upper_bound").alias("upper_bound"),
            count_if(col("value") < col("lower_bound")).alias("n_below"),
            count_if(col("value") > col("upper_bound")).alias("n_above"),
            F.min("value").alias("min_before"),
            F.max("value").alias("max_before"),
        )
    )
    is_significant = is_significant_outlier(
        "max_before", "upper_bound"
    ) | is_significant_outlier("min_before", "lower_bound")
    return (
        stats_df.filter("n_below + n_above > 0")
        .drop("position")
        .withColumn("is_significant", is_significant)
    )


def negative_value_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's minimum and its negative value count, also as a percentage of all rows."""
    metrics_df = compute_column_metrics(
        select_columns(df, columns),
        {
            "min_value": lambda field: f"double(min({quote(field.name)}))",
            "n_negative": lambda field: f"count_if({quote(field.name)} < 0)",
        },
    )
    return metrics_df.select(
        "column_name",
        "min_value",
        "n_negative",
        percent("n_negative", "n_rows").alias("negative_pct"),
        (col("n_negative") > 0).alias("has_negative"),
    )


def histogram(
    df: DataFrame, column: str, group_by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram over each group's own range: bin, bin_low, width, n_rows and density.

    Empty bins are retained, the last bin includes the maximum, and a constant group gets a range of 1.
    """
    # Null struct fields compare as equal, so using a struct as the join key makes the joins null-safe.
    values_df = df.select(
        struct(*group_by).alias("group"), col(column).cast("double").alias("value")
    )
    values_df = values_df.filter(is_finite("value"))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy("group").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
        count("*").alias("n_values"),
    )
    ranges_df = (
        prepare_lookup_table(ranges_df)
        if group_by
        else broadcast(collect_as_local_table(ranges_df))
    )
    bin_index = expr(
        f"int(least(floor({bins} * (value - low) / (high - low)), {bins - 1})) AS bin"
    )
    counts_df = values_df.join(ranges_df, "group").groupBy("group", bin_index).count()
    grid_df = ranges_df.selectExpr(
        "*",
        f"(high - low) / {bins} AS width",
        f"explode(sequence(0, {bins - 1})) AS bin",
    )
    return grid_df.join(counts_df, ["group", "bin"], "left").selectExpr(
        "group.*",
        "bin",
        "low + bin * width AS bin_low",
        "width",
        "coalesce(count, 0) AS n_rows",
        "coalesce(count, 0) / (n_values * width) AS density",
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], points: int = 200, cap_quantile: float = 0.99
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth, after capping values at `cap_quantile`.

    Duplicate values are pre-aggregated, and each contributes only to grid points within the kernel cutoff, so the
    cost per value falls as the table grows and the bandwidth narrows. Constant columns are omitted.
    """
    capped_df = unpivot_with_bounds(df, columns, upper=cap_quantile).select(
        "position", least("value", "upper_bound").alias("value")
    )
    kde_params_df = prepare_lookup_table(
        capped_df.groupBy("position")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("low"),
            (F.max("value") - F.min("value")).alias("span"),
            (stddev_samp("value") * F.pow(count("*"), -0.2)).alias("bandwidth"),
        )
        .filter("span > 0")
    )
    last_index = points - 1
    x = f"(low + point * span / {last_index})"
    start_index = f"greatest(floor((value - {_KERNEL_CUTOFF} * bandwidth - low) / span * {last_index}), 0)"
    end_index = f"least(ceil((value + {_KERNEL_CUTOFF} * bandwidth - low) / span * {last_index}), {last_index})"
    kernel_sums_df = (
        capped_df.groupBy("position", "value")
        .count()
        .join(kde_params_df, "position")
        .selectExpr(
            "*", f"explode(sequence(int({start_index}), int({end_index}))) AS point"
        )
        .selectExpr(
            "position", "point", "count", f"({x} - value) / bandwidth AS distance"
        )
        .groupBy("position", "point")
        .agg(expr("sum(count * exp(-distance * distance / 2)) AS mass"))
    )
    grid_df = kde_params_df.selectExpr(
        "*", f"explode(sequence(0, {last_index})) AS point"
    )
    return grid_df.join(kernel_sums_df, ["position", "point"], "left").select(
        name_at(columns).alias("feature"),
        "point",
        expr(x).alias("x"),
        (
            expr("coalesce(mass, 0) / (n_values * bandwidth)") / math.sqrt(2 * math.pi)
        ).alias("density"),
    )
