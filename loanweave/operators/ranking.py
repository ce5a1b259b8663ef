"""Ranking metrics for a binary label: exact ROC AUC, average precision and their curves.

ROC AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting half.
Average precision is the mean, over positives, of the precision among rows scoring at least as high. Both are null
unless a group has both classes. Both are computed from cumulative class counts, without materializing pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    try_divide,
)

from loanweave.functions.aggregates import pearson, varies
from loanweave.functions.scalar import indicator, ratio_or_zero
from loanweave.operators.columns import name_at, to_long
from loanweave.operators.relational import union_all
from loanweave.operators.running import running_totals
from loanweave.operators.sizing import TableSize, collect_as_local_table

_SCORE_BINS = 2**15


def score_counts(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    size: TableSize | None = None,
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in descending score order."""
    weights = {
        "positives": indicator(col(label_col) == 1),
        "negatives": indicator(col(label_col) == 0),
    }
    return running_totals(df, score_col, weights, by, descending=True, size=size)


def _metric_aggregates() -> list[Column]:
    """Build the metric aggregates over `score_counts`. Pair counts use doubles to avoid 64-bit overflow."""
    concordant_pairs = "sum(negatives * (running_positives - positives / 2))"
    precision_sum = "sum(positives * try_divide(running_positives, running_positives + running_negatives))"
    return [
        expr("coalesce(sum(positives + negatives), 0) AS n_rows"),
        expr("coalesce(sum(positives), 0) AS n_defaults"),
        expr(
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
        expr(
            f"IF(sum(negatives) > 0, try_divide({precision_sum}, sum(positives)), NULL) AS avg_precision"
        ),
    ]


def ranking_metrics(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    size: TableSize | None = None,
) -> DataFrame:
    """Compute n_rows, n_defaults, roc_auc and avg_precision for each group."""
    return (
        score_counts(df, label_col, score_col, by, size)
        .groupBy(*by)
        .agg(*_metric_aggregates())
    )


def metrics_by_score(
    df: DataFrame, label_col: str, score_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `ranking_metrics` for several score columns in one pass, identified by score_name and position."""
    long_df = to_long(df, score_cols, [label_col, *by])
    metrics = ranking_metrics(
        long_df,
        label_col,
        "value",
        ["position", *by],
        TableSize.of(df, len(score_cols)),
    )
    return metrics.select(name_at(score_cols).alias("score_name"), "*")


def _binned_counts(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute `score_counts` over narrow bins of each probability column; `mixed` flags bins with unequal scores."""
    score_bin = floor(least(greatest("value", lit(0.0)), lit(1.0)) * _SCORE_BINS).alias(
        "bin"
    )
    bin_counts = (
        to_long(df, score_cols, [label_col])
        .filter("value IS NOT NULL")
        .groupBy("position", score_bin)
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
            indicator(varies(col("value"))).alias("mixed"),
        )
    )
    weights = {name: col(name) for name in ("positives", "negatives", "mixed")}
    size = TableSize(
        rows=(_SCORE_BINS + 1) * len(score_cols), group_rows=_SCORE_BINS + 1
    )
    return running_totals(
        bin_counts, "bin", weights, ["position"], descending=True, size=size
    )


def _error_bounds() -> tuple[Column, Column]:
    """Build aggregates over `_binned_counts` that bound each metric's error for any ordering within the bins."""
    tp_at_first_positive = "(running_positives - positives + 1)"
    best_precision = "try_divide(running_positives, running_positives + running_negatives - negatives)"
    worst_precision = (
        f"{tp_at_first_positive} / ({tp_at_first_positive} + running_negatives)"
    )
    return (
        expr(
            "try_divide(sum(mixed * positives / 2 * negatives), double(sum(positives)) * sum(negatives))"
        ),
        expr(
            f"try_divide(sum(mixed * positives * ({best_precision} - {worst_precision})), sum(positives))"
        ),
    )


def approx_ranking_metrics(
    df: DataFrame,
    label_col: str,
    score_cols: Sequence[str],
    auc_error: float = 0.001,
    ap_error: float = 0.005,
) -> DataFrame:
    """Estimate ROC AUC and average precision of probability columns within the given absolute errors.

    Scores in the same narrow bin are treated as tied, so one scan is usually enough. A column whose error bound
    exceeds either tolerance falls back to the exact computation.
    """
    auc_bound, ap_bound = _error_bounds()
    exceeds_tolerance = ((auc_bound > auc_error) | (ap_bound > ap_error)).alias(
        "too_coarse"
    )
    per_score = _binned_counts(df, label_col, score_cols).groupBy("position")
    metrics = collect_as_local_table(
        per_score.agg(
            name_at(score_cols).alias("score_name"),
            *_metric_aggregates(),
            exceeds_tolerance,
        )
    )
    if fallback_cols := [
        row.score_name for row in metrics.filter("too_coarse").collect()
    ]:
        within_tolerance_df = metrics.filter(~col("score_name").isin(fallback_cols))
        metrics = union_all(
            [within_tolerance_df, metrics_by_score(df, label_col, fallback_cols)]
        )
    return metrics.selectExpr(
        "score_name",
        "n_rows",
        "n_defaults",
        "roc_auc AS approx_auc",
        "avg_precision AS approx_ap",
    )


def _compute_curve_counts(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Count true and false positives at each distinct score, and at a null threshold that flags no rows."""
    points = score_counts(df, label_col, score_col, by).withColumnsRenamed(
        {score_col: "threshold", "running_positives": "tp", "running_negatives": "fp"}
    )
    origin = (
        df.filter(col(score_col).isNotNull())
        .groupBy(*by)
        .agg(
            lit(0).alias("tp"),
            lit(0).alias("fp"),
            count_if(col(label_col) == 1).alias("total_positives"),
            count_if(col(label_col) == 0).alias("total_negatives"),
        )
    )
    return union_all([points, origin]).withColumn("n_flagged", col("tp") + col("fp"))


def roc_curve(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return every point of the ROC curve, starting at (0, 0). A rate is null if its class is absent."""
    return _compute_curve_counts(df, label_col, score_col, by).select(
        *by,
        "n_flagged",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "total_positives").alias("tpr"),
        try_divide("fp", "total_negatives").alias("fpr"),
    )


def pr_curve(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return every point of the precision-recall curve, ending at precision 1 and recall 0."""
    return _compute_curve_counts(df, label_col, score_col, by).select(
        *by,
        "n_flagged",
        "threshold",
        coalesce(try_divide("tp", "n_flagged"), lit(1.0)).alias("precision"),
        ratio_or_zero("tp", "total_positives").alias("recall"),
        expr(
            "try_divide(total_positives, total_positives + total_negatives) AS prevalence"
        ),
    )


def performance_by_group(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_col: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ROC AUC and error rates per non-null group, flagging scores at or above `threshold`."""
    positives = col("positives")
    negatives = col("negatives")
    row_count = positives + negatives

    def weighted_mean(value: Column, weight: Column) -> Column:
        return try_divide(F.sum(value * weight), F.sum(weight))

    is_flagged = indicator(col(score_col) >= threshold)
    group_metrics = (
        score_counts(
            df.filter(col(group_col).isNotNull()), label_col, score_col, [group_col]
        )
        .groupBy(group_col)
        .agg(
            *_metric_aggregates(),
            weighted_mean(col(score_col), row_count).alias("mean_proba"),
            weighted_mean(is_flagged, row_count).alias("flagged_rate"),
            weighted_mean(is_flagged, positives).alias("recall"),
            weighted_mean(is_flagged, negatives).alias("false_alarm_rate"),
        )
    )
    return group_metrics.select(
        group_col,
        col("n_rows").alias("n_applicants"),
        try_divide("n_defaults", "n_rows").alias("default_rate"),
        "mean_proba",
        "flagged_rate",
        "recall",
        "false_alarm_rate",
        "roc_auc",
    )


def score_agreement(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return one row with the row count, each score's mean as NAME_mean, and their Pearson correlation r."""
    return df.agg(
        count("*").alias("n_applicants"),
        avg(first_col).alias(f"{first_col}_mean"),
        avg(second_col).alias(f"{second_col}_mean"),
        pearson(col(first_col), col(second_col)).alias("r"),
    )
