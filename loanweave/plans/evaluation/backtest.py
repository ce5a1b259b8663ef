"""Evaluate how well the models in backtest_scores rank clients by default risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from loanweave.operators import comparison, ranking
from loanweave.operators.relational import top_and_bottom_k
from loanweave.sources.schemas import CLIENT_ID_COL, LABEL_COL
from loanweave.sources.tables import read_table, create_local_table

BASELINE_SCORE = "base_proba"
AUC_TUNED_SCORE = "auc_proba"
# The released model, which was tuned for average precision.
RELEASED_SCORE = "raw_proba"
# The already calibrated probability from the older model that was in production at the time.
LIVE_SCORE = "live_proba"
CANDIDATE_SCORES = (BASELINE_SCORE, "alt_proba", AUC_TUNED_SCORE, RELEASED_SCORE)
ALL_SCORES = (*CANDIDATE_SCORES, LIVE_SCORE)


def read_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read backtest_scores: one row per historical client, with their holdout fold, label and scores."""
    return read_table(spark, data_dir, "backtest_scores")


def fill_missing_score_rows(report: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each score that is missing from a report keyed by score_name."""
    score_names_df = create_local_table(
        report.sparkSession, zip(score_cols), "score_name string"
    )
    return score_names_df.join(report, "score_name", "left")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four models by exact ROC AUC and average precision, per fold and pooled, and flag the best."""
    scores_df = read_backtest(spark, data_dir)
    comparison_df = comparison.compare_models(
        ranking.metrics_by_score(scores_df, LABEL_COL, CANDIDATE_SCORES, ["fold"]),
        ranking.metrics_by_score(scores_df, LABEL_COL, CANDIDATE_SCORES),
    )
    return fill_missing_score_rows(comparison_df, CANDIDATE_SCORES).fillna(
        {"is_best": False}
    )


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-fold metrics and grade their stability across folds."""
    fold_metrics = ranking.metrics_by_score(
        read_backtest(spark, data_dir), LABEL_COL, CANDIDATE_SCORES, ["fold"]
    )
    return comparison.fold_stability(fold_metrics)


def select_tuning_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between the model tuned for ROC AUC and the one tuned for average precision."""
    score_cols = (BASELINE_SCORE, AUC_TUNED_SCORE, RELEASED_SCORE)
    fold_metrics = ranking.metrics_by_score(
        read_backtest(spark, data_dir), LABEL_COL, score_cols, ["fold"]
    )
    return comparison.select_study(fold_metrics, *score_cols)


def find_best_fold(spark: SparkSession, data_dir: str) -> int:
    """Return the fold where the released model has the highest ROC AUC, breaking ties by lowest fold number."""
    fold_metrics = ranking.ranking_metrics(
        read_backtest(spark, data_dir), LABEL_COL, RELEASED_SCORE, ["fold"]
    )
    best_row = fold_metrics.orderBy(desc_nulls_last("roc_auc"), "fold").first()
    if best_row is None:
        raise ValueError(
            f"backtest_scores in {data_dir} has no rows to choose a fold by"
        )
    return best_row.fold


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score's ROC AUC within 0.001 and average precision within 0.005, usually without a full sort."""
    estimates = ranking.approx_ranking_metrics(
        read_backtest(spark, data_dir), LABEL_COL, ALL_SCORES
    )
    return fill_missing_score_rows(estimates, ALL_SCORES).fillna(
        0, ["n_rows", "n_defaults"]
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete ROC curve of the released model."""
    return ranking.roc_curve(read_backtest(spark, data_dir), LABEL_COL, RELEASED_SCORE)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete precision-recall curve of the released model."""
    return ranking.pr_curve(read_backtest(spark, data_dir), LABEL_COL, RELEASED_SCORE)


def extreme_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-scored clients as examples for model explanation."""
    cases_df = top_and_bottom_k(
        read_backtest(spark, data_dir), col(RELEASED_SCORE), 1, CLIENT_ID_COL
    )
    return cases_df.select(
        col("tail").alias("case_kind"), CLIENT_ID_COL, RELEASED_SCORE, LABEL_COL
    )
