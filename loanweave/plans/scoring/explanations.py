"""Feature importance and per-applicant SHAP explanations for the stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanweave.concurrency import run_concurrently
from loanweave.modelling import importance, shapley
from loanweave.modelling.scoring import mean_probability
from loanweave.modelling.trees import NODE_TABLE, TreeModel
from loanweave.operators.relational import semi_join
from loanweave.plans.applicants import read_split
from loanweave.plans.evaluation.backtest import (
    RELEASED_SCORE,
    find_best_fold,
    read_backtest,
)
from loanweave.plans.scoring.predictions import PREDICTION_COL, stored_models
from loanweave.sources.schemas import CLIENT_ID_COL, LABEL_COL
from loanweave.sources.scratch import materialize, new_scratch_path
from loanweave.sources.tables import read_table, write_table


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fold models' features by split count and gain, with a warning if one feature dominates."""
    return importance.feature_importance(read_table(spark, data_dir, NODE_TABLE))


def importance_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistent feature importance is across the fold models."""
    return importance.importance_stability(read_table(spark, data_dir, NODE_TABLE))


def _load_best_fold_model(spark: SparkSession, data_dir: str) -> tuple[int, TreeModel]:
    models, fold = run_concurrently(
        spark,
        lambda: stored_models(spark, data_dir),
        lambda: find_best_fold(spark, data_dir),
    )
    return fold, models[fold]


def shapley_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the best fold model's SHAP values, in log-odds, per labelled applicant and feature."""
    fold, model = _load_best_fold_model(spark, data_dir)
    attributions_df = shapley.attributions(
        read_split(spark, data_dir, "train"), model, CLIENT_ID_COL
    ).select(
        CLIENT_ID_COL,
        "feature",
        lit(fold).alias("fold"),
        "feature_value",
        "attribution",
        "base_value",
    )
    return write_table(
        attributions_df,
        output_dir or new_scratch_path(spark, "attributions"),
        "attributions",
    )


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value under the best fold model."""
    _, model = _load_best_fold_model(spark, data_dir)
    return shapley.attribution_importance(
        shapley.attributions(read_split(spark, data_dir, "train"), model, CLIENT_ID_COL)
    )


def applicant_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top feature contributions to each test applicant's score, plus the sum of the rest."""
    _, model = _load_best_fold_model(spark, data_dir)
    return shapley.explain_rows(
        read_split(spark, data_dir, "test"), model, CLIENT_ID_COL
    )


def extreme_case_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the best fold model's scores for the highest-risk and lowest-risk labelled applicants."""
    _, model = _load_best_fold_model(spark, data_dir)
    train_df = read_split(spark, data_dir, "train")
    scored_df = materialize(
        train_df.select(
            CLIENT_ID_COL, LABEL_COL, mean_probability(model).alias(PREDICTION_COL)
        ),
        "scores",
    )
    return shapley.explain_extremes(
        train_df, scored_df, PREDICTION_COL, model, CLIENT_ID_COL
    )


def backtest_case_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the backtest clients with the highest and lowest out-of-fold scores, using the best fold model.

    Explanations require the application's features, so clients without an application record are excluded.
    """
    _, model = _load_best_fold_model(spark, data_dir)
    applications_df = read_table(spark, data_dir, "backtest_applications")
    scores_df = read_backtest(spark, data_dir).select(
        CLIENT_ID_COL, LABEL_COL, RELEASED_SCORE
    )
    matched_scores_df = semi_join(scores_df, applications_df, CLIENT_ID_COL)
    return shapley.explain_extremes(
        applications_df, matched_scores_df, RELEASED_SCORE, model, CLIENT_ID_COL
    )
