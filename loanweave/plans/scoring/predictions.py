"""Batch scoring and diagnostics for stored models that take raw application columns."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from loanweave.modelling.replay import metrics_by_round
from loanweave.modelling.scoring import mean_probability, out_of_fold_probability
from loanweave.modelling.stopping import METRICS, best_rounds
from loanweave.modelling.store import RECORD_FILE, ReleaseError
from loanweave.modelling.trees import (
    FULL_MODEL,
    NODE_TABLE,
    TreeModel,
    get_fold_models,
    load_models,
)
from loanweave.modelling.validation import Budget
from loanweave.operators.calibration import Calibrator
from loanweave.operators.ranking import performance_by_group, score_agreement
from loanweave.plans.applicants import read_split, read_splits, union_splits
from loanweave.plans.evaluation.backtest import RELEASED_SCORE, read_backtest
from loanweave.sources import files
from loanweave.sources.schemas import CLIENT_ID_COL, LABEL_COL, SPLIT_COL
from loanweave.sources.scratch import materialize, new_scratch_path
from loanweave.sources.tables import (
    read_table,
    create_local_table,
    write_table,
    write_tables,
)

PREDICTION_COL = "predicted_proba"
OOF_PREDICTIONS_TABLE = "oof_predictions"


def stored_models(spark: SparkSession, folder: str) -> dict[int, TreeModel]:
    """Load the models in a directory's node table, keyed by fold. They must be trained on raw application columns."""
    if files.exists(spark, files.join(folder, RECORD_FILE)):
        raise ReleaseError(
            f"The models in {folder} were trained on cleaned features and cannot take raw columns; "
            "use the command score-new, or score_new_applicants, with a published release"
        )
    return load_models(read_table(spark, folder, NODE_TABLE))


def _score_with_ensemble_and_full_model(
    applicants_df: DataFrame, models: Mapping[int, TreeModel]
) -> DataFrame:
    return applicants_df.select(
        CLIENT_ID_COL,
        mean_probability(*get_fold_models(models).values()).alias("ensemble"),
        mean_probability(models[FULL_MODEL]).alias("full"),
    )


def write_oof_predictions(
    train: DataFrame, models: Mapping[int, TreeModel], output_dir: str
) -> DataFrame:
    """Compute out-of-fold predictions using each row's `fold` column, and overwrite the oof_predictions table."""
    scored_df = train.select(
        CLIENT_ID_COL,
        LABEL_COL,
        "fold",
        out_of_fold_probability(models).alias(PREDICTION_COL),
    )
    return write_table(scored_df, output_dir, OOF_PREDICTIONS_TABLE)


def compute_calibrated_scores(
    applicants_df: DataFrame, models: Mapping[int, TreeModel], calibrator: Calibrator
) -> DataFrame:
    """Return each applicant's raw and calibrated probabilities from the fold ensemble and the full model."""
    return _score_with_ensemble_and_full_model(applicants_df, models).select(
        CLIENT_ID_COL,
        col("ensemble").alias("ensemble_raw"),
        calibrator.apply("ensemble").alias("ensemble_calibrated"),
        col("full").alias("full_raw"),
        calibrator.apply("full").alias("full_calibrated"),
    )


def write_test_predictions(
    applicants_df: DataFrame,
    models: Mapping[int, TreeModel],
    calibrator: Calibrator,
    output_dir: str,
) -> DataFrame:
    """Score applicants once, overwrite the three test prediction tables, and return the calibrated table."""
    calibrated_df = write_table(
        compute_calibrated_scores(applicants_df, models, calibrator),
        output_dir,
        "test_predictions_calibrated",
    )
    raw_tables = {
        "test_predictions": calibrated_df.select(
            CLIENT_ID_COL, col("ensemble_raw").alias(PREDICTION_COL)
        ),
        "test_predictions_full": calibrated_df.select(
            CLIENT_ID_COL, col("full_raw").alias(PREDICTION_COL)
        ),
    }
    write_tables(applicants_df.sparkSession, raw_tables, output_dir)
    return calibrated_df


def export_calibrated_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test split, apply a calibrator fitted on the backtest, and write the prediction tables."""
    models = stored_models(spark, data_dir)
    applicants_df = read_split(spark, data_dir, "test")
    calibrator = Calibrator.fit(
        read_backtest(spark, data_dir), LABEL_COL, RELEASED_SCORE
    )
    return write_test_predictions(
        applicants_df,
        models,
        calibrator,
        output_dir or new_scratch_path(spark, "predictions"),
    )


def ensemble_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's probability of default, averaged over the fold models."""
    ensemble_score = mean_probability(
        *get_fold_models(stored_models(spark, data_dir)).values()
    )
    return union_splits(read_splits(spark, data_dir)).select(
        SPLIT_COL, CLIENT_ID_COL, ensemble_score.alias(PREDICTION_COL)
    )


def ensemble_full_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores on the test split to check whether the full model can replace the fold ensemble."""
    scores_df = _score_with_ensemble_and_full_model(
        read_split(spark, data_dir, "test"), stored_models(spark, data_dir)
    )
    return score_agreement(scores_df, "ensemble", "full")


def performance_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full model's ranking metrics and error rates per gender code, as a fairness check."""
    score = mean_probability(stored_models(spark, data_dir)[FULL_MODEL]).alias(
        PREDICTION_COL
    )
    # Materialize the scores first, because ranking a large table scans it three times.
    scored_df = materialize(
        read_split(spark, data_dir, "train").select("code_gender", LABEL_COL, score),
        "scores",
    )
    return performance_by_group(scored_df, LABEL_COL, PREDICTION_COL, "code_gender")


def early_stopping_rounds(
    spark: SparkSession, data_dir: str, patience: int = Budget.search_patience
) -> DataFrame:
    """Simulate early stopping on the current train split and return the best and stopping rounds per fold and metric."""
    models = get_fold_models(stored_models(spark, data_dir))
    stack_args = ", ".join(
        f"'{metric}', {column}" for metric, column in METRICS.items()
    )
    curves_df = metrics_by_round(
        read_split(spark, data_dir, "train"), list(models.values()), LABEL_COL
    ).select(
        lit(list(models))[col("model")].alias("fold"),
        "round",
        expr(f"stack({len(METRICS)}, {stack_args})").alias("metric", "value"),
    )
    has_best_value = col("best.value").isNotNull()
    keys_df = create_local_table(
        spark, product(models, METRICS), "fold int, metric string"
    )
    return keys_df.join(
        best_rounds(curves_df, "value", patience, keys_df.columns),
        keys_df.columns,
        "left",
    ).select(
        "fold",
        "metric",
        when(has_best_value, col("best.round")).alias("best_round"),
        col("best.value").alias("best_value"),
        when(has_best_value, col("stopped_round")).alias("stopped_round"),
    )
