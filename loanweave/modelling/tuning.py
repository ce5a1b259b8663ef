"""Seeded hyperparameter searches, one for ROC AUC ('auc') and one for average precision ('ap').

Both studies share the same random startup trials, which are cross-validated once and scored on both metrics.
Each study then samples random neighbours of its own best trial.
"""

import logging
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number

from loanweave.concurrency import map_concurrently
from loanweave.modelling.boosting import BoostingParams, TrainingSet
from loanweave.modelling.stopping import METRICS
from loanweave.modelling.trees import ModelsTooLarge
from loanweave.modelling.validation import Budget, CrossValidation, cross_validate
from loanweave.sources.tables import create_local_table

log = logging.getLogger(__name__)

_STARTUP_TRIALS = 10
_NEIGHBOUR_DISTANCE = 0.15

# Names and SQL types of the hyperparameter columns in the trial table.
_PARAMETER_TYPES = {
    "learning_rate": "double",
    "num_leaves": "int",
    "max_depth": "int",
    "min_child_samples": "int",
    "reg_alpha": "double",
    "reg_lambda": "double",
    "feature_share": "double",
    "row_share": "double",
    "min_split_gain": "double",
}


@dataclass(frozen=True)
class Range:
    """Search range of a hyperparameter. Integer bounds produce integer values."""

    low: float
    high: float
    logarithmic: bool = False

    def at(self, fraction: float) -> float:
        """Map a `fraction` in [0, 1] to a value in the range."""
        if isinstance(self.low, int):
            return min(self.low + int(fraction * (self.high - self.low + 1)), self.high)
        if self.logarithmic:
            return min(self.low * (self.high / self.low) ** fraction, self.high)
        return self.low + fraction * (self.high - self.low)


# Default search range for each hyperparameter.
SEARCH_SPACE = {
    "learning_rate": Range(0.01, 0.1, logarithmic=True),
    "max_depth": Range(3, 12),
    "min_child_samples": Range(10, 100),
    "feature_share": Range(0.5, 1.0),
    "row_share": Range(0.5, 1.0),
    "min_split_gain": Range(0.0, 1.0),
}

# A point in the search space, with each hyperparameter normalized to [0, 1].
Point = Mapping[str, float]


@dataclass
class Study:
    """Trial history of one search. A score is None if the metric is undefined or a single model is too large."""

    metric: str
    trials: list[tuple[BoostingParams, float | None]] = field(default_factory=list)
    best: CrossValidation | None = None
    best_point: Point | None = None

    def record(self, point: Point, cv_result: CrossValidation) -> None:
        """Record a trial, retaining its trees only if it is the best so far."""
        score = cv_result.mean(self.metric)
        log.info(
            "Study %s, trial %d: %s with %s",
            self.metric,
            len(self.trials),
            score,
            cv_result.params,
        )
        self.trials.append((cv_result.params, score))
        if score is not None and (
            self.best is None or score > self.best.mean(self.metric)
        ):
            self.best, self.best_point = cv_result, point


def tune(
    data: TrainingSet,
    budget: Budget = Budget(),
    space: Mapping[str, Range] = SEARCH_SPACE,
) -> dict[str, Study]:
    """Run both studies on the same folds. Every trial uses ROC AUC for early stopping."""
    rng = random.Random(data.seed)
    studies = {metric: Study(metric) for metric in METRICS}

    def sample_point(centre: Point | None) -> Point:
        if centre is None:
            return {name: rng.random() for name in space}
        return {
            name: min(max(rng.gauss(mean, _NEIGHBOUR_DISTANCE), 0.0), 1.0)
            for name, mean in centre.items()
        }

    def run_trial(params: BoostingParams) -> CrossValidation:
        try:
            return cross_validate(data, [params], budget.for_trial())[0]
        except ModelsTooLarge as error:
            log.warning("The trial with %s failed: %s", params, error)
            return CrossValidation(params, [])

    def evaluate_points(points: Sequence[Point]) -> list[tuple[Point, CrossValidation]]:
        candidates = [
            BoostingParams(**{name: space[name].at(point[name]) for name in space})
            for point in points
        ]
        cv_results = map_concurrently(
            data.rows.sparkSession, run_trial, set(candidates)
        )
        return [
            (point, cv_results[params]) for point, params in zip(points, candidates)
        ]

    n_startup = min(_STARTUP_TRIALS, math.ceil(budget.trials / 2))
    # Run two trials at a time to keep the cluster busy while limiting the trees held in memory and sent to tasks.
    for start in range(0, n_startup, 2):
        for trial in evaluate_points(
            [sample_point(None) for _ in range(start, min(start + 2, n_startup))]
        ):
            for study in studies.values():
                study.record(*trial)
    for _ in range(n_startup, budget.trials):
        trials = evaluate_points(
            [sample_point(study.best_point) for study in studies.values()]
        )
        for study, trial in zip(studies.values(), trials):
            study.record(*trial)
    return studies


def trial_table(spark: SparkSession, studies: Mapping[str, Study]) -> DataFrame:
    """Return one row per study and trial. num_leaves, reg_alpha and reg_lambda are null as the learner lacks them."""
    rows = [
        (name, trial_number, *map(asdict(params).get, _PARAMETER_TYPES), score)
        for name, study in studies.items()
        for trial_number, (params, score) in enumerate(study.trials)
    ]
    param_schema = ", ".join(
        f"{name} {column_type}" for name, column_type in _PARAMETER_TYPES.items()
    )
    return create_local_table(
        spark, rows, f"study string, trial int, {param_schema}, trial_value double"
    )


def search_history(trials_df: DataFrame) -> DataFrame:
    """Add each study's running best score, ignoring failed trials, and flag its best trial (earliest on a tie)."""
    study_window = Window.partitionBy("study")
    running_window = study_window.orderBy("trial").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank = row_number().over(
        study_window.orderBy(desc_nulls_last("trial_value"), "trial")
    )
    return trials_df.withColumns(
        {
            "best_so_far": F.max("trial_value").over(running_window),
            "is_best": (rank == 1) & col("trial_value").isNotNull(),
        }
    )
