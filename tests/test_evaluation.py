"""Test ranking metrics, thresholds and calibration on hand-computed and edge-case scores."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from loanweave.operators import ranking
from loanweave.plans.evaluation import backtest
from loanweave.sources.tables import create_local_table
from tests.support import collect_by_key, rows


def make_scores_df(spark, *pairs):
    return create_local_table(spark, pairs, "y int, p double")


@pytest.fixture
def four_rows(spark):
    return make_scores_df(spark, (0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8))


def test_ties_get_half_credit_and_single_class_metrics_are_null(spark):
    df = create_local_table(
        spark,
        [("tied", 1, 0.5), *[("tied", 0, 0.5)] * 3, ("pure", 1, 0.2)],
        "g string, y int, p double",
    )
    assert rows(ranking.ranking_metrics(df, "y", "p", ["g"])) == [
        ("pure", 1, 1, None, None),
        ("tied", 4, 1, 0.5, 0.25),
    ]


def test_auc_matches_mllib(spark, data_dir):
    scores_df = backtest.read_backtest(spark, data_dir)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="raw_proba", labelCol="target", numBins=0
    )
    auc = ranking.ranking_metrics(scores_df, "target", "raw_proba").first().roc_auc
    assert auc == pytest.approx(evaluator.evaluate(scores_df))


def test_roc_and_pr_curves_without_positives(spark):
    df = make_scores_df(spark, (0, 0.2), (0, 0.2), (0, 0.9))
    assert rows(
        ranking.roc_curve(df, "y", "p"), "n_flagged", "threshold", "tpr", "fpr"
    ) == [
        (0, None, None, 0.0),
        (1, 0.9, None, 1 / 3),
        (3, 0.2, None, 1.0),
    ]
    assert rows(ranking.pr_curve(df, "y", "p"), "n_flagged", "precision", "recall") == [
        (0, 1, 0),
        (1, 0, 0),
        (3, 0, 0),
    ]


def test_approx_metrics_are_within_tolerance_even_for_narrow_score_range(
    spark, data_dir
):
    scores_df = backtest.read_backtest(spark, data_dir).selectExpr(
        "*", "0.25 + raw_proba * 1e-7 AS crowded"
    )
    score_cols = [*backtest.ALL_SCORES, "crowded"]
    exact = collect_by_key(
        ranking.metrics_by_score(scores_df, "target", score_cols), "score_name"
    )
    estimates = collect_by_key(
        ranking.approx_ranking_metrics(scores_df, "target", score_cols), "score_name"
    )
    assert estimates.keys() == exact.keys()
    for name, row in estimates.items():
        assert (row.n_rows, row.n_defaults) == (
            exact[name].n_rows,
            exact[name].n_defaults,
        )
        assert row.approx_auc == pytest.approx(exact[name].roc_auc, abs=0.001)
        assert row.approx_ap == pytest.approx(exact[name].avg_precision, abs=0.005)
