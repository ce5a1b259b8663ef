"""Test that trained models convert correctly from MLlib, have no holdout leakage and learn the signal."""

from dataclasses import replace

import pytest

from loanweave.modelling import trees
from loanweave.modelling.tuning import search_history
from loanweave.operators.ranking import ranking_metrics
from loanweave.sources.tables import read_table, create_local_table
from tests.support import rows


@pytest.fixture(scope="module")
def labelled(spark):
    """Return an imbalanced dataset with two features whose sum determines the label, plus one noise feature."""
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in ("a", "b", "noise")
    ]
    return spark.range(900).selectExpr("id", *feature_exprs, "int(a + b > 1.4) AS y")


def test_search_history_skips_failed_trials_and_flags_earliest_best_trial(spark):
    trials = [
        ("s", trial_id, value)
        for trial_id, value in enumerate([None, 0.7, None, 0.9, 0.9])
    ] + [("failed", 0, None)]
    history_df = search_history(
        create_local_table(spark, trials, "study string, trial int, trial_value double")
    )
    assert [row[-2:] for row in rows(history_df)] == [
        (None, False),
        (None, False),
        (0.7, False),
        (0.7, False),
        (0.9, True),
        (0.9, False),
    ]
