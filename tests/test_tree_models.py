"""Test scoring, early stopping and Shapley values against brute-force reference implementations."""

import math
import random
from itertools import combinations

import pytest

from loanweave.modelling import trees
from loanweave.modelling.trees import Node, TreeModel, load_models, to_node_table
from loanweave.plans.applicants import read_split
from loanweave.plans.evaluation.backtest import find_best_fold, read_backtest
from loanweave.plans.scoring import explanations
from loanweave.plans.scoring.predictions import performance_by_gender, stored_models
from loanweave.plans.sql_definitions import load_sql_definitions
from loanweave.sources.tables import read_table, create_local_table
from tests.support import rows, run_sql

FEATURES = ["a", "b", "c", "d", "e", "f"]


def make_random_tree(rng, depth, node_id=1, cover=4096):
    if depth == 0 or cover < 2 or rng.random() < 0.15:
        return {node_id: Node(None, 0.0, False, 0.0, cover, rng.gauss(0, 1))}
    split_node = Node(
        rng.choice(FEATURES),
        rng.choice([-1.0, 0.0, 1.0]),
        rng.random() < 0.5,
        1.0,
        cover,
        0.0,
    )
    left_cover = rng.randint(1, cover - 1)
    left_subtree = make_random_tree(rng, depth - 1, 2 * node_id, left_cover)
    return (
        {node_id: split_node}
        | left_subtree
        | make_random_tree(rng, depth - 1, 2 * node_id + 1, cover - left_cover)
    )


def expected_leaf_value(tree, row, known_features, node_id=1):
    """Return the cover-weighted expected leaf value, conditioned on the row's values for `known_features`."""
    node = tree[node_id]
    if node.feature is None:
        return node.node_value
    children = (2 * node_id, 2 * node_id + 1)
    if node.feature not in known_features:
        return sum(
            tree[child].cover
            / node.cover
            * expected_leaf_value(tree, row, known_features, child)
            for child in children
        )
    goes_left = (
        node.missing_left
        if row[node.feature] is None
        else row[node.feature] <= node.threshold
    )
    return expected_leaf_value(
        tree, row, known_features, children[0 if goes_left else 1]
    )


def reference_margin(model, row):
    return sum(expected_leaf_value(tree, row, row.keys()) for tree in model.trees)


def reference_shapley(model, row):
    shapley_values = dict.fromkeys(model.features, 0.0)
    for tree in model.trees:
        tree_features = set(TreeModel((tree,)).features)
        for feature in tree_features:
            for size in range(len(tree_features)):
                for subset in combinations(tree_features - {feature}, size):
                    contribution = expected_leaf_value(
                        tree, row, {feature, *subset}
                    ) - expected_leaf_value(tree, row, subset)
                    shapley_values[feature] += contribution / (
                        len(tree_features) * math.comb(len(tree_features) - 1, size)
                    )
    return shapley_values


@pytest.fixture(scope="module")
def model():
    rng = random.Random(11)
    return TreeModel(tuple(make_random_tree(rng, depth) for depth in (0, 1, 3, 7, 7)))


@pytest.fixture(scope="module")
def records():
    rng = random.Random(12)
    values = [None, -math.inf, -1.0, -0.5, 0.0, 0.5, 1.0, math.inf]
    return [
        {"id": n, **{name: rng.choice(values) for name in FEATURES}} for n in range(20)
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    ddl = ", ".join(["id int", *(f"{name} double" for name in FEATURES)])
    return create_local_table(
        spark, [list(record.values()) for record in records], ddl
    ).coalesce(2)


def test_models_round_trip_through_node_table(spark, model):
    models = {-1: model, 0: model.first(2)}
    assert load_models(to_node_table(spark, models).repartition(3)) == models


def test_performance_by_gender_scores_each_row_once(
    spark, tiny_dir, either_plan, monkeypatch
):
    n_scored = spark.sparkContext.accumulator(0)
    original_margins = TreeModel.margins

    def margins_spy(self, columns, n_rows):
        n_scored.add(n_rows)
        return original_margins(self, columns, n_rows)

    spy_model_cls = type("Counting", (TreeModel,), {"margins": margins_spy})
    monkeypatch.setattr(trees, "TreeModel", spy_model_cls)
    assert performance_by_gender(spark, tiny_dir).collect()
    assert n_scored.value == 120


def test_stored_explanations_use_best_fold_and_match_reference(
    spark, tiny_dir, tmp_path
):
    fold_metrics = (
        run_sql(load_sql_definitions()["fold_stability"], tiny_dir)
        .to_pandas()
        .query("score_name == 'raw_proba'")
    )
    best_fold = fold_metrics.sort_values(
        ["roc_auc", "fold"], ascending=[False, True]
    ).fold.iloc[0]
    stored_model = stored_models(spark, tiny_dir)[best_fold]

    attributions = explanations.shapley_attributions(
        spark, tiny_dir, str(tmp_path)
    ).toPandas()
    assert set(attributions.fold) == {best_fold}
    assert len(attributions) == 120 * len(stored_model.features)
    for applicant in read_split(spark, tiny_dir, "train").take(3):
        actual = (
            attributions[attributions.sk_id_curr == applicant.sk_id_curr]
            .set_index("feature")
            .attribution
        )
        assert actual.to_dict() == pytest.approx(
            reference_shapley(stored_model, applicant.asDict())
        )

    mean_abs_shap = (
        attributions.attribution.abs()
        .groupby(attributions.feature)
        .mean()
        .sort_values(ascending=False)
    )
    ranked_features = rows(
        explanations.shapley_importance(spark, tiny_dir), "importance_rank", "feature"
    )
    assert ranked_features == list(enumerate(mean_abs_shap.index, 1))

    by_applicant = (
        explanations.applicant_explanations(spark, tiny_dir)
        .toPandas()
        .groupby("sk_id_curr")
    )
    test_applicants = read_split(spark, tiny_dir, "test").collect()
    margins = {
        row.sk_id_curr: reference_margin(stored_model, row.asDict())
        for row in test_applicants
    }
    assert (
        by_applicant.attribution.sum() + by_applicant.base_value.first()
    ).to_dict() == pytest.approx(margins)
    assert set(by_applicant.size()) == {15}


def test_extreme_cases_have_highest_and_lowest_margins(spark, tiny_dir):
    stored_model = stored_models(spark, tiny_dir)[find_best_fold(spark, tiny_dir)]
    applicants = read_split(spark, tiny_dir, "train").orderBy("sk_id_curr").collect()
    margins = {
        row.sk_id_curr: reference_margin(stored_model, row.asDict())
        for row in applicants
    }
    cases = (
        explanations.extreme_case_explanations(spark, tiny_dir)
        .toPandas()
        .groupby(["case_kind", "sk_id_curr"])
    )
    expected_ids = {
        "highest": max(margins, key=margins.get),
        "lowest": min(margins, key=margins.get),
    }
    assert (
        cases.attribution.sum() + cases.base_value.first()
    ).to_dict() == pytest.approx(
        {
            (kind, applicant_id): margins[applicant_id]
            for kind, applicant_id in expected_ids.items()
        }
    )


def test_backtest_cases_are_selected_by_score_and_explained_by_best_model(
    spark, tiny_dir
):
    stored_model = stored_models(spark, tiny_dir)[find_best_fold(spark, tiny_dir)]
    applicants = read_table(spark, tiny_dir, "backtest_applications").join(
        read_backtest(spark, tiny_dir), "sk_id_curr"
    )
    applicants = applicants.orderBy("sk_id_curr").collect()
    extreme_rows = [
        select_fn(applicants, key=lambda row: row.raw_proba) for select_fn in (max, min)
    ]
    cases = (
        explanations.backtest_case_explanations(spark, tiny_dir)
        .toPandas()
        .groupby("sk_id_curr")
    )
    assert (
        cases.attribution.sum() + cases.base_value.first()
    ).to_dict() == pytest.approx(
        {
            row.sk_id_curr: reference_margin(stored_model, row.asDict())
            for row in extreme_rows
        }
    )
