"""Tests for the quality and language classifiers: held-out accuracy and edge-case handling."""

import zlib

import numpy as np
import pytest

from loanweave.llm import reports
from loanweave.llm.additive_model import AdditiveModel, BoostingConfig
from loanweave.llm.language import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_language,
)
from loanweave.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    filter_by_quality_score,
    measure_text,
    quality_score,
)
from loanweave.llm.recurrent import PADDING, Network
from loanweave.sources.tables import read_table, create_local_table
from tests.llm.samples import make_documents_df, generate_text, with_conflicting_columns
from tests.support import collect_by_key, get_physical_plan, rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    interaction_model, baseline_model = (
        AdditiveModel.fit(features[:2000], labels[:2000], BoostingConfig(20, n_pairs=n))
        for n in (1, 0)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        (interaction_model.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95
    assert (
        (baseline_model.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() < 0.6


def test_text_features_are_computed_without_truncation():
    features = dict(
        zip(
            FEATURE_NAMES, measure_text(b"word " * 50_000 + b"#" * 250_000), strict=True
        )
    )
    assert (features["symbols"], features["distinct_words"]) == (0.5, 2 / 50_001)
    assert not measure_text(b"").any()


def test_quality_model_handles_dirty_labels_and_scores_every_row(spark):
    # Synthetic mix of prose and junk text.
    texts = [
        (
            generate_text(n, 40 + n)
            if n % 3
            else f"{generate_text(n, 1)}!! ".upper() * (40 + n)
        )
        for n in range(90)
    ]
    docs_df = make_documents_df(
        spark,
        [*enumerate(texts), (1, texts[1]), (None, texts[2]), (100, None), (101, "")],
    )
    valid_labels = [(n, int(n % 3 > 0)) for n in range(70)]
    labels_df = create_local_table(
        spark,
        [*valid_labels, (1, 1), (2, None), (None, 0), (4, 7), (999, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs_df, labels_df, max_training_rows=60)
    assert all(
        0 <= score <= 1 for (score,) in rows(docs_df.select(quality_score(model)))
    )
    filtered_df = filter_by_quality_score(docs_df.filter("text != ''"), model)
    assert rows(filtered_df) == rows(
        docs_df.filter("text != '' AND NOT doc_id % 3 <=> 0")
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_quality_filter_keeps_all_documents_without_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), create_local_table(spark, [], LABELS_SCHEMA)
    )
    assert (
        filter_by_quality_score(
            make_documents_df(spark, [(1, "a"), (2, None)]), model
        ).count()
        == 2
    )
    assert filter_by_quality_score(make_documents_df(spark, []), model).count() == 0


def test_quality_model_held_out_accuracy(spark, data_dir):
    scores_df = reports.quality_scores(spark, data_dir)
    assert get_physical_plan(scores_df).count("ArrowEvalPython") == 1
    predictions = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean([row.predicted == row.quality for row in predictions if row.held_out])
        > 0.97
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(weights.astype(float) for weights in Network.untrained(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (7, 3))
    labels = np.array([2, 0, 1])
    symbols[4:, 1] = PADDING

    def loss(net):
        return -np.log(
            net.probabilities(symbols)[:, labels, np.arange(3)][symbols != PADDING]
        ).mean()

    for name, grad in network.gradient(symbols, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=grad.shape) * (grad != 0)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (
            (loss_plus - loss_minus) / 2
            == pytest.approx((grad * step).sum(), rel=1e-4)
            != 0
        )


def test_predictions_are_independent_of_batching():
    model = LanguageModel(["a", "b"], Network.untrained(2, 8, np.random.default_rng(2)))
    texts = [b"x", b"", generate_text(1, 30_000).encode(), b"y" * 128]
    unbatched = np.concatenate([model.probabilities([text]) for text in texts])
    assert model.probabilities(texts) == pytest.approx(unbatched, abs=1e-5)
    assert unbatched.sum(axis=1) == pytest.approx([1, 0, 1, 1], abs=1e-5)


def test_language_id_uses_full_text_and_is_undetermined_without_letters(spark):
    alphabets = {"low": "abcdefghij", "high": "ghijklmnöp"}
    train_data = [
        (generate_text(n, 60, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(20)
    ]
    train_data = create_local_table(
        spark,
        [*train_data, (None, "low"), ("12", "digits"), ("abc", None)],
        "text string, lang string",
    )
    model = fit_language_model(
        train_data, training=TrainingConfig(steps=40, batch_size=16)
    )
    assert model.languages == ["high", "low"]

    mostly_high = f"{generate_text(77, 3000, alphabets['low'])} {generate_text(78, 30_000, alphabets['high'])}"
    texts = [
        mostly_high,
        generate_text(79, 9, alphabets["low"]),
        None,
        "",
        "12 + 3 = 15 🙂",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "score"
    )
    actual = collect_by_key(identify_language(docs_df, model), "doc_id")
    assert [actual[i].lang_pred for i in range(5)] == [
        "high",
        "low",
        "und",
        "und",
        "und",
    ]
    assert (
        actual[0].score > 0.7 and actual[4].score == 0 and actual[0].best == "own best"
    )
    assert identify_language(docs_df.limit(0), model).count() == 0
    assert set(
        rows(
            identify_language(docs_df, fit_language_model(train_data.limit(0))),
            "lang_pred",
        )
    ) == {("und",)}


def test_language_model_held_out_accuracy(spark, data_dir):
    predictions_df = reports.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out = rows(predictions_df.filter("held_out"), "doc_id", "lang", "lang_pred")
    assert [row[0] for row in held_out] == [
        n for n in range(1000) if zlib.crc32(str(n).encode()) % 5 == 0
    ]
    assert np.mean([label == prediction for _, label, prediction in held_out]) > 0.98
