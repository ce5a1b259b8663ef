"""Tests for near-duplicate detection, checked against exact all-pairs Jaccard similarity of shingle sets."""

from fractions import Fraction

import numpy as np
import pytest

from loanweave.llm.minhash import (
    N_HASHES,
    SYMBOL,
    HammingIndex,
    shingle_set,
    signature,
    similar_sets,
)
from loanweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, replace_words, generate_text
from tests.support import rows


@pytest.mark.parametrize("radius", [0, 1, 2, 41, 48])
def test_signatures_within_hamming_radius_share_a_bucket_key(radius):
    rng = np.random.default_rng(radius)
    index = HammingIndex(radius)
    signatures = rng.integers(0, 2**16, (500, N_HASHES)).astype(SYMBOL)
    flip_mask = rng.permuted(np.tile(np.arange(N_HASHES) < radius, (500, 1)), axis=1)
    flip_mask[0] = np.diff(np.arange(N_HASHES + 1) * radius // N_HASHES) > 0
    assert (
        (index.keys(signatures) == index.keys(signatures ^ flip_mask)).any(axis=1).all()
    )
    assert not (index.keys(signatures) == index.keys(signatures ^ 1)).any()


def test_signature_distances_are_binomial_and_within_radius():
    distances = []
    for seed in range(400):
        words = generate_text(seed, 204).encode().split()
        sig_a, sig_b = (
            np.frombuffer(signature(shingle_set(b" ".join(words[:n]))), SYMBOL)
            for n in (204, 174)
        )
        distances.append(np.count_nonzero(sig_a != sig_b))
    assert np.mean(distances) == pytest.approx(0.15 * N_HASHES, rel=0.04)
    assert np.var(distances) == pytest.approx(0.15 * 0.85 * N_HASHES, rel=0.25)
    assert max(distances) <= HammingIndex.for_similarity(0.85, 1e-6).radius


def test_jaccard_similarity_is_exact_for_large_sets():
    sets = [
        np.arange(start, end, dtype=np.uint64).tobytes()
        for start, end in ((0, 10_000), (0, 8500), (1, 8500))
    ]
    assert similar_sets(sets[:1], sets, Fraction(85, 100)).tolist() == [
        [True, True, False]
    ]


def test_groups_match_brute_force(spark, either_plan):
    base_text = generate_text(1, 200)
    words = generate_text(2, 104).split()
    passage = generate_text(3, 150)
    texts = [
        *(" ".join(words[:n]) for n in (104, 89)),
        *(" ".join(generate_text(4, 104).split()[:n]) for n in (104, 88)),
        *(
            replace_words(base_text, *range(5, 5 + 10 * n_edits, 10))
            for n_edits in range(0, 18, 3)
        ),
        *(replace_words(generate_text(5, 150), i) for i in range(10)),
        *(f"{passage} {generate_text(10 + i, 8 + 2 * i)}" for i in range(6)),
        *[generate_text(6, 50)] * 15,
        *(generate_text(7, 20_000), replace_words(generate_text(7, 20_000), 9)),
        *(
            None,
            None,
            "",
            " \t\n",
            "One two",
            "one\x0bTWO ",
            "one two three",
            "É a",
            "é a",
            "a\u00a0b",
            "a b",
        ),
    ]
    texts_by_id = {1000 - 7 * i: text for i, text in enumerate(texts)}
    roots = brute_force.text_components(texts_by_id, 85)
    assert roots[1000] == roots[993] and roots[986] != roots[979]
    expected = sorted(
        (doc_id, len(brute_force.shingles(texts_by_id[doc_id])), root, doc_id == root)
        for doc_id, root in roots.items()
    )
    assert (
        rows(
            near_duplicate_groups(
                make_documents_df(spark, texts_by_id.items()), similarity=0.85
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    expected = [(None, text_c), (2, text_a), (2, text_b), (8, None), (9, "")]
    docs_df = make_documents_df(
        spark,
        [
            *expected,
            (2, text_a),
            (None, text_a),
            (5, replace_words(text_a, 3)),
            (None, text_c),
        ],
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert rows(result_df) == rows(make_documents_df(spark, expected))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
