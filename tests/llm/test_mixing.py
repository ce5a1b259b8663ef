"""Tests for data mixing: hand-computed targets, shard quota sums and distribution, and output word counts."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from loanweave.llm.mixing import MixConfig, mix_documents, plan_mix, shard_quota
from loanweave.llm.reports import TRAINING_MIX
from loanweave.sources.tables import create_local_table
from tests.llm.brute_force import split_words
from tests.llm.samples import generate_text, with_conflicting_columns

MIX = replace(TRAINING_MIX, block_words=30, blocks_per_shard=60)
SOURCES = ["Z", "a", "a", "a", "é", "é", None]
DATA = [
    *(
        (doc_id, generate_text(doc_id, 1 + doc_id % 23), SOURCES[doc_id % 7])
        for doc_id in range(700)
    ),
    *[(800, "one\x0btwo\u00a0still  three\n", "é")] * 40,
    *((None, generate_text(1, 5), "a"), (None, None, "a"), (801, " ", "wordless")),
]


def make_source_documents_df(spark, data):
    df = create_local_table(spark, data, "doc_id bigint, text string, source string")
    return with_conflicting_columns(df, "size", "shard", "draw")


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"b": 100, None: 1000, "a": 10, "c": 1000}
    assert TRAINING_MIX.targets(sizes) == {"a": 20, "b": 200, "c": 945, None: 2000}
    assert MixConfig({"a": 1, "b": 3}).targets(
        {"a": 50, "b": 50, "unweighted": 20}
    ) == {"a": 30, "b": 90, "unweighted": 0}


def test_shard_quotas_sum_exactly_and_match_random_shuffle_variance():
    block_counts = np.array([30_000, 0, 7, 60_000])
    offsets, quotas = map(
        np.array,
        zip(*(shard_quota(block_counts, 301, shard, seed=1) for shard in range(301))),
    )
    assert (quotas.sum(axis=0) == block_counts).all()
    assert (offsets == quotas.cumsum(axis=0) - quotas).all()
    assert set(quotas.sum(axis=1)) == {299, 300}
    assert quotas[:, 0].var() == pytest.approx(299 * (1 / 3) * (2 / 3), rel=0.25)


def test_each_source_is_within_half_a_document_of_its_target(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr("loanweave.llm.mixing._TWINS_AT_ONCE", 16)
    plan = plan_mix(make_source_documents_df(spark, DATA), MIX).collect()
    assert Counter(row[:2] for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in DATA
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    source_by_id = {doc_id: source for doc_id, _, source in DATA}
    sizes = Counter()
    sampled_words = Counter()
    for row in plan:
        sizes[source_by_id[row.doc_id]] += row.size
        sampled_words[source_by_id[row.doc_id]] += row.taken
    targets = MIX.targets(sizes)
    assert all(
        (row.source_size, row.target)
        == (sizes[s := source_by_id[row.doc_id]], targets[s])
        for row in plan
    )
    assert dict(sampled_words) == pytest.approx(targets, abs=23 / 2)

    docs_df = make_source_documents_df(spark, DATA[::-1]).repartition(3)
    mixed = mix_documents(docs_df, MIX, shard="part")
    assert mixed.columns == [*docs_df.columns, "part"]
    mixed = mixed.collect()
    expected_counts = Counter(
        (row.doc_id, shard) for row in plan for shard in row.shards
    )
    assert Counter((row.doc_id, row.part) for row in mixed) == expected_counts
    first_shard = [row.source for row in mixed if row.part == 0]
    assert len({row.part for row in mixed}) > 5
    assert (
        sum(a != b for a, b in zip(first_shard, first_shard[1:])) > len(first_shard) / 2
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(make_source_documents_df(spark, []), MIX).count() == 0
