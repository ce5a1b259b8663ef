"""Test vector search and deduplication against brute-force pairwise comparison."""

from collections import defaultdict

import numpy as np
import pytest

from loanweave import settings
from loanweave.llm import neighbours
from loanweave.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from loanweave.llm.embedding_duplicates import embedding_duplicate_groups
from loanweave.llm.neighbours import SearchConfig, nearest_neighbours
from loanweave.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.samples import INVALID_VECTORS, with_conflicting_columns
from tests.support import get_physical_plan, rows


def make_embeddings_df(spark, data):
    df = create_local_table(
        spark, data, "vec_id bigint, embedding array<double>, label int"
    )
    return with_conflicting_columns(df.coalesce(2), "score", "rank", "n_links", "high")


@pytest.fixture
def small_tiles(spark, small_limits):
    spark.conf.set(settings.ROWS_PER_TASK_KEY, 900)


def test_hadamard_transform_is_orthonormal():
    matrix = hadamard_transform(np.eye(16))
    assert matrix @ matrix.T == pytest.approx(np.eye(16))
    assert np.abs(matrix) == pytest.approx(0.25)


@pytest.mark.parametrize("bits", [2, 4, 6, 9])
def test_multiprobe_starts_at_query_bucket_and_covers_all_buckets(bits):
    lsh = CrossPolytopeLSH(5, bits, 2, 0)
    vectors = np.random.default_rng(0).normal(size=(30, 5))
    probes = lsh.buckets(vectors, 2**bits)
    assert (probes[:, :, :1] == lsh.buckets(vectors * 1e200)).all()
    assert (np.sort(probes.reshape(30, -1)) == np.arange(2 << bits)).all()


def test_search_meets_recall_target_with_exact_scores_despite_dense_cluster(
    spark, small_tiles
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 24)) * rng.lognormal(0, 0.4, (900, 1))
    points[300:600] = points[300] + rng.normal(0, 0.01, (300, 24))
    points[600:650] = 3 * points[600]
    vectors = dict(enumerate(points.tolist())) | {
        1000 + 20 * i: invalid for i, invalid in enumerate(INVALID_VECTORS)
    }
    data = [(vec_id, vector, 0) for vec_id, vector in vectors.items()]
    df = make_embeddings_df(spark, [*data, *data[:5], (None, data[0][1], 0)])

    actual = defaultdict(list)
    for query, rank, *match in rows(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"))
    ):
        actual[query].append(tuple(match))
        assert rank == len(actual[query])
    assert {query: len(matches) for query, matches in actual.items()} == dict.fromkeys(
        range(0, 900, 20), 20
    )
    exact = {query: brute_force.nearest(vectors, query, 900) for query in actual}
    assert all(
        [match for match in exact[query] if match in actual[query]] == actual[query]
        for query in actual
    )
    assert (
        np.mean(
            [match in actual[query] for query in actual for match in exact[query][:20]]
        )
        >= 0.95
    )
    assert [vec_id for vec_id, _ in actual[620]] == list(range(600, 620))


def test_duplicate_vectors_are_pruned_before_reranking_without_changing_results(
    spark, monkeypatch
):
    points = np.random.default_rng(3).normal(size=(40, 6)).tolist()
    vectors = {
        vec_id: points[vec_id] if vec_id < 40 else points[0] for vec_id in range(1000)
    }
    df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()] * 2
    )
    original_rerank = neighbours._rerank
    item_counts = []

    def rerank_spy(items_df, *args):
        item_counts.append(items_df.count())
        return original_rerank(items_df, *args)

    monkeypatch.setattr(neighbours, "_rerank", rerank_spy)
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), k=5, search=SearchConfig(recall=1)
    )
    assert rows(result_df) == [
        (query, rank, *match)
        for query in range(0, 1000, 20)
        for rank, match in enumerate(brute_force.nearest(vectors, query, 5), 1)
    ]
    assert set(item_counts) == {39 + 6}
    assert "6, Partial" in get_physical_plan(
        neighbours._prune_duplicate_vectors(
            df.selectExpr("vec_id AS id", "embedding AS vector"), 5
        )
    )


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    df = make_embeddings_df(
        spark,
        [(0, [1.0, 0.0], 0), (3, [-1.0], 0), (2, [0.0, 1.0], 0), (1, [0.0, -2.0], 0)],
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 0"), search=SearchConfig(recall=0.1, n_tables=1)
    )
    assert rows(result_df) == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)]


def test_duplicate_pairs_are_counted_once_in_clusters_larger_than_window_and_tile(
    spark, small_tiles
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(240, 12))
    points[:80] = points[0] / np.linalg.norm(points[0]) + rng.normal(0, 0.04, (80, 12))
    points[80:100] = points[5]
    angles = np.arange(30) * 0.19
    points[100:130] = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 10)]
    )
    points[130] = 7 * points[131]
    labels = [
        None if vec_id % 41 == 7 else int(vec_id < 100 and vec_id % 9 == 0)
        for vec_id in range(240)
    ]
    data = [
        *zip(range(240), points.tolist(), labels),
        *((-1 - i, invalid, 0) for i, invalid in enumerate(INVALID_VECTORS * 2)),
    ]
    result_df = embedding_duplicate_groups(
        make_embeddings_df(spark, data), within="label", window=8
    )
    assert rows(result_df) == brute_force.deduplicate_vectors(data, 0.98)


def test_duplicate_rows_and_null_keys_are_preserved(spark):
    data = [
        (4, [1.0, 0.0], 0),
        (4, [1.0, 0.0], 0),
        (None, [1.0, 0.01], 1),
        (9, [2.0], 2),
        (None, [0.0, 1.0], 0),
    ]
    assert rows(embedding_duplicate_groups(make_embeddings_df(spark, data))) == [
        (None, 0, None, True),
        (None, 3, 4, False),
        *[(4, 3, 4, True)] * 2,
        (9, 3, 4, False),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert nearest_neighbours(empty_df, empty_df).count() == 0
    assert embedding_duplicate_groups(empty_df, within="label").count() == 0
