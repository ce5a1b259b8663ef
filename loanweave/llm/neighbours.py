"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH and exact reranking.

Every vector is hashed into every table, and each query is shuffled to the buckets it probes. The number of probes
is calibrated against brute-force results for a bounded sample of queries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from loanweave import settings
from loanweave.functions.batches import from_matrix
from loanweave.llm.arrays import Batches, concat_ranges
from loanweave.llm.cross_polytope import CrossPolytopeLSH
from loanweave.llm.joins import skew_aware_join
from loanweave.llm.vectors import as_matrix, is_valid_vector
from loanweave.sources.scratch import Workspace

log = logging.getLogger(__name__)

_BUCKET_ROWS = 512
_MAX_PROBES = 64
_SCORES_PER_BATCH = 1 << 20
_MATCH_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class SearchConfig:
    """LSH index settings. The probe count is tuned until `n_trial_queries` sampled queries reach the target `recall`."""

    recall: float = 0.97
    n_tables: int = 8
    n_trial_queries: int = 256
    seed: int = 0


class _Rows(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, width: int) -> "_Rows":
        return cls(table["id"].to_numpy(), as_matrix(table["vector"], width))


def _prune_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids for each vector. Input rows must be distinct.

    Identical vectors tie, ties are broken by the smaller id, and a query excludes only its own id, so no other
    duplicate can appear in a result. Spark applies the rank limit within each task before the shuffle, so a vector
    with millions of duplicates does not become a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        items.withColumn("copy", row_number).filter(col("copy") <= k + 1).drop("copy")
    )


def _find_top_k_matches(
    queries: _Rows, items: _Rows, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query row indices, item row indices and scores for each query's top k items.

    Rounding in a matrix product varies by position, so it is used only to shortlist candidates. Final scores are
    summed one dimension at a time, so a pair scores the same in every tile and identical vectors get equal scores.
    """
    ids = items.ids
    items_by_dim = items.vectors.T.copy()
    batch_size = max(1, _SCORES_PER_BATCH // len(ids))
    for start in range(0, len(queries.ids), batch_size):
        query_batch, is_not_self = (
            queries.vectors[start : start + batch_size],
            queries.ids[start : start + batch_size, None] != ids,
        )
        approx_scores = np.where(is_not_self, query_batch @ items_by_dim, -np.inf)
        kth_score = np.partition(approx_scores, max(len(ids) - k, 0))[
            :, max(len(ids) - k, 0)
        ]
        tolerance = 1e-12 * (np.abs(query_batch) @ np.abs(items_by_dim).max(axis=1))
        query_idx, item_idx = np.nonzero(
            is_not_self & (approx_scores >= (kth_score - tolerance)[:, None])
        )
        scores = sum(
            (q[query_idx] * x[item_idx] for q, x in zip(query_batch.T, items_by_dim)),
            np.zeros(len(query_idx)),
        )
        top_k = np.lexsort((ids[item_idx], -scores, query_idx))[
            concat_ranges(np.bincount(query_idx)) < k
        ]
        yield start + query_idx[top_k], item_idx[top_k], scores[top_k]


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top k matches. Spark also applies the limit within each task, before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k).distinct()


def _calibrate_index(
    items: DataFrame,
    queries: DataFrame,
    lsh: CrossPolytopeLSH,
    k: int,
    search: SearchConfig,
) -> tuple[CrossPolytopeLSH, int]:
    """Return the LSH index with the most buckets, then the fewest probes, that meets the recall on sampled queries."""
    sample_table = (
        queries.orderBy(xxhash64("id", "vector"))
        .limit(search.n_trial_queries)
        .toArrow()
    )
    sample_queries = _Rows.of(sample_table, lsh.width)
    width = lsh.width

    def brute_force_search(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            for query_idx, item_idx, scores in _find_top_k_matches(
                sample_queries, _Rows.of(batch, width), k
            ):
                yield pa.record_batch(
                    [*batch.take(item_idx).columns, query_idx, scores],
                    ["id", "vector", "query_id", "score"],
                )

    schema = f"id bigint, vector {items.schema['vector'].dataType.simpleString()}, query_id bigint, score double"
    ground_truth = _top_k_per_query(
        items.mapInArrow(brute_force_search, schema), k
    ).toArrow()
    if not ground_truth.num_rows:
        return lsh, 1
    while True:
        item_buckets = lsh.buckets(as_matrix(ground_truth["vector"], width))
        hits = (
            lsh.buckets(sample_queries.vectors, _MAX_PROBES)[
                ground_truth["query_id"].to_numpy()
            ]
            == item_buckets
        ).any(axis=1)
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= search.recall:
            n_probes = int(recalls.searchsorted(search.recall)) + 1
            log.info(
                "Recall %.3f with %d probes among 2^%d buckets",
                recalls[n_probes - 1],
                n_probes,
                lsh.bits,
            )
            return lsh, n_probes
        lsh = replace(lsh, bits=lsh.bits - 1)


def _assign_buckets(rows: DataFrame, lsh: CrossPolytopeLSH, n_probes: int) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            lsh.buckets(as_matrix(vectors, lsh.width), n_probes).reshape(
                len(vectors), -1
            )
        )

    return rows.withColumn("buckets", compute_buckets("vector"))


def _rerank(
    items: DataFrame, queries: DataFrame, width: int, k: int, work: Workspace
) -> DataFrame:
    """Return each query's top k items within its `buckets`. Skewed buckets are tiled by both queries and items."""

    def score_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        tile_queries = _Rows.of(tile.filter(is_query), width)
        tile_items = _Rows.of(tile.filter(~is_query), width)
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        matches += (
            _find_top_k_matches(tile_queries, tile_items, k)
            if len(tile_queries.ids) and len(tile_items.ids)
            else []
        )
        query_idx, item_idx, scores = map(np.concatenate, zip(*matches))
        return pa.table(
            {
                "query_id": tile_queries.ids[query_idx],
                "id": tile_items.ids[item_idx],
                "score": scores,
            }
        )

    rows_per_side = 3 * math.isqrt(settings.rows_per_task(work.spark))
    combined = items.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    entries = combined.select(
        "id", "vector", "is_query", explode("buckets").alias("bucket")
    )
    skewed_buckets = work.store(
        entries.groupBy("bucket")
        .agg(
            count("*").alias("n_rows"),
            expr(f"count_if(is_query) DIV {rows_per_side} + 1 AS query_parts"),
            expr(f"count_if(NOT is_query) DIV {rows_per_side} + 1 AS item_parts"),
        )
        .filter("query_parts > 1 OR item_parts > 1")
    )
    tile_ids_expr = """transform(
        sequence(0, IF(is_query, item_parts, query_parts) - 1),
        other -> IF(is_query, pmod(xxhash64(id), query_parts) * item_parts + other,
                              other * item_parts + pmod(xxhash64(id, vector), item_parts)))"""
    with_part_counts = skew_aware_join(
        entries, skewed_buckets, ["bucket"], col("id")
    ).fillna(1, ["query_parts", "item_parts"])
    tiled = with_part_counts.selectExpr(
        "bucket", f"explode({tile_ids_expr}) AS tile", "is_query", "id", "vector"
    )
    return _top_k_per_query(
        tiled.groupBy("bucket", "tile").applyInArrow(score_tile, _MATCH_SCHEMA), k
    )


def nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top k items by inner product, as `query_id`, `rank`, `key` and `score`.

    Scores are exact, in double precision, and ties are broken by the smaller integer key. Items with the same key
    as the query are excluded. A query whose buckets contain fewer than k items falls back to a brute-force search.
    Rows with a null key, or a null, zero or non-finite vector, are dropped. Duplicate rows count once, and queries
    with the same key share one result list. Shorter vectors are zero-padded. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < search.recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1")
    items, queries = (
        rows.filter(col(key).isNotNull() & is_valid_vector(vector))
        .select(col(key).cast("bigint").alias("id"), col(vector).alias("vector"))
        .distinct()
        for rows in (items, queries)
    )
    with Workspace(items.sparkSession, "neighbours") as work:
        items, queries = work.store(_prune_duplicate_vectors(items, k)), work.store(
            queries
        )
        n_items = items.count()
        width = (
            items.unionByName(queries).agg(F.max(array_size("vector"))).first()[0] or 1
        )
        bits = max((width - 1).bit_length() + 1, (n_items // _BUCKET_ROWS).bit_length())
        initial_lsh = CrossPolytopeLSH(width, bits, search.n_tables, search.seed)
        lsh, n_probes = _calibrate_index(items, queries, initial_lsh, k, search)

        index = work.store(_assign_buckets(items, lsh, 1))
        matches = work.store(
            _rerank(
                index,
                work.store(_assign_buckets(queries, lsh, n_probes)),
                width,
                k,
                work,
            )
        )
        complete_ids = matches.filter(col("rank") == k).selectExpr("query_id AS id")
        if not (
            incomplete_queries := work.store(
                queries.join(complete_ids, "id", "left_anti")
            )
        ).isEmpty():
            # Fall back to brute force: with a single bucket, the tiles cross join these queries with all items.
            single_bucket_dfs = (
                rows.withColumn("buckets", array(lit(0)))
                for rows in (items, incomplete_queries)
            )
            matches = _top_k_per_query(
                matches.unionByName(_rerank(*single_bucket_dfs, width, k, work)).drop(
                    "rank"
                ),
                k,
            )
        return work.keep(
            matches.select("query_id", "rank", "id", "score")
        ).withColumnRenamed("id", key)
