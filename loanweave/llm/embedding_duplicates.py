"""Group near-duplicate embeddings by cosine similarity, using random-projection LSH with a sorted window.

Each pass sorts the distinct vectors by a 62-bit hash built from the signs of random projections. Similar vectors
share long hash prefixes and sort close together, so each is compared with a window of the following vectors. If a
prefix bucket exceeds the window, the window extends to the end of the bucket and is processed in tiles, so large
buckets lose no matches. A pair is counted only in the first pass that compares it, and tiles return match counts
and spanning edges rather than all pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from loanweave import settings
from loanweave.functions.batches import from_matrix, to_matrix
from loanweave.llm.components import connected_components, contract_edges
from loanweave.llm.joins import skew_aware_join
from loanweave.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from loanweave.operators.relational import union_all
from loanweave.operators.running import with_rank
from loanweave.sources.scratch import Workspace

_WORD_BITS = 62
_MAX_PASSES = 96
# Each pass shuffles the vectors once, so this limits peak disk usage.
_PASSES_PER_JOB = 4


@dataclass(frozen=True)
class Passes:
    """The number of LSH passes, and the shared prefix length that guarantees two vectors are compared."""

    count: int
    prefix_bits: int

    @classmethod
    def needed(
        cls, n_vectors: int, window: int, min_cosine: float, miss_rate: float
    ) -> "Passes":
        """Size prefix buckets to about half a window of unrelated vectors, with enough passes to meet `miss_rate`."""
        collision_prob = min(1 - math.acos(min_cosine) / math.pi, 1 - 1e-9)
        for bits in range(max(1, (2 * n_vectors // window).bit_length()), 0, -1):
            if (
                count := math.ceil(
                    math.log(miss_rate) / math.log1p(-(collision_prob**bits))
                )
            ) <= _MAX_PASSES:
                break
        return cls(count, bits)


def _compute_sort_positions(
    vectors: DataFrame,
    dim: int,
    passes: Passes,
    window: int,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each node's sort `positions` and comparison window bounds (`firsts`, `lasts`), one entry per pass."""

    @arrow_udf("array<bigint>")
    def hash_vectors(column: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(as_matrix(column, dim))
        bit_weights = 1 << np.arange(_WORD_BITS)
        planes = (
            np.random.default_rng([seed, i]).normal(size=(dim, _WORD_BITS))
            for i in range(passes.count)
        )
        return from_matrix(
            np.column_stack(
                [(unit_vectors @ normals > 0) @ bit_weights for normals in planes]
            )
        )

    hashed = workspace.store(
        vectors.select("node", "label", "high", hash_vectors("vector").alias("words"))
    )
    exploded = hashed.selectExpr(
        "node", "label", "high", "posexplode(words) AS (pass, word)"
    )
    ranked = with_rank(
        exploded, [col(name) for name in ("pass", "label", "word", "high")], "position"
    )
    ranked = ranked.selectExpr(
        "node",
        "position",
        "pass",
        "label",
        f"word >> {_WORD_BITS - passes.prefix_bits} prefix",
    )
    bucket_keys = ["pass", "label", "prefix"]
    bucket_aggs = (
        F.count("*").alias("n_rows"),
        F.min("position").alias("start"),
        F.max("position").alias("end"),
    )
    large_buckets = workspace.store(
        ranked.groupBy(bucket_keys).agg(*bucket_aggs).filter(col("n_rows") > window)
    )
    window_bounds = struct(
        "pass",
        col("position").alias("positions"),
        least(col("position") - window, "start").alias("firsts"),
        greatest(col("position") + window, "end").alias("lasts"),
    )
    by_node = skew_aware_join(ranked, large_buckets, bucket_keys, col("node")).groupBy(
        "node"
    )
    node_windows = by_node.agg(sort_array(collect_list(window_bounds)).alias("places"))
    return node_windows.select(
        "node", "places.positions", "places.firsts", "places.lasts"
    )


def _compare_candidates(
    indexed: DataFrame, pass_range: range, dim: int, min_cosine: float
) -> DataFrame:
    """Return, per tile and matched node, a connected `root` and the `n_links` not counted in an earlier pass."""

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        pass_idx, low, high = (value.as_py() for value in key[:3])
        tile = tile.sort_by("node")
        nodes, row_counts, blocks = (
            tile[name].to_numpy() for name in ("node", "n_rows", "block")
        )
        positions, lasts = (
            to_matrix(tile[name].combine_chunks(), pass_idx + 1).T
            for name in ("positions", "lasts")
        )
        unit_vectors = normalize_rows(as_matrix(tile["vector"], dim))
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        right_pos = positions[pass_idx, right]
        in_window = (positions[pass_idx, left, None] < right_pos) & (
            right_pos <= lasts[pass_idx, left, None]
        )
        rows, columns = np.nonzero(
            in_window & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        src, dst = left[rows], right[columns]
        for position, last in zip(positions[:pass_idx], lasts[:pass_idx]):
            is_new_pair = (position[src] > last[dst]) | (position[dst] > last[src])
            src, dst = src[is_new_pair], dst[is_new_pair]

        n_links = np.bincount(src, row_counts[dst], len(nodes)) + np.bincount(
            dst, row_counts[src], len(nodes)
        )
        roots, (node_idx, root_idx) = nodes.copy(), contract_edges(src, dst)
        roots[node_idx] = nodes[root_idx]
        return pa.table(
            {"node": nodes, "root": roots, "n_links": n_links.astype(np.int64)}
        ).filter(n_links > 0)

    block_rows = max(2, math.isqrt(settings.rows_per_task(indexed.sparkSession) // 2))
    return (
        indexed.selectExpr(
            "*", f"explode(sequence({pass_range[0]}, {pass_range[-1]})) AS pass"
        )
        .selectExpr(
            *("pass", "label", "node", "n_rows", "vector"),
            "slice(positions, 1, pass + 1) AS positions",
            "slice(lasts, 1, pass + 1) AS lasts",
            f"positions[pass] DIV {block_rows} AS block",
            f"explode(sequence(greatest(firsts[pass], 0) DIV {block_rows}, lasts[pass] DIV {block_rows})) AS other",
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("pass", "low", "high", "label")
        .applyInArrow(compare_tile, "node bigint, root bigint, n_links bigint")
    )


def embedding_duplicate_groups(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    min_cosine: float = 0.98,
    window: int = 64,
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return each row's integer `key`, `n_links`, `component_id` (the smallest key in its component) and `kept`.

    Two rows are linked if their cosine similarity, in double precision, is at least `min_cosine` and, when `within`
    is given, they have the same non-null value in that column. There are no false positives; a pair exactly at the
    threshold is missed with probability `miss_rate`. Null, zero and non-finite vectors match nothing, and shorter
    vectors are zero-padded. Duplicate rows are linked to each other and each appear in the output. A row with a
    null key still belongs to its component, but `component_id` is null only if all keys in the component are null.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine must be above 0 and at most 1")
    label = col(within) if within else lit(0)
    df = df.select(
        col(key).cast("bigint").alias("id"),
        label.alias("label"),
        col(vector).alias("vector"),
    )
    is_valid = is_valid_vector("vector") & col("label").isNotNull()
    hash_cols = {
        "high": xxhash64("label", "vector"),
        "low": xxhash64("vector", "label"),
    }
    df = df.withColumns({"usable": is_valid} | hash_cols)

    with Workspace(df.sparkSession, "embedding-duplicates") as workspace:
        vectors = workspace.store(
            df.filter("usable")
            .groupBy(*hash_cols, "label")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("id").alias("lowest_id"),
                first("vector").alias("vector"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        by_label = vectors.groupBy("label").agg(
            F.count("*").alias("n"), F.max(array_size("vector")).alias("width")
        )
        max_label_size, dim = (
            value or 1 for value in by_label.agg(F.max("n"), F.max("width")).first()
        )
        passes = Passes.needed(max_label_size, window, min_cosine, miss_rate)

        indexed = workspace.store(
            vectors.drop(*hash_cols).join(
                _compute_sort_positions(vectors, dim, passes, window, seed, workspace),
                "node",
            )
        )
        jobs = (
            range(passes.count)[i : i + _PASSES_PER_JOB]
            for i in range(0, passes.count, _PASSES_PER_JOB)
        )
        edges = union_all(
            [
                workspace.store(_compare_candidates(indexed, job, dim, min_cosine))
                for job in jobs
            ]
        )
        linked = workspace.store(
            vectors.join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(
                connected_components(edges.select("node", "root"), workspace),
                "node",
                "left",
            )
            .withColumns(
                {
                    "root": coalesce("root", "node"),
                    "n_links": expr("coalesce(n_links, 0) + n_rows - 1"),
                }
            )
            .filter("n_links > 0")
            .select(
                *hash_cols,
                "root",
                "lowest_id",
                "n_links",
                col("n_rows").alias("copies"),
            )
        )
        groups = linked.groupBy("root").agg(
            F.count("*").alias("n_rows"), F.min("lowest_id").alias("first_id")
        )
        lookup = skew_aware_join(linked, workspace.store(groups), ["root"], col("high"))
        lookup = workspace.store(
            lookup.select(
                *hash_cols, "n_links", "first_id", col("copies").alias("n_rows")
            )
        )

        joined = skew_aware_join(
            df.filter("usable").select("id", *hash_cols),
            lookup,
            list(hash_cols),
            col("id"),
        )
        result = joined.unionByName(
            df.filter("NOT usable").select("id"), allowMissingColumns=True
        ).selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(first_id, id) AS component_id",
        )
        return workspace.keep(
            result.withColumn("kept", expr("id <=> component_id"))
        ).withColumnRenamed("id", key)
