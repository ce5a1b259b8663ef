"""Cluster near-duplicate documents by the Jaccard similarity of their five-word shingle sets.

1. Compute a MinHash signature for each distinct text (see `minhash`).
2. Cluster signatures within a given radius into candidate components using a multi-index Hamming join.
3. Verify the edges within each component on the full shingle sets, which are materialized only for candidates.

Both joins are tiled and return spanning edges rather than all matching pairs (see `group_links`).
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from loanweave import settings
from loanweave.llm.arrays import (
    Batches,
    flatten_binary,
    configure_arrow_batch_size,
    split_batches,
)
from loanweave.llm.group_links import cluster_within_groups
from loanweave.llm.joins import (
    skew_aware_join,
    deduplicate_by_key,
    row_hash,
    partition_by_row_count,
    text_hash,
    to_utf8,
)
from loanweave.llm.minhash import (
    N_HASHES,
    SYMBOL,
    HammingIndex,
    shingle_set,
    signature,
    similar_sets,
)
from loanweave.sources.scratch import Workspace

DEFAULT_SIMILARITY = 0.8
DEFAULT_MISS_RATE = 1e-6


def _compute_signatures(batches: Batches) -> Batches:
    for batch in split_batches(batches, "bytes"):
        shingle_sets = list(map(shingle_set, batch["bytes"].to_pylist()))
        with_counts = batch.select(["id", "key"]).append_column(
            "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
        )
        yield with_counts.append_column(
            "signature", pa.array(map(signature, shingle_sets), pa.binary())
        )


def _compute_shingle_sets(batches: Batches) -> Batches:
    for batch in split_batches(batches, "bytes"):
        shingle_sets = (
            shingle_set(text).tobytes() for text in batch["bytes"].to_pylist()
        )
        yield batch.select(["node"]).append_column(
            "payload", pa.array(shingle_sets, pa.binary())
        )


def _find_candidate_groups(
    texts: DataFrame, index: HammingIndex, work: Workspace
) -> DataFrame:
    """Group texts that share an index key, returning one row per group member."""

    def explode_index_keys(batches: Batches) -> Batches:
        for batch in split_batches(batches, "signature"):
            keys = index.keys(
                flatten_binary(batch["signature"])[0].view(SYMBOL).reshape(-1, N_HASHES)
            )
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), N_HASHES),
                }
            )

    n_texts = texts.count()
    n_partitions = (
        min(
            math.ceil(4 * n_texts * N_HASHES / settings.rows_per_task(work.spark)),
            n_texts // 50,
        )
        or 1
    )
    repartitioned = texts.select("node", "signature").repartition(n_partitions, "node")
    keys = repartitioned.mapInArrow(explode_index_keys, "group bigint, node bigint")
    # Near-duplicates share dozens of keys. These aggregates uniquely identify a set of up to three members,
    # and only one key per such set is needed.
    summary_expr = "array(count(*), min(node), max(node), bit_xor(node), IF(count(*) > 3, group, 0)) AS summary"
    shared_keys = (
        keys.groupBy("group")
        .agg(count("*").alias("n_rows"), expr(summary_expr))
        .filter("n_rows > 1")
    )
    groups = work.store(
        shared_keys.groupBy("summary", "n_rows")
        .agg(F.min("group").alias("group"))
        .drop("summary")
    )
    members = skew_aware_join(keys, groups, ["group"], col("node"), "inner")
    return work.store(
        members.select(
            "group", "node", lit(N_HASHES * SYMBOL.itemsize).alias("n_bytes")
        )
    )


def _with_root_nodes(components: DataFrame) -> DataFrame:
    """Add a row for each component's root (its smallest node), so that every node is listed."""
    return components.unionByName(
        components.selectExpr("root AS node", "root").distinct()
    )


def _classify(
    docs: DataFrame,
    key: str,
    text: str,
    similarity: float,
    miss_rate: float,
    work: Workspace,
) -> DataFrame:
    """Return each row's `id`, text hash (`key`) and `n_shingles`, with its cluster's `first_id` and `first_key`."""
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    configure_arrow_batch_size(work.spark)
    index = HammingIndex.for_similarity(similarity, miss_rate)
    rows = docs.select(
        col(key).cast("bigint").alias("id"),
        text_hash(text).alias("key"),
        to_utf8(text).alias("bytes"),
    )
    sketches = work.store(
        rows.mapInArrow(
            _compute_signatures,
            "id bigint, key binary, n_shingles bigint, signature binary",
        )
    )
    texts = work.store(
        sketches.filter("n_shingles > 0")
        .groupBy("key", "n_shingles", "signature")
        .agg(count("*").alias("n_rows"), F.min("id").alias("lowest_id"))
        .withColumn("node", monotonically_increasing_id())
    )

    signatures = texts.selectExpr("node", "signature AS payload")
    components = cluster_within_groups(
        _find_candidate_groups(texts, index, work),
        signatures,
        index.within_radius,
        work,
    )
    n_texts = texts.count()

    def materialize(df: DataFrame) -> DataFrame:
        return work.store(partition_by_row_count(df, n_texts))

    candidates = materialize(
        texts.drop("signature").join(_with_root_nodes(components), "node")
    )
    shingle_sets = work.store(
        skew_aware_join(
            rows, candidates.drop("n_shingles", "root"), ["key"], col("id"), "inner"
        )
        .filter("id <=> lowest_id")
        .select("node", "bytes")
        .dropDuplicates(["node"])
        .mapInArrow(_compute_shingle_sets, "node bigint, payload binary")
    )
    members = candidates.selectExpr(
        "root AS group", "node", "8 * n_shingles AS n_bytes"
    )
    verify_similarity = partial(
        similar_sets, similarity=Fraction(similarity).limit_denominator(10**6)
    )
    verified_components = cluster_within_groups(
        members, shingle_sets, verify_similarity, work
    )

    clustered = materialize(
        candidates.drop("root", "n_shingles").join(
            _with_root_nodes(verified_components), "node"
        )
    )
    canonical = expr("min(struct(lowest_id IS NULL, lowest_id, key))")
    representatives = materialize(
        clustered.groupBy("root").agg(
            count("*").alias("n_rows"),
            canonical["lowest_id"].alias("first_id"),
            canonical["key"].alias("first_key"),
        )
    )
    assignments = skew_aware_join(
        clustered.select("key", "root"), representatives, ["root"], col("key")
    ).select("key", "first_id", "first_key")
    duplicates = materialize(
        texts.join(assignments, "key", "left")
        .filter("n_rows > 1 OR first_key IS NOT NULL")
        .selectExpr(
            "key", "n_rows", "coalesce(first_id, lowest_id) AS first_id", "first_key"
        )
    )
    return skew_aware_join(
        sketches.drop("signature"), duplicates, ["key"], col("id")
    ).selectExpr(
        "id",
        "key",
        "n_shingles",
        "coalesce(first_id, id) AS first_id",
        "coalesce(first_key, key) AS first_key",
    )


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = DEFAULT_SIMILARITY,
    miss_rate: float = DEFAULT_MISS_RATE,
) -> DataFrame:
    """Return each row's integer `key`, `n_shingles`, `component_id` (the smallest key in its component) and `kept`.

    Two rows are connected if the Jaccard similarity of their shingle sets is at least `similarity`. There are no
    false positives. A pair exactly at the threshold is missed with probability `miss_rate`, and more similar pairs
    far less often. Null texts and texts without words never match. Duplicate rows and keys each get an output row.
    A row with a null key is still clustered, but `component_id` is null only if every key in the component is null.
    Other columns are ignored, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        rows = _classify(docs, key, text, similarity, miss_rate, work)
        groups = rows.selectExpr(
            "id", "n_shingles", "first_id AS component_id", "id <=> first_id AS kept"
        )
        return work.keep(groups).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = DEFAULT_SIMILARITY,
    miss_rate: float = DEFAULT_MISS_RATE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing the smallest key and preserving all columns."""
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        representatives = _classify(
            docs, key, text, similarity, miss_rate, work
        ).filter("id <=> first_id AND key = first_key")
        keys_to_keep = representatives.groupBy(
            row_hash(col("key"), col("id")).alias("key")
        ).agg(count("*").alias("n_rows"))
        keys_to_keep = work.keep(keys_to_keep)
    return deduplicate_by_key(
        docs, row_hash(text_hash(text), col(key).cast("bigint")), keys_to_keep
    ).select("doc.*")
