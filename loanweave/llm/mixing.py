"""Mix sources to target weights and split the result into shards that are each a representative sample.

Each source is a stream of its documents in seeded random order, repeated as needed to reach its target and split
into blocks of equal word count. A binary tree over the shards divides the exact per-source block counts between
its subtrees by multivariate hypergeometric sampling, which simulates a global shuffle of the blocks without running
one. Each shard then takes its own range of a permutation of each source's blocks and is shuffled independently.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    xxhash64,
)

from loanweave.llm.arrays import (
    Batches,
    concat_ranges,
    flatten_binary,
    configure_arrow_batch_size,
    iter_slices,
)
from loanweave.llm.joins import (
    deduplicate_by_key,
    row_hash,
    text_hash,
    to_utf8,
    flatten_with_results,
)
from loanweave.sources.scratch import Workspace
from loanweave.sources.tables import create_local_table

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population below one billion.
_MAX_BLOCKS = 900_000_000
# Duplicate rows are aggregated into a count, then expanded again in batches of this size.
_TWINS_AT_ONCE = 1000


@dataclass(frozen=True)
class MixConfig:
    """Settings for a data mix.

    `weights` maps sources to weights, or is a callable that builds that mapping from the sorted sources (null last).
    The mix contains `share` times the corpus word count, and no document appears more than `max_repeats` times.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    share: float = 1.0
    max_repeats: int = 2
    block_words: int = 16_384
    blocks_per_shard: int = 256
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count per source, in source order. Any shortfall is redistributed by weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = self.weights(sources) if callable(self.weights) else self.weights
        weights = {
            source: Fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source, 0) > 0
        }
        budget = Fraction(self.share) * sum(sizes.values())
        total_weight = sum(weights.values())
        targets = dict.fromkeys(sources, 0.0)
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            target = min(
                budget * weights[source] / total_weight,
                self.max_repeats * sizes[source],
            )
            targets[source], budget, total_weight = (
                float(target),
                budget - target,
                total_weight - weights[source],
            )
        return targets


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for bounds in iter_slices(texts):
            data, offsets = flatten_binary(texts[bounds])
            is_space = (data == 32) | (data >= 9) & (data <= 13)
            is_boundary = np.concatenate([[True], is_space])
            is_boundary[offsets] = True
            counts[bounds] = np.diff(
                np.flatnonzero(is_boundary[:-1] & ~is_space).searchsorted(offsets)
            )
        return pa.array(counts)

    return count(to_utf8(text))


def shard_quota(
    block_counts: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of blocks per source assigned to all earlier shards, and the number assigned to `shard`.

    Each tree node has its own seed, so a shard can traverse from the root without coordinating with other shards.
    """
    total = int(block_counts.sum())
    low = 0
    high = n_shards
    offsets = np.zeros_like(block_counts)
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(block_counts, left_capacity)
        if shard < middle:
            block_counts, high = left_counts, middle
        else:
            block_counts = block_counts - left_counts
            offsets = offsets + left_counts
            low = middle
    return offsets, block_counts


def _assign_blocks_to_shards(
    spark: SparkSession, block_counts: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return the `shard` assigned to each (source `number`, `block`) pair."""
    n_shards = math.ceil(block_counts.sum() / config.blocks_per_shard)
    strides, shifts = np.random.default_rng(config.seed).integers(
        1, _MAX_BLOCKS, (2, len(block_counts))
    )
    # A stride coprime to the block count visits every block exactly once.
    while (not_coprime := np.gcd(strides, block_counts) > 1).any():
        strides = strides + not_coprime

    def assign_blocks(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, quota = shard_quota(block_counts, n_shards, shard, config.seed)
            source = np.repeat(np.arange(len(block_counts)), quota)
            block_ids = (
                (offsets[source] + concat_ranges(quota)) * strides[source]
                + shifts[source]
            ) % block_counts[source]
            yield pa.record_batch(
                {
                    "number": source,
                    "block": block_ids,
                    "shard": np.full(len(source), shard),
                }
            )

    return spark.range(n_shards).mapInArrow(
        assign_blocks, "number bigint, block bigint, shard bigint"
    )


def _document_hash(key: str, text: str, source: str) -> Column:
    return row_hash(text_hash(text), col(key), col(source))


def _with_stream_offsets(
    unique_docs: DataFrame, n_words: Column, seed: int
) -> DataFrame:
    """Add `start`, the word offset of each unique document in its source's stream.

    A source with n documents is hashed into sqrt(n) buckets, so neither running total spans more than about
    sqrt(n) rows.
    """
    bucketed = unique_docs.withColumn("draw", xxhash64("key", lit(seed))).withColumn(
        "pile", pmod("draw", "n_piles")
    )
    source_window = Window.partitionBy("number").orderBy("pile")
    bucket_window = Window.partitionBy("number", "pile")
    offsets = bucketed.groupBy("number", "pile").agg(
        (F.sum(F.sum(n_words)).over(source_window) - F.sum(n_words)).alias("earlier")
    )
    start = (
        col("earlier")
        + F.sum(n_words).over(bucket_window.orderBy("draw", "key"))
        - n_words
    )
    return bucketed.join(offsets.hint("merge"), ["number", "pile"]).withColumn(
        "start", start
    )


def _build_mix_plan(
    docs: DataFrame,
    config: MixConfig,
    key: str,
    text: str,
    source: str,
    workspace: Workspace,
) -> DataFrame:
    """Return each row's source statistics and assigned `shards`. The `twin` index distinguishes duplicate rows."""
    configure_arrow_batch_size(workspace.spark)
    doc_sizes = docs.select(
        _document_hash(key, text, source),
        key,
        col(source).cast("string"),
        word_count(text),
    )
    doc_cols = ["key", "id", "source", "size"]
    unique_docs = workspace.store(
        doc_sizes.toDF(*doc_cols).groupBy(doc_cols).agg(F.count("*").alias("n_rows"))
    )
    n_words = col("size") * col("n_rows")
    totals = (
        unique_docs.groupBy("source")
        .agg(F.sum(n_words), ceil(sqrt(F.count("*"))))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"The column {source} holds more than {MAX_SOURCES} sources")

    targets = config.targets({name: size for name, size, _ in totals})
    block_words = max(
        config.block_words, math.ceil(sum(targets.values()) / _MAX_BLOCKS)
    )
    block_counts = np.array(
        [target // block_words + 1 for target in targets.values()], np.int64
    )
    source_ids = {name: i for i, name in enumerate(targets)}
    sources = create_local_table(
        workspace.spark,
        [
            (name, source_ids[name], targets[name], size, n_buckets)
            for name, size, n_buckets in totals
        ],
        "name string, number bigint, target double, source_size bigint, n_piles bigint",
    )
    unique_docs = _with_stream_offsets(
        unique_docs.join(broadcast(sources), expr("source <=> name")),
        n_words,
        config.seed,
    )

    # Select a document if its midpoint falls within the target, so the total is off by at most half a document.
    blocks_expr = f"""transform(
        filter(transform(sequence(0, {config.max_repeats - 1}), lap -> lap * source_size + start + twin * size),
               at -> size > 0 AND at + size / 2 <= target),
        at -> at DIV {block_words})"""
    plan_cols = [
        "key",
        "n_rows",
        "batch",
        "twin",
        "id",
        "source",
        "size",
        "source_size",
        "target",
    ]
    expanded = workspace.store(
        unique_docs.selectExpr(
            "*", f"explode(sequence(0, n_rows - 1, {_TWINS_AT_ONCE})) AS batch"
        )
        .repartition("key", "batch")
        .selectExpr(
            "*",
            f"explode(sequence(batch, least(batch + {_TWINS_AT_ONCE}, n_rows) - 1)) AS twin",
        )
        .selectExpr(*plan_cols, "number", f"{blocks_expr} AS blocks")
    )
    selected = (
        expanded.withColumn("block", explode("blocks"))
        .join(
            _assign_blocks_to_shards(workspace.spark, block_counts, config),
            ["number", "block"],
        )
        .groupBy(plan_cols)
        .agg(sort_array(collect_list("shard")).alias("shards"))
    )
    return selected.unionByName(
        expanded.filter("array_size(blocks) = 0").selectExpr(
            *plan_cols, "blocks AS shards"
        )
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each row's `key`, `size` in words, its source's `source_size` and `target`, words `taken` and `shards`.

    Documents are never split, so a source misses its target by at most half a document. The plan is deterministic
    for the same rows and seed. Null is treated as its own source, and sources without a weight contribute nothing.
    Texts that are null or have no words are never selected. Duplicate rows and keys are each counted and each
    appear in the output. Other columns are ignored, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession, "mix") as workspace:
        plan = _build_mix_plan(docs, config, key, text, source, workspace)
        result = plan.selectExpr(
            "id",
            "size",
            "source_size",
            "target",
            "size * array_size(shards) AS taken",
            "shards",
        )
        return workspace.keep(result).withColumnRenamed("id", key)


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shard: str | None = None,
) -> DataFrame:
    """Return each row as often as `plan_mix` selects it, partitioned by shard and in seeded random order within each.

    If `shard` is given, the shard number is added as a column of that name. Rows with the same key, text and source
    are treated as duplicates, and an arbitrary one is used for all of them.
    """
    with Workspace(docs.sparkSession, "mix") as workspace:
        by_key = _build_mix_plan(docs, config, key, text, source, workspace).groupBy(
            "key", "n_rows", "batch"
        )
        assignments = by_key.agg(
            expr("sort_array(flatten(collect_list(shards))) AS shards")
        )
        assignments = workspace.keep(assignments.filter("array_size(shards) > 0"))
    shuffled = (
        deduplicate_by_key(docs, _document_hash(key, text, source), assignments)
        .select("doc", "key", "batch", posexplode("shards").alias("copy", "shard"))
        .select(
            "doc",
            "shard",
            xxhash64("key", "batch", "copy", lit(config.seed)).alias("order"),
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "order")
    )
    return flatten_with_results(shuffled, {shard: col("shard")} if shard else {})
