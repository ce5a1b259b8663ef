"""Cluster the matching members of each group without materializing all of the group's pairs.

Each group is compared in tiles of bounded size, and a tile returns at most one edge per member. A large group is
first split into blocks that share a few pivots, which connects a large cluster of near-duplicates in linear time.
Only members outside the group's largest component are then compared with all others, so no connection is missed.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanweave import settings
from loanweave.llm.arrays import Batches
from loanweave.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from loanweave.llm.joins import skew_aware_join, partition_by_row_count
from loanweave.sources.scratch import Workspace

# Takes two lists of payloads and returns a boolean matrix of pairwise matches.
Matcher = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]
Edges = tuple[np.ndarray, np.ndarray]

_BLOCK_BYTES = 4 << 20
_NUM_PIVOTS = 8


def _match_across_blocks(
    left: dict[int, bytes], right: dict[int, bytes], matcher: Matcher
) -> Edges:
    rows, columns = np.nonzero(matcher(list(left.values()), list(right.values())))
    edges = np.fromiter(left, np.int64)[rows], np.fromiter(right, np.int64)[columns]
    return contract_edges(*edges) if len(rows) > len(left) + len(right) else edges


def _match_within_block(members: dict[int, bytes], matcher: Matcher) -> Iterator[Edges]:
    """Yield edges within a block, skipping pairs that are already connected through its smallest node."""
    pivot = min(members)
    others = {node: payload for node, payload in members.items() if node != pivot}
    yield (edges := _match_across_blocks({pivot: members[pivot]}, others, matcher))
    matched = set(edges[1].tolist())
    if len(others) > max(len(matched), 1):
        yield _match_across_blocks(
            {node: others[node] for node in others.keys() - matched}, others, matcher
        )


def _compare_block_pairs(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return match edges, given one row per member, its `block` and each `other` block to compare it with."""

    def compare_tiles(batches: Batches) -> Batches:
        edge_sets: list[Edges] = []
        for batch in filter(len, batches):
            for left, right in zip(batch["left"], batch["right"]):
                left = dict(left.as_py())
                right = dict(right.as_py())
                edge_sets += (
                    [_match_across_blocks(left, right, matcher)]
                    if right
                    else _match_within_block(left, matcher)
                )
            edge_sets = [contract_edges(*map(np.concatenate, zip(*edge_sets)))]
        return (pa.record_batch(list(edges), ["node", "root"]) for edges in edge_sets)

    def collect_payloads(condition: Column) -> Column:
        return map_from_entries(
            collect_list(when(condition, struct("node", "payload")))
        )

    tile_keys = ["group", "low", "high"]
    is_left = col("block") == col("low")
    return (
        assignments.selectExpr(
            "group",
            "node",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .join(payloads, "node")
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_payloads(is_left).alias("left"),
            collect_payloads(~is_left).alias("right"),
        )
        .filter("IF(low = high, size(left) > 1, size(left) > 0 AND size(right) > 0)")
        .select("left", "right")
        .mapInArrow(compare_tiles, EDGE_SCHEMA)
    )


def cluster_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, workspace: Workspace
) -> DataFrame:
    """Return connected components, where two nodes are adjacent if they share a group and their payloads match.

    `members` holds distinct (`group`, `node`) rows with the payload size in `n_bytes`, and `payloads` holds
    (`node`, `payload`) rows. Both must be materialized. The output is that of `connected_components`.
    """
    block_rows = max(2, int((settings.rows_per_task(workspace.spark) / 2) ** 0.5))
    n_members = members.count()

    def materialize(df: DataFrame) -> DataFrame:
        return workspace.store(partition_by_row_count(df, n_members))

    def count_blocks(n_rows: Column, n_bytes: Column) -> Column:
        return least(
            n_rows, ceil(greatest(n_rows / block_rows, n_bytes / _BLOCK_BYTES))
        )

    def hash_bucket(n_buckets: Column, seed: int = 0) -> Column:
        return pmod(xxhash64("node", "group", lit(seed)), n_buckets)

    size_aggs = count("*").alias("n_rows"), count_blocks(
        count("*"), F.sum("n_bytes")
    ).alias("n_blocks")
    large_groups = materialize(
        members.groupBy("group").agg(*size_aggs).filter("n_blocks > 1")
    )
    sized_members = materialize(
        skew_aware_join(members, large_groups, ["group"], col("node")).fillna(
            1, ["n_rows", "n_blocks"]
        )
    )
    is_pivot = hash_bucket(ceil(col("n_rows") / _NUM_PIVOTS), seed=1) == 0
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    blocks = when(is_pivot, all_blocks).otherwise(array(hash_bucket(col("n_blocks"))))
    assignments = sized_members.withColumn("block", explode(blocks)).withColumn(
        "other", col("block")
    )
    components = connected_components(
        _compare_block_pairs(assignments, payloads, matcher), workspace
    )
    if large_groups.isEmpty():
        return components

    labelled = materialize(
        sized_members.filter("n_blocks > 1")
        .join(components, "node", "left")
        .selectExpr("group", "node", "n_bytes", "coalesce(root, node) AS root")
    )
    component_sizes = labelled.groupBy("group", "root").agg(
        count("*").alias("n"), F.sum("n_bytes").alias("n_bytes")
    )
    n_residual = count_blocks(
        col("n_rows") - col("main.n"), col("n_bytes") - col("main.n_bytes")
    )
    n_main = count_blocks(col("main.n"), col("main.n_bytes"))
    disconnected_groups = materialize(
        component_sizes.groupBy("group")
        .agg(
            *map(
                expr,
                [
                    "sum(n) AS n_rows",
                    "sum(n_bytes) AS n_bytes",
                    "max(struct(n, root, n_bytes)) AS main",
                ],
            )
        )
        .filter("n_rows > main.n")
        .select(
            "group",
            "n_rows",
            col("main.root").alias("main"),
            n_residual.alias("n_loose"),
            n_main.alias("n_main"),
        )
    )
    if disconnected_groups.isEmpty():
        return components

    # Residual members (outside the largest component) fill the first blocks and are compared with every block.
    # Members of the largest component are compared only with the residual blocks.
    n_residual = col("n_loose")
    n_main = col("n_main")
    is_residual = col("root") != col("main")
    assignments = (
        skew_aware_join(labelled, disconnected_groups, ["group"], col("node"), "inner")
        .withColumn(
            "block",
            when(is_residual, hash_bucket(n_residual)).otherwise(
                n_residual + hash_bucket(n_main)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), n_residual + when(is_residual, n_main).otherwise(0) - 1
                )
            ),
        )
    )
    return connected_components(
        components.unionByName(_compare_block_pairs(assignments, payloads, matcher)),
        workspace,
    )
