"""Tests that skew-aware joins and connected components return the same rows regardless of execution plan."""

import random

from pyspark.sql.functions import col, count, spark_partition_id

from loanweave.llm.components import connected_components
from loanweave.llm.joins import skew_aware_join
from loanweave.sources.scratch import Workspace
from loanweave.sources.tables import create_local_table
from tests.llm import brute_force
from tests.support import rows


def test_skewed_key_is_salted_across_partitions_without_losing_rows(
    spark, small_limits
):
    skewed_df = spark.range(600).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS k")
    lookup_df = (
        skewed_df.filter("k < 40")
        .groupBy("k")
        .agg(count("*").alias("n_rows"), (col("k") * 2).alias("fact"))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined = (
            skew_aware_join(skewed_df, lookup_df, ["k"], col("id"))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row.id for row in joined) == list(range(600))
    assert all(row.fact == (2 * row.k if row.k < 40 else None) for row in joined)
    assert len({row.task for row in joined if row.k == 0}) > 4


def test_connected_components_handles_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 1500) for leaf in range(1000, 2000)),
        (5000, 5000),
        (7, 7),
    ]
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        with Workspace(spark, "test") as workspace:
            actual = rows(
                connected_components(
                    create_local_table(spark, edges * 2, "node bigint, root bigint"),
                    workspace,
                )
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
