"""Test relational operators with duplicate rows, orphan rows, many-to-many mappings and hot keys."""

from pyspark.sql.functions import col

from loanweave.operators import relational
from loanweave.sources.tables import create_local_table
from tests.support import get_physical_plan, rows


def test_semi_join_preserves_duplicates_and_handles_hot_keys(spark, either_plan):
    data = (
        [(1, "kept")] * 100
        + [(2, "dropped")] * 100
        + [(key, "rare") for key in range(3, 30)]
        + [(None, "none")]
    )
    child_df = create_local_table(spark, data, "k int, note string")
    parent_df = create_local_table(
        spark, [(1,), (1,), (5,), (7,), (99,), (None,)], "k int"
    )
    assert rows(relational.semi_join(child_df, parent_df, "k")) == [
        (1, "kept")
    ] * 100 + [(5, "rare"), (7, "rare")]


def test_semi_join_avoids_shuffling_hot_keys_when_parent_is_large(spark, small_limits):
    child_df = spark.range(300).selectExpr("IF(id % 3 = 0, 777, id) AS k")
    plan = get_physical_plan(
        relational.semi_join(child_df, spark.range(1000).toDF("k"), "k")
    )
    assert "Broadcast" not in plan
    assert "Union" in plan


def test_bridge_joins_deduplicate_bridge_rows(spark):
    bridge_df = create_local_table(
        spark, [(10, 1), (10, 1), (10, 2), (11, 3)], "credit int, client int"
    )
    monthly_df = create_local_table(
        spark,
        [(10, "a"), (10, "a"), (11, "b"), (12, "orphan")],
        "credit int, note string",
    )
    cohort_df = create_local_table(spark, [(1,), (2,)], "client int")
    joined_df = relational.bridge_join(monthly_df, bridge_df, "credit", "client")
    assert rows(joined_df, "client", "note") == [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "b"),
    ]
    assert rows(
        relational.semi_join_via_bridge(
            monthly_df, bridge_df, cohort_df, "credit", "client"
        )
    ) == [(10, "a"), (10, "a")]


def test_bridge_join_salts_skewed_join_keys(spark, small_limits):
    bridge_df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 0, id) AS credit", "id AS client"
    )
    joined_df = relational.bridge_join(
        spark.range(3).toDF("credit"), bridge_df.union(bridge_df), "credit", "client"
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert rows(joined_df) == [
        *((0, client_id) for client_id in range(0, 300, 3)),
        (1, 1),
        (2, 2),
    ]


def test_join_features_preserves_column_order_and_zero_fills_only_requested_columns(
    spark,
):
    base_df = create_local_table(spark, [("x", 1), ("y", 2)], "`a name` string, k int")
    features_df = create_local_table(
        spark, [(1, 4, 0.5), (9, 1, 0.1)], "k int, n bigint, `mean.value` double"
    )
    joined_df = relational.join_features(base_df, [features_df], "k", zero_fill=["n"])
    assert joined_df.columns == ["a name", "k", "n", "mean.value"]
    assert rows(joined_df) == [("x", 1, 4, 0.5), ("y", 2, 0, None)]
    assert rows(relational.join_features(base_df.select("k"), [features_df], "k")) == [
        (1, 4, 0.5),
        (2, None, None),
    ]


def test_key_coverage_includes_empty_parent_and_child_tables(spark):
    parents = {"some": spark.range(3), "none": spark.range(0)}
    children = {
        "used": spark.range(8).selectExpr("id % 2 * 50 AS id"),
        "unused": spark.range(0),
    }
    counts = {
        name: relational.count_rows_per_key(child_df, "id")
        for name, child_df in children.items()
    }
    assert rows(relational.key_coverage(parents, counts, "id", "parent")) == [
        ("none", "unused", 0, 0, 0, None),
        ("none", "used", 0, 0, 0, None),
        ("some", "unused", 0, 0, 3, None),
        ("some", "used", 4, 1, 2, 4.0),
    ]


def test_top_and_bottom_k_skips_nulls_and_breaks_ties_consistently(spark):
    df = create_local_table(
        spark,
        [("b", 1.0), ("a", 1.0), ("c", None), ("d", 0.0)],
        "name string, r double",
    )
    assert rows(
        relational.top_and_bottom_k(df, col("r"), 2, "name"),
        "tail",
        "tail_rank",
        "name",
    ) == [
        ("highest", 1, "a"),
        ("highest", 2, "b"),
        ("lowest", 1, "d"),
        ("lowest", 2, "a"),
    ]


def test_checksum_ignores_row_order_but_detects_null_position_and_rounding_differences(
    spark,
):
    def make_df(*data):
        return create_local_table(spark, data, "a double, b double")

    assert relational.tables_match_by_checksum(
        make_df((1.0, None), (0.3, 2.0)), make_df((0.3, 2.0), (1.0, None))
    )
    assert not relational.tables_match_by_checksum(
        make_df((1.0, None)), make_df((None, 1.0))
    )
    assert not relational.tables_match_by_checksum(
        make_df((0.3, 1.0)), make_df((0.1 + 0.2, 1.0))
    )
