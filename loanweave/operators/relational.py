"""Joins between parent and history tables, unions and top-k reports."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from loanweave import settings
from loanweave.functions.sql_text import quote

_MAX_SKEWED_KEYS = 1_000
_SAMPLES_PER_SKEWED_KEY = 100
_HLL_PRECISION = 14


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_name(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def combine_single_rows(single_row_dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine DataFrames with disjoint columns and at most one row each into a single row."""
    unioned_df = union_all(single_row_dfs)
    return unioned_df.selectExpr(
        *(f"max({quote(name)}) AS {quote(name)}" for name in unioned_df.columns)
    )


def tables_match_by_checksum(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two tables have the same schema and rows, using a checksum to avoid shuffling the rows."""
    if left.dtypes != right.dtypes:
        return False
    # JSON preserves full precision and which column is null; hashing the columns directly would not.
    checksum = "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38, 0))) AS checksum"
    left_summary, right_summary = union_all(
        df.selectExpr("count(*) AS n_rows", checksum) for df in (left, right)
    ).collect()
    return left_summary == right_summary


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent keys whose row count exceeds the per-task row limit.

    The keys are estimated from a sample and affect only the query plan, never the results. The list is capped;
    any key cut off by the cap accounts for at most about 0.1% of the rows.
    """
    max_rows_per_task = settings.rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SKEWED_KEY / max_rows_per_task)
    sample_counts = count_rows_per_key(
        df.select(key).sample(fraction=fraction, seed=0), key
    )
    skewed_df = sample_counts.filter(
        col("n_rows") > fraction * max_rows_per_task
    ).orderBy(desc("n_rows"))
    return [row[key] for row in skewed_df.limit(_MAX_SKEWED_KEYS).collect()]


def semi_join(
    child: DataFrame, parent: DataFrame, key: str, skewed_keys: list | None = None
) -> DataFrame:
    """Return the rows of `child` whose key exists in `parent`, unchanged and including duplicates.

    A small parent is broadcast. Otherwise, rows with skewed keys are filtered without a shuffle so that they
    do not overload a single task, and the remaining rows use a shuffle join. If the child's skewed keys are
    already known, pass them as `skewed_keys` to skip `find_skewed_keys`.
    """
    parent_keys = parent.select(col(key).alias("_parent_key"))
    join_condition = col(key) == col("_parent_key")
    if parent_keys.count() <= settings.get_max_broadcast_rows(child.sparkSession):
        return child.join(broadcast(parent_keys), join_condition, "left_semi")

    parent_keys, skewed_keys = parent_keys.distinct(), (
        find_skewed_keys(child, key) if skewed_keys is None else skewed_keys
    )
    if not skewed_keys:
        return child.join(parent_keys, join_condition, "left_semi")
    matched_skewed_keys = [
        row[0]
        for row in parent_keys.filter(col("_parent_key").isin(skewed_keys)).collect()
    ]
    non_skewed_df = child.filter(~col(key).isin(skewed_keys)).join(
        parent_keys, join_condition, "left_semi"
    )
    return non_skewed_df.unionByName(child.filter(col(key).isin(matched_skewed_keys)))


def semi_join_via_bridge(
    child: DataFrame,
    bridge: DataFrame,
    parent: DataFrame,
    link_key: str,
    parent_key: str,
) -> DataFrame:
    """Return the rows of `child` whose `link_key` the bridge table maps to a `parent_key` in `parent`."""
    return semi_join(
        child,
        semi_join(bridge.select(link_key, parent_key), parent, parent_key),
        link_key,
    )


def bridge_join(
    child: DataFrame,
    bridge: DataFrame,
    link_key: str,
    parent_key: str,
    skewed_keys: list | None = None,
) -> DataFrame:
    """Join each row of `child` to every distinct `parent_key` that the bridge table maps its `link_key` to.

    Aggregate `child` by `link_key` first to remove skew on that side. Link keys that map to many parent keys
    are salted; if they are already known, pass them as `skewed_keys`.
    """
    key_mapping = bridge.select(link_key, parent_key).distinct()
    skewed_keys = (
        find_skewed_keys(bridge, link_key) if skewed_keys is None else skewed_keys
    )
    if not skewed_keys:
        return child.join(key_mapping.hint("merge"), link_key)
    n_salts = when(
        col(link_key).isin(skewed_keys),
        child.sparkSession.sparkContext.defaultParallelism,
    ).otherwise(1)
    replicated_child = child.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    salted_mapping = key_mapping.withColumn("_salt", pmod(F.hash(parent_key), n_salts))
    return replicated_child.join(
        salted_mapping.hint("merge"), [link_key, "_salt"]
    ).drop("_salt")


def join_features(
    base: DataFrame,
    features: Iterable[DataFrame],
    key: str,
    zero_fill: Collection[str] = (),
) -> DataFrame:
    """Left-join feature tables with one row per key, then fill nulls in the `zero_fill` columns with 0.

    Per-key aggregates are already partitioned by the key, so the sort-merge joins shuffle only `base`, once. Each
    table's columns are packed into one struct, which a join copies as a block instead of field by field.
    """
    tables = [base, *features]
    packed_tables = [
        table.selectExpr(quote(key), f"struct(* EXCEPT ({quote(key)})) AS _{i}")
        for i, table in enumerate(tables)
    ]
    joined_df = reduce(
        lambda left, right: left.join(right.hint("merge"), key, "left"), packed_tables
    )
    column_exprs = {
        name: f"_{i}.{quote(name)}"
        for i, table in enumerate(tables)
        for name in table.columns
    }
    column_exprs |= {key: quote(key)} | {
        name: f"coalesce({column_exprs[name]}, 0)" for name in zero_fill
    }
    return joined_df.selectExpr(
        *(f"{sql} AS {quote(name)}" for name, sql in column_exprs.items())
    )


def count_rows_per_key(
    df: DataFrame, key: str, output_col: str = "n_rows"
) -> DataFrame:
    """Count the rows for each non-null key."""
    return (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias(output_col))
    )


def key_coverage(
    parents: Mapping[str, DataFrame],
    row_counts: Mapping[str, DataFrame],
    key: str,
    parent_col: str,
) -> DataFrame:
    """For each parent and child table, count matching child rows and parent keys with and without a match.

    `row_counts` maps each child table's name to its `count_rows_per_key` output.
    """
    parent_keys = union_with_source_name(
        {name: parent.select(key) for name, parent in parents.items()}, parent_col
    )
    matched_counts = (
        union_with_source_name(row_counts, "table_name")
        .join(parent_keys, key)
        .drop(key)
    )
    parent_counts = union_with_source_name(
        {
            name: parent.agg(count("*").alias("n_keys"))
            for name, parent in parents.items()
        },
        parent_col,
    ).withColumn("table_name", explode(lit(list(row_counts))))
    return (
        union_all([matched_counts, parent_counts])
        .groupBy(parent_col, "table_name")
        .agg(
            coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
            count("n_rows").alias("n_covered"),
            (F.max("n_keys") - count("n_rows")).alias("n_uncovered"),
            avg("n_rows").alias("rows_per_client"),
        )
    )


def distinct_keys(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the row count and exact distinct count for each table and each key column it contains."""
    return union_all(
        table.agg(
            count("*").alias("n_rows"), count_distinct(key).alias("n_distinct")
        ).select(lit(name).alias("table_name"), lit(key).alias("key_name"), "*")
        for name, table in tables.items()
        for key in keys
        if key in table.columns
    )


def approx_distinct_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts per table and key, and across all tables under the table_name 'all'.

    Each table is scanned once into HyperLogLog sketches (0.8% standard error), which are then merged.
    """

    def build_sketches(table: DataFrame) -> DataFrame:
        key_sketches = [
            struct(
                lit(key).alias("key_name"),
                hll_sketch_agg(col(key).cast("bigint"), _HLL_PRECISION).alias("sketch"),
            )
            for key in keys
            if key in table.columns
        ]
        aggregated_df = table.agg(
            count("*").alias("n_rows"), array(*key_sketches).alias("per_key")
        )
        return aggregated_df.select("n_rows", inline("per_key"))

    return (
        union_with_source_name(
            {name: build_sketches(table) for name, table in tables.items()}, "source"
        )
        .withColumn("table_name", explode(array("source", lit("all"))))
        .groupBy("table_name", "key_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def global_row_number(*order_by: Column | str) -> Column:
    """Number rows from 1 over an unpartitioned window. Use only on bounded tables, such as one row per column."""
    return row_number().over(Window.orderBy(*order_by))


def top_k(
    df: DataFrame, by: Column, k: int, tiebreak_col: str, descending: bool = True
) -> DataFrame:
    """Return the first `k` rows ordered by `by`, nulls last, with a `rank` column. Each task keeps only `k` rows."""
    order_by = [
        by.desc_nulls_last() if descending else by.asc_nulls_last(),
        asc(tiebreak_col),
    ]
    return (
        df.orderBy(*order_by).limit(k).withColumn("rank", global_row_number(*order_by))
    )


def top_and_bottom_k(df: DataFrame, by: Column, k: int, tiebreak_col: str) -> DataFrame:
    """Return the `k` 'highest' and `k` 'lowest' rows where `by` is not null, labeled by tail and tail_rank."""
    non_null_df = df.filter(by.isNotNull())
    tails = {
        "highest": top_k(non_null_df, by, k, tiebreak_col),
        "lowest": top_k(non_null_df, by, k, tiebreak_col, descending=False),
    }
    return union_with_source_name(tails, "tail").withColumnRenamed("rank", "tail_rank")
