"""Helpers for joining a job's results back to its input rows, regardless of data size and skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from loanweave import settings

# The narrow row size assumed by the row limits in `settings`, and the size of a document in narrow rows.
_NARROW_ROW_BYTES = 64
_NARROW_ROWS_PER_DOCUMENT = 40
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000


def to_utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_hash(text: str | Column) -> Column:
    """Return a 16-byte content hash, so that jobs do not depend on ids being unique or present."""
    return unhex(substring(sha2(to_utf8(text), 256), 1, 32))


def row_hash(text_key: Column, *cols: Column) -> Column:
    """Return a composite hash of a text key and other columns, any of which may be null."""
    aliased = (col.alias(f"_{i}") for i, col in enumerate(cols))
    return text_hash(to_json(struct(text_key.alias("text"), *aliased)))


def partition_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce `df` to a partition count suited to `n_rows` narrow rows, but not below the default parallelism.

    The session's shuffle partitions are sized for the corpus and would split a small table into near-empty files.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            8 * n_rows // settings.rows_per_task(spark),
        )
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a materialized `lookup` that has one row per key, with the key's frequency in `n_rows`.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled, and keys too
    frequent for a single task are salted with the hash of `salt_by`.
    """
    spark = df.sparkSession
    row_bytes = sum(map(_estimate_field_bytes, lookup.schema), lit(16).cast("bigint"))
    total_bytes, max_key_rows = lookup.agg(F.sum(row_bytes), F.max("n_rows")).first()
    if (total_bytes or 0) <= settings.get_max_broadcast_rows(spark) * _NARROW_ROW_BYTES:
        return df.join(broadcast(lookup), list(on), how)

    rows_per_task = max(1, settings.rows_per_task(spark) // _NARROW_ROWS_PER_DOCUMENT)
    if max_key_rows <= rows_per_task:
        return df.join(lookup, list(on), how)
    hot_keys = (
        lookup.filter(F.col("n_rows") > rows_per_task)
        .orderBy(desc("n_rows"), *on)
        .limit(_MAX_SALTED_KEYS)
    )
    salts = broadcast(
        hot_keys.select(*on, ceil(F.col("n_rows") / rows_per_task).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))
    row_salt = when(n_salts > 1, pmod(xxhash64(salt_by), n_salts)).otherwise(0)
    salted = df.join(salts, list(on), "left").withColumn("_salt", row_salt)
    replicated = lookup.join(salts, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def deduplicate_by_key(docs: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Attach one document with a matching `key`, as the struct `doc`, to each row of the materialized `lookup`.

    Only documents with a duplicate key (`n_rows` > 1) are shuffled for deduplication. A duplicate key may also
    have several rows in `lookup`.
    """
    keyed = docs.select(key.alias("key"), struct("*").alias("doc"))
    salt_by = to_json("doc")
    unique_docs = skew_aware_join(
        keyed, lookup.filter("n_rows = 1"), ["key"], salt_by, "inner"
    )
    duplicate_keys = lookup.filter("n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = skew_aware_join(
        keyed,
        duplicate_keys.select("key", "n_rows").distinct(),
        ["key"],
        salt_by,
        "inner",
    )
    return unique_docs.unionByName(
        duplicates.drop("n_rows").dropDuplicates(["key"]).join(duplicate_keys, "key")
    )


def flatten_with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Flatten the `doc` struct into columns and add `results`, replacing any fields of the same name."""
    result_names = {name.lower(): name for name in results}
    fields = {
        result_names.get(name.lower(), name): F.col("doc")[name]
        for name in df.schema["doc"].dataType.names
    }
    return df.select(
        *(column.alias(name) for name, column in (fields | results).items())
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (BinaryType, StringType)):
        return coalesce(octet_length(field.name), lit(0)) + 8
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        element_bytes = (
            16 + 8 * len(element_type) if isinstance(element_type, StructType) else 8
        )
        return (
            coalesce(array_size(field.name), lit(0)).cast("bigint") * element_bytes + 24
        )
    return lit(8)
