"""Helpers that decide whether to collect, broadcast or repartition a table based on its measured size."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from loanweave import settings
from loanweave.sources.scratch import materialize

_MIN_CELLS_PER_TASK = 1_000_000
_MAX_PARTITION_SKEW = 3


class TableSize(NamedTuple):
    """Upper bounds on a table's row count and largest group, and the fraction of rows in its largest partition."""

    rows: int
    group_rows: int
    partition_share: float = 0.0

    @classmethod
    def of(cls, df: DataFrame, groups_per_row: int = 1) -> "TableSize":
        """Measure `df`, or its unpivoted form in which each row adds one value to each of `groups_per_row` groups."""
        partition_counts = (
            df.select(spark_partition_id().alias("part")).groupBy("part").count()
        )
        n_rows, max_partition_rows = partition_counts.selectExpr(
            "coalesce(sum(count), 0)", "max(count)"
        ).first()
        return cls(
            n_rows * groups_per_row,
            n_rows,
            max_partition_rows / n_rows if n_rows else 0.0,
        )


def try_collect_as_local_table(
    df: DataFrame, max_rows: float = math.inf
) -> DataFrame | None:
    """Collect `df` into a local DataFrame, or return None if it exceeds `max_rows` or the broadcast limit."""
    spark = df.sparkSession
    limit = min(settings.get_max_broadcast_rows(spark), max_rows)
    arrow_table = df.limit(limit + 1).toArrow()
    return (
        spark.createDataFrame(arrow_table, df.schema)
        if arrow_table.num_rows <= limit
        else None
    )


def collect_as_local_table(df: DataFrame) -> DataFrame:
    """Collect a small result, such as one row per column, into a local DataFrame that several queries can reuse."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table of any size for joining, and add a broadcast hint if it is small."""
    materialized_df = materialize(df, "lookup")
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= settings.get_max_broadcast_rows(df.sparkSession)
        else materialized_df
    )


def repartition_for_parallelism(
    df: DataFrame, cells_per_row: int, size: TableSize | None = None
) -> DataFrame:
    """Repartition a table across the cores before an operation that expands each row into many cells.

    It is shuffled only if its partitioning would leave most cores idle, as with a file that has one row group.
    """
    size = size or TableSize.of(df)
    max_useful_tasks = math.ceil(size.group_rows * cells_per_row / _MIN_CELLS_PER_TASK)
    n_tasks = min(df.sparkSession.sparkContext.defaultParallelism, max_useful_tasks)
    return (
        df.repartition(n_tasks)
        if size.partition_share * n_tasks > _MAX_PARTITION_SKEW
        else df
    )
