"""Exact running totals and ranks, without sorting a large group in one task.

Quantiles, ranking metrics, curves, samples and folds are all built on `running_totals`.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from loanweave import settings
from loanweave.operators.sizing import (
    TableSize,
    try_collect_as_local_table,
    prepare_lookup_table,
)
from loanweave.sources.scratch import materialize

_MAX_INLINE_RANK_ROWS = 10_000
_MIN_ROWS_TO_RANGE_PARTITION = 50_000
# Using several ranges per task reduces skew when the ranges are hash-partitioned.
_RANGES_PER_TASK = 4
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 20


def with_range_index(
    df: DataFrame, value_col: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of ascending `edges` at or below each non-null value, by JVM binary search."""
    if not edges:
        return df.withColumn(output_col, lit(0))
    splits = [-math.inf, *(edge + 0.0 for edge in edges), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_searched", outputCol=output_col, handleInvalid="keep"
    )
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
    bucketed_df = bucketizer.transform(
        df.withColumn("_searched", col(value_col).cast("double") + 0.0)
    )
    return bucketed_df.withColumn(
        output_col, coalesce(col(output_col).cast("int"), lit(0))
    ).drop("_searched")


def with_rank(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Add a 1-based row number to a table of any size. `order_by` must define a total order."""
    if (local_df := try_collect_as_local_table(df, _MAX_INLINE_RANK_ROWS)) is not None:
        return local_df.withColumn(
            output_col, row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )

    # Partition IDs and row IDs are nondeterministic across attempts, so materialize them before use.
    id_cols = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_cols),
        "ordered",
    )
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_part"))
    offsets = sorted_df.groupBy("_part").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    joined_df = sorted_df.join(prepare_lookup_table(offsets), "_part")
    return joined_df.withColumn(output_col, col("_id") + col("_shift")).drop(
        *id_cols, "_shift"
    )


def running_totals(
    df: DataFrame,
    value_col: str,
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
    descending: bool = False,
    size: TableSize | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null number in `value_col`, with three sums for each weight.

    NAME is the sum at that value, running_NAME the sum up to and including it, and total_NAME the sum
    over the group. Equal values are pre-aggregated before the shuffle, so frequent values do not cause skew.

    If a group may be too large for one task, all groups are partitioned into value ranges, which are
    summed separately and then offset. If `size` is not given, it is computed by counting the table.
    """
    spark = df.sparkSession
    size = size or TableSize.of(df)
    non_null_df = df.filter(col(value_col).isNotNull())
    sums_df = non_null_df.groupBy(*by, value_col).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    rows_per_core = max(
        size.rows // spark.sparkContext.defaultParallelism, _MIN_ROWS_TO_RANGE_PARTITION
    )
    rows_per_task = min(rows_per_core, settings.rows_per_task(spark))
    n_tasks = math.ceil(size.rows / rows_per_task)
    if size.group_rows <= rows_per_task:
        # Spark sizes partitions by bytes, which yields too few partitions for sorting such narrow rows.
        partitioned_df = sums_df.repartition(n_tasks, *by) if n_tasks > 1 else sums_df
        return _with_running_sums(
            partitioned_df, value_col, list(weights), by, descending
        )

    n_ranges = min(_RANGES_PER_TASK * n_tasks, _MAX_RANGES)
    bucketed_df = with_range_index(
        sums_df,
        value_col,
        _estimate_range_edges(non_null_df, value_col, size.rows, n_ranges),
        "_range",
    )
    return _with_running_sums_by_range(
        bucketed_df, value_col, list(weights), by, descending
    )


def _with_running_sums(
    sums_df: DataFrame,
    order_col: str,
    weight_cols: Sequence[str],
    by: Sequence[str],
    descending: bool,
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(
        desc(order_col) if descending else asc(order_col)
    )
    window_frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return sums_df.withColumns(
        {
            f"{prefix}_{name}": F.sum(name).over(frame)
            for prefix, frame in window_frames.items()
            for name in weight_cols
        }
    )


def _with_running_sums_by_range(
    bucketed_df: DataFrame,
    value_col: str,
    weight_cols: Sequence[str],
    by: Sequence[str],
    descending: bool,
) -> DataFrame:
    """Compute running sums within each range, then add the totals of the preceding ranges as offsets.

    Both branches reuse the same shuffle, and the offsets are joined on the keys the window already sorted by.
    """
    # Struct equality treats null fields as equal, which makes the join on the group columns null-safe.
    keyed_df = bucketed_df.select(
        "_range", struct(*by).alias("_group"), value_col, *weight_cols
    )
    partition_cols = ["_range", "_group"]
    range_totals = keyed_df.groupBy(partition_cols).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets = _with_running_sums(
        range_totals, "_range", weight_cols, ["_group"], descending
    ).select(
        *partition_cols,
        *(
            (col(f"running_{name}") - col(name)).alias(f"_before_{name}")
            for name in weight_cols
        ),
        *(col(f"total_{name}").alias(f"_all_{name}") for name in weight_cols),
    )
    within_range_sums = _with_running_sums(
        keyed_df, value_col, weight_cols, partition_cols, descending
    )
    return within_range_sums.join(offsets.hint("merge"), partition_cols).select(
        "_group.*",
        value_col,
        *weight_cols,
        *(
            (col(f"_before_{name}") + col(f"running_{name}")).alias(f"running_{name}")
            for name in weight_cols
        ),
        *(col(f"_all_{name}").alias(f"total_{name}") for name in weight_cols),
    )


def _estimate_range_edges(
    df: DataFrame, value_col: str, n_rows: int, n_ranges: int
) -> list[float]:
    """Estimate the edges of roughly equal-frequency ranges from a bounded sample. They affect only load balancing."""
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_rows)
    sampled_values = (
        df.select(col(value_col).cast("double"))
        .sample(fraction=fraction, seed=0)
        .toArrow()[0]
        .to_numpy()
    )
    sorted_values = np.sort(sampled_values[np.isfinite(sampled_values)])
    return np.unique(sorted_values[:: max(1, len(sorted_values) // n_ranges)]).tolist()
