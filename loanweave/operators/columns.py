"""Select columns, and unpivot wide tables to long format so that a single query plan handles all columns."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get
from pyspark.sql.types import NumericType, StringType, StructField

from loanweave.functions import sql_text
from loanweave.functions.sql_text import name_literal, quote
from loanweave.sources.tables import create_local_table

# Builds the SQL aggregate expression that computes a metric for a column.
ColumnMetric = Callable[[StructField], str]

_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}
# Above this column count, one aggregate per column generates too much code for the JVM to run efficiently.
_MAX_FLAT_COLUMNS = 32


def column_names(
    df: DataFrame,
    kind: Literal["numeric", "text"] | None = None,
    prefix: str = "",
    contains: Collection[str] = ("",),
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of columns matching `kind`, `prefix` and any substring in `contains`, in schema order."""
    return [
        field.name
        for field in df.schema
        if (kind is None or isinstance(field.dataType, _TYPES_BY_KIND[kind]))
        and field.name.startswith(prefix)
        and any(substring.lower() in field.name.lower() for substring in contains)
        and field.name not in exclude
    ]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns, quoting their names so that they may contain dots or spaces."""
    return df.selectExpr(*map(quote, columns))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, but for SQL strings: replace existing columns in place and append new ones."""
    projection = {name: quote(name) for name in df.columns}
    projection.update(
        {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())


def name_at(names: Sequence[str], position_col: str = "position") -> Column:
    """Look up the entry of `names` at the zero-based index in `position_col`."""
    return expr(f"string({sql_text.array(map(name_literal, names))}[{position_col}])")


def column_list(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one (position, column_name) row per column, used to keep columns with no values in a report."""
    return create_local_table(
        spark, enumerate(columns), "position int, column_name string"
    )


def to_long(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column, with `id_columns`, position, value and column_name.

    This explodes a single array rather than calling `unpivot`, which compiles a projection per column.
    """
    packed_df = df.selectExpr(
        *map(quote, id_columns),
        f"{sql_text.column_array(columns, value_type)} AS _cells",
    )
    # posexplode_outer stops the optimizer from building each array a second time to check its size. A non-nullable
    # position stops it from adding filters that prevent shuffle reuse between two branches of the plan.
    explode_fn = "posexplode_outer" if columns else "posexplode"
    long_df = packed_df.selectExpr(
        *map(quote, id_columns), f"{explode_fn}(_cells) AS (position, value)"
    )
    position = expr("coalesce(position, 0) AS position")
    return long_df.select(
        *map(quote, id_columns),
        position,
        "value",
        name_at(columns).alias("column_name"),
    )


def unpivot_features(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot all columns except `id_columns` to (feature, feature_value, feature_text), retaining nulls."""
    numeric_cols = column_names(df, "numeric", exclude=id_columns)
    text_cols = column_names(df, exclude=[*id_columns, *numeric_cols])
    packed_df = with_expressions(
        df,
        {
            "_texts": sql_text.column_array(text_cols, "string"),
            **dict.fromkeys(text_cols, "NULL"),
        },
    )
    return to_long(packed_df, text_cols + numeric_cols, [*id_columns, "_texts"]).select(
        *id_columns,
        col("column_name").alias("feature"),
        col("value").alias("feature_value"),
        get("_texts", col("position")).alias("feature_text"),
    )


def compute_column_metrics(
    df: DataFrame, metrics: Mapping[str, ColumnMetric]
) -> DataFrame:
    """Return position, column_name, column_type, n_rows and `metrics` for each column, in a single scan.

    Each metric must ignore nulls and return the same data type for all columns.
    """
    is_wide = len(df.columns) > _MAX_FLAT_COLUMNS
    metrics_df = (
        _aggregate_long(df, metrics) if is_wide else _aggregate_wide(df, metrics)
    )
    return metrics_df.select(
        "position",
        name_at(df.columns).alias("column_name"),
        name_at([column_type for _, column_type in df.dtypes]).alias("column_type"),
        "n_rows",
        *metrics,
    )


def _aggregate_wide(df: DataFrame, metrics: Mapping[str, ColumnMetric]) -> DataFrame:
    """Compute one aggregate per column and metric, which has the lowest per-row cost."""
    totals_df = df.selectExpr(
        "count(*) AS n_rows",
        *(
            f"{sql_text.array(map(metric, df.schema))} AS {name}"
            for name, metric in metrics.items()
        ),
    )
    exploded_df = totals_df.selectExpr(
        "*", f"explode(sequence(0, {len(df.columns) - 1})) AS position"
    )
    return exploded_df.selectExpr(
        "position", "n_rows", *(f"{name}[position] AS {name}" for name in metrics)
    )


def _aggregate_long(df: DataFrame, metrics: Mapping[str, ColumnMetric]) -> DataFrame:
    """Compute one aggregate per data type and metric, grouped by column, to keep the generated code small.

    Columns are ordered by type and assigned a `slot` index in that order. Each input row is exploded into one row
    per slot, with one value column per type. Only the column matching the slot's type is populated.
    """
    array_exprs, value_exprs, slot_order = [], [], []
    when_clauses = dict.fromkeys(metrics, "")
    for data_type in dict.fromkeys(field.dataType for field in df.schema):
        type_columns = [
            field.name for field in df.schema if field.dataType == data_type
        ]
        value_field = StructField(f"_cell_{len(value_exprs)}", data_type)
        array_exprs.append(
            f"{sql_text.array(map(quote, type_columns))} AS {value_field.name}"
        )
        value_exprs.append(
            f"get({value_field.name}, slot - {len(slot_order)}) AS {value_field.name}"
        )
        slot_order += type_columns
        for name, metric in metrics.items():
            when_clauses[
                name
            ] += f" WHEN slot < {len(slot_order)} THEN {metric(value_field)}"

    # An all-null placeholder row, excluded from n_rows, ensures an empty table still yields a result per column.
    placeholder_df = df.sparkSession.sql("SELECT 0 AS counted")
    positions = sql_text.array(str(df.columns.index(name)) for name in slot_order)
    return (
        df.selectExpr("1 AS counted", *array_exprs)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .selectExpr("*", f"explode(sequence(0, {len(slot_order) - 1})) AS slot")
        .selectExpr("slot", "counted", *value_exprs)
        .groupBy("slot")
        .agg(
            expr(f"{positions}[slot] AS position"),
            F.sum("counted").alias("n_rows"),
            *(expr(f"CASE {when_clauses[name]} END AS {name}") for name in metrics),
        )
    )
