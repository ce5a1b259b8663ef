"""Read and write UTF-8 CSV (RFC 4180) with a header row. Only empty fields are null; other values are preserved."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv

from loanweave.functions.sql_text import quote
from loanweave.sources.csv_records import QuotedLines
from loanweave.sources.schemas import to_ddl
from loanweave.sources.scratch import materialize

LARGE_FILE_BYTES = 64 * 2**20

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = _CSV_OPTIONS | {
    # Without this, the parser treats a NUL character inside quotes as an escape character and drops it.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# Formats that are safe to cast to a number. Leading zeros or surrounding whitespace indicate a string code.
_INTEGER_PATTERN = r"\A-?(0|[1-9]\d*)\z"
_NUMBER_PATTERN = (
    r"\A(-?((0|[1-9]\d*)(\.\d*)?|\.\d+)([eE][-+]?\d+)?|-?inf|-?Infinity|NaN)\z"
)
_TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files that round-trips through `read_csv`."""
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a CSV file or directory, lowercasing the column names.

    Columns are matched to `column_types` by name, and undeclared types are inferred. A value that
    cannot be parsed as its type fails the job instead of becoming null.

    Small files are read whole, and large files are split across tasks. If a large file contains a multiline
    field, the table is parsed eagerly and materialized in the scratch directory.
    """
    declared_types = column_types or {}
    header = spark.read.options(**_READ_OPTIONS).csv(path).columns
    resolved_types = {
        name.lower(): declared_types.get(name.lower(), "string") for name in header
    }
    selected_columns = (
        [name.lower() for name in columns] if columns else list(resolved_types)
    )
    multiline, records_df = "string" in resolved_types.values(), None
    if (
        multiline
        and not spark.read.text(path)
        .filter(col("_metadata.file_size") > LARGE_FILE_BYTES)
        .isEmpty()
    ):
        quoted_lines = QuotedLines(spark, path)
        multiline = quoted_lines.span_lines
        records_df = (
            quoted_lines.records(header)
            if quoted_lines.span_lines and quoted_lines.are_balanced
            else None
        )

    def scan_csv() -> DataFrame:
        if records_df is not None:
            return records_df.select(
                from_csv("value", to_ddl(resolved_types), _READ_OPTIONS).alias("row")
            ).select("row.*")
        schema = to_ddl(dict(zip(header, resolved_types.values())))
        return (
            spark.read.options(**_READ_OPTIONS, multiLine=multiline)
            .schema(schema)
            .csv(path)
            .toDF(*resolved_types)
        )

    if undeclared_columns := [
        name for name in selected_columns if name not in declared_types
    ]:
        resolved_types.update(_infer_types(scan_csv(), undeclared_columns))
    df = scan_csv().selectExpr(*map(quote, selected_columns))
    return df if records_df is None else materialize(df, "parsed")


def _infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column, in a single full scan."""

    def build_type_index_expr(column: str) -> str:
        return f"""max(CASE
            WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN CASE
                WHEN try_cast({column} AS int) IS NOT NULL THEN 0
                WHEN try_cast({column} AS bigint) IS NOT NULL THEN 1
                ELSE 3 END
            WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN 2
            WHEN {column} IS NOT NULL THEN 3 END)"""

    type_indices = raw_df.selectExpr(
        *(build_type_index_expr(quote(name)) for name in columns)
    ).first()
    return {
        name: _TYPE_WIDENING_ORDER[-1 if index is None else index]
        for name, index in zip(columns, type_indices)
    }
