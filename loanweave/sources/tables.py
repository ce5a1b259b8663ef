"""Read and write named tables stored as `NAME.parquet` or `NAME.csv` (a single file or a directory of files)."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanweave.concurrency import map_concurrently
from loanweave.functions.sql_text import quote
from loanweave.sources import files
from loanweave.sources.csv_files import read_csv
from loanweave.sources.schemas import COLUMN_TYPES, RAW_TABLES
from loanweave.sources.scratch import materialize

log = logging.getLogger(__name__)

_SUFFIXES = (".parquet", ".csv", ".csv.gz")


def find_tables(
    spark: SparkSession,
    directory: str,
    names: Iterable[str],
    optional: Collection[str] = (),
) -> dict[str, str]:
    """Resolve table names to paths, matching file names case-insensitively and preferring Parquet.

    Missing `optional` tables are skipped with a warning; any other missing table raises FileNotFoundError.
    """
    entries = {entry.lower(): entry for entry in files.list_names(spark, directory)}
    paths, missing_tables = {}, []
    for name in names:
        if matches := [
            entries[name + suffix] for suffix in _SUFFIXES if name + suffix in entries
        ]:
            paths[name] = files.join(directory, matches[0])
        elif name in optional:
            log.warning("Skipping table %s: it is not in %s", name, directory)
        else:
            missing_tables.append(name)
    if missing_tables:
        raise FileNotFoundError(
            f"No CSV or Parquet file in {directory} for: {', '.join(missing_tables)}"
        )
    return paths


def is_parquet(path: str) -> bool:
    """Return whether the path has a Parquet extension."""
    return path.lower().endswith(".parquet")


def _read(
    spark: SparkSession, name: str, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    if not is_parquet(path):
        return read_csv(spark, path, COLUMN_TYPES.get(name), columns)
    df = spark.read.parquet(path)
    if (lowercase_columns := [column.lower() for column in df.columns]) != df.columns:
        df = df.toDF(*lowercase_columns)
    return (
        df.selectExpr(*(quote(column.lower()) for column in columns)) if columns else df
    )


def read_table(
    spark: SparkSession, directory: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table with lowercased column names, optionally selecting only `columns`."""
    return _read(spark, name, find_tables(spark, directory, [name])[name], columns)


def load_tables(
    spark: SparkSession,
    directory: str,
    names: Iterable[str] = RAW_TABLES,
    optional: Collection[str] = (),
    columns: Mapping[str, Sequence[str]] | None = None,
    reused_tables: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Load tables concurrently, keyed by name. `columns` optionally maps a table name to the columns to select.

    CSV tables listed in `reused_tables` are materialized in the scratch directory to avoid parsing them repeatedly.
    """
    paths = find_tables(spark, directory, names, optional)

    def load_table(name: str) -> DataFrame:
        df = _read(spark, name, paths[name], (columns or {}).get(name))
        should_materialize = (
            name in reused_tables
            and not is_parquet(paths[name])
            and not all(map(is_parquet, df.inputFiles()))
        )
        return materialize(df, name) if should_materialize else df

    return map_concurrently(spark, load_table, paths)


def table_path(directory: str, name: str) -> str:
    """Return the path that `write_table` uses for a table."""
    return files.join(directory, f"{name}.parquet")


def write_table(df: DataFrame, directory: str, name: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    path = table_path(directory, name)
    df.write.mode("overwrite").parquet(path)
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], directory: str
) -> dict[str, DataFrame]:
    """Overwrite Parquet tables concurrently and return DataFrames backed by the written files."""
    return map_concurrently(
        spark, lambda name: write_table(tables[name], directory, name), tables
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as settings or fitted values. Uses Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
