"""Test helpers for inspecting DataFrames and comparing results with reference SQL queries."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas, null counts and rows match, ignoring row order and floating-point rounding."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_pdf, expected_pdf = (
        table.sort_by(sort_keys).to_pandas() for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual_pdf, expected_pdf, check_exact=False, rtol=1e-8, atol=1e-9
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_by_key(df: DataFrame, key: str | Sequence[str]) -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    collected = df.collect()
    by_key = {
        row[key] if isinstance(key, str) else tuple(row[name] for name in key): row
        for row in collected
    }
    assert len(by_key) == len(collected)
    return by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
