"""Helpers for building SQL expression strings.

Projections over hundreds of columns are built as strings because every `Column` method makes a JVM
call, which adds seconds to a wide plan. Use these helpers only for names and numbers; always pass
strings that come from the data through `lit`.
"""

import math
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def name_literal(name: str) -> str:
    """Format a column or type name as a SQL string literal."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Format a full-precision double literal. Spark would parse a bare `365.25` as a decimal."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def column_array(columns: Iterable[str], element_type: str = "double") -> str:
    """Build an array from the given columns, cast to `element_type`."""
    elements = array(f"CAST({quote(column)} AS {element_type})" for column in columns)
    return f"CAST({elements} AS array<{element_type}>)"


def is_finite(expression: str) -> str:
    """Build a predicate that is true for finite values, false for NaN or infinity, and null for null input."""
    return f"abs(double({expression})) < {number(math.inf)}"


def nan_as_null(expression: str) -> str:
    """Cast to double and replace NaN with null, since Spark orders NaN above all other values."""
    return f"nanvl(double({expression}), NULL)"


def indicator(condition: str) -> str:
    """Build an expression that is 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clip_lower(expression: str, lower: int) -> str:
    """Clip a value to a lower bound. Unlike `greatest`, this preserves nulls."""
    return f"IF({expression} < {lower}, {lower}, {expression})"


def clip(expression: str, lower: str, upper: str) -> str:
    """Clip a value to [`lower`, `upper`]. Null values are preserved and null bounds are ignored."""
    return (
        f"CASE WHEN {expression} < {lower} THEN {lower} "
        f"WHEN {expression} > {upper} THEN {upper} ELSE {expression} END"
    )
