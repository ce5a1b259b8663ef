"""Row-level column expressions."""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, try_divide, try_multiply, when


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null input."""
    return F.abs(value) < math.inf


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(try_multiply(lit(100.0), part), total)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def label_by_threshold(
    value: Column, labels: Mapping[float, str], default: str
) -> Column:
    """Return the label of the highest threshold that `value` strictly exceeds, or `default`. Nulls stay null."""
    cases = [
        when(value > threshold, labels[threshold])
        for threshold in sorted(labels, reverse=True)
    ]
    return coalesce(*cases, when(value.isNotNull(), default))


def bucketize(
    value: Column, edges: Sequence[float], closed: Literal["left", "right"] = "right"
) -> Column:
    """Return the zero-based index of the bucket containing `value`, or null if it is out of range."""
    if closed == "right":
        conditions = [(value > low) & (value <= high) for low, high in pairwise(edges)]
    else:
        conditions = [(value >= low) & (value < high) for low, high in pairwise(edges)]
    return coalesce(
        *(when(condition, bucket) for bucket, condition in enumerate(conditions))
    )
