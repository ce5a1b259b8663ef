"""Declarative per-key features computed from mergeable partial aggregates.

Every feature is a formula over counts, sums, minima and maxima. These aggregates can be merged in any order, so
one definition works for batch jobs, two-level rollups through a bridge table, streaming and upserts, and
each task reduces a skewed key to one row before the shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loanweave.functions import sql_text
from loanweave.functions.sql_text import quote
from loanweave.operators.columns import with_expressions


@dataclass(frozen=True)
class Aggregate:
    """A mergeable aggregate of a column, or the row count if there is no column."""

    function: Literal["count", "sum", "min", "max"]
    column: str | None = None

    @property
    def name(self) -> str:
        return quote(f"{self.function}_of_{self.column or 'rows'}")

    @property
    def from_rows(self) -> str:
        return f"{self.function}({quote(self.column) if self.column else '*'}) AS {self.name}"

    @property
    def from_totals(self) -> str:
        return f"{'sum' if self.function == 'count' else self.function}({self.name}) AS {self.name}"


@dataclass(frozen=True)
class Statistic:
    """A SQL expression and the aggregates it depends on."""

    sql: str
    totals: tuple[Aggregate, ...]


def _aggregate_to_statistic(agg: Aggregate) -> Statistic:
    return Statistic(agg.name, (agg,))


def count(column: str | None = None) -> Statistic:
    """Count the non-null values of a column, or all rows if no column is given."""
    return _aggregate_to_statistic(Aggregate("count", column))


def min_of(column: str) -> Statistic:
    """Return the minimum, or null if there are no values."""
    return _aggregate_to_statistic(Aggregate("min", column))


def max_of(column: str) -> Statistic:
    """Return the maximum, or null if there are no values."""
    return _aggregate_to_statistic(Aggregate("max", column))


def sum_of(column: str) -> Statistic:
    """Return the sum, or 0 if there are no values. For a 0/1 indicator, this counts the rows where it is 1."""
    sum_agg = Aggregate("sum", column)
    return Statistic(f"coalesce({sum_agg.name}, 0)", (sum_agg,))


def mean(column: str) -> Statistic:
    """Return the mean of the non-null values, or null if there are none."""
    sum_agg = Aggregate("sum", column)
    count_agg = Aggregate("count", column)
    return Statistic(
        f"try_divide({sum_agg.name}, {count_agg.name})", (sum_agg, count_agg)
    )


def ratio(numerator: Statistic, denominator: Statistic) -> Statistic:
    """Divide two statistics, clipping the denominator to at least 1. The result is null if either is null."""
    divisor = sql_text.clip_lower(denominator.sql, 1)
    return Statistic(
        f"({numerator.sql} / {divisor})", numerator.totals + denominator.totals
    )


def share(indicator_col: str) -> Statistic:
    """Return the fraction of all rows in which a 0/1 indicator is 1."""
    return ratio(sum_of(indicator_col), count())


def difference(left: Statistic, right: Statistic) -> Statistic:
    """Subtract `right` from `left`. The result is null if either is null."""
    return Statistic(f"({left.sql} - {right.sql})", left.totals + right.totals)


def any_positive(column: str) -> Statistic:
    """Return 1 if any value is greater than 0, otherwise 0."""
    max_stat = max_of(column)
    return Statistic(sql_text.indicator(f"{max_stat.sql} > 0"), max_stat.totals)


@dataclass(frozen=True)
class Rollup:
    """Feature definitions per `key`. `signals` are row-level SQL expressions that statistics can use as columns."""

    key: str
    features: Mapping[str, Statistic]
    signals: Mapping[str, str] = field(default_factory=dict)

    @property
    def _totals(self) -> list[Aggregate]:
        return list(
            dict.fromkeys(
                agg for feature in self.features.values() for agg in feature.totals
            )
        )

    def with_signals(self, df: DataFrame) -> DataFrame:
        """Add the signal columns, after widening downcast floats and replacing NaN with null."""
        float_cols = [
            name
            for name, column_type in df.dtypes
            if column_type in ("float", "double")
        ]
        normalized_df = with_expressions(
            df, {name: sql_text.nan_as_null(quote(name)) for name in float_cols}
        )
        return with_expressions(normalized_df, self.signals)

    def totals(self, df: DataFrame, per: str | None = None) -> DataFrame:
        """Compute partial aggregates for each non-null key, or for the finer-grained key `per` if given."""
        key = per or self.key
        keyed_df = self.with_signals(df).filter(f"{quote(key)} IS NOT NULL")
        return keyed_df.groupBy(key).agg(*(expr(agg.from_rows) for agg in self._totals))

    def merge(self, totals_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge partial aggregates into one row per key, computing `extra_aggs` in the same aggregation."""
        return totals_df.groupBy(self.key).agg(
            *(expr(agg.from_totals) for agg in self._totals), *extra_aggs
        )

    def with_features(self, totals_df: DataFrame) -> DataFrame:
        """Add the feature columns to the partial aggregates."""
        return with_expressions(
            totals_df, {name: feature.sql for name, feature in self.features.items()}
        )

    def finish(self, totals_df: DataFrame) -> DataFrame:
        """Compute the features from the partial aggregates, returning only the key and feature columns."""
        feature_exprs = (
            f"{feature.sql} AS {quote(name)}" for name, feature in self.features.items()
        )
        return totals_df.selectExpr(quote(self.key), *feature_exprs)

    def aggregate(self, df: DataFrame) -> DataFrame:
        """Compute one row of features per key in `df`, using one scan and one shuffle."""
        return self.finish(self.totals(df))
