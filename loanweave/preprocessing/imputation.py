"""Impute missing values from training statistics.

Every column gets a fill value, even if it has no missing values in the training data.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from loanweave.functions.sql_text import is_finite, nan_as_null, number, quote
from loanweave.operators.categories import categorical_summary
from loanweave.operators.columns import (
    compute_column_metrics,
    select_columns,
    with_expressions,
)
from loanweave.operators.quantiles import exact_quantiles, medians

MISSING_CATEGORY = "missing"


def _fill_missing_values(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    fill_exprs = {
        name: f"coalesce({nan_as_null(quote(name))}, {number(fill_value)})"
        for name, fill_value in fill_values.items()
    }
    return with_expressions(df, fill_exprs)


@dataclass(frozen=True)
class NumericImputer:
    """Imputer that replaces null and NaN with per-column `fills`, and infinities with per-column `replacements`."""

    fills: Mapping[str, float | None]
    replacements: Mapping[str, float | None]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        zero_filled: Collection[str] = (),
    ) -> "NumericImputer":
        """Fit an imputer that fills missing values with the median, or with 0 for `zero_filled` columns.

        Infinities are replaced with the median of the finite values, computed after that fill.
        """
        zero_fills = dict.fromkeys(zero_filled, 0.0)
        stats = exact_quantiles(
            _fill_missing_values(train_df, zero_fills),
            columns,
            {"median": 0.5},
            finite_only=False,
        ).collect()
        column_medians = dict.fromkeys(columns) | {
            row.column_name: row.median for row in stats
        }
        fills = column_medians | zero_fills
        # Median imputation does not change the median, so only columns with infinities need a second pass.
        inf_columns = [
            row.column_name
            for row in stats
            if math.isinf(row.smallest) or math.isinf(row.largest)
        ]
        replacements = column_medians | medians(
            _fill_missing_values(train_df, {name: fills[name] for name in inf_columns}),
            inf_columns,
        )
        fill_overrides = {
            name: replacements[name]
            for name in inf_columns
            if not math.isfinite(fills[name])
        }
        return cls(fills | fill_overrides, replacements)

    @classmethod
    def fit_finite_medians(
        cls, train_df: DataFrame, columns: Sequence[str]
    ) -> "NumericImputer":
        """Fit an imputer that replaces both missing and infinite values with the median of the finite values."""
        finite_medians = medians(train_df, columns)
        return cls(finite_medians, finite_medians)

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast the fitted columns to double and impute their missing and infinite values."""

        def build_impute_expr(name: str) -> str:
            column = f"double({quote(name)})"
            fill_value = self.fills[name]
            replacement = self.replacements[name]
            when_clauses = f"WHEN {is_finite(column)} THEN {column}"
            if replacement != fill_value:
                when_clauses += f" WHEN abs({column}) = {number(math.inf)} THEN {number(replacement)}"
            return f"coalesce(CASE {when_clauses} END, {number(fill_value)})"

        return with_expressions(
            df, {name: build_impute_expr(name) for name in self.fills}
        )


def count_infinite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count infinite values of either sign, returning one row per `column_name`."""
    metrics = {
        "n_infinite": lambda field: f"count_if(abs(double({quote(field.name)})) = {number(math.inf)})"
    }
    return compute_column_metrics(select_columns(df, columns), metrics).select(
        "column_name", "n_infinite"
    )


@dataclass(frozen=True)
class TextImputer:
    """Imputer that replaces nulls in string columns with per-column `fills`."""

    fills: Mapping[str, str]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "TextImputer":
        """Fit an imputer that fills with the mode (the smallest value on a tie), or 'missing' for all-null columns."""
        stats = categorical_summary(train_df, columns).collect()
        return cls(
            {
                row.column_name: row.top_value if row.n_distinct else MISSING_CATEGORY
                for row in stats
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill nulls in the fitted columns."""
        return df.withColumns(
            {
                name: coalesce(quote(name), lit(fill_value))
                for name, fill_value in self.fills.items()
            }
        )
