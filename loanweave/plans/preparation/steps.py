"""Standalone cleaning steps that run on the raw applications, for inspection or reuse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loanweave.functions import sql_text
from loanweave.operators import correlation, distributions
from loanweave.operators.columns import (
    unpivot_features,
    name_at,
    to_long,
    with_expressions,
)
from loanweave.operators.sizing import collect_as_local_table
from loanweave.plans.applicants import (
    Splits,
    map_splits,
    read_split,
    read_splits,
    union_splits,
    write_splits,
)
from loanweave.plans.features.application import APPLICATION_FEATURES
from loanweave.plans.preparation.policy import CLEANING
from loanweave.preprocessing.clipping import Winsorizer
from loanweave.preprocessing.encoding import CategoryEncoder
from loanweave.preprocessing.imputation import (
    NumericImputer,
    TextImputer,
    count_infinite_values,
)
from loanweave.sources.schemas import (
    CLIENT_ID_COL,
    LABEL_COL,
    NON_FEATURE_COLUMNS,
    SPLIT_COL,
)
from loanweave.sources.scratch import new_scratch_path
from loanweave.sources.tables import write_table


def _unpivot_features(splits: Splits, features: Sequence[str]) -> DataFrame:
    long_df = to_long(union_splits(splits), features, [SPLIT_COL, CLIENT_ID_COL])
    return long_df.selectExpr(
        SPLIT_COL, CLIENT_ID_COL, "column_name AS feature", "value AS feature_value"
    )


def drop_and_flag_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sparse and redundant columns, add missing indicators, write both splits, and return them in long format."""
    flagged = map_splits(
        CLEANING.sparse_columns.transform, read_splits(spark, data_dir)
    )
    saved_splits = write_splits(
        spark, flagged, output_dir or new_scratch_path(spark, "flagged"), "flagged"
    )
    return unpivot_features(union_splits(saved_splits), NON_FEATURE_COLUMNS)


def infinite_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count infinite values per numeric feature, which indicate division by zero upstream."""
    train = read_split(spark, data_dir, "train")
    return count_infinite_values(train, CLEANING.numeric_features(train))


def impute_numeric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing and infinite numeric values, write both splits, and return the features in long format.

    The features are the numeric columns plus the annuity-to-income ratio. Also writes the `infinite_values`
    table, which counts the infinite values found in the training split.
    """
    output_path = output_dir or new_scratch_path(spark, "imputed")
    ratio_exprs = {"annuity_income_ratio": APPLICATION_FEATURES["annuity_income_ratio"]}
    splits = map_splits(
        lambda df: with_expressions(df, ratio_exprs), read_splits(spark, data_dir)
    )
    train = splits["train"]
    features = CLEANING.numeric_features(train)
    write_table(count_infinite_values(train, features), output_path, "infinite_values")
    imputer = NumericImputer.fit(train, features, CLEANING.zero_filled(train))
    return _unpivot_features(
        write_splits(
            spark, map_splits(imputer.transform, splits), output_path, "imputed"
        ),
        features,
    )


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical columns of both splits, imputing missing values with each column's training mode."""
    splits = read_splits(spark, data_dir)
    columns = CLEANING.text_features(splits["train"])
    return TextImputer.fit(splits["train"], columns).transform(
        union_splits(splits).select(SPLIT_COL, CLIENT_ID_COL, *columns)
    )


def winsorize_numeric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip features to the 1st and 99th training percentiles, write both splits, and return the features in long format."""
    splits = read_splits(spark, data_dir)
    features = CLEANING.clippable(splits["train"])
    clipped = map_splits(
        Winsorizer.fit(splits["train"], features, *CLEANING.clip_quantiles).transform,
        splits,
    )
    saved_splits = write_splits(
        spark, clipped, output_dir or new_scratch_path(spark, "clipped"), "clipped"
    )
    return _unpivot_features(saved_splits, features)


def clip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns affected by clipping, the number of rows clipped, and where large outliers are capped."""
    train = read_split(spark, data_dir, "train")
    return distributions.clip_report(train, CLEANING.clippable(train))


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded categorical values of both splits in long format, with missing indicators for frequency-encoded columns."""
    splits = read_splits(spark, data_dir)
    columns = CLEANING.text_features(splits["train"])
    encoder = CategoryEncoder.fit(
        splits["train"], columns, CLIENT_ID_COL, CLEANING.max_labels
    )
    encoded = encoder.transform(
        union_splits(splits).select(SPLIT_COL, CLIENT_ID_COL, *columns)
    )
    flag_names = [f"{name}_missing" for name in columns]
    flags_sql = sql_text.array(
        sql_text.quote(name) if name in encoded.columns else "int(NULL)"
        for name in flag_names
    )
    long_df = to_long(
        with_expressions(encoded, {"flags": flags_sql}),
        columns,
        [SPLIT_COL, CLIENT_ID_COL, "flags"],
    )
    return long_df.select(
        SPLIT_COL,
        CLIENT_ID_COL,
        "column_name",
        name_at([encoder.columns[name].encoding for name in columns]).alias("encoding"),
        col("value").alias("code"),
        expr("flags[position] AS missing_flag"),
    )


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of numeric application features whose correlation exceeds the collinearity threshold."""
    train = read_split(spark, data_dir, "train")
    return correlation.collinear_pairs(
        train, CLEANING.numeric_features(train), CLEANING.collinear_above
    )


def prune_collinear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the weaker predictor of each collinear pair, write both splits, and return the keep/drop decisions."""
    splits = read_splits(spark, data_dir)
    train = splits["train"]
    decisions = collect_as_local_table(
        correlation.flag_collinear_features(
            train, CLEANING.numeric_features(train), LABEL_COL, CLEANING.collinear_above
        )
    )
    columns_to_drop = [row.feature for row in decisions.filter("dropped").collect()]
    pruned = map_splits(lambda df: df.drop(*columns_to_drop), splits)
    write_splits(
        spark, pruned, output_dir or new_scratch_path(spark, "pruned"), "pruned"
    )
    return decisions
