"""Data quality checks on engineered features to catch missing values, invalid amounts and target leakage before training."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanweave.operators import correlation, missing
from loanweave.operators.columns import column_list, column_names
from loanweave.operators.distributions import (
    density_curves,
    describe_numeric,
    negative_value_audit,
)
from loanweave.operators.relational import bridge_join, key_coverage, count_rows_per_key
from loanweave.operators.sentinels import sentinel_audit
from loanweave.plans.applicants import get_numeric_features, read_split
from loanweave.plans.features.application import (
    NOT_EMPLOYED_SENTINEL,
    with_application_features,
)
from loanweave.plans.features.matrix import (
    ENGINEERED_FEATURES,
    feature_family,
    featured_split,
    load_split_tables,
    numeric_featured_train,
)
from loanweave.sources.schemas import (
    APPLICATION_TABLES,
    CLIENT_ID_COL,
    CREDIT_ID_COL,
    HISTORY_TABLES,
    LABEL_COL,
    SPLIT_COL,
)
from loanweave.sources.scratch import checkpoint_reliably, new_scratch_path
from loanweave.sources.tables import load_tables, write_tables

# Derived features included in the density report.
DENSITY_FEATURES = (
    "credit_income_ratio",
    "annuity_income_ratio",
    "credit_term",
    "income_per_family",
    "age_years",
    "employed_years",
)


def _compute_history_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    def count_rows_per_client(history: DataFrame) -> DataFrame:
        if CLIENT_ID_COL in history.columns:
            return count_rows_per_key(history, CLIENT_ID_COL)
        per_credit = bridge_join(
            count_rows_per_key(history, CREDIT_ID_COL),
            tables["bureau"],
            CREDIT_ID_COL,
            CLIENT_ID_COL,
        )
        return per_credit.groupBy(CLIENT_ID_COL).agg(F.sum("n_rows").alias("n_rows"))

    splits = {
        split: tables[name]
        for split, name in APPLICATION_TABLES.items()
        if name in tables
    }
    return key_coverage(
        splits,
        {name: count_rows_per_client(tables[name]) for name in HISTORY_TABLES},
        CLIENT_ID_COL,
        SPLIT_COL,
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicant coverage and rows per applicant for each split and history table."""
    return _compute_history_coverage(load_tables(spark, data_dir))


def employment_sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of the 'not employed' sentinel, its association with default, and the effect of replacing it."""
    return sentinel_audit(
        read_split(spark, data_dir, "train"),
        "days_employed",
        NOT_EMPLOYED_SENTINEL,
        LABEL_COL,
    )


def derived_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for six derived application features to sanity-check their distributions."""
    return density_curves(
        with_application_features(read_split(spark, data_dir, "train")),
        DENSITY_FEATURES,
    )


def negative_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each engineered ratio is negative, which indicates invalid source amounts."""
    train = numeric_featured_train(spark, data_dir)
    return negative_value_audit(
        train, column_names(train, "numeric", contains=["_ratio"])
    )


def missing_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend dropping or keeping each feature column with more than 50% missing values."""
    train = checkpoint_reliably(
        featured_split(load_split_tables(spark, data_dir, "train"), "train")
    )
    return missing.missing_triage(train, LABEL_COL, feature_family("column_name"))


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all numeric features by correlation with the label and flag likely target leakage."""
    train = numeric_featured_train(spark, data_dir)
    return correlation.leakage_screen(train, get_numeric_features(train), LABEL_COL)


def validate_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the missing count, summary statistics and label correlation of each engineered feature.

    Raises ValueError if joining the history features changes the row count. Also writes reports on
    history coverage, the employment sentinel and the feature count per family.
    """
    tables = load_split_tables(spark, data_dir, "train")
    applications = tables[APPLICATION_TABLES["train"]]
    train = checkpoint_reliably(
        featured_split(
            tables,
            "train",
            without=column_names(applications, exclude=(CLIENT_ID_COL, LABEL_COL)),
        )
    )
    if (n_feature_rows := train.count()) != (n_applicants := applications.count()):
        raise ValueError(
            f"Attaching history turned {n_applicants} applicants into {n_feature_rows} rows"
        )

    family = feature_family("column_name").alias("family")
    reports = {
        "history_coverage": _compute_history_coverage(tables),
        "employment_placeholder": sentinel_audit(
            applications, "days_employed", NOT_EMPLOYED_SENTINEL, LABEL_COL
        ),
        "features_per_family": column_list(spark, ENGINEERED_FEATURES)
        .groupBy(family)
        .count(),
    }
    write_tables(
        spark, reports, output_dir or new_scratch_path(spark, "feature-review")
    )

    correlations = correlation.target_correlation(train, ENGINEERED_FEATURES, LABEL_COL)
    return (
        describe_numeric(train, ENGINEERED_FEATURES, percents=(25, 50, 75))
        .join(correlations, "column_name")
        .select(
            col("column_name").alias("feature"),
            family,
            "n_values",
            (n_feature_rows - col("n_values")).alias("n_missing"),
            "mean_value",
            "std_value",
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
            col("r").alias("target_corr"),
        )
    )
