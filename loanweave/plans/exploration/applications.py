"""Exploratory profiling reports for the labelled training applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from loanweave.operators import categories, correlation, distributions
from loanweave.operators.columns import column_names
from loanweave.operators.quantiles import trim_quantiles
from loanweave.operators.relational import top_and_bottom_k
from loanweave.plans.applicants import get_numeric_features, read_split
from loanweave.plans.features.application import DAYS_PER_YEAR
from loanweave.sources.schemas import CLIENT_ID_COL, FLAG_PREFIX, LABEL_COL

# Amount and duration columns whose distributions are compared across label classes.
HISTOGRAM_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
)
# Categorical columns for which the default rate is reported per category.
CATEGORY_COLUMNS = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "occupation_type",
)
AGE_EDGES = range(20, 75, 5)
CORRELATION_TOP_K = 15
# Number of highest- and lowest-correlation columns to include in the top-feature correlation matrix.
MATRIX_TOP_K_BY_TAIL = {"highest": 8, "lowest": 7}


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the default label."""
    return categories.class_balance(read_split(spark, data_dir, "train"), LABEL_COL)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each numeric feature."""
    train = read_split(spark, data_dir, "train")
    return distributions.describe_numeric(train, get_numeric_features(train))


def skew_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skewness and outlier severity for each numeric feature, including skewness after clipping."""
    train = read_split(spark, data_dir, "train")
    return distributions.skew_outlier_report(
        train, get_numeric_features(train), column_names(train, prefix=FLAG_PREFIX)
    )


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cardinality, missing values and mode of each string column."""
    train = read_split(spark, data_dir, "train")
    return categories.categorical_summary(train, column_names(train, "text"))


def histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-class histograms of the amount and duration columns, trimming the top and bottom 1%."""
    trimmed = trim_quantiles(
        read_split(spark, data_dir, "train"), HISTOGRAM_COLUMNS, [LABEL_COL]
    )
    return distributions.histogram(trimmed, "value", ["column_name", LABEL_COL])


def default_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per five-year age bin, for ages in (20, 70] in completed years."""
    age = floor(-col("days_birth") / DAYS_PER_YEAR)
    return categories.rate_by_bin(
        read_split(spark, data_dir, "train"), age, AGE_EDGES, LABEL_COL
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per category, skipping rare categories and flagging each column's highest rate."""
    return categories.rate_by_category(
        read_split(spark, data_dir, "train"), CATEGORY_COLUMNS, LABEL_COL
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each numeric feature with the default label."""
    train = read_split(spark, data_dir, "train")
    return correlation.target_correlation(train, get_numeric_features(train), LABEL_COL)


def select_top_and_bottom_correlations(correlations: DataFrame) -> DataFrame:
    """Select the highest and lowest correlations from the output of `target_correlations`."""
    tails = top_and_bottom_k(
        correlations,
        F.round("r", correlation.TIE_DECIMALS),
        CORRELATION_TOP_K,
        "column_name",
    )
    return tails.select("tail", "tail_rank", "column_name", "n_rows", "r")


def strongest_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features with the highest label correlation and the 15 with the lowest."""
    return select_top_and_bottom_correlations(target_correlations(spark, data_dir))


def matrix_of_tails(train: DataFrame, tails: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the label and the top-ranked columns from `select_top_and_bottom_correlations`."""
    top_features = {
        row.column_name
        for row in tails.collect()
        if row.tail_rank <= MATRIX_TOP_K_BY_TAIL[row.tail]
    }
    return correlation.correlation_matrix(
        train, [name for name in train.columns if name in {*top_features, LABEL_COL}]
    )


def strongest_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the strongest predictors to detect redundant features."""
    return matrix_of_tails(
        read_split(spark, data_dir, "train"),
        strongest_target_correlations(spark, data_dir),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all numeric features and the label, using pairwise-complete rows."""
    train = read_split(spark, data_dir, "train")
    return correlation.correlation_matrix(
        train, column_names(train, "numeric", exclude=[CLIENT_ID_COL])
    )
