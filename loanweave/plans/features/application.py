"""Features derived from the application tables only."""

from pyspark.sql import DataFrame, SparkSession

from loanweave.concurrency import map_concurrently
from loanweave.functions.sql_text import clip_lower, indicator, number
from loanweave.operators.columns import with_expressions
from loanweave.operators.sentinels import fix_sentinel
from loanweave.plans.applicants import read_splits, union_splits
from loanweave.sources.schemas import CLIENT_ID_COL, SPLIT_COL

DAYS_PER_YEAR = 365.25
# Sentinel value in days_employed for applicants who are not employed.
NOT_EMPLOYED_SENTINEL = 365243
EMPLOYMENT_ANOMALY_COL = "days_employed_anomaly"


def _days_to_years_sql(days_col: str) -> str:
    """Return SQL that converts a negative day offset to years, rounded half to even to one decimal place."""
    return f"rint(-double({days_col}) / {number(DAYS_PER_YEAR)} * 10) / 10"


APPLICATION_FEATURES = {
    "credit_income_ratio": "try_divide(amt_credit, amt_income_total + 1D)",
    "annuity_income_ratio": "try_divide(amt_annuity, amt_income_total + 1D)",
    "credit_term": "try_divide(amt_credit, amt_annuity + 1D)",
    "goods_credit_diff": "double(amt_goods_price) - amt_credit",
    "income_per_child": f"amt_income_total / {clip_lower('cnt_children', 1)}",
    "income_per_family": f"amt_income_total / {clip_lower('cnt_fam_members', 1)}",
    "age_years": _days_to_years_sql("days_birth"),
    "employed_years": _days_to_years_sql("days_employed"),
    "registration_years": _days_to_years_sql("days_registration"),
    "has_car": indicator("own_car_age IS NOT NULL"),
}


def with_application_features(applications: DataFrame) -> DataFrame:
    """Add the ten derived application features: affordability ratios, durations and flags."""
    return with_expressions(applications, APPLICATION_FEATURES)


def replace_employment_sentinel(
    applications: DataFrame, fill: float | None = None
) -> DataFrame:
    """Flag the 'not employed' sentinel and replace it with `fill`, which defaults to the input's own median."""
    imputed = fix_sentinel(
        applications,
        "days_employed",
        NOT_EMPLOYED_SENTINEL,
        EMPLOYMENT_ANOMALY_COL,
        fill,
    )
    return with_expressions(
        imputed, {"employed_years": APPLICATION_FEATURES["employed_years"]}
    )


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten derived features for each application, without replacing the employment sentinel."""
    applications = with_application_features(union_splits(read_splits(spark, data_dir)))
    return applications.select(SPLIT_COL, CLIENT_ID_COL, *APPLICATION_FEATURES)


def employment_sentinel_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's employment length with the sentinel replaced, so models do not read it as 1,000 years."""
    splits = read_splits(spark, data_dir)
    imputed = union_splits(
        map_concurrently(
            spark, lambda split: replace_employment_sentinel(splits[split]), splits
        )
    )
    return imputed.select(
        SPLIT_COL,
        CLIENT_ID_COL,
        "days_employed",
        "employed_years",
        EMPLOYMENT_ANOMALY_COL,
    )
