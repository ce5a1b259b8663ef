"""Aggregate each history table into one row of features per client.

Input rows are not deduplicated, and status codes are matched exactly (case-sensitive).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanweave.functions.sql_text import clip_lower, indicator
from loanweave.operators.relational import bridge_join
from loanweave.operators.rollup import (
    Rollup,
    any_positive,
    count,
    difference,
    max_of,
    mean,
    min_of,
    ratio,
    share,
    sum_of,
)
from loanweave.sources.schemas import CLIENT_ID_COL, CREDIT_ID_COL
from loanweave.sources.tables import load_tables, read_table

# Shortfalls up to this amount are treated as rounding differences rather than underpayments.
UNDERPAYMENT_TOLERANCE = 1
SEVERE_ARREARS_LEVEL = 3

_ARREARS_LEVEL = "IF(status IN ('1', '2', '3', '4', '5'), int(status), 0)"

BUREAU_ROLLUP = Rollup(
    CLIENT_ID_COL,
    signals={
        "is_active": indicator("credit_active = 'Active'"),
        "is_closed": indicator("credit_active = 'Closed'"),
    },
    features={
        "bureau_credit_count": count(),
        "bureau_overdue_max": max_of("credit_day_overdue"),
        "bureau_overdue_mean": mean("credit_day_overdue"),
        "bureau_credit_sum_total": sum_of("amt_credit_sum"),
        "bureau_credit_sum_mean": mean("amt_credit_sum"),
        "bureau_credit_sum_max": max_of("amt_credit_sum"),
        "bureau_debt_sum_total": sum_of("amt_credit_sum_debt"),
        "bureau_overdue_credit_sum": sum_of("amt_credit_sum_overdue"),
        "bureau_days_credit_mean": mean("days_credit"),
        "bureau_days_credit_min": min_of("days_credit"),
        "bureau_prolongation_sum": sum_of("cnt_credit_prolong"),
        "bureau_active_count": sum_of("is_active"),
        "bureau_closed_count": sum_of("is_closed"),
        "bureau_active_ratio": share("is_active"),
        "bureau_debt_credit_ratio": ratio(
            sum_of("amt_credit_sum_debt"), sum_of("amt_credit_sum")
        ),
        "bureau_has_overdue": any_positive("credit_day_overdue"),
    },
)

PREVIOUS_APPLICATION_ROLLUP = Rollup(
    CLIENT_ID_COL,
    signals={
        "is_approved": indicator("name_contract_status = 'Approved'"),
        "is_refused": indicator("name_contract_status = 'Refused'"),
        "is_cash_loan": indicator("name_contract_type = 'Cash loans'"),
    },
    features={
        "prev_app_count": count(),
        "prev_amt_application_mean": mean("amt_application"),
        "prev_amt_application_max": max_of("amt_application"),
        "prev_amt_credit_mean": mean("amt_credit"),
        "prev_amt_credit_max": max_of("amt_credit"),
        "prev_amt_down_payment_mean": mean("amt_down_payment"),
        "prev_days_decision_mean": mean("days_decision"),
        "prev_days_decision_min": min_of("days_decision"),
        "prev_cnt_payment_mean": mean("cnt_payment"),
        "prev_approved_count": sum_of("is_approved"),
        "prev_refused_count": sum_of("is_refused"),
        "prev_cash_loan_ratio": share("is_cash_loan"),
        "prev_approval_rate": share("is_approved"),
        "prev_app_credit_diff_mean": difference(
            mean("amt_application"), mean("amt_credit")
        ),
    },
)

INSTALLMENT_ROLLUP = Rollup(
    CLIENT_ID_COL,
    signals={
        "dpd": clip_lower("days_entry_payment - days_instalment", 0),
        "payment_diff": "amt_payment - amt_instalment",
        "is_late": indicator("days_entry_payment > days_instalment"),
        "is_underpaid": indicator(
            f"amt_instalment - amt_payment > {UNDERPAYMENT_TOLERANCE}"
        ),
    },
    features={
        "inst_payment_count": count(),
        "inst_dpd_mean": mean("dpd"),
        "inst_dpd_max": max_of("dpd"),
        "inst_dpd_sum": sum_of("dpd"),
        "inst_late_count": sum_of("is_late"),
        "inst_late_ratio": share("is_late"),
        "inst_payment_diff_mean": mean("payment_diff"),
        "inst_payment_diff_min": min_of("payment_diff"),
        "inst_underpaid_count": sum_of("is_underpaid"),
        "inst_underpaid_ratio": share("is_underpaid"),
        "inst_amt_payment_mean": mean("amt_payment"),
        "inst_amt_payment_sum": sum_of("amt_payment"),
        "inst_amt_instalment_sum": sum_of("amt_instalment"),
        "inst_payment_fulfillment": ratio(
            sum_of("amt_payment"), sum_of("amt_instalment")
        ),
    },
)

CREDIT_CARD_ROLLUP = Rollup(
    CLIENT_ID_COL,
    signals={
        "utilization": f"amt_balance / {clip_lower('amt_credit_limit_actual', 1)}"
    },
    features={
        "cc_month_count": count("months_balance"),
        "cc_utilization_mean": mean("utilization"),
        "cc_utilization_max": max_of("utilization"),
        "cc_balance_mean": mean("amt_balance"),
        "cc_balance_max": max_of("amt_balance"),
        "cc_credit_limit_mean": mean("amt_credit_limit_actual"),
        "cc_amt_payment_mean": mean("amt_payment_current"),
        "cc_min_payment_mean": mean("amt_inst_min_regularity"),
        "cc_drawings_mean": mean("cnt_drawings_current"),
        "cc_sk_dpd_max": max_of("sk_dpd"),
        "cc_sk_dpd_mean": mean("sk_dpd"),
        "cc_sk_dpd_def_max": max_of("sk_dpd_def"),
        "cc_payment_min_diff": difference(
            mean("amt_payment_current"), mean("amt_inst_min_regularity")
        ),
        "cc_has_dpd": any_positive("sk_dpd"),
    },
)

POS_CASH_ROLLUP = Rollup(
    CLIENT_ID_COL,
    signals={
        "is_completed": indicator("name_contract_status = 'Completed'"),
        "is_active": indicator("name_contract_status = 'Active'"),
    },
    features={
        "pos_month_count": count("months_balance"),
        "pos_sk_dpd_max": max_of("sk_dpd"),
        "pos_sk_dpd_mean": mean("sk_dpd"),
        "pos_sk_dpd_def_max": max_of("sk_dpd_def"),
        "pos_cnt_instalment_mean": mean("cnt_instalment"),
        "pos_cnt_instalment_future_mean": mean("cnt_instalment_future"),
        "pos_completed_count": sum_of("is_completed"),
        "pos_active_count": sum_of("is_active"),
        "pos_has_dpd": any_positive("sk_dpd"),
        "pos_completed_ratio": ratio(sum_of("is_completed"), count("months_balance")),
        "pos_remaining_ratio": ratio(
            mean("cnt_instalment_future"), mean("cnt_instalment")
        ),
    },
)

BUREAU_BALANCE_ROLLUP = Rollup(
    CLIENT_ID_COL,
    signals={
        "dpd_level": _ARREARS_LEVEL,
        "is_dpd_any": indicator(f"{_ARREARS_LEVEL} > 0"),
        "is_dpd_severe": indicator(f"{_ARREARS_LEVEL} >= {SEVERE_ARREARS_LEVEL}"),
        "is_on_time": indicator("status = '0'"),
        "is_closed": indicator("status = 'C'"),
        "is_unknown": indicator("status = 'X'"),
    },
    features={
        "bb_month_count": count("months_balance"),
        "bb_dpd_status_mean": mean("dpd_level"),
        "bb_dpd_status_max": max_of("dpd_level"),
        "bb_dpd_any_count": sum_of("is_dpd_any"),
        "bb_dpd_any_ratio": share("is_dpd_any"),
        "bb_dpd_severe_count": sum_of("is_dpd_severe"),
        "bb_dpd_severe_ratio": share("is_dpd_severe"),
        "bb_status_0_ratio": share("is_on_time"),
        "bb_status_c_ratio": share("is_closed"),
        "bb_status_x_ratio": share("is_unknown"),
    },
)

# Rollups keyed by source table, in the order their features are joined.
ROLLUPS = {
    "bureau": BUREAU_ROLLUP,
    "previous_application": PREVIOUS_APPLICATION_ROLLUP,
    "installments_payments": INSTALLMENT_ROLLUP,
    "credit_card_balance": CREDIT_CARD_ROLLUP,
    "pos_cash_balance": POS_CASH_ROLLUP,
    "bureau_balance": BUREAU_BALANCE_ROLLUP,
}


def aggregate_bureau_balances(
    balances: DataFrame, bureau: DataFrame, skewed_credit_ids: list | None = None
) -> DataFrame:
    """Aggregate monthly bureau balances into per-client totals. A credit linked to multiple clients counts for each."""
    per_credit = BUREAU_BALANCE_ROLLUP.totals(balances, per=CREDIT_ID_COL)
    return BUREAU_BALANCE_ROLLUP.merge(
        bridge_join(per_credit, bureau, CREDIT_ID_COL, CLIENT_ID_COL, skewed_credit_ids)
    )


def build_history_features(
    tables: Mapping[str, DataFrame], table_name: str
) -> DataFrame:
    """Build features for each client present in the history table `table_name`."""
    if table_name == "bureau_balance":
        return BUREAU_BALANCE_ROLLUP.finish(
            aggregate_bureau_balances(tables[table_name], tables["bureau"])
        )
    return ROLLUPS[table_name].aggregate(tables[table_name])


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-client volume, debt, arrears and timing features from credits with other lenders."""
    return BUREAU_ROLLUP.aggregate(read_table(spark, data_dir, "bureau"))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-client approval, amount and timing features from previous applications."""
    return PREVIOUS_APPLICATION_ROLLUP.aggregate(
        read_table(spark, data_dir, "previous_application")
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-client late payment, underpayment and fulfillment features from installment payments."""
    return INSTALLMENT_ROLLUP.aggregate(
        read_table(spark, data_dir, "installments_payments")
    )


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-client utilization, payment and arrears features from monthly credit card statements."""
    return CREDIT_CARD_ROLLUP.aggregate(
        read_table(spark, data_dir, "credit_card_balance")
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-client arrears, completion and remaining term features from point-of-sale and cash loans."""
    return POS_CASH_ROLLUP.aggregate(read_table(spark, data_dir, "pos_cash_balance"))


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-client arrears features from the monthly statuses of credits with other lenders."""
    return build_history_features(
        load_tables(spark, data_dir, ["bureau_balance", "bureau"]), "bureau_balance"
    )
