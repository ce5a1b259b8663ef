"""Table names, key columns and schemas for the eight raw lending tables."""

from collections.abc import Mapping

from loanweave.functions.sql_text import quote

CLIENT_ID_COL = "sk_id_curr"
CREDIT_ID_COL = "sk_id_bureau"
LOAN_ID_COL = "sk_id_prev"
LABEL_COL = "target"
SPLIT_COL = "split"
NON_FEATURE_COLUMNS = (SPLIT_COL, CLIENT_ID_COL, LABEL_COL)
FLAG_PREFIX = "flag_"

APPLICATION_TABLES = {"train": "application_train", "test": "application_test"}
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "credit_card_balance",
    "pos_cash_balance",
)
RAW_TABLES = (*APPLICATION_TABLES.values(), *HISTORY_TABLES)

# Measurements of the applicant's building; each has an average, a mode and a median column.
_BUILDING_MEASURES = (
    "commonarea",
    "livingapartments",
    "floorsmin",
    "years_build",
    "landarea",
    "basementarea",
    "nonlivingarea",
    "elevators",
    "apartments",
    "entrances",
    "livingarea",
    "floorsmax",
    "years_beginexpluatation",
    "nonlivingapartments",
)


def _columns_of_type(column_type: str, column_names: str) -> dict[str, str]:
    return dict.fromkeys(column_names.split(), column_type)


_APPLICATION_COLUMN_TYPES = {
    **_columns_of_type(
        "string", "name_contract_type code_gender flag_own_car flag_own_realty"
    ),
    **_columns_of_type("double", "cnt_children cnt_fam_members"),
    **_columns_of_type(
        "double", "amt_income_total amt_credit amt_annuity amt_goods_price"
    ),
    **_columns_of_type(
        "string",
        "name_income_type name_education_type name_family_status name_housing_type",
    ),
    **_columns_of_type("string", "occupation_type employer_sector apply_weekday"),
    "apply_hour": "int",
    **_columns_of_type(
        "double",
        "days_birth days_employed days_registration days_id_publish days_phone_change",
    ),
    "region_density": "double",
    **_columns_of_type("int", "region_grade city_grade"),
    **_columns_of_type(
        "double",
        "peers_seen_30 peers_seen_60 peers_late_30 enquiries_month enquiries_year",
    ),
    **_columns_of_type(
        "int", "flag_mobile flag_employer_phone flag_home_phone flag_email"
    ),
    **{f"flag_document_{number}": "int" for number in range(1, 17)},
    **_columns_of_type("double", "ext_source_1 ext_source_2 ext_source_3"),
    **{
        f"{measure}_{stat}": "double"
        for measure in _BUILDING_MEASURES
        for stat in ("avg", "mode", "medi")
    },
    "totalarea_mode": "double",
    **_columns_of_type(
        "string", "fondkapremont_mode housetype_mode wallsmaterial_mode"
    ),
    "own_car_age": "double",
}

COLUMN_TYPES: dict[str, dict[str, str]] = {
    "application_train": {
        CLIENT_ID_COL: "bigint",
        LABEL_COL: "int",
        **_APPLICATION_COLUMN_TYPES,
    },
    "application_test": {CLIENT_ID_COL: "bigint", **_APPLICATION_COLUMN_TYPES},
    "bureau": {
        CLIENT_ID_COL: "bigint",
        CREDIT_ID_COL: "bigint",
        **_columns_of_type("string", "credit_active credit_kind credit_currency"),
        **_columns_of_type(
            "bigint",
            "days_credit days_credit_end days_reported credit_day_overdue cnt_credit_prolong",
        ),
        **_columns_of_type(
            "double", "amt_credit_sum amt_credit_sum_debt amt_credit_sum_overdue"
        ),
    },
    "bureau_balance": {
        CREDIT_ID_COL: "bigint",
        "months_balance": "bigint",
        "status": "string",
    },
    "previous_application": {
        LOAN_ID_COL: "bigint",
        CLIENT_ID_COL: "bigint",
        **_columns_of_type("string", "name_contract_type name_contract_status"),
        **_columns_of_type(
            "double", "amt_application amt_credit amt_down_payment cnt_payment"
        ),
        "days_decision": "bigint",
        "days_last_due": "double",
        **_columns_of_type("string", "sales_channel loan_purpose"),
    },
    "installments_payments": {
        CLIENT_ID_COL: "bigint",
        LOAN_ID_COL: "bigint",
        **_columns_of_type("int", "schedule_version instalment_number"),
        **_columns_of_type(
            "double", "days_instalment days_entry_payment amt_instalment amt_payment"
        ),
    },
    "credit_card_balance": {
        CLIENT_ID_COL: "bigint",
        LOAN_ID_COL: "bigint",
        "months_balance": "bigint",
        **_columns_of_type(
            "double",
            "amt_balance amt_credit_limit_actual amt_payment_current amt_inst_min_regularity",
        ),
        "cnt_drawings_current": "bigint",
        "name_contract_status": "string",
        **_columns_of_type("bigint", "sk_dpd sk_dpd_def"),
    },
    "pos_cash_balance": {
        CLIENT_ID_COL: "bigint",
        LOAN_ID_COL: "bigint",
        "months_balance": "bigint",
        **_columns_of_type("double", "cnt_instalment cnt_instalment_future"),
        "name_contract_status": "string",
        **_columns_of_type("bigint", "sk_dpd sk_dpd_def"),
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quote(name)} {column_type}" for name, column_type in column_types.items()
    )
