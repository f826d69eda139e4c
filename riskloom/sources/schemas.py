"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APPLICANT_KEY = "sk_id_curr"
CREDIT_KEY = "sk_id_bureau"
LOAN_KEY = "sk_id_prev"
LABEL_COLUMN = "target"


class SchemaError(ValueError):
    """Raised when an input does not have the expected columns."""


def _fields(data_type: DataType, names: str | list[str]) -> list[StructField]:
    return [
        StructField(name, data_type)
        for name in (names.split() if isinstance(names, str) else names)
    ]


def _long_fields(names: str) -> list[StructField]:
    return _fields(LongType(), names)


def _integer_fields(names: str) -> list[StructField]:
    return _fields(IntegerType(), names)


def _numbers(names: str | list[str]) -> list[StructField]:
    return _fields(DoubleType(), names)


def _string_fields(names: str) -> list[StructField]:
    return _fields(StringType(), names)


# Measurements of the applicant's building. Each has an average, a mode and a median column.
_BUILDING_MEASURES = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances floorsmax
    floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()

# Application form columns, in file order.
_APPLICATION_FIELDS = [
    *_string_fields("""
        name_contract_type code_gender flag_own_car flag_own_realty income_kind education_level occupation
        employer_sector name_type_suite housing_kind family_status weekday_appr_process_start repair_fund
        building_kind wall_material building_alert
    """),
    *_numbers("""
        cnt_children amt_income_total amt_credit amt_annuity amt_goods_price region_population_relative
        days_birth days_employed days_registration days_id_publish own_car_age flag_mobil flag_emp_phone
        flag_work_phone flag_cont_mobile flag_phone flag_email cnt_fam_members region_rating_client
        region_rating_client_w_city hour_appr_process_start reg_region_not_live_region
        reg_region_not_work_region live_region_not_work_region reg_city_not_live_city reg_city_not_work_city
        live_city_not_work_city ext_source_1 ext_source_2 ext_source_3
    """),
    *_numbers(
        [
            f"{measure}_{stat}"
            for stat in ("avg", "mode", "medi")
            for measure in _BUILDING_MEASURES
        ]
    ),
    *_numbers("""
        totalarea_mode obs_30_cnt_social_circle def_30_cnt_social_circle obs_60_cnt_social_circle
        def_60_cnt_social_circle days_last_phone_change
    """),
    *_numbers([f"flag_document_{number}" for number in range(2, 22)]),
    *_numbers(
        [
            f"amt_req_credit_bureau_{period}"
            for period in ("hour", "day", "week", "mon", "qrt", "year")
        ]
    ),
]

_SPLIT_FIELDS = (
    _string_fields("feature_name")
    + _numbers("threshold")
    + _integer_fields("left_node right_node")
)
_NODES_WITH_COUNTS = _fields(
    ArrayType(StructType(_SPLIT_FIELDS + _long_fields("n_rows n_default"))), "nodes"
)
_NODES_WITH_VALUES = _fields(
    ArrayType(StructType(_SPLIT_FIELDS + _numbers("weight leaf_value"))), "nodes"
)

SCHEMAS = {
    "application_train": StructType(
        _long_fields("sk_id_curr") + _integer_fields("target") + _APPLICATION_FIELDS
    ),
    "application_test": StructType(_long_fields("sk_id_curr") + _APPLICATION_FIELDS),
    "bureau": StructType(
        _long_fields("sk_id_bureau sk_id_curr")
        + _string_fields("credit_active credit_currency credit_type")
        + _numbers("""
            days_credit days_credit_enddate days_credit_update credit_day_overdue amt_credit_max_overdue
            amt_credit_sum amt_credit_sum_debt amt_credit_sum_overdue amt_credit_sum_limit amt_annuity
            cnt_credit_prolong
        """)
    ),
    "bureau_balance": StructType(
        _long_fields("sk_id_bureau")
        + _numbers("months_balance")
        + _string_fields("status")
    ),
    "previous_application": StructType(
        _long_fields("sk_id_prev sk_id_curr")
        + _numbers("""
            amt_annuity amt_application amt_credit amt_down_payment amt_goods_price hour_appr_process_start
            rate_down_payment days_decision cnt_payment days_first_drawing days_first_due
            days_last_due_1st_version days_last_due days_termination
        """)
        + _string_fields("""
            name_contract_status name_contract_type name_portfolio code_reject_reason
            weekday_appr_process_start flag_last_appl_per_contract name_cash_loan_purpose name_payment_type
            name_type_suite name_client_type name_goods_category name_product_type channel_type
            name_seller_industry name_yield_group product_combination
        """)
    ),
    "pos_cash_balance": StructType(
        _long_fields("sk_id_prev sk_id_curr")
        + _numbers("months_balance sk_dpd sk_dpd_def")
        + _string_fields("name_contract_status")
    ),
    "installments_payments": StructType(
        _long_fields("sk_id_prev sk_id_curr")
        + _numbers(
            "num_instalment_version days_instalment days_entry_payment amt_instalment amt_payment"
        )
    ),
    "credit_card_balance": StructType(
        _long_fields("sk_id_prev sk_id_curr") + _numbers("""
            months_balance amt_balance amt_credit_limit_actual amt_drawings_atm_current amt_drawings_current
            amt_drawings_other_current amt_drawings_pos_current amt_inst_min_regularity amt_payment_current
            amt_payment_total_current amt_receivable_principal amt_recivable amt_total_receivable
            cnt_drawings_atm_current cnt_drawings_current cnt_drawings_other_current cnt_drawings_pos_current
            cnt_instalment_mature_cum sk_dpd sk_dpd_def
        """) + _string_fields("name_contract_status")
    ),
    "bureau_deliveries": StructType(
        _long_fields("line_id")
        + _string_fields("file_name")
        + _integer_fields("line_no")
        + _string_fields("line_text")
    ),
    "scoring_requests": StructType(
        _long_fields("request_id")
        + _fields(TimestampNTZType(), "received_at")
        + _long_fields("sk_id_curr")
        + _string_fields("body")
    ),
    "feature_manifest": StructType(
        _string_fields("feature_name feature_type") + _long_fields("feature_no")
    ),
    "model_trees": StructType(
        _long_fields("tree_id") + _integer_fields("model_version") + _NODES_WITH_COUNTS
    ),
    "saved_models": StructType(
        _long_fields("model_id") + _string_fields("model_kind") + _numbers("intercept")
    ),
    "saved_features": StructType(
        _long_fields("feature_id model_id feature_no")
        + _string_fields("feature_name")
        + _numbers("mean std coefficient")
    ),
    "saved_categories": StructType(
        _long_fields("category_id model_id")
        + _string_fields("table_name column_name category")
        + _integer_fields("code")
    ),
    "saved_trees": StructType(_long_fields("tree_id model_id") + _NODES_WITH_VALUES),
}

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
SOURCE_TABLES = APPLICATION_TABLES + HISTORY_TABLES
SAVED_MODEL_TABLES = (
    "saved_models",
    "saved_features",
    "saved_categories",
    "saved_trees",
)


def number_columns(schema: StructType) -> list[str]:
    """Return the names of the double columns. This excludes IDs and the label, which are integers."""
    return [field.name for field in schema if isinstance(field.dataType, DoubleType)]


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string (categorical) columns."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


APPLICATION_NUMERIC_COLUMNS = number_columns(SCHEMAS["application_train"])
APPLICATION_STRING_COLUMNS = text_columns(SCHEMAS["application_train"])
