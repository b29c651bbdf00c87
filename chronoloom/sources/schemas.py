"""Source table schemas and schema enforcement helpers.

Suffixes: `_rk` surrogate key, `_cd` code, `_nm` name, `_flg` flag, `_dttm` timestamp; `_x_` marks a bridge table.
Timestamps have no time zone and are interpreted as UTC.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PARTIES_TABLE = "counterparty"
CONTACTS_TABLE = "counterparty_contact"
BRIDGE_TABLE = "counterparty_x_uniq_counterparty"
ACCOUNTS_TABLE = "bank_account"
HOLDINGS_TABLE = "counterparty_x_account"
LINES_TABLE = "landing_lines"
LOG_TABLE = "cdc_tracking_products"
EXTRACTS_TABLE = "tracking_products"

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


VALIDITY_FIELDS = [
    required("effective_from_date", DATE),
    required("effective_to_date", DATE),
]
AUDIT_FIELDS = [
    required("user_nm", STRING),
    required("deleted_flg", BOOLEAN),
    required("processed_dttm", TIMESTAMP_NTZ),
]
PRODUCT_IMAGE_FIELDS = [
    optional("status_nm", STRING),
    optional("create_dttm", TIMESTAMP_NTZ),
    optional("update_dttm", TIMESTAMP_NTZ),
]


def build_versioned_schema(*fields: StructField) -> StructType:
    """Return a schema with `fields` followed by the account model's validity and audit columns."""
    return StructType([*fields, *VALIDITY_FIELDS, *AUDIT_FIELDS])


ACCOUNT_MODEL_SCHEMAS = {
    PARTIES_TABLE: build_versioned_schema(
        required("counterparty_rk", BIGINT),
        optional("counterparty_name", STRING),
        required("counterparty_type_cd", STRING),
        optional("counterparty_open_date", DATE),
        optional("src_cd", STRING),
    ),
    ACCOUNTS_TABLE: build_versioned_schema(
        required("account_num", STRING),
        optional("account_type", STRING),
        required("dict_status_cd", STRING),
        required("dict_currency_cd", STRING),
        required("dict_balance_account_2_cd", STRING),
        required("account_open_date", DATE),
        optional("account_close_date", DATE),
        required("dict_bank_division_cd", STRING),
    ),
    HOLDINGS_TABLE: build_versioned_schema(
        required("counterparty_rk", BIGINT), required("account_num", STRING)
    ),
    "dict_counterparty_type": build_versioned_schema(
        required("counterparty_type_cd", STRING),
        required("counterparty_type_desc", STRING),
        optional("src_cd", STRING),
    ),
    "dict_bank_division": build_versioned_schema(
        required("dict_bank_division_cd", STRING),
        optional("dict_bank_division_name", STRING),
        optional("dict_bank_division_adress", STRING),
        optional("dict_bank_division_phone_number", STRING),
        optional("dict_bank_division_creation_date", DATE),
    ),
    "dict_balance_account": build_versioned_schema(
        required("dict_balance_account_1_cd", STRING),
        required("dict_balance_account_2_cd", STRING),
        optional("dict_balance_account_name", STRING),
        optional("dict_balance_account_sign", STRING),
    ),
    "dict_account_code": build_versioned_schema(
        required("dict_nm", STRING),
        required("dict_cd", STRING),
        required("dict_name", STRING),
        optional("dict_strcd", STRING),
    ),
}

# Columns that identify an entity across its versions, for each table in the account model.
BUSINESS_KEYS = {
    PARTIES_TABLE: ["counterparty_rk"],
    ACCOUNTS_TABLE: ["account_num"],
    HOLDINGS_TABLE: ["counterparty_rk", "account_num"],
    "dict_counterparty_type": ["counterparty_type_cd", "src_cd"],
    "dict_bank_division": ["dict_bank_division_cd"],
    "dict_balance_account": ["dict_balance_account_2_cd"],
    "dict_account_code": ["dict_nm", "dict_cd"],
}

CONTACTS_SCHEMA = StructType(
    [
        optional("counterparty_rk", BIGINT),
        optional("effective_from_date", DATE),
        optional("effective_to_date", DATE),
        optional("contact_desc", STRING),
        optional("contact_type_cd", STRING),
        optional("contact_quality_code", STRING),
        optional("trust_system_flg", BOOLEAN),
        optional("src_cd", STRING),
    ]
)

BRIDGE_SCHEMA = StructType(
    [
        optional("counterparty_rk", BIGINT),
        optional("uniq_counterparty_rk", BIGINT),
        optional("effective_from_date", DATE),
        optional("effective_to_date", DATE),
        optional("src_cd", STRING),
    ]
)

LANDING_LINES_SCHEMA = StructType(
    [
        required("line_id", BIGINT),
        required("received_date", DATE),
        required("target_table", STRING),
        optional("line_text", STRING),
    ]
)

CHANGE_LOG_SCHEMA = StructType(
    [
        required("change_seq", BIGINT),
        required("id", BIGINT),
        *PRODUCT_IMAGE_FIELDS,
        required("operation_type", STRING),
        required("load_dttm", TIMESTAMP_NTZ),
        required("batch_dttm", TIMESTAMP_NTZ),
    ]
)

PRODUCT_EXTRACTS_SCHEMA = StructType(
    [
        optional("id", BIGINT),
        *PRODUCT_IMAGE_FIELDS,
        required("snapshot_dttm", TIMESTAMP_NTZ),
    ]
)

SOURCE_SCHEMAS = {
    **ACCOUNT_MODEL_SCHEMAS,
    CONTACTS_TABLE: CONTACTS_SCHEMA,
    BRIDGE_TABLE: BRIDGE_SCHEMA,
    LINES_TABLE: LANDING_LINES_SCHEMA,
    LOG_TABLE: CHANGE_LOG_SCHEMA,
    EXTRACTS_TABLE: PRODUCT_EXTRACTS_SCHEMA,
}


def required_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


def enforce_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail the job that evaluates `df` if any of `columns` contains a null, as Parquet does not enforce this.

    The check is a filter, so it runs even if the job does not otherwise use the column.
    """
    null_errors = [
        F.when(F.col(name).isNull(), f"null in required column {name}")
        for name in columns
    ]
    if not null_errors:
        return df
    first_error = F.coalesce(*null_errors)
    return df.where(F.assert_true(first_error.isNull(), first_error).isNull())


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema`, cast them with SQL INSERT semantics and enforce NOT NULL constraints."""
    return enforce_not_null(
        df.select(schema.names).to(schema.toNullable()), required_columns(schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema.toNullable()).limit(0)
