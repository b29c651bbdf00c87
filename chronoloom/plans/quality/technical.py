"""Per-table configuration of the not-null, uniqueness, validity period and foreign key checks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.operators.checks import (
    count_nulls,
    find_orphan_keys,
    find_period_violations,
    find_duplicate_keys,
)
from chronoloom.operators.joins import union_all
from chronoloom.plans.accounts.model import (
    ACCOUNT_COL,
    BALANCE_ACCOUNT_COL,
    CURRENCY_COL,
    DIVISION_COL,
    STATUS_COL,
)
from chronoloom.plans.phones.contacts import MASTER, PARTY
from chronoloom.sources.schemas import (
    ACCOUNT_MODEL_SCHEMAS,
    ACCOUNTS_TABLE,
    BRIDGE_TABLE,
    BUSINESS_KEYS,
    CONTACTS_TABLE,
    HOLDINGS_TABLE,
    PARTIES_TABLE,
    required_columns,
)

TableReader = Callable[[str], DataFrame]


class ForeignKey(NamedTuple):
    """A foreign key constraint. `dictionary` filters the parent by `dict_nm` when it holds several code lists."""

    table: str
    column: str
    parent: str
    parent_column: str
    dictionary: str | None = None


_COMMON_REQUIRED_COLUMNS = [PARTY, EFFECTIVE_FROM, EFFECTIVE_TO, "src_cd"]
PHONE_REQUIRED_COLUMNS = {
    PARTIES_TABLE: [*_COMMON_REQUIRED_COLUMNS, "counterparty_type_cd"],
    CONTACTS_TABLE: [*_COMMON_REQUIRED_COLUMNS, "contact_desc", "contact_type_cd"],
    BRIDGE_TABLE: [*_COMMON_REQUIRED_COLUMNS, MASTER],
}

VERSIONED_TABLES = [
    PARTIES_TABLE,
    ACCOUNTS_TABLE,
    HOLDINGS_TABLE,
    "dict_bank_division",
    "dict_balance_account",
]

FOREIGN_KEYS = [
    ForeignKey(ACCOUNTS_TABLE, STATUS_COL, "dict_account_code", "dict_cd", "status"),
    ForeignKey(
        ACCOUNTS_TABLE, CURRENCY_COL, "dict_account_code", "dict_cd", "currency"
    ),
    ForeignKey(
        ACCOUNTS_TABLE, BALANCE_ACCOUNT_COL, "dict_balance_account", BALANCE_ACCOUNT_COL
    ),
    ForeignKey(ACCOUNTS_TABLE, DIVISION_COL, "dict_bank_division", DIVISION_COL),
    ForeignKey(
        PARTIES_TABLE,
        "counterparty_type_cd",
        "dict_counterparty_type",
        "counterparty_type_cd",
    ),
    ForeignKey(HOLDINGS_TABLE, ACCOUNT_COL, ACCOUNTS_TABLE, ACCOUNT_COL),
    ForeignKey(HOLDINGS_TABLE, PARTY, PARTIES_TABLE, PARTY),
    ForeignKey(CONTACTS_TABLE, PARTY, PARTIES_TABLE, PARTY),
    ForeignKey(BRIDGE_TABLE, PARTY, PARTIES_TABLE, PARTY),
    ForeignKey(BRIDGE_TABLE, MASTER, PARTIES_TABLE, PARTY),
]


def find_phone_input_nulls(read_table: TableReader) -> DataFrame:
    return union_all(
        count_nulls(read_table(table), columns, [PARTY]).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in PHONE_REQUIRED_COLUMNS.items()
    )


def find_account_model_nulls(read_table: TableReader) -> DataFrame:
    def check_nulls(table: str, keys: list[str]) -> DataFrame:
        return count_nulls(
            read_table(table), required_columns(ACCOUNT_MODEL_SCHEMAS[table]), keys
        )

    return _check_versioned_tables(check_nulls)


def find_duplicate_versions(read_table: TableReader) -> DataFrame:
    return _check_versioned_tables(
        lambda table, keys: find_duplicate_keys(
            read_table(table), [*keys, EFFECTIVE_FROM]
        )
    )


def find_invalid_periods(read_table: TableReader) -> DataFrame:
    return _check_versioned_tables(
        lambda table, keys: find_period_violations(read_table(table), keys)
    )


def find_foreign_key_violations(
    read_table: TableReader, foreign_keys: Sequence[ForeignKey] = tuple(FOREIGN_KEYS)
) -> DataFrame:
    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        parent_df = read_table(fk.parent)
        if fk.dictionary:
            parent_df = parent_df.where(F.col("dict_nm") == fk.dictionary)
        return find_orphan_keys(
            read_table(fk.table), fk.column, parent_df, fk.parent_column
        ).select(
            F.lit(fk.table).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            F.col("missing_value").cast("string"),
            "n_rows",
        )

    return union_all(map(check_foreign_key, foreign_keys))


def _check_versioned_tables(check: Callable[[str, list[str]], DataFrame]) -> DataFrame:
    """Run a check on each versioned table and union the violations, concatenating the business key into a string."""

    def check_table(table: str) -> DataFrame:
        keys = BUSINESS_KEYS[table]
        key_value = F.concat_ws("|", *(F.col(key).cast("string") for key in keys))
        violations_df = check(table, keys).select(
            F.lit(table).alias("table_name"), key_value.alias("key_value"), "*"
        )
        return violations_df.drop(*keys)

    return union_all(map(check_table, VERSIONED_TABLES))
