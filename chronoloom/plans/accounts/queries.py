"""Entry points for the account jobs, each run on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.versions import get_attribute_changes
from chronoloom.plans import RUN_DAY
from chronoloom.plans.accounts import reports
from chronoloom.plans.accounts.daily import refresh_accounts
from chronoloom.plans.accounts.model import (
    ACCOUNT_COL,
    BALANCE_ACCOUNT_COL,
    CURRENCY_COL,
    DIVISION_COL,
    STATUS_COL,
    AccountModel,
)
from chronoloom.scratch import create_scratch_dir
from chronoloom.session import report
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import ACCOUNTS_TABLE, HOLDINGS_TABLE, LINES_TABLE

LAST_LANDING_DAY = date(2025, 2, 5)
LAST_REPORTED_YEAR_END = date(2023, 12, 31)
AUDITED_ATTRIBUTES = [
    "account_type",
    STATUS_COL,
    CURRENCY_COL,
    BALANCE_ACCOUNT_COL,
    "account_close_date",
    DIVISION_COL,
]


def landing_to_accounts(
    spark: SparkSession, data_dir: str, day: date = LAST_LANDING_DAY
) -> DataFrame:
    """Merge the latest day's landing lines into a model built from prior days, run quality checks and publish the accounts."""
    model = AccountModel(spark, create_scratch_dir(spark, "accounts"))
    lines = read_source(spark, data_dir, LINES_TABLE)
    max_received_date = global_aggregate(lines, F.max("received_date"))
    model.adopt(data_dir)
    model.merge_lines(lines.where(F.col("received_date") < max_received_date))
    return refresh_accounts(
        lines.where(F.col("received_date") == max_received_date), model.location, day
    )


def account_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the account model, load the landing lines into its tables, and return each line's validation result."""
    model = AccountModel(spark, create_scratch_dir(spark, "accounts"))
    report("rows written", model.load_lines(read_source(spark, data_dir, LINES_TABLE)))
    return model.receipts.read().select(
        "line_id", "target_table", "verdict", "bad_column"
    )


def dictionary_load(
    spark: SparkSession, data_dir: str, table_name: str = "dict_bank_division"
) -> DataFrame:
    """Upsert landing lines into a dictionary table (branches by default) and return the table."""
    model = _create_model_with_table(spark, data_dir, table_name)
    report(
        f"{table_name} lines",
        model.upsert_dictionary(read_source(spark, data_dir, LINES_TABLE), table_name),
    )
    return model.read(table_name)


def account_versions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming account versions into the account table, end-date superseded versions, and return the table."""
    model = _create_model_with_table(spark, data_dir, ACCOUNTS_TABLE)
    report(
        "account lines",
        model.merge_account_versions(read_source(spark, data_dir, LINES_TABLE)),
    )
    return model.read(ACCOUNTS_TABLE)


def account_table(spark: SparkSession, data_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Publish a snapshot of all accounts as of `day`, enriched with holders and code descriptions."""
    return reports.publish_account_table(
        AccountModel(spark, data_dir), day, create_scratch_dir(spark, "accounts")
    )


def account_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holders of each account version and their ownership periods."""
    model = AccountModel(spark, data_dir)
    return reports.build_owner_periods(
        model.read(ACCOUNTS_TABLE), model.read(HOLDINGS_TABLE)
    )


def account_month_end_stock(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Count open accounts at each past month end by branch and currency, with the month-over-month change."""
    return reports.count_month_end_open_accounts(
        read_source(spark, data_dir, ACCOUNTS_TABLE), day
    )


def account_portfolio_rollup(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Roll up open account and holder counts by chart of accounts, with subtotals and a grand total."""
    return reports.build_portfolio_rollup(AccountModel(spark, data_dir), day)


def account_cohort_closures(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Summarize time to account closure by opening quarter and account type."""
    return reports.summarize_cohort_closures(
        read_source(spark, data_dir, ACCOUNTS_TABLE), day
    )


def account_restatements(
    spark: SparkSession, data_dir: str, reporting_day: date = LAST_REPORTED_YEAR_END
) -> DataFrame:
    """Return accounts whose state as of `reporting_day` was restated by late-arriving records or corrections."""
    return reports.find_restatements(
        read_source(spark, data_dir, ACCOUNTS_TABLE), reporting_day
    )


def account_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of account attributes, with old and new values, timestamp and user."""
    return get_attribute_changes(
        read_source(spark, data_dir, ACCOUNTS_TABLE), [ACCOUNT_COL], AUDITED_ATTRIBUTES
    )


def top_holders_per_division(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Return the top three parties by open account count in each branch, including ties."""
    model = AccountModel(spark, data_dir)
    return reports.rank_top_holders(
        model.read(ACCOUNTS_TABLE), model.read(HOLDINGS_TABLE), day
    )


def _create_model_with_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> AccountModel:
    """Create a model seeded with a copy of one source table."""
    model = AccountModel(spark, create_scratch_dir(spark, "accounts"))
    model.tables[table_name].replace(read_source(spark, data_dir, table_name))
    return model
