"""Data quality checks run on a directory of source tables. All except the quality gate return only violations."""

from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from chronoloom.plans import RUN_DAY, RUN_TIME
from chronoloom.plans.accounts.model import AccountModel
from chronoloom.plans.phones.queries import phone_history
from chronoloom.plans.quality import accounts, parties, products, technical
from chronoloom.plans.warehouse.log import read_log
from chronoloom.plans.warehouse.queries import build_warehouse_with_history
from chronoloom.scratch import create_scratch_dir
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import (
    ACCOUNTS_TABLE,
    BRIDGE_TABLE,
    EXTRACTS_TABLE,
    HOLDINGS_TABLE,
)


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the columns required by the phone history, per table, column and party."""
    return technical.find_phone_input_nulls(_make_cached_reader(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys with multiple rows for the same start date."""
    return technical.find_duplicate_versions(_make_cached_reader(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and foreign keys with no matching parent row."""
    return technical.find_foreign_key_violations(_make_cached_reader(spark, data_dir))


def check_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inverted, empty or overlapping validity periods, and gaps between periods."""
    return technical.find_invalid_periods(_make_cached_reader(spark, data_dir))


def check_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with inverted dates, malformed or mismatched numbers, or links starting outside the open period."""
    model = AccountModel(spark, data_dir)
    return accounts.count_account_violations(
        model.read(ACCOUNTS_TABLE), model.read(HOLDINGS_TABLE)
    )


def account_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accounts that pass all rules, quarantine the rest, and return each account's validation result."""
    return accounts.run_quality_gate(
        AccountModel(spark, data_dir), create_scratch_dir(spark, "gate")
    )


def check_phones(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the phone history and check for exactly one main phone per customer and one owner per shared phone."""
    return parties.find_main_flag_violations(
        phone_history(spark, data_dir, run_time), run_time.date()
    )


def check_bridge_conflicts(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Find party keys mapped to two master keys at the same time, which duplicates their contacts."""
    return parties.find_bridge_conflicts(
        read_source(spark, data_dir, BRIDGE_TABLE), day
    )


def check_change_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are invalid given the product's previous change."""
    return products.find_invalid_transitions(read_log(spark, data_dir))


def check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and find products with skipped changes, or multiple open or overlapping versions."""
    log = read_log(spark, data_dir)
    return products.find_history_violations(
        log, build_warehouse_with_history(log).history.read()
    )


def source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that differ between a source table extract and the change log."""
    return products.reconcile_extracts(
        read_source(spark, data_dir, EXTRACTS_TABLE), read_log(spark, data_dir)
    )


def _make_cached_reader(spark: SparkSession, data_dir: str) -> technical.TableReader:
    return cache(partial(read_source, spark, data_dir))
