"""Entry points that run each streaming job until it has processed all files of its source table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.plans import RUN_DAY, RUN_TIME
from chronoloom.plans.phones.contacts import CUSTOMER, PARTY, PartyData
from chronoloom.plans.warehouse.queries import format_valid_to_precise, format_valid_to
from chronoloom.plans.warehouse.source_table import (
    capture_each_extract,
    get_first_extract_time,
)
from chronoloom.scratch import create_scratch_dir
from chronoloom.sources.inputs import read_source, source_path
from chronoloom.sources.schemas import (
    BRIDGE_TABLE,
    CONTACTS_TABLE,
    EXTRACTS_TABLE,
    LINES_TABLE,
    LOG_TABLE,
)
from chronoloom.streaming import accounts, contacts, products
from chronoloom.streaming.job import StreamJob


def stream_warehouse_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Update the history, calendar and marts from incoming log files, and return the history."""
    return format_valid_to(
        _run_stream_job(
            products.WarehouseRefresh, spark, source_path(data_dir, LOG_TABLE), run_time
        )
    )


def stream_captured_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Capture incoming extracts into a change log, stream that log into history and marts, and return the history.

    The earliest extract is captured and loaded first, as the initial load. The loader then resumes from its checkpoint.
    """
    location = create_scratch_dir(spark, "stream")
    capture = products.ExtractCapture(spark, location)
    loader = products.WarehouseRefresh(spark, location, run_time)
    extracts_df = read_source(spark, data_dir, EXTRACTS_TABLE)
    if capture_each_extract(
        extracts_df.where(
            extracts_df.snapshot_dttm == get_first_extract_time(extracts_df)
        ),
        capture.log.path,
    ):
        loader.catch_up(capture.log.path, f"{location}/checkpoints/loader")
        capture.catch_up(
            source_path(data_dir, EXTRACTS_TABLE), f"{location}/checkpoints/capture"
        )
        loader.catch_up(capture.log.path, f"{location}/checkpoints/loader")
    return format_valid_to(loader.result())


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the table of active products from changes that may arrive out of order."""
    return _run_stream_job(
        products.CurrentState, spark, source_path(data_dir, LOG_TABLE)
    )


def stream_history_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the gap-free product history from changes that may arrive out of order."""
    return format_valid_to_precise(
        _run_stream_job(products.HistoryUpkeep, spark, source_path(data_dir, LOG_TABLE))
    )


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming changes per hour of capture time, ignoring duplicate deliveries."""
    return _run_stream_job(
        products.HourlyChangeCounts, spark, source_path(data_dir, LOG_TABLE)
    )


def stream_stock_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an alert for each stock-out lasting at least 72 hours."""
    return _run_stream_job(
        products.StockOutAlerts, spark, source_path(data_dir, LOG_TABLE)
    )


def stream_order_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its product's first in-stock event within seven days."""
    return _run_stream_job(
        products.OrderLeadTimes, spark, source_path(data_dir, LOG_TABLE)
    )


def stream_contact_resolution(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Re-key incoming contacts to their master parties. Unmatched contacts are stored separately and get a null key."""
    bridge_df = read_source(spark, data_dir, BRIDGE_TABLE)
    resolved_df = _run_stream_job(
        contacts.ContactResolution,
        spark,
        source_path(data_dir, CONTACTS_TABLE),
        bridge_df,
        day,
    )
    return resolved_df.select(
        CUSTOMER,
        PARTY,
        "src_cd",
        "contact_type_cd",
        "contact_desc",
        EFFECTIVE_FROM,
        EFFECTIVE_TO,
    )


def stream_phone_history(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Update the published phone history as contacts arrive."""
    party_data = PartyData.in_folder(spark, data_dir)
    return _run_stream_job(
        contacts.PhoneHistoryUpkeep,
        spark,
        source_path(data_dir, CONTACTS_TABLE),
        party_data,
        run_time,
    )


def stream_account_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming account lines into a typed table, dropping duplicates and quarantining invalid lines."""
    return _run_stream_job(
        accounts.AccountIngest, spark, source_path(data_dir, LINES_TABLE)
    )


def _run_stream_job(
    job_class: type[StreamJob], spark: SparkSession, source_dir: str, *job_args: object
) -> DataFrame:
    location = create_scratch_dir(spark, "stream")
    return job_class(spark, location, *job_args).catch_up(
        source_dir, f"{location}/checkpoint"
    )
