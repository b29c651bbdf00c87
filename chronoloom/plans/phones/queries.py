"""Entry points for the phone jobs. Each reads its source tables from a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM, is_valid_on
from chronoloom.plans import RUN_DAY, RUN_TIME
from chronoloom.plans.phones import contacts, history, profiling, usage
from chronoloom.plans.phones.contacts import PARTY, PartyData
from chronoloom.plans.phones.history import PHONE, TYPE
from chronoloom.scratch import create_scratch_dir
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import CONTACTS_TABLE
from chronoloom.sources.tables import publish

PREVIOUS_RUN_TIME = datetime(2025, 1, 1, 12)


def phone_history(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the phone history of individual customers, with duplicates and main phones flagged."""
    return history.publish_phone_history(
        PartyData.in_folder(spark, data_dir),
        create_scratch_dir(spark, "phones"),
        run_time,
    )


def phone_history_extended(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the phone history with unchanged versions merged, so that an active phone never appears expired."""
    data = PartyData.in_folder(spark, data_dir)
    return history.publish_phone_history(
        data, create_scratch_dir(spark, "phones"), run_time, extend_end=True
    )


def phone_history_merge(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = PREVIOUS_RUN_TIME,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the history as of `published_at`, update it to `run_time`, and return the inserted and deleted rows."""
    data = PartyData.in_folder(spark, data_dir)
    target = create_scratch_dir(spark, "phones")
    history.publish_phone_history(data, target, published_at)
    return history.merge_phone_history(data, target, run_time)


def consolidate_contacts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the contacts of individual customers from all source systems, rekeyed to master keys."""
    consolidated = contacts.consolidate(PartyData.in_folder(spark, data_dir), run_time)
    return publish(
        consolidated.drop("src_cd_original"), create_scratch_dir(spark, "contacts")
    )


def score_contacts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each contact's ranking scores: `value_1` within its phone and `value_2` within its customer."""
    scored_contacts = history.score_and_flag_contacts(
        PartyData.in_folder(spark, data_dir), run_time
    ).rows
    source = F.col("src_cd_original").alias("src_cd")
    return scored_contacts.select(
        PARTY,
        PHONE,
        TYPE,
        EFFECTIVE_FROM,
        EFFECTIVE_TO,
        source,
        "duplication_flg",
        "value_1",
        "value_2",
    )


def contact_drop_reasons(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DAY
) -> DataFrame:
    """Count the contact rows kept for the phone history and those dropped, by source system and reason."""
    return contacts.count_drop_reasons(PartyData.in_folder(spark, data_dir), as_of_date)


def contact_master_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DAY
) -> DataFrame:
    """Return each local contact version's master party on its start date and on `as_of_date`."""
    data = PartyData.in_folder(spark, data_dir)
    return contacts.resolve_original_and_current_masters(
        data.contacts, data.bridge, as_of_date
    )


def phone_periods(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DAY
) -> DataFrame:
    """Return the continuous usage periods for each customer and phone, merged across source systems."""
    return usage.merge_usage_periods(_load_customer_phones(spark, data_dir, as_of_date))


def main_phone_timeline(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DAY
) -> DataFrame:
    """Return each customer's main phone over time as non-overlapping periods."""
    return usage.build_main_phone_periods(
        _load_customer_phones(spark, data_dir, as_of_date)
    )


def shared_phones(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DAY
) -> DataFrame:
    """Find phones shared by multiple customers on `as_of_date`."""
    return usage.find_shared_phones(
        _load_customer_phones(spark, data_dir, as_of_date).where(
            is_valid_on(as_of_date)
        )
    )


def phone_handovers(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DAY
) -> DataFrame:
    """Find phones reassigned to a new customer after all previous holders had released them."""
    return usage.find_recycled_phones(
        _load_customer_phones(spark, data_dir, as_of_date)
    )


def phone_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw phone string to its canonical form to reveal hidden duplicates and placeholders."""
    return profiling.spellings(read_source(spark, data_dir, CONTACTS_TABLE))


def source_scorecard(
    spark: SparkSession, data_dir: str, as_of_date: date = RUN_DAY
) -> DataFrame:
    """Report contact volume and quality by source system and type, with totals, for reviewing the scoring weights."""
    return profiling.build_quality_scorecard(
        read_source(spark, data_dir, CONTACTS_TABLE), as_of_date
    )


def approx_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts with approximate distinct party and value counts, per source and in total."""
    return profiling.estimate_column_profile(
        read_source(spark, data_dir, CONTACTS_TABLE)
    )


def approx_frequent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contact values that appear in more than 0.1% of rows."""
    return profiling.dominant_values(read_source(spark, data_dir, CONTACTS_TABLE))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of contact values shared by each pair of source systems."""
    return profiling.estimate_source_overlap(
        read_source(spark, data_dir, CONTACTS_TABLE)
    )


def _load_customer_phones(
    spark: SparkSession, data_dir: str, as_of_date: date
) -> DataFrame:
    data = PartyData.in_folder(spark, data_dir)
    return contacts.get_customer_phones(data.contacts, data.bridge, as_of_date)
