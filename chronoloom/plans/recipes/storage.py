"""Recipes for reading, creating, loading and truncating tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.operators.joins import union_all
from chronoloom.plans.accounts.queries import dictionary_load
from chronoloom.plans.phones.contacts import PARTY
from chronoloom.plans.warehouse.log import read_log
from chronoloom.plans.warehouse.source_table import get_last_extract_time
from chronoloom.scratch import create_scratch_dir
from chronoloom.sources.delimited import is_accepted, validate_lines, parse_lines
from chronoloom.sources.inputs import read_source
from chronoloom.sources.schemas import (
    ACCOUNTS_TABLE,
    CONTACTS_TABLE,
    EXTRACTS_TABLE,
    HOLDINGS_TABLE,
    LINES_TABLE,
    LOG_TABLE,
    PARTIES_TABLE,
    SOURCE_SCHEMAS,
    conform_to_schema,
)
from chronoloom.sources.tables import Table, publish


def all_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a source table by name, with its declared schema."""
    return read_source(spark, data_dir, CONTACTS_TABLE)


def holdings_in_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with an explicit schema, then load the account holder links into it."""
    table = _create_table(spark, HOLDINGS_TABLE)
    table.create()
    table.append(read_source(spark, data_dir, HOLDINGS_TABLE))
    return table.read()


def landed_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid delimited party lines into typed rows, mapping fields to columns by position."""
    schema = SOURCE_SCHEMAS[PARTIES_TABLE]
    validated_df = validate_lines(
        read_source(spark, data_dir, LINES_TABLE), {PARTIES_TABLE: schema}
    )
    return parse_lines(validated_df.where(is_accepted()), schema)


def stored_contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write contact counts per party to a new table that takes its schema from the query (CREATE TABLE AS SELECT)."""
    counts_df = (
        read_source(spark, data_dir, CONTACTS_TABLE)
        .groupBy(PARTY)
        .agg(F.count("*").alias("n_contacts"))
    )
    return publish(counts_df, create_scratch_dir(spark, "table"))


def accumulated_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest extract to a table containing the earlier extracts."""
    table, latest_extract_df = _split_off_latest_extract(spark, data_dir)
    table.append(latest_extract_df)
    return table.read()


def refreshed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table containing the earlier extracts with the latest extract."""
    table, latest_extract_df = _split_off_latest_extract(spark, data_dir)
    table.replace(latest_extract_df)
    return table.read()


def truncation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a stored copy of the change log and return its row counts before and after."""
    table = _create_table(spark, LOG_TABLE)
    before_df = table.rows_of(table.replace(read_log(spark, data_dir)))
    table.truncate()
    return union_all(
        _count_rows_with_label(df, "moment", label)
        for label, df in {"before": before_df, "after": table.read()}.items()
    )


def verified_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts so that a null in a required column fails the job."""
    return conform_to_schema(
        read_source(spark, data_dir, ACCOUNTS_TABLE), SOURCE_SCHEMAS[ACCOUNTS_TABLE]
    )


def rows_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts and account holder links, and return the number of rows each write added."""

    def load_and_count(table_name: str) -> DataFrame:
        table = _create_table(spark, table_name)
        return _count_rows_with_label(
            table.rows_of(table.append(read_source(spark, data_dir, table_name))),
            "table_name",
            table_name,
        )

    return union_all(map(load_and_count, [ACCOUNTS_TABLE, HOLDINGS_TABLE]))


def chart_of_accounts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the chart of accounts reference table, reusing the loader for bank branches."""
    return dictionary_load(spark, data_dir, "dict_balance_account")


def _create_table(spark: SparkSession, table_name: str) -> Table:
    return Table(spark, create_scratch_dir(spark, "table"), SOURCE_SCHEMAS[table_name])


def _split_off_latest_extract(
    spark: SparkSession, data_dir: str
) -> tuple[Table, DataFrame]:
    extracts_df = read_source(spark, data_dir, EXTRACTS_TABLE)
    table = _create_table(spark, EXTRACTS_TABLE)
    is_latest = F.col("snapshot_dttm") == get_last_extract_time(extracts_df)
    table.replace(extracts_df.where(~is_latest))
    return table, extracts_df.where(is_latest)


def _count_rows_with_label(df: DataFrame, label_column: str, label: str) -> DataFrame:
    return df.agg(F.lit(label).alias(label_column), F.count("*").alias("n_rows"))
