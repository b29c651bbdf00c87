"""Streaming ingestion of raw account lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.functions.times import truncate_to_date
from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.joins import bloom_semi_join, anti_join
from chronoloom.plans.accounts.model import AccountModel
from chronoloom.scratch import materialize
from chronoloom.sources.delimited import is_accepted, validate_lines, parse_lines
from chronoloom.sources.schemas import ACCOUNTS_TABLE, LANDING_LINES_SCHEMA
from chronoloom.sources.tables import PARTITION_COLUMN, Table
from chronoloom.streaming.job import StreamJob


class AccountIngest(StreamJob):
    """Appends new account versions to the model's table and quarantines lines that fail validation.

    Rows are deduplicated against the target table, so a redelivered line is dropped no matter how late it arrives.
    The table is partitioned by processing month, and only the months present in the micro-batch are read.
    """

    schema = LANDING_LINES_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        model = AccountModel(spark, location)
        table = model.tables[ACCOUNTS_TABLE]
        self.accounts = Table(
            spark,
            table.path,
            table.schema,
            period=F.trunc(truncate_to_date("processed_dttm"), "month"),
        )
        self.quarantine = model.quarantine

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines_df = stream_df.where(F.col("target_table") == ACCOUNTS_TABLE)
        return validate_lines(lines_df, {ACCOUNTS_TABLE: self.accounts.schema})

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        validated_df = materialize(batch_df)
        schema = self.accounts.schema
        self.quarantine.append(validated_df.where(~is_accepted()), label)
        versions_df = parse_lines(validated_df.where(is_accepted()), schema)
        months = global_aggregate(versions_df, F.collect_set(self.accounts.period))
        existing_df = bloom_semi_join(
            self.accounts.read(F.array_contains(months, F.col(PARTITION_COLUMN))),
            versions_df,
            schema.names,
        )
        self.accounts.append(
            anti_join(
                versions_df.distinct(), existing_df, schema.names, nulls_match=True
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.accounts.read()
