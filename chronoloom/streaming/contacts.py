"""Streaming jobs for incoming contacts. Party and bridge data are snapshotted when the job is created."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.functions.logic import holds
from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM
from chronoloom.operators.changes import diff_rows
from chronoloom.operators.joins import (
    lookup_join,
    bloom_semi_join,
    union_all,
    semi_join,
    anti_join,
)
from chronoloom.plans.phones.contacts import (
    CUSTOMER,
    PARTY,
    PartyData,
    get_current_links,
    rekey_contacts,
    build_customer_key_mapping,
)
from chronoloom.plans.phones.history import (
    PHONE,
    collapse_versions,
    select_main_phones,
    get_history_table,
    merit,
)
from chronoloom.plans.phones.rules import (
    DEFAULT_WEIGHTS,
    is_local_source,
    is_master_source,
)
from chronoloom.scratch import materialize
from chronoloom.session import run_concurrently
from chronoloom.sources.schemas import (
    BIGINT,
    CONTACTS_SCHEMA,
    DATE,
    BOOLEAN,
    INT,
    STRING,
    optional,
    required,
)
from chronoloom.sources.tables import KeyedTable, Table
from chronoloom.streaming.job import StreamJob

RESOLVED_CONTACTS_SCHEMA = StructType([required(CUSTOMER, BIGINT), *CONTACTS_SCHEMA])
REKEYED_CONTACTS_SCHEMA = StructType(
    [
        *CONTACTS_SCHEMA,
        required("src_cd_value", INT),
        required("src_cd_original", STRING),
    ]
)
OWNED_CONTACTS_SCHEMA = StructType(
    [
        *REKEYED_CONTACTS_SCHEMA,
        required("duplication_flg", BOOLEAN),
        optional("merit", INT),
        optional("main_dup_flg", BOOLEAN),
    ]
)

# Contacts with the same phone, end date and points rank equally for phone ownership, except for the latest-start bonus.
# `winning_start` is set when only contacts with that start date win. `is_upset` flags an outcome changed by the latest batch.
PEER_GROUP_KEYS = [PHONE, EFFECTIVE_TO, "points"]
OUTCOME_COLUMNS = ["duplication_flg", "wins", "winning_start"]
PEER_RANKING_SCHEMA = StructType(
    [
        *(
            CONTACTS_SCHEMA[PHONE],
            CONTACTS_SCHEMA[EFFECTIVE_TO],
            optional("points", INT),
        ),
        *(required("n_contacts", BIGINT), optional("last_start", DATE)),
        *(
            required("duplication_flg", BOOLEAN),
            optional("wins", BOOLEAN),
            optional("winning_start", DATE),
        ),
        required("is_upset", BOOLEAN),
    ]
)


class ContactResolution(StreamJob):
    """Appends each contact to `resolved` once per master party, or to `unresolved` if it has none."""

    schema = CONTACTS_SCHEMA

    def __init__(
        self, spark: SparkSession, location: str, bridge: DataFrame, day: date
    ):
        super().__init__(spark)
        self.links = materialize(get_current_links(bridge, day))
        self.resolved = Table(spark, f"{location}/resolved", RESOLVED_CONTACTS_SCHEMA)
        self.unresolved = Table(spark, f"{location}/unresolved", CONTACTS_SCHEMA)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        local_df = lookup_join(batch_df.where(is_local_source()), self.links, [PARTY])
        master_key = F.when(is_master_source(), F.col(PARTY))
        non_local_df = batch_df.where(~holds(is_local_source())).withColumn(
            CUSTOMER, master_key
        )
        contacts_df = local_df.unionByName(non_local_df)
        has_master = F.col(CUSTOMER).isNotNull()
        run_concurrently(
            self.spark,
            {
                "resolved": partial(
                    self.resolved.append, contacts_df.where(has_master), label
                ),
                "unresolved": partial(
                    self.unresolved.append, contacts_df.where(~has_master), label
                ),
            },
        )

    def result(self) -> DataFrame:
        """Return the union of both tables. Unresolved contacts have a null master key."""
        return union_all([self.resolved.read(), self.unresolved.read()])


class PhoneHistoryUpkeep(StreamJob):
    """Updates the published phone history, recomputing only the rankings that a micro-batch can affect.

    A phone's owners are chosen by ranking its peer groups, whose count is bounded by the number of calendar dates.
    Stored contacts are reprocessed only if their group's outcome changed, so adding another contact with a placeholder
    phone touches a single row. Main phones are reselected for customers with an inserted or updated row, who may differ
    from the customers whose contacts are in the micro-batch.
    """

    schema = CONTACTS_SCHEMA

    def __init__(
        self, spark: SparkSession, location: str, data: PartyData, run_time: datetime
    ):
        super().__init__(spark)
        self.run_time = run_time
        self.routes = materialize(build_customer_key_mapping(data, run_time))
        self.standings = KeyedTable(
            spark, f"{location}/phone_standings", PEER_RANKING_SCHEMA, PEER_GROUP_KEYS
        )
        self.owned = KeyedTable(
            spark,
            f"{location}/owned_contacts",
            OWNED_CONTACTS_SCHEMA,
            REKEYED_CONTACTS_SCHEMA.names,
        )
        self.history = get_history_table(spark, f"{location}/phone_history")

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        commit = self.owned.find(label) or self.owned.append(
            self._owner_changes(batch_df, label), label
        )
        changed_df = self.owned.rows_of(commit)
        contacts_df = materialize(_read_matching_rows(self.owned, changed_df, [PARTY]))
        published_df = _read_matching_rows(
            self.history, changed_df.withColumnRenamed(PARTY, CUSTOMER), [CUSTOMER]
        )
        self.history.merge(
            diff_rows(published_df, collapse_versions(select_main_phones(contacts_df))),
            label,
        )

    def result(self) -> DataFrame:
        return self.history.read()

    def _owner_changes(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Return the new contacts and the stored contacts they affect, with updated scores and ownership flags."""
        contact_columns = REKEYED_CONTACTS_SCHEMA.names
        points = merit(F.lit(True), self.run_time)
        incoming_df = materialize(
            rekey_contacts(batch_df, self.routes).select(contact_columns).distinct()
        )
        existing_df = bloom_semi_join(self.owned.read(), incoming_df, contact_columns)
        new_df = anti_join(
            incoming_df, existing_df, contact_columns, nulls_match=True
        ).withColumn("points", points)
        new_df = materialize(new_df) if self.owned.exists() else new_df
        rankings_df = self.standings.rows_of(
            self.standings.append(self._revised_standings(new_df), label)
        )

        changed_groups_df = rankings_df.where("is_upset")
        stored_df = (
            self.owned.read().select(contact_columns).withColumn("points", points)
        )
        affected_df = semi_join(
            bloom_semi_join(stored_df, changed_groups_df, PEER_GROUP_KEYS),
            changed_groups_df,
            PEER_GROUP_KEYS,
            nulls_match=True,
        )
        has_winning_start = F.isnull("winning_start") | F.col(
            EFFECTIVE_FROM
        ).eqNullSafe(F.col("winning_start"))
        outcome_exprs = {
            "merit": merit(F.col("duplication_flg"), self.run_time),
            "main_dup_flg": F.col("wins") & has_winning_start,
        }
        return lookup_join(
            new_df.union(affected_df),
            rankings_df,
            PEER_GROUP_KEYS,
            "inner",
            nulls_match=True,
        ).withColumns(outcome_exprs)

    def _revised_standings(self, new_df: DataFrame) -> DataFrame:
        """Return updated rankings for the peer groups that gained contacts or whose outcome changed."""
        stored_df = _read_matching_rows(self.standings, new_df, [PHONE]).withColumn(
            "before", F.struct(*OUTCOME_COLUMNS)
        )
        added_df = new_df.select(
            *PEER_GROUP_KEYS,
            F.lit(1).alias("n_contacts"),
            F.col(EFFECTIVE_FROM).alias("last_start"),
        )
        groups_df = (
            union_all([stored_df, added_df])
            .groupBy(*PEER_GROUP_KEYS)
            .agg(
                F.sum("n_contacts").alias("n_contacts"),
                F.max("last_start").alias("last_start"),
                F.max("before").alias("before"),
                F.bool_or(F.isnull("before")).alias("has_grown"),
            )
        )
        phone_window = Window.partitionBy(PHONE)
        is_duplicate = F.col("duplication_flg")
        end_date_window = phone_window.orderBy(EFFECTIVE_TO).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        score = (
            F.col("points")
            + F.when(is_duplicate, 0).otherwise(DEFAULT_WEIGHTS.not_duplicate)
            + F.when(F.col("starts_last"), DEFAULT_WEIGHTS.latest_start).otherwise(0)
        )
        wins_by_bonus = is_duplicate & F.col("wins") & F.col("starts_last")
        return (
            groups_df.withColumn(
                "duplication_flg",
                F.col(PHONE).isNotNull()
                & (F.sum("n_contacts").over(end_date_window) > 1),
            )
            .withColumn(
                "starts_last",
                F.col("last_start") == F.max("last_start").over(phone_window),
            )
            .withColumn(
                "wins", ~is_duplicate | (score == F.max(score).over(phone_window))
            )
            .withColumn("winning_start", F.when(wins_by_bonus, F.col("last_start")))
            .withColumn(
                "is_upset", holds(F.col("before") != F.struct(*OUTCOME_COLUMNS))
            )
            .where("has_grown OR is_upset")
        )


def _read_matching_rows(
    table: Table, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` whose keys appear in `keys_df`, prefiltering the scan with a Bloom filter."""
    return semi_join(
        bloom_semi_join(table.read(), keys_df, keys), keys_df, keys, nulls_match=True
    )
