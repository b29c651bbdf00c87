"""Warehouse layer tables and the loads that populate them.

change log -> stage/products -> detail/product_history -> detail/calendar -> report/<mart>
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.functions.times import OPEN_END_TIMESTAMP, instant
from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.capture_history import VALID_FROM, VALID_TO
from chronoloom.operators.changes import (
    OPERATION_COL,
    is_delete,
    is_update,
    mark_tombstones,
)
from chronoloom.operators.load_history import (
    BATCH_TIME_COL,
    MatchMode,
    find_unloaded_rows,
    close_versions,
    get_latest_close_times,
    open_versions,
    stage_increment,
)
from chronoloom.plans.warehouse.log import (
    HASHED_LOG_SCHEMA,
    IMAGE_COLUMNS,
    add_content_hash,
    validate_and_hash,
)
from chronoloom.plans.warehouse.marts import build_marts, build_history_calendar
from chronoloom.scratch import materialize, scratch_scope, create_scratch_dir
from chronoloom.session import run_concurrently
from chronoloom.sources.inputs import read_path, spread
from chronoloom.sources.schemas import (
    CHANGE_LOG_SCHEMA,
    DATE,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    enforce_not_null,
    create_empty_df,
    optional,
    required,
)
from chronoloom.sources.tables import Commit, Table, get_commits_since, publish

CHANGE_SCHEMA = StructType(
    [
        HASHED_LOG_SCHEMA[name]
        for name in ["id", *IMAGE_COLUMNS, OPERATION_COL, "load_dttm", "hash"]
    ]
)
STAGE_SCHEMA = StructType([*CHANGE_SCHEMA, HASHED_LOG_SCHEMA[BATCH_TIME_COL]])
VERSION_SCHEMA = StructType(
    [
        *CHANGE_SCHEMA,
        required("valid_from_dttm", TIMESTAMP_NTZ),
        required("valid_to_dttm", TIMESTAMP_NTZ),
    ]
)
HISTORY_SCHEMA = StructType(
    [
        *VERSION_SCHEMA,
        required("deleted_flg", STRING),
        optional("deleted_dttm", TIMESTAMP_NTZ),
    ]
)
STORED_VERSION_SCHEMA = StructType(
    [field for field in HISTORY_SCHEMA if field.name != VALID_TO]
)
CALENDAR_SCHEMA = StructType(
    [
        required("date_key", INT),
        required("date_actual", DATE),
        *(
            required(name, INT)
            for name in [
                "year",
                "quarter",
                "month",
                "week",
                "day_of_month",
                "day_of_week",
            ]
        ),
        required("is_weekday", BOOLEAN),
        required("is_holiday", BOOLEAN),
        required("fiscal_year", INT),
    ]
)
DATED_VERSION_SCHEMA = StructType(
    [
        CALENDAR_SCHEMA["date_key"],
        *(
            VERSION_SCHEMA[name]
            for name in ["id", *IMAGE_COLUMNS, OPERATION_COL, "load_dttm"]
        ),
        CALENDAR_SCHEMA["is_weekday"],
        CALENDAR_SCHEMA["is_holiday"],
        *(
            VERSION_SCHEMA[name]
            for name in ["hash", "valid_from_dttm", "valid_to_dttm"]
        ),
    ]
)
MART_SCHEMAS = {
    "actual": VERSION_SCHEMA,
    "outdated": VERSION_SCHEMA,
    "out_of_stock": DATED_VERSION_SCHEMA,
    "stopped": DATED_VERSION_SCHEMA,
    "deleted": DATED_VERSION_SCHEMA,
}

_BACKFILL_LABEL = "backfill-of-history"


class ProductHistory:
    """Append-only product history, where a load writes only its staged rows.

    A version's end time is derived at read time from the product's updates and deletes. A single append therefore
    both opens and closes versions, and late-arriving rows for an earlier run also get the correct end time.
    """

    def __init__(self, spark: SparkSession, path: str, match: MatchMode):
        self.versions = Table(spark, path, STORED_VERSION_SCHEMA)
        self.match = match

    def read(self, close_times: DataFrame | None = None) -> DataFrame:
        """Return all versions with their end times. Readers can share a materialized `get_latest_close_times` result."""
        versions = self.versions.read()
        close_times = (
            get_latest_close_times(versions) if close_times is None else close_times
        )
        versions_with_end = close_versions(
            versions.withColumn(VALID_TO, instant(OPEN_END_TIMESTAMP)), close_times
        )
        return mark_tombstones(
            add_content_hash(versions_with_end), "update_dttm"
        ).select(HISTORY_SCHEMA.names)

    def truncate(self) -> None:
        self.versions.truncate()

    def load(self, stage: DataFrame, label: str) -> None:
        """Append the staged rows, using `label` as the idempotency key.

        History is rewritten only when a late-arriving row makes a later run's version redundant.
        """
        if self.versions.find(label):
            return
        existing = (
            self.versions.read()
            .withColumnRenamed(VALID_FROM, BATCH_TIME_COL)
            .select(STAGE_SCHEMA.names)
        )
        write = self.versions.append
        rows = stage.select(STAGE_SCHEMA.names)
        with scratch_scope(stage.sparkSession):
            if (
                not existing.isEmpty()
                and not existing.where(
                    F.col(BATCH_TIME_COL)
                    > global_aggregate(rows, F.min(BATCH_TIME_COL))
                ).isEmpty()
            ):
                combined = existing.union(rows)
                restaged = stage_increment(
                    combined,
                    create_empty_df(stage.sparkSession, STORED_VERSION_SCHEMA),
                    match=self.match,
                )
                if restaged.count() < combined.count():
                    write, rows = self.versions.replace, restaged
            write(mark_tombstones(open_versions(rows), "update_dttm"), label)


class Warehouse:
    """The warehouse tables at one location. Each load reads the persisted upstream layer and is safe to rerun."""

    def __init__(
        self, spark: SparkSession, location: str, match: MatchMode = "separate"
    ):
        self.spark = spark
        self.location = location
        self.stage = Table(spark, f"{location}/stage/products", STAGE_SCHEMA)
        self.history = ProductHistory(
            spark, f"{location}/detail/product_history", match
        )
        self.calendar = Table(spark, f"{location}/detail/calendar", CALENDAR_SCHEMA)
        self.marts = {
            name: Table(spark, f"{location}/report/{name}", schema)
            for name, schema in MART_SCHEMAS.items()
        }
        self.tables = {
            "stage": self.stage,
            "history": self.history,
            "calendar": self.calendar,
            **self.marts,
        }
        self._bookmarks = Table(spark, f"{location}/stage/bookmarks", STAGE_SCHEMA)

    def reset(self) -> None:
        """Create missing tables and truncate existing ones."""
        self._bookmarks.truncate()
        run_concurrently(
            self.spark, {name: table.truncate for name, table in self.tables.items()}
        )

    def load_stage(self, log: DataFrame, label: str = "") -> None:
        """Overwrite the staging table with the log rows not yet in history.

        If `label` was already staged, this is a rerun and the table is overwritten only if there are rows to load.
        """
        with scratch_scope(self.spark):
            new_rows = self._unheld(log)
            if not self.stage.find(label):
                self.stage.replace(new_rows, label)
            elif not (new_rows := materialize(new_rows)).isEmpty():
                self.stage.replace(new_rows)

    def load_history(self) -> None:
        """Close and append versions in a single write. Each staging commit is merged only once."""
        if stage_commits := self.stage.commits():
            self.history.load(
                self.stage.rows_of(stage_commits[-1]),
                _get_stage_label(stage_commits[-1]),
            )

    def backfill(self, log: DataFrame) -> None:
        """Load all runs into a new or reset warehouse, producing the same staging and history tables as daily loads.

        Only the last run is written to the staging table, since each run would overwrite the previous one.
        """
        if self.history.versions.labelled():
            raise ValueError(f"{self.location} has been loaded before; reset it first")
        with scratch_scope(self.spark):
            self.history.load(self._unheld(log), _BACKFILL_LABEL)
        loaded = self.history.versions.read().withColumnRenamed(
            VALID_FROM, BATCH_TIME_COL
        )
        self.stage.replace(
            loaded.where(
                F.col(BATCH_TIME_COL) == global_aggregate(log, F.max(BATCH_TIME_COL))
            ),
            _BACKFILL_LABEL,
        )

    def load_calendar(self) -> None:
        self.calendar.replace(build_history_calendar(self.history.versions.read()))

    def load_marts(
        self, as_of: datetime, names: Sequence[str] = tuple(MART_SCHEMAS)
    ) -> None:
        """Overwrite the named marts. History is shuffled once for all of them, with the hash column dropped."""
        with scratch_scope(self.spark):
            history = self.history.read().drop("hash", "deleted_flg", "deleted_dttm")
            if len(names) > 1:
                history = publish(history, create_scratch_dir(self.spark, "versions"))
            mart_dfs = build_marts(history, self.calendar.read(), as_of)
            run_concurrently(
                self.spark,
                {
                    name: partial(
                        self.marts[name].replace, add_content_hash(mart_dfs[name])
                    )
                    for name in names
                },
            )

    def load_all(self, log: DataFrame, as_of: datetime, label: str = "") -> None:
        """Load the log through every layer. Retrying with the same `label` resumes an interrupted load."""
        self.load_stage(log, label)
        self.load_history()
        self.load_calendar()
        self.load_marts(as_of)

    def refresh(self, log_path: str, as_of: datetime) -> None:
        """Run `load_all` on the log at `log_path`.

        Files in a plain directory may have been corrected, so all of them are compared with history. Commits to a
        log table are immutable, so those up to the previous refresh's bookmark are skipped.
        """
        label = f"run-{as_of:%Y%m%dT%H%M%S}"
        log_table = Table(self.spark, log_path, CHANGE_LOG_SCHEMA)
        if commits := log_table.commits():
            bookmark = next(reversed(self._bookmarks.labelled()), None)
            self.load_all(
                log_table.rows_of(*get_commits_since(commits, bookmark)), as_of, label
            )
            self._bookmarks.replace(
                create_empty_df(self.spark, STAGE_SCHEMA), commits[-1].token
            )
        else:
            self.load_all(
                read_path(self.spark, log_path, CHANGE_LOG_SCHEMA), as_of, label
            )

    def reload_all(self, log: DataFrame, as_of: datetime) -> None:
        """Truncate and reload all tables to their state after the log's last daily run, with only that run staged."""
        self.reset()
        self.backfill(log)
        self.load_calendar()
        self.load_marts(as_of)

    def row_counts(self) -> dict[str, int]:
        physical_tables = self.tables | {"history": self.history.versions}
        return run_concurrently(
            self.spark,
            {name: table.read().count for name, table in physical_tables.items()},
        )

    def _unheld(self, log: DataFrame) -> DataFrame:
        rows = validate_and_hash(spread(log, "change_seq")).select(STAGE_SCHEMA.names)
        versions = self.history.versions.read()
        if versions.isEmpty():
            versions = create_empty_df(self.spark, STORED_VERSION_SCHEMA)
        else:
            rows = materialize(find_unloaded_rows(rows, versions, ["id", "load_dttm"]))
        return stage_increment(rows, versions, match=self.history.match)


def refresh_warehouse(
    spark: SparkSession,
    log_path: str,
    location: str,
    run_time: datetime,
    match: MatchMode = "separate",
) -> dict[str, int]:
    """Run the daily incremental load for all layers and return the row count of each table.

    Missed runs and late-arriving rows are loaded as they would be in a full rebuild. A loaded row is retained even if
    it is removed from the log, and later duplicates of it are ignored. `run_time` is the as-of time for the marts.
    """
    warehouse = Warehouse(spark, location, match)
    warehouse.refresh(log_path, run_time)
    return warehouse.row_counts()


def rebuild_warehouse(
    spark: SparkSession,
    log_path: str,
    location: str,
    run_time: datetime,
    match: MatchMode = "separate",
) -> DataFrame:
    """Truncate all layers, replay every run in the log, and return the affected row counts per run."""
    log = read_path(spark, log_path, CHANGE_LOG_SCHEMA)
    warehouse = Warehouse(spark, location, match)
    warehouse.reload_all(log, run_time)
    return rows_per_run(log, warehouse.history.read())


def count_rows_per_run(log: DataFrame) -> DataFrame:
    return (
        enforce_not_null(log, [BATCH_TIME_COL])
        .groupBy(BATCH_TIME_COL)
        .agg(F.count("*").alias("delivered_rows"))
    )


def rows_per_run(log: DataFrame, history: DataFrame) -> DataFrame:
    """Return the delivered, loaded and closed row counts for each run, and the history row count after it."""
    # Rows are aggregated first, so both windows process only one row per run in each partition.
    previous_runs_window = (
        Window.partitionBy("id")
        .orderBy("run_dttm")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    load_counts = (
        history.groupBy("id", F.col("valid_from_dttm").alias("run_dttm"))
        .agg(
            F.count("*").alias("loaded"),
            F.bool_or(is_update() | is_delete()).alias("closes"),
        )
        .withColumn(
            "closed",
            F.when(F.col("closes"), F.sum("loaded").over(previous_runs_window)),
        )
        .groupBy("run_dttm")
        .agg(F.sum("loaded").alias("loaded_rows"), F.sum("closed").alias("closed_rows"))
    )
    return (
        count_rows_per_run(log)
        .withColumnRenamed(BATCH_TIME_COL, "run_dttm")
        .join(load_counts, "run_dttm", "left")
        .fillna(0, ["loaded_rows", "closed_rows"])
        .withColumn(
            "history_rows", F.sum("loaded_rows").over(Window.orderBy("run_dttm"))
        )
    )


def _get_stage_label(stage_commit: Commit) -> str:
    """Return the history label for a staging commit. A backfill keeps its label, as it is already in history when staged."""
    return (
        _BACKFILL_LABEL
        if stage_commit.label == _BACKFILL_LABEL
        else f"stage-{stage_commit.number}"
    )
