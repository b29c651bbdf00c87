"""Configuration-driven onboarding of additional source tables into the warehouse."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.functions.times import (
    OPEN_END_DATE,
    OPEN_END_TIMESTAMP,
    truncate_to_date,
    instant,
)
from chronoloom.operators.aggregates import max_row_per_key
from chronoloom.operators.capture_history import (
    VALID_FROM,
    VALID_TO,
    build_scd2_history,
)
from chronoloom.operators.changes import (
    OPERATION_COL,
    capture_changes,
    is_delete,
    mark_tombstones,
)
from chronoloom.operators.joins import lookup_join, union_all
from chronoloom.operators.load_history import (
    END_TIME_OFFSET,
    BATCH_TIME_COL,
    open_versions,
)
from chronoloom.plans.warehouse.log import make_time_label
from chronoloom.sources.inputs import read_path, source_path, read_stored_schema
from chronoloom.sources.schemas import (
    STRING,
    TIMESTAMP_NTZ,
    enforce_not_null,
    optional,
    required,
)
from chronoloom.sources.tables import (
    PARTITION_COLUMN,
    Commit,
    KeyedTable,
    Table,
    publish,
)

TECHNICAL_COLUMNS = {
    *("version_no", VALID_FROM, VALID_TO, "is_current"),
    *(
        OPERATION_COL,
        BATCH_TIME_COL,
        PARTITION_COLUMN,
        "deleted_flg",
        "deleted_dttm",
        "action",
        "commit_no",
    ),
}


@dataclass(frozen=True)
class Feed:
    """Source table configuration: table name, key columns, change timestamp column and tracked columns.

    `time` is required only for tables that retain historical row images.
    """

    table: str
    keys: Sequence[str]
    time: str | None = None
    tracked: Sequence[str] = ()

    @classmethod
    def from_toml(cls, path: str) -> "Feed":
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def check(self, source_columns: Sequence[str]) -> None:
        """Validate the configuration against `source_columns`, raising `ValueError` if it is invalid."""
        if not self.keys or not self.tracked:
            raise ValueError(
                f"{self.table} needs at least one key and one tracked column"
            )
        configured_columns = [*self.keys, *filter(None, [self.time]), *self.tracked]
        if missing := [
            name for name in configured_columns if name not in source_columns
        ]:
            raise ValueError(f"{self.table} has no column {', '.join(missing)}")
        if len(set(configured_columns)) < len(configured_columns):
            raise ValueError(f"a column of {self.table} can have only one role")
        if reserved := TECHNICAL_COLUMNS.intersection([*self.keys, *self.tracked]):
            raise ValueError(
                f"the history table needs {', '.join(sorted(reserved))} for itself"
            )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the source table from `data_dir`, whether plain Parquet or a library-managed table."""
        path = source_path(data_dir, self.table)
        return read_path(spark, path, read_stored_schema(spark, path))


def onboard_feed(
    spark: SparkSession, data_dir: str, feed: Feed, location: str
) -> DataFrame:
    """Build the full SCD Type 2 history from row images, write it to `<location>/detail/<table>_history`, and return it."""
    if feed.time is None:
        raise ValueError(f"{feed.table} needs a time column to have its images ordered")
    row_images = feed.read(spark, data_dir)
    feed.check(row_images.columns)
    history = build_scd2_history(
        enforce_not_null(row_images, [feed.time]), feed.keys, feed.time, feed.tracked
    )
    return publish(history, f"{location}/detail/{feed.table}_history")


class OnboardedTable:
    """Log, staging, history and report tables for a source that exposes only its current snapshot.

    Each run diffs the source against the previous run's report table and writes history only for changed keys.
    """

    def __init__(
        self, spark: SparkSession, location: str, feed: Feed, source_schema: StructType
    ):
        feed.check(source_schema.names)
        self.feed = feed
        data_fields = [
            *(required(name, source_schema[name].dataType) for name in feed.keys),
            *(optional(name, source_schema[name].dataType) for name in feed.tracked),
        ]
        change_schema = StructType(
            [
                *data_fields,
                required(OPERATION_COL, STRING),
                required(BATCH_TIME_COL, TIMESTAMP_NTZ),
            ]
        )
        validity_fields = [
            required(VALID_FROM, TIMESTAMP_NTZ),
            required(VALID_TO, TIMESTAMP_NTZ),
            required("deleted_flg", STRING),
        ]
        version_schema = StructType(
            [*data_fields, change_schema[OPERATION_COL], *validity_fields]
        )
        self.log = Table(
            spark,
            f"{location}/capture/{feed.table}",
            change_schema,
            period=truncate_to_date(BATCH_TIME_COL),
        )
        self.stage = Table(spark, f"{location}/stage/{feed.table}", change_schema)
        self.history = KeyedTable(
            spark,
            f"{location}/detail/{feed.table}_versions",
            version_schema,
            [*feed.keys, VALID_FROM],
            period=truncate_to_date(VALID_TO),
        )
        self.report = Table(
            spark, f"{location}/report/{feed.table}", StructType(data_fields)
        )

    def refresh(self, source: DataFrame, run_time: datetime) -> int:
        """Propagate the source's inserts, updates and deletes through all layers, and return the change count.

        Duplicate keys resolve to the greatest row ordered by the tracked columns, and a null key fails the run. An
        interrupted run is completed first. Repeating a run is a no-op, and a new run older than the latest is rejected.
        """
        label = make_time_label("run", run_time)
        run_commits = self.log.labelled()
        if run_commits:
            self._load(run_commits[max(run_commits)])
        if label not in run_commits:
            if label < max(run_commits, default=""):
                raise ValueError(
                    f"{self.feed.table} has had a later run than {run_time}"
                )
            keys = self.feed.keys
            tracked_columns = self.feed.tracked
            snapshot = max_row_per_key(
                source.select(*keys, *tracked_columns), keys, tracked_columns
            )
            changes = capture_changes(self.report.read(), snapshot, keys).withColumn(
                BATCH_TIME_COL, instant(run_time)
            )
            run_commits[label] = self.log.append(changes, label)
            self._load(run_commits[label])
        return self.log.rows_of(run_commits[label]).count()

    def _load(self, log_commit: Commit) -> None:
        if self.report.find(log_commit.label):
            return
        stage = self.stage.rows_of(
            self.stage.replace(self.log.rows_of(log_commit), log_commit.label)
        )
        superseded = lookup_join(
            self._open_versions(),
            stage.select(*self.feed.keys, BATCH_TIME_COL),
            self.feed.keys,
            "inner",
        )
        closed = superseded.withColumn(
            VALID_TO, F.col(BATCH_TIME_COL) - END_TIME_OFFSET
        )
        self.history.append(
            union_all([closed, mark_tombstones(open_versions(stage), VALID_FROM)]),
            log_commit.label,
        )
        self.report.replace(self._open_versions().where(~is_delete()), log_commit.label)

    def _open_versions(self) -> DataFrame:
        return self.history.read(F.col(PARTITION_COLUMN) == OPEN_END_DATE).where(
            F.col(VALID_TO) == instant(OPEN_END_TIMESTAMP)
        )
