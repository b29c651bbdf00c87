"""Parquet tables with atomic writes.

Overwriting a Parquet directory deletes the old files before the new ones exist, so a failed job loses the table,
and a job cannot read the table it is rewriting. Here every write goes to a new numbered directory and is committed
once that directory is complete. Nothing is ever overwritten or deleted. A table supports one writer at a time.

A write may have a label that identifies its unit of work, such as a run or a micro-batch. The label acts as an
idempotency key: it is committed only once, so a failed job can safely be rerun from the start.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.files import (
    escape_glob,
    list_completed_folders,
    is_plain_parquet_dir,
    rename,
)
from chronoloom.operators.aggregates import max_row_per_key
from chronoloom.operators.joins import union_all, anti_join
from chronoloom.sources.schemas import (
    BIGINT,
    DATE,
    STRING,
    conform_to_schema,
    create_empty_df,
    optional,
    required,
)

PARTITION_COLUMN = "stored_period"
APPEND_DIR_GLOB = "?????????-append-*"

_LABEL_PATTERN = r"[\w.-]*"
_COMMIT_DIR_PATTERN = re.compile(
    rf"(?P<number>\d{{9}})-(?P<kind>truncate|replace|append|gather|merge)-(?P<label>{_LABEL_PATTERN})"
    r"-(?P<token>[0-9a-f]{8})(?P<dated>\.dated)?"
)


@dataclass(frozen=True)
class Commit:
    """A completed write. Its `token` distinguishes it from commits with the same number in other tables."""

    number: int
    kind: str
    label: str
    token: str
    is_dated: bool
    folder: str

    @classmethod
    def at(cls, table_path: str, dir_name: str) -> "Commit":
        number, kind, label, token, dated_suffix = _COMMIT_DIR_PATTERN.fullmatch(
            dir_name
        ).groups()
        return cls(
            int(number),
            kind,
            label,
            token,
            bool(dated_suffix),
            f"{table_path}/{dir_name}",
        )

    @property
    def supersedes_from(self) -> int:
        """The number of the first commit this one supersedes. A compaction ('gather') is labelled `<first>.<depth>`."""
        if self.kind == "gather":
            return int(self.label.partition(".")[0])
        return 0 if self.kind in ("truncate", "replace") else self.number

    @property
    def depth(self) -> int:
        """The number of times the rows have been compacted."""
        return int(self.label.partition(".")[2]) if self.kind == "gather" else 0


class Table:
    """A table at `path` whose rows are cast to `schema` and checked for its required columns on every write.

    With a `period`, a date computed from each row, writes are partitioned by it and reads can skip whole periods.
    Every `max_appends` appends are gathered into one folder, and as many of those again, so that a read opens few
    folders while a row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Column | None = None,
        max_appends: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.period = period
        self.max_appends = max_appends
        self._known: list[Commit] = []

    def exists(self) -> bool:
        return bool(self.commits())

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        `partition_filter` is a predicate on `PARTITION_COLUMN`, used only for pruning: rows that fail it may be skipped.
        """
        return self._scan(self.live_commits(), self.schema, partition_filter)

    def rows_of(self, *commits: Commit) -> DataFrame:
        """Return the rows written by the given commits. Counting them reads only Parquet footers."""
        return self._scan(commits, self.schema)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.truncate()

    def truncate(self) -> Commit:
        """Empty the table, keeping its schema and resetting its labels."""
        return self._write(
            "truncate", create_empty_df(self.spark, self.schema), self.schema
        )

    def replace(self, rows: DataFrame, label: str = "") -> Commit:
        """Replace the table's contents with `rows`, which may be derived from the current contents."""
        return self.find(label) or self._write("replace", rows, self.schema, label)

    def append(self, rows: DataFrame, label: str = "") -> Commit:
        if existing_commit := self.find(label):
            return existing_commit
        while len(
            recent := self.live_commits()[-self.max_appends :]
        ) == self.max_appends and _can_compact(recent):
            self._write(
                "gather",
                self.rows_of(*recent),
                self.schema,
                f"{recent[0].number}.{recent[0].depth + 1}",
            )
        return self._write("append", rows, self.schema, label)

    def find(self, label: str) -> Commit | None:
        """Return the commit with the given `label`, or None if there is none."""
        return self.labelled().get(label) if label else None

    def labelled(self) -> dict[str, Commit]:
        """Return the labelled commits since the last truncate, keyed by label, oldest first."""
        commits = self.commits()
        start = max(
            (
                index
                for index, commit in enumerate(commits)
                if commit.kind == "truncate"
            ),
            default=0,
        )
        return {
            commit.label: commit
            for commit in commits[start:]
            if commit.label and commit.kind != "gather"
        }

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Completed directories are cached and not checked again."""
        commits = self._known
        if not commits:
            commits = self._listed()
        else:
            while new_commits := self._listed(f"{commits[-1].number + 1:09d}-"):
                commits = commits + new_commits
        self._known = commits
        return list(commits)

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        return _get_active_commits(self.commits())

    def superseded_folders(self) -> list[str]:
        """Return the directories the current snapshot does not need, for cleanup by the storage retention policy.

        Deleting a directory also deletes its label, and streams read the append directories, so retain those of any
        job that may still be restarted.
        """
        commits = self._listed()
        active_commits = set(_get_active_commits(commits))
        return [commit.folder for commit in commits if commit not in active_commits]

    def _listed(self, prefix: str = "") -> list[Commit]:
        dir_names = filter(
            _COMMIT_DIR_PATTERN.fullmatch,
            list_completed_folders(self.spark, self.path, prefix),
        )
        return [Commit.at(self.path, dir_name) for dir_name in dir_names]

    def _next_number(self) -> int:
        return max((commit.number for commit in self.commits()), default=0) + 1

    def _scan(
        self,
        commits: Sequence[Commit],
        schema: StructType,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        dfs = []
        if unpartitioned_paths := [
            escape_glob(commit.folder) for commit in commits if not commit.is_dated
        ]:
            dfs.append(self.spark.read.schema(schema).parquet(*unpartitioned_paths))
        if partitioned_paths := [
            escape_glob(commit.folder) for commit in commits if commit.is_dated
        ]:
            # Each commit is a separate partition root, which Spark rejects unless this option is set.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            df = reader.schema(
                StructType([*schema, optional(PARTITION_COLUMN, DATE)])
            ).parquet(*partitioned_paths)
            dfs.append(
                (df if partition_filter is None else df.where(partition_filter)).drop(
                    PARTITION_COLUMN
                )
            )
        return union_all(dfs) if dfs else create_empty_df(self.spark, schema)

    def _write(
        self, kind: str, rows: DataFrame, schema: StructType, label: str = ""
    ) -> Commit:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        number = self._next_number()
        if number == 1 and is_plain_parquet_dir(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds Parquet data that a table there would hide; load it into a new one"
            )
        is_partitioned = self.period is not None and kind not in ("truncate", "merge")
        dir_name = f"{number:09d}-{kind}-{label}-{uuid.uuid4().hex[:8]}{'.dated' if is_partitioned else ''}"
        commit = Commit.at(self.path, dir_name)
        rows = conform_to_schema(rows, schema)
        writer = rows.write
        if is_partitioned:
            rows = rows.withColumn(PARTITION_COLUMN, self.period)
            # Appends span few partitions. Rebalance other writes, or each task would open a file in every partition.
            writer = (
                rows if kind == "append" else rows.hint("rebalance", PARTITION_COLUMN)
            ).write.partitionBy(PARTITION_COLUMN)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        # Snappy, the default codec, cannot compress hexadecimal hashes at all.
        writer = writer.option("compression", "zstd")
        if kind == "append":
            # Streaming readers pick up any visible file, so write to a staging directory and rename it when complete.
            writer.parquet(staging_path := f"{self.path}/writing-{dir_name}")
            rename(self.spark, staging_path, commit.folder)
        else:
            writer.parquet(commit.folder)
        return commit


class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports upserts and deletes without rewriting other rows.

    Merges are stored as deltas and applied to the base rows at read time. After `max_merges` merges the table
    is compacted with a full rewrite, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_merges: int = 8,
        period: Column | None = None,
    ):
        super().__init__(spark, path, schema, period)
        self.keys = list(keys)
        self.max_merges = max_merges
        self._merge_schema = StructType(
            [*schema, required("action", STRING), required("commit_no", BIGINT)]
        )

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        active_commits = self.live_commits()
        if not active_commits:
            return create_empty_df(self.spark, self.schema)
        base_commit, *merges = active_commits
        is_insert = F.col("action") == "insert"
        if base_commit.kind == "merge":
            base_df = (
                self.rows_of(base_commit).where(is_insert).select(self.schema.names)
            )
        else:
            base_df = self._scan([base_commit], self.schema, partition_filter)
        if not merges:
            return base_df
        changes_df = self._scan(merges, self._merge_schema)
        latest_df = (
            max_row_per_key(changes_df, self.keys, ["commit_no", is_insert])
            if len(merges) > 1
            else changes_df
        )
        unchanged_df = anti_join(base_df, changes_df, self.keys, nulls_match=True)
        return unchanged_df.unionByName(
            latest_df.where(is_insert).select(self.schema.names)
        )

    def rows_of(self, *commits: Commit) -> DataFrame:
        all_merges = all(commit.kind == "merge" for commit in commits)
        return self._scan(commits, self._merge_schema if all_merges else self.schema)

    def append(self, rows: DataFrame, label: str = "") -> Commit:
        """Upsert `rows` by key."""
        return self.merge(rows.withColumn("action", F.lit("insert")), label)

    def merge(self, changes_df: DataFrame, label: str = "") -> Commit:
        """Apply rows whose `action` is 'insert' (upsert by key) or 'delete'. If a key has both, it is upserted."""
        if existing_commit := self.find(label):
            return existing_commit
        if (
            sum(commit.kind == "merge" for commit in self.live_commits())
            >= self.max_merges
        ):
            self.replace(self.read())
        versioned_df = changes_df.withColumn("commit_no", F.lit(self._next_number()))
        return self._write("merge", versioned_df, self._merge_schema, label)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at `path` with `rows`, using their schema, and return the stored rows."""
    table = Table(rows.sparkSession, path, rows.schema.toNullable())
    return table.rows_of(table.replace(rows))


def get_commits_since(
    commits: Sequence[Commit], last_token: str | None
) -> list[Commit]:
    """Return the commits that contain every row added after the commit identified by `last_token`.

    Normally these are just the later appends. If the table has been replaced or commits are missing, fall back to
    all active commits.
    """
    last_index = next(
        (index for index, commit in enumerate(commits) if commit.token == last_token),
        None,
    )
    if last_index is not None:
        later_commits = commits[last_index + 1 :]
        is_contiguous = commits[-1].number - commits[last_index].number == len(
            later_commits
        )
        if is_contiguous and is_append_only(later_commits):
            return [commit for commit in later_commits if commit.kind == "append"]
    return _get_active_commits(commits)


def is_append_only(commits: Sequence[Commit]) -> bool:
    return all(commit.kind in ("append", "gather") for commit in commits)


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    active_commits: list[Commit] = []
    for commit in commits:
        while active_commits and active_commits[-1].number >= commit.supersedes_from:
            active_commits.pop()
        active_commits.append(commit)
    return active_commits


def _can_compact(commits: Sequence[Commit]) -> bool:
    return (
        len(commits) > 1
        and is_append_only(commits)
        and len({commit.depth for commit in commits}) == 1
    )
