"""The account model's stored tables: parties, accounts, the links between them, and four dictionary (lookup) tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.operators.joins import anti_join
from chronoloom.operators.versions import (
    upsert_and_rechain,
    upsert_versions,
    get_version_as_of,
)
from chronoloom.scratch import materialize
from chronoloom.session import run_concurrently
from chronoloom.sources.delimited import (
    VALIDATED_LINES_SCHEMA,
    is_accepted,
    validate_lines,
    parse_lines,
)
from chronoloom.sources.inputs import read_dictionary_csv, read_source, source_path
from chronoloom.sources.schemas import (
    ACCOUNTS_TABLE,
    ACCOUNT_MODEL_SCHEMAS,
    BUSINESS_KEYS,
    PARTIES_TABLE,
)
from chronoloom.sources.tables import Commit, Table

ACCOUNT_COL = "account_num"
HOLDER_COL = "counterparty_rk"
STATUS_COL = "dict_status_cd"
CURRENCY_COL = "dict_currency_cd"
BALANCE_ACCOUNT_COL = "dict_balance_account_2_cd"
DIVISION_COL = "dict_bank_division_cd"

CLOSED_STATUS = "CLS"


def is_open() -> Column:
    return F.col(STATUS_COL) != CLOSED_STATUS


class RejectedLinesError(ValueError):
    """Raised when lines fail validation during a strict load."""

    def __init__(self, tables: list[str]):
        super().__init__(
            f"nothing was loaded into {', '.join(tables)}; the quarantine has the refused lines"
        )
        self.tables = tables


class AccountModel:
    """The model's tables at one location, using the source directory layout so that any report can read them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.tables = {
            name: Table(spark, source_path(location, name), ACCOUNT_MODEL_SCHEMAS[name])
            for name in ACCOUNT_MODEL_SCHEMAS
        }
        self.receipts = Table(spark, f"{location}/receipts", VALIDATED_LINES_SCHEMA)
        self.merged_lines = Table(
            spark,
            f"{location}/merged_lines",
            StructType([VALIDATED_LINES_SCHEMA["line_id"]]),
        )
        self.quarantine = Table(spark, f"{location}/quarantine", VALIDATED_LINES_SCHEMA)

    def read(self, table_name: str) -> DataFrame:
        return read_source(self.spark, self.location, table_name)

    def on_day(self, table_name: str, day: date) -> DataFrame:
        """Return a snapshot of the table as of `day`, with one row per business key."""
        return get_version_as_of(self.read(table_name), BUSINESS_KEYS[table_name], day)

    def load_lines(self, lines: DataFrame, strict: bool = False) -> dict[str, int]:
        """Append landing lines to their target tables, creating them if needed, and return the row count added to each.

        Each line is loaded exactly once: its validation result is written to `receipts` first, and the tables are
        loaded from there. If `strict`, any table with a rejected line is skipped, and `RejectedLinesError` is raised
        after the others are loaded. A skipped table's lines are not recorded in `receipts`, so they can be corrected
        and resubmitted.
        """
        batch_commits = self.receipts.commits()
        if batch_commits and not self.quarantine.find(_label(batch_commits[-1])):
            self._distribute(batch_commits[-1])
        validated = validate_lines(
            anti_join(lines, self.receipts.read(), ["line_id"]), ACCOUNT_MODEL_SCHEMAS
        )
        failed_tables = []
        if strict:
            validated = materialize(validated)
            self._set_aside(validated)
            rejected = validated.where(
                ~is_accepted() & F.col("target_table").isin(*ACCOUNT_MODEL_SCHEMAS)
            )
            failed_tables = sorted(
                rejected.agg(F.collect_set("target_table")).first()[0]
            )
            validated = validated.where(~F.col("target_table").isin(failed_tables))
        # Sort by target table so that each table's load can skip the other tables' row groups.
        row_counts = self._distribute(
            self.receipts.append(validated.sortWithinPartitions("target_table"))
        )
        if failed_tables:
            raise RejectedLinesError(failed_tables)
        return row_counts

    def upsert_dictionary(
        self,
        lines: DataFrame,
        table_name: str,
        schema: StructType | None = None,
        keys: list[str] | None = None,
    ) -> dict[str, int]:
        """Upsert landing lines into a dictionary table, keeping the latest line per key and start date.

        `schema` and `keys` are required for a dictionary outside the model. Returns the loaded and rejected line counts.
        """
        table = Table(
            self.spark,
            source_path(self.location, table_name),
            schema or ACCOUNT_MODEL_SCHEMAS[table_name],
        )
        incoming, counts = self._screen(lines, table_name, table.schema)
        table.replace(
            upsert_versions(
                table.read(), incoming, keys or BUSINESS_KEYS[table_name], "line_id"
            )
        )
        return counts

    def import_dictionary(
        self, csv_path: str, table_name: str, user: str, processed_at: datetime
    ) -> int:
        """Overwrite a dictionary table from CSV files, attributing the rows to `user`, and return the row count."""
        table = self.tables[table_name]
        return table.rows_of(
            table.replace(
                read_dictionary_csv(
                    self.spark, csv_path, table.schema, user, processed_at
                )
            )
        ).count()

    def merge_account_versions(self, lines: DataFrame) -> dict[str, int]:
        """Upsert new and backdated account versions, and end-date the versions they supersede."""
        table = self.tables[ACCOUNTS_TABLE]
        incoming, counts = self._screen(lines, ACCOUNTS_TABLE, table.schema)
        table.replace(
            upsert_and_rechain(table.read(), incoming, [ACCOUNT_COL], "line_id")
        )
        return counts

    def adopt(self, data_dir: str) -> None:
        """Initialize the model by copying the tables in `data_dir`, including any invalid rows."""

        def copy_table(table_name: str) -> None:
            self._as_found(table_name).replace(
                read_source(self.spark, data_dir, table_name)
            )

        run_concurrently(
            self.spark, {name: partial(copy_table, name) for name in self.tables}
        )

    def merge_lines(self, lines: DataFrame) -> dict[str, int]:
        """Upsert landing lines into all tables, quarantine rejected lines, and return the accepted line count per table.

        The last line received is kept for each key and start date. Party and account versions are then end-dated at
        their next start date. The merge is idempotent and line IDs are recorded last, so an interrupted run can be
        retried, and replaying a completed day cannot overwrite a later one. Tables with no new lines are not rewritten.
        """
        validated = materialize(
            validate_lines(
                anti_join(lines, self.merged_lines.read(), ["line_id"]),
                ACCOUNT_MODEL_SCHEMAS,
            )
        )
        accepted = validated.where(is_accepted()).withColumn(
            "receipt", F.struct("received_date", "line_id")
        )
        counts = dict(accepted.groupBy("target_table").count().collect())

        def merge_table(table_name: str) -> None:
            table = self._as_found(table_name)
            incoming = parse_lines(
                accepted.where(F.col("target_table") == table_name),
                table.schema,
                "receipt",
            )
            upsert = (
                upsert_and_rechain
                if table_name in (PARTIES_TABLE, ACCOUNTS_TABLE)
                else upsert_versions
            )
            table.replace(
                upsert(table.read(), incoming, BUSINESS_KEYS[table_name], "receipt")
            )

        tasks = {
            name: partial(merge_table, name) if name in counts else table.create
            for name, table in self.tables.items()
        }
        run_concurrently(
            self.spark, {**tasks, "quarantine": partial(self._set_aside, validated)}
        )
        self.merged_lines.append(validated)
        return counts

    def _as_found(self, table_name: str) -> Table:
        """Return the table with a nullable schema to allow existing nulls. Incoming lines are validated upstream."""
        return Table(
            self.spark,
            self.tables[table_name].path,
            ACCOUNT_MODEL_SCHEMAS[table_name].toNullable(),
        )

    def _screen(
        self, lines: DataFrame, table_name: str, schema: StructType
    ) -> tuple[DataFrame, dict[str, int]]:
        """Quarantine one table's rejected lines, and return the parsed valid rows with the loaded and rejected counts."""
        validated = materialize(
            validate_lines(
                lines.where(F.col("target_table") == table_name), {table_name: schema}
            )
        )
        self._set_aside(validated)
        counts = validated.agg(
            F.count_if(is_accepted()).alias("loaded"),
            F.count_if(~is_accepted()).alias("refused"),
        )
        return (
            parse_lines(validated.where(is_accepted()), schema, "line_id"),
            counts.first().asDict(),
        )

    def _distribute(self, batch_commit: Commit) -> dict[str, int]:
        """Load the tables from one `receipts` commit. The quarantine is written last and marks the batch as complete."""
        validated = self.receipts.rows_of(batch_commit)

        def load_table(table_name: str) -> int:
            table = self.tables[table_name]
            rows = parse_lines(
                validated.where(is_accepted() & (F.col("target_table") == table_name)),
                table.schema,
            )
            return table.rows_of(table.append(rows, _label(batch_commit))).count()

        row_counts = run_concurrently(
            self.spark, {name: partial(load_table, name) for name in self.tables}
        )
        self._set_aside(validated, _label(batch_commit))
        return row_counts

    def _set_aside(self, validated: DataFrame, label: str = "") -> None:
        rejected = validated.where(~is_accepted())
        quarantined = self.quarantine.read()
        self.quarantine.append(
            anti_join(
                rejected, quarantined, ["line_id", "line_text"], nulls_match=True
            ),
            label,
        )


def _label(batch_commit: Commit) -> str:
    return f"delivery-{batch_commit.number}"
