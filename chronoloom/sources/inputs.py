"""Source data readers. Each uses an explicit schema to avoid schema inference."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.files import escape_glob, exists, get_file_size
from chronoloom.functions.times import instant
from chronoloom.sources.schemas import AUDIT_FIELDS, SOURCE_SCHEMAS, conform_to_schema
from chronoloom.sources.tables import (
    APPEND_DIR_GLOB,
    PARTITION_COLUMN,
    Table,
    is_append_only,
)

_SMALL_SCAN_BYTES = 64 << 20


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, a Parquet directory or a `Table`, so that one job's output can be another's input."""
    table = Table(spark, path, schema)
    live_commits = table.live_commits()
    if any(commit.kind == "merge" for commit in live_commits):
        raise ValueError(
            f"{path} holds merges, which only a KeyedTable with its keys can apply"
        )
    return (
        table.rows_of(*live_commits)
        if live_commits
        else spark.read.schema(schema).parquet(escape_glob(path))
    )


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of the data that `read_path` would read at `path`, for tables with no declared schema."""
    data_paths = [
        commit.folder for commit in Table(spark, path, StructType()).live_commits()
    ] or [path]
    reader = spark.read.option("ignoreInvalidPartitionPaths", True)
    return reader.parquet(*map(escape_glob, data_paths)).drop(PARTITION_COLUMN).schema


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table `name` from a directory containing one `<name>.parquet` per table."""
    return read_path(spark, source_path(data_dir, name), SOURCE_SCHEMAS[name])


def spread(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before costly per-row work. No-op for other inputs."""
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        0 < 2 * len(files) <= parallelism
        and sum(get_file_size(spark, file) for file in files) <= _SMALL_SCAN_BYTES
    )
    return df.repartition(parallelism, *partition_columns) if is_small else df


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files or `Table` appends at `path`, reading each file once, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if commits := Table(spark, path, schema).commits():
        if not is_append_only(commits):
            raise ValueError(
                f"{path} has been rewritten; only a table that is just appended to can be followed"
            )
        return reader.parquet(
            f"{escape_glob(path)}/{APPEND_DIR_GLOB}", recursiveFileLookup=True
        )
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} is neither a folder nor a table yet")
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that path.
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def read_dictionary_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    user: str,
    processed_at: datetime,
    separator: str = ",",
) -> DataFrame:
    """Read a shared lookup table from CSV files with a header, and add the audit columns of `schema`.

    A mismatched header, a malformed value or an empty required field fails the load.
    """
    csv_schema = StructType([field for field in schema if field not in AUDIT_FIELDS])
    df = spark.read.csv(
        escape_glob(path),
        csv_schema,
        sep=separator,
        escape='"',
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    audit_columns = {
        "user_nm": F.lit(user),
        "deleted_flg": F.lit(False),
        "processed_dttm": instant(processed_at),
    }
    return conform_to_schema(df.withColumns(audit_columns), schema)
