"""Shared test helpers."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronoloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from chronoloom.sources.inputs import source_path
from chronoloom.sources.schemas import SOURCE_SCHEMAS
from chronoloom.sources.tables import PARTITION_COLUMN, Table

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "binary": "BLOB",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path | str, rows: Sequence[tuple], schema: StructType) -> str:
    """Write rows to a single Parquet file, allowing nulls even in non-nullable columns."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable())), path
    )
    return str(path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        write_rows(source_path(str(output_dir), name), rows, SOURCE_SCHEMAS[name])
    return str(output_dir)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow so that actions on it do not need a Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def corrupt_partitions_before(location: str, cutoff_date: str) -> None:
    """Corrupt the files in partitions before the cutoff date, so that any job that reads them fails."""
    old_files = [
        file
        for file in Path(location).rglob(f"{PARTITION_COLUMN}=*/*.parquet")
        if file.parent.name < f"{PARTITION_COLUMN}={cutoff_date}"
    ]
    assert old_files
    for file in old_files:
        file.write_bytes(b"ruined on purpose")


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins or Python UDFs."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", get_physical_plan(df)
    )


def check_write_plans():
    """Return a context manager that applies `assert_scalable_plan` to every Parquet write."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    return patch.object(DataFrameWriter, "parquet", check_and_write)


class Shuffle(NamedTuple):
    columns: set[str]
    rows: int


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[Shuffle]]:
    """Record the shuffles of every Parquet write in the block, with auto-broadcast joins disabled to simulate large tables."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_exchanges(node) -> None:
        if node.nodeName() == "Exchange":
            shuffles.append(
                Shuffle(
                    set(node.schema().names()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        children = node.children()
        for index in range(children.size()):
            record_exchanges(children.apply(index))

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        if "Exchange hashpartitioning" in get_physical_plan(writer._df):
            writer._df.collect()
            record_exchanges(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, no_broadcast_conf), patch.object(
        DataFrameWriter, "parquet", record_and_write
    ):
        yield shuffles


def count_shuffled_rows(shuffles: Iterable[Shuffle], *columns: str) -> int:
    """Return the total row count of the shuffles that include all the given columns."""
    return sum(
        shuffle.rows for shuffle in shuffles if shuffle.columns.issuperset(columns)
    )


class WrittenFile(NamedTuple):
    folder: str
    columns: set[str]
    rows: int
    codec: str


@contextmanager
def recorded_writes() -> Iterator[list[WrittenFile]]:
    """Record the non-empty Parquet files written in the block, including intermediate results."""
    files = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        for footer in map(
            pq.read_metadata, Path(path.removeprefix("file:")).rglob("*.parquet")
        ):
            if footer.num_rows:
                codec = footer.row_group(0).column(0).compression
                files.append(
                    WrittenFile(path, set(footer.schema.names), footer.num_rows, codec)
                )

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield files


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_write_to(table_name: str) -> Iterator[None]:
    """Fail the job in the block just before it writes to the table whose path ends with `table_name`."""
    original_write = Table._write

    def write_or_fail(table: Table, *args):
        if table.path.endswith(table_name):
            raise Stopped("stopped on purpose")
        return original_write(table, *args)

    with patch.object(Table, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_duckdb_query(input_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(input_dir).execute(sql).fetchall()


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order and floating-point rounding."""
    connection = connect_duckdb(input_dir)
    expected = connection.sql(sql)
    columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    def split_key_and_floats(row) -> tuple:
        key = tuple("double" if isinstance(value, float) else value for value in row)
        return repr(key), [value for value in row if isinstance(value, float)]

    actual, expected = sorted(map(split_key_and_floats, actual)), sorted(
        map(split_key_and_floats, expected)
    )
    actual_counts = Counter(key for key, _ in actual)
    expected_counts = Counter(key for key, _ in expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (unexpected[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(unexpected)} rows unexpected, {len(missing)} missing"
    for (key, actual_floats), (_, expected_floats) in zip(actual, expected):
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(actual_floats, expected_floats)
        ), (key, actual_floats, expected_floats)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_skew_handling(spark: SparkSession):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code path."""
    return settings(spark, {MIN_SLICE_ROWS_SETTING: 2})
