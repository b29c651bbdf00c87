from datetime import date, datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.files import escape_glob
from chronoloom.scratch import (
    SHARED_DIR_CONFIG_KEY,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from chronoloom.sources.delimited import is_accepted, validate_lines, parse_lines
from chronoloom.sources.inputs import read_dictionary_csv, read_path
from chronoloom.sources.schemas import (
    ACCOUNT_MODEL_SCHEMAS,
    BIGINT,
    DATE,
    BOOLEAN,
    STRING,
    TIMESTAMP_NTZ,
    optional,
    required,
)
from chronoloom.sources.tables import (
    PARTITION_COLUMN,
    KeyedTable,
    Table,
    get_commits_since,
)
from tests.support import bag, create_df, corrupt_partitions_before, write_rows

SCHEMA = StructType([required("id", BIGINT), optional("name", STRING)])


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [table], {really}"), SCHEMA)


def test_table_create_append_replace_and_truncate(spark, table):
    assert not table.exists() and table.read().count() == 0
    table.create()
    assert (
        spark.read.parquet(escape_glob(table.commits()[0].folder)).columns
        == SCHEMA.names
    )
    table.append(create_df(spark, [(1, "a")], SCHEMA))
    table.create()
    table.append(
        create_df(spark, [("b", "extra", 2)], "name string, other string, id int")
    )
    assert bag(read_path(spark, table.path, SCHEMA)) == bag([(1, "a"), (2, "b")])
    table.replace(table.read().withColumn("id", F.col("id") * 10))
    assert bag(table.read()) == bag([(10, "a"), (20, "b")])
    assert table.superseded_folders() == [
        commit.folder for commit in table.commits()[:3]
    ]
    table.truncate()
    assert table.read().count() == 0 and table.read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
    ]


def test_append_rejects_path_with_plain_parquet_files(spark, table):
    write_rows(f"{table.path}/part-0.parquet", [(1, "kept")], SCHEMA)
    with pytest.raises(ValueError, match="would hide"):
        table.append(create_df(spark, [(2, "new")], SCHEMA))
    assert bag(read_path(spark, table.path, SCHEMA)) == bag([(1, "kept")])


def test_append_rejects_missing_column_even_if_nullable(spark, table):
    with pytest.raises(AnalysisException, match="name"):
        table.append(spark.range(3))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, [(1, "kept")], SCHEMA))
    invalid_df = spark.range(100).select(
        F.nullif("id", F.lit(99)).alias("id"), F.lit("lost").alias("name")
    )
    with pytest.raises(Exception, match="null in required column id"):
        table.replace(invalid_df, "run-1")
    assert bag(table.read()) == bag([(1, "kept")])
    table.replace(create_df(spark, [(2, "retried")], SCHEMA), "run-1")
    assert bag(table.read()) == bag([(2, "retried")])


def test_labeled_append_is_idempotent_until_truncate(spark, table):
    df = create_df(spark, [(1, "a")], SCHEMA)
    assert table.append(df, "run-1") == table.append(df, "run-1")
    table.append(df, "run-2")
    assert table.read().count() == 2
    table.truncate()
    table.append(df, "run-1")
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="label"):
        table.append(df, "../elsewhere")


def test_tiered_compaction_preserves_append_labels(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, max_appends=3)
    commits = [
        table.append(create_df(spark, [(row_id, "a")], SCHEMA), str(row_id))
        for row_id in range(14)
    ]
    assert [commit.depth for commit in table.live_commits()] == [2, 1, 0, 0]
    assert table.append(create_df(spark, [(0, "again")], SCHEMA), "0") == commits[0]
    assert bag(read_path(spark, table.path, SCHEMA)) == bag(
        (row_id, "a") for row_id in range(14)
    )

    assert get_commits_since(table.commits(), commits[4].token) == commits[5:]
    commits_with_gap = [commit for commit in table.commits() if commit != commits[6]]
    assert (
        get_commits_since(commits_with_gap, commits[4].token)
        == get_commits_since(table.commits(), None)
        == table.live_commits()
    )


def test_read_prunes_partitions_and_keeps_unpartitioned_writes(spark, table):
    partitioned_table = Table(
        spark,
        table.path,
        SCHEMA,
        period=F.make_date(F.lit(2025), F.lit(1), F.col("id").cast("int")),
    )
    table.append(create_df(spark, [(1, "undated")], SCHEMA))
    for ids in ([1, 2, 3], [], [3, 4]):
        partitioned_table.append(
            create_df(spark, [(row_id, "dated") for row_id in ids], SCHEMA)
        )
    assert table.read().count() == 6
    corrupt_partitions_before(table.path, "2025-01-03")
    recent_df = partitioned_table.read(
        F.col(PARTITION_COLUMN)
        >= spark.range(1).agg(F.max(F.lit(date(2025, 1, 3)))).scalar()
    )
    assert bag(recent_df) == bag(
        [(1, "undated"), (3, "dated"), (3, "dated"), (4, "dated")]
    )


def test_table_sees_external_commits_and_unkeyed_read_rejects_merges(spark, table):
    table.append(create_df(spark, [(1, "a")], SCHEMA))
    assert table.read().count() == 1
    KeyedTable(spark, table.path, SCHEMA, ["id"]).append(
        create_df(spark, [(1, "b")], SCHEMA)
    )
    assert [commit.kind for commit in table.commits()] == ["append", "merge"]
    with pytest.raises(ValueError, match="holds merges"):
        read_path(spark, table.path, SCHEMA)


def test_merge_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], max_merges=3)
    rng, expected = Random(1), {}
    for step in range(8):
        deleted, inserted = (rng.sample([*"abcdef", None], 3) for _ in range(2))
        changes = [(99, name, "delete") for name in deleted] + [
            (step, name, "insert") for name in inserted
        ]
        table.merge(create_df(spark, changes, "id long, name string, action string"))
        expected = {
            name: value for name, value in expected.items() if name not in deleted
        }
        expected |= dict.fromkeys(inserted, step)
        assert bag(table.read().select("name", "id")) == bag(expected.items())
        assert len(table.live_commits()) <= 4


def test_scratch_scope_uses_shared_dir_and_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        assert all(
            path.is_relative_to(spark.conf.get(SHARED_DIR_CONFIG_KEY)) and path.exists()
            for path in scoped_paths
        )
    assert all(path.exists() for path in unscoped_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(cluster_session)


def test_validate_lines_reports_first_failing_check(spark):
    schema = StructType(
        [
            required("id", BIGINT),
            optional("day", DATE),
            required("flag", BOOLEAN),
            optional("at", TIMESTAMP_NTZ),
        ]
    )
    # All but the first two lines are intentionally malformed.
    expected = {
        "1|2024-02-29|true|2024-03-10 02:30:00": ("loaded", None),
        "2||false|2024-03-10": ("loaded", None),
        None: ("field_count", None),
        "": ("field_count", None),
        "1||true||": ("field_count", None),
        "x|||": ("required", "flag"),
        "-1||true|": ("bad_value", "id"),
        "1234567890123456789||true|": ("bad_value", "id"),
        "1|2023-02-29|TRUE|": ("bad_value", "day"),
        "1|2024-2-9|true|": ("bad_value", "day"),
        "1|0000-01-01|true|": ("bad_value", "day"),
        "1|| true|": ("bad_value", "flag"),
        "1||true|2024-03-10 24:00:00": ("bad_value", "at"),
        "1||true|2024-03-10T02:30:00": ("bad_value", "at"),
        "1||true|2024-03-10\n": ("bad_value", "at"),
    }
    lines_df = create_df(
        spark,
        [("t", line) for line in expected] + [("T", "other")],
        "target_table string, line_text string",
    )
    validated_df = validate_lines(lines_df, {"t": schema})
    results = {line: tuple(result) for _, line, *result in validated_df.collect()}
    assert results == {**expected, "other": ("unknown_table", None)}
    assert bag(parse_lines(validated_df.where(is_accepted()), schema)) == bag(
        [
            (1, date(2024, 2, 29), True, datetime(2024, 3, 10, 2, 30)),
            (2, None, False, datetime(2024, 3, 10)),
        ]
    )


HEADER = "dict_nm,dict_cd,dict_name,dict_strcd,effective_from_date,effective_to_date"


def load_csv(spark, tmp_path, text):
    (tmp_path / "codes.csv").write_text(text, encoding="utf-8")
    schema = ACCOUNT_MODEL_SCHEMAS["dict_account_code"]
    return read_dictionary_csv(
        spark, str(tmp_path), schema, "loader", datetime(2025, 1, 1)
    ).collect()


def test_dictionary_csv_applies_schema_and_adds_audit_columns(spark, tmp_path):
    rows = load_csv(
        spark,
        tmp_path,
        f'{HEADER}\ncurrency,011,"марка, ""новая""",,2012-01-01,2999-12-31\n',
    )
    audit_values = ("loader", False, datetime(2025, 1, 1))
    assert bag(rows) == bag(
        [
            (
                "currency",
                "011",
                'марка, "новая"',
                None,
                date(2012, 1, 1),
                date(2999, 12, 31),
                *audit_values,
            )
        ]
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"{HEADER}\ncurrency,011,mark,,soon,2999-12-31\n", "MALFORMED_RECORD"),
        (
            f"{HEADER}\ncurrency,,mark,,2012-01-01,2999-12-31\n",
            "required column dict_cd",
        ),
        (
            HEADER.replace("dict_nm", "kind")
            + "\ncurrency,011,mark,,2012-01-01,2999-12-31\n",
            "header",
        ),
    ],
)
def test_invalid_dictionary_csv_fails_to_load(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        load_csv(spark, tmp_path, text)
