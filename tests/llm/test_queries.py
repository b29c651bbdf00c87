"""Test the queries on the sample corpus against reference SQL, brute-force implementations or held-out labels."""

import hashlib
import json
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from chronoloom.catalog import get_module_queries
from chronoloom.llm import corpus, queries, sql
from chronoloom.llm.__main__ import main
from chronoloom.llm.vocabulary import TOKEN_DTYPE, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_tokens import make_reference_token_counter
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    bag,
    check_write_plans,
    data_dir,
    connect_duckdb,
)

TABLES = ["documents", "labels", "embeddings"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        duckdb.sql(
            f"SELECT doc_id, text FROM '{folder}/documents.parquet' ORDER BY doc_id"
        ).fetchall()
    )


def read_labels(folder: str, label_col: str) -> dict[int, int]:
    return dict(
        duckdb.sql(
            f"SELECT doc_id, {label_col} FROM '{folder}/labels.parquet'"
        ).fetchall()
    )


def assert_matches(rows: list, reference_sql: str, folder: str) -> None:
    """Assert that the rows match the reference SQL result, comparing only the columns it returns."""
    expected = connect_duckdb(folder).sql(reference_sql)
    assert_same_rows(
        [[row[name] for name in expected.columns] for row in rows], expected.fetchall()
    )


def collect_without_python_udfs(query, spark, folder: str) -> list:
    with check_write_plans():
        result_df = query(spark, folder)
    assert_scalable_plan(result_df)
    return result_df.collect()


def test_simhash_near_dedup(spark, folder, texts):
    fingerprints = np.array(
        [brute_force.simhash(text) for text in texts.values()], np.uint64
    )
    component_ids = brute_force.find_connected_components(
        list(texts),
        np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3),
    )
    assert bag(queries.simhash_near_dedup(spark, folder)) == bag(
        zip(texts, map("{:016x}".format, fingerprints), component_ids)
    )


def test_token_counts(spark, folder, texts):
    counts = zip(
        texts.items(),
        map(make_reference_token_counter(corpus.COUNTING_TOKENIZER), texts.values()),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in counts
    ]
    assert bag(queries.token_counts(spark, folder)) == bag(expected)


def test_embedding_near_dedup(spark, folder):
    assert_matches(
        queries.embedding_near_dedup(spark, folder).collect(),
        sql.EMBEDDING_NEAR_DEDUP,
        folder,
    )


def test_toxicity_scores_on_held_out_labels(spark):
    labels = read_labels(data_dir("sf0.1"), "toxic")
    scored_rows = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        > 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    labels_df = corpus.read_table(spark, folder, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(corpus.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert corpus.train_toxicity_model(
        spark, str(tmp_path)
    ) == corpus.train_toxicity_model(spark, folder)


def test_best_fit_packing(spark, folder, texts):
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(corpus.PACKING_TOKENIZER)
    )
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(token_ids[start : start + 2048]),
            zlib.crc32(token_ids[start : start + 2048]),
        )
        for doc_id, text in texts.items()
        for token_ids in [
            np.array(
                [*tokenizer.encode(text, add_special_tokens=False).ids, 0], TOKEN_DTYPE
            )
        ]
        for start in range(0, len(token_ids), 2048)
    ]
    actual = queries.best_fit_packing(spark, folder).collect()
    assert bag(row[:5] for row in actual) == bag(expected)
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 2048
    )


def test_personal_data(spark, folder, texts):
    actual = collect_without_python_udfs(queries.personal_data, spark, folder)
    assert len(actual) == len(texts)
    for row in actual:
        spans = brute_force.find_identifiers(texts[row.doc_id])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        type_counts = Counter(pii_type for pii_type, *_ in spans)
        assert row[1:5] == (
            type_counts["email"],
            type_counts["ip"],
            type_counts["card"],
            type_counts["phone"],
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.partition("term:")[0].rstrip(",") == serialized_spans


def test_license_scan(spark, folder):
    actual = collect_without_python_udfs(queries.license_scan, spark, folder)
    assert_matches(actual, sql.BASE_LICENSE_PHRASES, folder)
    assert {row.labels for row in actual} == {
        "",
        "mit",
        "apache-2",
        "cc-by-nc",
        "gpl-3",
        "all-rights-reserved",
    }


def test_line_dedup(spark, folder, texts):
    removed_lines = brute_force.find_repeated_lines(texts.values(), 3, 200)
    actual = collect_without_python_udfs(queries.line_dedup, spark, folder)
    assert bag((row.doc_id, row.n_removed_lines) for row in actual) == bag(
        zip(texts, map(len, removed_lines))
    )


def test_quality_rules(spark, folder):
    labels = read_labels(folder, "quality")
    actual = collect_without_python_udfs(queries.quality_rules, spark, folder)
    assert_matches(actual, sql.BASE_QUALITY_COUNTS, folder)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)


def test_source_mix(spark, folder):
    actual = queries.source_mix(spark, folder).collect()
    sampled_words = Counter()
    assert_matches(actual, sql.SOURCE_TARGETS, folder)
    for row in actual:
        sampled_words[row.source_size, row.target] += row.taken
    assert all(
        n_words == pytest.approx(target, rel=0.02)
        for (_, target), n_words in sampled_words.items()
    )


def test_cli_writes_query_result(spark, folder, texts, tmp_path, capsys):
    main(["line_dedup", "--data", folder, "--target", str(tmp_path)], spark)
    assert json.loads(capsys.readouterr().out) == {"rows": len(texts)}


@pytest.mark.parametrize("name", get_module_queries(queries.__name__))
def test_empty_input_returns_no_rows(spark, folder, tmp_path, name):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
