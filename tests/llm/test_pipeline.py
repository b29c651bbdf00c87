from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from chronoloom.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_toxicity import LABELS_SCHEMA, make_toxic_text
from tests.support import bag, write_rows

CLEAN_DOCS = make_document_rows(generate_text(seed, 60) for seed in range(150))
TOXIC_DOCS = make_document_rows(
    (make_toxic_text(seed)[0] for seed in range(200, 250)), 200
)
EXACT_COPY = (300, CLEAN_DOCS[0][1], "en", "books")
REWRAPPED_COPY = (301, CLEAN_DOCS[1][1].replace("\n", "  "), "en", "books")
QUOTING_DOC = (302, f"{generate_text(302, 30)}\n{CLEAN_DOCS[2][1]}", "en", "books")
ROWS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    EXACT_COPY,
    REWRAPPED_COPY,
    QUOTING_DOC,
    *EDGE_CASE_DOCS,
]


def write_corpus(data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    write_rows(
        data_dir / "documents.parquet", rows, StructType.fromDDL(DOCUMENTS_SCHEMA)
    )
    write_rows(data_dir / "labels.parquet", labels, StructType.fromDDL(LABELS_SCHEMA))
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, labels)
    docs = documents(spark, ROWS).withColumn("n_chars", F.length("text").cast("long"))
    docs = add_conflicting_columns(
        docs, "score", "predicted", "n_lines", "fingerprint", "size", "copies", "piece"
    )
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, data_dir))
    return stage_outputs


def texts(docs) -> Counter:
    return bag(docs.select("doc_id", "text"))


def test_all_stages_except_last_preserve_input_columns(results):
    for docs in list(results.values())[:-1]:
        assert docs.dtypes == results["input"].dtypes
        assert docs.where(
            "NOT n_chars <=> length(text) OR score <> 'theirs' OR size <> 'theirs'"
        ).isEmpty()


def test_toxicity_stage_drops_only_toxic_documents(results):
    assert texts(results["toxicity"]) == bag(
        row[:2] for row in ROWS if row not in TOXIC_DOCS
    )


def test_line_dedup_removes_duplicate_lines_and_drops_emptied_documents(results):
    before = texts(results["toxicity"])
    after = texts(results["line_dedup"])
    assert before - after == bag(
        [EXACT_COPY[:2], QUOTING_DOC[:2], (None, generate_text(908, 40))]
    )
    assert after - before == bag([(302, generate_text(302, 30))])


def test_near_dedup_keeps_one_document_per_cluster(results):
    dropped = texts(results["line_dedup"]) - texts(results["simhash_near_dedup"])
    assert Counter(doc_id for doc_id, _ in dropped.elements()) == {
        301: 1,
        902: 1,
        903: 1,
        None: 1,
        907: 3,
    }


def test_mix_upsamples_small_sources_and_every_copy_is_packed(results):
    mixed_df = results["source_mix"]
    packed_df = results["best_fit_packing"]
    assert (
        texts(mixed_df).keys() <= texts(results["simhash_near_dedup"]).keys()
        and 1 < max(texts(mixed_df).values()) <= 3
    )
    assert bag(packed_df.where("piece = 0").select("doc_id")) == bag(
        mixed_df.select("doc_id")
    )
    assert (
        max(
            get_sequence_lengths(
                packed_df.select("sequence_id", "offset", "length").collect()
            )
        )
        == 2048
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path, results):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (
        packed_df.isEmpty() and packed_df.dtypes == results["best_fit_packing"].dtypes
    )
