"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but the last preserve
the input columns. Handling of nulls, duplicates and empty tables follows each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.files import escape_glob
from chronoloom.llm import corpus
from chronoloom.llm.expressions import WORD_PATTERN
from chronoloom.llm.lines import remove_repeated_lines
from chronoloom.llm.mixing import explode_copies
from chronoloom.llm.packing import pack_chunks
from chronoloom.llm.simhash import drop_near_duplicates
from chronoloom.llm.toxicity import score_toxicity
from chronoloom.scratch import scratch_scope, create_scratch_dir
from chronoloom.sources.inputs import spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled corpus. Null and empty texts are kept."""
    scored = score_toxicity(
        _nest_documents(docs, "text"), corpus.train_toxicity_model(spark, sf_dir)
    )
    return scored.where("predicted = 0").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and update `n_chars`. Drop documents that this leaves with no words."""
    has_removed_lines = F.col("n_removed_lines") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(
                F.col("document.n_chars")
            ),
        )
    # Blank the nested text so that it is not shuffled twice, as both a column and a struct field.
    document_without_text = F.col("document").withField("text", F.lit(""))
    deduped = remove_repeated_lines(
        _nest_documents(docs, "doc_id", "text").withColumn(
            "document", document_without_text
        )
    )
    return (
        deduped.where(~has_removed_lines | F.col("text").rlike(WORD_PATTERN))
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster, as do duplicate rows."""
    return drop_near_duplicates(
        docs,
        shingle_words=corpus.SHINGLE_SIZE,
        max_distance=corpus.MAX_HAMMING_DISTANCE,
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the weighted source mix, preserving their ids. Documents with no words are dropped."""
    return explode_copies(
        corpus.build_source_mix(_nest_documents(docs, "doc_id", "text", "source"))
    ).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack `docs`, returning one row per chunk with its tokens, sequence id and offset in that sequence."""
    chunks = corpus.build_training_chunks(docs)
    packed = pack_chunks(
        chunks, ["doc_id", "piece", "ids_crc32"], capacity=corpus.SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized to shared storage and read back, and its intermediate tables are released.
    """
    docs = spread(corpus.read_table(spark, sf_dir, "documents"), "doc_id", "text")
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(stage_dir)
        docs = spark.read.schema(result.schema).parquet(escape_glob(stage_dir))
    return docs


def _nest_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a `document` struct, so operator output cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("document"), *columns)
