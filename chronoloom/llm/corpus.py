"""Corpus table readers and the settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.files import escape_glob
from chronoloom.llm.mixing import mix_sources, cyclic_weights
from chronoloom.llm.packing import tokenize_and_chunk
from chronoloom.llm.toxicity import ToxicityModel, fit_toxicity
from chronoloom.llm.vocabulary import resolve_tokenizer_path
from chronoloom.sources.inputs import source_path, spread

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
MIN_COSINE_SIMILARITY = 0.93
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) or `embeddings`."""
    return spark.read.parquet(escape_glob(source_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read `doc_id`, `text` and any `extra_cols` from the documents table."""
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols),
        "doc_id",
        "text",
    )


def is_held_out() -> Column:
    """Check whether a document is in the fold held out for model evaluation. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labeled documents outside the held-out fold."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def build_source_mix(docs_df: DataFrame) -> DataFrame:
    """Build a data mix the size of the corpus, assigning `SOURCE_WEIGHTS` to the sources cyclically."""
    return mix_sources(
        docs_df,
        F.array("source"),
        cyclic_weights(*SOURCE_WEIGHTS),
        max_repeats=MAX_REPEATS,
    )


def build_training_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit one sequence, adding a checksum of `token_ids` as `ids_crc32`."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        docs_df.select("doc_id", "text"), tokenizer_path, capacity=SEQUENCE_TOKENS
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))
