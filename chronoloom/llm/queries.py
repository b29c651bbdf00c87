"""Report queries that run each corpus operator on a full table and return one row per document or vector."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoloom.llm import corpus
from chronoloom.llm.embeddings import LshSearchConfig, embedding_groups
from chronoloom.llm.identifiers import IDENTIFIER_TYPES, IdentifierType
from chronoloom.llm.license_templates import BASE_PHRASES, TEMPLATES
from chronoloom.llm.licenses import scan_licenses
from chronoloom.llm.lines import remove_repeated_lines
from chronoloom.llm.packing import pack_chunks
from chronoloom.llm.pii import TERM_TYPE, sanitise
from chronoloom.llm.quality import apply_quality_rules
from chronoloom.llm.simhash import simhash_groups
from chronoloom.llm.tokens import count_tokens
from chronoloom.llm.toxicity import score_toxicity
from chronoloom.llm.vocabulary import resolve_tokenizer_path


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum doc_id in its connected component of near-duplicates."""
    docs = corpus.read_documents(spark, data_dir)
    clustered_df = simhash_groups(
        docs,
        shingle_words=corpus.SHINGLE_SIZE,
        max_distance=corpus.MAX_HAMMING_DISTANCE,
    )
    return clustered_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    tokenizer_path = resolve_tokenizer_path(corpus.COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(corpus.read_documents(spark, data_dir), tokenizer_path)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > corpus.TOKEN_LIMIT).alias("over_limit"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its component, and whether it is kept."""
    vectors = corpus.read_table(spark, data_dir, "embeddings")
    clustered_df = embedding_groups(
        vectors, group_col="label", search=LshSearchConfig(corpus.MIN_COSINE_SIMILARITY)
    )
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, from a model trained without held-out labels."""
    scored_df = score_toxicity(
        corpus.read_documents(spark, data_dir),
        corpus.train_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        "predicted",
        "offending_sentences",
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document chunk, with a checksum instead of its token ids."""
    chunks = corpus.build_training_chunks(
        corpus.read_documents(spark, data_dir), tokenizer_dir
    ).drop("token_ids")
    return pack_chunks(
        chunks, ["doc_id", "piece", "ids_crc32"], capacity=corpus.SEQUENCE_TOKENS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of their positions, and all sanitised spans."""

    def filter_spans(kind: IdentifierType) -> Column:
        return F.filter("spans", lambda span: span.kind == kind.name)

    def format_spans(kinds: Sequence[IdentifierType]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind.name}")
            for kind in IDENTIFIER_TYPES
        ),
        F.sha2(format_spans(IDENTIFIER_TYPES), 256).alias("base_sha256"),
        format_spans([*IDENTIFIER_TYPES, TERM_TYPE]).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, matched license labels, and highest similarity score."""
    base_matches = F.filter(
        "matches",
        lambda match: match.template.isin(*map(TEMPLATES.index, BASE_PHRASES)),
    )
    return scan_licenses(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier in the corpus, and report the lines removed from each document."""
    return remove_repeated_lines(corpus.read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the thresholds for its language and source."""
    results_df = apply_quality_rules(
        corpus.read_documents(spark, data_dir, "lang", "source")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document, with its source's size and target."""
    route = F.get("routes", 0)
    return corpus.build_source_mix(
        corpus.read_documents(spark, data_dir, "source")
    ).select(
        "doc_id",
        "size",
        route.source_size.alias("source_size"),
        route.target.alias("target"),
        "taken",
        "copies",
    )
