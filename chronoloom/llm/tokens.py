"""Exact token counts, with long documents split into overlapping chunks and encoded in parallel.

Tokenization can be wrong near the edges of a chunk. Adjacent chunks therefore overlap and are merged at a stable
boundary: a token boundary in both chunks that the vocabulary guarantees in any context. If an overlap has no stable
boundary, as in a long run of one letter, the document is re-chunked with a larger overlap.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.llm.batches import iter_text_chunks
from chronoloom.llm.expressions import split_into_blocks, let, text_or_empty
from chronoloom.llm.rows import join_results, row_key
from chronoloom.llm.vocabulary import TOKEN_DTYPE, Encoder, Vocabulary
from chronoloom.operators.joins import union_all, semi_join
from chronoloom.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8
_BOUNDARIES_PER_OVERLAP = 4
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns that exactly match encoding each text in one piece.

    `tokenizer_file` is a sentencepiece `.model` or a tokenizers `.json`. BOS and EOS tokens are not counted. Texts
    longer than `chunk_chars` code points are deduplicated and encoded in chunks; the rest are encoded without a
    shuffle. Neither `chunk_chars` nor `overlap_chars` affects the result.

    Null and empty texts have zero bytes and zero tokens. Invalid UTF-8 is encoded as replacement characters. Duplicate
    rows are preserved, and empty input returns an empty result.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    vocabulary = Vocabulary.read(docs.sparkSession, tokenizer_file)
    text = text_or_empty(text_col)
    valid_text = F.make_valid_utf8(text)
    n_bytes = F.octet_length(text).cast("long")
    is_long = (n_bytes > chunk_chars) & (F.length(text) > chunk_chars)

    long_docs = docs.where(is_long)
    long_texts = long_docs.select(row_key(text), valid_text).toDF("key", "text")
    counts = _count_tokens_chunked(long_texts, vocabulary, chunk_chars, overlap_chars)
    long_df = join_results(
        long_docs,
        row_key(text),
        counts,
        lambda result: {"n_bytes": n_bytes, "n_tokens": result.n_tokens},
    )
    short_df = docs.where(~is_long).withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": _count_tokens_unchunked(valid_text, vocabulary),
        }
    )
    return short_df.union(long_df)


def _count_tokens_unchunked(text: Column, vocabulary: Vocabulary) -> Column:
    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [
                    len(ids) // TOKEN_DTYPE.itemsize
                    for ids in vocabulary.open().encode(texts)
                ],
                pa.int64(),
            )

    return count_tokens_udf(text.cast("binary"))


def _count_tokens_chunked(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return `n_tokens` per `key`, retrying texts whose chunks do not align with a larger overlap.

    The chunk size grows with the overlap, so in the worst case a text becomes a single chunk.
    """
    results, pending = [], texts
    while True:
        counts = materialize(
            _merge_chunk_counts(
                _encode_chunks(_cut(pending, chunk_chars, overlap), vocabulary, overlap)
            )
        )
        results.append(counts.where("is_aligned").drop("is_aligned"))
        unaligned = counts.where("NOT is_aligned")
        if unaligned.isEmpty():
            return union_all(results)
        pending = semi_join(texts, unaligned, ["key"])
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap)


def _cut(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each distinct text into one row per `chunk`, with its text (`own`) and overlap with the next (`shared`)."""

    def add_overlaps(blocks: Column) -> Column:
        def build_chunk(block: Column, index: Column) -> Column:
            overlap_text = F.substring(
                text_or_empty(F.get(blocks, index + 1)), 1, overlap
            )
            return F.struct(
                index.alias("chunk"), block.alias("own"), overlap_text.alias("shared")
            )

        return F.transform(blocks, build_chunk)

    return texts.select(
        "key",
        F.inline(let(split_into_blocks(F.col("text"), chunk_chars), add_overlaps)),
    ).distinct()


def _encode_chunks(
    chunks: DataFrame, vocabulary: Vocabulary, overlap: int
) -> DataFrame:
    """Return each chunk's `n_tokens` and the stable boundaries in its leading (`head`) and trailing (`tail`) overlaps."""
    result_type = pa.struct(
        {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
    )

    @F.arrow_udf("n_tokens long, head map<long, long>, tail map<long, long>")
    def encode_chunk_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for chunk_texts, overlap_texts in batches:
            pairs = (
                (text.as_py(), overlap_text.as_py())
                for text, overlap_text in zip(chunk_texts, overlap_texts)
            )
            yield pa.array(
                [
                    _encode_chunk(vocabulary.open(), text, overlap_text, overlap)
                    for text, overlap_text in pairs
                ],
                result_type,
            )

    return chunks.select(
        "key", "chunk", encode_chunk_udf("own", "shared").alias("found")
    ).select("key", "chunk", "found.*")


def _encode_chunk(
    encoder: Encoder, text: str, overlap_text: str, overlap: int
) -> tuple:
    token_starts = encoder.token_starts(text + overlap_text)

    def find_boundaries(segment: str, offset: int) -> list[tuple[int, int]]:
        """Return the first stable boundaries in `segment` as (position, number of preceding tokens in the chunk)."""
        positions = (
            pos for pos in range(len(segment)) if encoder.is_stable(segment, pos)
        )
        return [
            (pos, int(np.searchsorted(token_starts, offset + pos)))
            for pos in islice(positions, _BOUNDARIES_PER_OVERLAP)
        ]

    head = find_boundaries(text[:overlap], 0)
    tail = find_boundaries(overlap_text, len(text))
    # An overlap is only truncated at the end of the document, which is also a boundary.
    if len(text) < overlap:
        head.append((len(text), len(token_starts)))
    if len(overlap_text) < overlap:
        tail.append((len(overlap_text), len(token_starts)))
    return len(token_starts), head, tail


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the chunk token counts per `key` without double-counting the overlaps.

    Each chunk contributes its tokens up to the first boundary it shares with the next chunk, minus the next chunk's
    tokens before that boundary.
    """
    with_next = chunks.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("key").orderBy("chunk"))
    )
    boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    net_tokens = F.try_element_at("tail", boundary) - F.try_element_at(
        "next_head", boundary
    )
    chunk_tokens = F.when(F.isnull("next_head"), F.col("n_tokens")).otherwise(
        net_tokens
    )
    return with_next.groupBy("key").agg(
        F.sum(chunk_tokens).alias("n_tokens"),
        F.bool_and(chunk_tokens.isNotNull()).alias("is_aligned"),
    )
