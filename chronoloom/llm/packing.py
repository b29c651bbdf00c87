"""Pack documents into training sequences without splitting any document that fits in one.

A sequence can hold at most two chunks longer than a third of its capacity, so those chunks are paired first. The
smaller chunks are then placed by best-fit decreasing. Chunks of equal length are interchangeable, so the packing plan
is computed from a histogram of lengths. The size of the plan depends on the capacity rather than the corpus size, and
the result is the same as packing every chunk sequentially on a single machine.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.llm.batches import iter_text_chunks
from chronoloom.llm.expressions import text_or_empty
from chronoloom.llm.rows import unique_column_name
from chronoloom.llm.vocabulary import TOKEN_DTYPE, Vocabulary
from chronoloom.operators.ordered import with_row_number
from chronoloom.scratch import materialize


class PackingSlot(NamedTuple):
    """An assignment of `n_pieces` equal-length chunks to consecutive sequences, with `per_sequence` chunks in each.

    The chunks start at rank `first_rank`. Ranks are 1-based and order all chunks by ascending length.
    """

    piece_length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    *,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of `capacity` tokens plus a remainder.

    Returns one row per chunk with all document columns except the text, plus `piece` (0-based chunk index), `start`
    (token offset in the document), `length` and `token_ids` (little-endian uint32). A null or empty text yields one
    chunk containing only `end_id`. Duplicate rows each get their own chunks. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    vocabulary = Vocabulary.read(docs.sparkSession, tokenizer_file)
    end_token = np.array([end_id], TOKEN_DTYPE).tobytes()
    chunk_bytes = capacity * TOKEN_DTYPE.itemsize

    @F.arrow_udf("array<binary>")
    def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            documents = (ids + end_token for ids in vocabulary.open().encode(texts))
            chunks = [
                [
                    ids[start : start + chunk_bytes]
                    for start in range(0, len(ids), chunk_bytes)
                ]
                for ids in documents
            ]
            yield pa.array(chunks, pa.list_(pa.binary()))

    index_col = unique_column_name(docs, "_place")
    ids_col = unique_column_name(docs, "_ids")
    encoded = encode_chunks(F.make_valid_utf8(text_or_empty(text_col)).cast("binary"))
    chunk_columns = {
        "piece": F.col(index_col),
        "start": F.col(index_col).cast("long") * capacity,
        "length": (F.length(ids_col) / TOKEN_DTYPE.itemsize).cast("long"),
        "token_ids": F.col(ids_col),
    }
    exploded_df = docs.select(
        "*", F.posexplode(encoded).alias(index_col, ids_col)
    ).drop(text_col)
    return exploded_df.withColumns(chunk_columns).drop(index_col, ids_col)


def pack_chunks(
    chunks: DataFrame,
    id_cols: Sequence[str] = ("doc_id", "piece"),
    *,
    capacity: int = 2048,
) -> DataFrame:
    """Assign each chunk a 0-based `sequence_id` and an `offset` (contiguous from 0), based on its `length` column.

    Chunks of equal length are ordered by a hash of `id_cols`, which makes the result deterministic and spreads
    adjacent documents across sequences. Duplicate rows and null ids are packed normally. Rows whose length is null,
    not positive or above `capacity` get nulls. Empty input returns an empty result.
    """
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    materialized_df = materialize(
        chunks.select(
            F.struct("*"),
            valid_length,
            F.xxhash64(*id_cols),
            F.monotonically_increasing_id(),
        ).toDF("row", "length", "draw", "serial")
    )
    packable_df = materialized_df.drop("row").where("length IS NOT NULL")
    histogram = dict(packable_df.groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(PackingSlot._fields)
    )
    slots_df = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=list(PackingSlot._fields))
    )

    index_in_slot = F.col("rank") - F.col("first_rank")
    join_condition = (F.col("length") == F.col("piece_length")) & index_in_slot.between(
        0, F.col("n_pieces") - 1
    )
    assignments_df = (
        with_row_number(packable_df, ["length", "draw", "serial"], "rank")
        .join(F.broadcast(slots_df), join_condition)
        .select(
            "serial",
            (
                F.col("first_sequence")
                + F.call_function("div", index_in_slot, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + index_in_slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        materialized_df.join(assignments_df, "serial", "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and the start `offsets` of its chunks, for masking."""

    def concat_ids(acc: Column, ids: Column) -> Column:
        return F.concat(acc, ids)

    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "parts"
    )
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate("parts.token_ids", F.lit(b""), concat_ids).alias("token_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[PackingSlot]:
    """Compute the packing plan for a histogram that maps chunk length to chunk count.

    Each length splits at most two runs of sequences, and filling a run at least halves its remaining capacity. The
    plan therefore has O(capacity * log capacity) slots, regardless of the number of chunks.
    """
    packer = _Packer(histogram, capacity)
    packer.match_large(
        [
            length
            for length in sorted(histogram)
            if 3 * length > capacity and histogram[length]
        ]
    )
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.slots


class _SequenceRun(NamedTuple):
    """A range of consecutive sequences with the same layout and remaining capacity (`gap`)."""

    gap: int
    first: int
    count: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.slots: list[PackingSlot] = []
        self._capacity = capacity
        lengths = sorted(histogram)
        self._last_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths))))
        self._waiting = Counter(histogram)
        self._by_gap: list[_SequenceRun] = []
        self._n_sequences = 0

    def match_large(self, lengths: list[int]) -> None:
        """Greedily pair the longest unassigned chunk with the longest one that fits, maximising the number of pairs."""
        while lengths:
            longest = lengths[-1]
            n_candidates = bisect_left(lengths, self._capacity - longest + 1)
            if n_candidates == len(lengths) and self._waiting[longest] == 1:
                n_candidates -= 1
            length_counts = Counter(
                [longest, lengths[n_candidates - 1]] if n_candidates else [longest]
            )
            run = self._open(
                min(
                    self._waiting[length] // per_sequence
                    for length, per_sequence in length_counts.items()
                )
            )
            for length, per_sequence in length_counts.items():
                run = self._fill(run, length, per_sequence)
                if not self._waiting[length]:
                    lengths.remove(length)
            insort(self._by_gap, run)

    def best_fit(self, length: int) -> None:
        """Assign the remaining chunks of `length` by best fit.

        A sequence that receives a chunk remains the best fit for the next, so each gets as many as it can hold.
        """
        while n_remaining := self._waiting[length]:
            best_index = bisect_left(self._by_gap, (length,))
            if best_index < len(self._by_gap):
                run = self._by_gap.pop(best_index)
            else:
                run = self._open(-(-n_remaining // (self._capacity // length)))
            per_sequence = min(run.gap // length, n_remaining)
            n_used = min(run.count, n_remaining // per_sequence)
            insort(
                self._by_gap,
                self._fill(run._replace(count=n_used), length, per_sequence),
            )
            if n_used < run.count:
                insort(
                    self._by_gap,
                    _SequenceRun(run.gap, run.first + n_used, run.count - n_used),
                )

    def _open(self, count: int) -> _SequenceRun:
        self._n_sequences += count
        return _SequenceRun(self._capacity, self._n_sequences - count, count)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_rank = self._last_rank[length] - self._waiting[length] + 1
        self.slots.append(
            PackingSlot(
                length,
                first_rank,
                run.count * per_sequence,
                run.first,
                per_sequence,
                self._capacity - run.gap,
            )
        )
        self._waiting[length] -= run.count * per_sequence
        return run._replace(gap=run.gap - per_sequence * length)
