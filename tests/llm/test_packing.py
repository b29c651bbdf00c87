from collections import Counter
from random import Random

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from chronoloom.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
)
from chronoloom.llm.vocabulary import TOKEN_DTYPE, Vocabulary, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_tokens import FRAGMENTS
from tests.support import bag, create_df

TOKENIZER = "word_bpe_49k.json"


def get_sequence_lengths(placements) -> list[int]:
    """Return the sorted sequence lengths for (sequence_id, offset, length) chunks, asserting there are no gaps."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=120)
        )
    )
)
def test_histogram_plan_matches_brute_force_packing(case):
    capacity, lengths = case
    placements = [
        (
            slot.first_sequence + i // per_sequence,
            slot.first_offset + i % per_sequence * slot.piece_length,
            slot.piece_length,
        )
        for slot in plan_slots(Counter(lengths), capacity)
        for per_sequence in [slot.per_sequence]
        for i in range(slot.n_pieces)
    ]
    assert get_sequence_lengths(placements) == brute_force.compute_packed_lengths(
        lengths, capacity
    )


def test_plan_size_is_bounded_regardless_of_chunk_count():
    rng = Random(1)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 10 * 2048
    )


def test_encoding_is_correct_when_word_cache_is_full(spark, monkeypatch):
    monkeypatch.setattr("chronoloom.llm.vocabulary._REMEMBERED_WORDS", 100)
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    encoder = Vocabulary.read(spark, resolve_tokenizer_path(TOKENIZER)).open()
    for text in ["", *(generate_text(seed // 2, 90) for seed in range(8)), " "]:
        (ids,) = encoder.encode([text.encode()])
        assert (
            np.frombuffer(ids, TOKEN_DTYPE).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(spark, name):
    rng = Random(1)
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    fragments = [*FRAGMENTS, *"\x01\x0b\x0c\r\x1c\x85 ́ΣİA"]
    texts = ["".join(rng.choices(fragments, k=length % 40)) for length in range(2000)]
    actual = (
        Vocabulary.read(spark, resolve_tokenizer_path(name))
        .open()
        .encode([text.encode() for text in texts])
    )
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in actual] == [
        encoding.ids for encoding in expected
    ]


def test_tokens_round_trip_through_packed_sequences(spark):
    rows = make_document_rows(
        [
            *(generate_text(seed, seed % 70) for seed in range(150)),
            *200 * ["the same"],
            "a " * 63,
            "a " * 64,
        ]
    )
    rows, tokenizer = rows + EDGE_CASE_DOCS, tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(TOKENIZER)
    )
    docs = add_conflicting_columns(documents(spark, rows), "offset", "length")
    chunks_df = tokenize_and_chunk(docs, resolve_tokenizer_path(TOKENIZER), capacity=64)
    packed_df = pack_chunks(chunks_df, capacity=64)
    sequences = {
        sequence_id: np.frombuffer(ids, TOKEN_DTYPE)
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }

    expected = [
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, text, *_ in rows
        for ids in [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]]
        for start in range(0, len(ids), 64)
    ]
    chunks = packed_df.collect()
    actual = [
        (
            c.doc_id,
            c.piece,
            c.start,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    ]
    assert bag(actual) == bag(expected)
    sequence_lengths = get_sequence_lengths(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert sequence_lengths == brute_force.compute_packed_lengths(
        (chunk.length for chunk in chunks), 64
    )
    assert {chunk[name] for chunk in chunks for name in CONFLICTING_COLUMNS} == {
        "theirs"
    }


def test_packing_is_deterministic_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(doc_id, 0, 1 + doc_id % 9) for doc_id in range(300)] + [
        (1, 1, None),
        (2, 1, 0),
        (3, 1, 11),
    ]
    chunks_df = create_df(spark, rows, "doc_id long, piece int, length long")
    packed_rows = bag(pack_chunks(chunks_df, capacity=10))
    assert packed_rows == bag(pack_chunks(chunks_df.repartition(5), capacity=10))
    assert {row[:3] for row in packed_rows if row[3:] == (None, None)} == set(rows[-3:])
