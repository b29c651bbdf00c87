from functools import partial
from random import Random

import pytest
import sentencepiece
import tokenizers

from chronoloom.llm.tokens import count_tokens
from chronoloom.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    make_document_rows,
    generate_text,
    apply_and_check_passthrough,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *"ab é\n\t▁😀𝔘漢1.'",
    "  ",
    "the ",
    "'ll",
    "ing",
    "é",
    "<s>",
    "<|endoftext|>",
    "=" * 20,
]


def make_reference_token_counter(filename: str):
    if filename.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(filename)
        )
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(filename))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(30, 600))) for _ in range(60)
    ]
    chunk_boundary_texts = [
        generate_text(1, 200)[:length]
        for length in (199, 200, 201, 247, 248, 249, 400, 401)
    ]
    # Chunks split inside these repeated-character runs cannot be merged until the overlap is widened.
    repeated_char_texts = [
        "a" * 1001,
        " " * 777,
        generate_text(2, 40) + "=" * 900 + generate_text(3, 500),
    ]
    docs_df = documents(
        spark,
        make_document_rows(random_texts + chunk_boundary_texts + repeated_char_texts)
        + EDGE_CASE_DOCS,
    )
    operator = partial(
        count_tokens,
        tokenizer_file=resolve_tokenizer_path(name),
        chunk_chars=200,
        overlap_chars=48,
    )
    reference_counter = make_reference_token_counter(name)
    for row in apply_and_check_passthrough(operator, docs_df, "n_tokens"):
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            reference_counter(row.text or ""),
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_split_is_stable_at_word_end_but_not_inside_word_or_run(spark, name):
    encoder = Vocabulary.read(spark, resolve_tokenizer_path(name)).open()
    padding = "some more words here "
    assert encoder.is_stable(
        f"{padding}house boat {padding}", len(padding) + len("house")
    )
    assert not encoder.is_stable(
        f"{padding}house boat {padding}", len(padding) + len("hou")
    )
    assert not any(encoder.is_stable("a" * 100, offset) for offset in range(100))


def test_counts_long_emoji_text_at_default_chunk_size(spark):
    text = "a😀" * 50_000
    result_df = count_tokens(
        documents(spark, make_document_rows([text])),
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert result_df.first().n_tokens == make_reference_token_counter(
        TOKENIZER_FILES[0]
    )(text)


def test_invalid_bytes_count_as_replacement_characters(spark):
    result_df = count_tokens(
        spark.sql("SELECT cast(x'61ff62' AS string) AS text"),
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert result_df.select("n_bytes", "n_tokens").first() == (
        3,
        make_reference_token_counter(TOKENIZER_FILES[0])("a�b"),
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.read(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
