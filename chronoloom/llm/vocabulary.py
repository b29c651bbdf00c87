"""A common interface for `sentencepiece` and `tokenizers` tokenizer files."""

import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from chronoloom.llm.expressions import WHITESPACE

TOKEN_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 100
_SEPARATOR = "\x01"
_ENCODED_WORDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Encoder(ABC):
    """Encodes texts without BOS or EOS tokens, truncation or padding."""

    @abstractmethod
    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as `TOKEN_DTYPE` bytes."""

    @abstractmethod
    def token_starts(self, text: str) -> np.ndarray:
        """Return the start offset of each token, in code points."""

    @abstractmethod
    def is_stable(self, text: str, pos: int) -> bool:
        """Return whether `pos` is a token boundary in any text containing `text`, with each side tokenized independently."""


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, broadcast so that executors do not need access to its path."""

    _file: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        if Path(path).suffix not in (".model", ".json"):
            raise ValueError(
                f"{path} is neither a sentencepiece .model nor a tokenizers .json file"
            )
        return cls(
            spark.sparkContext.broadcast(
                {"suffix": Path(path).suffix, "content": Path(path).read_bytes()}
            )
        )

    def open(self) -> Encoder:
        """Return this process's encoder, cached in the worker's copy of the broadcast value for reuse across tasks."""
        file = self._file.value
        if "encoder" not in file:
            file["encoder"] = (
                _SentencePieceEncoder
                if file["suffix"] == ".model"
                else _PreTokenizingEncoder
            )(file["content"])
        return file["encoder"]


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return [
            np.array(self._model.encode(text), TOKEN_DTYPE).tobytes() for text in texts
        ]

    def token_starts(self, text: str) -> np.ndarray:
        return np.array(
            [
                start
                for start, _ in self._model.encode_as_offset_mapping(text)["offsets"]
            ],
            np.int64,
        )

    def is_stable(self, text: str, pos: int) -> bool:
        """Check that no vocabulary piece spans `pos`. Every token and intermediate merge is a piece, so none can cross it."""
        pieces, max_len = self._pieces
        if (
            text[pos - 1 : pos + 1].replace(" ", "▁") in pieces
            or not max_len <= pos <= len(text) - max_len
        ):
            return False
        context = text[pos - max_len : pos + max_len]
        escaped = context.replace(" ", "▁")
        if escaped not in self._model.normalize(context) or escaped[max_len - 1] == "▁":
            return False
        spanning_substrings = (
            escaped[start:end]
            for start in range(max_len)
            for end in range(max_len + 1, start + max_len + 1)
        )
        # Adjacent unknown characters are merged into a single token that is not a vocabulary piece.
        return pieces.isdisjoint(
            spanning_substrings
        ) and self._model.unk_id() not in self._model.encode(text[pos])

    @cached_property
    def _pieces(self) -> tuple[frozenset[str], int]:
        pieces = frozenset(
            self._model.id_to_piece(list(range(self._model.vocab_size())))
        )
        return pieces, max(map(len, pieces))


class _PreTokenizingEncoder(Encoder):
    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        separator_ids = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self._separator_id = separator_ids[0] if len(separator_ids) == 1 else None
        self._known = _ENCODED_WORDS_SCHEMA.empty_table()
        self._added_tokens_avoid_spaces = not any(
            token.lstrip or token.rstrip or set(token.content) & set(WHITESPACE)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._drops_spaces = self._added_tokens_avoid_spaces and all(
            self._split(f"{word}{space}{word}") == 2 * self._split(word)
            for space in WHITESPACE
            for word in "a1."
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode texts, reusing cached word ids if the tokenizer drops whitespace and so encodes words independently."""
        if not self._drops_spaces:
            return self._encode_whole([text.decode() for text in texts])
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)
        ).to_pylist()

    def token_starts(self, text: str) -> np.ndarray:
        offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array([start for start, _ in offsets], np.int64)

    def is_stable(self, text: str, pos: int) -> bool:
        """Check that `pos` is a single space between letters that ends a pre-token.

        Such a split holds in any context, and the model encodes each pre-token independently.
        """
        context = text[max(pos - 1, 0) : pos + 2]
        if not (
            len(context) == 3
            and context[1] == " "
            and context[::2].isalpha()
            and self._added_tokens_avoid_spaces
        ):
            return False
        return self._split(context) == self._split(context[:1]) + self._split(
            context[1:]
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only the cache misses.

        The cache keeps the first words seen, which tend to include the frequent ones. It is stored as Arrow columns,
        which use far less memory than Python objects.
        """
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        cache_misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        )
        words = cache_misses.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids += self._encode_words(words[start : start + _WORDS_PER_CALL])
        new_entries = pa.table(
            {"word": cache_misses, "ids": ids}, schema=_ENCODED_WORDS_SCHEMA
        )
        if words and len(self._known) < _REMEMBERED_WORDS:
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        lookup_table = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, lookup_table["word"]))
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as one separator-delimited text, which is much faster than encoding them individually.

        Falls back to individual encoding if the separator count is wrong, as when a word contains the separator.
        """
        (encoded,) = self._encode_whole([f" {_SEPARATOR} ".join([*words, ""])])
        ids = np.frombuffer(encoded, TOKEN_DTYPE)
        itemsize = TOKEN_DTYPE.itemsize
        ends = (itemsize * np.flatnonzero(ids == self._separator_id)).tolist()
        if len(ends) != len(words):
            return self._encode_whole(words)
        return [
            encoded[prev_end + itemsize : end]
            for prev_end, end in zip([-itemsize, *ends], ends)
        ]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
