"""Chunked iteration over Arrow batches within a task, to limit how much text is held as Python objects at once."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_WHITESPACE_RE = re.compile(rb"\s")


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[list]:
    """Yield the texts in order, in lists of about `CHUNK_BYTES`. Texts must be non-null and are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch).to_numpy()
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // CHUNK_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end].to_pylist()
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split `text` on ASCII whitespace and yield its words in consecutive lists covering about `CHUNK_BYTES` each."""
    start = 0
    while start < len(text):
        match = _WHITESPACE_RE.search(text, start + CHUNK_BYTES)
        end = match.end() if match else len(text)
        yield text[start:end].split()
        start = end
