"""Column expressions for strings and arrays. Their cost is near-linear in the input length, even for long inputs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 64


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(column(text).cast("string"), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_into_blocks(text: Column, block_size: int) -> Column:
    """Split the text into blocks of `block_size` code points. Unlike `substring`, this scans the text only once."""
    # Without a possessive quantifier, the regex engine recurses wherever BMP characters and surrogate pairs alternate.
    return extract_matches(text, f"(?s).{{1,{block_size}}}+")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.get(F.transform(F.array(value), lambda bound_value: body(bound_value)), 0)


def indices(count: Column) -> Column:
    """Return the array [0, 1, ..., `count` - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the exclusive prefix scan of `values`, followed by one extra element holding the overall aggregate.

    `combine` must be associative with 0 as its identity. Appending to an array copies it, so the scan runs in
    small blocks.
    """
    zero = F.lit(0).cast("long")

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, zero, lambda acc, x: combine(acc, x))

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            scan(F.transform(blocks, reduce_block), zero), 1, F.size(blocks)
        )
        block_scans = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, _SCAN_BLOCK_SIZE),
        )
        return F.concat(F.array(zero), F.flatten(block_scans))

    def split_array(array: Column) -> Column:
        block_indices = indices(F.ceil(F.size(array) / _SCAN_BLOCK_SIZE))
        return F.transform(
            block_indices,
            lambda i: F.slice(array, i * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE),
        )

    return let(let(values, split_array), scan_blocks)
