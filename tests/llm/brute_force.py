"""Brute-force reference implementations of the operators, for corpora that fit in memory."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise

from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = WORD_PATTERN.findall(lower_ascii(text))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    hash_counts = Counter(
        xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hash_counts.items() if h >> bit & 1) > len(starts)
    )


def find_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. `edges` are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def find_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def find_repeated_lines(
    texts: Iterable[str | None], min_lines: int, min_chars: int
) -> list[set[int]]:
    """Return, for each text in order, the indices of lines in runs that duplicate an earlier run.

    A run must reach `min_lines` or `min_chars`. Blank lines between two duplicate lines are included.
    """
    seen, removed = set(), []
    for text in texts:
        lines = [
            (i, line.strip(" \t\x0b\x0c\r"))
            for i, line in enumerate((text or "").split("\n"))
        ]
        lines = [(i, line) for i, line in lines if line]
        removed.append(set())
        for start in range(len(lines)):
            for end in range(start + 1, min(len(lines), start + 2 * min_lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed[-1].update(range(lines[start][0], lines[end - 1][0] + 1))
                seen.add(run)
        for (prev_index, _), (next_index, _) in pairwise(lines):
            if {prev_index, next_index} <= removed[-1]:
                removed[-1].update(range(prev_index, next_index))
    return removed


def compute_text_counts(text: str | None) -> dict[str, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(8)
            }
        ),
    }


def compute_packed_lengths(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths after pairing large chunks and packing the rest by best-fit decreasing."""
    remaining = sorted(lengths, reverse=True)
    sequence_lengths = []
    while remaining and 3 * remaining[0] > capacity:
        sequence_lengths.append(remaining.pop(0))
        if pair_candidates := [
            length
            for length in remaining
            if capacity / 3 < length <= capacity - sequence_lengths[-1]
        ]:
            sequence_lengths[-1] += pair_candidates[0]
            remaining.remove(pair_candidates[0])
    for length in remaining:
        if fit_candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(fit_candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)
