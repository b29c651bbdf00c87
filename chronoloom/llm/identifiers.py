"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in a text, with built-in functions only."""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoloom.llm.expressions import let, extract_matches, prefix_scan, total

SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string, value: string>>"


class IdentifierType(NamedTuple):
    """Matches of `pattern` that pass `is_valid`. A text without `marker` cannot match and is not searched."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    marker: str = ""


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    from_right = extract_matches(F.reverse(value), "[0-9]").cast("array<int>")
    return F.length(_digits(value)).between(16, 19) & (
        total(F.transform(from_right, luhn_term)) % 10 == 0
    )


def _is_valid_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


# The look-behinds and possessive quantifiers change no match. They keep a long run of letters or digits from being
# searched again at each of its characters, and from overflowing the matcher's stack.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    IdentifierType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        ".",
    ),
    IdentifierType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    IdentifierType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_valid_phone, "+"),
)


def find_spans(text: Column, kind: IdentifierType) -> Column:
    """The leftmost non-overlapping matches that are valid, as `SPANS` in code points with the end excluded.

    An invalid match is dropped, and no shorter one is tried in its place.
    """

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(prefix_scan(strides, operator.add), 2, F.size(values))
        name = F.lit(kind.name)
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(end - F.length(value), end, name, value),
        )
        return F.when(
            F.size(values) > 0,
            F.filter(spans.cast(SPANS_SCHEMA), lambda span: kind.is_valid(span.value)),
        )

    found = F.when(
        text.contains(kind.marker), let(extract_matches(text, kind.pattern), locate)
    )
    return F.coalesce(found, F.array().cast(SPANS_SCHEMA))
