"""Normalization of phone numbers and party names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column
from chronoloom.functions.logic import holds


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `$`, this does not ignore a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def canonical_phone(phone: ColumnOrName) -> Column:
    """Normalize to `+7` plus ten national digits; null unless the input has ten digits, or 11 starting with 7 or 8."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    national_number = F.get(
        F.regexp_extract_all(digits, F.lit(r"\A[78]?([0-9]{10})\z"), 1), 0
    )
    return F.concat(F.lit("+7"), national_number)


def is_placeholder(normalized_phone: ColumnOrName) -> Column:
    """Check whether a normalized phone is one digit repeated ten times, a dummy value typed into required fields."""
    return holds(is_full_match(normalized_phone, r"\+7([0-9])\1{9}"))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase the name and replace `ё` with `е`."""
    return F.translate(F.lower(name), "ё", "е")


def compact_name(name: ColumnOrName) -> Column:
    """Normalize the name and remove its spaces."""
    return F.replace(normalize_name(name), F.lit(" "))


def tokenize_name(name: ColumnOrName) -> Column:
    """Split the normalized name into alphanumeric tokens."""
    return F.regexp_extract_all(normalize_name(name), F.lit(r"[\p{L}\p{N}]+"), 0)
