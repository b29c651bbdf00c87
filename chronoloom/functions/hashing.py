"""Content hashes and deterministic pseudo-random values."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from chronoloom.functions import ColumnOrName
from chronoloom.functions.times import epoch_seconds, instant

# Substitutes for null strings and null timestamps in a content hash. Stored hashes depend on these values.
NULL_STRING_SENTINEL = "#$%^&"
NULL_TIMESTAMP_SENTINEL = datetime(1990, 1, 1)


def epoch_text(timestamp: ColumnOrName) -> Column:
    """Seconds since 1970 as the shortest plain decimal, such as `1733134784` or `1733134784.82`."""
    return F.rtrim(
        F.rtrim(epoch_seconds(timestamp).cast("string"), F.lit("0")), F.lit(".")
    )


def concat_fields(fields: Iterable[StructField]) -> Column:
    """Concatenate the values of `fields` into one string with no separator."""
    return F.concat(*map(_field_to_string, fields))


def content_hash(fields: Iterable[StructField]) -> Column:
    """Return the lowercase hex SHA-256 of `concat_fields(fields)`."""
    return F.sha2(concat_fields(fields), 256)


def deterministic_uniform(key: ColumnOrName, seed: int) -> Column:
    """Return a value in [0, 1) determined only by the key and seed, unlike `rand`, which depends on partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def _field_to_string(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return epoch_text(F.coalesce(field.name, instant(NULL_TIMESTAMP_SENTINEL)))
    return F.coalesce(F.col(field.name).cast("string"), F.lit(NULL_STRING_SENTINEL))
