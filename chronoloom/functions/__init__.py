"""Column expressions. All use only Spark's built-in functions and are independent of the session time zone."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested value from a single literal, whereas `lit` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def pushdown_barrier(value: ColumnOrName) -> Column:
    """Return `value` as a column that blocks predicate pushdown, so downstream filters cannot inline its expression.

    The optimizer pushes a filter below a projection by inlining the projected expression once per reference.
    It does not do that across a generator.
    """
    return F.explode(F.array(value))
