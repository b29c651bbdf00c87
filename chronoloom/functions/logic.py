"""Boolean conditions and code lookups."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column


def holds(condition: ColumnOrName) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def decode(code: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up `code` in `mapping`, returning null for unmapped codes."""
    code = column(code)
    return F.coalesce(*(F.when(code == key, value) for key, value in mapping.items()))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
