"""Schema-agnostic helpers for joining narrow results back to the wide rows they were computed from."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, pushdown_barrier
from chronoloom.operators.joins import lookup_join

DeriveFn = Callable[[Column], Mapping[str, Column]]


def row_key(*cols: ColumnOrName) -> Column:
    """Return a 16-byte hash key of the given columns. The key is never null and does not depend on file layout."""
    return F.unhex(F.md5(F.concat_ws(",", *map(F.xxhash64, cols))))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to `base_name` until it is not a substring of any column name in `df`."""
    while any(base_name in name.lower() for name in df.columns):
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, value: Column, derive: DeriveFn | None = None
) -> DataFrame:
    """Evaluate the struct `value` once per row and add its fields, or the columns that `derive` computes from it."""
    struct_col = unique_column_name(df, "_value")
    return _expand_struct(
        df.withColumn(struct_col, pushdown_barrier(value)), struct_col, derive
    )


def join_results(
    df: DataFrame, key: Column, results_df: DataFrame, derive: DeriveFn | None = None
) -> DataFrame:
    """Left join `results_df`, which must have one row per `key`, onto `df`.

    If `derive` is given, it receives the result columns as a struct and the columns it returns are added instead.
    Unmatched rows get nulls. Columns of `df` that the caller later drops are not shuffled.
    """
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_result")
    nested_df = results_df.select(
        F.col("key").alias(key_col),
        F.struct(*results_df.drop("key").columns).alias(struct_col),
    )
    return _expand_struct(
        lookup_join(df.withColumn(key_col, key), nested_df, [key_col]).drop(key_col),
        struct_col,
        derive,
    )


def _expand_struct(
    df: DataFrame, struct_col: str, derive: DeriveFn | None
) -> DataFrame:
    value = F.col(struct_col)
    new_columns = (
        derive(value)
        if derive
        else {field: value[field] for field in df.schema[struct_col].dataType.names}
    )
    return df.withColumns(dict(new_columns)).drop(struct_col)
