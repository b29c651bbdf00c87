"""Binary search in a sorted array, unrolled into projections so that it stays within whole-stage codegen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions import ColumnOrName, column, pushdown_barrier


def with_upper_bound_index(
    df: DataFrame,
    output_col: str,
    sorted_array: ColumnOrName,
    value: ColumnOrName,
    max_size: int,
) -> DataFrame:
    """Add `output_col` with the number of elements <= `value` in the ascending `sorted_array`, or 0 if it is null."""
    index, value = F.col(output_col), column(value)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_size.bit_length())):
        next_index = index + (1 << bit)
        df = df.withColumn(
            output_col,
            F.when(F.get(sorted_array, next_index - 1) <= value, next_index).otherwise(
                index
            ),
        )
    # Each step references the previous one three times, so a predicate pushed down through them would grow exponentially.
    return df.withColumn(output_col, pushdown_barrier(index))
