"""Technical data quality checks. Each returns the violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.validity import (
    EFFECTIVE_TO,
    EFFECTIVE_FROM,
    is_nonempty_period,
)
from chronoloom.operators.ordered import OrderedGroups, max_before


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], rule_col: str = "rule"
) -> DataFrame:
    """Return each row once per rule it violates, meaning the rule's condition is true. All rules run in one pass."""
    violated_rules = F.array(
        *(F.when(condition, rule) for rule, condition in rules.items())
    )
    return df.withColumn(rule_col, F.explode(violated_rules)).where(
        F.col(rule_col).isNotNull()
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count the nulls in required columns, per column and key."""
    null_rules = {name: F.col(name).isNull() for name in columns}
    return (
        find_rule_violations(df, null_rules, "column_name")
        .groupBy("column_name", *keys)
        .agg(F.count("*").alias("n_rows"))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with multiple rows. `n_variants` is 1 for exact duplicates and greater when the rows conflict."""
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = variants.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )
    return key_counts.where(F.col("n_rows") > 1)


def find_orphan_keys(
    child_df: DataFrame, child_col: str, parent_df: DataFrame, parent_col: str
) -> DataFrame:
    """Find non-null foreign key values with no matching parent row, with the row count for each."""
    child_counts = child_df.groupBy(F.col(child_col).alias("missing_value")).agg(
        F.count("*").alias("n_rows")
    )
    parent_keys = parent_df.select(F.col(parent_col).alias("missing_value")).distinct()
    return child_counts.where(F.col("missing_value").isNotNull()).join(
        parent_keys, "missing_value", "left_anti"
    )


def find_period_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each key's inverted and empty periods, and those that overlap earlier periods or leave a gap after them.

    `covered_until` is the latest end among the preceding valid periods.
    """
    periods = df.select(*keys, EFFECTIVE_FROM, EFFECTIVE_TO).dropna(
        subset=[EFFECTIVE_FROM, EFFECTIVE_TO]
    )
    start = F.col(EFFECTIVE_FROM)
    end = F.col(EFFECTIVE_TO)
    covered_until = F.col("covered_until")
    rule = (
        F.when(end < start, "inverted")
        .when(end == start, "empty")
        .when(start < covered_until, "overlap")
        .when(start > covered_until, "gap")
    )
    return (
        OrderedGroups.of(periods, keys, [EFFECTIVE_FROM, EFFECTIVE_TO], distinct=True)
        .scan(covered_until=max_before(F.when(is_nonempty_period(), end)))
        .with_columns(
            rule=rule, covered_until=F.when(is_nonempty_period(), covered_until)
        )
        .rows.select(*keys, EFFECTIVE_FROM, EFFECTIVE_TO, "rule", "covered_until")
        .where(F.col("rule").isNotNull())
    )
