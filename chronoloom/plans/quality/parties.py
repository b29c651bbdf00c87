"""Business rule checks on the phone history and the bridge table it depends on."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.validity import EFFECTIVE_TO, EFFECTIVE_FROM, is_valid_on
from chronoloom.operators.joins import union_all
from chronoloom.operators.periods import find_conflicting_periods
from chronoloom.plans.phones.contacts import CUSTOMER, MASTER, PARTY


def find_main_flag_violations(phone_history: DataFrame, day: date) -> DataFrame:
    """Check rows valid on `day` for one main phone per customer, one owner per shared phone and no null owner flags."""
    current_rows = phone_history.where(
        (F.col("business_start_dt") <= day) & (F.col("business_end_dt") > day)
    )

    def find_cardinality_violations(
        df: DataFrame,
        key_col: str,
        flag_col: str,
        value_col: str,
        missing_rule: str,
        multiple_rule: str,
    ) -> DataFrame:
        n_flagged = F.count_distinct(F.when(F.col(flag_col), F.col(value_col)))
        counts = df.groupBy(F.col(key_col).cast("string").alias("key_value")).agg(
            n_flagged.alias("n")
        )
        return counts.where(F.col("n") != 1).withColumn(
            "rule", F.when(F.col("n") == 0, missing_rule).otherwise(multiple_rule)
        )

    null_owner_groups = current_rows.where(F.col("main_dup_flg").isNull()).groupBy(
        F.col("phone_num").alias("key_value")
    )
    duplicates = current_rows.where("duplication_flg")
    violation_dfs = [
        find_cardinality_violations(
            current_rows,
            CUSTOMER,
            "main_phone_flg",
            "phone_num",
            "no_main_phone",
            "several_main_phones",
        ),
        find_cardinality_violations(
            duplicates,
            "phone_num",
            "main_dup_flg",
            CUSTOMER,
            "no_owner",
            "several_owners",
        ),
        null_owner_groups.agg(
            F.lit("undecided_owner").alias("rule"), F.count("*").alias("n")
        ),
    ]
    return union_all(violation_dfs).select(
        "rule", F.lit("phone_history").alias("table_name"), "key_value", "n"
    )


def find_bridge_conflicts(bridge: DataFrame, day: date) -> DataFrame:
    """Find periods in which a party key maps to two different master keys at once."""
    conflicts = find_conflicting_periods(bridge, [PARTY], MASTER).withColumn(
        "is_current", is_valid_on(day)
    )
    column_renames = {
        "lesser": "master_a",
        "greater": "master_b",
        EFFECTIVE_FROM: "overlap_from",
        EFFECTIVE_TO: "overlap_to",
    }
    return conflicts.withColumnsRenamed(column_renames)
