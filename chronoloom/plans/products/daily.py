"""Daily and weekly reports. The log is reduced to one row per product and day before applying window functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.functions.sketches import (
    distinct_sketch,
    estimate_distinct,
    sketch_salt,
)
from chronoloom.functions.times import (
    calendar_columns,
    truncate_to_date,
    is_weekend,
    week_start,
)
from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.changes import is_delete, is_insert, is_update
from chronoloom.operators.joins import flag_matching_keys, lookup_join
from chronoloom.plans.warehouse.log import CHANGE_ORDER_COLUMNS, get_latest_changes
from chronoloom.plans.warehouse.statuses import OUT_OF_STOCK, STOPPED, has_status

DAY = "date_actual"
ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def get_capture_date() -> Column:
    return truncate_to_date("load_dttm").alias(DAY)


def build_date_spine(log: DataFrame) -> DataFrame:
    """Return one row per day from the log's first capture date to its last."""
    date_bounds = log.agg(
        truncate_to_date(F.min("load_dttm")).alias("first"),
        truncate_to_date(F.max("load_dttm")).alias("last"),
    )
    return date_bounds.select(F.explode(F.sequence("first", "last")).alias(DAY))


def get_day_after_log(log: DataFrame) -> Column:
    return F.date_add(truncate_to_date(global_aggregate(log, F.max("load_dttm"))), 1)


def build_calendar(log: DataFrame) -> DataFrame:
    days = flag_matching_keys(
        build_date_spine(log), log.select(get_capture_date()), [DAY], "has_changes"
    )
    return days.select(*calendar_columns(DAY), "has_changes")


def get_end_of_day_states(log: DataFrame, state: Column) -> DataFrame:
    """Return `state` from the latest change for each product and day on which it changed."""
    return get_latest_changes(
        log.select(
            "id", get_capture_date(), *CHANGE_ORDER_COLUMNS, state.alias("state")
        ),
        DAY,
    ).drop(*CHANGE_ORDER_COLUMNS)


def count_daily_stock_by_status(log: DataFrame) -> DataFrame:
    """Count the products in each status at the end of every day.

    Each change contributes -1 to the previous status and +1 to the new one. The count is the running sum of these
    deltas, which avoids generating per-product rows for days without changes.
    """
    states = get_end_of_day_states(log, F.when(~is_delete(), F.struct("status_nm")))
    deltas = F.array(
        F.struct(F.col("state"), F.lit(1).alias("move")),
        F.struct(F.col("state_before").alias("state"), F.lit(-1).alias("move")),
    )
    status_window = Window.partitionBy("status_nm").orderBy(DAY)
    unchanged_until = F.date_sub(F.coalesce("next_move", get_day_after_log(log)), 1)
    status_counts = (
        states.withColumn(
            "state_before", F.lag("state").over(Window.partitionBy("id").orderBy(DAY))
        )
        .select(DAY, F.inline(deltas))
        .where(F.col("state").isNotNull())
        .groupBy(DAY, "state.status_nm")
        .agg(F.sum("move").alias("move"))
        .withColumns(
            {
                "n_products": F.sum("move").over(status_window),
                "next_move": F.lead(DAY).over(status_window),
            }
        )
        .where(F.col("n_products") > 0)
        .withColumn("until", unchanged_until)
        .select(
            F.explode(F.sequence(DAY, "until")).alias(DAY), "status_nm", "n_products"
        )
    )
    daily_totals = status_counts.groupBy(DAY).agg(F.sum("n_products").alias("total"))
    return (
        lookup_join(status_counts, daily_totals, [DAY])
        .withColumns(
            {
                "day_share": F.col("n_products") / F.col("total"),
                "is_holiday": is_weekend(DAY),
            }
        )
        .drop("total")
    )


def aggregate_weekly_activity(log: DataFrame) -> DataFrame:
    """Count distinct changes per week, split into weekdays and weekends."""
    count_conditions = {
        "n_inserts": is_insert(),
        "n_updates": is_update(),
        "n_deletes": is_delete(),
        "n_out_of_stock": is_update() & has_status(OUT_OF_STOCK),
        "n_stopped": is_update() & has_status(STOPPED),
    }
    # Count active days with a day-of-week bitmask to avoid a second distinct aggregation.
    active_days = F.bit_count(F.bit_or("days")).cast("long")
    return (
        log.select(
            "change_seq",
            "id",
            get_capture_date(),
            *(condition.alias(name) for name, condition in count_conditions.items()),
        )
        .distinct()
        .groupBy(
            week_start(DAY).alias("week_start"),
            is_weekend(DAY).alias("is_holiday"),
            "id",
        )
        .agg(
            *(F.count_if(name).alias(name) for name in count_conditions),
            F.count("*").alias("n_changes"),
            F.bit_or(F.call_function("shiftleft", F.lit(1), F.weekday(DAY))).alias(
                "days"
            ),
        )
        .groupBy("week_start", "is_holiday")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.count("*").alias("n_products"),
            active_days.alias("active_days"),
            (F.sum("n_changes") / active_days).alias("changes_per_day"),
        )
    )


def estimate_active_products(log: DataFrame) -> DataFrame:
    """Estimate the number of distinct products changed in each trailing window, for every day.

    One HyperLogLog sketch is built per day; the windows only merge these daily sketches.
    """
    daily_sketches = (
        log.groupBy(get_capture_date(), sketch_salt())
        .agg(F.count("*").alias("n_rows"), distinct_sketch("id").alias("ids"))
        .groupBy(DAY)
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("ids").alias("ids"))
    )
    age = F.col("age")
    exploded_sketches = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVITY_WINDOW_DAYS) - 1)))
    )
    return (
        build_date_spine(log)
        .join(exploded_sketches.withColumn(DAY, F.date_add(DAY, age)), DAY, "left")
        .groupBy(DAY)
        .agg(
            F.sum(F.when(age == 0, F.col("n_rows")).otherwise(0)).alias("n_rows"),
            *(
                estimate_distinct(F.when(age < window_days, F.col("ids"))).alias(
                    f"approx_{window_days}d"
                )
                for window_days in ACTIVITY_WINDOW_DAYS
            ),
        )
    )
