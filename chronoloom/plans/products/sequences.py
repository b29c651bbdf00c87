"""Reports on each product's ordered changes: transitions, dwell times, stock-out episodes and lifecycles."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.logic import holds
from chronoloom.functions.times import seconds_between, floor_seconds_between
from chronoloom.operators.aggregates import compute_summary_stats, global_aggregate
from chronoloom.operators.changes import OPERATION_COL, is_delete, is_insert, is_update
from chronoloom.operators.joins import lookup_join
from chronoloom.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    min_after,
    lag_value,
    running_sum,
)
from chronoloom.plans.warehouse.log import CHANGE_ORDER_COLUMNS, group_ordered_changes
from chronoloom.plans.warehouse.statuses import (
    IN_STOCK,
    OUT_OF_STOCK,
    RESERVED,
    STOPPED,
    has_status,
    results_in_status,
)

MILESTONES = {
    "first_in_stock_dttm": IN_STOCK,
    "first_reserved_dttm": RESERVED,
    "first_stopped_dttm": STOPPED,
}
DWELL_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def get_state_label() -> Column:
    """Return the product's state after a change: its status, '(none)' or '(deleted)'."""
    return F.when(is_delete(), "(deleted)").otherwise(
        F.coalesce("status_nm", F.lit("(none)"))
    )


def summarize_transitions(log: DataFrame) -> DataFrame:
    """Compute the frequency and the mean and median elapsed time for each pair of consecutive states."""
    transitions = (
        group_ordered_changes(
            log.withColumn("from_state", get_state_label()), "from_state"
        )
        .scan(to_state=lead_value("from_state"), next_dttm=lead_value("load_dttm"))
        .rows.where(F.col("to_state").isNotNull())
    )
    duration_stats = compute_summary_stats(
        transitions,
        ["from_state", "to_state"],
        seconds_between("load_dttm", "next_dttm"),
    )
    from_state_totals = duration_stats.groupBy("from_state").agg(
        F.sum("count").alias("departures")
    )
    return lookup_join(duration_stats, from_state_totals, ["from_state"]).select(
        "from_state",
        "to_state",
        F.col("count").alias("n_transitions"),
        (F.col("count") / F.col("departures")).alias("from_share"),
        F.col("mean").alias("mean_seconds"),
        F.col("median").alias("median_seconds"),
    )


def estimate_dwell_times(log: DataFrame) -> DataFrame:
    """Estimate per-status quantiles of the time until a product's next change, with at most 0.01% rank error."""
    dwell_seconds = seconds_between("load_dttm", "next_dttm").cast("double")
    estimates = F.percentile_approx(
        dwell_seconds, list(DWELL_QUANTILES.values()), 10_000
    )
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(DWELL_QUANTILES)
    ]
    return (
        group_ordered_changes(log, "status_nm", OPERATION_COL)
        .scan(next_dttm=lead_value("load_dttm"))
        .rows.where(~is_delete() & F.col("next_dttm").isNotNull())
        .groupBy("status_nm")
        .agg(F.count("*").alias("n_stays"), *quantiles)
    )


def stock_outs(log: DataFrame) -> DataFrame:
    """Return each episode of consecutive out-of-stock changes per product, and the change that ends it, if any.

    Only changes that start or end an episode are kept, so an episode's end is the row after its start.
    """
    is_out_of_stock = results_in_status(OUT_OF_STOCK)
    end_change = F.col("ending")
    return (
        group_ordered_changes(log, "status_nm", OPERATION_COL)
        .scan(
            was_out=lag_value(is_out_of_stock),
            place=running_sum(F.lit(1)),
            size=group_sum(F.lit(1)),
        )
        .where(is_out_of_stock != holds("was_out"))
        .with_columns(state=get_state_label())
        .scan(
            episode_no=running_sum(is_out_of_stock),
            ending=lead_value(F.struct("load_dttm", "state", "place")),
        )
        .rows.where(is_out_of_stock)
        .select(
            "id",
            "episode_no",
            F.col("change_seq").alias("start_seq"),
            F.col("load_dttm").alias("start_dttm"),
            end_change["load_dttm"].alias("end_dttm"),
            end_change["state"].alias("ended_by"),
            (F.coalesce(end_change["place"], F.col("size") + 1) - F.col("place")).alias(
                "n_changes"
            ),
        )
    )


def compute_stock_out_durations(log: DataFrame) -> DataFrame:
    """Return `stock_outs` with durations in seconds. Open episodes are measured up to the log's last capture time."""
    end_time = F.coalesce("end_dttm", global_aggregate(log, F.max("load_dttm")))
    return (
        stock_outs(log)
        .drop("start_seq")
        .withColumn("duration_seconds", floor_seconds_between("start_dttm", end_time))
    )


def build_lifecycles(log: DataFrame) -> DataFrame:
    """Return one row per lifecycle. One starts at an ID's first change, at every insert and after every delete."""
    is_lifecycle_start = is_insert() | F.coalesce("after_delete", F.lit(True))
    is_lifecycle_end = is_delete() | F.coalesce("before_insert", F.lit(True))
    outcome = (
        F.when(is_delete(), "deleted")
        .when(F.col("before_insert"), "replaced")
        .otherwise("live")
    )

    def get_first_status_time(status: str) -> Column:
        return F.min(F.when(results_in_status(status), F.col("load_dttm")))

    return (
        group_ordered_changes(log, "status_nm", OPERATION_COL)
        .scan(
            after_delete=lag_value(is_delete()), before_insert=lead_value(is_insert())
        )
        .scan(life_no=running_sum(is_lifecycle_start))
        .rows.groupBy("id", "life_no")
        .agg(
            F.min("load_dttm").alias("start_dttm"),
            F.max("load_dttm").alias("last_dttm"),
            F.count("*").alias("n_changes"),
            *(
                get_first_status_time(status).alias(name)
                for name, status in MILESTONES.items()
            ),
            F.max(F.when(is_lifecycle_end, F.col("status_nm"))).alias("last_status"),
            F.max(F.when(is_lifecycle_end, outcome)).alias("outcome"),
        )
    )


def filter_orders_and_arrivals(log: DataFrame) -> DataFrame:
    """Keep the changes needed for lead times: inserts (orders) and updates to in-stock status (`is_arrival`)."""
    events = log.where(is_insert() | (is_update() & has_status(IN_STOCK)))
    return events.select("id", *CHANGE_ORDER_COLUMNS, is_update().alias("is_arrival"))


def lead_times(events: DataFrame, max_lead_time: timedelta) -> DataFrame:
    """Match each order from `filter_orders_and_arrivals` to its product's first arrival 0 to `max_lead_time` later."""
    arrival_time = F.when(
        F.col("next_arrival") <= F.col("load_dttm") + max_lead_time,
        F.col("next_arrival"),
    )
    return (
        OrderedGroups.of(
            events, ["id"], ["load_dttm", "is_arrival", "change_seq"], distinct=True
        )
        .scan(next_arrival=min_after(F.when(F.col("is_arrival"), F.col("load_dttm"))))
        .rows.where(~F.col("is_arrival"))
        .select(
            F.col("change_seq").alias("order_seq"),
            "id",
            F.col("load_dttm").alias("ordered_dttm"),
            arrival_time.alias("in_stock_dttm"),
            floor_seconds_between("load_dttm", arrival_time).alias("lead_seconds"),
        )
    )


def summarize_late_changes(log: DataFrame) -> DataFrame:
    """Count, per batch, late-arriving changes and those delivered after a newer change to the same product."""
    lag_seconds = seconds_between("load_dttm", "batch_dttm")
    return (
        group_ordered_changes(log, "batch_dttm")
        .scan(first_run_of_later=min_after("batch_dttm"))
        .rows.groupBy("batch_dttm")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(lag_seconds > LATE_ARRIVAL_THRESHOLD.total_seconds()).alias(
                "n_late"
            ),
            F.count_if(F.col("first_run_of_later") < F.col("batch_dttm")).alias(
                "n_out_of_order"
            ),
            F.floor(F.max(lag_seconds) / 3600).cast("long").alias("max_lag_hours"),
        )
        .withColumn(
            "late_per_mille",
            F.bround(1000 * F.col("n_late") / F.col("n_changes")).cast("int"),
        )
    )
