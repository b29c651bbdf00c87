"""Predict product stock-outs and forecast the distribution of product statuses."""

from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoloom.functions.times import truncate_to_date, instant
from chronoloom.operators.changes import OPERATION_COL, is_delete, is_update
from chronoloom.operators.classifier import Classifier, log_bucket
from chronoloom.plans.products.daily import (
    DAY,
    get_day_after_log,
    get_end_of_day_states,
)
from chronoloom.plans.warehouse.log import CHANGE_ORDER_COLUMNS
from chronoloom.plans.warehouse.statuses import OUT_OF_STOCK, STATUSES, has_status

HORIZON = timedelta(days=7)
FORECAST_STATES = [*STATUSES, "other", "deleted"]
TRAINING_WEEKS = 3


def build_stock_out_features(
    change_log: DataFrame, cut_offs: Sequence[datetime]
) -> DataFrame:
    """Build point-in-time features and the `ran_out` label for the products available at each cut-off.

    A product is available if it is neither deleted nor out of stock. The label covers the `HORIZON` after the cut-off.
    """
    cut_off = F.col("cut_off")
    load_time = F.col("load_dttm")
    is_before_cut_off = load_time < cut_off
    is_available = (~is_delete() & ~has_status(OUT_OF_STOCK)).alias("is_available")
    return (
        change_log.select("id", *CHANGE_ORDER_COLUMNS, "status_nm", OPERATION_COL)
        .distinct()
        .withColumn("cut_off", F.explode(F.array(*map(instant, cut_offs))))
        .where(load_time < cut_off + HORIZON)
        .groupBy("id", "cut_off")
        .agg(
            F.max(
                F.when(
                    is_before_cut_off,
                    F.struct(*CHANGE_ORDER_COLUMNS, "status_nm", is_available),
                )
            ).alias("last"),
            F.count_if(is_before_cut_off & (load_time >= cut_off - 2 * HORIZON)).alias(
                "recent_changes"
            ),
            F.datediff(
                truncate_to_date(cut_off), truncate_to_date(F.min(load_time))
            ).alias("age_days"),
            F.bool_or(
                ~is_before_cut_off & is_update() & has_status(OUT_OF_STOCK)
            ).alias("ran_out"),
        )
        .where("last.is_available")
        .select(
            "*",
            "last.status_nm",
            F.datediff(
                truncate_to_date(cut_off), truncate_to_date("last.load_dttm")
            ).alias("idle_days"),
        )
    )


def predict_stock_outs(
    change_log: DataFrame, cut_off: datetime, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return the stock-out probability `p_out` and the actual outcome for each product available at the cut-off.

    The training set consists of the products available at the start of each of the `training_weeks` before the cut-off.
    """
    features = {
        "status": "status_nm",
        "recent_changes": F.least("recent_changes", F.lit(8)),
        "idle": log_bucket("idle_days"),
        "age": log_bucket("age_days"),
    }
    train_df = build_stock_out_features(
        change_log,
        [cut_off - weeks * HORIZON for weeks in range(1, training_weeks + 1)],
    )
    scored = Classifier.fit(train_df, features, "ran_out").score(
        build_stock_out_features(change_log, [cut_off]), "p_out"
    )
    return scored.select("id", "status_nm", "ran_out", "p_out")


def forecast_status_distribution(change_log: DataFrame, days: int = 30) -> DataFrame:
    """Forecast product counts per state from the log's last day, using a Markov chain of observed daily transitions.

    Spark aggregates the log to one row per pair of the eight states; only those counts are collected to the driver.
    """
    status = F.col("status_nm")
    state = (
        F.when(is_delete(), "deleted")
        .when(status.isin(STATUSES), status)
        .otherwise("other")
    )
    product_window = Window.partitionBy("id").orderBy(DAY)
    transition_rows = (
        get_end_of_day_states(change_log, state)
        .withColumns(
            {
                "next_state": F.lead("state").over(product_window),
                "next_day": F.lead(DAY).over(product_window),
            }
        )
        .withColumn(
            "quiet_days",
            F.datediff(F.coalesce("next_day", get_day_after_log(change_log)), DAY) - 1,
        )
        .groupBy("state", "next_state")
        .agg(F.count("*"), F.sum("quiet_days"))
        .collect()
    )

    state_index = FORECAST_STATES.index
    transition_counts = np.zeros((len(FORECAST_STATES), len(FORECAST_STATES)))
    initial_counts = np.zeros(len(FORECAST_STATES))
    for from_state, to_state, count, unchanged_days in transition_rows:
        transition_counts[
            state_index(from_state), state_index(from_state)
        ] += unchanged_days
        if to_state is None:
            initial_counts[state_index(from_state)] += count
        else:
            transition_counts[state_index(from_state), state_index(to_state)] += count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    forecast_rows = [
        (days_ahead, state_name, float(expected))
        for days_ahead in range(days + 1)
        for state_name, expected in zip(
            FORECAST_STATES,
            initial_counts @ np.linalg.matrix_power(transition_matrix, days_ahead),
        )
    ]
    return change_log.sparkSession.createDataFrame(
        forecast_rows, "days_ahead int, state string, expected_products double"
    )
