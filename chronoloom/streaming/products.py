"""Streaming jobs for the change log of tracked products."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.functions import ColumnOrName
from chronoloom.functions.times import truncate_to_date, truncate_to_hour, week_start
from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.changes import (
    OPERATION_COL,
    diff_rows,
    is_delete,
    merge_action,
)
from chronoloom.operators.joins import flag_matching_keys, lookup_join, anti_join
from chronoloom.operators.load_history import MatchMode
from chronoloom.plans.products.sequences import (
    lead_times,
    filter_orders_and_arrivals,
    stock_outs,
)
from chronoloom.plans.warehouse.continuous import ContinuousHistory
from chronoloom.plans.warehouse.layers import Warehouse
from chronoloom.plans.warehouse.log import (
    CHANGE_ORDER_COLUMNS,
    STATE_COLUMNS,
    get_latest_changes,
    get_log_table,
)
from chronoloom.plans.warehouse.source_table import capture_each_extract
from chronoloom.scratch import materialize
from chronoloom.sources.schemas import (
    BIGINT,
    CHANGE_LOG_SCHEMA,
    BOOLEAN,
    PRODUCT_EXTRACTS_SCHEMA,
    TIMESTAMP_NTZ,
    optional,
    required,
)
from chronoloom.sources.tables import PARTITION_COLUMN, KeyedTable, Table
from chronoloom.streaming.job import StreamJob, repartition_micro_batch


def _select_log_fields(*names: str) -> StructType:
    return StructType([CHANGE_LOG_SCHEMA[name] for name in names])


def _truncate_to_week(timestamp: ColumnOrName) -> Column:
    return week_start(truncate_to_date(timestamp))


def _build_week_partition_filter(df: DataFrame, start_time: Column) -> Column:
    """Return a partition pruning filter for the week of `start_time`, an aggregate over `df`, and all later weeks."""
    return F.col(PARTITION_COLUMN) >= global_aggregate(
        df, _truncate_to_week(start_time)
    )


HOURLY_GROUP_SCHEMA = StructType(
    [
        required("window_start", TIMESTAMP_NTZ),
        *_select_log_fields(OPERATION_COL, "status_nm"),
    ]
)
HOURLY_COUNTS_SCHEMA = StructType([*HOURLY_GROUP_SCHEMA, required("n_changes", BIGINT)])
COUNTED_CHANGES_SCHEMA = StructType(
    [*HOURLY_GROUP_SCHEMA, CHANGE_LOG_SCHEMA["change_seq"]]
)
STATUS_CHANGES_SCHEMA = _select_log_fields(
    "id", *CHANGE_ORDER_COLUMNS, "status_nm", OPERATION_COL
)
STOCK_OUTS_SCHEMA = StructType(
    [
        required("id", BIGINT),
        required("start_seq", BIGINT),
        required("start_dttm", TIMESTAMP_NTZ),
        required("alert_dttm", TIMESTAMP_NTZ),
        optional("cleared_dttm", TIMESTAMP_NTZ),
    ]
)
ORDER_EVENTS_SCHEMA = StructType(
    [*_select_log_fields("id", *CHANGE_ORDER_COLUMNS), required("is_arrival", BOOLEAN)]
)
LEAD_TIMES_SCHEMA = StructType(
    [
        required("order_seq", BIGINT),
        required("id", BIGINT),
        required("ordered_dttm", TIMESTAMP_NTZ),
        optional("in_stock_dttm", TIMESTAMP_NTZ),
        optional("lead_seconds", BIGINT),
    ]
)


class ExtractCapture(StreamJob):
    """Writes the changes in each incoming extract to a change log. Extracts must arrive complete and in time order.

    The change log can be used as the source of any other job in this module.
    """

    schema = PRODUCT_EXTRACTS_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        self.log = get_log_table(spark, f"{location}/capture/products")

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        capture_each_extract(batch_df, self.log.path)

    def result(self) -> DataFrame:
        return self.log.read()


class WarehouseRefresh(StreamJob):
    """Incrementally loads history, calendar and marts from new log files. Cheapest when runs arrive in time order.

    The marts are computed as of `run_time`, or as of each micro-batch's processing time if it is None.
    """

    schema = CHANGE_LOG_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run_time: datetime | None = None,
        match: MatchMode = "separate",
    ):
        super().__init__(spark)
        self.warehouse = Warehouse(spark, location, match)
        self.run_time = run_time

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.warehouse.load_all(
            repartition_micro_batch(batch_df, "change_seq"),
            self.run_time or datetime.now(UTC),
            label,
        )

    def result(self) -> DataFrame:
        return self.warehouse.history.read()


class CurrentState(StreamJob):
    """Maintains the table of active products.

    The streaming state holds the latest change per id, including deletes, so an out-of-order change can neither
    overwrite a newer one nor restore a deleted product. Cost depends only on the batch size: the table is not read.
    """

    schema = CHANGE_LOG_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        self.products = KeyedTable(
            spark,
            f"{location}/report/current_state",
            _select_log_fields(*STATE_COLUMNS),
            ["id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_changes(stream_df.select(*STATE_COLUMNS, OPERATION_COL))

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        if self.products.find(label):
            # Spark commits streaming state only when the batch is consumed, so a replayed batch must still be read.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.products.merge(
                batch_df.select(*STATE_COLUMNS, merge_action(is_delete())), label
            )

    def result(self) -> DataFrame:
        return self.products.read()


class HistoryUpkeep(StreamJob):
    """Maintains the gap-free history, splitting stored versions when late changes arrive."""

    schema = CHANGE_LOG_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        self.history = ContinuousHistory(spark, location)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        self.history.merge(batch_df, label)

    def result(self) -> DataFrame:
        return self.history.table.read()


class HourlyChangeCounts(StreamJob):
    """Counts distinct changes per hour of capture time, operation and status.

    Duplicates can arrive at any time, so every `change_seq` must be retained. They are stored in a table rather than
    in streaming state, so reads skip partitions older than the micro-batch's earliest week, and duplicates are dropped
    before the shuffle, which a streaming `dropDuplicates` does not do.
    """

    schema = CHANGE_LOG_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        self.counted = Table(
            spark,
            f"{location}/detail/counted_changes",
            COUNTED_CHANGES_SCHEMA,
            _truncate_to_week("window_start"),
        )
        self.counts = KeyedTable(
            spark,
            f"{location}/report/hourly_changes",
            HOURLY_COUNTS_SCHEMA,
            HOURLY_GROUP_SCHEMA.names,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "window_start", truncate_to_hour("load_dttm")
        ).select(COUNTED_CHANGES_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        counted_df = self.counted.read(
            _build_week_partition_filter(batch_df, F.min("window_start"))
        )
        uncounted_df = anti_join(batch_df.distinct(), counted_df, ["change_seq"])
        group_keys = HOURLY_GROUP_SCHEMA.names
        new_counts_df = (
            self.counted.rows_of(self.counted.append(uncounted_df, label))
            .groupBy(group_keys)
            .count()
        )
        totals_df = lookup_join(
            new_counts_df, self.counts.read(), group_keys, nulls_match=True
        )
        self.counts.append(
            totals_df.withColumn(
                "n_changes", F.coalesce("n_changes", F.lit(0)) + F.col("count")
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class StockOutAlerts(StreamJob):
    """Maintains an alert for each stock-out lasting at least `threshold`, retracting any invalidated by late changes.

    The current time is the latest capture time across all products, so alerts also fire for products with no new changes.
    """

    schema = CHANGE_LOG_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        threshold: timedelta = timedelta(hours=72),
    ):
        super().__init__(spark)
        self.patience = threshold
        self.changes = Table(
            spark,
            f"{location}/detail/status_changes",
            STATUS_CHANGES_SCHEMA,
            _truncate_to_week("load_dttm"),
        )
        self.episodes = KeyedTable(
            spark, f"{location}/detail/stock_outs", STOCK_OUTS_SCHEMA, ["start_seq"]
        )
        self.alerts = KeyedTable(
            spark,
            f"{location}/report/stock_out_alerts",
            STOCK_OUTS_SCHEMA,
            ["start_seq"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(STATUS_CHANGES_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        new_changes_df = self.changes.rows_of(
            self.changes.append(batch_df.distinct(), label)
        )
        if new_changes_df.isEmpty():
            return
        revised_df = self.episodes.rows_of(
            self.episodes.merge(self._episode_changes(new_changes_df), label)
        )

        def filter_open_or_revised(df: DataFrame) -> DataFrame:
            flagged_df = flag_matching_keys(df, revised_df, ["start_seq"], "is_revised")
            return flagged_df.where(
                F.col("is_revised") | F.col("cleared_dttm").isNull()
            ).drop("is_revised")

        max_event_time = global_aggregate(
            self.changes.read(
                _build_week_partition_filter(new_changes_df, F.max("load_dttm"))
            ),
            F.max("load_dttm"),
        )
        alerts_df = filter_open_or_revised(self.episodes.read()).where(
            F.coalesce("cleared_dttm", max_event_time) >= F.col("alert_dttm")
        )
        self.alerts.merge(
            diff_rows(filter_open_or_revised(self.alerts.read()), alerts_df), label
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _episode_changes(self, new_changes_df: DataFrame) -> DataFrame:
        """Recompute each product's stock-outs from its earliest new change, or the start of the stock-out containing it."""
        sort_key = F.struct(*CHANGE_ORDER_COLUMNS)
        earliest_df = new_changes_df.groupBy("id").agg(F.min(sort_key).alias("restart"))
        is_affected = F.col("cleared_dttm").isNull() | (
            F.col("cleared_dttm") >= F.col("restart.load_dttm")
        )
        affected_df = materialize(
            lookup_join(self.episodes.read(), earliest_df, ["id"], "inner").where(
                is_affected
            )
        )
        start_key = F.struct(
            F.col("start_dttm").alias("load_dttm"),
            F.col("start_seq").alias("change_seq"),
        )
        starts_df = affected_df.select("id", start_key)
        restarts_df = (
            earliest_df.union(starts_df)
            .groupBy("id")
            .agg(F.min("restart").alias("restart"))
        )

        candidates_df = self.changes.read(
            _build_week_partition_filter(restarts_df, F.min("restart.load_dttm"))
        )
        recent_df = lookup_join(candidates_df, restarts_df, ["id"], "inner").where(
            sort_key >= F.col("restart")
        )
        recomputed_df = stock_outs(materialize(recent_df.drop("restart"))).withColumns(
            {
                "alert_dttm": F.col("start_dttm") + self.patience,
                "cleared_dttm": F.col("end_dttm"),
            }
        )
        return diff_rows(affected_df, recomputed_df.select(STOCK_OUTS_SCHEMA.names))


class OrderLeadTimes(StreamJob):
    """Matches each order to its product's first in-stock event within `max_lead_time`, regardless of ingestion order."""

    schema = CHANGE_LOG_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_lead_time: timedelta = timedelta(days=7),
    ):
        super().__init__(spark)
        self.within = max_lead_time
        self.events = Table(
            spark,
            f"{location}/detail/order_events",
            ORDER_EVENTS_SCHEMA,
            _truncate_to_week("load_dttm"),
        )
        self.matches = KeyedTable(
            spark,
            f"{location}/report/order_lead_times",
            LEAD_TIMES_SCHEMA,
            ["order_seq"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_orders_and_arrivals(stream_df)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        # A new event only affects orders placed up to `self.within` before it, and those need the same lookahead.
        time_ranges_df = (
            self.events.rows_of(self.events.append(batch_df.distinct(), label))
            .groupBy("id")
            .agg(
                (F.min("load_dttm") - self.within).alias("first_order"),
                F.max("load_dttm").alias("last_order"),
            )
        )
        upper_bound = F.when(
            F.col("is_arrival"), F.col("last_order") + self.within
        ).otherwise(F.col("last_order"))
        is_in_range = F.col("load_dttm").between(F.col("first_order"), upper_bound)
        candidates_df = self.events.read(
            _build_week_partition_filter(time_ranges_df, F.min("first_order"))
        )
        events_df = lookup_join(candidates_df, time_ranges_df, ["id"], "inner").where(
            is_in_range
        )
        self.matches.append(
            lead_times(
                materialize(events_df.select(ORDER_EVENTS_SCHEMA.names)), self.within
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.matches.read()
