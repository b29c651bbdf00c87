"""SCD Type 2 product history without gaps or overlaps: one version per change, valid from its capture time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoloom.functions.times import (
    OPEN_END_TIMESTAMP,
    truncate_to_date,
    instant,
    week_start,
)
from chronoloom.operators.aggregates import global_aggregate
from chronoloom.operators.capture_history import (
    VALID_FROM,
    VALID_TO,
    set_version_end_times,
    merge_into_history,
)
from chronoloom.operators.changes import OPERATION_COL, mark_tombstones
from chronoloom.operators.ordered import OrderedGroups
from chronoloom.plans.warehouse.log import IMAGE_COLUMNS
from chronoloom.scratch import materialize
from chronoloom.sources.schemas import (
    CHANGE_LOG_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    optional,
    required,
)
from chronoloom.sources.tables import PARTITION_COLUMN, KeyedTable

_CHANGE_COLUMNS = ["change_seq", "id", *IMAGE_COLUMNS, OPERATION_COL]
CONTINUOUS_HISTORY_SCHEMA = StructType(
    [
        *(CHANGE_LOG_SCHEMA[name] for name in _CHANGE_COLUMNS),
        required(VALID_FROM, TIMESTAMP_NTZ),
        required(VALID_TO, TIMESTAMP_NTZ),
        required("deleted_flg", STRING),
        optional("deleted_dttm", TIMESTAMP_NTZ),
    ]
)


class ContinuousHistory:
    """History table partitioned by version end week, so a merge can prune partitions before its earliest change."""

    def __init__(self, spark: SparkSession, location: str):
        path = f"{location}/detail/continuous_history"
        self.table = KeyedTable(
            spark,
            path,
            CONTINUOUS_HISTORY_SCHEMA,
            ["change_seq"],
            period=week_start(truncate_to_date(VALID_TO)),
        )

    def rebuild(self, log_df: DataFrame) -> None:
        """Overwrite the table with the history built from the full change log."""
        version_groups = OrderedGroups.of(
            _to_versions(log_df), ["id"], [VALID_FROM, "change_seq"], distinct=True
        )
        self.table.replace(
            mark_tombstones(set_version_end_times(version_groups).rows, VALID_FROM)
        )

    def merge(self, changes_df: DataFrame, label: str = "") -> DataFrame:
        """Merge change log rows, including late or duplicate ones, and return the versions inserted or shortened."""
        min_capture_time = F.least(F.min("load_dttm"), instant(OPEN_END_TIMESTAMP))
        partition_filter = F.col(PARTITION_COLUMN) >= global_aggregate(
            changes_df, week_start(truncate_to_date(min_capture_time))
        )
        existing_df = self.table.read(partition_filter).drop(
            "deleted_flg", "deleted_dttm"
        )
        upserts_df = materialize(
            merge_into_history(
                existing_df, _to_versions(changes_df), ["id"], "change_seq"
            )
        )
        self.table.append(mark_tombstones(upserts_df, VALID_FROM), label)
        return upserts_df


def _to_versions(log_df: DataFrame) -> DataFrame:
    return log_df.select(*_CHANGE_COLUMNS, F.col("load_dttm").alias(VALID_FROM))
