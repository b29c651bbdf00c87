"""Shared streaming job logic: the file source, the trigger, and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chronoloom.scratch import scratch_scope
from chronoloom.sources.inputs import read_file_stream


class StreamJob(ABC):
    """Base class for jobs that ingest a stream of Parquet files with the given `schema`.

    After a restart, Spark replays the unfinished micro-batch. It gets the same label, and every write in `absorb`
    uses that label as an idempotency key, so writes that were already committed are skipped.
    """

    schema: StructType

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before `foreachBatch`. Spark keeps any state in the checkpoint."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        source_dir: str,
        checkpoint_dir: str,
        interval: str | None = None,
        files_per_arrival: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files every `interval`, such as '5 minutes'. If omitted, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(
                read_file_stream(self.spark, source_dir, self.schema, files_per_arrival)
            )
            .writeStream.outputMode("update")
            .foreachBatch(self._absorb_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self, source_dir: str, checkpoint_dir: str, files_per_arrival: int | None = None
    ) -> DataFrame:
        """Process the files not yet recorded in the checkpoint and return the result."""
        self.start(
            source_dir, checkpoint_dir, files_per_arrival=files_per_arrival
        ).awaitTermination()
        return self.result()

    def _absorb_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch 0 of a new checkpoint is not mistaken for the old batch 0.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            self.absorb(batch_df, f"{query_id}-{batch_id}")


def repartition_micro_batch(batch_df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small micro-batch across all cores. It does not expose its input files, so use its partition count."""
    num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(num_cores, *columns)
        if 2 * batch_df.rdd.getNumPartitions() <= num_cores
        else batch_df
    )
