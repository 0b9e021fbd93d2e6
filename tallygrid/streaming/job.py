"""Base classes for streaming jobs, providing an output directory, a result table and exactly-once batch commits."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrid.sources.change_log import ChangeLog
from tallygrid.sources.stored_table import StoredTable


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    return table.progress.get("batch", -1) >= batch_id


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output_dir``.

    Each table commits the batch ID atomically with its rows, and the result table is always written last. If Spark
    replays a batch after a restart, tables that already committed it skip it and the others apply it.
    """

    partition_by: tuple[str, ...] = ("month",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        self.result = self.open_result(f"{output_dir}/result")

    def open_result(self, path: str) -> StoredTable:
        return StoredTable(self.spark, path, self.partition_by)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream whose micro-batches are passed to ``merge``."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables, passing ``batch=batch_id`` to each write."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every`` (e.g. '5 minutes'), or availableNow if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._merge_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def read(self) -> DataFrame:
        return self.result.read().drop(*self.partition_by)

    def _merge_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.result, batch_id):
            self.merge(batch_df, batch_id)
        elif self.output_mode == "update":
            # Force evaluation: a stateful operator commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()


class ChangeLogJob(StreamJob):
    """A streaming job that appends each batch's changes to a change log instead of rewriting result partitions."""

    result: ChangeLog
    order: tuple[str, ...]

    @abstractmethod
    def fold(self, logged: DataFrame) -> DataFrame:
        """Reduce the change log rows to the current state."""

    def open_result(self, path: str) -> ChangeLog:
        return ChangeLog(self.spark, path, self.fold, self.order)

    def read(self) -> DataFrame:
        return self.result.current()
