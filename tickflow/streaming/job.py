"""Base class and shared helpers for the streaming jobs.

Most jobs must accept arbitrarily late data. Spark's state store would have to retain every key indefinitely,
so they keep state in day-partitioned tables instead, and a micro-batch reads only the partitions it touches.
Spark replays the last batch after a restart, so each job's `apply` is idempotent.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickflow.functions.days import Day, with_date_parts
from tickflow.schemas import DATE_COLUMNS
from tickflow.session import cached
from tickflow.sources.day_table import BatchLog, DayPartitionedTable
from tickflow.sources.folders import Folder
from tickflow.sources.inbox import read_inbox

# Limits predicate size: if a batch spans more days than this, its oldest days are merged into one time range.
_MAX_TIME_RANGES = 16


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a folder and store their checkpoint and tables under `root`.

    Every `merge_every` batches, the job's batch logs compact the days that have accumulated too many folders.
    """

    input_schema: str
    merge_every = 256

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        self.spark = spark
        self.inbox = inbox
        self.checkpoint = f"{root}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and transform the input stream."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one prepared micro-batch and write its results. Must be idempotent, even after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        query = self._writer().trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new files every `interval` until the returned query is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def _writer(self) -> DataStreamWriter:
        stream = self.prepare(read_inbox(self.spark, self.inbox, self.input_schema))
        return stream.writeStream.foreachBatch(self._apply_cached).option(
            "checkpointLocation", self.checkpoint
        )

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        for log in (
            table for table in vars(self).values() if isinstance(table, BatchLog)
        ):
            log.recover()
            if batch_id and batch_id % self.merge_every == 0:
                log.merge_before(batch_id, max_folders=self.merge_every // 8 + 1)
        with cached(batch):
            self.apply(batch, batch_id)


class BatchTimeBounds:
    """The `days` a batch spans, with the min and max timestamp for each. Timestamps must not be null."""

    def __init__(self, batch: DataFrame, time_column: str = "timestamp"):
        micros = F.unix_micros(time_column)
        daily_bounds = (
            with_date_parts(batch, time_column)
            .groupBy(*DATE_COLUMNS)
            .agg(F.min(micros), F.max(micros))
            .collect()
        )
        self.days = [Day(*row[:3]) for row in daily_bounds]
        ranges = sorted(row[3:] for row in daily_bounds)
        older_ranges = ranges[: 1 - _MAX_TIME_RANGES]
        recent_ranges = ranges[1 - _MAX_TIME_RANGES :]
        self._ranges = (
            [(older_ranges[0][0], older_ranges[-1][1]), *recent_ranges]
            if older_ranges
            else recent_ranges
        )

    def covers(self, time_column: str) -> Column:
        """Return a predicate matching timestamps within the bounds, suitable for Parquet predicate pushdown."""
        range_predicates = [
            F.col(time_column).between(
                F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
            )
            for start, end in self._ranges
        ]
        return reduce(operator.or_, range_predicates, F.lit(False))

    def rows_of(self, table: DayPartitionedTable) -> DataFrame:
        """Read the table's rows within the bounds. In steady state this skips most of today's partition."""
        return table.rows(self.days).filter(self.covers(table.time_column))


class BatchStateStore:
    """A state snapshot that each micro-batch overwrites in full.

    Batches alternate between two folders, so the previous snapshot is still available if a batch is replayed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._folder = Folder(spark, root)
        self._schema = schema

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        return max(
            (
                int(marker.rpartition("-")[2])
                for marker in self._folder.glob("*/_batch-*")
            ),
            default=None,
        )

    def rows(self) -> DataFrame:
        """Read the current state, which is empty before the first batch."""
        last_batch_id = self.last_batch()
        paths = (
            []
            if last_batch_id is None
            else [f"{self._folder.path}/{last_batch_id % 2}"]
        )
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def put(self, state: DataFrame, batch_id: int) -> None:
        """Commit the state for a batch. Every batch must call this as its last step."""
        snapshot_folder = Folder(
            self._folder.spark, f"{self._folder.path}/{batch_id % 2}"
        )
        state.write.mode("overwrite").parquet(snapshot_folder.path)
        snapshot_folder.write_text(f"_batch-{batch_id}", "")


def apply_batch_once(
    table: DayPartitionedTable,
    days: Collection[Day],
    batch_id: int,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions for `days` by applying `transform`, unless this batch has already been applied.

    The table's `batch_id` column prevents aggregates from double-counting a replayed batch. Rewrites are atomic,
    so a single row with this batch's ID proves that the batch was applied.
    """
    table.recover()
    if days and table.rows(days).filter(F.col("batch_id") == batch_id).isEmpty():
        table.rewrite(
            days,
            lambda existing: transform(existing.drop("batch_id")).withColumn(
                "batch_id", F.lit(batch_id)
            ),
        )
