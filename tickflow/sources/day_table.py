"""Parquet tables partitioned as `year=Y/month=M/day=D`, with partition-level reads and writes."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tickflow.functions.days import DAY_PARTITION_GLOB, Day, in_days, with_date_parts
from tickflow.functions.times import date_parts, utc_date
from tickflow.schemas import DATE_COLUMNS, DATE_PARTS
from tickflow.session import configure_session, small_frame
from tickflow.sources.folders import Folder, FolderSummary
from tickflow.sources.writers import (
    appending,
    rebalance_by_day,
    replacing_partitions,
    require_no_stream_log,
    observe_write_metrics,
)

_MIN_FILE_ROWS = 20_000
_MAX_FILE_ROWS = 10_000_000

_REWRITES_DIR = "_rewrites"
_PREPARED_MANIFEST = "prepared.json"
_APPLIED_MARKER = "applied"


def _repartition_by_time_range(rows: DataFrame, time_col: Column) -> DataFrame:
    """Range-partition rows evenly by time, with enough partitions to use the cluster and limit file size.

    The input partition ID breaks ties, so even rows with the same timestamp can be spread across partitions.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        row_count // _MAX_FILE_ROWS + 1, min(row_count // _MIN_FILE_ROWS, parallelism)
    )
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.repartitionByRange(
        num_partitions, time_col, "_origin"
    ).drop("_origin")


class DayPartitionedTable:
    """A Parquet table partitioned by the UTC date of `time_column`. Concurrent writers are not supported.

    `schema` defines the stored columns; reads add `year`, `month` and `day`. Each file is sorted by time. With
    `time_clustered`, files also cover separate time ranges, which requires counting and sampling rows on each write.
    After each write, `on_write` is called with the days that received rows.
    """

    partition_columns = DATE_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        time_column: str = "timestamp",
        time_clustered: bool = False,
        on_write: Callable[[list[Day]], None] | None = None,
    ):
        configure_session(spark)
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.schema = schema
        self.time_column = time_column
        self._time_clustered = time_clustered
        self._on_write = on_write
        self._layout = StructType.fromDDL(schema)

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return self._layout.names

    def days(self) -> list[Day]:
        """List the existing day partitions in chronological order."""
        return sorted(
            (Day.from_path(path) for path in self.folder.glob(DAY_PARTITION_GLOB)),
            key=lambda day: day.key,
        )

    def summaries(
        self, days: Collection[Day] | None = None
    ) -> dict[Day, FolderSummary]:
        """Return the summary of each non-empty partition in `days` (default: all)."""
        folders = {
            day: self.folder.child(day.path)
            for day in (self.days() if days is None else days)
        }
        return {
            day: stats
            for day, folder in folders.items()
            if folder.exists() and (stats := folder.summary()).size
        }

    def holds_any(self, days: Collection[Day]) -> bool:
        """Return whether a partition exists for any of `days`."""
        return any(self.folder.contains(day.path) for day in days)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the partitions for `days` (default: all), without listing any other partitions."""
        reader = self.spark.read.schema(f"{self.schema}, {DATE_PARTS}")
        if days is None:
            return reader.parquet(*([self.root] if self.folder.exists() else []))
        require_no_stream_log(self.folder)
        paths = sorted(
            {
                f"{self.root}/{day.path}"
                for day in days
                if self.folder.contains(day.path)
            }
        )
        return (
            reader.option("basePath", self.root).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def rows(self, days: Collection[Day] | None = None) -> DataFrame:
        """Return the same rows as `read`, without the date partition columns."""
        return self.read(days).select(*self.columns)

    def append(self, rows: DataFrame) -> int:
        """Append `rows` as new files and return the row count."""
        self.recover()
        return self._write(rows, appending)

    def replace(self, days: Collection[Day], rows: DataFrame) -> None:
        """Overwrite the partitions for `days` with `rows`, all of which must belong to those partitions.

        Use this when the rows come from another source, so that rerunning the job repairs an interrupted write.
        """
        self.recover()
        if days:
            self._overwrite(days, rows)

    def rewrite(
        self, days: Collection[Day], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for `days` by applying `transform` to their rows.

        Spark overwrites a partition by deleting it and moving the new one into place, so a crash in between would
        lose the only copy of the data. The new rows are therefore staged first, where `recover` can find them.
        """
        self.recover()
        if not days:
            return
        with self.folder.child(_REWRITES_DIR).workspace() as staging_dir:
            transform(self.rows(days)).select(*self.columns).write.parquet(
                f"{staging_dir.path}/rows"
            )
            staging_dir.write_text(
                _PREPARED_MANIFEST, json.dumps([day.path for day in days])
            )
            self._apply(staging_dir)

    def recover(self) -> None:
        """Finish any rewrite that was interrupted after staging its rows. Called before each write."""
        for manifest_path in self.folder.glob(
            f"{_REWRITES_DIR}/*/{_PREPARED_MANIFEST}"
        ):
            staging_dir = Folder(
                self.spark, manifest_path.removesuffix(_PREPARED_MANIFEST)
            )
            if not staging_dir.contains(_APPLIED_MARKER):
                self._apply(staging_dir)

    def _arrange(self, rows: DataFrame, observation: Observation) -> DataFrame:
        """Cast to the schema, add date columns and repartition into file-sized tasks, even for skewed days."""
        time_col = F.col(self.time_column)
        is_date = isinstance(self._layout[self.time_column].dataType, DateType)
        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._layout)
        )
        date_cols = date_parts(time_col if is_date else utc_date(time_col))
        if self._time_clustered:
            return observe_write_metrics(
                _repartition_by_time_range(typed_df, time_col).withColumns(date_cols),
                observation,
            )
        return rebalance_by_day(typed_df.withColumns(date_cols), observation)

    def _apply(self, staging_dir: Folder) -> None:
        days = [
            Day.from_path(path)
            for path in json.loads(staging_dir.read_text(_PREPARED_MANIFEST))
        ]
        self._overwrite(
            days,
            self.spark.read.schema(self.schema).parquet(f"{staging_dir.path}/rows"),
        )
        staging_dir.write_text(_APPLIED_MARKER, "")

    def _overwrite(self, days: Collection[Day], rows: DataFrame) -> None:
        old_files = {
            day: self.folder.first_match(f"{day.path}*.parquet") for day in days
        }
        self._write(rows, replacing_partitions)
        # Dynamic overwrite skips partitions with no new rows. Detect them by a leftover old file and truncate them.
        for day, old_file in old_files.items():
            if old_file and self.folder.contains(day.path + old_file):
                small_frame(self.spark, [], self.schema).write.mode(
                    "overwrite"
                ).parquet(f"{self.root}/{day.path}")

    def _write(
        self, rows: DataFrame, make_writer: Callable[[DataFrame], DataFrameWriter]
    ) -> int:
        require_no_stream_log(self.folder)
        observation = Observation()
        sorted_df = self._arrange(rows, observation).sortWithinPartitions(
            *self.partition_columns, self.time_column
        )
        make_writer(sorted_df).partitionBy(*self.partition_columns).parquet(self.root)
        if self._on_write:
            self._on_write([Day.from_key(key) for key in observation.get["days"]])
        return observation.get["rows"]


class BatchLog(DayPartitionedTable):
    """A day-partitioned table that is subpartitioned by micro-batch, as `.../day=D/batch_id=N`."""

    partition_columns = (*DATE_COLUMNS, "batch_id")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        time_column: str = "timestamp",
    ):
        super().__init__(spark, root, f"{schema}, batch_id BIGINT", time_column)

    def put(self, rows: DataFrame, batch_id: int) -> int:
        """Write a batch, overwriting the output of any earlier attempt, and return the row count."""
        return self._write(
            rows.withColumn("batch_id", F.lit(batch_id)), replacing_partitions
        )

    def has_batch(self, batch_id: int, days: Collection[Day]) -> bool:
        """Return whether a partition for `batch_id` exists under any of `days`."""
        return any(
            self.folder.contains(f"{day.path}batch_id={batch_id}") for day in days
        )

    def merge_before(self, batch_id: int, max_folders: int) -> None:
        """Compact batches before `batch_id` into batch -1 for each day with more than `max_folders` subpartitions."""
        days_to_compact = [
            day
            for day in self.days()
            if len(self.folder.child(day.path).names()) > max_folders
        ]
        compacted_batch_id = F.when(F.col("batch_id") < batch_id, -1).otherwise(
            F.col("batch_id")
        )
        self.rewrite(
            days_to_compact,
            lambda rows: rows.withColumn("batch_id", compacted_batch_id),
        )

    def _overwrite(self, days: Collection[Day], rows: DataFrame) -> None:
        """Overwrite each day in full, since dynamic overwrite would retain batch partitions with no new rows."""
        for day in days:
            day_df = with_date_parts(rows, self.time_column).filter(in_days([day]))
            sorted_df = self._arrange(day_df, Observation()).sortWithinPartitions(
                "batch_id", self.time_column
            )
            sorted_df.drop(*DATE_COLUMNS).write.parquet(
                f"{self.root}/{day.path}", "overwrite", "batch_id"
            )
