"""The raw zone: ticks stored as JSON Lines, partitioned by ingestion date."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.days import Day, parse_partition_path, with_date_parts
from tickflow.functions.rules import is_finite
from tickflow.operators.joins import join_lookup
from tickflow.schemas import DATE_COLUMNS, REJECTED_RESPONSE
from tickflow.sources.day_table import DayPartitionedTable
from tickflow.sources.folders import ALLOW_COLONS_OPTIONS, Folder
from tickflow.sources.writers import appending, rebalance_by_day, require_no_stream_log

# Spark's default timestamp format truncates to milliseconds, which would change a tick's key.
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}


def _to_json_line(columns: list[str]) -> Column:
    """Serialize a tick as a JSON line.

    `to_json` quotes NaN and Infinity, but curation rejects quoted prices, so those quotes are removed.
    """
    line = F.to_json(F.struct(*columns), _JSON_OPTIONS)
    return F.when(is_finite("price"), line).otherwise(
        F.regexp_replace(line, '([{,]"price":)"([^"]+)"', "$1$2")
    )


def _to_raw_lines(ticks: DataFrame) -> DataFrame:
    return ticks.select(
        _to_json_line(ticks.columns).alias("line"),
        F.col("timestamp").alias("landed_at"),
    )


class RawZone:
    """The raw zone stored under `root`. Files in `retired_list` are soft-deleted and excluded from reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.retired_list = self.folder.child("_retired")

    def lines(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read each `line` ingested on `days` (default: all), with its partition date and file path (`object_key`)."""
        folders = (
            [self.folder]
            if days is None
            else [self.folder.child(day.path) for day in set(days)]
        )
        reader = self.spark.read.options(**ALLOW_COLONS_OPTIONS)
        if paths := [folder.path for folder in folders if folder.exists()]:
            reader = reader.option("basePath", self.root)
        text_df = reader.text(paths)
        # An empty zone has no partitions from which to infer the date columns.
        partition_cols = {
            name: F.col(name) if name in text_df.columns else F.lit(None)
            for name in DATE_COLUMNS
        }
        date_cols = [
            column.cast("int").alias(name) for name, column in partition_cols.items()
        ]
        lines = text_df.select(
            F.col("value").alias("line"),
            *date_cols,
            self.folder.name_of_file().alias("object_key"),
        )
        if not self.retired_list.exists():
            return lines
        return join_lookup(
            lines, self.retired().toDF("object_key"), ["object_key"], "left_anti"
        )

    def files(self) -> DataFrame:
        """List the relative `name`, partition date and `size` of each file that has not been retired."""
        listing = self.folder.listing([self.root] if self.folder.exists() else [])
        return listing.join(self.retired(), "name", "left_anti").select(
            "name", *parse_partition_path("name"), "size"
        )

    def retired(self) -> DataFrame:
        """Return the URL-encoded relative `name` of each expired or compacted file. These are safe to delete."""
        paths = [
            f"{self.retired_list.path}/{name}" for name in self.retired_list.names()
        ]
        return self.spark.read.schema("name STRING").parquet(*paths)

    def append(self, ticks: DataFrame) -> int:
        """Append ticks, including any extra columns, partitioned by fetch date. Return the row count."""
        return self.append_lines(_to_raw_lines(ticks))

    def append_lines(self, lines: DataFrame) -> int:
        """Append each `line` verbatim, partitioned by the date of `landed_at`. Return the row count."""
        require_no_stream_log(self.folder)
        observation = Observation()
        dated_df = with_date_parts(lines, "landed_at").select("line", *DATE_COLUMNS)
        appending(rebalance_by_day(dated_df, observation)).partitionBy(
            *DATE_COLUMNS
        ).text(self.root)
        return observation.get["rows"]


class Quarantine(DayPartitionedTable):
    """Rejected quote responses and their rejection reasons, stored in full so that they can be replayed."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, REJECTED_RESPONSE, "fetched_at")
