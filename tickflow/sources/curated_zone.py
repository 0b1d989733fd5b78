"""The curated zone: typed ticks stored as Parquet, partitioned by event date."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.days import Day, parse_partition_path
from tickflow.schemas import TICK
from tickflow.sources import catalog
from tickflow.sources.day_table import DayPartitionedTable
from tickflow.sources.folders import Folder


class CuratedZone(DayPartitionedTable):
    """The curated zone stored under `root`.

    A tick's `written_at` defaults to its file's modification time. Copying or compacting files resets that time,
    so ticks loaded with `restore` store their original `written_at` in a fourth column.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, TICK)
        self._with_write_times = DayPartitionedTable(
            spark, root, f"{TICK}, written_at TIMESTAMP"
        )

    def restore(self, ticks: DataFrame) -> int:
        """Append previously curated ticks, preserving `written_at`, and return the row count."""
        return self._with_write_times.append(ticks)

    def versions(self, days: Collection[Day] | None = None) -> DataFrame:
        """Return the same rows as `read`, with added `file_name` and `written_at` columns."""
        return self._with_write_times.read(days).withColumns(
            {
                "file_name": F.col("_metadata.file_name"),
                "written_at": F.coalesce(
                    "written_at", "_metadata.file_modification_time"
                ),
            }
        )

    def files(self) -> DataFrame:
        """List each data file's partition date, `file_name` and `size` in bytes, without opening it."""
        listing = self.folder.listing([self.root] if self.folder.exists() else [])
        file_name = F.substring_index("name", "/", -1).alias("file_name")
        return listing.select(*parse_partition_path("name"), file_name, "size")

    def compact(self, days: Collection[Day]) -> None:
        """Compact the partitions for `days`, preserving every tick and its `written_at`."""
        self._with_write_times.rewrite(days, lambda _: self.versions(days))

    def recover(self) -> None:
        """Finish an interrupted rewrite, preserving the staged `written_at` values."""
        self._with_write_times.recover()

    def publish(
        self,
        namespace: str,
        table: str = "curated_prices",
        namespace_folder: Folder | None = None,
    ) -> str:
        """Create or refresh an external table over the zone and return its qualified name."""
        catalog.create_namespace(self.spark, namespace, namespace_folder)
        name = catalog.qualify_table_name(namespace, table)
        catalog.create_external_table(self.folder, name, self.schema, by_day=True)
        catalog.register_partitions(self.spark, name, self.days())
        return name
