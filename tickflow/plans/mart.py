"""A data mart of daily open, high, low and close (OHLC) prices, derived from the fact table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.days import UNDATED, Day, collect_distinct_days
from tickflow.operators.prices import compute_daily_bars
from tickflow.schemas import LEDGER_ENTRY
from tickflow.sources.day_table import DayPartitionedTable
from tickflow.sources.warehouse import Warehouse
from tickflow.sources.writers import appending

_DAILY_BAR_SCHEMA = (
    "symbol STRING, tick_date DATE, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, "
    "tick_count BIGINT"
)


class DailyMart:
    """A warehouse's daily OHLC `bars`, stored under `root`. Each bar depends only on that day's fact rows."""

    def __init__(self, warehouse: Warehouse, root: str):
        self.warehouse = warehouse
        self.bars = DayPartitionedTable(
            warehouse.spark, root, _DAILY_BAR_SCHEMA, "tick_date"
        )

    def refresh(self, days: Collection[Day] | None = None) -> None:
        """Recompute the bars for `days` (all days by default), removing bars whose ticks no longer exist."""
        if days is None:
            days = {*self.warehouse.fact.days(), *self.bars.days()}
        dated_partitions = [day for day in days if day != UNDATED]
        self.bars.replace(
            dated_partitions,
            compute_daily_bars(self.warehouse.fact.rows(dated_partitions)),
        )

    def catch_up(self) -> tuple[str, ...]:
        """Refresh the partitions that have unprocessed loads in the ledger, and return their paths.

        Loads are checkpointed only after a successful refresh, so the next call retries a failed one.
        An empty mart gets a full refresh.
        """
        checkpoint_dir = self.bars.folder.child("_loads")
        spark, days_by_path = self.warehouse.spark, {
            day.path: day for day in self.warehouse.fact.days() if day != UNDATED
        }
        processed_loads = spark.read.schema(LEDGER_ENTRY).parquet(
            *checkpoint_dir.glob("seen")
        )
        loads = self.warehouse.ledger().filter(
            F.col("partition_path").isin(*days_by_path)
            & F.col("fingerprint").isNotNull()
        )
        new_loads = loads.drop("fingerprint").subtract(processed_loads)
        if self.bars.days():
            days_by_path = {
                path: days_by_path[path]
                for (path,) in new_loads.select("partition_path").distinct().collect()
            }
        if days_by_path:
            self.refresh(days_by_path.values())
            appending(new_loads.coalesce(1)).parquet(f"{checkpoint_dir.path}/seen")
        return tuple(sorted(days_by_path, key=lambda path: days_by_path[path].key))

    def upsert(self, batch: DataFrame) -> None:
        """Upsert a batch into the fact table and refresh the affected days."""
        days = collect_distinct_days(batch)
        self.warehouse.upsert(batch, days=days)
        self.refresh(days)
