"""Streaming jobs that process curated ticks. Results do not depend on arrival order or batch boundaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.days import collect_distinct_days
from tickflow.functions.rules import has_key, has_valid_symbol_length
from tickflow.functions.times import HOUR_SECONDS, period_start
from tickflow.operators.curation import get_latest_versions
from tickflow.operators.prices import first_tick, last_tick, filter_valid_rows
from tickflow.schemas import CURATED_TICK, TICK, TICK_COLUMNS, TICK_KEY
from tickflow.session import cached, run_concurrently
from tickflow.sources.day_table import BatchLog, DayPartitionedTable
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming.job import (
    BatchStateStore,
    BatchTimeBounds,
    StreamJob,
    apply_batch_once,
)

_TICK_VERSION_SCHEMA = f"{TICK}, written_at TIMESTAMP"
_HOURLY_BAR_SCHEMA = (
    "symbol STRING, hour_start TIMESTAMP, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, "
    "row_count BIGINT, opened_at TIMESTAMP, closed_at TIMESTAMP, batch_id BIGINT"
)


class TickDeduplicator(StreamJob):
    """Deduplicates ticks and drops those with an incomplete key. A different price for an existing key is a new tick."""

    input_schema = CURATED_TICK

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, inbox, root)
        self.ticks = DayPartitionedTable(spark, f"{root}/ticks", TICK)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_key()).select(*TICK_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.ticks.append(
            batch.distinct().join(
                BatchTimeBounds(batch).rows_of(self.ticks),
                list(TICK_COLUMNS),
                "left_anti",
            )
        )

    def result(self) -> DataFrame:
        return self.ticks.rows()


class FactUpserter(StreamJob):
    """Upserts the latest version of each tick into a warehouse, and quarantines ticks that cannot be loaded.

    The fact table has no write timestamp, so `versions` tracks it for every streamed key. This prevents a stale
    version that arrives late from overwriting a newer one. Stale versions and redelivered ticks write no fact files.
    New keys are appended, and a partition is rewritten only when one of its existing rows changes.
    """

    input_schema = CURATED_TICK

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, warehouse: Warehouse
    ):
        super().__init__(spark, inbox, root)
        self.warehouse = warehouse
        self.versions = BatchLog(spark, f"{root}/versions", _TICK_VERSION_SCHEMA)
        self.quarantine = BatchLog(spark, f"{root}/quarantine", CURATED_TICK)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_loadable = has_key() & has_valid_symbol_length()
        ticks = batch.filter(is_loadable).drop("file_name")
        bounds = BatchTimeBounds(ticks)
        with cached(self._winners(ticks, batch_id, bounds)) as latest_versions:
            run_concurrently(
                self.spark,
                lambda: self.quarantine.put(batch.filter(~is_loadable), batch_id),
                lambda: self.warehouse.upsert_again(
                    latest_versions, bounds.days, bounds.covers("timestamp")
                ),
            )
            # This must run last because writing to `versions` invalidates every cached DataFrame derived from it.
            self.versions.put(latest_versions, batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.fact.rows()

    def _winners(
        self, ticks: DataFrame, batch_id: int, bounds: BatchTimeBounds
    ) -> DataFrame:
        """Return the latest version of each key in `ticks`, across this batch and all earlier ones."""
        earlier_versions = bounds.rows_of(self.versions).filter(
            F.col("batch_id") < batch_id
        )
        return (
            earlier_versions.unionByName(ticks.withColumn("batch_id", F.lit(batch_id)))
            .groupBy("timestamp", "symbol")
            .agg(
                F.max(F.struct("written_at", "price")).alias("newest"),
                F.max("batch_id").alias("last_batch"),
            )
            .filter(F.col("last_batch") == batch_id)
            .select(*TICK_KEY, "newest.*")
        )


class QuoteBoard(StreamJob):
    """Tracks each symbol's latest and previous price. A late tick never overwrites a newer one."""

    input_schema = CURATED_TICK

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, inbox, root)
        self.board = BatchStateStore(spark, f"{root}/board", _TICK_VERSION_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_rows(stream).drop("file_name")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.board.last_batch() == batch_id:
            return
        # Spark limits each task to the top two ticks per symbol before shuffling for this window.
        recency_rank = F.row_number().over(
            Window.partitionBy("symbol").orderBy(F.desc("timestamp"))
        )
        ranked_ticks = get_latest_versions(
            batch.unionByName(self.board.rows())
        ).withColumn("recency", recency_rank)
        self.board.put(
            ranked_ticks.filter(F.col("recency") <= 2).drop("recency"), batch_id
        )

    def result(self) -> DataFrame:
        previous_tick = F.when(F.count(F.lit(1)) == 2, first_tick())
        return (
            self.board.rows()
            .groupBy("symbol")
            .agg(
                last_tick()["price"].alias("price"),
                last_tick()["timestamp"].alias("timestamp"),
                previous_tick["price"].alias("previous_price"),
                previous_tick["timestamp"].alias("previous_timestamp"),
            )
        )


class HourlyBars(StreamJob):
    """Maintains hourly OHLC bars per symbol, updating a bar when late ticks arrive."""

    input_schema = CURATED_TICK

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, inbox, root)
        self.bars = DayPartitionedTable(
            spark, f"{root}/bars", _HOURLY_BAR_SCHEMA, "hour_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Convert each valid tick to a single-tick bar, so that one aggregation can merge ticks and stored bars."""
        return filter_valid_rows(stream).select(
            "symbol",
            period_start("timestamp", HOUR_SECONDS).alias("hour_start"),
            *(
                F.col("price").alias(name)
                for name in ("open_price", "high_price", "low_price", "close_price")
            ),
            F.lit(1).alias("row_count"),
            *(F.col("timestamp").alias(name) for name in ("opened_at", "closed_at")),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch, "hour_start")
        apply_batch_once(
            self.bars,
            days,
            batch_id,
            lambda existing: _merge_bars(existing.unionByName(batch)),
        )

    def result(self) -> DataFrame:
        return self.bars.rows().drop("opened_at", "closed_at", "batch_id")


def _merge_bars(bars: DataFrame) -> DataFrame:
    """Merge bars by hour and symbol, breaking ties on the open or close timestamp by the highest price."""
    return bars.groupBy("hour_start", "symbol").agg(
        F.min_by("open_price", F.struct("opened_at", -F.col("open_price"))).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", F.struct("closed_at", "close_price")).alias(
            "close_price"
        ),
        F.sum("row_count").alias("row_count"),
        F.min("opened_at").alias("opened_at"),
        F.max("closed_at").alias("closed_at"),
    )
