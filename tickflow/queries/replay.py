"""Restore a snapshot into a scratch environment for running jobs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.plans.load import bootstrap_warehouse
from tickflow.session import run_concurrently, configure_session, new_scratch_path
from tickflow.sources.catalog import derive_namespace
from tickflow.sources.curated_zone import CuratedZone
from tickflow.sources.folders import Folder
from tickflow.sources.raw_zone import Quarantine, RawZone
from tickflow.sources.snapshot import read_table
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming.job import StreamJob

# Incremental jobs are stopped and restarted at this timestamp. It is also the cutoff for model training data.
CUTOVER = datetime(2025, 1, 6, tzinfo=UTC)

_WAREHOUSE_TABLES = {
    "fact": "fact_prices",
    "staged": "staged_prices",
    "ledger": "load_ledger",
}


def split_into_batches(
    df: DataFrame, in_first_batch: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into two batches: rows where `in_first_batch` is true, and rows where it is false or null."""
    return df.filter(in_first_batch), df.filter(
        ~F.coalesce(in_first_batch, F.lit(False))
    )


def is_before_cutover(time_column: str) -> Column:
    """Return a predicate that is true when `time_column` is before `CUTOVER`."""
    return F.col(time_column) < CUTOVER


class SnapshotReplay:
    """A scratch environment whose zones start empty and can be populated with unmodified snapshot data."""

    def __init__(self, spark: SparkSession, snapshot: str):
        configure_session(spark)
        self.spark = spark
        self.snapshot = snapshot
        self.root = new_scratch_path(spark, "replay")
        self.inbox = f"{self.root}/inbox"
        self.raw = RawZone(spark, f"{self.root}/raw")
        self.quarantine = Quarantine(spark, f"{self.root}/quarantine")
        self.curated = CuratedZone(spark, f"{self.root}/curated")

    def table(self, name: str) -> DataFrame:
        """Read a table from the snapshot."""
        return read_table(self.spark, self.snapshot, name)

    def restore_raw(self) -> RawZone:
        """Append the snapshot's raw lines to the raw zone."""
        self.raw.append_lines(self.table("raw_ticks"))
        return self.raw

    def restore_curated(self) -> CuratedZone:
        """Restore the snapshot's curated ticks, preserving their original write timestamps."""
        self.curated.restore(self.table("curated_ticks"))
        return self.curated

    def publish_curated(self) -> DataFrame:
        """Publish the curated zone as a table in a dedicated namespace and read it through the catalog."""
        folder = Folder(self.spark, f"{self.root}/namespace")
        return self.spark.table(
            self.curated.publish(derive_namespace(folder), namespace_folder=folder)
        )

    def open_warehouse(self) -> Warehouse:
        """Open the warehouse as a newly started job would."""
        return Warehouse(self.spark, f"{self.root}/warehouse")

    def restore_warehouse(self, *roles: str) -> Warehouse:
        """Open the warehouse and populate the tables for the given roles: `fact`, `staged` or `ledger`."""
        warehouse = self.open_warehouse()
        bootstrap_warehouse(
            warehouse, **{role: self.table(_WAREHOUSE_TABLES[role]) for role in roles}
        )
        return warehouse

    def restore_for_load(self, *roles: str) -> tuple[CuratedZone, Warehouse]:
        """Run `restore_curated` and `restore_warehouse` concurrently."""
        curated, warehouse = run_concurrently(
            self.spark, self.restore_curated, lambda: self.restore_warehouse(*roles)
        )
        return curated, warehouse

    def stream(
        self, job: StreamJob, df: DataFrame, in_first_batch: Column
    ) -> DataFrame:
        """Replay `df` through a streaming job in two batches, restarting the job between them."""
        for batch_df in split_into_batches(df, in_first_batch):
            batch_df.write.mode("append").parquet(job.inbox)
            job.catch_up()
        return job.result()
