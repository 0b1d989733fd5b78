"""Inventory curated partitions and find those pending an incremental load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.days import day_key, partition_path
from tickflow.schemas import DATE_COLUMNS
from tickflow.session import materialize


def _fingerprint() -> Column:
    return F.bit_xor(F.xxhash64("file_name", "size")).alias("fingerprint")


def fingerprint_partitions(files: DataFrame) -> DataFrame:
    """Compute a fingerprint for each partition in a file listing to detect added, removed or resized files."""
    return (
        files.groupBy(*DATE_COLUMNS)
        .agg(_fingerprint())
        .select(partition_path().alias("partition_path"), "*")
    )


def build_partition_inventory(versions: DataFrame) -> DataFrame:
    """Return file and row counts, last write time, fingerprint and `is_latest` for each curated date partition."""
    files = versions.groupBy(*DATE_COLUMNS, "file_name").agg(
        F.count(F.lit(1)).alias("size"), F.max("written_at").alias("written_at")
    )
    partitions = files.groupBy(*DATE_COLUMNS).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size").alias("row_count"),
        F.max("written_at").alias("newest_written_at"),
        _fingerprint(),
    )
    partitions = materialize(partitions, "partitions")
    latest_key = (
        partitions.filter(F.col("year").isNotNull()).select(F.max(day_key())).scalar()
    )
    return partitions.select(
        partition_path().alias("partition_path"),
        *DATE_COLUMNS,
        "file_count",
        "row_count",
        "newest_written_at",
        day_key().eqNullSafe(latest_key).alias("is_latest"),
        "fingerprint",
    )


def get_latest_partition(partitions: DataFrame) -> DataFrame:
    """Return the partition with the latest date, if any. Dates compare numerically, so day 10 is later than day 9."""
    return (
        partitions.filter(F.col("year").isNotNull()).orderBy(day_key().desc()).limit(1)
    )


def find_pending_partitions(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find curated date partitions that are missing from the ledger (`new`) or have rows yet to load (`grown`).

    The ledger is joined on the exact partition path. `unseen_rows` counts the rows written after the last load.
    """
    writes = (
        versions.groupBy(*DATE_COLUMNS, "written_at")
        .count()
        .withColumn("partition_path", partition_path())
    )
    last_loads = ledger.groupBy("partition_path").agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    is_new = F.col("last_loaded_at").isNull()
    pending_count = F.when(
        is_new | (F.col("written_at") > F.col("last_loaded_at")), F.col("count")
    )
    return (
        writes.join(last_loads, "partition_path", "left")
        .groupBy(
            "partition_path",
            F.when(is_new, "new").otherwise("grown").alias("reason"),
            "last_loaded_at",
        )
        .agg(
            F.sum("count").alias("row_count"), F.sum(pending_count).alias("unseen_rows")
        )
        .filter(F.col("unseen_rows") > 0)
    )
