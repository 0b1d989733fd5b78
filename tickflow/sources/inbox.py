"""Streaming file sources for inbox folders."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.sources.folders import Folder

BATCH_BYTES_SETTING = "spark.tickflow.maxBytesPerBatch"


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum batch size in bytes. Backlogs are split so that a failure reprocesses only one batch."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(2**40)))


def read_inbox(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, using an explicit schema."""
    Folder(spark, path).create()
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=get_max_batch_bytes(spark),
        # By default, Spark skips files over a week older than the newest one, such as those restored from an archive.
        maxFileAge="36500d",
    )
    return reader.schema(schema).parquet(path)
