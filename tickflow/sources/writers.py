"""Helpers for sizing write tasks and safely writing to folders that already contain data."""

import secrets

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from tickflow.errors import ConfigurationError, DestinationNotEmptyError
from tickflow.functions.days import DAY_PARTITION_GLOB, day_key
from tickflow.schemas import DATE_COLUMNS
from tickflow.sources.folders import Folder


def observe_write_metrics(
    dated_rows: DataFrame, observation: Observation, *extra_metrics: Column
) -> DataFrame:
    """Attach an observation that records the row count (`rows`), distinct day keys (`days`) and any extra metrics."""
    return dated_rows.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(day_key()).alias("days"),
        *extra_metrics,
    )


def rebalance_by_day(dated_rows: DataFrame, observation: Observation) -> DataFrame:
    """Rebalance rows so that small days share a task and large ones are split, then apply `observe_write_metrics`.

    Spark sizes shuffle partitions in compressed bytes, and duplicate rows compress to almost nothing. Padding each
    row with eight random bytes bounds the rows per task. Observing the padding column prevents it from being pruned.
    """
    padded = dated_rows.withColumn(
        "_ballast", F.xxhash64(F.monotonically_increasing_id())
    )
    rebalanced = padded.hint("rebalance", *DATE_COLUMNS)
    return observe_write_metrics(
        rebalanced, observation, F.max("_ballast").alias("ballast")
    ).drop("_ballast")


def appending(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer for `rows` that does not commit files left by earlier jobs.

    Hadoop stages finished task output in a folder named after the application attempt ID, which is always 0
    under Spark, and commits everything in that folder. Without a unique attempt ID, an append would also commit
    the files of a killed job, so a rerun would produce duplicate rows.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


def replacing_partitions(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in `rows`."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def require_no_stream_log(folder: Folder) -> None:
    """Raise if the folder has a streaming file sink's metadata log, since Spark ignores files not listed in it."""
    if folder.contains("_spark_metadata"):
        raise ConfigurationError(
            f"{folder.path} belongs to a streaming file sink; copy its rows to a new folder"
        )


def require_no_partitions(folder: Folder) -> None:
    """Raise if the destination folder for a new table already contains day partitions."""
    if folder.glob(DAY_PARTITION_GLOB):
        raise DestinationNotEmptyError(f"{folder.path} already holds partitions")
