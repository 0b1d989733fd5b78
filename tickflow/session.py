"""Spark session configuration, scratch storage and concurrent job submission."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow.errors import ConfigurationError

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every cycle and micro-batch uses the same few hundred generated classes. By default, Spark caches only 100
    # and recompiles them for the class loader of each session cloned by a stream or a cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Small writes are dominated by opening one file per day, so parallelize them across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
_REQUIRED_SETTINGS = {
    # The default, INT96, has no Parquet statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects may contain duplicate keys, in which case the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tickflow")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_DEFAULT_SETTINGS, **_REQUIRED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_session(spark: SparkSession) -> None:
    """Apply the two required session settings, which Spark does not expose as per-query options."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's checkpoint directory, accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tickflow/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back to truncate lineage and survive executor loss."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Spark recomputes cached partitions if an executor is lost."""
    # Temporarily let AQE coalesce small partitions in the cached plan, as it does for uncached results.
    conf = rows.sparkSession.conf
    key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with _settings_lock:
        original_value = conf.get(key)
        conf.set(key, "true")
        try:
            rows.persist()
        finally:
            conf.set(key, original_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def small_frame(
    spark: SparkSession, records: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
