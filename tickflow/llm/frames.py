"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import new_scratch_path, get_shuffle_partitions, small_frame

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Favour write speed over compression ratio for short-lived files.
_FAST_WRITE_OPTIONS = {
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_ROWS_PER_SALT = 256
# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing = {column.lower() for df in dfs for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each write in the context finishes, instead of at garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back, so that it survives executor loss."""
    return _materialize_to([df], new_scratch_path(df.sparkSession, label))


def _materialize_to(dfs: Sequence[DataFrame], folder: str, **options: str) -> DataFrame:
    spark = dfs[0].sparkSession
    with freeing_shuffles(spark):
        for df in dfs:
            df.write.options(**options).parquet(
                folder, mode="append", compression="zstd"
            )
    return spark.read.schema(dfs[0].schema).parquet(folder)


@contextmanager
def stepping_stones(
    spark: SparkSession, label: str
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like `materialize` that writes temporary checkpoints.

    Each checkpoint goes to a new scratch directory, which is deleted once the next is written or the context exits.
    A checkpoint may be passed as several DataFrames. They are written sequentially, so that only one of them has
    shuffle files on disk at a time.
    """
    checkpoint_paths = []

    def prune_checkpoints(keep_last: int) -> None:
        while len(checkpoint_paths) > keep_last:
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_paths.pop(0))
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)

    def checkpoint(*dfs: DataFrame) -> DataFrame:
        checkpoint_paths.append(new_scratch_path(spark, label))
        materialized = _materialize_to(dfs, checkpoint_paths[-1], **_FAST_WRITE_OPTIONS)
        prune_checkpoints(1)
        return materialized

    try:
        yield checkpoint
    finally:
        prune_checkpoints(0)


def materialize_with_index(
    df: DataFrame, index_col: str, label: str, first: int = 0
) -> tuple[DataFrame, int]:
    """Materialize `df` with a consecutive index from `first`, in arbitrary order, and return it with its row count."""
    df = materialize(df.withColumn(index_col, F.monotonically_increasing_id()), label)
    partition_col, offset_col = (
        unique_column_name(column, df) for column in ("part", "shift")
    )
    df = df.withColumn(partition_col, F.shiftright(index_col, _ROW_BITS))
    sizes = dict(df.groupBy(partition_col).count().collect())
    starts = accumulate(sizes.values(), initial=first)
    offsets = [
        (partition, start - (partition << _ROW_BITS))
        for partition, start in zip(sizes, starts, strict=False)
    ]
    joined = df.join(
        F.broadcast(
            small_frame(
                df.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
            )
        ),
        partition_col,
    )
    return joined.withColumn(index_col, F.col(index_col) + F.col(offset_col)).drop(
        partition_col, offset_col
    ), sum(sizes.values())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `df`, whose join key may be skewed, to a lookup table with one row per key.

    Rows with a hot key are salted by `salt_by` and by their input partition, which splits up even identical rows.
    The key's row in `lookup` is replicated for each salt. With `n` shuffle partitions, only the `n` most frequent
    keys can exceed the average partition size, which bounds the list that is collected and broadcast.
    Counting the keys takes one extra pass over `df`.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    counts = df.groupBy(F.xxhash64(key)).agg(F.count("*").alias("rows"))
    hot_keys = (
        counts.filter(F.col("rows") > _ROWS_PER_SALT)
        .orderBy(F.desc("rows"))
        .take(num_partitions)
    )
    if not hot_keys:
        return df.join(lookup, key, how)

    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, df, lookup) for name in ("key_hash", "salts", "salt")
    )
    salt_counts = [
        (key_hash, min(num_partitions, ceil(count / _ROWS_PER_SALT)))
        for key_hash, count in hot_keys
    ]
    salts_by_key = F.broadcast(
        small_frame(spark, salt_counts, f"{hash_col} long, {num_salts_col} long")
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(salts_by_key, F.xxhash64(key) == F.col(hash_col), "left")
        return joined.withColumn(salt_col, salt).drop(hash_col, num_salts_col)

    num_salts = F.coalesce(num_salts_col, F.lit(1))
    # Align the join key types, because equal values of different types have different hashes.
    aligned_lookup = lookup.withColumn(key, F.col(key).cast(df.schema[key].dataType))
    replicated = with_salt(
        aligned_lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = with_salt(
        df, F.pmod(F.xxhash64(salt_by, F.spark_partition_id()), num_salts)
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)
