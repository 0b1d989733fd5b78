"""Null-safe joins that attach per-key data to rows whose join keys may be heavily skewed.

Adaptive query execution (AQE) alone cannot handle this. It measures skew in compressed bytes, and duplicate rows
compress to almost nothing, so it would leave millions of them in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.sampling import find_frequent_values
from tickflow.session import get_shuffle_partitions

_HOT_KEY_ROWS = 10_000
_MAX_BROADCAST_ROWS = 200_000


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the keys that are frequent enough to be worth salting."""
    return [
        key_hash
        for (key_hash,) in find_frequent_values(
            df.select(*keys), [F.xxhash64(*keys)], _HOT_KEY_ROWS
        )
    ]


def is_hot_key(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Return whether a row's key hash is in `hot`, the output of `find_hot_keys`."""
    return F.xxhash64(*keys).isin(*hot)


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join `df` to a lookup of any size with few rows per key, salting hot keys. Supports inner, left, semi and anti.

    Rows with a hot key are salted round-robin within each input partition, which spreads even identical rows.
    Partitions are sorted first so that salts are deterministic across task retries. Hot-key rows in `lookup_df` are
    replicated for every salt. Pass `hot` to reuse a `find_hot_keys` result and avoid one scan of the keys in `df`.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return _join_null_safe(df, lookup_df, keys, how)
    num_salts = F.when(
        is_hot_key(keys, hot), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    row_index = F.monotonically_increasing_id() + F.spark_partition_id()
    salted_df = df.sortWithinPartitions(F.xxhash64(*df.columns)).withColumn(
        "_salt", row_index % num_salts
    )
    # Align the join key types, because equal values of different types hash differently.
    aligned_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = aligned_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a narrow lookup table, falling back to `join_per_key` if its row count exceeds the limit."""
    if lookup_df.limit(_MAX_BROADCAST_ROWS + 1).count() > _MAX_BROADCAST_ROWS:
        return join_per_key(df, lookup_df, keys, how)
    return _join_null_safe(df, F.broadcast(lookup_df), keys, how)


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_joined_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())
