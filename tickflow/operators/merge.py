"""Merge ticks on the (symbol, timestamp) key. Uniqueness is not enforced, so duplicates are preserved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.rules import has_key
from tickflow.operators.joins import join_per_key
from tickflow.schemas import TICK_COLUMNS, TICK_KEY


def select_non_null_keys(ticks_df: DataFrame) -> DataFrame:
    """Select the key columns of ticks whose symbol and timestamp are both non-null."""
    return ticks_df.select(*TICK_KEY).filter(has_key())


def anti_join_on_key(
    left_df: DataFrame, right_df: DataFrame, *, nulls_match: bool = False
) -> DataFrame:
    """Return the `left_df` rows whose key is not in `right_df`. Keys with nulls match only if `nulls_match` is set."""
    keys_df = (
        right_df.select(*TICK_KEY) if nulls_match else select_non_null_keys(right_df)
    )
    return join_per_key(left_df, keys_df.distinct(), TICK_KEY, "left_anti")


def find_changed_keys(fact_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the `batch_df` keys whose prices or per-price row counts differ from `fact_df`. Matching is null-safe.

    Each key includes its `fact_rows` and `batch_rows` counts and its maximum `price` in the batch.
    """
    combined_df = fact_df.select(*TICK_COLUMNS, F.lit(-1).alias("side")).union(
        batch_df.select(*TICK_COLUMNS, F.lit(1))
    )
    # Also hash zeros as strings, because 0.0 and -0.0 have the same hash as doubles.
    price_hash = F.xxhash64(
        "price", F.when(F.col("price") == 0, F.col("price").cast("string"))
    )
    checksum_diff = F.sum(price_hash.cast("decimal(20)") * F.col("side"))
    in_batch = F.col("side") > 0
    batch_rows = F.col("batch_rows")
    key_stats_df = combined_df.groupBy(*TICK_KEY).agg(
        F.count_if(~in_batch).alias("fact_rows"),
        F.count_if(in_batch).alias("batch_rows"),
        F.max(F.when(in_batch, F.col("price"))).alias("price"),
        checksum_diff.alias("surplus"),
    )
    is_changed = (batch_rows != F.col("fact_rows")) | (F.col("surplus") != 0)
    return key_stats_df.filter((batch_rows > 0) & is_changed).drop("surplus")


def upsert(
    fact_df: DataFrame, batch_df: DataFrame, *, nulls_match: bool = False
) -> DataFrame:
    """Return all `batch_df` rows, plus the `fact_df` rows whose key is not in the batch.

    Unless `nulls_match` is set, merging the same batch twice duplicates rows with a null key column.
    """
    unmatched_df = anti_join_on_key(fact_df, batch_df, nulls_match=nulls_match)
    return unmatched_df.select(*TICK_COLUMNS).unionByName(
        batch_df.select(*TICK_COLUMNS)
    )
