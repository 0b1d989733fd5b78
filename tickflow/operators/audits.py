"""Data quality and reconciliation checks for tick tables. Null equals null, and NaN equals NaN and sorts highest.

Comparisons first aggregate their input to counts per distinct row, so heavy duplication does not skew later stages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.days import collect_distinct_days, in_days, with_date_parts
from tickflow.functions.rules import has_key
from tickflow.functions.times import utc_date
from tickflow.schemas import TICK_COLUMNS, TICK_KEY


def _count_occurrences_by_side(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Count each distinct tick's occurrences in the two inputs, as columns `left` and `right`."""
    combined_df = left_df.select(
        *TICK_COLUMNS, F.lit(True).alias("is_left")
    ).unionByName(right_df.select(*TICK_COLUMNS, F.lit(False).alias("is_left")))
    is_left = F.col("is_left")
    return combined_df.groupBy(*TICK_COLUMNS).agg(
        F.count_if(is_left).alias("left"), F.count_if(~is_left).alias("right")
    )


def classify_upsert_changes(fact_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Classify each non-null key in `batch_df` by the effect an upsert would have: `insert`, `update` or `unchanged`."""
    keyed_batch_df = batch_df.filter(has_key())
    pruned_fact_df = with_date_parts(fact_df).filter(
        has_key() & in_days(collect_distinct_days(keyed_batch_df))
    )
    old_count = F.col("left")
    new_count = F.col("right")
    return (
        _count_occurrences_by_side(pruned_fact_df, keyed_batch_df)
        .groupBy(*TICK_KEY)
        .agg(
            F.when(F.sum(old_count) == 0, "insert")
            .when(F.every(old_count == new_count), "unchanged")
            .otherwise("update")
            .alias("change_type"),
            F.sum(old_count).alias("old_rows"),
            F.sum(new_count).alias("new_rows"),
            F.max(F.when(old_count > 0, F.col("price"))).alias("old_price"),
            F.max(F.when(new_count > 0, F.col("price"))).alias("new_price"),
        )
        .filter(F.col("new_rows") > 0)
    )


def reconcile(curated_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Count the fact table's missing and extra rows per day, relative to the curated zone."""
    count_diff = F.col("left") - F.col("right")
    return (
        _count_occurrences_by_side(curated_df, fact_df)
        .groupBy(utc_date("timestamp").alias("tick_date"))
        .agg(
            F.sum("left").alias("curated_rows"),
            F.sum("right").alias("fact_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("extra_rows"),
            F.every(count_diff == 0).alias("in_sync"),
        )
    )


def find_duplicate_keys(fact_df: DataFrame) -> DataFrame:
    """Return the non-null keys that occur more than once, flagging those with conflicting prices."""
    return (
        fact_df.filter(has_key())
        .groupBy(*TICK_COLUMNS)
        .count()
        .groupBy(*TICK_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("price").alias("distinct_prices"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            (F.count("price") > 1).alias("conflicting"),
        )
        .filter(F.col("row_count") > 1)
    )


def deduplicate_and_fix_dates(fact_df: DataFrame) -> DataFrame:
    """Deduplicate ticks and recompute their dates, counting `copies` and setting `date_repaired` if any was wrong."""
    date_parts = F.struct("year", "month", "day")
    corrected_df = with_date_parts(fact_df.withColumn("old_date", date_parts))
    deduped_df = corrected_df.groupBy(*TICK_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_or(F.col("old_date") != date_parts).alias("date_repaired"),
    )
    return with_date_parts(deduped_df).select(
        *TICK_COLUMNS, "year", "month", "day", "copies", "date_repaired"
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with the total `row_count` and the column's `null_count`, using a single scan."""
    row_count = F.count(F.lit(1))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - F.count(name)).alias("null_count"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
