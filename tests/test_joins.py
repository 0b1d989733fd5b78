"""Tests for skew handling: a hot key with a third of all rows is distributed across tasks without changing results."""

from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows, at, rows_of
from tickflow.functions.times import add_seconds
from tickflow.operators import merge, providers, quality, revisions
from tickflow.operators.joins import find_hot_keys, join_lookup, join_per_key
from tickflow.operators.series import Series
from tickflow.schemas import TICK_KEY

NUM_ROWS = 150_000


@pytest.fixture(autouse=True)
def as_if_large(settings_changed):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    with settings_changed(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    ):
        yield


def make_skewed_df(spark, hot_key: int | None) -> DataFrame:
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 5000)
    return spark.range(0, NUM_ROWS, numPartitions=16).select(key.alias("key"))


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [None, 7, 8])
def test_salted_join_matches_unsalted_join(spark, frame, how, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = frame(
        [(None, "null"), (7, "first"), (7, "second"), (9, "cold"), (-1, "unused")],
        "key INT, label STRING",
    )
    assert len(find_hot_keys(df, ["key"])) == 1
    unsalted_df = df.join(
        lookup_df.withColumnRenamed("key", "other"),
        F.col("key").eqNullSafe(F.col("other")),
        how,
    )
    salted_df = join_per_key(df, lookup_df, ["key"], how)
    assert_rows(
        salted_df.groupBy(*salted_df.columns).count(),
        rows_of(unsalted_df.groupBy(*salted_df.columns).count()),
    )


def test_merge_and_quality_checks_avoid_skew_from_duplicate_ticks(spark):
    ticks_df = make_skewed_df(spark, 7).select(
        F.lit("A").alias("symbol"),
        F.lit(1.0).alias("price"),
        F.timestamp_seconds("key").alias("timestamp"),
    )
    other_symbols_df = ticks_df.withColumn("symbol", F.col("timestamp").cast("string"))
    for result_df in (
        merge.anti_join_on_key(ticks_df, other_symbols_df),
        quality.find_invalid_ticks(ticks_df),
    ):
        assert result_df.count() == NUM_ROWS
        assert max_partition_rows(result_df) < NUM_ROWS / 8


def test_consensus_is_exact_with_many_providers(spark):
    row_id = F.col("id")
    responses_df = spark.range(1, 40_001, numPartitions=8).withColumns(
        {
            "request_id": row_id,
            "source_id": row_id,
            "status": F.lit(200),
            "body": F.format_string('{"symbol":"A","price":%d}', row_id),
            "fetched_at": F.lit(at()),
        }
    )
    assert_rows(
        providers.compute_consensus_prices(responses_df),
        [("A", at(), 40_000, 20_000.5, 1.0, 40_000.0, 39_600)],
    )


def test_price_history_is_complete_for_hot_key(spark):
    row_id = F.col("id")
    versions_df = spark.range(0, 40_002, numPartitions=8).select(
        F.when(row_id < 40_000, "HOT").otherwise("COLD").alias("symbol"),
        (F.floor(row_id / 4) % 3).cast("double").alias("price"),
        F.lit(at()).alias("timestamp"),
        add_seconds(F.lit(at()), row_id * 7).alias("written_at"),
    )
    assert find_hot_keys(versions_df, TICK_KEY)
    starts = [at(second=28 * revision) for revision in range(10_000)]
    expected = [
        ("HOT", at(), n + 1, float(n % 3), *interval)
        for n, interval in enumerate(pairwise([*starts, None]))
    ]
    assert_rows(
        revisions.build_price_history(versions_df),
        [*expected, ("COLD", at(), 1, 1.0, at(second=280_000), None)],
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(5000, True), (300_000, False)])
def test_lookup_is_broadcast_only_when_small(spark, size, is_broadcast):
    joined_df = join_lookup(
        make_skewed_df(spark, 7), spark.range(size).toDF("key"), ["key"]
    )
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert joined_df.count() == NUM_ROWS
    assert max_partition_rows(joined_df) < NUM_ROWS / 8


def test_detects_all_hot_keys_and_bursts(spark):
    hour = F.col("id") % 200
    timestamp = F.timestamp_micros(hour * 3_600_000_000 + F.col("id"))
    df = spark.range(24_000_000).select(hour.alias("key"), timestamp.alias("time"))
    assert len(find_hot_keys(df, ["key"])) == 200
    single_key_df = df.withColumn("key", F.lit("A"))
    assert (
        len(
            Series(single_key_df, ["key"], ["time"])
            .with_bursts_of(single_key_df)
            .bursts
        )
        == 200
    )


def test_hot_key_in_single_input_partition_is_redistributed(spark):
    joined_df = join_per_key(
        make_skewed_df(spark, 7).coalesce(1), spark.range(5000).toDF("key"), ["key"]
    )
    assert (
        joined_df.count() == NUM_ROWS and max_partition_rows(joined_df) < NUM_ROWS / 8
    )


def test_requests_with_same_feed_and_timestamp_are_distributed_across_partitions(spark):
    status = F.when(F.col("id") % 5000 == 0, 200).otherwise(503)
    responses_df = spark.range(NUM_ROWS).withColumns(
        {
            "request_id": F.col("id"),
            "url": F.lit("feed"),
            "fetched_at": F.lit(at()),
            "status": status,
        }
    )
    series = Series(responses_df, ["url"], ["fetched_at", "request_id"]).with_bursts_of(
        responses_df
    )
    assert (
        max_partition_rows(
            series.with_running(F.max, F.col("id"), "highest").filter("highest >= 0")
        )
        < NUM_ROWS / 8
    )
    end_times = [*[at()] * (NUM_ROWS // 5000 - 1), None]
    expected = [
        (5000 * i + 1, "feed", at(), at(), 4999, 0, end_time)
        for i, end_time in enumerate(end_times)
    ]
    assert_rows(providers.detect_feed_outages(responses_df), expected)
