"""Test that time-sliced operators match a plain Python reference over the full series for any slice width."""

import operator
import random
import statistics
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at
from tickflow.functions.times import time_bucket_index
from tickflow.operators.order_statistics import exact_medians, with_global_rank
from tickflow.operators.series import SLICE_SETTING, Series


def _generate_series(seed: int, length: int) -> list[tuple]:
    rng = random.Random(seed)
    seconds = accumulate(
        rng.choice([0.5, 1, 1, 10, 60, 60, 600, 3600, 9000]) for _ in range(length)
    )
    return [
        (at(second=second), rng.choice([1.0, 1.0, 1.0, 2.0, float(rng.randrange(99))]))
        for second in seconds
    ]


SERIES = {
    "long": _generate_series(1, 300),
    "short": _generate_series(2, 3),
    "single": _generate_series(3, 1),
}


@pytest.fixture(
    params=[(1, False), (420, False), (3600, False), (3600, True), (10**9, False)],
    ids=str,
)
def sliced(request, frame, settings_changed):
    """Yield a Series with the given slice width, optionally marking every other slice as a burst (skewed)."""
    slice_seconds, has_bursts = request.param
    points = [(key, *point) for key, series in SERIES.items() for point in series]
    df = frame(points, "key STRING, time TIMESTAMP, value DOUBLE")
    slices = sorted(
        set(
            df.select(
                F.xxhash64("key"), time_bucket_index("time", slice_seconds)
            ).collect()
        )
    )
    with settings_changed({SLICE_SETTING: str(slice_seconds)}):
        yield Series(df, ["key"], ["time"], slices[::2] if has_bursts else ())


def test_skewed_slice_is_detected_and_split_across_tasks(spark, settings_changed):
    millis = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.col("id") * 1000)
    df = spark.range(300_000).select(
        F.lit("A").alias("key"), F.timestamp_millis(millis).alias("time")
    )
    series = Series(df, ["key"], ["time"]).with_bursts_of(df)
    assert len(series.bursts) == 1
    assert not series.with_bursts_of(df.withColumn("time", F.lit(at()))).bursts
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings_changed(shuffle_conf):
        running_df = series.with_running(F.max, F.col("time"), "latest")
        partition_sizes_df = running_df.groupBy(F.spark_partition_id()).agg(
            F.count("latest")
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 30_000


def test_neighbour_windows_span_slice_boundaries(sliced):
    def build_columns(window):
        return {"nearby": F.collect_list("value").over(window.rowsBetween(-3, 3))}

    expected = [
        (
            key,
            *point,
            [value for _, value in series[max(0, position - 3) : position + 4]],
        )
        for key, series in SERIES.items()
        for position, point in enumerate(series)
    ]
    assert_rows(sliced.with_neighbours(build_columns, reach=3), expected)


@pytest.mark.parametrize(
    ("aggregate", "combine"), [(F.max, max), (F.sum, operator.add)]
)
def test_running_aggregates(sliced, aggregate, combine):
    expected = [
        (key, *point, running_value)
        for key, series in SERIES.items()
        for point, running_value in zip(
            series, accumulate((value for _, value in series), combine), strict=True
        )
    ]
    assert_rows(sliced.with_running(aggregate, F.col("value"), "so_far"), expected)


@pytest.mark.parametrize("min_length", [1, 3])
def test_runs_group_consecutive_equal_values(sliced, min_length):
    expected = []
    for key, series in SERIES.items():
        groups = [
            list(points) for _, points in groupby(series, key=lambda point: point[1])
        ]
        for run, next_start in zip(
            groups, [*(group[0][0] for group in groups[1:]), None], strict=True
        ):
            if len(run) >= min_length:
                expected.append(
                    (
                        key,
                        run[0][0],
                        run[-1][0],
                        next_start,
                        len(run),
                        sum(value for _, value in run),
                    )
                )
    runs_df = sliced.runs("value", min_length, total=F.col("value"))
    assert_rows(
        runs_df.select(
            "key", "first.time", "last.time", "following.time", "length", "total"
        ),
        expected,
    )


@pytest.mark.parametrize("seconds", [60, 7200])
def test_trailing_statistics(sliced, seconds):
    expected = []
    for key, series in SERIES.items():
        for time, value in series:
            window = [
                sample
                for ts, sample in series
                if time - timedelta(seconds=seconds) < ts <= time
            ]
            expected.append(
                (key, time, value, len(window), sum(window), min(window), max(window))
            )
    assert_rows(sliced.trailing_statistics("value", seconds), expected)


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(frame, accuracy):
    rng = random.Random(accuracy)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in [*range(1, 41), 999, 20_000]
    }
    groups |= {None: [0.0] * 500 + [1.0] * 500, 0: [5.0] * 300, 50: [1e308] * 3}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = frame([*rows, (-1, None)], "group INT, value DOUBLE").repartition(7)
    expected = [(group, statistics.median(values)) for group, values in groups.items()]
    all_group_hashes = [
        row[0] for row in df.select(F.xxhash64("group")).distinct().collect()
    ]
    for sketched_groups in (all_group_hashes, None):
        assert_rows(
            exact_medians(df, ["group"], "value", "median", accuracy, sketched_groups),
            expected,
        )


def test_global_ranks_are_contiguous_across_range_partitions(frame, settings_changed):
    numbers = random.Random(1).sample(range(10**6), 500)
    with settings_changed({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_rank(
            frame([(number,) for number in numbers], "number INT"), ["number"], "rank"
        )
        assert_rows(ranked_df.select("rank", "number"), enumerate(sorted(numbers)))
