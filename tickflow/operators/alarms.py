"""Threshold alarms over job metrics. Periods are aligned to the Unix epoch and are start-inclusive."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import sums
from tickflow.functions.rules import is_finite
from tickflow.functions.times import add_seconds, time_bucket_index, period_start
from tickflow.operators.joins import join_lookup
from tickflow.operators.series import Series

# The standard alarm fires when a job's failed tasks sum to at least 1 within a 300-second period.
FAILURE_METRIC = "failed_tasks"
FAILURE_PERIOD_SECONDS = 300
FAILURE_THRESHOLD = 1

# A partial sum of metric points that can be merged in any order without loss of precision.
PARTIAL_SUM_SCHEMA = f"band INT, digits {sums.SUM_DECIMAL_TYPE}, point_count BIGINT"

_COMPARISONS = {
    ">=": operator.ge,
    ">": operator.gt,
    "<=": operator.le,
    "<": operator.lt,
}

_MIN_BLOCK_PERIODS = 4_096


def filter_valid_points(metrics_df: DataFrame) -> DataFrame:
    """Return the metric points with a non-null timestamp and a finite value."""
    return metrics_df.filter(F.col("timestamp").isNotNull() & is_finite("value"))


def filter_failure_points(metrics_df: DataFrame) -> DataFrame:
    """Return the valid points of the failed-tasks metric. Supports streaming DataFrames."""
    return (
        filter_valid_points(metrics_df)
        .filter(F.col("metric_name") == FAILURE_METRIC)
        .drop("metric_name")
    )


def to_partial_sums(points_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Convert each point to a partial sum (`PARTIAL_SUM_SCHEMA`) keyed by job, period start and `extra_keys`."""
    start = period_start("timestamp", FAILURE_PERIOD_SECONDS).alias("period_start")
    sum_cols = (
        sums.band("value").alias("band"),
        sums.digits("value").alias("digits"),
        F.lit(1).alias("point_count"),
    )
    return points_df.select(*extra_keys, "job_name", start, *sum_cols)


def aggregate_period_totals(partials_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate partial sums into `failed_tasks` and `point_count`, keeping merged `parts` for incremental updates."""
    group_keys = (*extra_keys, "job_name", "period_start")
    point_count = F.sum("point_count").alias("point_count")
    parts = F.collect_list(F.struct("band", "digits", "point_count"))
    bands_df = partials_df.groupBy(*group_keys, "band").agg(
        F.sum("digits").alias("digits"), point_count
    )
    return bands_df.groupBy(*group_keys).agg(
        sums.total(parts).alias("failed_tasks"), point_count, parts.alias("parts")
    )


def aggregate_failure_periods(
    points_df: DataFrame, prev_totals_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate failure points by period, merging in any previous totals. Independent of input order and batching."""
    partials_df = to_partial_sums(points_df)
    if prev_totals_df is not None:
        partials_df = partials_df.unionByName(
            prev_totals_df.select("job_name", "period_start", F.inline("parts"))
        )
    return aggregate_period_totals(partials_df)


def is_alarming() -> Column:
    """Return whether an `aggregate_failure_periods` row meets the alarm threshold."""
    return F.col("failed_tasks") >= FAILURE_THRESHOLD


def detect_failure_alarms(periods_df: DataFrame) -> DataFrame:
    """Return the `aggregate_failure_periods` rows that trigger the alarm, with their `period_end`."""
    period_end = add_seconds("period_start", FAILURE_PERIOD_SECONDS).alias("period_end")
    return periods_df.filter(is_alarming()).select(
        "job_name", "period_start", period_end, "failed_tasks", "point_count"
    )


def detect_failure_state_changes(metrics_df: DataFrame) -> DataFrame:
    """Return each job's state transitions between ALARM, OK and INSUFFICIENT_DATA (periods without points).

    Empty periods are never generated: a gap of any length yields one transition at its start and one at its end.
    """
    state = F.when(is_alarming(), "ALARM").otherwise("OK")
    states_df = aggregate_failure_periods(filter_failure_points(metrics_df)).select(
        "job_name", "period_start", state.alias("state")
    )
    series = Series(states_df, ["job_name"], ["period_start"])
    periods_df = series.with_neighbours(
        lambda w: {
            "earlier_state": F.lag("state").over(w),
            "earlier_end": add_seconds(
                F.lag("period_start").over(w), FAILURE_PERIOD_SECONDS
            ),
        }
    )
    lag_state = F.col("earlier_state")
    prev_state = F.when(
        F.col("earlier_end") < F.col("period_start"), "INSUFFICIENT_DATA"
    ).otherwise(lag_state)

    def build_change(start_col: str, old_state: Column, new_state: Column) -> Column:
        return F.struct(
            F.col(start_col).alias("period_start"),
            old_state.alias("old_state"),
            new_state.alias("new_state"),
        )

    changes = F.array(
        build_change("earlier_end", lag_state, prev_state),
        build_change("period_start", prev_state, F.col("state")),
    )
    return periods_df.select("job_name", F.inline(changes)).filter(
        ~F.col("old_state").eqNullSafe(F.col("new_state"))
    )


def evaluate_rules(metrics_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return, per rule and job, each period at which the consecutive breach count is at least `evaluation_periods`.

    A period breaches if the rule's statistic over its points satisfies the rule's threshold comparison.
    Periods without points never breach, and malformed rules never fire. All rules share one scan of the metrics.
    """
    valid_rules_df = rules_df.filter(
        (F.col("period_seconds") >= 1) & (F.col("evaluation_periods") >= 1)
    )
    band_sums = F.collect_list(F.struct("band", "digits"))
    statistics = {
        "sum": sums.total(band_sums),
        "avg": sums.total(band_sums, F.sum("count")),
        "min": F.min("min"),
        "max": F.max("max"),
        "count": F.sum("count"),
    }
    observed_value = F.coalesce(
        *(F.when(F.col("statistic") == name, expr) for name, expr in statistics.items())
    )
    is_breaching = F.coalesce(
        *(
            F.when(
                F.col("comparison") == op,
                compare(F.col("observed_value"), F.col("threshold")),
            )
            for op, compare in _COMPARISONS.items()
        )
    )
    period = time_bucket_index("timestamp", F.col("period_seconds")).alias("period")
    partial_aggs = [
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("value").alias("count"),
    ]
    breaches_df = (
        join_lookup(filter_valid_points(metrics_df), valid_rules_df, ["metric_name"])
        .groupBy(
            *rules_df.columns, "job_name", period, sums.band("value").alias("band")
        )
        .agg(F.sum(sums.digits("value")).alias("digits"), *partial_aggs)
        .groupBy(*rules_df.columns, "job_name", "period")
        .agg(observed_value.alias("observed_value"))
        .filter(is_breaching)
    )
    start = F.timestamp_seconds(F.col("period") * F.col("period_seconds")).alias(
        "period_start"
    )
    return _filter_consecutive_breaches(breaches_df).select(
        "rule_name", "job_name", start, "observed_value"
    )


def _filter_consecutive_breaches(breaches_df: DataFrame) -> DataFrame:
    """Keep periods with enough consecutive breaches, partitioning by block and replicating each block's lookback."""
    period = F.col("period")
    min_streak = F.col("evaluation_periods")
    block_size = F.greatest(min_streak, F.lit(_MIN_BLOCK_PERIODS))
    source_block = F.floor(period / block_size)
    last_block = F.floor((period + min_streak - 1) / block_size)
    block_window = Window.partitionBy("rule_name", "job_name", "block").orderBy(
        "period"
    )
    streak_start = F.max(
        F.when(~F.lag(period).over(block_window).eqNullSafe(period - 1), period)
    ).over(block_window)
    return (
        breaches_df.withColumn("block", F.explode(F.sequence(source_block, last_block)))
        .withColumn("series_length", period - streak_start + 1)
        .filter(
            (F.col("block") == source_block) & (F.col("series_length") >= min_streak)
        )
    )
