"""Price series operators: latest prices, OHLC bars, rollups, resampling and averages.

Results are based on valid, deduplicated ticks, as defined by `deduplicate_valid_ticks`. Dates are always derived
from the timestamp in UTC, never from stored date columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.rules import has_key, has_valid_price
from tickflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    add_seconds,
    period_start,
    seconds_between,
    utc_date,
)
from tickflow.operators.series import Series
from tickflow.schemas import POLL_SECONDS, TICK_KEY


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a symbol, a timestamp and a finite positive price. Duplicate keys are not removed."""
    return df.filter(has_key() & has_valid_price())


def deduplicate_valid_ticks(df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by tick key, keeping the highest price."""
    return filter_valid_rows(df).groupBy(*TICK_KEY).agg(F.max("price").alias("price"))


def tick_series(df: DataFrame) -> Series:
    """Build a per-symbol time series of valid, deduplicated ticks."""
    return Series(
        deduplicate_valid_ticks(df), ["symbol"], ["timestamp"]
    ).with_bursts_of(df)


def last_tick() -> Column:
    """Aggregate valid rows to the latest tick's `timestamp` and `price`, avoiding a deduplication shuffle."""
    return F.max(F.struct("timestamp", "price"))


def first_tick() -> Column:
    """Aggregate valid rows to the earliest tick's `timestamp` and `price`, avoiding a deduplication shuffle."""
    return F.min(
        F.struct("timestamp", (-F.col("price")).alias("highest_first"), "price")
    ).dropFields("highest_first")


def get_latest_ticks(df: DataFrame) -> DataFrame:
    """Return the latest tick for each symbol."""
    latest = filter_valid_rows(df).groupBy("symbol").agg(last_tick().alias("tick"))
    return latest.select("symbol", "tick.price", "tick.timestamp")


def get_latest_prices(
    df: DataFrame, stale_seconds: int = 3 * POLL_SECONDS
) -> DataFrame:
    """Return each symbol's latest tick with its age relative to the latest tick overall and a staleness flag."""
    latest = get_latest_ticks(df)
    with_age = latest.withColumn(
        "age_seconds",
        seconds_between("timestamp", latest.select(F.max("timestamp")).scalar()),
    )
    return with_age.withColumn("is_stale", F.col("age_seconds") > stale_seconds)


def compute_daily_bars(df: DataFrame) -> DataFrame:
    """Compute OHLC prices and the tick count per symbol and day."""
    return (
        deduplicate_valid_ticks(df)
        .groupBy("symbol", utc_date("timestamp").alias("tick_date"))
        .agg(
            F.min_by("price", "timestamp").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "timestamp").alias("close_price"),
            F.count(F.lit(1)).alias("tick_count"),
        )
    )


def compute_calendar_rollup(df: DataFrame) -> DataFrame:
    """Compute each symbol's tick count and low, high and mean price at day, month, year and all-time grain.

    Ticks are pre-aggregated by day, so only daily totals are exploded into the four grains.
    """
    daily_totals = (
        deduplicate_valid_ticks(df)
        .groupBy("symbol", utc_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum("price").alias("total"),
        )
    )
    day = F.col("date").cast("string")
    labels = {
        "day": day,
        "month": F.substring_index(day, "-", 2),
        "year": F.substring_index(day, "-", 1),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), label.alias("period_label"))
        for grain, label in (labels | {"all": F.lit("all")}).items()
    ]
    return (
        daily_totals.select("*", F.inline(F.array(*grains)))
        .groupBy("symbol", "grain", "period_label")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.min("low").alias("low_price"),
            F.max("high").alias("high_price"),
            (F.sum("total") / F.sum("ticks")).alias("mean_price"),
        )
    )


def resample_prices(
    df: DataFrame,
    step_seconds: int = POLL_SECONDS,
    fill_limit_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Resample each symbol to multiples of `step_seconds`, forward-filling prices under `fill_limit_seconds` old.

    `is_carried` marks grid times at which the price is at least one step old.
    """
    tick_micros = F.unix_micros("timestamp")
    step_micros = step_seconds * MICROS_PER_SECOND
    latest_per_step = (
        filter_valid_rows(df)
        .groupBy(
            (tick_micros + F.pmod(-tick_micros, F.lit(step_micros))).alias("due"),
            "symbol",
        )
        .agg(last_tick().alias("tick"))
        .select("symbol", "due", "tick.*")
    )
    intervals = Series(latest_per_step, ["symbol"], ["timestamp"]).with_neighbours(
        lambda w: {"next_due": F.lead("due").over(w)}
    )
    fill_end = (
        F.least("next_due", tick_micros + fill_limit_seconds * MICROS_PER_SECOND) - 1
    )
    grid = intervals.withColumn(
        "due",
        F.explode(
            F.when(
                F.col("due") <= fill_end,
                F.sequence("due", fill_end, F.lit(step_micros)),
            )
        ),
    )
    return grid.select(
        "symbol",
        F.timestamp_micros("due").alias("grid_time"),
        "price",
        F.col("timestamp").alias("observed_at"),
        (F.col("due") - tick_micros >= step_micros).alias("is_carried"),
    )


def compute_time_weighted_average(
    df: DataFrame, max_age_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) for each symbol.

    A price is valid until the next tick, for at most `max_age_seconds`. Validity intervals are split at midnight.
    """
    ticks = tick_series(df).with_neighbours(
        lambda w: {"next_at": F.lead("timestamp").over(w)}
    )
    start = F.unix_micros("timestamp")
    end = F.unix_micros(F.least("next_at", add_seconds("timestamp", max_age_seconds)))
    day_micros = DAY_SECONDS * MICROS_PER_SECOND
    day_starts = F.sequence(
        F.unix_micros(period_start("timestamp", DAY_SECONDS)),
        end - 1,
        F.lit(day_micros),
    )
    duration_micros = F.least(end, F.col("midnight") + day_micros) - F.greatest(
        start, "midnight"
    )
    return (
        ticks.withColumn("midnight", F.explode(day_starts))
        .groupBy("symbol", utc_date(F.timestamp_micros("midnight")).alias("price_date"))
        .agg(
            (F.sum(duration_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            F.sum(F.col("price") * (duration_micros / MICROS_PER_SECOND)).alias(
                "weighted_price"
            ),
        )
        .withColumn(
            "weighted_price", F.col("weighted_price") / F.col("covered_seconds")
        )
    )


def compute_moving_average(
    df: DataFrame, window_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return each tick with its symbol's rolling count, mean, low and high over the trailing `window_seconds`."""
    rolling_stats = tick_series(df).trailing_statistics("price", window_seconds)
    return rolling_stats.select(
        "symbol",
        "timestamp",
        "price",
        F.col("count").alias("window_ticks"),
        (F.col("sum") / F.col("count")).alias("mean_price"),
        F.col("min").alias("low_price"),
        F.col("max").alias("high_price"),
    )
