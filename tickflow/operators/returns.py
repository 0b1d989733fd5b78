"""Return and risk metrics computed from the valid, deduplicated ticks of a price table.

Windows partitioned only by symbol run on hourly or daily aggregates, so the date range bounds their size.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.times import HOUR_SECONDS, time_bucket_index, utc_date
from tickflow.operators.joins import join_lookup
from tickflow.operators.prices import (
    first_tick,
    last_tick,
    tick_series,
    filter_valid_rows,
    deduplicate_valid_ticks,
)
from tickflow.session import materialize


def compute_tick_returns(df: DataFrame) -> DataFrame:
    """Return each tick with the time of its symbol's previous tick (`previous_at`) and the `log_return` since then."""
    return tick_series(df).with_neighbours(
        lambda w: {
            "previous_at": F.lag("timestamp").over(w),
            "log_return": F.log(F.col("price") / F.lag("price").over(w)),
        }
    )


def compute_daily_returns(df: DataFrame) -> DataFrame:
    """Compute the closing price, close-to-close return and intraday realised volatility per symbol and day."""
    is_intraday = utc_date("previous_at") == utc_date("timestamp")
    daily_stats = (
        compute_tick_returns(df)
        .groupBy("symbol", utc_date("timestamp").alias("tick_date"))
        .agg(
            F.max_by("price", "timestamp").alias("close_price"),
            F.sqrt(
                F.sum(F.when(is_intraday, F.col("log_return") * F.col("log_return")))
            ).alias("realized_volatility"),
        )
    )
    daily_window = Window.partitionBy("symbol").orderBy("tick_date")
    return daily_stats.select(
        "symbol",
        "tick_date",
        "close_price",
        F.lag("tick_date").over(daily_window).alias("previous_date"),
        (F.col("close_price") / F.lag("close_price").over(daily_window) - 1).alias(
            "daily_return"
        ),
        "realized_volatility",
    )


def rank_top_movers(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's `top_n` gainers and `top_n` losers by open-to-close return.

    Spark applies the top-N limit within each task before shuffling for the ranking window.
    """
    ratio = F.col("price_ratio")
    daily_moves = (
        filter_valid_rows(df)
        .groupBy(utc_date("timestamp").alias("tick_date"), "symbol")
        .agg(
            first_tick()["price"].alias("open_price"),
            last_tick()["price"].alias("close_price"),
        )
        .withColumn("price_ratio", F.col("close_price") / F.col("open_price"))
        .filter(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
    )
    rank_window = Window.partitionBy("tick_date", "direction").orderBy(
        F.when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    return (
        daily_moves.withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= top_n)
        .select(
            "tick_date",
            "direction",
            "mover_rank",
            "symbol",
            "open_price",
            "close_price",
            "price_ratio",
        )
    )


def compute_max_drawdown(df: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time at which the price first recovered to the peak.

    Each series is split into drawdown periods, each starting with a tick at or above all earlier prices. The start
    of the next period is the recovery time, so no second pass over the ticks is needed.
    """
    series = tick_series(df)
    ticks = series.with_running(F.max, F.struct("price", "timestamp"), "peak")
    ratio = (F.col("price") / F.col("peak.price")).alias("ratio")
    drawdown_periods = ticks.groupBy(
        "symbol",
        F.col("peak.price").alias("peak_price"),
        F.col("peak.timestamp").alias("started_at"),
    ).agg(F.min(F.struct(ratio, "timestamp", "price")).alias("trough"))
    peaks = (
        replace(series, rows=drawdown_periods, order=["started_at"])
        .with_neighbours(lambda w: {"ended_at": F.lead("started_at").over(w)})
        .groupBy("symbol", "peak_price")
        .agg(
            F.min("started_at").alias("peak_at"),
            F.min(F.struct("trough.*", "ended_at")).alias("fall"),
        )
    )
    max_drawdowns = peaks.groupBy("symbol").agg(
        F.min(F.struct("fall.*", "peak_at", "peak_price")).alias("fall")
    )
    return max_drawdowns.select(
        "symbol",
        "fall.peak_at",
        "fall.peak_price",
        F.col("fall.timestamp").alias("trough_at"),
        F.col("fall.price").alias("trough_price"),
        (1 - F.col("fall.ratio")).alias("drawdown"),
        F.when(F.col("fall.ratio") < 1, F.col("fall.ended_at")).alias("recovered_at"),
    )


def compute_market_beta(df: DataFrame, min_hours: int = 3) -> DataFrame:
    """Compute beta and correlation of each symbol's hourly log returns against the symbol with the most ticks."""
    hourly_window = Window.partitionBy("symbol").orderBy("hour")
    is_consecutive_hour = F.lag("hour").over(hourly_window) == F.col("hour") - 1
    hourly_stats = materialize(
        deduplicate_valid_ticks(df)
        .groupBy("symbol", time_bucket_index("timestamp", HOUR_SECONDS).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.max_by("price", "timestamp").alias("close"),
        )
        .withColumn(
            "own",
            F.when(
                is_consecutive_hour,
                F.log(F.col("close") / F.lag("close").over(hourly_window)),
            ),
        )
        .drop("close"),
        "hourly-returns",
    )
    tick_counts = hourly_stats.groupBy("symbol").agg(F.sum("ticks").alias("ticks"))
    benchmark_symbol = (
        tick_counts.orderBy(F.desc("ticks"), "symbol")
        .limit(1)
        .select("symbol")
        .scalar()
    )
    returns = hourly_stats.filter(F.col("own").isNotNull())
    benchmark = returns.filter(F.col("symbol") == benchmark_symbol).select(
        "hour", F.col("symbol").alias("benchmark_symbol"), F.col("own").alias("market")
    )

    def has_variance(column: str) -> Column:
        """Compare min and max, since floating-point error can give a constant column a small nonzero variance."""
        return F.min(column) < F.max(column)

    covariance = F.covar_pop("own", "market")
    return (
        join_lookup(returns, benchmark, ["hour"])
        .groupBy("symbol", "benchmark_symbol")
        .agg(
            F.count(F.lit(1)).alias("hour_count"),
            F.when(
                has_variance("market"), F.try_divide(covariance, F.var_pop("market"))
            ).alias("beta"),
            F.when(
                has_variance("market") & has_variance("own"),
                F.try_divide(covariance, F.stddev_pop("market") * F.stddev_pop("own")),
            ).alias("correlation"),
        )
        .filter(F.col("hour_count") >= min_hours)
    )
