"""Fact table analytics. Ticks are deduplicated to the highest finite positive price per (symbol, timestamp)."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import prices, returns
from tickflow.operators.cross_rates import compute_asset_values
from tickflow.queries import shared_sql as sql
from tickflow.sources.snapshot import read_table

SETTLEMENT_ASSET = "ZUQAX"

_DATED_TICKS_CTES = f"{sql.TICKS_CTE}, dated AS (SELECT *, {sql.utc_date('timestamp')} AS tick_date FROM ticks)"


def latest_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each symbol's latest price and its age, flagged as stale if more than three polling intervals old."""
    return prices.get_latest_prices(read_table(spark, snapshot, "fact_prices"))


LATEST_PRICES_SQL = f"""
    WITH {sql.TICKS_CTE}
    SELECT symbol, price, timestamp, {sql.seconds_between("timestamp", "max(timestamp) OVER ()")} AS age_seconds,
        age_seconds > 900 AS is_stale
    FROM ticks QUALIFY timestamp = max(timestamp) OVER (PARTITION BY symbol)"""


def calendar_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up each symbol's prices by day, month, year and all time into a single table."""
    return prices.compute_calendar_rollup(read_table(spark, snapshot, "fact_prices"))


CALENDAR_ROLLUP_SQL = f"""
    WITH {_DATED_TICKS_CTES}
    SELECT symbol, grain, period_label, count(*) AS tick_count, min(price) AS low_price, max(price) AS high_price,
        avg(price) AS mean_price
    FROM (
        SELECT symbol, price, unnest(['day', 'month', 'year', 'all']) AS grain,
            unnest([strftime(tick_date, '%Y-%m-%d'), strftime(tick_date, '%Y-%m'), strftime(tick_date, '%Y'), 'all'])
                AS period_label
        FROM dated)
    GROUP BY ALL"""


def five_minute_grid(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resample each symbol's prices to a five-minute grid, forward-filling prices less than an hour old."""
    return prices.resample_prices(read_table(spark, snapshot, "fact_prices"))


FIVE_MINUTE_GRID_SQL = f"""
    WITH {sql.TICKS_CTE},
    reach AS (
        SELECT *, {sql.period_start("timestamp", 300)} + to_seconds(300 * unnest(range(13))) AS grid_time FROM ticks)
    SELECT symbol, grid_time, arg_max(price, timestamp) AS price, max(timestamp) AS observed_at,
        {sql.seconds_between("max(timestamp)", "grid_time")} >= 300 AS is_carried
    FROM reach WHERE timestamp <= grid_time AND {sql.seconds_between("timestamp", "grid_time")} < 3600
    GROUP BY symbol, grid_time"""


def time_weighted_average(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each symbol's daily time-weighted average price (TWAP), which is robust to irregular polling."""
    return prices.compute_time_weighted_average(
        read_table(spark, snapshot, "fact_prices")
    )


TIME_WEIGHTED_AVERAGE_SQL = f"""
    WITH {_DATED_TICKS_CTES},
    holds AS (
        SELECT *, epoch_us(CAST(tick_date + 1 AS TIMESTAMP)) - epoch_us(timestamp) AS left_in_day,
            least(epoch_us(lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp)) - epoch_us(timestamp),
                3600000000) AS hold
        FROM dated),
    pieces AS (
        SELECT symbol, price, tick_date AS price_date, least(hold, left_in_day) AS held FROM holds
        UNION ALL SELECT symbol, price, tick_date + 1, hold - left_in_day FROM holds WHERE hold > left_in_day)
    SELECT symbol, price_date, sum(held) / 1e6 AS covered_seconds, sum(price * held) / sum(held) AS weighted_price
    FROM pieces GROUP BY ALL"""


def moving_average(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each tick with its symbol's trailing 24-hour mean, low and high."""
    return prices.compute_moving_average(read_table(spark, snapshot, "fact_prices"))


MOVING_AVERAGE_SQL = f"""
    WITH {sql.TICKS_CTE}
    SELECT symbol, timestamp, price, count(*) OVER last_day AS window_ticks, avg(price) OVER last_day AS mean_price,
        min(price) OVER last_day AS low_price, max(price) OVER last_day AS high_price
    FROM ticks WINDOW last_day AS (PARTITION BY symbol ORDER BY epoch_us(timestamp) RANGE 86399999999 PRECEDING)"""


def daily_returns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each symbol's daily close, close-to-close return and realised volatility."""
    return returns.compute_daily_returns(read_table(spark, snapshot, "fact_prices"))


DAILY_RETURNS_SQL = f"""
    WITH {_DATED_TICKS_CTES},
    steps AS (
        SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, tick_date ORDER BY timestamp)) AS step FROM dated),
    days AS (
        SELECT symbol, tick_date, arg_max(price, timestamp) AS close_price, sqrt(sum(step * step)) AS volatility
        FROM steps GROUP BY ALL)
    SELECT symbol, tick_date, close_price, lag(tick_date) OVER by_day AS previous_date,
        close_price / lag(close_price) OVER by_day - 1 AS daily_return, volatility AS realized_volatility
    FROM days WINDOW by_day AS (PARTITION BY symbol ORDER BY tick_date)"""


def top_movers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank the top ten gainers and top ten losers for each day."""
    return returns.rank_top_movers(read_table(spark, snapshot, "fact_prices"))


TOP_MOVERS_SQL = f"""
    WITH {_DATED_TICKS_CTES},
    moves AS (
        SELECT tick_date, symbol, arg_min(price, timestamp) AS open_price, arg_max(price, timestamp) AS close_price,
            close_price / open_price AS price_ratio
        FROM dated GROUP BY tick_date, symbol),
    ranked AS (
        SELECT 'up' AS direction, row_number() OVER (PARTITION BY tick_date ORDER BY price_ratio DESC, symbol) AS n, *
        FROM moves WHERE price_ratio > 1
        UNION ALL SELECT 'down', row_number() OVER (PARTITION BY tick_date ORDER BY price_ratio, symbol), *
        FROM moves WHERE price_ratio < 1)
    SELECT tick_date, direction, CAST(n AS INTEGER) AS mover_rank, symbol, open_price, close_price, price_ratio
    FROM ranked WHERE n <= 10"""


def max_drawdown(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown and its recovery timestamp."""
    return returns.compute_max_drawdown(read_table(spark, snapshot, "fact_prices"))


MAX_DRAWDOWN_SQL = f"""
    WITH {sql.TICKS_CTE},
    troughs AS (
        FROM (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY timestamp) AS peak FROM ticks)
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak, timestamp) = 1)
    SELECT symbol, min(t.timestamp) FILTER (t.price = peak) AS peak_at, peak AS peak_price,
        low.timestamp AS trough_at, low.price AS trough_price, 1 - low.price / peak AS drawdown,
        min(t.timestamp) FILTER (low.price < peak AND t.timestamp > low.timestamp AND t.price >= peak) AS recovered_at
    FROM troughs low JOIN ticks t USING (symbol) GROUP BY symbol, peak, low.timestamp, low.price"""


def market_beta(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the beta and correlation of each symbol's hourly returns against the most quoted symbol."""
    return returns.compute_market_beta(read_table(spark, snapshot, "fact_prices"))


MARKET_BETA_SQL = f"""
    WITH {sql.TICKS_CTE},
    closes AS (
        SELECT symbol, epoch({sql.period_start("timestamp", 3600)}) AS hour, arg_max(price, timestamp) AS close
        FROM ticks GROUP BY ALL),
    steps AS (
        SELECT a.symbol, a.hour, ln(a.close / b.close) AS step
        FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.hour = b.hour + 3600)
    SELECT own.symbol, market.symbol AS benchmark_symbol, count(*) AS hour_count,
        covar_pop(own.step, market.step) / nullif(var_pop(market.step), 0) AS beta,
        CASE WHEN var_pop(own.step) > 0 AND var_pop(market.step) > 0 THEN corr(own.step, market.step) END AS correlation
    FROM steps own JOIN steps market USING (hour)
    WHERE market.symbol = (SELECT symbol FROM ticks GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
    GROUP BY ALL HAVING count(*) >= 3"""


def cross_rates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each asset's value in `SETTLEMENT_ASSET` using the shortest path through quoted pairs."""
    return compute_asset_values(
        read_table(spark, snapshot, "fact_prices"), SETTLEMENT_ASSET
    )


CROSS_RATES_SQL = f"""
    WITH RECURSIVE {sql.TICKS_CTE},
    pairs AS (
        SELECT split_part(symbol, '-', 1) AS base, split_part(symbol, '-', 2) AS quote,
            arg_max(price, timestamp) AS rate
        FROM ticks WHERE regexp_full_match(symbol, '[^-]+-[^-]+') GROUP BY ALL),
    valued(asset, hops, via_asset, unit_value) USING KEY (asset) AS (
        SELECT '{SETTLEMENT_ASSET}', 0, CAST(NULL AS VARCHAR), CAST(1 AS DOUBLE)
        UNION ALL
        SELECT base, min(hops) + 1, min(quote), arg_min(rate * unit_value, quote)
        FROM pairs JOIN valued ON quote = asset
        WHERE base NOT IN (SELECT asset FROM recurring.valued) GROUP BY base)
    FROM valued"""
