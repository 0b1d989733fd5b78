"""Data quality checks for invalid, missing and anomalous ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import quality
from tickflow.plans.quality_gate import QualityGate
from tickflow.queries import shared_sql as sql
from tickflow.session import new_scratch_path
from tickflow.sources.snapshot import read_table


def tick_quality_gate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate curated ticks by day, quarantine invalid rows, and return the stored quality report."""
    gate = QualityGate(spark, new_scratch_path(spark, "quality-gate"))
    gate.check(read_table(spark, snapshot, "curated_ticks"))
    return gate.report.rows()


TICK_QUALITY_GATE_SQL = f"""
    WITH faults AS (
        SELECT {sql.utc_date("timestamp")} AS tick_date,
            coalesce(length(symbol) NOT BETWEEN 1 AND 20 OR symbol LIKE ' %' OR symbol LIKE '% ', true) AS bad_symbol,
            NOT (isfinite(price) AND price > 0) AS bad_price,
            {sql.HAS_KEY} AND count(*) OVER (PARTITION BY symbol, timestamp) > 1 AS repeated_key
        FROM curated_ticks)
    SELECT tick_date, count(*) AS row_count, count(*) FILTER (bad_symbol) AS bad_symbol_rows,
        count(*) FILTER (bad_price) AS bad_price_rows, count(*) FILTER (repeated_key) AS repeated_key_rows,
        count(*) FILTER (bad_symbol OR bad_price OR repeated_key) AS flagged_rows,
        tick_date IS NOT NULL AND flagged_rows * 20 <= row_count AS passed
    FROM faults GROUP BY tick_date"""


def preload_jump_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """As-of join each staged price to the latest earlier fact price and flag changes of more than 10%."""
    return quality.flag_price_jumps(
        read_table(spark, snapshot, "staged_prices"),
        read_table(spark, snapshot, "fact_prices"),
    )


PRELOAD_JUMP_CHECK_SQL = f"""
    WITH {sql.TICKS_CTE}
    SELECT s.symbol, s.price, s.timestamp, t.timestamp AS prior_timestamp, t.price AS prior_price,
        s.price / t.price AS price_ratio, coalesce(price_ratio > 1.1 OR price_ratio < 0.9, false) AS is_jump
    FROM (FROM staged_prices WHERE {sql.IS_VALID_TICK}) s
    ASOF LEFT JOIN ticks t ON s.symbol = t.symbol AND s.timestamp > t.timestamp"""


def poll_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect gaps to backfill in each symbol's five-minute series."""
    return quality.detect_poll_gaps(read_table(spark, snapshot, "fact_prices"))


POLL_GAPS_SQL = f"""
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start) + 150000000) // 300000000 - 1 AS missed_polls
    FROM (
        SELECT symbol, lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS gap_start, timestamp AS gap_end
        FROM fact_prices WHERE {sql.HAS_KEY})
    WHERE {sql.seconds_between("gap_start", "gap_end")} > 450"""


def daily_completeness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute fact table completeness per symbol against 288 expected daily polls, including days with no data."""
    return quality.compute_daily_completeness(
        read_table(spark, snapshot, "fact_prices")
    )


DAILY_COMPLETENESS_SQL = f"""
    WITH polls AS (
        SELECT symbol, {sql.utc_date("timestamp")} AS tick_date, {sql.period_start("timestamp", 300)} AS slot
        FROM fact_prices WHERE {sql.HAS_KEY} AND price IS NOT NULL),
    calendar AS (
        SELECT symbol, first + CAST(unnest(range(last - first + 1)) AS INTEGER) AS tick_date
        FROM (SELECT symbol, min(tick_date) AS first, max(tick_date) AS last FROM polls GROUP BY ALL))
    SELECT symbol, tick_date, count(slot) AS tick_count, CAST(count(DISTINCT slot) AS INTEGER) AS filled_slots,
        count(DISTINCT slot) / 288 AS completeness
    FROM calendar LEFT JOIN polls USING (symbol, tick_date) GROUP BY ALL"""


def frozen_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect six or more consecutive ticks of a symbol at the same price, which may indicate a stale provider."""
    return quality.detect_frozen_prices(read_table(spark, snapshot, "fact_prices"))


FROZEN_PRICES_SQL = f"""
    WITH {sql.TICKS_CTE}
    SELECT symbol, min(timestamp) AS first_at, max(timestamp) AS last_at, price, count(*) AS tick_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp)
            - row_number() OVER (PARTITION BY symbol, price ORDER BY timestamp) AS stretch
        FROM ticks)
    GROUP BY symbol, price, stretch HAVING count(*) >= 6"""


def price_spikes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect ticks whose price deviates by more than 20% from the centred rolling median."""
    return quality.detect_price_spikes(read_table(spark, snapshot, "fact_prices"))


PRICE_SPIKES_SQL = f"""
    WITH {sql.TICKS_CTE}
    SELECT symbol, timestamp, price, median(price) OVER nearby AS local_median, price / local_median AS price_ratio
    FROM ticks WINDOW nearby AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
    QUALIFY count(*) OVER nearby >= 3 AND (price_ratio > 1.2 OR price_ratio < 0.8)"""
