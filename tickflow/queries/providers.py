"""Provider and feed health queries over the quote response log."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import providers
from tickflow.queries import shared_sql as sql
from tickflow.sources.snapshot import read_table

_DISTINCT_REQUESTS_SQL = "(SELECT DISTINCT * FROM quote_responses)"


def payload_schema_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile each provider's payload fields and types, with first and last seen times, to detect schema drift."""
    return providers.profile_payload_fields(
        read_table(spark, snapshot, "quote_responses")
    )


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
    WITH {sql.validation_ctes(_DISTINCT_REQUESTS_SQL)}
    SELECT source_id, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(field.type) END AS json_type,
        count(*) AS response_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM (FROM documents WHERE status < 400 AND json_type(document) = 'OBJECT'), json_each(document) AS field
    GROUP BY ALL"""


def cross_source_consensus(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the median price across providers and count outlier providers per symbol and polling period."""
    return providers.compute_consensus_prices(
        read_table(spark, snapshot, "quote_responses")
    )


CROSS_SOURCE_CONSENSUS_SQL = f"""
    WITH {sql.validation_ctes("quote_responses")},
    latest AS (
        SELECT symbol, {sql.period_start("fetched_at", 300)} AS period_start, price FROM judged
        WHERE reason IS NULL AND json_type(document, '$.symbol') = 'VARCHAR' AND {sql.IS_VALID_TICK}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY symbol, period_start, source_id ORDER BY fetched_at DESC, request_id DESC))
    SELECT symbol, period_start, CAST(count(*) AS INTEGER) AS source_count, consensus_price,
        min(price) AS low_price, max(price) AS high_price,
        CAST(count(*) FILTER (abs(price - consensus_price) > 0.01 * consensus_price) AS INTEGER) AS outlier_sources
    FROM (SELECT *, median(price) OVER (PARTITION BY symbol, period_start) AS consensus_price FROM latest)
    GROUP BY symbol, period_start, consensus_price HAVING count(*) >= 2"""


def source_availability(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate polls, timeouts, HTTP errors and latency per provider and day."""
    responses, sources = (
        read_table(spark, snapshot, name)
        for name in ("quote_responses", "quote_sources")
    )
    return providers.compute_daily_availability(responses, sources)


SOURCE_AVAILABILITY_SQL = f"""
    SELECT source_id, {sql.utc_date("fetched_at")} AS poll_date, source_name, count(*) AS polls,
        count(*) FILTER (status IS NULL) AS timeouts, count(*) FILTER (status >= 400) AS http_errors,
        count(*) FILTER (status < 400) / count(*) AS availability,
        avg(latency_ms) FILTER (status IS NOT NULL) AS mean_latency_ms
    FROM {_DISTINCT_REQUESTS_SQL} LEFT JOIN quote_sources USING (source_id) GROUP BY ALL"""


def feed_outages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each feed's outages (two or more consecutive failed polls) and their recovery timestamps."""
    return providers.detect_feed_outages(read_table(spark, snapshot, "quote_responses"))


FEED_OUTAGES_SQL = f"""
    WITH polls AS (
        SELECT *, lead(fetched_at) OVER in_order AS next_at, count(*) FILTER (status < 400) OVER in_order AS answers
        FROM {_DISTINCT_REQUESTS_SQL} WINDOW in_order AS (PARTITION BY url ORDER BY fetched_at, request_id))
    SELECT first(request_id ORDER BY fetched_at, request_id) AS first_request_id, url, min(fetched_at) AS started_at,
        max(fetched_at) AS last_failed_at, count(*) AS failed_polls, count(*) FILTER (status IS NULL) AS timeouts,
        last(next_at ORDER BY fetched_at, request_id) AS recovered_at
    FROM polls WHERE status IS NULL OR status >= 400 GROUP BY url, answers HAVING count(*) >= 2"""
