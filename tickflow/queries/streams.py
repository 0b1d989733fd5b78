"""Streaming queries. Each job processes a full table in two batches and is restarted between them."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.queries import shared_sql as sql
from tickflow.queries.replay import (
    SnapshotReplay,
    is_before_cutover,
    split_into_batches,
)
from tickflow.streaming.job import StreamJob
from tickflow.streaming.metrics import (
    ClosingFailureAlarm,
    FailureAlarm,
    RunFailureMatcher,
)
from tickflow.streaming.responses import FeedSessions, QuoteIngester
from tickflow.streaming.ticks import (
    FactUpserter,
    HourlyBars,
    QuoteBoard,
    TickDeduplicator,
)

_IS_LATEST_VERSION = "row_number() OVER (PARTITION BY symbol, timestamp ORDER BY written_at DESC, price DESC) = 1"


def _run_stream_job(
    replay: SnapshotReplay,
    job_type: type[StreamJob],
    table: str,
    arrival_column: str,
    **options,
) -> DataFrame:
    job = job_type(replay.spark, replay.inbox, f"{replay.root}/job", **options)
    return replay.stream(job, replay.table(table), is_before_cutover(arrival_column))


def failure_alarm(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the five-minute windows in which a job's failed tasks sum to at least one."""
    return _run_stream_job(
        SnapshotReplay(spark, snapshot), FailureAlarm, "job_metrics", "timestamp"
    )


FAILURE_ALARM_SQL = f"""
    WITH {sql.FAILURE_PERIODS}
    SELECT job_name, period_start, period_start + to_seconds(300) AS period_end, failed_tasks, point_count
    FROM periods WHERE failed_tasks >= 1"""


def stream_alarm_late_cutoff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the failure alarm over the metric arrival log, closing each window ten minutes after it ends.

    Each valid data point is counted in exactly one row. The `outcome` is `alarm` or `quiet` for closed windows, `open`
    for windows still open at the end of the log, and `late` or `ahead` for points excluded as late or future-dated.
    """
    return _run_stream_job(
        SnapshotReplay(spark, snapshot),
        ClosingFailureAlarm,
        "metric_arrivals",
        "arrived_at",
    )


STREAM_ALARM_LATE_CUTOFF_SQL = f"""
    WITH points AS (
        SELECT job_name, value, {sql.period_start("timestamp", 300)} AS period_start, CASE
            WHEN {sql.seconds_between("arrived_at", "timestamp")} > 600 THEN 'ahead'
            WHEN {sql.seconds_between("period_start", "arrived_at")} >= 900 THEN 'late'
            WHEN {sql.seconds_between("period_start", "(SELECT max(arrived_at) FROM metric_arrivals)")} < 900
                THEN 'open' END AS reason
        FROM metric_arrivals WHERE metric_name = 'failed_tasks' AND timestamp IS NOT NULL AND isfinite(value))
    SELECT coalesce(reason, if({sql.EXACT_SUM} >= 1, 'alarm', 'quiet')) AS outcome, job_name, period_start,
        {sql.EXACT_SUM} AS failed_tasks, count(*) AS point_count
    FROM points GROUP BY reason, job_name, period_start"""


def stream_run_failures(spark: SparkSession, snapshot: str) -> DataFrame:
    """Enrich each failed-task data point with the execution and stage of the run that reported it."""
    replay = SnapshotReplay(spark, snapshot)
    job = RunFailureMatcher(
        spark, replay.inbox, f"{replay.root}/job", f"{replay.root}/run_inbox"
    )
    metric_batches = split_into_batches(
        replay.table("job_metrics"), is_before_cutover("timestamp")
    )
    run_batches = split_into_batches(
        replay.table("job_runs"), is_before_cutover("ended_at")
    )
    for metrics_df, runs_df in zip(metric_batches, run_batches, strict=True):
        metrics_df.write.mode("append").parquet(job.inbox)
        runs_df.write.mode("append").parquet(job.run_inbox)
        job.catch_up()
    return job.result()


STREAM_RUN_FAILURES_SQL = f"""
    SELECT run_id, execution_id, job_runs.job_name, stage, run_state, timestamp, value AS failed_tasks
    FROM job_metrics JOIN job_runs USING (run_id)
    WHERE metric_name = 'failed_tasks' AND isfinite(value) AND value > 0
        AND {sql.seconds_between("started_at", "timestamp")} BETWEEN 0 AND 3600"""


def stream_ingest_quotes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest quote responses and return one row per request with its raw zone tick or quarantine reason."""
    return _run_stream_job(
        SnapshotReplay(spark, snapshot), QuoteIngester, "quote_responses", "fetched_at"
    )


STREAM_INGEST_QUOTES_SQL = f"""
    WITH {sql.validation_ctes("(SELECT DISTINCT * FROM quote_responses)")}
    SELECT request_id, coalesce(reason, 'landed') AS outcome, CASE WHEN reason IS NULL THEN symbol END AS symbol,
        CASE WHEN reason IS NULL THEN price END AS price, timestamp
    FROM judged"""


def stream_feed_sessions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group each feed's successful polls into sessions with a maximum gap of fifteen minutes."""
    return _run_stream_job(
        SnapshotReplay(spark, snapshot), FeedSessions, "quote_responses", "fetched_at"
    )


STREAM_FEED_SESSIONS_SQL = f"""
    WITH polls AS (
        SELECT url, fetched_at, lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS previous_at
        FROM (SELECT DISTINCT * FROM quote_responses) WHERE status < 400),
    numbered AS (
        SELECT *, count(*) FILTER ({sql.seconds_between("previous_at", "fetched_at")} > 900)
            OVER (PARTITION BY url ORDER BY fetched_at) AS pauses
        FROM polls)
    SELECT url, min(fetched_at) AS first_poll_at, max(fetched_at) AS last_poll_at, count(*) AS polls
    FROM numbered GROUP BY url, pauses"""


def stream_upsert_fact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the latest version of each streamed curated tick and return the fact table."""
    replay = SnapshotReplay(spark, snapshot)
    return _run_stream_job(
        replay,
        FactUpserter,
        "curated_ticks",
        "written_at",
        warehouse=replay.restore_warehouse("fact"),
    )


STREAM_UPSERT_FACT_SQL = f"""
    WITH winners AS (FROM curated_ticks WHERE {sql.HAS_KEY} AND {sql.IS_VALID_SYMBOL_LENGTH} QUALIFY {_IS_LATEST_VERSION})
    {sql.upsert_query("winners")}"""


def stream_dedup_ticks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate curated ticks, dropping exact duplicates and keeping price corrections."""
    return _run_stream_job(
        SnapshotReplay(spark, snapshot), TickDeduplicator, "curated_ticks", "written_at"
    )


STREAM_DEDUP_TICKS_SQL = (
    f"SELECT DISTINCT symbol, price, timestamp FROM curated_ticks WHERE {sql.HAS_KEY}"
)


def stream_latest_quotes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the latest and previous price for each symbol."""
    return _run_stream_job(
        SnapshotReplay(spark, snapshot), QuoteBoard, "curated_ticks", "written_at"
    )


STREAM_LATEST_QUOTES_SQL = f"""
    SELECT symbol, price, timestamp, lead(price) OVER newest_first AS previous_price,
        lead(timestamp) OVER newest_first AS previous_timestamp
    FROM (FROM curated_ticks WHERE {sql.IS_VALID_TICK} QUALIFY {_IS_LATEST_VERSION})
    WINDOW newest_first AS (PARTITION BY symbol ORDER BY timestamp DESC)
    QUALIFY row_number() OVER newest_first = 1"""


def stream_hourly_bars(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute hourly OHLC bars per symbol, updating them as late ticks arrive."""
    return _run_stream_job(
        SnapshotReplay(spark, snapshot), HourlyBars, "curated_ticks", "written_at"
    )


STREAM_HOURLY_BARS_SQL = f"""
    SELECT symbol, {sql.period_start("timestamp", 3600)} AS hour_start,
        first(price ORDER BY timestamp, price DESC) AS open_price, max(price) AS high_price, min(price) AS low_price,
        last(price ORDER BY timestamp, price) AS close_price, count(*) AS row_count
    FROM curated_ticks WHERE {sql.IS_VALID_TICK} GROUP BY ALL"""
