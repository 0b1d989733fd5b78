"""Alarms over job metrics and reports on the run log."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import alarms, job_runs
from tickflow.queries import shared_sql as sql
from tickflow.sources.snapshot import read_table


def alarm_rule_evaluation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the periods in which each alarm rule fires for each job."""
    return alarms.evaluate_rules(
        read_table(spark, snapshot, "job_metrics"),
        read_table(spark, snapshot, "alarm_rules"),
    )


ALARM_RULE_EVALUATION_SQL = f"""
    WITH periods AS (
        SELECT alarm_rules.*, job_name, {sql.period_start("timestamp", "period_seconds")} AS period_start,
            CASE any_value(statistic) WHEN 'sum' THEN {sql.EXACT_SUM}
                WHEN 'avg' THEN round({sql.EXACT_SUM} / count(*), 12) WHEN 'min' THEN min(value)
                WHEN 'max' THEN max(value) WHEN 'count' THEN count(*) END AS observed_value
        FROM alarm_rules JOIN job_metrics USING (metric_name)
        WHERE timestamp IS NOT NULL AND isfinite(value) AND period_seconds >= 1 AND evaluation_periods >= 1
        GROUP BY ALL),
    breaches AS (
        SELECT *, epoch(period_start)
            - period_seconds * row_number() OVER (PARTITION BY rule_name, job_name ORDER BY period_start) AS series
        FROM periods
        WHERE CASE comparison WHEN '>=' THEN observed_value >= threshold WHEN '>' THEN observed_value > threshold
            WHEN '<=' THEN observed_value <= threshold WHEN '<' THEN observed_value < threshold END)
    SELECT rule_name, job_name, period_start, observed_value FROM breaches
    QUALIFY row_number() OVER (PARTITION BY rule_name, job_name, series ORDER BY period_start) >= evaluation_periods"""


def alarm_state_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the state transitions of each job's failure alarm, so that an incident triggers only one notification."""
    return alarms.detect_failure_state_changes(
        read_table(spark, snapshot, "job_metrics")
    )


ALARM_STATE_CHANGES_SQL = f"""
    WITH {sql.FAILURE_PERIODS},
    calendar AS (
        SELECT job_name, {sql.timestamp_from_micros("unnest(generate_series(first, last, 300000000))")} AS period_start
        FROM (
            SELECT job_name, epoch_us(min(period_start)) AS first, epoch_us(max(period_start)) AS last
            FROM periods GROUP BY ALL)),
    states AS (
        SELECT job_name, period_start,
            CASE WHEN failed_tasks >= 1 THEN 'ALARM' WHEN failed_tasks < 1 THEN 'OK'
                ELSE 'INSUFFICIENT_DATA' END AS state
        FROM calendar LEFT JOIN periods USING (job_name, period_start))
    SELECT job_name, period_start, lag(state) OVER (PARTITION BY job_name ORDER BY period_start) AS old_state,
        state AS new_state
    FROM states QUALIFY old_state IS DISTINCT FROM new_state"""


def stage_run_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize failures, timeouts, retries and runtime per job, stage and day."""
    return job_runs.summarize_stages(read_table(spark, snapshot, "job_runs"))


STAGE_RUN_SUMMARY_SQL = f"""
    SELECT job_name, stage, {sql.utc_date("started_at")} AS run_date, count(*) AS runs,
        count(*) FILTER (run_state IN ('FAILED', 'ABORTED')) AS failures,
        count(*) FILTER (run_state = 'TIMED_OUT') AS timeouts, count(retry_of) AS retries,
        median(seconds) FILTER (seconds >= 0) AS median_seconds, max(seconds) FILTER (seconds >= 0) AS max_seconds
    FROM (SELECT *, {sql.seconds_between("started_at", "ended_at")} AS seconds FROM job_runs) GROUP BY ALL"""


def execution_outcomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each workflow execution's duration and its first stage that did not succeed, if any."""
    return job_runs.summarize_executions(read_table(spark, snapshot, "job_runs"))


EXECUTION_OUTCOMES_SQL = f"""
    WITH executions AS (
        SELECT execution_id, count(*) AS run_count, min(started_at) AS started_at,
            CASE WHEN count(ended_at) = count(*) THEN max(ended_at) END AS ended_at
        FROM job_runs GROUP BY ALL),
    expected AS (
        SELECT execution_id, unnest(['ingest', 'curate', 'copy', 'merge']) AS stage, unnest(range(4)) AS place
        FROM executions),
    last_runs AS (
        FROM job_runs
        QUALIFY row_number() OVER (PARTITION BY execution_id, stage ORDER BY started_at DESC, run_id DESC) = 1),
    stuck AS (
        SELECT execution_id, arg_min(stage, place) AS stuck_stage, arg_min(coalesce(run_state, 'MISSING'), place) AS why
        FROM expected LEFT JOIN last_runs USING (execution_id, stage)
        WHERE run_state IS DISTINCT FROM 'SUCCEEDED' GROUP BY ALL)
    SELECT executions.*, {sql.seconds_between("started_at", "ended_at")} AS duration_seconds, stuck_stage,
        coalesce(why, 'SUCCEEDED') AS outcome
    FROM executions LEFT JOIN stuck USING (execution_id)"""


def load_race_detection(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find warehouse loads that started before their execution's curate run had succeeded."""
    return job_runs.detect_load_races(read_table(spark, snapshot, "job_runs"))


LOAD_RACE_DETECTION_SQL = f"""
    SELECT run_id, execution_id, job_name, started_at,
        min(ended_at) FILTER (stage = 'curate' AND run_state = 'SUCCEEDED') OVER (PARTITION BY execution_id)
            AS curated_at,
        {sql.seconds_between("started_at", "curated_at")} AS early_seconds
    FROM job_runs QUALIFY stage = 'copy' AND coalesce(curated_at > started_at, true)"""


def retry_chains(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resolve each run to its first attempt, with the retry chain's run count and whether any attempt succeeded."""
    return job_runs.resolve_retry_chains(read_table(spark, snapshot, "job_runs"))


RETRY_CHAINS_SQL = """
    WITH RECURSIVE links AS (
        SELECT run.run_id, run.run_state, parent.run_id AS parent_id FROM job_runs run
        LEFT JOIN job_runs parent ON parent.run_id = run.retry_of AND parent.started_at < run.started_at),
    traced AS (
        SELECT run_id, run_id AS first_run_id, 1 AS attempt, run_state FROM links WHERE parent_id IS NULL
        UNION ALL
        SELECT links.run_id, first_run_id, attempt + 1, links.run_state
        FROM links JOIN traced ON parent_id = traced.run_id)
    SELECT run_id, first_run_id, attempt, count(*) OVER chain AS chain_runs,
        bool_or(run_state = 'SUCCEEDED') OVER chain AS chain_succeeded
    FROM traced WINDOW chain AS (PARTITION BY first_run_id)"""
