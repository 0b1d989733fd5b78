"""Test that streaming jobs match their batch equivalents for any arrival order and after crash recovery."""

import random
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    list_data_files,
    open_duckdb_snapshot,
    rows_of,
)
from tickflow.operators import alarms
from tickflow.operators.joins import join_per_key
from tickflow.queries import streams
from tickflow.schemas import ALARM_RULE, CURATED_TICK, JOB_METRIC, JOB_RUN
from tickflow.sources.inbox import BATCH_BYTES_SETTING
from tickflow.sources.raw_zone import Quarantine, RawZone
from tickflow.sources.snapshot import read_table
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

NUM_BATCHES = 3
ALARM_JOBS = (FailureAlarm, ClosingFailureAlarm)


@pytest.fixture
def new_job(spark, tmp_path):
    return lambda job_type, **options: job_type(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), **options
    )


@pytest.fixture
def deliver(frame):
    def deliver_and_run(job: StreamJob, *rows: tuple) -> None:
        frame(rows, job.input_schema).write.mode("append").parquet(job.inbox)
        job.catch_up()

    return deliver_and_run


def run_shuffled_with_batch_replay(
    job: StreamJob, snapshot: str, inboxes: dict[str, str]
) -> None:
    """Deliver tables as random micro-batches. The middle batch is written but not committed, so Spark replays it."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError

    for batch_index in range(NUM_BATCHES):
        for table, inbox in inboxes.items():
            arrow_table = pq.read_table(f"{snapshot}/{table}.parquet")
            indices = random.Random(table).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            Path(inbox).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table.take(indices[batch_index::NUM_BATCHES]),
                f"{inbox}/part-{batch_index}.parquet",
            )
        if batch_index == 1:
            job.apply = apply_and_crash
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.catch_up()
            job.apply = original_apply
        job.catch_up()


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        pytest.param(
            TickDeduplicator,
            "curated_ticks",
            streams.STREAM_DEDUP_TICKS_SQL,
            id="deduplication",
        ),
        pytest.param(
            QuoteBoard, "curated_ticks", streams.STREAM_LATEST_QUOTES_SQL, id="board"
        ),
        pytest.param(
            HourlyBars, "curated_ticks", streams.STREAM_HOURLY_BARS_SQL, id="bars"
        ),
        pytest.param(
            QuoteIngester,
            "quote_responses",
            streams.STREAM_INGEST_QUOTES_SQL,
            id="ingest",
        ),
        pytest.param(
            FeedSessions,
            "quote_responses",
            streams.STREAM_FEED_SESSIONS_SQL,
            id="sessions",
        ),
        pytest.param(
            FailureAlarm, "job_metrics", streams.FAILURE_ALARM_SQL, id="alarm"
        ),
    ],
)
def test_result_is_independent_of_arrival_order_and_replays(
    new_job, awkward_snapshot, job_type, table, sql
):
    job = new_job(job_type)
    run_shuffled_with_batch_replay(job, awkward_snapshot, {table: job.inbox})
    assert_matches_sql(job.result(), sql, awkward_snapshot)


def test_upsert_never_overwrites_newer_version_with_older(
    spark, new_job, warehouse, awkward_snapshot
):
    warehouse.append(read_table(spark, awkward_snapshot, "fact_prices"))
    job = new_job(FactUpserter, warehouse=warehouse)
    run_shuffled_with_batch_replay(job, awkward_snapshot, {"curated_ticks": job.inbox})
    assert_matches_sql(job.result(), streams.STREAM_UPSERT_FACT_SQL, awkward_snapshot)
    quarantined_sql = "FROM curated_ticks WHERE symbol IS NULL OR timestamp IS NULL OR length(symbol) > 20"
    assert_matches_sql(
        job.quarantine.rows().drop("batch_id"), quarantined_sql, awkward_snapshot
    )


def test_upsert_inserts_new_keys_without_rewriting_partition(
    new_job, deliver, warehouse, ticks
):
    warehouse.append(ticks(("A", 1.0, at(1)), ("A", 1.0, at(2))))
    files_before = list_data_files(warehouse.fact.root)
    job = new_job(FactUpserter, warehouse=warehouse)
    deliver(job, ("A", 2.0, at(1), "file", at(3)), ("B", 3.0, at(2), "file", at(3)))
    assert_rows(job.result(), [("A", 2.0, at(1)), ("A", 1.0, at(2)), ("B", 3.0, at(2))])
    (retained_file,) = files_before & list_data_files(warehouse.fact.root)
    assert "/day=2/" in retained_file


def test_deduplicates_batch_spanning_many_partitions(new_job, deliver):
    rows = [("A", 1.0, at(day, hour=day % 24), "file", at()) for day in range(20)]
    job = new_job(TickDeduplicator)
    deliver(job, *rows)
    deliver(job, *rows)
    assert_rows(job.result(), [row[:3] for row in rows])


def test_metrics_and_runs_join_in_any_arrival_order(
    new_job, awkward_snapshot, tmp_path
):
    job = new_job(RunFailureMatcher, run_inbox=str(tmp_path / "runs"))
    run_shuffled_with_batch_replay(
        job, awkward_snapshot, {"job_metrics": job.inbox, "job_runs": job.run_inbox}
    )
    assert_matches_sql(job.result(), streams.STREAM_RUN_FAILURES_SQL, awkward_snapshot)


def test_compacting_old_batch_directories_preserves_result(
    new_job, awkward_snapshot, tmp_path
):
    job = new_job(RunFailureMatcher, run_inbox=str(tmp_path / "runs"))
    job.merge_every = 2
    run_shuffled_with_batch_replay(
        job, awkward_snapshot, {"job_metrics": job.inbox, "job_runs": job.run_inbox}
    )
    assert_matches_sql(job.result(), streams.STREAM_RUN_FAILURES_SQL, awkward_snapshot)
    assert sorted(job.runs.folder.child("year=2025/month=1/day=1").names()) == [
        "batch_id=-1",
        "batch_id=2",
    ]


@pytest.mark.parametrize("failing_output", [RawZone, Quarantine])
def test_ingest_recovers_from_partially_written_batch(
    new_job, deliver, monkeypatch, failing_output
):
    def fail(*_):
        raise InterruptedError

    job = new_job(QuoteIngester)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(failing_output, "append", fail)
        deliver(
            job,
            (1, 1, "feed", 200, '{"price":2}', at(), 5),
            (2, 1, "feed", 200, "{}", at(), 5),
        )
    job.catch_up()
    assert_rows(
        job.result(), [(1, "landed", None, 2.0, at()), (2, "empty", None, None, at())]
    )


def test_late_poll_merges_sessions_across_midnight(new_job, deliver):
    def make_response(request_id, fetched_at):
        return request_id, 1, "feed", 200, None, fetched_at, 5

    job = new_job(FeedSessions)
    deliver(job, make_response(1, at(1, 23, 45)), make_response(2, at(2, 0, 15)))
    assert job.result().count() == 2
    deliver(job, make_response(3, at(2)), make_response(1, at(1, 23, 45)))
    assert_rows(job.result(), [("feed", at(1, 23, 45), at(2, 0, 15), 3)])


def test_job_runs_with_processing_time_trigger(new_job, frame):
    job = new_job(QuoteBoard)
    frame(
        [("A", 1.0, at(1), "file", at(3)), ("A", 2.0, at(2), "file", at(3))],
        CURATED_TICK,
    ).write.parquet(job.inbox)
    query = job.follow("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert_rows(job.result(), [("A", 2.0, at(2), 1.0, at(1))])


def test_previously_matched_metrics_and_runs_are_not_rejoined(
    new_job, deliver, frame, tmp_path, monkeypatch
):
    job = new_job(RunFailureMatcher, run_inbox=str(tmp_path / "runs"))
    joined_run_ids = []

    def spy_on_join(*args):
        joined_run_ids.extend(
            run_id for (run_id,) in join_per_key(*args).select("run_id").collect()
        )
        return join_per_key(*args)

    monkeypatch.setattr("tickflow.streaming.metrics.join_per_key", spy_on_join)
    for run_id in (1, 2):
        run = (
            run_id,
            1,
            "job",
            "curate",
            None,
            "FAILED",
            at(1, 23, 50),
            None,
            None,
            None,
            None,
        )
        frame([run], JOB_RUN).write.mode("append").parquet(job.run_inbox)
        deliver(job, ("job", run_id, "failed_tasks", at(2, 0, 20), 1.0))
    assert joined_run_ids == [1, 2] and job.result().count() == 2


def test_alarm_sums_are_independent_of_order_and_batching(
    spark, frame, deliver, tmp_path
):
    orderings = [
        *permutations([0.1, 0.2, 0.7]),
        *permutations([1e300, 1.0, -1e300]),
        (1e300, 5e-324, 0.0),
        (0.3,) * 3,
    ]
    totals = [1.0] * 12 + [1e300]
    batches = [
        [(str(job), "failed_tasks", at(), value) for job, value in enumerate(values)]
        for values in zip(*orderings)
    ]
    expected = [(str(job), total) for job, total in enumerate(totals)]

    unbounded, watermarked = (
        job(spark, f"{tmp_path}/in{n}", f"{tmp_path}/{n}")
        for n, job in enumerate(ALARM_JOBS)
    )
    for points in (batches[0], batches[1] + batches[2]):
        deliver(unbounded, *((job, None, *rest) for job, *rest in points))
        deliver(watermarked, *((*point, at()) for point in points))
    deliver(watermarked, ("other", "heap_percent", at(2), 1.0, at(2)))
    assert_rows(unbounded.result().select("job_name", "failed_tasks"), expected)
    assert_rows(
        watermarked.result()
        .filter("outcome = 'alarm'")
        .select("job_name", "failed_tasks"),
        expected,
    )

    metrics_df = spark.read.schema(JOB_METRIC).parquet(unbounded.inbox)
    rules_df = frame([("any", "failed_tasks", "sum", 300, 1.0, ">=", 1)], ALARM_RULE)
    assert_rows(
        alarms.evaluate_rules(metrics_df, rules_df).select(
            "job_name", "observed_value"
        ),
        expected,
    )
    state_changes_df = alarms.detect_failure_state_changes(metrics_df).filter(
        "new_state = 'ALARM'"
    )
    assert_rows(state_changes_df.select("job_name"), [row[:1] for row in expected])


def test_watermarked_alarm_fires_once_and_separates_late_and_future_points(
    new_job, deliver
):
    def make_point(minute, value, arrival_minute):
        return (
            "job",
            "failed_tasks",
            at(minute=minute),
            value,
            at(minute=arrival_minute),
        )

    job = new_job(ClosingFailureAlarm, delay_seconds=600)
    deliver(
        job, make_point(1, 1.0, 1), make_point(20, 0.5, 30), make_point(50_000, 9.0, 2)
    )
    alarm_row = ("alarm", "job", at(), 1.0, 1)
    future_row = ("ahead", "job", at(minute=50_000), 9.0, 1)
    assert_rows(
        job.result(), [alarm_row, future_row, ("open", "job", at(minute=20), 0.5, 1)]
    )

    deliver(
        job,
        make_point(0, 2.0, 3),
        make_point(20, 0.5, 34),
        make_point(20, 3.0, 35),
        make_point(25, 0.5, 35),
        make_point(60, 4.0, 60),
    )
    late_rows = [("late", "job", at(), 2.0, 1), ("late", "job", at(minute=20), 3.0, 1)]
    closed_periods = [
        ("alarm", "job", at(minute=20), 1.0, 2),
        ("quiet", "job", at(minute=25), 0.5, 1),
    ]
    assert_rows(
        job.result(),
        [
            alarm_row,
            future_row,
            *late_rows,
            *closed_periods,
            ("open", "job", at(1, 1), 4.0, 1),
        ],
    )


def test_watermarked_alarm_is_independent_of_file_layout_and_row_order(
    spark, awkward_snapshot, tmp_path
):
    shuffled_df = read_table(spark, awkward_snapshot, "metric_arrivals").repartition(4)
    shuffled_df.write.parquet(f"{tmp_path}/metric_arrivals.parquet")
    result_df = streams.stream_alarm_late_cutoff(spark, str(tmp_path))
    assert_matches_sql(
        result_df, streams.STREAM_ALARM_LATE_CUTOFF_SQL, awkward_snapshot
    )
    assert {row[0] for row in rows_of(result_df)} == {
        "alarm",
        "quiet",
        "open",
        "late",
        "ahead",
    }


def assert_every_point_is_counted_once(job: ClosingFailureAlarm, snapshot: str) -> None:
    counts_sql = f"SELECT job_name, period_start, sum(point_count) FROM ({streams.STREAM_ALARM_LATE_CUTOFF_SQL})"
    expected = (
        open_duckdb_snapshot(snapshot).sql(f"{counts_sql} GROUP BY ALL").fetchall()
    )
    assert_rows(
        job.result().groupBy("job_name", "period_start").sum("point_count"), expected
    )
    period_keys = [
        row[1:3] for row in rows_of(job.result()) if row[0] not in ("late", "ahead")
    ]
    assert len(period_keys) == len(set(period_keys))


def test_watermarked_alarm_counts_points_exactly_once_after_crash(
    new_job, awkward_snapshot
):
    job = new_job(ClosingFailureAlarm)
    run_shuffled_with_batch_replay(
        job, awkward_snapshot, {"metric_arrivals": job.inbox}
    )
    assert_every_point_is_counted_once(job, awkward_snapshot)


def test_watermarked_alarm_counts_backlog_points_exactly_once(
    spark, new_job, awkward_snapshot, settings_changed
):
    job = new_job(ClosingFailureAlarm)
    read_table(spark, awkward_snapshot, "metric_arrivals").repartition(4).write.parquet(
        job.inbox
    )
    with settings_changed({BATCH_BYTES_SETTING: "1"}):
        job.catch_up()
    assert_every_point_is_counted_once(job, awkward_snapshot)
