"""Tests for workflow stage ordering, retries and outcomes, and for lake maintenance."""

from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    list_data_files,
    write_raw_file,
    make_raw_line,
    stopping_at,
)
from tickflow.plans import workflow
from tickflow.plans.curate import CurateReport, curate_new
from tickflow.plans.ingest import IngestReport, replay_quarantine
from tickflow.plans.load import LoadReport
from tickflow.plans.maintenance import MaintenanceReport, ZoneChange, maintain
from tickflow.plans.mart import DailyMart
from tickflow.queries.loading import LIVE_LAKE_ROWS_SQL, maintain_live_lake
from tickflow.schemas import QUOTE_RESPONSE, QUOTE_SOURCE
from tickflow.sources.bookmark import Bookmark
from tickflow.sources.day_table import DayPartitionedTable

NESTED_SOURCE = (1, "nested", "https://feed.example", "data.s", "data.p")
NESTED_RESPONSE = (
    1,
    1,
    "https://feed.example",
    200,
    '{"data":{"s":"A","p":2}}',
    at(),
    5,
)


@pytest.fixture
def lake(spark, tmp_path):
    return workflow.Lake.at(spark, str(tmp_path))


def fail_after_curating(monkeypatch, times: int) -> None:
    failures = [InterruptedError("lost the cluster")] * times

    def flaky_curate(*locations):
        report = curate_new(*locations)
        if failures:
            raise failures.pop()
        return report

    monkeypatch.setattr(workflow, "curate_new", flaky_curate)


def summary(outcomes):
    return [(outcome.stage, outcome.state, outcome.attempts) for outcome in outcomes]


def test_failed_curate_is_retried_once_without_duplicates(lake, monkeypatch):
    write_raw_file(lake.raw, at(), make_raw_line("A", 1.0, at()))
    fail_after_curating(monkeypatch, times=1)
    assert summary(workflow.curate_then_load(lake)) == [
        ("curate", "SUCCEEDED", 2),
        ("load", "SUCCEEDED", 1),
    ]
    assert_rows(lake.warehouse.fact.rows(), [("A", 1.0, at())])


def test_load_does_not_start_after_curate_fails_twice(lake, monkeypatch):
    write_raw_file(lake.raw, at(), make_raw_line("A", 1.0, at()))
    fail_after_curating(monkeypatch, times=2)
    with pytest.raises(workflow.WorkflowError) as exc_info:
        workflow.curate_then_load(lake)
    assert summary(exc_info.value.outcomes) == [
        ("curate", "FAILED", 2),
        ("load", "NOT_STARTED", 0),
    ]
    assert not list_data_files(lake.warehouse.fact.root)


def test_cycle_processes_only_new_data(lake, frame):
    bodies = ['{"symbol":"A","price":"0.1"}', "{}"]
    responses = [
        (1, 1, "https://feed.example", 200, body, at(second=0.000001), 5)
        for body in bodies
    ]
    frame(responses, QUOTE_RESPONSE).write.parquet(lake.inbox)
    assert [outcome.report for outcome in workflow.run_cycle(lake)] == [
        IngestReport(1, 1),
        CurateReport(1, 1),
        LoadReport("loaded", ("year=2025/month=1/day=1/",), 1),
    ]
    noop_reports = [IngestReport(0, 0), CurateReport(0, 0), LoadReport("skipped")]
    assert [outcome.report for outcome in workflow.run_cycle(lake)] == noop_reports
    assert_rows(lake.warehouse.fact.rows(), [("A", 0.1, at(second=0.000001))])


def test_next_cycle_recovers_from_failed_mart_refresh(
    spark, lake, frame, ticks, monkeypatch
):
    lake.warehouse.append(ticks(("B", 1.0, at(5))))
    lake.mart.refresh()
    original_files = list_data_files(lake.mart.bars.root)
    frame([NESTED_RESPONSE], QUOTE_RESPONSE).write.parquet(lake.inbox)
    options = {
        "sources": frame([NESTED_SOURCE], QUOTE_SOURCE),
        "publish": True,
        "gated": True,
        "refresh_mart": True,
    }
    with monkeypatch.context() as patched, pytest.raises(
        workflow.WorkflowError, match="load SUCCEEDED, mart FAILED"
    ):
        patched.setattr(DailyMart, "refresh", None)
        workflow.run_cycle(lake, **options)
    reports = {
        outcome.stage: outcome.report for outcome in workflow.run_cycle(lake, **options)
    }
    assert (reports["load"], reports["mart"]) == (
        LoadReport("skipped"),
        ("year=2025/month=1/day=1/",),
    )
    assert spark.table(reports["publish"]).count() == 1
    assert_rows(
        lake.mart.bars.rows().select("symbol", "close_price"), [("A", 2.0), ("B", 1.0)]
    )
    assert (
        original_files < list_data_files(lake.mart.bars.root)
        and lake.mart.catch_up() == ()
    )


def test_replayed_response_is_loaded_once_and_removed_from_quarantine(lake, frame):
    http_error_response = (2, 1, "https://feed.example", 503, None, at(), 5)
    frame(
        [NESTED_RESPONSE, NESTED_RESPONSE, http_error_response], QUOTE_RESPONSE
    ).write.parquet(lake.inbox)
    workflow.run_cycle(lake)
    replay_args = (
        lake.raw,
        lake.quarantine,
        lake.ingest_bookmark,
        frame([NESTED_SOURCE], QUOTE_SOURCE),
    )
    for step in (
        (Bookmark, "_commit"),
        (DayPartitionedTable, "rewrite"),
        (DayPartitionedTable, "_overwrite"),
    ):
        with stopping_at(*step):
            replay_quarantine(*replay_args)
    assert replay_quarantine(*replay_args) == IngestReport(accepted=0, rejected=1)
    workflow.run_cycle(lake)
    assert_rows(lake.warehouse.fact.rows(), [("A", 2.0, at())] * 2)
    assert_rows(lake.quarantine.rows(), [(*http_error_response, "http_error")])


def land_and_load(lake, *times) -> list[tuple]:
    for time in times:
        write_raw_file(
            lake.raw, time, make_raw_line("A", 1.0, at(3, time.day, time.hour)), ""
        )
    workflow.curate_then_load(lake)
    return [("A", 1.0, at(3, time.day, time.hour)) for time in times]


def test_maintenance_between_cycles_does_not_drop_or_duplicate_ticks(lake):
    rows = land_and_load(lake, at(1), at(3)) + land_and_load(lake, at(3, 1))
    write_raw_file(lake.raw, at(1, 7), make_raw_line("UNCURATED", 1.0, at(1)))
    assert maintain(lake, date(2025, 1, 2)) == MaintenanceReport(
        ZoneChange(3, 6, 1, 4), ZoneChange(2, 3, 1, 3)
    )
    assert maintain(lake, date(2025, 1, 2)) == MaintenanceReport(
        ZoneChange(), ZoneChange()
    )
    assert (lake.raw.lines().count(), lake.raw.files().count()) == (5, 2)

    for (name,) in lake.raw.retired().collect():
        Path(lake.raw.root, unquote(name)).unlink()
    curate_outcome, load_outcome = workflow.curate_then_load(lake)
    assert (curate_outcome.report, load_outcome.report.partitions) == (
        CurateReport(1, 1),
        ("year=2025/month=1/day=1/",),
    )
    assert_rows(lake.curated.rows(), [*rows, ("UNCURATED", 1.0, at(1))])
    assert_rows(lake.warehouse.fact.rows(), [*rows, ("UNCURATED", 1.0, at(1))])
    assert lake.raw.lines().count() == 5


@pytest.mark.parametrize(
    "step", [(Bookmark, "_publish", 1), (DayPartitionedTable, "_overwrite")]
)
def test_cycle_completes_interrupted_maintenance(lake, step):
    rows = land_and_load(lake, at(3)) + land_and_load(lake, at(3, 1))
    with stopping_at(*step):
        maintain(lake, date(2025, 1, 2))
    rows += land_and_load(lake, at(3, 2))
    assert_rows(lake.curated.rows(), rows)
    assert_rows(lake.warehouse.fact.rows(), rows)
    assert lake.raw.lines().count() == 6


def test_maintained_lake_reconciles_with_snapshot(spark, awkward_snapshot):
    report = maintain_live_lake(spark, awkward_snapshot)
    assert_matches_sql(report.drop("file_count"), LIVE_LAKE_ROWS_SQL, awkward_snapshot)
