"""Tests for polling and ingestion. Feeds and responses are mocked, so no test opens a network connection."""

import io
import urllib.error
import urllib.request
import urllib.response
from datetime import UTC, datetime
from email.message import Message
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_rows,
    at,
    list_data_files,
    open_duckdb_snapshot,
    rows_of,
)
from tickflow.errors import RejectedResponsesError
from tickflow.operators.curation import curate_lines
from tickflow.plans.ingest import IngestReport, ingest, ingest_new, poll
from tickflow.queries.ingestion import poll_quote_feeds
from tickflow.schemas import QUOTE_RESPONSE
from tickflow.sources import feeds
from tickflow.sources.raw_zone import RawZone

URL = "https://feed.example/a"
SUCCESS_RESPONSE = (
    1,
    1,
    URL,
    200,
    '{"symbol":"A","price":"nan","timestamp":1}',
    at(9, 23, 59, 59.999999),
    5,
)
ERROR_RESPONSE = (2, 1, URL, 503, "try later", at(10), 5)


def test_ingest_partitions_ticks_by_arrival_date_and_quarantines_rejected_responses(
    frame, raw, quarantine
):
    assert ingest(
        frame([SUCCESS_RESPONSE, SUCCESS_RESPONSE, ERROR_RESPONSE], QUOTE_RESPONSE),
        raw,
        quarantine,
    ) == IngestReport(accepted=2, rejected=1)
    (file,) = list_data_files(raw.root)
    assert file.startswith("year=2025/month=1/day=9/")
    line = '{"symbol":"A","price":NaN,"timestamp":"2025-01-09T23:59:59.999999+00:00"}'
    assert (Path(raw.root) / file).read_text().splitlines() == [line, line]
    assert_rows(quarantine.rows(), [(*ERROR_RESPONSE, "http_error")])


def test_strict_ingest_fails_before_writing(frame, raw, quarantine):
    with pytest.raises(RejectedResponsesError, match="request 2 .* http_error"):
        ingest(
            frame([SUCCESS_RESPONSE, ERROR_RESPONSE], QUOTE_RESPONSE),
            raw,
            quarantine,
            strict=True,
        )
    assert not list_data_files(raw.root)


def test_incremental_ingest_processes_each_file_once(frame, raw, quarantine, tmp_path):
    inbox = str(tmp_path / "inbox")
    bookmark = str(tmp_path / "bookmark")
    frame([SUCCESS_RESPONSE, ERROR_RESPONSE], QUOTE_RESPONSE).write.parquet(
        f"{inbox}/first"
    )
    assert ingest_new(inbox, raw, quarantine, bookmark) == IngestReport(1, 1)
    assert ingest_new(inbox, raw, quarantine, bookmark) == IngestReport(0, 0)
    frame([SUCCESS_RESPONSE], QUOTE_RESPONSE).write.parquet(f"{inbox}/second")
    assert ingest_new(inbox, raw, quarantine, bookmark) == IngestReport(1, 0)
    assert (raw.lines().count(), quarantine.rows().count()) == (2, 1)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(), st.floats(), st.datetimes(timezones=st.just(UTC))
        ),
        min_size=20,
    )
)
def test_ticks_round_trip_through_raw_zone(spark, ticks, tmp_path_factory, rows):
    raw = RawZone(spark, str(tmp_path_factory.mktemp("raw")))
    raw.append(ticks(*rows))
    assert_rows(curate_lines(raw.lines()), rows)


def test_poll_calls_each_endpoint_once_and_isolates_failures(frame, tmp_path):
    call_log_path = tmp_path / "calls"

    def fake_transport(endpoint, timeout):
        with call_log_path.open("a") as log:
            log.write(f"{endpoint['url']} {timeout}\n")
        if endpoint["url"] == "broken":
            raise ConnectionError
        return 200, endpoint["url"].upper()

    started_at = datetime.now(UTC)
    responses_df = poll(
        frame([("a",), ("broken",), ("b",)], "url STRING"),
        str(tmp_path / "inbox"),
        fake_transport,
    )
    assert_rows(
        responses_df.select("url", "status", "body"),
        [("a", 200, "A"), ("b", 200, "B"), ("broken", None, None)],
    )
    assert all(
        started_at <= time <= datetime.now(UTC)
        for (time,) in rows_of(responses_df.select("fetched_at"))
    )
    assert responses_df.select("request_id").distinct().count() == 3
    assert sorted(call_log_path.read_text().splitlines()) == [
        "a 30",
        "b 30",
        "broken 30",
    ]


def test_dry_run_replays_latest_response_per_feed(spark, awkward_snapshot):
    expected = open_duckdb_snapshot(awkward_snapshot).sql(
        """SELECT DISTINCT ON (url) url, status, body, coalesce(status < 400, false) FROM (
            SELECT * REPLACE (CASE WHEN status IS NOT NULL THEN body END AS body) FROM quote_responses)
        ORDER BY fetched_at DESC, request_id DESC"""
    )
    assert_rows(
        poll_quote_feeds(spark, awkward_snapshot).drop("fetched_at"),
        expected.fetchall(),
    )


def test_http_get_returns_status_and_body_for_success_and_http_errors(monkeypatch):
    def fake_urlopen(url, timeout):
        if url.endswith("missing"):
            raise urllib.error.HTTPError(
                url, 404, "Not Found", Message(), io.BytesIO(b"gone")
            )
        return urllib.response.addinfourl(io.BytesIO("Å".encode()), Message(), url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert feeds.http_get({"url": URL}, 30) == (200, "Å")
    assert feeds.http_get({"url": f"{URL}/missing"}, 30) == (404, "gone")
    with pytest.raises(TimeoutError):
        feeds.http_get({"url": URL}, 0)
    with pytest.raises(ValueError, match="more than 1 bytes"):
        feeds.http_get({"url": URL}, 30, max_bytes=1)
    with pytest.raises(ValueError, match="only http"):
        feeds.http_get({"url": "file:///quotes.json"}, 30)
