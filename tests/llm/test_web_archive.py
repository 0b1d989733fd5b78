"""The web archive deduplicates payloads and round-trips records byte for byte. All pages are synthetic."""

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.support import assert_rows, rows_of
from tickflow.llm import warc
from tickflow.llm.queries import archived_pages
from tickflow.llm.web_archive import WebArchive

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
RECORD_SCHEMA = "head BINARY, payload BINARY"
LONG, SHORT = "é" * 50, "x" * 99


@pytest.fixture
def archive(spark, tmp_path):
    return WebArchive(spark, str(tmp_path / "archive"))


def make_resource_record(payload: bytes) -> tuple[bytes, bytes]:
    return (
        b"WARC/1.0\r\nwarc-type:resource\r\nX-Odd:  \xff \r\ncontent-length: %d\r\n\r\n"
        % len(payload),
        payload,
    )


def test_duplicate_long_payloads_become_revisits_of_first_page(spark, corpus):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(read_rows(corpus, "pages", "page_id", "html")):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_rows(archived_pages(spark, corpus), expected)


def test_handles_nulls_duplicates_and_unsafe_urls(frame, archive):
    pages = [
        (2, "a b\r\nWARC-Type: x", LONG),
        (1, None, LONG),
        (1, None, LONG),
        (None, "u", LONG),
    ]
    pages += [(3, "u", SHORT), (4, "u", SHORT), (5, "u", None)]
    archive.add_pages(
        with_conflicting_columns(frame(pages, PAGE_SCHEMA), "head", "content", "bytes")
    )
    long_payload = LONG.encode()
    short_payload = SHORT.encode()
    expected = [
        (2, "a%20b%0D%0AWARC-Type:%20x", "revisit", 1, long_payload),
        *[(1, "about:blank", "response", None, long_payload)] * 2,
    ]
    responses = [(None, long_payload), (3, short_payload), (4, short_payload), (5, b"")]
    expected += [(page_id, "u", "response", None, html) for page_id, html in responses]
    assert_rows(archive.pages(), expected)
    assert archive.payloads().count() == 3


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_warc_files(
    spark, frame, archive, tmp_path, compression
):
    external_records = [
        make_resource_record(bytes(range(256))),
        make_resource_record(b""),
        make_resource_record(b"\r\n\r\nWARC/1.1\r\n"),
        make_resource_record(LONG.encode()),
    ]
    archive.add_pages(
        frame([(1, "u", LONG), (2, "v", LONG)], PAGE_SCHEMA),
        datetime(2025, 1, 2, tzinfo=UTC),
    )
    archive.add_records(frame(external_records, RECORD_SCHEMA))
    records = rows_of(archive.records().drop("content"))
    assert set(external_records) < set(records) and archive.payloads().count() == 4
    assert sorted(
        payload for header, payload in records if b"2025-01-02T00:00:00Z" in header
    ) == [b"", LONG.encode()]

    warc.write_files(archive.records(), str(tmp_path / "files"), compression)
    restored_archive = WebArchive(spark, str(tmp_path / "second"))
    restored_archive.add_records(warc.read_files(spark, str(tmp_path / "files")))
    assert_rows(restored_archive.records().drop("content"), records)


def test_read_fails_on_corrupt_payload(frame, archive, monkeypatch):
    archive.add_pages(frame([(1, "u", LONG)], PAGE_SCHEMA))
    corrupt_payloads = archive.payloads().withColumn("content", F.lit(b"other"))
    monkeypatch.setattr(archive, "payloads", lambda: corrupt_payloads)
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.records().collect()


def test_import_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"".join(make_resource_record(b"payload"))[:-2])
    with pytest.raises(Exception, match="broken WARC record"):
        warc.read_files(spark, str(tmp_path)).collect()
