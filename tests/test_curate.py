"""Tests for curation, publishing and compaction. The corrupt lines are synthetic test data."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    at,
    list_data_files,
    write_raw_file,
    open_duckdb_snapshot,
    make_raw_line,
    stopping_at,
)
from tickflow.errors import (
    ConfigurationError,
    DestinationNotEmptyError,
    EmptyBatchError,
    VerificationError,
)
from tickflow.functions.days import UNDATED, Day
from tickflow.plans.compaction import CompactionReport, compact_curated, compact_raw
from tickflow.plans.curate import CurateReport, curate, curate_new
from tickflow.queries.curation import compact_raw_zone
from tickflow.schemas import CURATED_TICK, DATE_PARTS
from tickflow.sources.bookmark import Bookmark
from tickflow.sources.catalog import derive_namespace
from tickflow.sources.curated_zone import CuratedZone
from tickflow.sources.folders import Folder
from tickflow.sources.inbox import BATCH_BYTES_SETTING
from tickflow.sources.raw_zone import RawZone

DATED_LINE_SCHEMA = f"line STRING, object_key STRING, {DATE_PARTS}"


def test_ticks_are_partitioned_by_event_date(raw, curated):
    write_raw_file(
        raw,
        at(5),
        make_raw_line("A", 1.0, at(2)),
        make_raw_line("A", None, at(5)),
        "cut off {",
    )
    write_raw_file(raw, at(5, 1), '{"symbol":"B","price":2,"timestamp":"soon"}')
    assert curate(raw, curated) == CurateReport(raw_rows=4, kept_rows=2)
    assert curated.days() == [UNDATED, Day(2025, 1, 2)]
    assert_rows(
        curated.read(),
        [("A", 1.0, at(2), 2025, 1, 2), ("B", 2.0, None, None, None, None)],
    )
    assert_rows(curated.read([UNDATED]), [("B", 2.0, None, None, None, None)])


def test_nothing_is_written_when_no_line_has_a_price(raw, curated):
    write_raw_file(raw, at(), make_raw_line("A", None, at()))
    with pytest.raises(EmptyBatchError):
        curate(raw, curated)
    assert not Path(curated.root).exists()


def test_incremental_runs_process_each_file_once_regardless_of_age(
    raw, curated, tmp_path
):
    bookmark = str(tmp_path / "bookmark")
    assert curate_new(raw, curated, bookmark) == CurateReport(0, 0)
    write_raw_file(raw, at(9), make_raw_line("A", 1.0, at(9)), "cut off {")
    assert curate_new(raw, curated, bookmark) == CurateReport(2, 1)
    assert curate_new(raw, curated, bookmark) == CurateReport(0, 0)
    os.utime(write_raw_file(raw, at(1), make_raw_line("A", 2.0, at(-400))), (1e9, 1e9))
    assert curate_new(raw, curated, bookmark) == CurateReport(1, 1)
    write_raw_file(raw, at(10), "cut off {")
    assert curate_new(raw, curated, bookmark) == CurateReport(1, 0)
    assert_rows(curated.rows(), [("A", 1.0, at(9)), ("A", 2.0, at(-400))])


def test_backlog_is_curated_in_multiple_batches(
    raw, curated, tmp_path, settings_changed
):
    rows = [("A", 1.0, at(1, hour)) for hour in range(3)]
    for row in rows:
        write_raw_file(raw, row[2], make_raw_line(*row))
    with settings_changed({BATCH_BYTES_SETTING: "1"}):
        assert curate_new(raw, curated, str(tmp_path / "bookmark")) == CurateReport(
            3, 3
        )
    assert len(list_data_files(curated.root)) == 3
    assert_rows(curated.rows(), rows)


def test_only_changed_partitions_are_relisted(raw, curated, tmp_path, monkeypatch):
    bookmark = str(tmp_path / "bookmark")
    listed_paths = []
    listing = Folder.listing
    for day in (1, 2, 3):
        write_raw_file(raw, at(day), make_raw_line("A", 1.0, at(day)))
    in_progress_file = Path(raw.root, Day(2025, 1, 3).path, "nested", ".part")
    in_progress_file.parent.mkdir()
    in_progress_file.write_text(make_raw_line("C", 1.0, at(3)))
    assert curate_new(raw, curated, bookmark) == CurateReport(3, 3)

    monkeypatch.setattr(
        Folder,
        "listing",
        lambda folder, paths: listed_paths.extend(paths) or listing(folder, paths),
    )
    in_progress_file.rename(in_progress_file.with_name("a b%.json"))
    write_raw_file(raw, at(1, 5), make_raw_line("B", 1.0, at(1)))
    assert [curate_new(raw, curated, bookmark) for _ in range(2)] == [
        CurateReport(2, 2),
        CurateReport(0, 0),
    ]
    assert sorted(map(Day.from_path, listed_paths)) == [
        Day(2025, 1, 1),
        Day(2025, 1, 3),
    ]


@pytest.mark.parametrize(
    "step",
    [(Bookmark, "_commit"), (Folder, "take_files_of"), (Folder, "take_files_of", 1)],
)
def test_rerun_recovers_from_interrupted_commit_without_duplicates(
    spark, raw, curated, tmp_path, step
):
    write_raw_file(raw, at(), make_raw_line("A", 1.0, at()))
    with stopping_at(*step):
        curate_new(raw, curated, str(tmp_path / "bookmark"))
    curate_new(raw, curated, str(tmp_path / "bookmark"))
    assert_rows(curated.rows(curated.days()), [("A", 1.0, at())])
    assert curated.files().count() == 1
    assert spark.table(curated.publish(derive_namespace(curated.folder))).count() == 1


def test_batch_and_incremental_runs_share_zone_but_reject_file_sink_output(
    raw, curated, tmp_path
):
    write_raw_file(raw, at(), make_raw_line("A", 1.0, at()))
    curate(raw, curated)
    curate_new(raw, curated, str(tmp_path / "bookmark"))
    assert curated.rows().count() == 2
    Path(curated.root, "_spark_metadata").mkdir()
    with pytest.raises(ConfigurationError):
        curate(raw, curated)
    with pytest.raises(ConfigurationError):
        curate_new(raw, curated, str(tmp_path / "other bookmark"))


def test_partition_of_identical_lines_is_written_by_multiple_tasks(
    spark, raw, curated, tmp_path, settings_changed
):
    lines_df = spark.range(0, 400_000, numPartitions=16).select(
        F.lit(make_raw_line("A", 1.0, at())), F.lit(at())
    )
    with settings_changed({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        raw.append_lines(lines_df.toDF("line", "landed_at"))
        curate_new(raw, curated, str(tmp_path / "bookmark"))
    for df, file_col in (
        (raw.lines(), "object_key"),
        (curated.versions(), "file_name"),
    ):
        rows_per_file = [
            row_count for _, row_count in df.groupBy(file_col).count().collect()
        ]
        assert sum(rows_per_file) == 400_000 and max(rows_per_file) <= 150_000


def test_published_table_is_partitioned_and_external(spark, curated, ticks):
    curated.append(ticks(("A", 1.0, at()), ("A", 1.0, None)))
    files = list_data_files(curated.root)
    table_name = curated.publish(derive_namespace(curated.folder))
    assert [
        col.name for col in spark.catalog.listColumns(table_name) if col.isPartition
    ] == ["year", "month", "day"]
    assert spark.table(table_name).filter("year IS NULL").count() == 1
    spark.sql(f"DROP TABLE {table_name}")
    assert list_data_files(curated.root) == files


def test_publish_rejects_table_name_registered_to_another_location(
    spark, curated, ticks, tmp_path
):
    other_zone = CuratedZone(spark, str(tmp_path / "someone's zone"))
    other_zone.append(ticks(("A", 1.0, at())))
    namespace = derive_namespace(other_zone.folder)
    other_zone.publish(namespace)
    assert spark.table(other_zone.publish(namespace)).count() == 1
    with pytest.raises(ConfigurationError):
        curated.publish(namespace)


def test_raw_compaction_is_lossless_and_limits_file_size(spark, raw, tmp_path):
    lines = ["", " ", "Åξ ", *[make_raw_line("A", 1.0, at())] * 197]
    for minute, line in enumerate(lines):
        write_raw_file(raw, at(1, 0, minute), line)
    write_raw_file(raw, at(2), *lines)
    compacted = RawZone(spark, str(tmp_path / "compacted"))
    size_bytes = sum(len(line.encode()) for line in lines)
    manifest_df = compact_raw(raw.lines(), compacted, target_file_bytes=size_bytes // 3)
    assert_rows(
        manifest_df,
        [
            (date(2025, 1, 1), 200, 200, size_bytes, 4),
            (date(2025, 1, 2), 1, 200, size_bytes, 1),
        ],
    )
    assert_rows(compacted.lines().select("line"), [(line,) for line in lines * 2])
    assert all(
        file.stat().st_size < size_bytes / 2
        for file in Path(compacted.root).glob("*/*/day=1/part-*")
    )
    with pytest.raises(DestinationNotEmptyError):
        compact_raw(raw.lines(), compacted)


def test_raw_compaction_preserves_byte_order_mark(frame, raw):
    lines = ["\ufeff{}", "{}"]
    compact_raw(
        frame([(line, "file", 2025, 1, 1) for line in lines], DATED_LINE_SCHEMA), raw
    )
    assert_rows(raw.lines().select("line"), [(line,) for line in lines])


def test_raw_compaction_fails_verification_when_lines_do_not_round_trip(frame, raw):
    with pytest.raises(VerificationError):
        compact_raw(frame([("two\nlines", "file", 2025, 1, 1)], DATED_LINE_SCHEMA), raw)


def test_raw_compaction_manifest_matches_snapshot_totals(spark, awkward_snapshot):
    expected = open_duckdb_snapshot(awkward_snapshot).sql(
        """SELECT CAST(timezone('UTC', landed_at) AS DATE), count(DISTINCT object_key), count(*), sum(strlen(line)), 1
        FROM raw_ticks GROUP BY 1"""
    )
    assert_rows(compact_raw_zone(spark, awkward_snapshot), expected.fetchall())


def test_curated_compaction_keeps_latest_version_and_preserves_write_times(
    spark, frame, ticks, curated, tmp_path
):
    curated.restore(
        frame(
            [("A", 9.0, at(), "old", at(2)), ("B", 5.0, at(), "old", at(2))],
            CURATED_TICK,
        )
    )
    curated.append(ticks(("A", 1.0, at()), (None, 3.0, at()), (None, 3.0, at())))
    compacted = CuratedZone(spark, str(tmp_path / "compacted"))
    assert compact_curated(curated.versions(), compacted) == CompactionReport(
        rows_before=5, rows_after=4
    )
    assert_rows(
        compacted.rows(),
        [("A", 1.0, at()), ("B", 5.0, at()), (None, 3.0, at()), (None, 3.0, at())],
    )
    assert_rows(
        compacted.versions().filter("symbol = 'B'").select("written_at"), [(at(2),)]
    )
    assert len(list_data_files(compacted.root)) == 1
