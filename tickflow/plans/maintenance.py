"""Compact a live lake and expire old raw partitions between pipeline cycles.

Raw files are owned by their producer, so they are never deleted here. Expired and compacted files are marked as
retired instead: the zone stops reading them, and `RawZone.retired` lists them for the owner to delete at any time.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from tickflow.functions.days import UNDATED, Day, in_days
from tickflow.operators.joins import join_lookup
from tickflow.plans.compaction import compact_raw
from tickflow.plans.load import discover_partitions, find_pending_days
from tickflow.plans.reporting import logged
from tickflow.plans.workflow import Lake
from tickflow.schemas import DATE_COLUMNS
from tickflow.session import run_concurrently, materialize
from tickflow.sources.bookmark import Bookmark
from tickflow.sources.raw_zone import RawZone

SMALL_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class ZoneChange:
    """File and row counts for the data that maintenance replaced or expired (before) and wrote (after) in a zone."""

    files_before: int = 0
    rows_before: int = 0
    files_after: int = 0
    rows_after: int = 0


@dataclass(frozen=True)
class MaintenanceReport:
    """The changes made to the raw and curated zones."""

    raw: ZoneChange
    curated: ZoneChange


@logged
def maintain(
    lake: Lake, keep_raw_from: date, small_file_bytes: int = SMALL_FILE_BYTES
) -> MaintenanceReport:
    """Expire raw days before `keep_raw_from` and compact days whose mean file size is below `small_file_bytes`.

    Uncurated raw files are left untouched, and compacted files are not curated again. Curated partitions keep all
    rows and their loaded or pending status. An interrupted run is completed by the next run or cycle.
    """
    bookmark = Bookmark(lake.raw.spark, lake.curate_bookmark)
    bookmark.recover()
    raw_change, curated_change = run_concurrently(
        lake.raw.spark,
        lambda: _maintain_raw(
            lake.raw, bookmark, Day.of(keep_raw_from), small_file_bytes
        ),
        lambda: _compact_curated(lake, small_file_bytes),
    )
    return MaintenanceReport(raw_change, curated_change)


def _needs_compaction(file_count: int, total_bytes: int, small_file_bytes: int) -> bool:
    return file_count > 1 and total_bytes < file_count * small_file_bytes


def _maintain_raw(
    raw: RawZone, bookmark: Bookmark, retention_start: Day, small_file_bytes: int
) -> ZoneChange:
    processed_files = materialize(
        raw.files().join(bookmark.handled(), "name", "left_semi"), "curated-raw-files"
    )
    daily_stats = (
        processed_files.groupBy(*DATE_COLUMNS)
        .agg(F.count(F.lit(1)), F.sum("size"))
        .collect()
    )
    sizes = {day: row[3:] for row in daily_stats if (day := Day(*row[:3])) != UNDATED}
    expired_days = [day for day in sizes if day.key < retention_start.key]
    days_to_compact = [
        day
        for day in sizes.keys() - expired_days
        if _needs_compaction(*sizes[day], small_file_bytes)
    ]
    if not expired_days and not days_to_compact:
        return ZoneChange()

    files_to_retire = processed_files.filter(
        in_days([*expired_days, *days_to_compact])
    ).select("name")
    lines = join_lookup(
        raw.lines([*expired_days, *days_to_compact]),
        files_to_retire.toDF("object_key"),
        ["object_key"],
        "left_semi",
    )
    with bookmark.transaction(raw.retired_list, raw.folder, bookmark.table) as (
        retired_staging,
        raw_staging,
        bookmark_staging,
    ):
        compacted_zone = RawZone(raw.spark, raw_staging.path)
        manifest = compact_raw(
            lines.filter(in_days(days_to_compact)), compacted_zone
        ).collect()
        expired_line_count = lines.filter(in_days(expired_days)).count()
        bookmark.mark(compacted_zone.files(), bookmark_staging)
        files_to_retire.write.mode("append").parquet(retired_staging.path)
    files_before = sum(sizes[day][0] for day in [*expired_days, *days_to_compact])
    retained_line_count = sum(entry.line_count for entry in manifest)
    return ZoneChange(
        files_before,
        expired_line_count + retained_line_count,
        sum(entry.output_files for entry in manifest),
        retained_line_count,
    )


def _compact_curated(lake: Lake, small_file_bytes: int) -> ZoneChange:
    curated = lake.curated
    curated.recover()
    summaries = curated.summaries().items()
    file_counts_by_day = {
        day: summary.files
        for day, summary in summaries
        if _needs_compaction(summary.files, summary.size, small_file_bytes)
    }
    if not file_counts_by_day:
        return ZoneChange()
    loaded_days = (
        file_counts_by_day.keys()
        - find_pending_days(
            discover_partitions(curated, file_counts_by_day),
            curated,
            lake.warehouse.ledger(),
        ).keys()
    )
    rows_before = curated.rows(file_counts_by_day).count()
    curated.compact(file_counts_by_day)
    if loaded_days:
        lake.warehouse.record_loads(discover_partitions(curated, loaded_days))
    files_after = sum(
        summary.files for summary in curated.summaries(file_counts_by_day).values()
    )
    return ZoneChange(
        sum(file_counts_by_day.values()),
        rows_before,
        files_after,
        curated.rows(file_counts_by_day).count(),
    )
