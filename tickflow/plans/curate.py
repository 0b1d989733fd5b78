"""The curate stage: convert raw JSON lines to typed Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickflow.operators.curation import curate_lines, require_non_empty
from tickflow.plans.reporting import logged
from tickflow.sources.bookmark import Bookmark
from tickflow.sources.curated_zone import CuratedZone
from tickflow.sources.raw_zone import RawZone


@dataclass(frozen=True)
class CurateReport:
    """Counts of raw lines read and ticks written."""

    raw_rows: int
    kept_rows: int


@logged
def curate(raw: RawZone, curated: CuratedZone) -> CurateReport:
    """Append all ticks in the raw zone to the curated zone. Use `curate_new` for incremental runs.

    Raises `EmptyBatchError` before writing if no line has a price. Both counts are collected during the write, so
    the raw zone is scanned once.
    """
    lines = raw.lines()
    require_non_empty(curate_lines(lines))
    return _append(lines, curated)


@logged
def curate_new(raw: RawZone, curated: CuratedZone, bookmark: str) -> CurateReport:
    """Curate each raw file not yet recorded in `bookmark` exactly once.

    Safe to interrupt at any point: a batch's ticks are committed together with its bookmark update. There is
    no watermark, so late-arriving ticks are always written to their own date partition.
    """
    bookmark_store = Bookmark(raw.spark, bookmark)
    reports = []
    curated.recover()
    for batch in bookmark_store.new_files(raw.folder):
        with bookmark_store.handling(batch, curated.folder) as (curated_staging,):
            lines = batch.read(raw.spark.read.format("text")).toDF("line")
            reports.append(_append(lines, CuratedZone(raw.spark, curated_staging.path)))
    return CurateReport(
        sum(report.raw_rows for report in reports),
        sum(report.kept_rows for report in reports),
    )


def _append(lines: DataFrame, curated: CuratedZone) -> CurateReport:
    observation = Observation()
    written_count = curated.append(
        curate_lines(lines.observe(observation, F.count(F.lit(1)).alias("lines")))
    )
    # Spark prunes empty stages from the plan at runtime, which also discards their observed metrics.
    return CurateReport(
        observation.get["lines"] if written_count else lines.count(), written_count
    )
