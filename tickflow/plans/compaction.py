"""Compact a zone into fewer files. Output is written to a new location and the source is left unchanged."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.errors import VerificationError
from tickflow.operators.curation import drop_superseded
from tickflow.operators.joins import join_lookup
from tickflow.plans.reporting import logged
from tickflow.schemas import DATE_COLUMNS, DATE_PARTS
from tickflow.session import small_frame
from tickflow.sources.curated_zone import CuratedZone
from tickflow.sources.raw_zone import RawZone
from tickflow.sources.writers import appending, require_no_partitions

TARGET_FILE_BYTES = 128 * 1024 * 1024

_MANIFEST_SCHEMA = f"{DATE_PARTS}, source_files BIGINT, line_count BIGINT, line_bytes BIGINT, output_files BIGINT"


@dataclass(frozen=True)
class CompactionReport:
    """Row counts of the curated zone before and after compaction."""

    rows_before: int
    rows_after: int


@dataclass(frozen=True)
class _DaySize:
    files: int
    lines: int
    bytes: int


@logged
def compact_curated(versions: DataFrame, destination: CuratedZone) -> CompactionReport:
    """Write the latest version of each tick, and all ticks without a key, to an empty curated zone."""
    require_no_partitions(destination.folder)
    return CompactionReport(
        versions.count(), destination.restore(drop_superseded(versions))
    )


def compact_raw(
    lines: DataFrame, destination: RawZone, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Copy dated raw lines, byte for byte, into an empty raw zone with files of about `target_file_bytes`.

    A day's file count never increases. The output is read back, and `VerificationError` is raised if its line
    or byte counts differ from the input. Returns a manifest with one row per arrival date.
    """
    require_no_partitions(destination.folder)
    input_sizes = _collect_day_sizes(lines)
    if input_sizes:
        _write_files(lines, destination, input_sizes, target_file_bytes)
    output_sizes = _collect_day_sizes(destination.lines())
    for day in input_sizes.keys() | output_sizes.keys():
        expected = input_sizes.get(day)
        actual = output_sizes.get(day)
        if not (
            expected
            and actual
            and (expected.lines, expected.bytes) == (actual.lines, actual.bytes)
        ):
            raise VerificationError(
                f"day {day} held {expected}, but {destination.root} holds {actual}"
            )
    manifest = [
        (*day, size.files, size.lines, size.bytes, output_sizes[day].files)
        for day, size in input_sizes.items()
    ]
    return (
        small_frame(destination.spark, manifest, _MANIFEST_SCHEMA)
        .select(F.make_date(*DATE_COLUMNS).alias("arrival_date"), "*")
        .drop(*DATE_COLUMNS)
    )


def _collect_day_sizes(lines: DataFrame) -> dict[tuple[int, int, int], _DaySize]:
    """Return the file, line and byte counts of each day. Collects one row per day to the driver."""
    sizes = lines.groupBy(*DATE_COLUMNS).agg(
        F.count_distinct("object_key"), F.count(F.lit(1)), F.sum(F.octet_length("line"))
    )
    return {row[:3]: _DaySize(*row[3:]) for row in sizes.collect()}


def _file_number() -> Column:
    """Hash a day's lines evenly across its files, salting with the input partition ID to spread duplicate lines."""
    file_offset = F.pmod(
        F.xxhash64("object_key", "line", "_origin"), F.col("file_count")
    )
    return (F.col("first_file") + file_offset).cast("int")


def _write_files(
    lines: DataFrame,
    destination: RawZone,
    sizes: dict[tuple[int, int, int], _DaySize],
    target_file_bytes: int,
) -> None:
    """Number the output files across all days and write each file in its own task."""
    layout, total_files = [], 0
    for day, size in sizes.items():
        file_count = min(size.files, -(-(size.bytes + size.lines) // target_file_bytes))
        layout.append((*day, total_files, file_count))
        total_files += file_count
    files_per_day = small_frame(
        destination.spark, layout, f"{DATE_PARTS}, first_file INT, file_count INT"
    )
    repartitioned = (
        join_lookup(
            lines.withColumn("_origin", F.spark_partition_id()),
            files_per_day,
            DATE_COLUMNS,
        )
        .select("line", *DATE_COLUMNS, _file_number().alias("_file"))
        .repartitionById(total_files, "_file")
        .drop("_file")
        # Readers strip a byte order mark at the start of a file, so sort lines that begin with one last.
        .sortWithinPartitions(*DATE_COLUMNS, F.col("line").startswith("\ufeff"))
    )
    appending(repartitioned).partitionBy(*DATE_COLUMNS).text(destination.root)
