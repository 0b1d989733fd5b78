"""Curating the raw zone, publishing the curated zone, and compacting both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.days import with_date_parts
from tickflow.operators import curation, raw_reports
from tickflow.plans.compaction import compact_curated, compact_raw
from tickflow.plans.curate import curate, curate_new
from tickflow.queries import shared_sql as sql
from tickflow.queries.replay import (
    SnapshotReplay,
    is_before_cutover,
    split_into_batches,
)
from tickflow.schemas import DATE_COLUMNS, TICK_COLUMNS
from tickflow.sources.snapshot import read_table

_CURATED_TABLE_SQL = (
    f"SELECT symbol, price, timestamp, {sql.date_parts()} FROM curated_ticks"
)


def _parsed(spark: SparkSession, snapshot: str) -> DataFrame:
    return curation.parse_lines(read_table(spark, snapshot, "raw_ticks")).select(
        *TICK_COLUMNS
    )


def raw_json_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the raw zone's files with the raw schema: one row per line, with its arrival date partition columns."""
    lines = SnapshotReplay(spark, snapshot).restore_raw().lines()
    return curation.parse_lines(lines).select(*TICK_COLUMNS, *DATE_COLUMNS)


RAW_JSON_SCAN_SQL = f"""
    WITH {sql.RAW_TICKS_CTES} SELECT symbol, price, time_text AS timestamp, {sql.date_parts("landed_at")} FROM fields"""


def drop_null_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the raw ticks with a non-null price, leaving timestamps as strings."""
    return curation.drop_null_prices(_parsed(spark, snapshot))


DROP_NULL_PRICES_SQL = (
    f"WITH {sql.RAW_TICKS_CTES} SELECT symbol, price, time_text AS timestamp FROM kept"
)


def normalize_ticks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert every raw line to a typed tick, with nulls for unparseable fields."""
    return curation.normalize(_parsed(spark, snapshot))


NORMALIZE_TICKS_SQL = (
    f"WITH {sql.RAW_TICKS_CTES} SELECT symbol, price, timestamp FROM parsed"
)


def event_date_parts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every curated tick with the UTC year, month and day of its timestamp."""
    return with_date_parts(
        read_table(spark, snapshot, "curated_ticks").select(*TICK_COLUMNS)
    )


EVENT_DATE_PARTS_SQL = _CURATED_TABLE_SQL


def require_non_empty(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the cleaned ticks, failing fast if none remain."""
    return curation.require_non_empty(
        curation.curate_lines(read_table(spark, snapshot, "raw_ticks"))
    )


REQUIRE_NON_EMPTY_SQL = (
    f"WITH {sql.RAW_TICKS_CTES} SELECT symbol, price, timestamp FROM kept"
)


def row_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the raw lines before and after cleaning in a single scan."""
    return _parsed(spark, snapshot).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count("price").alias("kept_rows")
    )


ROW_COUNTS_SQL = f"WITH {sql.RAW_TICKS_CTES} SELECT count(*) AS raw_rows, count(price) AS kept_rows FROM fields"


def curated_parquet_sink(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append the curated ticks to an empty zone and read them back with their partition columns."""
    replay = SnapshotReplay(spark, snapshot)
    replay.curated.append(replay.table("curated_ticks"))
    return replay.curated.read()


CURATED_PARQUET_SINK_SQL = _CURATED_TABLE_SQL


def curate_ticks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Curate the whole raw zone into an empty curated zone and return the curated rows."""
    replay = SnapshotReplay(spark, snapshot)
    curate(replay.restore_raw(), replay.curated)
    return replay.curated.read()


CURATE_TICKS_SQL = f"WITH {sql.RAW_TICKS_CTES} SELECT symbol, price, timestamp, {sql.date_parts()} FROM kept"


def incremental_curate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Incrementally curate two batches of raw files, rerun with no new input, and return the curated rows."""
    replay = SnapshotReplay(spark, snapshot)
    bookmark = f"{replay.root}/bookmark"
    for batch in split_into_batches(
        replay.table("raw_ticks"), is_before_cutover("landed_at")
    ):
        replay.raw.append_lines(batch)
        curate_new(replay.raw, replay.curated, bookmark)
    curate_new(replay.raw, replay.curated, bookmark)
    return replay.curated.read()


INCREMENTAL_CURATE_SQL = CURATE_TICKS_SQL


def curate_row_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the retained, malformed and null-price raw lines per arrival date."""
    return raw_reports.summarize_line_outcomes(read_table(spark, snapshot, "raw_ticks"))


CURATE_ROW_COUNTS_SQL = f"""
    WITH {sql.RAW_TICKS_CTES}
    SELECT {sql.utc_date("landed_at")} AS arrival_date, count(*) AS raw_lines,
        count(*) FILTER (NOT well_formed) AS malformed_lines,
        count(*) FILTER (well_formed AND price IS NULL) AS null_price_lines,
        count(price) AS kept_lines, count(price) FILTER (timestamp IS NULL) AS undated_lines
    FROM parsed GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize arrival delays by event date and arrival date, to help size the lookback window for loads."""
    return raw_reports.summarize_arrival_delays(
        read_table(spark, snapshot, "raw_ticks")
    )


LATE_ARRIVAL_REPORT_SQL = f"""
    WITH {sql.RAW_TICKS_CTES}
    SELECT {sql.utc_date("timestamp")} AS tick_date, {sql.utc_date("landed_at")} AS arrival_date,
        count(*) AS tick_count, count(*) FILTER (delay > 300) AS late_count,
        count(*) FILTER (delay < 0) AS early_count, max(delay) AS max_delay_seconds
    FROM (SELECT *, {sql.seconds_between("timestamp", "landed_at")} AS delay FROM kept WHERE timestamp IS NOT NULL)
    GROUP BY ALL"""


def curated_external_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the curated zone as an external table and query it for row counts per partition."""
    replay = SnapshotReplay(spark, snapshot)
    replay.restore_curated()
    return (
        replay.publish_curated()
        .groupBy(*DATE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


CURATED_EXTERNAL_TABLE_SQL = (
    f"SELECT {sql.date_parts()}, count(*) AS row_count FROM curated_ticks GROUP BY ALL"
)


def publish_curated_catalog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the curated zone after each of two batches, and return all rows of the catalog table."""
    replay = SnapshotReplay(spark, snapshot)
    for batch in split_into_batches(
        replay.table("curated_ticks"), is_before_cutover("written_at")
    ):
        replay.curated.append(batch)
        table = replay.publish_curated()
    return table


PUBLISH_CURATED_CATALOG_SQL = _CURATED_TABLE_SQL


def compact_raw_zone(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compact the raw zone's small files into a few per day, and return the verified manifest."""
    replay = SnapshotReplay(spark, snapshot)
    return compact_raw(
        with_date_parts(replay.table("raw_ticks"), "landed_at"), replay.raw
    )


def compact_curated_zone(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compact the curated zone, keeping only the latest version of each tick, and return its rows."""
    replay = SnapshotReplay(spark, snapshot)
    compact_curated(replay.table("curated_ticks"), replay.curated)
    return replay.curated.read()


COMPACT_CURATED_ZONE_SQL = f"""
    {_CURATED_TABLE_SQL}
    QUALIFY NOT ({sql.HAS_KEY})
        OR row_number() OVER (PARTITION BY symbol, timestamp ORDER BY written_at DESC, price DESC) = 1"""
