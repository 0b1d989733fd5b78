"""Loading the warehouse from the curated zone: individual steps, complete loads and end-to-end workflows."""

from contextlib import suppress
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.days import partition_path, with_date_parts
from tickflow.operators import partitions
from tickflow.plans import load, workflow
from tickflow.plans.maintenance import maintain
from tickflow.plans.quality_gate import QualityGate
from tickflow.queries import shared_sql as sql
from tickflow.queries.ingestion import MULTI_SOURCE_INGEST_SQL
from tickflow.queries.quality import TICK_QUALITY_GATE_SQL
from tickflow.queries.replay import (
    CUTOVER,
    SnapshotReplay,
    is_before_cutover,
    split_into_batches,
)
from tickflow.schemas import DATE_COLUMNS
from tickflow.session import run_concurrently
from tickflow.sources.snapshot import read_table

BACKFILL_RANGE = (date(2024, 12, 26), date(2025, 1, 5))
RAW_RETENTION_START = date(2025, 1, 1)
FIRST_CYCLE_END = CUTOVER + timedelta(hours=12)

_PARTITIONED_TICKS_SQL = (
    f"(SELECT *, {sql.partition_path()} AS partition_path FROM curated_ticks)"
)


def list_partitions(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the curated day partitions with their file counts, row counts and fingerprints, flagging the latest."""
    return partitions.build_partition_inventory(
        with_date_parts(read_table(spark, snapshot, "curated_ticks"))
    )


def latest_partition(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the latest dated partition from the curated zone's file listing."""
    fingerprints = partitions.fingerprint_partitions(
        SnapshotReplay(spark, snapshot).restore_curated().files()
    )
    return partitions.get_latest_partition(fingerprints).select(
        "partition_path", *DATE_COLUMNS
    )


LATEST_PARTITION_SQL = f"""
    SELECT partition_path, {sql.date_parts()} FROM {_PARTITIONED_TICKS_SQL}
    WHERE timestamp IS NOT NULL ORDER BY timestamp DESC LIMIT 1"""


def pending_partitions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the partitions that the next load would process, with the reason each is pending."""
    curated = with_date_parts(read_table(spark, snapshot, "curated_ticks"))
    return partitions.find_pending_partitions(
        curated, read_table(spark, snapshot, "load_ledger")
    )


PENDING_PARTITIONS_SQL = f"""
    SELECT partition_path, CASE WHEN last_loaded_at IS NULL THEN 'new' ELSE 'grown' END AS reason, last_loaded_at,
        count(*) AS row_count, count(*) FILTER (coalesce(written_at > last_loaded_at, true)) AS unseen_rows
    FROM {_PARTITIONED_TICKS_SQL}
    LEFT JOIN (SELECT partition_path, max(loaded_at) AS last_loaded_at FROM load_ledger GROUP BY ALL)
        USING (partition_path)
    GROUP BY ALL HAVING unseen_rows > 0"""


def stage_partition(spark: SparkSession, snapshot: str) -> DataFrame:
    """Overwrite the staging table with the curated partitions, and return its rows."""
    curated, warehouse = SnapshotReplay(spark, snapshot).restore_for_load("staged")
    load.stage_days(curated, warehouse, curated.days())
    return warehouse.staging()


STAGE_PARTITION_SQL = f"SELECT symbol, price, timestamp, {sql.date_parts()} FROM curated_ticks WHERE {sql.IS_VALID_SYMBOL_LENGTH}"


def ledger_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Record a load of every curated partition, and return the ledger's row count per partition path."""
    curated, warehouse = SnapshotReplay(spark, snapshot).restore_for_load("ledger")
    warehouse.record_loads(load.discover_partitions(curated))
    return (
        warehouse.ledger()
        .groupBy("partition_path")
        .agg(F.count(F.lit(1)).alias("loads"))
    )


LEDGER_APPEND_SQL = f"""
    SELECT partition_path, count(*) AS loads
    FROM (SELECT partition_path FROM load_ledger UNION ALL SELECT DISTINCT partition_path FROM {_PARTITIONED_TICKS_SQL})
    GROUP BY ALL"""


def load_latest_partition(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the latest curated partition unless it is already in the ledger, and return the fact table."""
    curated, warehouse = SnapshotReplay(spark, snapshot).restore_for_load(
        "fact", "ledger"
    )
    load.load_latest(curated, warehouse)
    return warehouse.fact.rows()


LOAD_LATEST_PARTITION_SQL = f"""
    WITH batch AS (
        FROM {_PARTITIONED_TICKS_SQL} SEMI JOIN ({LATEST_PARTITION_SQL}) USING (partition_path)
        ANTI JOIN load_ledger USING (partition_path))
    {sql.loaded("batch")}"""


def incremental_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load every curated partition that is new or has new rows, and return the fact table."""
    curated, warehouse = SnapshotReplay(spark, snapshot).restore_for_load(
        "fact", "ledger"
    )
    load.load_pending(curated, warehouse)
    return warehouse.fact.rows()


INCREMENTAL_LOAD_SQL = f"""
    WITH batch AS (FROM {_PARTITIONED_TICKS_SQL} SEMI JOIN ({PENDING_PARTITIONS_SQL}) USING (partition_path))
    {sql.loaded("batch")}"""


def gated_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load only those pending partitions that pass the quality gate, and return the fact table."""
    replay = SnapshotReplay(spark, snapshot)
    curated, warehouse = replay.restore_for_load("fact", "ledger")
    load.load_pending(
        curated, warehouse, gate=QualityGate(spark, f"{replay.root}/gate")
    )
    return warehouse.fact.rows()


GATED_LOAD_SQL = f"""
    WITH batch AS (
        FROM {_PARTITIONED_TICKS_SQL} SEMI JOIN ({PENDING_PARTITIONS_SQL}) USING (partition_path)
        WHERE {sql.utc_date("timestamp")} IN (SELECT tick_date FROM ({TICK_QUALITY_GATE_SQL}) WHERE passed))
    {sql.loaded("batch")}"""


def _interrupt_at_step(last_step: load.LoadStep, step: load.LoadStep) -> None:
    if step == last_step:
        raise InterruptedError(step)


def load_restart_recovery(spark: SparkSession, snapshot: str) -> DataFrame:
    """Simulate crash recovery: start with stale staging rows, interrupt the load after each step, and restart it.

    Returns per-partition counts of final fact rows, ledger rows added by the simulation, and rows left in staging.
    """
    replay = SnapshotReplay(spark, snapshot)
    curated, _ = replay.restore_for_load("fact", "ledger", "staged")
    for step in load.LoadStep:
        with suppress(InterruptedError):
            load.load_pending(
                curated,
                replay.open_warehouse(),
                on_step=partial(_interrupt_at_step, step),
            )
    warehouse = replay.open_warehouse()
    load.load_pending(curated, warehouse)

    path_col = partition_path().alias("partition_path")
    dfs_by_metric = {
        "fact_rows": warehouse.fact.read().select(path_col),
        "ledger_rows_added": warehouse.ledger()
        .drop("fingerprint")
        .exceptAll(replay.table("load_ledger")),
        "staging_rows": warehouse.staging().select(path_col),
    }
    report = curated.files().select(path_col).distinct()
    for metric, df in dfs_by_metric.items():
        counts = df.groupBy("partition_path").agg(F.count(F.lit(1)).alias(metric))
        report = report.join(counts, "partition_path", "full")
    return report.fillna(0)


LOAD_RESTART_RECOVERY_SQL = f"""
    SELECT partition_path, count(is_fact) AS fact_rows,
        CAST(partition_path IN (SELECT partition_path FROM ({PENDING_PARTITIONS_SQL})) AS BIGINT) AS ledger_rows_added,
        CAST(0 AS BIGINT) AS staging_rows
    FROM (
        SELECT {sql.partition_path()} AS partition_path, true AS is_fact FROM ({INCREMENTAL_LOAD_SQL})
        UNION ALL SELECT partition_path, NULL FROM {_PARTITIONED_TICKS_SQL})
    GROUP BY partition_path"""


def backfill_date_range(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the fact partitions in `BACKFILL_RANGE` from the curated zone, and return the fact table."""
    curated, warehouse = SnapshotReplay(spark, snapshot).restore_for_load("fact")
    load.backfill(curated, warehouse, *BACKFILL_RANGE)
    return warehouse.fact.rows()


_IN_BACKFILL = f"coalesce({sql.utc_date('timestamp')} BETWEEN '{BACKFILL_RANGE[0]}' AND '{BACKFILL_RANGE[1]}', false)"
BACKFILL_DATE_RANGE_SQL = f"""
    SELECT symbol, price, timestamp FROM fact_prices WHERE NOT {_IN_BACKFILL}
    UNION ALL SELECT symbol, price, timestamp FROM curated_ticks WHERE {_IN_BACKFILL} AND {sql.IS_VALID_SYMBOL_LENGTH}"""


def curate_then_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Curate the raw zone, load the result once curation succeeds, and return the fact table."""
    replay = SnapshotReplay(spark, snapshot)
    run_concurrently(
        spark, replay.restore_raw, lambda: replay.restore_warehouse("fact")
    )
    lake = workflow.Lake.at(spark, replay.root)
    workflow.curate_then_load(lake)
    return lake.warehouse.fact.rows()


CURATE_THEN_LOAD_SQL = f"WITH {sql.RAW_TICKS_CTES} {sql.loaded('kept')}"


def quotes_to_fact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run two workflow cycles over the quote responses, and return the fact table.

    The first cycle ends at noon, so the second must reload a partition that has received new rows.
    """
    replay = SnapshotReplay(spark, snapshot)
    lake = workflow.Lake.at(spark, replay.root)
    load.bootstrap_warehouse(lake.warehouse, fact=replay.table("fact_prices"))
    for batch in split_into_batches(
        replay.table("quote_responses"), F.col("fetched_at") < FIRST_CYCLE_END
    ):
        batch.write.mode("append").parquet(lake.inbox)
        workflow.run_cycle(lake)
    return lake.warehouse.fact.rows()


QUOTES_TO_FACT_SQL = f"""
    WITH {sql.validation_ctes("quote_responses")}, accepted AS (FROM judged WHERE reason IS NULL)
    {sql.loaded("accepted")}"""


def quotes_to_mart(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run two cycles for all providers with publishing, the quality gate and mart refresh, and return the mart.

    A partition that receives new rows is revalidated in full. If it then fails the gate, its previously loaded
    rows are retained.
    """
    replay = SnapshotReplay(spark, snapshot)
    lake = workflow.Lake.at(spark, replay.root)
    load.bootstrap_warehouse(lake.warehouse, fact=replay.table("fact_prices"))
    lake.mart.refresh()
    for batch in split_into_batches(
        replay.table("quote_responses"), F.col("fetched_at") < FIRST_CYCLE_END
    ):
        batch.write.mode("append").parquet(lake.inbox)
        workflow.run_cycle(
            lake,
            sources=replay.table("quote_sources"),
            publish=True,
            gated=True,
            refresh_mart=True,
        )
    return lake.mart.bars.rows()


def _passes_gate(ticks_sql: str) -> str:
    passed_dates_sql = f"WITH curated_ticks AS ({ticks_sql}) SELECT tick_date FROM ({TICK_QUALITY_GATE_SQL}) WHERE passed"
    return f"{sql.utc_date('timestamp')} IN ({passed_dates_sql})"


_IN_FIRST_CYCLE = f"timestamp < TIMESTAMPTZ '{FIRST_CYCLE_END}'"
QUOTES_TO_MART_SQL = f"""
    WITH accepted AS MATERIALIZED ({MULTI_SOURCE_INGEST_SQL}),
    admitted AS (
        FROM accepted WHERE {_passes_gate("FROM accepted")}
            OR {_IN_FIRST_CYCLE} AND {_passes_gate(f"FROM accepted WHERE {_IN_FIRST_CYCLE}")})
    SELECT symbol, {sql.utc_date("timestamp")} AS tick_date, arg_min(price, timestamp) AS open_price,
        max(price) AS high_price, min(price) AS low_price, arg_max(price, timestamp) AS close_price,
        count(*) AS tick_count
    FROM (
        SELECT symbol, timestamp, max(price) AS price FROM ({sql.loaded("admitted")})
        WHERE {sql.IS_VALID_TICK} GROUP BY ALL)
    GROUP BY ALL"""


def maintain_live_lake(spark: SparkSession, snapshot: str) -> DataFrame:
    """Curate and load two batches of raw files, compacting the lake and expiring old raw partitions in between.

    Returns the final row and file counts per day for the raw zone, the curated zone and the fact table.
    """
    replay = SnapshotReplay(spark, snapshot)
    lake = workflow.Lake.at(spark, replay.root)
    first_batch, second_batch = split_into_batches(
        replay.table("raw_ticks"), is_before_cutover("landed_at")
    )
    lake.raw.append_lines(first_batch)
    workflow.curate_then_load(lake)
    maintain(lake, RAW_RETENTION_START)
    lake.raw.append_lines(second_batch)
    workflow.curate_then_load(lake)

    dfs_by_zone = {
        "raw": lake.raw.lines().select(*DATE_COLUMNS, "object_key"),
        "curated": lake.curated.read().select(*DATE_COLUMNS, "_metadata.file_name"),
        "fact": lake.warehouse.fact.read().select(*DATE_COLUMNS, "_metadata.file_name"),
    }
    combined_df = reduce(
        DataFrame.union,
        (df.withColumn("zone", F.lit(zone)) for zone, df in dfs_by_zone.items()),
    )
    return combined_df.groupBy(
        "zone", F.make_date(*DATE_COLUMNS).alias("zone_date")
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("object_key").alias("file_count"),
    )


# The file count is implementation-dependent, so this SQL covers only the other columns of `maintain_live_lake`.
LIVE_LAKE_ROWS_SQL = f"""
    WITH {sql.RAW_TICKS_CTES}
    SELECT zone, {sql.utc_date("instant")} AS zone_date, count(*) AS row_count
    FROM (
        SELECT 'raw' AS zone, landed_at AS instant FROM raw_ticks WHERE {sql.utc_date("landed_at")} >= '{RAW_RETENTION_START}'
        UNION ALL SELECT 'curated', timestamp FROM kept
        UNION ALL SELECT 'fact', timestamp FROM kept WHERE {sql.IS_VALID_SYMBOL_LENGTH})
    GROUP BY ALL"""
