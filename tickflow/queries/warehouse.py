"""Queries that bootstrap the warehouse and run fact table merges, audits and repairs."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import audits
from tickflow.operators.revisions import build_price_history
from tickflow.plans.mart import DailyMart
from tickflow.plans.repair import repair_fact
from tickflow.queries import shared_sql as sql
from tickflow.queries.replay import SnapshotReplay
from tickflow.sources.snapshot import read_table
from tickflow.sources.warehouse import Warehouse

READ_RANGE = (
    datetime(2024, 12, 31, 12, tzinfo=UTC),
    datetime(2025, 1, 2, 12, tzinfo=UTC),
)


def _with_date_parts_sql(ticks_sql: str) -> str:
    return f"SELECT symbol, price, timestamp, {sql.date_parts()} FROM ({ticks_sql})"


def _profile_columns(warehouse: Warehouse) -> DataFrame:
    tables = {
        "staging": warehouse.staging(),
        "fact": warehouse.spark.table(warehouse.fact_table),
        "ledger": warehouse.ledger().drop("fingerprint"),
    }
    profiles = [
        audits.count_nulls(df).select(F.lit(role).alias("table_role"), "*")
        for role, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    return _profile_columns(warehouse).select("table_role", "row_count").distinct()


def warehouse_bootstrap(spark: SparkSession, snapshot: str) -> DataFrame:
    """Create and populate the three warehouse tables, rerun table creation, and count rows and nulls per column."""
    replay = SnapshotReplay(spark, snapshot)
    replay.restore_warehouse("staged", "fact", "ledger")
    return _profile_columns(replay.open_warehouse())


_BOOTSTRAP_SQL_BY_ROLE = {
    "staging": _with_date_parts_sql(
        f"FROM staged_prices WHERE {sql.IS_VALID_SYMBOL_LENGTH}"
    ),
    "fact": _with_date_parts_sql(
        f"FROM fact_prices WHERE {sql.IS_VALID_SYMBOL_LENGTH}"
    ),
    "ledger": "FROM load_ledger WHERE coalesce(length(partition_path) <= 500, true)",
}
WAREHOUSE_BOOTSTRAP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{role}' AS table_role, column_name, row_count, row_count - filled AS null_count
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({table_sql}))
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))"""
    for role, table_sql in _BOOTSTRAP_SQL_BY_ROLE.items()
)


def warehouse_tables(spark: SparkSession, snapshot: str) -> DataFrame:
    """Create and populate the staging, fact and ledger tables, and count their rows through the catalog."""
    return _count_table_rows(
        SnapshotReplay(spark, snapshot).restore_warehouse("staged", "fact", "ledger")
    )


WAREHOUSE_TABLES_SQL = (
    f"SELECT DISTINCT table_role, row_count FROM ({WAREHOUSE_BOOTSTRAP_SQL})"
)


def staging_truncate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Truncate the staging table of a populated warehouse and return each table's row count."""
    warehouse = SnapshotReplay(spark, snapshot).restore_warehouse(
        "staged", "fact", "ledger"
    )
    warehouse.clear_staging()
    return _count_table_rows(warehouse)


STAGING_TRUNCATE_SQL = f"""
    SELECT table_role, CASE WHEN table_role = 'staging' THEN 0 ELSE row_count END AS row_count
    FROM ({WAREHOUSE_TABLES_SQL})"""


def fact_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append all staged rows without checking for duplicate keys and return the fact table."""
    warehouse = SnapshotReplay(spark, snapshot).restore_warehouse("fact")
    warehouse.append(read_table(spark, snapshot, "staged_prices"))
    return warehouse.fact.read()


FACT_APPEND_SQL = _with_date_parts_sql("FROM fact_prices UNION ALL FROM staged_prices")


def upsert_ticks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the staged batch, replacing rows with matching keys, and return the fact table."""
    warehouse = SnapshotReplay(spark, snapshot).restore_warehouse("fact")
    warehouse.upsert(read_table(spark, snapshot, "staged_prices"))
    return warehouse.fact.read()


UPSERT_TICKS_SQL = _with_date_parts_sql(sql.upsert_query("staged_prices"))


def insert_new_only(spark: SparkSession, snapshot: str) -> DataFrame:
    """Insert only the staged rows with new keys and return the fact table."""
    warehouse = SnapshotReplay(spark, snapshot).restore_warehouse("fact")
    warehouse.insert_new(read_table(spark, snapshot, "staged_prices"))
    return warehouse.fact.read()


INSERT_NEW_ONLY_SQL = _with_date_parts_sql(
    "FROM fact_prices UNION ALL FROM staged_prices ANTI JOIN fact_prices USING (symbol, timestamp)"
)


def delete_matched(spark: SparkSession, snapshot: str) -> DataFrame:
    """Delete the fact rows whose key is in the staged batch and return the fact table."""
    warehouse = SnapshotReplay(spark, snapshot).restore_warehouse("fact")
    warehouse.delete_keys(read_table(spark, snapshot, "staged_prices"))
    return warehouse.fact.rows()


DELETE_MATCHED_SQL = """
    SELECT symbol, price, timestamp FROM fact_prices ANTI JOIN staged_prices USING (symbol, timestamp)"""


def fact_time_clustering(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the full fact table clustered by timestamp and read `READ_RANGE`, skipping data outside the range."""
    return (
        SnapshotReplay(spark, snapshot)
        .restore_warehouse("fact")
        .read_range(*READ_RANGE)
    )


FACT_TIME_CLUSTERING_SQL = f"""
    SELECT symbol, price, timestamp FROM fact_prices
    WHERE timestamp >= TIMESTAMPTZ '{READ_RANGE[0]}' AND timestamp < TIMESTAMPTZ '{READ_RANGE[1]}'"""


def repair_fact_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rewrite the fact table with duplicates removed and date columns corrected, and return a per-row report."""
    replay = SnapshotReplay(spark, snapshot)
    return repair_fact(replay.table("fact_prices"), replay.open_warehouse())


REPAIR_FACT_TABLE_SQL = f"""
    SELECT symbol, price, timestamp, year, month, day, count(*) AS copies,
        bool_or(old_date IS DISTINCT FROM [year, month, day]) AS date_repaired
    FROM (SELECT symbol, price, timestamp, [f.year, f.month, f.day] AS old_date, {sql.date_parts()} FROM fact_prices f)
    GROUP BY ALL"""


def daily_mart_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the daily OHLC mart, upsert the staged batch, refresh the affected days, and return the mart."""
    replay = SnapshotReplay(spark, snapshot)
    mart = DailyMart(replay.restore_warehouse("fact"), f"{replay.root}/mart")
    mart.refresh()
    mart.upsert(replay.table("staged_prices"))
    return mart.bars.rows()


DAILY_MART_REFRESH_SQL = f"""
    SELECT symbol, {sql.utc_date("timestamp")} AS tick_date, arg_min(price, timestamp) AS open_price,
        max(price) AS high_price, min(price) AS low_price, arg_max(price, timestamp) AS close_price,
        count(*) AS tick_count
    FROM (
        SELECT symbol, timestamp, max(price) AS price FROM ({sql.upsert_query("staged_prices")})
        WHERE {sql.IS_VALID_TICK} GROUP BY ALL)
    GROUP BY ALL"""


def upsert_change_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Preview an upsert of the staged batch, classifying each key as `insert`, `update` or `unchanged`."""
    fact_df, staged_df = (
        read_table(spark, snapshot, name) for name in ("fact_prices", "staged_prices")
    )
    return audits.classify_upsert_changes(fact_df, staged_df)


UPSERT_CHANGE_FEED_SQL = f"""
    SELECT symbol, timestamp,
        CASE WHEN old IS NULL THEN 'insert' WHEN old IS NOT DISTINCT FROM new THEN 'unchanged' ELSE 'update' END
            AS change_type,
        coalesce(len(old), 0) AS old_rows, len(new) AS new_rows, list_max(old) AS old_price, list_max(new) AS new_price
    FROM (SELECT symbol, timestamp, list_sort(list(price)) AS new FROM staged_prices WHERE {sql.HAS_KEY} GROUP BY ALL)
    LEFT JOIN (SELECT symbol, timestamp, list_sort(list(price)) AS old FROM fact_prices GROUP BY ALL)
        USING (symbol, timestamp)"""


def reconcile_curated_fact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile curated ticks with the fact table by day to find rows that loads dropped, duplicated or modified."""
    return audits.reconcile(
        read_table(spark, snapshot, "curated_ticks"),
        read_table(spark, snapshot, "fact_prices"),
    )


RECONCILE_CURATED_FACT_SQL = f"""
    WITH curated AS (SELECT symbol, price, timestamp FROM curated_ticks),
    fact AS (SELECT symbol, price, timestamp FROM fact_prices),
    sides AS (
        SELECT timestamp, 'curated' AS side FROM curated
        UNION ALL SELECT timestamp, 'fact' FROM fact
        UNION ALL SELECT timestamp, 'missing' FROM (FROM curated EXCEPT ALL FROM fact)
        UNION ALL SELECT timestamp, 'extra' FROM (FROM fact EXCEPT ALL FROM curated))
    SELECT {sql.utc_date("timestamp")} AS tick_date,
        count(*) FILTER (side = 'curated') AS curated_rows, count(*) FILTER (side = 'fact') AS fact_rows,
        count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'extra') AS extra_rows,
        bool_and(side IN ('curated', 'fact')) AS in_sync
    FROM sides GROUP BY ALL"""


def duplicate_key_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find duplicate keys in the fact table, distinguishing exact duplicates from conflicting prices."""
    return audits.find_duplicate_keys(read_table(spark, snapshot, "fact_prices"))


DUPLICATE_KEY_AUDIT_SQL = f"""
    SELECT symbol, timestamp, count(*) AS row_count, count(DISTINCT price) AS distinct_prices,
        min(price) AS low_price, max(price) AS high_price, count(DISTINCT price) > 1 AS conflicting
    FROM fact_prices WHERE {sql.HAS_KEY} GROUP BY ALL HAVING count(*) > 1"""


def price_revision_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the SCD Type 2 price history of each curated tick, with a validity interval per version."""
    return build_price_history(read_table(spark, snapshot, "curated_ticks"))


PRICE_REVISION_HISTORY_SQL = f"""
    WITH writes AS (
        SELECT symbol, timestamp, written_at, max(price) AS price FROM curated_ticks WHERE {sql.HAS_KEY} GROUP BY ALL),
    changes AS (
        FROM writes QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY symbol, timestamp ORDER BY written_at))
    SELECT symbol, timestamp, CAST(row_number() OVER history AS INTEGER) AS version, price, written_at AS valid_from,
        lead(written_at) OVER history AS valid_to
    FROM changes WINDOW history AS (PARTITION BY symbol, timestamp ORDER BY written_at)"""
