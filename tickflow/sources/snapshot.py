"""Deployment snapshots: folders containing one Parquet export, `<table>.parquet`, per dataset."""

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas

TABLE_SCHEMAS = {
    "quote_responses": schemas.QUOTE_RESPONSE,
    "quote_sources": schemas.QUOTE_SOURCE,
    "raw_ticks": schemas.RAW_LINE,
    "curated_ticks": schemas.CURATED_TICK,
    "staged_prices": schemas.DATED_TICK,
    "fact_prices": schemas.DATED_TICK,
    "load_ledger": schemas.LEDGER_ENTRY,
    "job_runs": schemas.JOB_RUN,
    "job_metrics": schemas.JOB_METRIC,
    "metric_arrivals": schemas.METRIC_ARRIVAL,
    "alarm_rules": schemas.ALARM_RULE,
}


def read_table(spark: SparkSession, snapshot_path: str, table: str) -> DataFrame:
    """Read a table from a snapshot using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{snapshot_path}/{table}.parquet"
    )
