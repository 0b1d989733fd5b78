"""Estimates from sketches and models. They have no exact SQL equivalent, so tests check error bounds instead."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.models.anomalies import SymbolProfiles
from tickflow.models.clusters import cluster_symbols
from tickflow.models.runtime import backtest_runtime
from tickflow.models.volatility import backtest_ranges
from tickflow.operators import sketches
from tickflow.queries.replay import CUTOVER
from tickflow.session import new_scratch_path
from tickflow.sources.day_table import DayPartitionedTable
from tickflow.sources.folders import Folder
from tickflow.sources.snapshot import read_table


def _model_folder(spark: SparkSession) -> Folder:
    return Folder(spark, new_scratch_path(spark, "model"))


def approx_price_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate each symbol's price percentiles over its full history, as bounds for quality checks."""
    return sketches.estimate_price_percentiles(
        read_table(spark, snapshot, "fact_prices")
    )


def approx_distinct_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store a small summary per day, and estimate daily and weekly distinct counts from the summaries alone."""
    summaries = DayPartitionedTable(
        spark,
        new_scratch_path(spark, "daily-summaries"),
        sketches.DAILY_SUMMARY_SCHEMA,
        "tick_date",
    )
    summaries.append(
        sketches.daily_summaries(read_table(spark, snapshot, "fact_prices"))
    )
    return sketches.estimate_distinct_counts(summaries.rows())


def approx_hot_symbols(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find symbols that account for roughly 2% or more of the raw lines, which may indicate runaway pollers."""
    return sketches.find_hot_symbols(read_table(spark, snapshot, "raw_ticks"))


def approx_latency_percentiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate each provider's median and tail latency."""
    return sketches.estimate_latency_percentiles(
        read_table(spark, snapshot, "quote_responses")
    )


def curate_runtime_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Train a runtime model on curate runs before the cutover, and predict the runtime of later runs."""
    return backtest_runtime(
        read_table(spark, snapshot, "job_runs"), CUTOVER, _model_folder(spark)
    )


def volatility_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Train on hourly price ranges before the cutover, and forecast each later hour from the preceding data."""
    return backtest_ranges(
        read_table(spark, snapshot, "fact_prices"), CUTOVER, _model_folder(spark)
    )


def symbol_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group symbols into four clusters by quote frequency and volatility."""
    return cluster_symbols(
        read_table(spark, snapshot, "fact_prices"), _model_folder(spark)
    )


def tick_anomaly_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each staged row against its symbol's typical price changes and polling times in the fact table."""
    fact = read_table(spark, snapshot, "fact_prices")
    profiles = SymbolProfiles.train(fact, _model_folder(spark).path)
    return profiles.score(read_table(spark, snapshot, "staged_prices"), fact)
