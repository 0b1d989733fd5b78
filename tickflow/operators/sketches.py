"""Approximate aggregations using sketches: mergeable, bounded-size summaries that are built per task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.rules import has_key, has_valid_price
from tickflow.functions.times import utc_date
from tickflow.operators.curation import parse_lines
from tickflow.operators.providers import deduplicate_requests
from tickflow.schemas import TICK_KEY

DAILY_SUMMARY_SCHEMA = "tick_date DATE, row_count BIGINT, symbols BINARY, keys BINARY"

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# 2**14 registers give a standard error of 0.8 percent.
_DISTINCT_LOG_REGISTERS = 14
# With this many counters, the error in a symbol's count is below 0.1 percent of all lines.
_TRACKED_SYMBOLS = 4_096
_MERGE_GROUPS = 256


def _quantiles(column: str, quantiles_by_alias: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(quantiles_by_alias.values()), _QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(name) for index, name in enumerate(quantiles_by_alias)
    ]


def estimate_price_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of valid prices per symbol. Each estimate is an observed price."""
    return (
        fact.filter(F.col("symbol").isNotNull() & has_valid_price())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            *_quantiles("price", {"p01": 0.01, "p50": 0.5, "p99": 0.99}),
        )
    )


def estimate_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Return the approximate median and tail latency and the exact maximum per provider, including timeouts."""
    return (
        deduplicate_requests(
            responses.filter(F.col("latency_ms").isNotNull()), "source_id", "latency_ms"
        )
        .groupBy("source_id")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            *_quantiles("latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def daily_summaries(fact: DataFrame) -> DataFrame:
    """Summarize rows with a complete key by day: a row count and HyperLogLog sketches of `symbols` and `keys`."""
    return (
        fact.filter(has_key())
        .groupBy(utc_date("timestamp").alias("tick_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("symbol"), _DISTINCT_LOG_REGISTERS).alias(
                "symbols"
            ),
            F.hll_sketch_agg(F.xxhash64(*TICK_KEY), _DISTINCT_LOG_REGISTERS).alias(
                "keys"
            ),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate daily distinct symbols and keys, and trailing 7-day distinct symbols, from `daily_summaries` alone."""
    weekly_counts = (
        summaries.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("tick_date", "days_later").alias("tick_date"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("week_symbols"))
    )
    return summaries.select(
        "tick_date",
        "row_count",
        F.hll_sketch_estimate("symbols").alias("distinct_symbols"),
        F.hll_sketch_estimate("keys").alias("distinct_keys"),
    ).join(weekly_counts, "tick_date")


def find_hot_symbols(
    lines: DataFrame, min_share: float = 0.02, error_margin: float = 0.0025
) -> DataFrame:
    """Return all symbols with at least `min_share` of the raw lines, and possibly some up to `error_margin` below it.

    A single pass builds a frequent-items sketch per task, so memory use is independent of symbol cardinality. The
    sketches are merged in two stages, so no task has to read all of them.
    """
    sketches = (
        parse_lines(lines)
        .filter(F.col("symbol").isNotNull())
        .select("symbol", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("symbol"), F.lit(_TRACKED_SYMBOLS)
            ).alias("sketch"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows. Combining zero sketches would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(_TRACKED_SYMBOLS)
        ).alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    max_candidates = int(1 / (min_share - 2 * error_margin)) + 1
    top_symbols = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
    )
    return merged.select(
        F.inline(top_symbols).alias("symbol", "estimated_lines"), "total_lines"
    ).filter(
        F.col("estimated_lines") >= (min_share - error_margin) * F.col("total_lines")
    )
