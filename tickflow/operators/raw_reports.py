"""Ingestion reports on raw lines and their arrival times (`landed_at`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import seconds_between, utc_date
from tickflow.operators.curation import curate_lines, normalize, parse_lines
from tickflow.schemas import POLL_SECONDS


def summarize_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines per arrival date by curation outcome: dropped (by reason), kept, and kept with a null timestamp."""
    has_price = F.col("price").isNotNull()
    return (
        normalize(parse_lines(lines), "well_formed", "landed_at")
        .groupBy(utc_date("landed_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("raw_lines"),
            F.count_if(~F.col("well_formed")).alias("malformed_lines"),
            F.count_if(F.col("well_formed") & ~has_price).alias("null_price_lines"),
            F.count_if(has_price).alias("kept_lines"),
            F.count_if(has_price & F.col("timestamp").isNull()).alias("undated_lines"),
        )
    )


def summarize_arrival_delays(
    lines: DataFrame, late_threshold_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Report late arrivals, arrivals before event time and the maximum delay per event date and arrival date."""
    delay = seconds_between("timestamp", "landed_at")
    return (
        curate_lines(lines, "landed_at")
        .groupBy(
            utc_date("timestamp").alias("tick_date"),
            utc_date("landed_at").alias("arrival_date"),
        )
        .agg(
            F.count("timestamp").alias("tick_count"),
            F.count_if(delay > late_threshold_seconds).alias("late_count"),
            F.count_if(delay < 0).alias("early_count"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .filter(F.col("tick_count") > 0)
    )
