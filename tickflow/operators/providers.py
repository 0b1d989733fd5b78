"""Provider and feed metrics derived from the quote response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.arrays import with_pushdown_barrier
from tickflow.functions.json_values import (
    parse_number_or_numeric_string,
    json_type,
    object_fields,
    with_json_document,
)
from tickflow.functions.rules import has_valid_price, is_successful_response
from tickflow.functions.times import period_start, utc_date
from tickflow.operators.joins import find_hot_keys, join_per_key
from tickflow.operators.order_statistics import exact_medians
from tickflow.operators.series import Series
from tickflow.schemas import POLL_SECONDS
from tickflow.session import materialize


def deduplicate_requests(responses: DataFrame, *columns: str) -> DataFrame:
    """Select `request_id` and `columns`, one row per request. Assumes rows that share an ID are exact duplicates."""
    return responses.select("request_id", *columns).distinct()


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the `source_id`, `status` and `body` of the latest poll for each `url`."""
    latest_response = F.max(
        F.struct("fetched_at", "request_id", "source_id", "status", "body")
    ).alias("last")
    return (
        responses.groupBy("url")
        .agg(latest_response)
        .select("url", "last.source_id", "last.status", "last.body")
    )


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Count successful responses per provider, top-level field and JSON type, with first and last seen times."""
    parsed = with_json_document(
        responses.filter(is_successful_response()), "body", "VARIANT", "document"
    )
    field_types = F.map_entries(
        F.transform_values(
            object_fields(F.col("document")), lambda _, value: json_type(value)
        )
    )
    return (
        deduplicate_requests(
            parsed.withColumn("types", field_types), "source_id", "fetched_at", "types"
        )
        .select(
            "source_id",
            "fetched_at",
            F.inline_outer("types").alias("field_name", "json_type"),
        )
        .filter(F.col("field_name").isNotNull())
        .groupBy("source_id", "field_name", "json_type")
        .agg(
            F.count(F.lit(1)).alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def latest_quotes(responses: DataFrame) -> DataFrame:
    """Return the latest finite positive `price` per provider, polling period and symbol (must be a JSON string)."""
    parsed = with_json_document(
        responses.filter(is_successful_response()),
        "body",
        "STRUCT<symbol: VARIANT, price: VARIANT>",
        "q",
    )
    return (
        parsed.filter(json_type(F.col("q.symbol")) == "string")
        .withColumn("symbol", F.col("q.symbol").cast("string"))
        .withColumn(
            "price",
            with_pushdown_barrier(parse_number_or_numeric_string(F.col("q.price"))),
        )
        .filter(has_valid_price())
        .groupBy(
            period_start("fetched_at", POLL_SECONDS).alias("period_start"),
            "symbol",
            "source_id",
        )
        .agg(
            F.max(F.struct("fetched_at", "request_id", "price"))["price"].alias("price")
        )
    )


def compute_consensus_prices(
    responses: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compute the median of `latest_quotes` for each symbol and polling period with at least two providers.

    `outlier_sources` counts the providers whose relative deviation from the median exceeds `tolerance`.
    """
    keys = ["symbol", "period_start"]
    quotes = materialize(latest_quotes(responses).drop("source_id"), "latest-quotes")
    hot_keys = find_hot_keys(quotes, keys)
    consensus = F.col("consensus_price")
    return (
        join_per_key(
            quotes,
            exact_medians(quotes, keys, "price", "consensus_price", hot=hot_keys),
            keys,
            hot=hot_keys,
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("int").alias("source_count"),
            F.first(consensus).alias("consensus_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.count_if(F.abs(F.col("price") - consensus) > tolerance * consensus)
            .cast("int")
            .alias("outlier_sources"),
        )
        .filter(F.col("source_count") >= 2)
    )


def compute_daily_availability(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each provider's daily polls, timeouts, HTTP errors, success rate and mean latency excluding timeouts."""
    timed_out = F.col("status").isNull()
    metrics = {
        "polls": F.count(F.lit(1)),
        "timeouts": F.count_if(timed_out),
        "http_errors": F.count_if(~timed_out & ~is_successful_response()),
        "availability": F.count_if(is_successful_response()) / F.count(F.lit(1)),
        "mean_latency_ms": F.avg(F.when(~timed_out, F.col("latency_ms"))),
    }
    return (
        deduplicate_requests(
            responses, "source_id", "fetched_at", "status", "latency_ms"
        )
        .groupBy("source_id", utc_date("fetched_at").alias("poll_date"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(sources, "source_id", "left")
        .select("source_id", "poll_date", "source_name", *metrics)
    )


def detect_feed_outages(responses: DataFrame, min_polls: int = 2) -> DataFrame:
    """Find runs of at least `min_polls` consecutive failed polls per feed, with the next poll as the recovery time."""
    polls = deduplicate_requests(responses, "url", "fetched_at", "status").withColumn(
        "failed", ~is_successful_response()
    )
    timed_out = F.col("status").isNull().cast("int")
    series = Series(polls, ["url"], ["fetched_at", "request_id"]).with_bursts_of(
        responses
    )
    runs = series.runs("failed", min_polls, timeouts=timed_out)
    return runs.filter("failed").select(
        F.col("first.request_id").alias("first_request_id"),
        "url",
        F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("last_failed_at"),
        F.col("length").alias("failed_polls"),
        "timeouts",
        F.col("following.fetched_at").alias("recovered_at"),
    )
