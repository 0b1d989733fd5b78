"""Polling quote feeds, validating their responses and landing ticks in the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.days import partition_path, with_date_parts
from tickflow.functions.rules import is_successful_response
from tickflow.operators.curation import normalize, parse_lines
from tickflow.operators.providers import get_latest_responses
from tickflow.operators.validation import (
    extract_accepted_ticks,
    filter_rejected_responses,
    validate_responses,
)
from tickflow.plans.ingest import LINEAGE_FIELDS, ingest, poll, replay_quarantine
from tickflow.queries import shared_sql as sql
from tickflow.queries.replay import SnapshotReplay
from tickflow.schemas import DATE_COLUMNS, TICK_COLUMNS
from tickflow.sources.feeds import replay_recorded
from tickflow.sources.raw_zone import RawZone
from tickflow.sources.snapshot import read_table

_VALIDATED_CTES = sql.validation_ctes("quote_responses")
_LATEST_RESPONSES_SQL = """(
    FROM quote_responses QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC) = 1)"""


def _poll_recorded_responses(replay: SnapshotReplay) -> DataFrame:
    return poll(
        get_latest_responses(replay.table("quote_responses")),
        replay.inbox,
        replay_recorded,
    )


def _read_raw_ticks(raw_zone: RawZone) -> DataFrame:
    return normalize(parse_lines(raw_zone.lines()), *DATE_COLUMNS)


def _read_raw_ticks_with_lineage(raw_zone: RawZone) -> DataFrame:
    return normalize(
        parse_lines(raw_zone.lines(), **LINEAGE_FIELDS), *LINEAGE_FIELDS
    ).select(*LINEAGE_FIELDS, *TICK_COLUMNS)


def poll_quote_feeds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Poll every recorded feed once and store the responses. This dry run replays each feed's latest response."""
    responses = _poll_recorded_responses(SnapshotReplay(spark, snapshot))
    return responses.select(
        "url", "status", "body", is_successful_response().alias("ok"), "fetched_at"
    )


def quote_feed_source(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each feed's quote from a dry run of the poller, omitting feeds without a valid response."""
    return extract_accepted_ticks(
        validate_responses(_poll_recorded_responses(SnapshotReplay(spark, snapshot))),
        "url",
    ).drop("timestamp")


QUOTE_FEED_SOURCE_SQL = f"""
    WITH {sql.validation_ctes(_LATEST_RESPONSES_SQL)} SELECT url, symbol, price FROM judged WHERE reason IS NULL"""


def payload_validate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each response's rejection reason, or null if the response is valid."""
    return validate_responses(read_table(spark, snapshot, "quote_responses")).select(
        "request_id", "reason"
    )


PAYLOAD_VALIDATE_SQL = f"WITH {_VALIDATED_CTES} SELECT request_id, reason FROM judged"


def quote_to_tick(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert each valid response to a tick, using its fetch time as the timestamp."""
    return extract_accepted_ticks(
        validate_responses(read_table(spark, snapshot, "quote_responses")), "request_id"
    )


QUOTE_TO_TICK_SQL = f"WITH {_VALIDATED_CTES} SELECT request_id, symbol, price, timestamp FROM judged WHERE reason IS NULL"


def arrival_partition(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the raw zone partition path for each response."""
    responses = with_date_parts(
        read_table(spark, snapshot, "quote_responses"), "fetched_at"
    )
    return responses.select(
        "request_id", "fetched_at", partition_path().alias("partition_path")
    )


ARRIVAL_PARTITION_SQL = f"""
    SELECT request_id, fetched_at, {sql.partition_path("fetched_at")} AS partition_path FROM quote_responses"""


def raw_json_sink(spark: SparkSession, snapshot: str) -> DataFrame:
    """Round-trip the staged ticks through raw JSON lines, preserving prices and microsecond precision."""
    replay = SnapshotReplay(spark, snapshot)
    replay.raw.append(replay.table("staged_prices").select(*TICK_COLUMNS))
    return _read_raw_ticks(replay.raw)


RAW_JSON_SINK_SQL = (
    f"SELECT symbol, price, timestamp, {sql.date_parts()} FROM staged_prices"
)


def ingest_quotes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest all responses into an empty raw zone and quarantine, and return the raw ticks with partition columns."""
    replay = SnapshotReplay(spark, snapshot)
    ingest(replay.table("quote_responses"), replay.raw, replay.quarantine)
    return _read_raw_ticks(replay.raw)


INGEST_QUOTES_SQL = f"""
    WITH {_VALIDATED_CTES} SELECT symbol, price, timestamp, {sql.date_parts()} FROM judged WHERE reason IS NULL"""


def quote_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine the responses that fail validation and return them with their rejection reasons."""
    replay = SnapshotReplay(spark, snapshot)
    replay.quarantine.append(
        filter_rejected_responses(validate_responses(replay.table("quote_responses")))
    )
    return replay.quarantine.rows().drop("source_id", "latency_ms")


QUOTE_REJECTS_SQL = f"""
    WITH {_VALIDATED_CTES} SELECT request_id, url, status, body, fetched_at, reason FROM judged WHERE reason IS NOT NULL"""


def multi_source_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest all responses using provider-specific field names, and return the ingested ticks."""
    replay = SnapshotReplay(spark, snapshot)
    ingest(
        replay.table("quote_responses"),
        replay.raw,
        replay.quarantine,
        sources=replay.table("quote_sources"),
    )
    return _read_raw_ticks_with_lineage(replay.raw)


_VALIDATED_BY_SOURCE_CTES = sql.validation_ctes(
    "quote_responses LEFT JOIN quote_sources USING (source_id)",
    symbol_path="'$.' || coalesce(symbol_field, 'symbol')",
    price_path="'$.' || coalesce(price_field, 'price')",
)
MULTI_SOURCE_INGEST_SQL = f"""
    WITH {_VALIDATED_BY_SOURCE_CTES}
    SELECT request_id, source_name, symbol, price, timestamp FROM judged WHERE reason IS NULL"""


def quarantine_replay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reprocess quarantined responses using provider-specific field names, and return the recovered ticks."""
    replay = SnapshotReplay(spark, snapshot)
    replay.quarantine.append(
        filter_rejected_responses(validate_responses(replay.table("quote_responses")))
    )
    replay_quarantine(
        replay.raw,
        replay.quarantine,
        f"{replay.root}/bookmark",
        replay.table("quote_sources"),
    )
    return _read_raw_ticks_with_lineage(replay.raw)


QUARANTINE_REPLAY_SQL = f"FROM ({MULTI_SOURCE_INGEST_SQL}) SEMI JOIN ({QUOTE_REJECTS_SQL}) USING (request_id)"
