"""The ingest stage: poll quote feeds, write valid responses to the raw zone and quarantine the rest."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.errors import RejectedResponsesError
from tickflow.functions.days import Day, collect_distinct_days
from tickflow.operators.validation import (
    extract_accepted_ticks,
    filter_rejected_responses,
    validate_by_source,
    validate_responses,
)
from tickflow.plans.reporting import logged
from tickflow.schemas import QUOTE_RESPONSE
from tickflow.session import cached, run_concurrently
from tickflow.sources import feeds
from tickflow.sources.bookmark import Bookmark
from tickflow.sources.folders import Folder
from tickflow.sources.raw_zone import Quarantine, RawZone

# Lineage fields added to each raw tick when responses are parsed with provider field mappings.
LINEAGE_FIELDS = {"request_id": "BIGINT", "source_name": "STRING"}

_SAVED_ROW_SCHEMA = "file_name STRING, row_index BIGINT, fetched_at TIMESTAMP"


@dataclass(frozen=True)
class IngestReport:
    """Counts of accepted and quarantined responses, which add up to the input row count."""

    accepted: int
    rejected: int


def poll(
    endpoints: DataFrame, inbox: str, transport: feeds.Transport = feeds.http_get
) -> DataFrame:
    """Poll each endpoint once, write the responses to a new folder under `inbox`, and return the stored rows."""
    folder = f"{inbox}/{Day.of(datetime.now(UTC)).path}poll-{uuid4().hex}"
    feeds.fetch(endpoints, transport).write.parquet(folder)
    return endpoints.sparkSession.read.schema(QUOTE_RESPONSE).parquet(folder)


@logged
def ingest(
    responses: DataFrame,
    raw: RawZone,
    quarantine: Quarantine,
    *,
    sources: DataFrame | None = None,
    strict: bool = False,
) -> IngestReport:
    """Validate stored `responses`, appending ticks to the raw zone and rejected responses to the quarantine.

    With `sources`, bodies are parsed using their provider's field mapping, and each tick also includes its
    `request_id` and `source_name`. With `strict`, any rejected response fails the job before it writes.
    """
    validated = (
        validate_responses(responses)
        if sources is None
        else validate_by_source(responses, sources)
    )
    # Cache so that both outputs share one parse. The body is only needed for rejected responses.
    with cached(
        validated.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    ) as cached_responses:
        rejected = filter_rejected_responses(cached_responses)
        (first_rejected,) = rejected.agg(
            F.min(F.struct("request_id", "reason"))
        ).first()
        if strict and first_rejected:
            raise RejectedResponsesError(
                f"request {first_rejected.request_id} was rejected: {first_rejected.reason}"
            )
        ticks = extract_accepted_ticks(
            cached_responses, *(() if sources is None else LINEAGE_FIELDS)
        )
        return IngestReport(
            *run_concurrently(
                raw.spark,
                lambda: raw.append(ticks),
                lambda: quarantine.append(rejected),
            )
        )


def ingest_new(
    inbox: str,
    raw: RawZone,
    quarantine: Quarantine,
    bookmark: str,
    *,
    sources: DataFrame | None = None,
) -> IngestReport:
    """Run `ingest` exactly once on each response file in `inbox` not yet recorded in `bookmark`."""
    spark = raw.spark
    bookmark_store = Bookmark(spark, bookmark)
    reports = []
    quarantine.recover()
    for batch in bookmark_store.new_files(Folder(spark, inbox)):
        with bookmark_store.handling(batch, raw.folder, quarantine.folder) as (
            raw_staging,
            quarantine_staging,
        ):
            responses = batch.read(spark.read.format("parquet").schema(QUOTE_RESPONSE))
            staging_zones = RawZone(spark, raw_staging.path), Quarantine(
                spark, quarantine_staging.path
            )
            reports.append(ingest(responses, *staging_zones, sources=sources))
    return IngestReport(
        sum(report.accepted for report in reports),
        sum(report.rejected for report in reports),
    )


@logged
def replay_quarantine(
    raw: RawZone, quarantine: Quarantine, bookmark: str, sources: DataFrame
) -> IngestReport:
    """Revalidate quarantined responses with provider field mappings and move the valid ones to the raw zone.

    Pass the `bookmark` of the ingest job that writes to the quarantine. Ticks are committed together with a log of
    their source rows, so a repeated or interrupted replay never writes duplicates.
    """
    spark = raw.spark
    bookmark_store = Bookmark(spark, bookmark)
    replay_log = Folder(spark, f"{bookmark}/replayed")
    bookmark_store.recover()
    quarantine.recover()
    replay_log.create()

    def join_replay_log(days: Collection[Day] | None, how: str) -> DataFrame:
        quarantined = quarantine.read(days).select(
            *quarantine.columns, "_metadata.file_name", "_metadata.row_index"
        )
        join_keys = ["file_name", "row_index", "fetched_at"]
        return quarantined.join(
            spark.read.schema(_SAVED_ROW_SCHEMA).parquet(replay_log.path),
            join_keys,
            how,
        )

    with cached(
        validate_by_source(join_replay_log(None, "left_anti"), sources).filter(
            F.col("reason").isNull()
        )
    ) as accepted:
        if accepted_count := accepted.count():
            with bookmark_store.transaction(raw.folder, replay_log) as (
                raw_staging,
                log_staging,
            ):
                RawZone(spark, raw_staging.path).append(
                    extract_accepted_ticks(accepted, *LINEAGE_FIELDS)
                )
                accepted.select("file_name", "row_index", "fetched_at").write.mode(
                    "append"
                ).parquet(log_staging.path)
    days = collect_distinct_days(join_replay_log(None, "left_semi"), "fetched_at")
    quarantine.rewrite(days, lambda _: join_replay_log(days, "left_anti"))
    return IngestReport(accepted_count, quarantine.rows().count())
