"""Streaming jobs that process quote responses. The source may redeliver a request at any later time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.days import collect_distinct_days
from tickflow.functions.rules import is_successful_response
from tickflow.functions.times import add_seconds, time_bucket_index
from tickflow.operators.curation import normalize, parse_lines
from tickflow.operators.validation import (
    extract_accepted_ticks,
    filter_rejected_responses,
    validate_responses,
)
from tickflow.schemas import POLL_SECONDS, QUOTE_RESPONSE
from tickflow.session import cached, run_concurrently
from tickflow.sources.day_table import BatchLog, DayPartitionedTable
from tickflow.sources.raw_zone import Quarantine, RawZone
from tickflow.streaming.job import BatchTimeBounds, StreamJob, apply_batch_once

_SESSION_SCHEMA = "url STRING, first_poll_at TIMESTAMP, last_poll_at TIMESTAMP, polls BIGINT, batch_id BIGINT"


class RequestDeduplicator(BatchLog):
    """Logs the batch in which each request first appeared. Duplicates share a fetch time, so lookups scan few days."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, "request_id BIGINT, fetched_at TIMESTAMP", "fetched_at"
        )

    def first_sightings(
        self, batch: DataFrame, batch_id: int, bounds: BatchTimeBounds
    ) -> DataFrame:
        """Deduplicate `batch` and drop requests that earlier batches logged with `put`. Replays return the same rows."""
        seen_requests = bounds.rows_of(self).filter(F.col("batch_id") < batch_id)
        return batch.distinct().join(
            seen_requests, ["request_id", "fetched_at"], "left_anti"
        )


class QuoteIngester(StreamJob):
    """Ingests each request exactly once, writing its tick and `request_id` to the raw zone or quarantining it."""

    input_schema = QUOTE_RESPONSE

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, inbox, root)
        self.raw = RawZone(spark, f"{root}/raw")
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self.seen = RequestDeduplicator(spark, f"{root}/seen")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bounds = BatchTimeBounds(batch, "fetched_at")
        # Requests are logged before they are written, so only a logged batch can have left partial output.
        is_replay = self.seen.has_batch(batch_id, bounds.days)
        with cached(
            validate_responses(self.seen.first_sightings(batch, batch_id, bounds))
        ) as validated:
            self.seen.put(validated, batch_id)
            ticks, rejected = extract_accepted_ticks(
                validated, "request_id"
            ), filter_rejected_responses(validated)
            if is_replay:
                landed = parse_lines(self.raw.lines(bounds.days), request_id="BIGINT")
                ticks = ticks.join(landed, "request_id", "left_anti")
                rejected = rejected.join(
                    self.quarantine.rows(bounds.days), "request_id", "left_anti"
                )
            run_concurrently(
                self.spark,
                lambda: self.raw.append(ticks),
                lambda: self.quarantine.append(rejected),
            )

    def result(self) -> DataFrame:
        """Return every request with its `outcome`: either `landed`, along with the tick, or the rejection reason."""
        landed = normalize(
            parse_lines(self.raw.lines(), request_id="BIGINT"), "request_id"
        ).select(
            "request_id",
            F.lit("landed").alias("outcome"),
            "symbol",
            "price",
            "timestamp",
        )
        rejected = self.quarantine.rows().select(
            "request_id",
            F.col("reason").alias("outcome"),
            F.col("fetched_at").alias("timestamp"),
        )
        return landed.unionByName(rejected, allowMissingColumns=True)


class FeedSessions(StreamJob):
    """Sessionizes each feed's successful polls, splitting on gaps over `gap_seconds`. Late polls can merge sessions.

    Sessions are partitioned by the day of their last poll. A poll cannot affect sessions that end more than one gap
    before it, so a batch rewrites the partitions from its oldest poll onward, which in steady state is just today's.
    """

    input_schema = QUOTE_RESPONSE

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        gap_seconds: int = 3 * POLL_SECONDS,
    ):
        super().__init__(spark, inbox, root)
        self.gap_seconds = gap_seconds
        self.seen = RequestDeduplicator(spark, f"{root}/seen")
        self.sessions = DayPartitionedTable(
            spark, f"{root}/sessions", _SESSION_SCHEMA, "last_poll_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_successful_response()).select(
            "request_id", "url", "fetched_at"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bounds = BatchTimeBounds(batch, "fetched_at")
        if not bounds.days:
            return
        (first_day,) = collect_distinct_days(
            batch.select(
                add_seconds(F.min("fetched_at"), -self.gap_seconds).alias("timestamp")
            )
        )
        days = {
            *bounds.days,
            *(day for day in self.sessions.days() if day.key >= first_day.key),
        }
        with cached(self.seen.first_sightings(batch, batch_id, bounds)) as polls:
            self.seen.put(polls, batch_id)
            apply_batch_once(
                self.sessions,
                days,
                batch_id,
                lambda existing: self._extend(existing, polls),
            )

    def result(self) -> DataFrame:
        return self.sessions.rows().drop("batch_id")

    def _extend(self, sessions: DataFrame, polls: DataFrame) -> DataFrame:
        """Merge new polls into the existing sessions.

        Polls in the same `gap_seconds` bucket always share a session, so they are pre-aggregated and the window
        processes at most two rows per bucket and feed.
        """
        poll_buckets = (
            polls.groupBy(
                "url", time_bucket_index("fetched_at", self.gap_seconds).alias("period")
            )
            .agg(
                F.min("fetched_at").alias("first_poll_at"),
                F.max("fetched_at").alias("last_poll_at"),
                F.count(F.lit(1)).alias("polls"),
            )
            .drop("period")
        )
        feed_window = Window.partitionBy("url").orderBy("first_poll_at")
        previous_end = F.max("last_poll_at").over(
            feed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.unionByName(poll_buckets)
            .withColumn(
                "after_gap",
                F.col("first_poll_at") > add_seconds(previous_end, self.gap_seconds),
            )
            .withColumn("session", F.count_if("after_gap").over(feed_window))
            .groupBy("url", "session")
            .agg(
                F.min("first_poll_at").alias("first_poll_at"),
                F.max("last_poll_at").alias("last_poll_at"),
                F.sum("polls").alias("polls"),
            )
        )
