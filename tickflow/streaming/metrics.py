"""Streaming jobs that process job metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.days import collect_distinct_days
from tickflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    add_seconds,
    period_start,
)
from tickflow.operators.alarms import (
    FAILURE_PERIOD_SECONDS,
    PARTIAL_SUM_SCHEMA,
    detect_failure_alarms,
    aggregate_failure_periods,
    filter_failure_points,
    is_alarming,
    to_partial_sums,
    aggregate_period_totals,
)
from tickflow.operators.joins import join_per_key
from tickflow.schemas import JOB_METRIC, JOB_RUN, METRIC_ARRIVAL
from tickflow.session import cached, run_concurrently, small_frame
from tickflow.sources.day_table import BatchLog, DayPartitionedTable
from tickflow.sources.inbox import read_inbox
from tickflow.streaming.job import (
    BatchStateStore,
    BatchTimeBounds,
    StreamJob,
    apply_batch_once,
)

_PERIOD_TOTAL_SCHEMA = (
    "job_name STRING, period_start TIMESTAMP, failed_tasks DOUBLE, point_count BIGINT"
)
_PERIOD_STATE_SCHEMA = (
    f"{_PERIOD_TOTAL_SCHEMA}, parts ARRAY<STRUCT<{PARTIAL_SUM_SCHEMA}>>"
)
_REJECTED_POINT_SCHEMA = "job_name STRING, timestamp TIMESTAMP, value DOUBLE, arrived_at TIMESTAMP, reason STRING"
_RUN_SCHEMA = "run_id BIGINT, execution_id BIGINT, job_name STRING, stage STRING, run_state STRING"


class FailureAlarm(StreamJob):
    """Flags periods as `in_alarm` when a job's failed tasks sum to at least one. Accepts arbitrarily late data.

    Periods without an alarm are stored too, since a late data point may trigger one and a negative value may clear it.
    """

    input_schema = JOB_METRIC

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, inbox, root)
        self.periods = DayPartitionedTable(
            spark,
            f"{root}/periods",
            f"{_PERIOD_STATE_SCHEMA}, in_alarm BOOLEAN, batch_id LONG",
            "period_start",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_failure_points(stream).drop("run_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def merge_batch(existing: DataFrame) -> DataFrame:
            return aggregate_failure_periods(batch, existing).withColumn(
                "in_alarm", is_alarming()
            )

        apply_batch_once(
            self.periods, collect_distinct_days(batch), batch_id, merge_batch
        )

    def result(self) -> DataFrame:
        return detect_failure_alarms(self.periods.rows())


class ClosingFailureAlarm(StreamJob):
    """Failure alarm with a watermark: each period closes `delay_seconds` after its end, measured in arrival time.

    The state holds only the max `arrived_at` seen so far (`clock`) and the sums of the open periods. Each period is
    appended to `closed` once, as `alarm` or `quiet`, and never updated. Rejected data points are written to
    `diverted`: as `late` if their period had closed on arrival, or as `ahead` if their event time exceeds their
    arrival time by more than the delay. If files are delivered in arrival order, results do not depend on the file
    count or row order.
    """

    input_schema = METRIC_ARRIVAL

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, delay_seconds: int = 600
    ):
        super().__init__(spark, inbox, root)
        self.delay_seconds = delay_seconds
        self.closed = BatchLog(
            spark,
            f"{root}/closed",
            f"outcome STRING, {_PERIOD_TOTAL_SCHEMA}",
            "period_start",
        )
        self.diverted = BatchLog(
            spark, f"{root}/diverted", _REJECTED_POINT_SCHEMA, "arrived_at"
        )
        self._state = BatchStateStore(
            spark, f"{root}/open", f"{_PERIOD_STATE_SCHEMA}, clock BIGINT"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._state.last_batch() == batch_id:
            return
        arrival_times = (
            self._state.rows()
            .select("clock")
            .unionByName(batch.select("arrived_at"), allowMissingColumns=True)
        )
        previous_clock, clock = arrival_times.agg(
            F.max("clock"), F.max(F.coalesce("clock", F.unix_micros("arrived_at")))
        ).first()
        is_late = self._is_closed(
            "timestamp", F.greatest(F.unix_micros("arrived_at"), F.lit(previous_clock))
        )
        is_future_dated = F.col("timestamp") > add_seconds(
            "arrived_at", self.delay_seconds
        )
        points = filter_failure_points(batch).withColumn(
            "reason", F.when(is_future_dated, "ahead").when(is_late, "late")
        )

        is_closed = self._is_closed("period_start", F.lit(clock))
        outcome = F.when(is_alarming(), "alarm").otherwise("quiet")
        with cached(
            aggregate_failure_periods(
                points.filter(F.col("reason").isNull()), self._state.rows()
            )
        ) as periods:
            run_concurrently(
                self.spark,
                lambda: self.diverted.put(points.dropna(subset="reason"), batch_id),
                lambda: self.closed.put(
                    periods.filter(is_closed).withColumn("outcome", outcome), batch_id
                ),
            )
            clock_state = small_frame(self.spark, [(clock,)], "clock BIGINT")
            self._state.put(
                periods.filter(~is_closed).unionByName(
                    clock_state, allowMissingColumns=True
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Aggregate all valid data points by job, period and `outcome`: alarm, quiet, open, late or ahead."""
        closed_periods = self.closed.rows().drop("batch_id")
        open_periods = (
            self._state.rows()
            .dropna(subset="period_start")
            .withColumn("outcome", F.lit("open"))
        )
        rejected_points = self.diverted.rows().withColumnRenamed("reason", "outcome")
        rejected_totals = aggregate_period_totals(
            to_partial_sums(rejected_points, "outcome"), "outcome"
        )
        return closed_periods.union(open_periods.select(*closed_periods.columns)).union(
            rejected_totals.select(*closed_periods.columns)
        )

    def _is_closed(self, time_column: str, clock: Column) -> Column:
        cutoff = add_seconds(
            period_start(time_column, FAILURE_PERIOD_SECONDS),
            FAILURE_PERIOD_SECONDS + self.delay_seconds,
        )
        return F.coalesce(F.unix_micros(cutoff) <= clock, F.lit(False))


class RunFailureMatcher(StreamJob):
    """Joins failed-task data points to the run that reported them, if they fall within `within_seconds` of its start.

    Either side may arrive first, and the other arbitrarily late. Both are logged, and each batch joins its new points
    to all runs so far and its new runs to earlier points. It reads only the time ranges its rows could match, and
    never joins two rows from earlier batches.
    """

    input_schema = JOB_METRIC

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        run_inbox: str,
        within_seconds: int = HOUR_SECONDS,
    ):
        if not 0 <= within_seconds <= DAY_SECONDS:
            raise ValueError("within_seconds must lie between 0 and one day")
        super().__init__(spark, inbox, root)
        self.run_inbox = run_inbox
        self.within_seconds = within_seconds
        self.points = BatchLog(
            spark,
            f"{root}/points",
            "run_id BIGINT, timestamp TIMESTAMP, failed_tasks DOUBLE",
        )
        self.runs = BatchLog(
            spark, f"{root}/runs", f"{_RUN_SCHEMA}, started_at TIMESTAMP", "started_at"
        )
        self.matches = BatchLog(
            spark,
            f"{root}/matches",
            f"{_RUN_SCHEMA}, timestamp TIMESTAMP, failed_tasks DOUBLE",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = filter_failure_points(stream).filter(
            (F.col("value") > 0) & F.col("run_id").isNotNull()
        )
        runs = read_inbox(self.spark, self.run_inbox, JOB_RUN)
        return points.select(
            "run_id", "timestamp", F.col("value").alias("failed_tasks")
        ).unionByName(
            runs.select(
                "run_id", "execution_id", "job_name", "stage", "run_state", "started_at"
            ),
            allowMissingColumns=True,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_run = F.col("started_at").isNotNull()
        new_runs = batch.filter(is_run).drop("timestamp", "failed_tasks")
        new_points = batch.filter(~is_run).select("run_id", "timestamp", "failed_tasks")
        run_bounds, point_bounds, *_ = run_concurrently(
            self.spark,
            lambda: self._reach(
                new_points, add_seconds("timestamp", -self.within_seconds)
            ),
            lambda: self._reach(new_runs, F.col("started_at")),
            lambda: self.runs.put(new_runs, batch_id),
            lambda: self.points.put(new_points, batch_id),
        )
        runs = run_bounds.rows_of(self.runs).drop("batch_id")
        earlier_points = (
            point_bounds.rows_of(self.points)
            .filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
        )
        pairs = join_per_key(new_points, runs, ["run_id"])
        pairs = pairs.unionByName(join_per_key(earlier_points, new_runs, ["run_id"]))
        is_in_window = F.col("timestamp").between(
            F.col("started_at"), add_seconds("started_at", self.within_seconds)
        )
        self.matches.put(pairs.filter(is_in_window), batch_id)

    def result(self) -> DataFrame:
        return self.matches.rows().drop("batch_id")

    def _reach(self, rows: DataFrame, start: Column) -> BatchTimeBounds:
        """Return bounds covering `within_seconds` from each row's `start`. A window may cross midnight at most once."""
        end = add_seconds(start, self.within_seconds)
        midnight = period_start(end, DAY_SECONDS)
        day_boundaries = [
            F.greatest(start, boundary)
            for boundary in (F.timestamp_micros(F.unix_micros(midnight) - 1), midnight)
        ]
        return BatchTimeBounds(
            rows.select(
                F.explode(F.array(start, *day_boundaries, end)).alias("timestamp")
            )
        )
