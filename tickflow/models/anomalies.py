"""Anomaly scoring for staged ticks, based on each symbol's history in the fact table.

Each symbol has a price model and a timing model. Price is modelled as a random walk with a typical move per polling
interval. Feeds are polled at roughly fixed offsets (phases) in each interval, so ticks at other phases are anomalous.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.rules import has_key, has_valid_price
from tickflow.functions.times import time_bucket_index, seconds_between
from tickflow.operators.joins import find_hot_keys, join_per_key
from tickflow.operators.prices import tick_series
from tickflow.operators.quality import with_prior_tick
from tickflow.operators.returns import compute_tick_returns
from tickflow.schemas import POLL_SECONDS, TICK_COLUMNS
from tickflow.session import materialize

_PROFILE_SCHEMA = (
    "symbol STRING, moves BIGINT, typical_move DOUBLE, phase_counts ARRAY<BIGINT>"
)
_SLOT_KEY = ("symbol", "slot")

_PHASE_SECONDS = 10
_PHASES = POLL_SECONDS // _PHASE_SECONDS
# A phase is regular if it recurs in at least _RECURRENCES polling intervals within _NEARBY_INTERVALS on either side.
_RECURRENCES, _NEARBY_INTERVALS = 2, 6
# Window size of the rolling median used as the reference price. It is robust to two spikes per window.
_REFERENCE_TICKS = 5
# 90% of a normal distribution lies within 1.645 standard deviations. This quantile is robust to spikes and stale prices.
_MOVE_QUANTILE = 0.9
_DEVIATIONS_AT_QUANTILE = 1.645
# Weight of the market-wide prior, in observations. It stabilizes estimates for symbols with short histories.
_MARKET_WEIGHT = 20


def _slot() -> Column:
    return time_bucket_index("timestamp", _PHASE_SECONDS)


def _phase() -> Column:
    return F.pmod(_slot(), F.lit(_PHASES)).cast("int")


def _timing_score() -> Column:
    phase_count = F.get("phase_counts", F.pmod("slot", F.lit(_PHASES)).cast("int"))
    return F.sqrt(2 * F.log((F.array_max("phase_counts") + 1) / (phase_count + 1)))


def _with_regularity(slots: DataFrame) -> DataFrame:
    """Add an `is_regular` flag to each distinct `symbol` and `slot`.

    Feed jitter can cross slot boundaries, so each slot also counts towards its two adjacent slots. A window
    partition holds at most three rows per polling interval.
    """
    expanded = slots.select(
        "symbol",
        "slot",
        F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias("near"),
    )
    phase_window = Window.partitionBy("symbol", F.pmod("near", F.lit(_PHASES))).orderBy(
        "near"
    )
    radius = _NEARBY_INTERVALS * _PHASES
    interval_count = F.size(
        F.collect_set("near").over(phase_window.rangeBetween(-radius, radius))
    )
    flagged = expanded.withColumn("is_regular", interval_count > _RECURRENCES)
    return flagged.filter(F.col("near") == F.col("slot")).drop("near")


def _reference_tick(series: WindowSpec) -> dict[str, Column]:
    """Select the tick with the median price in a trailing window that includes the current tick."""
    recent = F.collect_list(F.struct("price", "timestamp")).over(
        series.rowsBetween(1 - _REFERENCE_TICKS, 0)
    )
    return {"reference": F.get(F.sort_array(recent), F.shiftright(F.size(recent), 1))}


def _phase_counts() -> Column:
    return F.array(*(F.count_if(F.col("phase") == phase) for phase in range(_PHASES)))


def _expected_drift(start_col: str) -> Column:
    """Return the random walk's square-root-of-time scaling factor from `start_col` to `timestamp`, floored at 1."""
    return F.sqrt(
        F.greatest(seconds_between(start_col, "timestamp") / POLL_SECONDS, F.lit(1.0))
    )


class SymbolProfiles:
    """Price and timing profiles stored as Parquet at `path`, one row per symbol."""

    def __init__(self, spark: SparkSession, path: str):
        self.profiles = spark.read.schema(_PROFILE_SCHEMA).parquet(path)

    @classmethod
    def train(cls, fact: DataFrame, path: str) -> "SymbolProfiles":
        """Fit profiles on the valid ticks in `fact` and write them to a new directory."""
        move = F.abs("log_return") / _expected_drift("previous_at")
        (
            compute_tick_returns(fact)
            .select("symbol", move.alias("move"), _phase().alias("phase"))
            .groupBy("symbol")
            .agg(
                F.count("move").alias("moves"),
                (
                    F.percentile_approx("move", _MOVE_QUANTILE, 1000)
                    / _DEVIATIONS_AT_QUANTILE
                ).alias("typical_move"),
                _phase_counts().alias("phase_counts"),
            )
            .write.parquet(path)
        )
        return cls(fact.sparkSession, path)

    def score(
        self,
        batch: DataFrame,
        fact: DataFrame,
        price_threshold: float = 8,
        timing_threshold: float = 3,
        provider_spread: float = 0.001,
    ) -> DataFrame:
        """Return every row of `batch` with two anomaly scores, each comparable to a z-score, and a verdict.

        `price_score` measures the move from `reference_price`, the median of the last few fact ticks before the row.
        It accounts for elapsed time and for the typical difference between providers' quotes, `provider_spread`.
        `timing_score` measures how rare the row's phase is relative to the symbol's most common phase. `verdict` is
        the first match among `unusable`, `no_history`, `odd_price`, `new_feed` (an unusual phase that recurs in
        nearby polling intervals), `odd_timing` and `normal`. It is independent of the batch size.
        """
        profiles = self.profiles.withColumn("typical_move", self._steadied_move())
        is_valid = has_key() & has_valid_price()
        expected_move = F.hypot(
            F.col("typical_move") * _expected_drift("reference.timestamp"),
            F.lit(provider_spread),
        )
        move = F.abs(F.log("price") - F.log("reference_price"))
        is_off_phase = F.col("timing_score") > timing_threshold
        verdict = (
            F.when(~is_valid, "unusable")
            .when(F.col("reference_price").isNull(), "no_history")
            .when(F.col("price_score") > price_threshold, "odd_price")
            .when(is_off_phase & F.col("is_regular"), "new_feed")
            .when(is_off_phase, "odd_timing")
            .otherwise("normal")
        )
        references = materialize(
            tick_series(fact).with_neighbours(_reference_tick, _REFERENCE_TICKS - 1),
            "references",
        )
        ticks = batch.select(*TICK_COLUMNS, _slot().alias("slot"))
        slots = ticks.filter(has_key()).select(*_SLOT_KEY).distinct()
        hot_symbols = find_hot_keys(batch, ["symbol"])
        off_phase_slots = join_per_key(
            slots, profiles, ["symbol"], hot=hot_symbols
        ).filter(_timing_score() > timing_threshold)
        with_reference = with_prior_tick(ticks, references, "reference")
        flagged = join_per_key(
            with_reference,
            _with_regularity(off_phase_slots),
            _SLOT_KEY,
            "left",
            find_hot_keys(ticks, _SLOT_KEY),
        )
        return (
            join_per_key(flagged, profiles, ["symbol"], "left", hot_symbols)
            .withColumn("reference_price", F.col("reference.price"))
            .withColumn(
                "price_score", F.when(is_valid, F.try_divide(move, expected_move))
            )
            .withColumn("timing_score", F.when(is_valid, _timing_score()))
            .select(
                *TICK_COLUMNS,
                "reference_price",
                "price_score",
                "timing_score",
                verdict.alias("verdict")
            )
        )

    def _steadied_move(self) -> Column:
        """Shrink each symbol's typical move towards the market median, more strongly for shorter histories."""
        established = self.profiles.filter(F.col("moves") >= _MARKET_WEIGHT)
        market_move = established.select(
            F.percentile_approx("typical_move", 0.5)
        ).scalar()
        weighted_sum = (
            F.zeroifnull(F.col("moves") * F.col("typical_move"))
            + _MARKET_WEIGHT * market_move
        )
        return F.coalesce(
            weighted_sum / (F.col("moves") + _MARKET_WEIGHT), "typical_move", F.lit(0.0)
        )
