"""Forecast each symbol's price range for the next hour, where range is defined as log(high / low).

A single bad price can inflate an hourly range hundreds of times, and a stale feed makes it zero. The model
therefore works on log ranges, uses the symbol's rolling median as a baseline (`level`), and learns how much of
the recent deviation from that baseline persists. Implausibly large deviations are ignored as outliers.
"""

import logging
import math
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.arrays import median_of_sorted
from tickflow.functions.times import HOUR_SECONDS, add_seconds, period_start
from tickflow.models.linear import fit_weights, weighted_sum
from tickflow.models.storage import PersistenceMixin
from tickflow.operators.prices import deduplicate_valid_ticks
from tickflow.session import materialize
from tickflow.sources.folders import Folder

MIN_TICKS_PER_HOUR = 6

_LEVEL_HOURS = 24
_RECENT_HOURS = 3
_FEATURES = ("last_departure", "recent_departure")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutlierThresholds:
    """Thresholds for outlier handling. Set a threshold to infinity to disable it.

    A log range that deviates from the symbol's baseline by `max_departure` or more is excluded from features and
    training labels. The baseline range is capped at `max_level_factor` times the median range across all symbols.
    """

    max_departure: float = 2.0
    max_level_factor: float = 20.0


@dataclass(frozen=True)
class RangeModel(PersistenceMixin):
    """Range forecast model: deviation weights, median training range, baseline cap, and used/dropped example counts."""

    weights: dict[str, float]
    typical_range: float
    max_level: float | None
    used_examples: int
    dropped_examples: int

    @classmethod
    def train(
        cls, examples_df: DataFrame, thresholds: OutlierThresholds = OutlierThresholds()
    ) -> "RangeModel":
        """Fit the model to the output of `range_examples`."""
        labeled_df = examples_df.withColumn(
            "departure", _deviation_from_level(F.log("actual_range"), thresholds)
        )
        agg_exprs = (
            F.zeroifnull(F.percentile_approx("actual_range", 0.5)),
            F.count("departure"),
            F.count(F.lit(1)),
        )
        median_range, used_count, total_count = labeled_df.agg(*agg_exprs).first()
        max_level = (
            math.log(median_range * thresholds.max_level_factor)
            if median_range > 0
            else None
        )
        weights = fit_weights(
            labeled_df.dropna(subset="departure"), _FEATURES, "departure", 0.0
        )
        return cls(
            weights, median_range, max_level, used_count, total_count - used_count
        )

    def predict(self) -> Column:
        """Predict the range for a `build_range_features` row. A stale feed (zero range) is predicted to stay stale."""
        predicted_range = F.exp(
            F.least("level", F.lit(self.max_level)) + weighted_sum(self.weights)
        )
        return F.when(F.col("previous_range") > 0, predicted_range).otherwise(0.0)


@dataclass(frozen=True)
class RangeEvaluation(PersistenceMixin):
    """Mean absolute errors on held-out hours for the model and the naive previous-range and median-range forecasts."""

    file_name: ClassVar[str] = "evaluation.json"

    held_out_hours: int
    model_error: float | None
    previous_range_error: float | None
    typical_range_error: float | None


def _deviation_from_level(log_range: Column, thresholds: OutlierThresholds) -> Column:
    deviation = log_range - F.col("level")
    return F.when(F.abs(deviation) < thresholds.max_departure, deviation)


def build_range_features(
    fact_df: DataFrame, thresholds: OutlierThresholds = OutlierThresholds()
) -> DataFrame:
    """Build lagged features and the `actual_range` label for each hour whose preceding hour has a range.

    Features use earlier hours only. The label is null for hours with too few ticks, including the upcoming hour.
    Ticks are aggregated first, so the per-symbol window processes one row per hour regardless of tick volume.
    """
    hourly_df = (
        deduplicate_valid_ticks(fact_df)
        .groupBy("symbol", period_start("timestamp", HOUR_SECONDS).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.log(F.max("price") / F.min("price")).alias("range"),
        )
        .filter(F.col("ticks") >= MIN_TICKS_PER_HOUR)
    )
    window = Window.partitionBy("symbol").orderBy("hour")
    next_hour = add_seconds("hour", HOUR_SECONDS)

    def collect_trailing_log_ranges(num_hours: int) -> Column:
        return F.sort_array(
            F.collect_list(F.log("range")).over(window.rowsBetween(1 - num_hours, 0))
        )

    history_df = hourly_df.select(
        "symbol",
        next_hour.alias("hour_start"),
        F.col("range").alias("previous_range"),
        F.when(
            F.lead("hour").over(window) == next_hour, F.lead("range").over(window)
        ).alias("actual_range"),
        collect_trailing_log_ranges(_LEVEL_HOURS).alias("level"),
        collect_trailing_log_ranges(_RECENT_HOURS).alias("recent"),
    )
    return (
        history_df.withColumn("level", median_of_sorted("level"))
        .withColumn(
            "last_departure",
            F.zeroifnull(_deviation_from_level(F.log("previous_range"), thresholds)),
        )
        .withColumn(
            "recent_departure",
            F.zeroifnull(_deviation_from_level(median_of_sorted("recent"), thresholds)),
        )
        .drop("recent")
    )


def range_examples(
    fact_df: DataFrame, thresholds: OutlierThresholds = OutlierThresholds()
) -> DataFrame:
    """Return the `build_range_features` rows with a non-null `actual_range` label."""
    return build_range_features(fact_df, thresholds).filter(
        F.col("actual_range").isNotNull()
    )


def backtest_ranges(
    fact_df: DataFrame,
    train_before: datetime,
    folder: Folder,
    thresholds: OutlierThresholds = OutlierThresholds(),
) -> DataFrame:
    """Train on hours before `train_before` and forecast the rest. Save the model and its evaluation to `folder`."""
    examples_df = materialize(range_examples(fact_df, thresholds), "range-examples")
    is_training = F.col("hour_start") < train_before
    model = RangeModel.train(examples_df.filter(is_training), thresholds)
    model.save(folder)
    scored_df = examples_df.filter(~is_training).select(
        "symbol",
        "hour_start",
        "previous_range",
        "actual_range",
        model.predict().alias("predicted_range"),
    )
    forecasts = (
        F.col("predicted_range"),
        F.col("previous_range"),
        F.lit(model.typical_range),
    )
    mae_exprs = [
        F.avg(F.abs(forecast - F.col("actual_range"))) for forecast in forecasts
    ]
    evaluation = RangeEvaluation(*scored_df.agg(F.count(F.lit(1)), *mae_exprs).first())
    evaluation.save(folder)
    _log.info("%s", evaluation)
    return scored_df
