"""Predict the curate stage's runtime from its input size, to detect slow runs and choose timeouts."""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.models.linear import fit_weights, weighted_sum
from tickflow.models.storage import PersistenceMixin
from tickflow.operators.job_runs import runtime_seconds, filter_successful_curate_runs
from tickflow.sources.folders import Folder

DEFAULT_RUNTIME_SECONDS = 60.0

_FEATURES = ("input_files", "input_bytes")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuntimeModel(PersistenceMixin):
    """Linear runtime model: fixed startup overhead plus a cost per input file and per input byte."""

    weights: dict[str, float]

    @classmethod
    def train(cls, examples_df: DataFrame) -> "RuntimeModel":
        """Fit the model to the output of `build_runtime_examples`."""
        return cls(
            fit_weights(
                examples_df, _FEATURES, "actual_seconds", DEFAULT_RUNTIME_SECONDS
            )
        )

    def predict(self) -> Column:
        """Predict the runtime in seconds from a row's `input_files` and `input_bytes`."""
        return F.greatest(weighted_sum(self.weights), F.lit(0.0))


@dataclass(frozen=True)
class RuntimeEvaluation(PersistenceMixin):
    """Root mean squared error (RMSE), in seconds, on held-out runs."""

    file_name: ClassVar[str] = "evaluation.json"

    held_out_runs: int
    error: float | None


def build_runtime_examples(runs_df: DataFrame) -> DataFrame:
    """Return the successful curate runs with non-null features and `actual_seconds`."""
    runtimes_df = filter_successful_curate_runs(runs_df).withColumn(
        "actual_seconds", runtime_seconds()
    )
    return runtimes_df.select(
        "run_id", "started_at", *_FEATURES, "actual_seconds"
    ).dropna()


def backtest_runtime(
    runs_df: DataFrame, train_before: datetime, folder: Folder
) -> DataFrame:
    """Train on runs before `train_before` and score the rest. Save the model and its evaluation to `folder`."""
    examples_df = build_runtime_examples(runs_df)
    is_training = F.col("started_at") < train_before
    model = RuntimeModel.train(examples_df.filter(is_training))
    model.save(folder)
    scored_df = examples_df.filter(~is_training).select(
        "run_id", "actual_seconds", model.predict().alias("predicted_seconds")
    )
    error = F.col("predicted_seconds") - F.col("actual_seconds")
    evaluation = RuntimeEvaluation(
        *scored_df.agg(F.count(F.lit(1)), F.sqrt(F.avg(error * error))).first()
    )
    evaluation.save(folder)
    _log.info("%s", evaluation)
    return scored_df
