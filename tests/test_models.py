"""Tests that models beat their baselines on held-out data, avoid look-ahead bias, and can be saved and reloaded."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    at,
    data_folder,
    open_duckdb_snapshot,
    rows_of,
)
from tickflow.models.anomalies import SymbolProfiles
from tickflow.models.clusters import ClusterModel, cluster_symbols
from tickflow.models.runtime import RuntimeEvaluation, RuntimeModel, backtest_runtime
from tickflow.models.volatility import (
    RangeEvaluation,
    RangeModel,
    backtest_ranges,
    build_range_features,
)
from tickflow.queries import estimates
from tickflow.queries import shared_sql as sql
from tickflow.queries.replay import CUTOVER
from tickflow.schemas import JOB_RUN
from tickflow.sources.folders import Folder
from tickflow.sources.snapshot import read_table


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "model"))


def make_curate_run(
    run_id: int, day: int, num_files: int, duration_seconds: float
) -> tuple:
    ended_at = at(day, second=duration_seconds)
    return (
        run_id,
        run_id,
        "job",
        "curate",
        None,
        "SUCCEEDED",
        at(day),
        ended_at,
        num_files,
        num_files * 1000,
        None,
    )


def test_runtime_model_is_as_accurate_as_least_squares_baseline(spark, folder):
    snapshot = data_folder("sf0.1")
    examples_sql = f"""
        SELECT 1, input_files, input_bytes, {sql.seconds_between("started_at", "ended_at")},
            started_at < TIMESTAMPTZ '{CUTOVER}'
        FROM job_runs WHERE stage = 'curate' AND run_state = 'SUCCEEDED' AND ended_at >= started_at
            AND input_files + input_bytes IS NOT NULL"""
    examples = np.array(
        open_duckdb_snapshot(snapshot).sql(examples_sql).fetchall(), dtype=float
    )
    training = examples[examples[:, 4] == 1]
    held_out = examples[examples[:, 4] == 0]
    weights = np.linalg.lstsq(training[:, :3], training[:, 3])[0]
    baseline_rmse = math.sqrt(
        np.mean((held_out[:, :3] @ weights - held_out[:, 3]) ** 2)
    )

    scored = np.array(
        rows_of(
            backtest_runtime(read_table(spark, snapshot, "job_runs"), CUTOVER, folder)
        )
    )
    rmse = math.sqrt(np.mean((scored[:, 1] - scored[:, 2]) ** 2))
    assert rmse <= 1.001 * baseline_rmse
    assert RuntimeEvaluation.load(folder) == RuntimeEvaluation(
        len(held_out), pytest.approx(rmse)
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        pytest.param([], 60, id="nothing to train on"),
        pytest.param([(5, 20), (5, -1)], 20, id="one usable run"),
        pytest.param([(5, 20), (5, 30)], 25, id="constant inputs"),
        pytest.param(
            [(1, 12), (2, 14), (3, 16)], 30, id="files and bytes in proportion"
        ),
        pytest.param([(1, 20), (2, 10)], 0, id="never negative"),
    ],
)
def test_runtime_with_degenerate_training_data(frame, folder, training, expected):
    runs = [make_curate_run(run_id, 1, *run) for run_id, run in enumerate(training)] + [
        make_curate_run(99, 7, 10, 5)
    ]
    assert rows_of(backtest_runtime(frame(runs, JOB_RUN), CUTOVER, folder)) == [
        (99, 5.0, pytest.approx(expected))
    ]
    features_df = frame([(10, 10_000)], "input_files BIGINT, input_bytes BIGINT")
    assert rows_of(features_df.select(RuntimeModel.load(folder).predict())) == [
        (pytest.approx(expected),)
    ]


def test_range_model_outperforms_both_baselines(spark, folder):
    snapshot = data_folder("sf0.1")
    scored_df = backtest_ranges(
        read_table(spark, snapshot, "fact_prices"), CUTOVER, folder
    )
    examples_sql = f"""
        WITH {sql.TICKS_CTE}, hours AS (
            SELECT symbol, {sql.period_start("timestamp", 3600)} AS hour_start, ln(max(price) / min(price)) AS spread
            FROM ticks GROUP BY ALL HAVING count(*) >= 6)
        SELECT a.symbol, a.hour_start, b.spread AS previous_range, a.spread AS actual_range
        FROM hours a JOIN hours b ON a.symbol = b.symbol AND epoch(a.hour_start) = epoch(b.hour_start) + 3600"""
    is_training = f"a.hour_start < TIMESTAMPTZ '{CUTOVER}'"
    assert_matches_sql(
        scored_df.drop("predicted_range"),
        f"{examples_sql} WHERE NOT {is_training}",
        snapshot,
    )

    median_range = np.median(
        [
            row[3]
            for row in open_duckdb_snapshot(snapshot)
            .sql(f"{examples_sql} WHERE {is_training}")
            .fetchall()
        ]
    )
    previous, actual, predicted = np.array([row[2:] for row in rows_of(scored_df)]).T
    errors = [
        np.abs(forecast - actual).mean()
        for forecast in (predicted, previous, median_range)
    ]
    assert errors[0] < 0.95 * min(errors[1:])
    assert RangeEvaluation.load(folder) == RangeEvaluation(
        len(actual), *(pytest.approx(e, 1e-3) for e in errors)
    )


def test_range_model_outperforms_baselines_on_validation_split(spark, folder):
    fact_df = read_table(spark, data_folder("sf0.1"), "fact_prices").filter(
        F.col("timestamp") < CUTOVER
    )
    backtest_ranges(fact_df, CUTOVER - timedelta(days=10), folder)
    evaluation = RangeEvaluation.load(folder)
    model = RangeModel.load(folder)
    assert evaluation.model_error < min(
        evaluation.previous_range_error, evaluation.typical_range_error
    )
    assert 0 < model.dropped_examples < model.used_examples


def test_range_forecast_has_no_lookahead_bias(spark, folder):
    fact_df = read_table(spark, data_folder("sf0.01"), "fact_prices")
    scored_df = backtest_ranges(fact_df, CUTOVER, folder).select(
        "hour_start", "symbol", "predicted_range"
    )
    hours = sorted({row[0] for row in rows_of(scored_df)})
    cutoff = hours[len(hours) // 2]
    features_df = build_range_features(
        fact_df.filter(F.col("timestamp") < cutoff)
    ).filter(F.col("hour_start") == cutoff)
    as_of_forecasts = rows_of(
        features_df.select("hour_start", "symbol", RangeModel.load(folder).predict())
    )
    assert {row for row in rows_of(scored_df) if row[0] == cutoff} <= set(
        as_of_forecasts
    )


def test_range_forecasts_are_finite_on_edge_case_data(spark, awkward_snapshot):
    forecasts = rows_of(
        estimates.volatility_forecast(spark, awkward_snapshot).select("predicted_range")
    )
    assert forecasts and all(0 <= forecast < math.inf for (forecast,) in forecasts)


def assert_valid_clusters(rows: list[tuple]) -> None:
    """Assert that all four clusters are non-empty and at least 95% of points are assigned to their nearest centroid.

    Inertia must not exceed that of a baseline that splits symbols into equal-sized groups by median move.
    """
    rows = sorted(rows, key=lambda row: (row[2], row[0]))
    points = np.log(
        [(tick_count, median_move + 0.000001) for _, tick_count, median_move, _ in rows]
    )
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in np.array_split(points, 4)
    )
    assert ((points - centroids[labels]) ** 2).sum() <= baseline_inertia + 1e-9


def test_symbols_are_clustered_on_exact_activity_features(spark, folder):
    snapshot = data_folder("sf0.1")
    clustered_df = cluster_symbols(read_table(spark, snapshot, "fact_prices"), folder)
    activity_sql = f"""
        WITH {sql.TICKS_CTE} SELECT symbol, count(*) AS tick_count, median(move) AS median_move
        FROM (SELECT *, abs(ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY timestamp))) AS move FROM ticks)
        GROUP BY ALL HAVING count(*) >= 20"""
    assert_matches_sql(clustered_df.drop("cluster_id"), activity_sql, snapshot)
    assert_valid_clusters(rows_of(clustered_df))
    assert (
        ClusterModel.load(folder).converged
        and not ClusterModel.train(clustered_df, 4, max_rounds=1).converged
    )
    assert_rows(
        clustered_df.withColumn("cluster_id", ClusterModel.load(folder).predict()),
        rows_of(clustered_df),
    )


@pytest.mark.parametrize(
    "activity",
    [
        pytest.param(
            [(50, 0.001 * 1.1**i) for i in range(22)], id="evenly spread moves"
        ),
        pytest.param(
            [(20 + i + 5000 * (i % 2), 0.0) for i in range(24)],
            id="centres start together",
        ),
    ],
)
def test_clusters_are_valid_with_constant_feature(frame, activity):
    rows = [(f"S{i:02}", *row) for i, row in enumerate(activity)]
    symbols_df = frame(rows, "symbol STRING, tick_count BIGINT, median_move DOUBLE")
    assert_valid_clusters(
        rows_of(
            symbols_df.withColumn(
                "cluster_id", ClusterModel.train(symbols_df, 4).predict()
            )
        )
    )


def test_detects_injected_anomalies_in_held_out_ticks(ticks, folder):
    rng = random.Random(5)
    history, batch = [], []
    for symbol, volatility, phase in [("CALM-A", 0.0005, 15), ("WILD-A", 0.03, 125)]:
        price = 100.0
        for poll in range(620):
            price *= math.exp(rng.gauss(0, volatility))
            (history if poll < 600 else batch).append(
                (symbol, price, at(second=300 * poll + phase + rng.random()))
            )
    stable_tick, volatile_tick = batch[0], batch[20]
    injected = {
        ("CALM-A", stable_tick[1] * 1.05, stable_tick[2]): "odd_price",
        ("WILD-A", volatile_tick[1] * 1.05, volatile_tick[2]): "normal",
        ("WILD-A", volatile_tick[1] / 2, volatile_tick[2]): "odd_price",
        (
            "CALM-A",
            stable_tick[1],
            stable_tick[2] + timedelta(seconds=110),
        ): "odd_timing",
        ("NEW-A", 1.0, stable_tick[2]): "no_history",
        ("CALM-A", NAN, stable_tick[2]): "unusable",
        (None, 1.0, None): "unusable",
        **{
            (symbol, price * 1.002, time + timedelta(seconds=50)): "new_feed"
            for symbol, price, time in batch[:20]
        },
    }
    scored_df = SymbolProfiles.train(ticks(*history), folder.path).score(
        ticks(*batch, *injected), ticks(*history)
    )
    expected = [(*tick, "normal") for tick in batch] + [
        (*tick, verdict) for tick, verdict in injected.items()
    ]
    assert_rows(scored_df.select("symbol", "price", "timestamp", "verdict"), expected)


@pytest.mark.parametrize("size", [2000, 100_000])
def test_detects_timing_anomalies_at_any_batch_size_and_ignores_trailing_history_spike(
    spark, folder, size
):
    def make_ticks_df(start, end, phase, price):
        time = F.timestamp_seconds(F.col("id") * 300 + phase)
        return spark.range(start, end).select(
            F.lit("A").alias("symbol"), price.alias("price"), time.alias("timestamp")
        )

    history_df = make_ticks_df(
        0, 600, 15, F.when(F.col("id") == 599, 900.0).otherwise(100.0)
    )
    outlier_phase = 30 + F.pmod(F.xxhash64("id"), F.lit(260))
    batch_df = make_ticks_df(
        600,
        600 + size,
        F.when(F.col("id") % 100 == 7, outlier_phase).otherwise(15),
        F.lit(100.0),
    )
    counts_df = (
        SymbolProfiles.train(history_df, folder.path)
        .score(batch_df, history_df)
        .groupBy("verdict")
        .count()
    )
    assert_rows(
        counts_df, [("odd_timing", size // 100), ("normal", size - size // 100)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_all_staged_rows_are_scored_and_anomaly_rate_is_low(spark, scale):
    snapshot = data_folder(scale)
    scored_df = estimates.tick_anomaly_scores(spark, snapshot)
    rows = rows_of(scored_df)
    assert len(rows) == read_table(spark, snapshot, "staged_prices").count()
    verdict_counts = Counter(row[-1] for row in rows)
    assert (
        0
        < verdict_counts["odd_price"] + verdict_counts["odd_timing"]
        < 0.02 * len(rows)
    )
