"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import data_folder, open_duckdb_snapshot, rows_of
from tickflow.operators import sketches
from tickflow.queries import estimates
from tickflow.queries import shared_sql as sql


@pytest.fixture(params=["sf0.1", "awkward"])
def snapshot(request, awkward_snapshot):
    return (
        awkward_snapshot if request.param == "awkward" else data_folder(request.param)
    )


def assert_quantiles(sorted_values: list, estimated: dict[float, float]) -> None:
    """Assert that each estimate is in ``sorted_values`` with a rank error of at most 0.1% of the rows, plus 1."""
    tolerance = len(sorted_values) / 1000 + 1
    for quantile, estimate in estimated.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_price_quantiles_are_within_error_bounds(spark, snapshot):
    exact = dict(
        open_duckdb_snapshot(snapshot)
        .sql("""SELECT symbol, list(price ORDER BY price) FROM fact_prices
            WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL""")
        .fetchall()
    )
    quantiles = rows_of(estimates.approx_price_quantiles(spark, snapshot))
    assert sorted(row[:2] for row in quantiles) == sorted(
        (symbol, len(prices)) for symbol, prices in exact.items()
    )
    for symbol, _, p01, p50, p99 in quantiles:
        assert_quantiles(exact[symbol], {0.01: p01, 0.5: p50, 0.99: p99})


def test_latency_percentiles_are_within_error_bounds(spark, snapshot):
    exact = dict(
        open_duckdb_snapshot(snapshot)
        .sql(
            """SELECT source_id, list(latency_ms ORDER BY latency_ms) FROM (SELECT DISTINCT * FROM quote_responses)
            WHERE latency_ms IS NOT NULL GROUP BY ALL"""
        )
        .fetchall()
    )
    percentiles = rows_of(estimates.approx_latency_percentiles(spark, snapshot))
    assert len(percentiles) == len(exact)
    for source_id, poll_count, p50, p95, p99, max_latency in percentiles:
        assert (poll_count, max_latency) == (
            len(exact[source_id]),
            exact[source_id][-1],
        )
        assert_quantiles(exact[source_id], {0.5: p50, 0.95: p95, 0.99: p99})


def test_distinct_counts_are_within_error_bounds(spark, snapshot):
    exact = open_duckdb_snapshot(snapshot).sql(
        f"""WITH keyed AS (SELECT *, {sql.utc_date("timestamp")} AS date FROM fact_prices WHERE {sql.HAS_KEY})
        SELECT date, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, timestamp)),
            (SELECT count(DISTINCT symbol) FROM keyed week WHERE week.date BETWEEN keyed.date - 6 AND keyed.date)
        FROM keyed GROUP BY date ORDER BY date"""
    )
    estimated = sorted(rows_of(estimates.approx_distinct_keys(spark, snapshot)))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_hot_symbol_counts_are_within_error_bounds(spark, snapshot):
    counts_sql = f"WITH {sql.RAW_TICKS_CTES} SELECT symbol, count(*) FROM fields WHERE symbol IS NOT NULL GROUP BY ALL"
    exact = dict(open_duckdb_snapshot(snapshot).sql(counts_sql).fetchall())
    total = sum(exact.values())
    hot_symbols = rows_of(estimates.approx_hot_symbols(spark, snapshot))
    assert {row[0] for row in hot_symbols} >= {
        symbol for symbol, count in exact.items() if count >= 0.02 * total
    }
    for symbol, estimated_lines, total_lines in hot_symbols:
        assert total_lines == total and exact[symbol] >= 0.015 * total
        assert abs(estimated_lines - exact[symbol]) <= 0.005 * total


def test_finds_hot_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    symbol = F.when(row_id % 50 == 0, -1).when(row_id % 70 == 1, -2).otherwise(row_id)
    lines_df = spark.range(200_000).select(
        F.format_string('{"symbol":"%d"}', symbol).alias("line")
    )
    assert rows_of(sketches.find_hot_symbols(lines_df)) == [
        ("-1", pytest.approx(4000, abs=200), 200_000)
    ]
