"""Tests for the physical plan properties that determine whether the operators scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import at
from tickflow.queries import discover_queries, curation, ingestion, prices
from tickflow.streaming.job import BatchTimeBounds

REPORT_MODULES = ("prices", "quality", "providers", "monitoring")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries().values()
        if query.__module__.rpartition(".")[2] in REPORT_MODULES
    ],
)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, empty_snapshot, query):
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop",
        get_executed_plan(query(spark, empty_snapshot)),
    )


@pytest.mark.parametrize(
    "query",
    [
        curation.require_non_empty,
        curation.curate_row_counts,
        curation.late_arrival_report,
        ingestion.quote_to_tick,
    ],
)
def test_json_is_parsed_once(spark, awkward_snapshot, query):
    plan = get_executed_plan(query(spark, awkward_snapshot))
    assert plan.count("from_json(StructField") == 1
    conditional_reparses = re.findall(
        r"(?:RLIKE\(|= 0\.0\) AND ).*?from_json\(MapType", plan
    )
    assert (
        len(conditional_reparses) == plan.count("from_json(") - 1
    ), "only zeros and odd symbols are read again"


@pytest.mark.parametrize(
    "query",
    [
        prices.moving_average,
        prices.max_drawdown,
        prices.daily_returns,
        prices.time_weighted_average,
    ],
)
def test_time_series_queries_use_single_scan_with_column_pruning(
    spark, awkward_snapshot, query
):
    scans = re.findall(
        "ReadSchema: (.*)", get_final_plan(query(spark, awkward_snapshot))
    )
    assert scans == ["struct<symbol:string,price:double,timestamp:timestamp>"]


def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_snapshot):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(prices.top_movers(spark, awkward_snapshot)),
    )


def test_time_range_filters_are_pushed_down_to_parquet(warehouse, ticks):
    warehouse.append(ticks(("A", 1.0, at())))
    for df in (
        warehouse.read_range(at(), at(1, 1)),
        BatchTimeBounds(ticks(("A", 1.0, at()))).rows_of(warehouse.fact),
    ):
        assert re.search(
            r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp", get_executed_plan(df)
        )
