"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.days import Day
from tickflow.session import build_session
from tickflow.sources.raw_zone import RawZone
from tickflow.sources.snapshot import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def start_session(temp_dir: Path) -> SparkSession:
    """Start a local session in a time zone far from UTC to expose any dependence on the session time zone."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("FATAL")
    return spark


def data_folder(name: str) -> str:
    """Return the path of the named snapshot under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(day: int = 1, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    """Return a UTC timestamp where day 1 is 2025-01-01. Components may overflow or be negative."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
        days=day - 1, hours=hour, minutes=minute, seconds=second
    )


def make_raw_line(symbol: str | None, price: float | None, timestamp: datetime) -> str:
    """Serialize a tick as a JSON line in the poller's format."""
    return json.dumps(
        {"symbol": symbol, "price": price, "timestamp": timestamp.isoformat()}
    )


def write_raw_file(raw_zone: RawZone, arrival_time: datetime, *lines: str) -> Path:
    """Write a file to the raw zone as a poller would, with the arrival time (including colons) in its name."""
    file = (
        Path(raw_zone.root)
        / Day.of(arrival_time).path
        / f"data_{arrival_time.isoformat()}.json"
    )
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return file


@contextmanager
def stopping_at(owner: type, method: str, calls_before: int = 0) -> Iterator[None]:
    """Simulate a crash in `method` after allowing `calls_before` calls, and expect the block to raise InterruptedError."""
    original = getattr(owner, method)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= calls_before:
            raise InterruptedError
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(owner, method, inject_failure)
        yield


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps as timezone-aware datetimes."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing `read_counter` each time Spark computes a row."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def open_duckdb_snapshot(snapshot_dir: str):
    """Open a DuckDB connection with a view for each table in the snapshot."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{snapshot_dir}/{table}.parquet')"
        )
    return connection


def list_data_files(root: str | Path) -> set[str]:
    """Return the relative paths of the data files in the daily partitions under `root`."""
    return {str(path.relative_to(root)) for path in Path(root).glob("year=*/**/part-*")}


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float columns first, so tiny float differences do not change how rows are paired."""
    exact_keys = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_keys = [
        (
            (0, 0)
            if not isinstance(value, float)
            else (2, 0) if math.isnan(value) else (1, value)
        )
        for value in row
    ]
    return exact_keys, float_keys


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1e6
        )
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 0
) -> None:
    """Assert that `df` has exactly these rows, including duplicates, in any order. Floats use a relative tolerance."""
    actual_rows = sorted(rows_of(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, snapshot_dir: str) -> None:
    """Assert that `df` has the columns, types and rows that DuckDB returns for `sql` on the snapshot."""
    expected = open_duckdb_snapshot(snapshot_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types, strict=True)
    ), f"{df.dtypes} != {types}"
    assert_rows(df, expected.fetchall(), tolerance=1e-9)
