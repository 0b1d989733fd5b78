"""Helpers for naming, listing and filtering day partitions."""

from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import date_parts, utc_date
from tickflow.schemas import DATE_COLUMNS

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DAY_PARTITION_GLOB = "year=*/month=*/day=*"
_PARTITION_PATH_FORMAT = "year=%s/month=%s/day=%s/"


class Day(NamedTuple):
    """A UTC day partition. All three fields are None for the partition of rows with a null timestamp."""

    year: int | None
    month: int | None
    day: int | None

    @classmethod
    def of(cls, calendar_date: date) -> "Day":
        """Return the partition for a calendar date."""
        return cls(calendar_date.year, calendar_date.month, calendar_date.day)

    @classmethod
    def from_path(cls, path: str) -> "Day":
        """Parse the partition from a path ending in `year=Y/month=M/day=D`."""
        values = [
            segment.partition("=")[2] for segment in path.rstrip("/").split("/")[-3:]
        ]
        return cls(
            *(None if value == NULL_PARTITION else int(value) for value in values)
        )

    @classmethod
    def from_key(cls, key: int) -> "Day":
        """Return the partition for a YYYYMMDD key, or `UNDATED` for 0."""
        return cls(key // 10_000, key // 100 % 100, key % 100) if key else UNDATED

    @property
    def path(self) -> str:
        """The partition path relative to the table root, without zero padding."""
        return _PARTITION_PATH_FORMAT % tuple(
            NULL_PARTITION if part is None else part for part in self
        )

    @property
    def key(self) -> int:
        """The date as a YYYYMMDD integer that sorts chronologically, or 0 if undated."""
        return (
            0 if self.year is None else self.year * 10_000 + self.month * 100 + self.day
        )


UNDATED = Day(None, None, None)


def days_between(start_date: date, end_date: date) -> list[Day]:
    """Return every day from `start_date` to `end_date`, inclusive."""
    return [
        Day.of(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]


def with_date_parts(df: DataFrame, time_column: str = "timestamp") -> DataFrame:
    """Set `year`, `month` and `day` to the UTC date of `time_column`, or to null where it is null."""
    return df.withColumns(date_parts(utc_date(time_column)))


def partition_path() -> Column:
    """Build the equivalent of `Day.path` from the `year`, `month` and `day` columns."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION))
        for name in DATE_COLUMNS
    ]
    return F.format_string(_PARTITION_PATH_FORMAT, *parts)


def parse_partition_path(path: Column | str) -> list[Column]:
    """Extract `year`, `month` and `day` from the start of a relative path, or nulls if it does not match."""
    pattern = r"\Ayear=([^/]+)/month=([^/]+)/day=([^/]+)/"
    return [
        F.regexp_extract(path, pattern, i).try_cast("int").alias(name)
        for i, name in enumerate(DATE_COLUMNS, 1)
    ]


def day_key() -> Column:
    """Build the equivalent of `Day.key` from the `year`, `month` and `day` columns."""
    return F.coalesce(
        F.col("year").cast("long") * 10_000 + F.col("month") * 100 + F.col("day"),
        F.lit(0),
    )


def in_days(days: Iterable[Day]) -> Column:
    """Check whether the `year`, `month` and `day` columns match one of `days`, which may include `UNDATED`."""
    return day_key().isin([day.key for day in days])


def collect_distinct_days(df: DataFrame, time_column: str = "timestamp") -> list[Day]:
    """Collect the distinct days in `df`. The result size is bounded by the date range, regardless of row count."""
    keys = with_date_parts(df, time_column).select(day_key()).distinct().collect()
    return [Day.from_key(key) for (key,) in sorted(keys)]
