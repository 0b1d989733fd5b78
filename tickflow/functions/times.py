"""UTC timestamp, time bucket and date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_ISO_COMPLETE_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_PARTS_PATTERN = r"\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?::(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def _as_micros(seconds: Column | int) -> Column:
    return F.lit(seconds).cast("long") * MICROS_PER_SECOND


def time_bucket_index(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the index of the time bucket containing `timestamp`, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    bucket_micros = _as_micros(bucket_seconds)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def period_start(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned time bucket containing `timestamp`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, _as_micros(bucket_seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of elapsed seconds to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _as_micros(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def date_parts(date: Column) -> dict[str, Column]:
    """Return the `year`, `month` and `day` of a date as a mapping for `withColumns`."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, or return null if invalid. The offset defaults to UTC and the time to midnight.

    A plain cast would also accept "2024" or "10:30" and would use the session time zone when there is no offset, so
    the string is validated and normalized first.
    """

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_PARTS_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    normalized = F.format_string(
        "%sT%s:%s.%s%s",
        extract_group(1, ""),
        extract_group(2, "00:00"),
        extract_group(3, "00"),
        extract_group(4, "0"),
        extract_group(5, "Z"),
    )
    return (
        F.when(text.rlike(_ISO_COMPLETE_PATTERN), text)
        .when(text.rlike(_ISO_PARTS_PATTERN), normalized)
        .try_cast("timestamp")
    )
