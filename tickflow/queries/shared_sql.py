"""Pieces of DuckDB SQL that several queries' equivalents have in common."""


def utc_date(instant: str) -> str:
    """The UTC date of an instant."""
    return f"CAST(timezone('UTC', {instant}) AS DATE)"


def date_parts(instant: str = "timestamp") -> str:
    """Select-list items for the UTC year, month and day of an instant."""
    return ", ".join(
        f"CAST({part}({utc_date(instant)}) AS INTEGER) AS {part}"
        for part in ("year", "month", "day")
    )


def partition_path(instant: str = "timestamp") -> str:
    """The folder of an instant's day partition."""
    parts = ", ".join(
        f"coalesce(CAST({part}({utc_date(instant)}) AS VARCHAR), '__HIVE_DEFAULT_PARTITION__')"
        for part in ("year", "month", "day")
    )
    return f"printf('year=%s/month=%s/day=%s/', {parts})"


def timestamp_from_micros(micros: str) -> str:
    """The instant that lies a number of microseconds after the Unix epoch."""
    return f"timezone('UTC', make_timestamp(CAST({micros} AS BIGINT)))"


def period_start(instant: str, seconds: int | str) -> str:
    """The start of the epoch-aligned period that holds an instant."""
    width = f"(CAST({seconds} AS BIGINT) * 1000000)"
    return timestamp_from_micros(
        f"epoch_us({instant}) - (epoch_us({instant}) % {width} + {width}) % {width}"
    )


def seconds_between(start: str, end: str) -> str:
    """The seconds from one instant to another, with microseconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def upsert_query(batch: str, equals: str = "=") -> str:
    """The ticks of `fact_prices` after upserting a batch, with keys compared by `equals`."""
    return f"""
        SELECT symbol, price, timestamp FROM fact_prices f
        WHERE NOT EXISTS (FROM {batch} b WHERE b.symbol {equals} f.symbol AND b.timestamp {equals} f.timestamp)
        UNION ALL SELECT symbol, price, timestamp FROM {batch}"""


def loaded(ticks: str) -> str:
    """The ticks of `fact_prices` after a load, which leaves out over-long symbols and lets null keys match."""
    return upsert_query(
        f"(FROM {ticks} WHERE {IS_VALID_SYMBOL_LENGTH})", "IS NOT DISTINCT FROM"
    )


def validation_ctes(
    responses: str, symbol_path: str = "'$.symbol'", price_path: str = "'$.price'"
) -> str:
    """Common table expressions ending in `judged`: responses with their symbol, price and reason for rejection."""
    number = r"(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))\s*$"
    return f"""
    documents AS (SELECT *, TRY_CAST(body AS JSON) AS document FROM {responses}),
    quotes AS (
        SELECT *, json_extract_string(document, {symbol_path}) AS symbol,
            TRY_CAST(regexp_extract(json_extract_string(document, {price_path}), '{number}', 1) AS DOUBLE) AS price
        FROM documents),
    judged AS (
        SELECT *, fetched_at AS timestamp, CASE
            WHEN status IS NULL OR status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN len(json_keys(document)) = 0 THEN 'empty'
            WHEN price IS NULL THEN 'bad_price' END AS reason
        FROM quotes)"""


IS_VALID_SYMBOL_LENGTH = "coalesce(length(symbol) <= 20, true)"
HAS_KEY = "symbol IS NOT NULL AND timestamp IS NOT NULL"
IS_VALID_TICK = f"{HAS_KEY} AND isfinite(price) AND price > 0"

TICKS_CTE = f"ticks AS (SELECT symbol, timestamp, max(price) AS price FROM fact_prices WHERE {IS_VALID_TICK} GROUP BY ALL)"

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)

RAW_TICKS_CTES = f"""
    lines AS (SELECT landed_at, TRY_CAST(line AS JSON) AS document FROM raw_ticks),
    fields AS (
        SELECT landed_at, coalesce(json_type(document) = 'OBJECT', false) AS well_formed,
            json_extract_string(document, '$.symbol') AS symbol,
            CASE WHEN json_type(document, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(document, '$.price') AS DOUBLE) END AS price,
            json_extract_string(document, '$.timestamp') AS time_text
        FROM lines),
    parsed AS (
        SELECT *, CASE
            WHEN NOT regexp_full_match(time_text, '{_ISO_TIMESTAMP_PATTERN}') THEN NULL
            WHEN regexp_matches(time_text, ':.*[Z+-]') THEN TRY_CAST(time_text AS TIMESTAMPTZ)
            ELSE timezone('UTC', TRY_CAST(time_text AS TIMESTAMP)) END AS timestamp
        FROM fields),
    kept AS (FROM parsed WHERE price IS NOT NULL)"""

EXACT_SUM = "CAST(CAST(sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 20))) AS VARCHAR) AS DOUBLE)"

FAILURE_PERIODS = f"""
    periods AS (
        SELECT job_name, {period_start("timestamp", 300)} AS period_start, {EXACT_SUM} AS failed_tasks,
            count(*) AS point_count
        FROM job_metrics WHERE metric_name = 'failed_tasks' AND timestamp IS NOT NULL AND isfinite(value)
        GROUP BY ALL)"""
