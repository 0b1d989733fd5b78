"""Parse and clean raw JSON lines into typed ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.errors import EmptyBatchError
from tickflow.functions.arrays import with_pushdown_barrier
from tickflow.functions.json_values import (
    JSON_NUMBER_PATTERN,
    UNESCAPED_STRING_PATTERN,
    restore_raw_json,
    parse_unquoted_number,
    extract_nth_string,
    with_json_document,
    with_matched_number,
    restore_signed_zero,
)
from tickflow.functions.rules import has_key
from tickflow.functions.times import parse_iso_timestamp
from tickflow.schemas import TICK_COLUMNS

# The price is read as a variant because a double field would also accept the quoted string "NaN".
_RAW_FIELDS = {"symbol": "STRING", "price": "VARIANT", "timestamp": "STRING"}

# Fast path for the common case: the three fields in order, an unquoted number and no escapes. This regex takes less
# than half the time of the JSON parser, which is the fallback for all other lines.
_FAST_PATH_LINE_PATTERN = rf'\A\{{"symbol": ?+{UNESCAPED_STRING_PATTERN}, ?+"price": ?+({JSON_NUMBER_PATTERN}), ?+"timestamp": ?+{UNESCAPED_STRING_PATTERN}\}}\z'


def parse_lines(lines_df: DataFrame, **extra_fields: str) -> DataFrame:
    """Parse each `line` with the raw schema: `symbol` string, `price` double and `timestamp` string.

    The price is null unless it is an unquoted number. If the line is not a single JSON object, all fields are null
    and `well_formed` is false. Other fields are ignored unless listed in `extra_fields`, which maps names to types.
    """
    fields_ddl = ", ".join(
        f"{name}: {data_type}"
        for name, data_type in (_RAW_FIELDS | extra_fields).items()
    )
    line = F.col("line")
    is_fast_path = F.col("_usual_price").isNotNull()
    parsed = F.col("_parsed")
    matched_df = with_matched_number(
        lines_df, line, _FAST_PATH_LINE_PATTERN, "_usual_price"
    )
    symbol = restore_raw_json(parsed["symbol"], line, F.lit("symbol"))
    return (
        with_json_document(
            matched_df, F.when(~is_fast_path, line), f"STRUCT<{fields_ddl}>", "_parsed"
        )
        .withColumn(
            "price",
            with_pushdown_barrier(
                F.coalesce("_usual_price", parse_unquoted_number(parsed["price"]))
            ),
        )
        .withColumns(
            {
                "symbol": F.when(is_fast_path, extract_nth_string(line, 2)).otherwise(
                    symbol
                ),
                "price": restore_signed_zero(F.col("price"), line, F.lit("price")),
                "timestamp": F.when(
                    is_fast_path, extract_nth_string(line, 5)
                ).otherwise(parsed["timestamp"]),
                "well_formed": is_fast_path | parsed.isNotNull(),
                **{name: parsed[name] for name in extra_fields},
            }
        )
        .drop("line", "_usual_price", "_parsed")
    )


def drop_null_prices(ticks_df: DataFrame) -> DataFrame:
    """Drop ticks with a null price. NaN, zero and negative prices, null symbols and duplicates are kept."""
    return ticks_df.filter(F.col("price").isNotNull())


def normalize(ticks_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast `price` to double and parse the ISO `timestamp` string. Unparseable values become null."""
    return ticks_df.select(
        "symbol",
        F.col("price").try_cast("double").alias("price"),
        parse_iso_timestamp(F.col("timestamp")).alias("timestamp"),
        *extra_columns,
    )


def curate_lines(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse raw lines into typed ticks, dropping those with a null price. Supports streaming DataFrames."""
    return normalize(drop_null_prices(parse_lines(lines_df)), *extra_columns)


def require_non_empty(ticks_df: DataFrame) -> DataFrame:
    """Return `ticks_df`, or raise `EmptyBatchError` if it is empty. The scan stops at the first row."""
    if ticks_df.isEmpty():
        raise EmptyBatchError("no tick is left after cleaning")
    return ticks_df


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the tick with the latest `written_at` for each non-null key, breaking ties by highest price."""
    grouped = df.filter(has_key()).groupBy("timestamp", "symbol")
    latest_df = grouped.agg(F.max(F.struct("written_at", "price")).alias("newest"))
    return latest_df.select("symbol", "newest.price", "timestamp", "newest.written_at")


def drop_superseded(df: DataFrame) -> DataFrame:
    """Keep the latest version of each key, plus all ticks with a null key column, which cannot be superseded."""
    return get_latest_versions(df).unionByName(
        df.filter(~has_key()).select(*TICK_COLUMNS, "written_at")
    )
