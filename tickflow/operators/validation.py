"""Validate quote responses and convert them to ticks. All functions also support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.arrays import with_pushdown_barrier
from tickflow.functions.json_values import (
    JSON_NUMBER_PATTERN,
    UNESCAPED_STRING_PATTERN,
    restore_raw_json,
    parse_number_or_numeric_string,
    extract_nth_string,
    get_variant_at_path,
    with_json_document,
    with_matched_number,
    restore_signed_zero,
)
from tickflow.functions.rules import is_successful_response
from tickflow.operators.joins import join_lookup

# Regex fast path for the common case: a body that starts with a symbol and a numeric price (optionally quoted) and
# has no escapes or nesting. Other bodies fall back to the JSON parser.
_EXTRA_FIELD_PATTERN = rf', ?+(?!"symbol"|"price"){UNESCAPED_STRING_PATTERN}: ?+(?:{UNESCAPED_STRING_PATTERN}|{JSON_NUMBER_PATTERN}|true|false|null)'
_PRICE_PATTERN = rf'(?="?+({JSON_NUMBER_PATTERN}))(?:"\1"|\1)'
_FAST_PATH_BODY_PATTERN = rf'\A\{{"symbol": ?+{UNESCAPED_STRING_PATTERN}, ?+"price": ?+{_PRICE_PATTERN}(?:{_EXTRA_FIELD_PATTERN})*+\}}\z'


def _body_if_object() -> Column:
    """Return the body if it starts like a JSON object, else null. This avoids a parser exception per error page."""
    return F.when(F.col("body").rlike(r"\A\s*+\{"), F.col("body"))


def _with_validation_result(
    parsed: DataFrame,
    is_object: Column,
    symbol: Column,
    price: Column,
    price_path: Column,
) -> DataFrame:
    body = F.col("body")
    reason = (
        F.when(~is_successful_response(), "http_error")
        .when(~is_object, "not_object")
        .when(F.col("price").isNotNull(), None)
        .when(body.rlike(r"\A\s*+\{\s*+\}"), "empty")
        .otherwise("bad_price")
    )
    quotes = parsed.withColumn("symbol", symbol).withColumn(
        "price", with_pushdown_barrier(price)
    )
    return quotes.withColumns(
        {
            "price": restore_signed_zero(F.col("price"), body, price_path),
            "reason": reason,
        }
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `symbol`, `price` and rejection `reason`, which is null for a valid response.

    The first matching reason is used: `http_error` (no response, or a status of 400 or above), `not_object`,
    `empty` (an object without fields) or `bad_price` (neither a number nor a numeric string). A missing
    symbol is allowed, and a non-string symbol is returned as its JSON text.
    """
    body = F.col("body")
    is_fast_path = F.col("_usual_price").isNotNull()
    fields = F.col("_body")
    matched = with_matched_number(
        responses, body, _FAST_PATH_BODY_PATTERN, "_usual_price"
    )
    fallback_body = _body_if_object()
    parsed = with_json_document(
        matched,
        F.when(~is_fast_path, fallback_body),
        "STRUCT<symbol: STRING, price: VARIANT>",
        "_body",
    )
    symbol = F.when(is_fast_path, extract_nth_string(body, 2)).otherwise(
        restore_raw_json(fields["symbol"], body, F.lit("symbol"))
    )
    price = F.coalesce("_usual_price", parse_number_or_numeric_string(fields["price"]))
    validated = _with_validation_result(
        parsed, is_fast_path | fields.isNotNull(), symbol, price, F.lit("price")
    )
    return validated.drop("_usual_price", "_body")


def validate_by_source(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Validate like `validate_responses`, but use each provider's field mapping and add `source_name`.

    `sources` has one row per `source_id` with a `symbol_field` and a `price_field`, which use dot notation for
    nested fields. Unknown providers default to `symbol` and `price`.
    """
    field_mappings = sources.select(
        "source_id", "source_name", "symbol_field", "price_field"
    )
    enriched = join_lookup(responses, field_mappings, ["source_id"], "left")
    parsed = with_json_document(enriched, _body_if_object(), "VARIANT", "_body")
    fields = F.col("_body")
    symbol_path, price_path = (
        F.coalesce(f"{name}_field", F.lit(name)) for name in ("symbol", "price")
    )
    symbol = restore_raw_json(
        get_variant_at_path(fields, symbol_path).try_cast("string"),
        F.col("body"),
        symbol_path,
    )
    price = parse_number_or_numeric_string(get_variant_at_path(fields, price_path))
    validated = _with_validation_result(
        parsed, fields.isNotNull(), symbol, price, price_path
    )
    return validated.drop("symbol_field", "price_field", "_body")


def extract_accepted_ticks(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert valid responses to ticks. The timestamp is always the fetch time, never a value from the body."""
    accepted = validated.filter(F.col("reason").isNull())
    return accepted.select(
        *extra_columns, "symbol", "price", F.col("fetched_at").alias("timestamp")
    )


def filter_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the rejected responses with their original columns and rejection `reason`."""
    return validated.filter(F.col("reason").isNotNull()).drop("symbol", "price")
