"""Strict JSON parsing and type conversion of the parsed values."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.arrays import with_pushdown_barrier
from tickflow.session import configure_session

# Patterns for a JSON string without escapes and for a JSON number.
UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
# The marker is random so that input data cannot spoof it.
_NUMBER_MARKER = secrets.token_hex(8)
# Captures the text up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9NI-]++)*+)([^\s,\]}]++)'
# Matches the parser's output when a number, array or object is read as a string.
_RESERIALIZED_PATTERN = r'\A(?:[\[{"]|-?(?:[0-9][0-9.E+-]*+|Infinity)\z)'

# A decimal with optional sign and exponent, or nan, inf or infinity. Ignores case and surrounding whitespace.
_DECIMAL_STRING_PATTERN = (
    r"(?iU)\A\s*+(?:[+-](?=nan))?"
    r"([+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?)|nan)\s*+\z"
)


def with_json_document(
    df: DataFrame, text: Column | str, data_type: str, output_column: str
) -> DataFrame:
    """Parse `text` into `output_column`, which is null unless the text is exactly one valid `data_type` value.

    Unquoted NaN and Infinity are numbers, keys are case-sensitive, and duplicate keys keep the last value.

    `from_json` stops after the first value and ignores trailing content. To detect it, the text is wrapped in an
    envelope between two marker keys. These are the envelope's only keys unless the text is truncated or has
    trailing content.
    """
    configure_session(df.sparkSession)
    marker_keys = [f"<{_NUMBER_MARKER}", f">{_NUMBER_MARKER}"]
    wrapped = F.concat(
        F.lit(f'{{"all":{{"{marker_keys[0]}":['),
        text,
        F.lit(f'],"{marker_keys[1]}":[]}}}}'),
    )
    parsed = F.from_json(
        wrapped, f"all MAP<STRING, ARRAY<{data_type}>>, corrupt STRING", _PARSER_OPTIONS
    )
    envelope = F.col(output_column)
    values = F.col(output_column)["all"][marker_keys[0]]
    is_valid = (
        envelope["corrupt"].isNull()
        & (F.map_keys(envelope["all"]) == F.lit(marker_keys))
        & (F.size(values) == 1)
    )
    return df.withColumn(output_column, with_pushdown_barrier(parsed)).withColumn(
        output_column, F.when(is_valid, F.get(values, 0))
    )


def restore_raw_json(parsed: Column, document: Column, dotted_path: Column) -> Column:
    """Return `parsed` if the value at `dotted_path` in `document` is a string, otherwise its original JSON text.

    The parser reserializes 1.50 as 1.5 and may reorder keys. This preserves number formatting and key order, and
    removes only whitespace. Only values that may have been reserialized are extracted again.
    """
    return F.when(
        parsed.rlike(_RESERIALIZED_PATTERN), _extract_raw_json(document, dotted_path)
    ).otherwise(parsed)


def restore_signed_zero(
    number: Column, document: Column, dotted_path: Column
) -> Column:
    """Restore the sign that a variant drops from -0.0, for a `number` parsed from `dotted_path` in `document`."""
    # Use null-safe equality: `==` is null for a missing number and would not short-circuit the expensive check.
    may_be_negative = number.eqNullSafe(0) & document.rlike(r":\s*+-")
    is_negative = may_be_negative & _extract_raw_json(document, dotted_path).startswith(
        "-"
    )
    return F.when(is_negative, -F.abs(number)).otherwise(number)


def with_matched_number(
    df: DataFrame, text: Column, pattern: str, output_column: str
) -> DataFrame:
    """Add `output_column` with the first capture group of `pattern` as a double, or null if there is no match."""
    extracted_df = df.withColumn(
        output_column, with_pushdown_barrier(F.regexp_extract(text, pattern, 1))
    )
    return extracted_df.withColumn(
        output_column,
        F.when(F.col(output_column) != "", F.col(output_column).cast("double")),
    )


def extract_nth_string(document: Column, n: int) -> Column:
    """Extract the `n`-th string (1-based, counting keys) from JSON that contains no escape sequences."""
    return F.substring_index(F.substring_index(document, '"', 2 * n), '"', -1)


def _extract_raw_json(document: Column, dotted_path: Column) -> Column:
    """Extract the text at a path in valid JSON. Numbers are masked as strings so the parser does not reformat them."""

    def get_field(text: Column, name: Column) -> Column:
        entries = F.map_entries(F.from_json(text, "MAP<STRING, STRING>"))
        return F.try_element_at(
            F.filter(entries, lambda entry: entry["key"] == name), F.lit(-1)
        )["value"]

    masked = F.regexp_replace(
        document, _NEXT_NUMBER_PATTERN, f'$1"<{_NUMBER_MARKER}$2>{_NUMBER_MARKER}"'
    )
    return F.regexp_replace(
        F.aggregate(F.split(dotted_path, r"\."), masked, get_field),
        f'"?<{_NUMBER_MARKER}|>{_NUMBER_MARKER}"?',
        "",
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type (string, number, boolean, null, object or array), or SQL null if it is missing."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    non_numeric_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    type_map = F.create_map(
        *(F.lit(text) for pair in non_numeric_types.items() for text in pair)
    )
    return F.when(value.isNotNull(), F.coalesce(type_map[spark_type], F.lit("number")))


def object_fields(value: Column) -> Column:
    """Return a variant's fields as a map from name to variant, or null if it is not an object."""
    return value.try_cast("MAP<STRING, VARIANT>")


def get_variant_at_path(document: Column, dotted_path: Column) -> Column:
    """Return the variant at a path such as `data.amount`, or null if it is missing. The path may vary by row."""
    return F.aggregate(
        F.split(dotted_path, r"\."),
        document,
        lambda value, name: object_fields(value)[name],
    )


def parse_unquoted_number(value: Column) -> Column:
    """Cast a variant to double if it is an unquoted JSON number, otherwise return null."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def parse_number_or_numeric_string(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number or a numeric string, otherwise return null."""
    return F.regexp_extract(
        value.try_cast("string"), _DECIMAL_STRING_PATTERN, 1
    ).try_cast("double")
