"""Column expressions for text processing. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = r"\x20\x09-\x0D"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def content_address(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `content`."""
    return F.unhex(F.sha2(content, 256))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{ASCII_WHITESPACE}]+")), F.lit(0)
    ).cast("long")


def leading_words(text: Column | str, count: Column) -> Column:
    """Truncate the text after its first `count` words."""
    words_with_whitespace = F.split(
        text, f"(?<=[^{ASCII_WHITESPACE}])(?=[{ASCII_WHITESPACE}])"
    )
    return F.array_join(F.slice(words_with_whitespace, 1, count.cast("int")), "")


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove the given byte spans from `content`. The spans must be sorted and disjoint."""
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])

    def concat_gaps(data: Column) -> Column:
        ends = F.concat(spans["start"], F.array(F.length(data).cast("long")))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    # Bind the content to a lambda argument so that it is evaluated once instead of once per span.
    return F.transform(F.array(content), concat_gaps)[0]
