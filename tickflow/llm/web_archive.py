"""A content-addressed web archive that deduplicates payloads and preserves each record's headers byte for byte."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.columns import content_address, utf8
from tickflow.llm.frames import freeing_shuffles, salted_join, materialize
from tickflow.llm.warc import header_field, http_response_head
from tickflow.sources.folders import Folder
from tickflow.sources.writers import appending

_HEADS_SCHEMA = "head binary, address binary, checksum long, has_payload boolean"
_PAYLOADS_SCHEMA = "address binary, content binary"
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class WebArchive:
    """Stores payloads keyed by SHA-256 in `payloads/` and the headers that reference them in `heads/`.

    Only one job may write at a time. Payloads are written first, so an interrupted job leaves no dangling references.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._heads = f"{root}/heads"
        self._payloads = f"{root}/payloads"
        for path in (self._heads, self._payloads):
            Folder(spark, path).create()

    def add_records(self, records: DataFrame) -> None:
        """Append `head` and `payload` rows, e.g. from `warc.read_files`. Null payloads are treated as empty."""
        content = F.coalesce("payload", F.lit(b""))
        self._add_payloads(records, content)
        self._append(
            records.select(
                "head",
                *_content_hash_columns(content),
                F.lit(True).alias("has_payload"),
            ),
            self._heads,
        )

    def add_pages(
        self,
        pages: DataFrame,
        fetched_at: datetime | None = None,
        min_revisit_bytes: int = 100,
    ) -> None:
        """Append one record per row of `page_id`, `url` and `html`, timestamped with `fetched_at` (default: now).

        Within this batch, duplicate payloads of at least `min_revisit_bytes` become revisit records that refer to the
        page with the smallest id. All other rows become response records, including pages with a null id and
        duplicates of a response's row. Null HTML becomes an empty payload and a null URL becomes `about:blank`.
        Spaces, tabs and line breaks in URLs are percent-encoded.
        """
        content = utf8("html")
        self._add_payloads(pages, content)
        metadata = materialize(
            pages.select(
                "page_id",
                "url",
                F.length(content).alias("bytes"),
                *_content_hash_columns(content),
            ),
            "pages",
        )
        groups = metadata.filter(F.col("bytes") >= min_revisit_bytes).groupBy("address")
        duplicate_groups = groups.agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("copies")
        ).filter(F.col("copies") > 1)
        is_revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
        fields = {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _format_record_id("page_id"),
            "WARC-Date": F.lit(
                f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            ),
            "WARC-Target-URI": _escape_url(F.coalesce("url", F.lit("about:blank"))),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha256:"), F.lower(F.hex("address"))
            ),
            "WARC-Refers-To": F.when(is_revisit, _format_record_id("first_id")),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE_URI),
        }
        head = http_response_head(fields, F.col("bytes"), ~is_revisit).alias("head")
        joined = salted_join(metadata, duplicate_groups, "address", "page_id", "left")
        self._append(
            joined.select(
                head, "address", "checksum", (~is_revisit).alias("has_payload")
            ),
            self._heads,
        )

    def records(self) -> DataFrame:
        """Return each record's original `head` and `payload`, and its `content` (for revisits, the referenced payload).

        Reading fails if a payload is missing, if its digest does not match its address, or if it does not match
        the second, independent checksum stored with the record.
        """
        heads = self.spark.read.schema(_HEADS_SCHEMA).parquet(self._heads)
        joined = salted_join(heads, self.payloads(), "address", "head", "left")
        address, checksum = _content_hash_columns(F.col("content"))
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.lower(F.hex("address")))
        )
        content = F.when(
            (address == F.col("address")) & (checksum == F.col("checksum")),
            F.col("content"),
        )
        payload = F.when(F.col("has_payload"), F.col("content")).otherwise(F.lit(b""))
        verified = joined.withColumn("content", content.otherwise(integrity_error))
        return verified.select("head", payload.alias("payload"), "content")

    def pages(self) -> DataFrame:
        """Return `records` with parsed headers: `page_id`, `url`, `record_type`, `refers_to` and `content`."""
        return self.records().select(
            _extract_page_id("WARC-Record-ID").alias("page_id"),
            header_field("head", "WARC-Target-URI").alias("url"),
            header_field("head", "WARC-Type").alias("record_type"),
            _extract_page_id("WARC-Refers-To").alias("refers_to"),
            "content",
        )

    def payloads(self) -> DataFrame:
        """Return the `address` and `content` of each distinct payload."""
        return self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(self._payloads)

    def _add_payloads(self, df: DataFrame, content: Column) -> None:
        incoming = df.select(
            content_address(content).alias("address"), content.alias("content")
        )
        new_payloads = incoming.dropDuplicates(["address"]).join(
            self.payloads().select("address"), "address", "anti"
        )
        self._append(new_payloads, self._payloads)

    def _append(self, df: DataFrame, path: str) -> None:
        with freeing_shuffles(self.spark):
            appending(df).parquet(path, compression="zstd")


def _content_hash_columns(content: Column) -> tuple[Column, Column]:
    return content_address(content).alias("address"), F.xxhash64(content).alias(
        "checksum"
    )


def _format_record_id(page_id_col: str) -> Column:
    return F.format_string("<urn:page:%s>", page_id_col)


def _extract_page_id(field: str) -> Column:
    return F.regexp_extract(
        header_field("head", field), r"^<urn:page:(-?\d+)>$", 1
    ).try_cast("long")


def _escape_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url
