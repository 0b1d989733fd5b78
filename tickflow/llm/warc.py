"""Read and write WARC 1.1 records as rows with binary `head` and `payload` columns.

A record's `head` holds the raw bytes that precede its payload: the WARC header and any HTTP header.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.errors import VerificationError
from tickflow.llm.workers import distribute_library

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 256


def http_response_head(
    fields: Mapping[str, Column], payload_bytes: Column, has_payload: Column
) -> Column:
    """Build the WARC and HTTP headers for an HTML response record. Null WARC `fields` are omitted."""
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        payload_bytes,
    )
    content_fields = {
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (
            F.length(http_header) + F.when(has_payload, payload_bytes).otherwise(0)
        ).cast("string"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value)
        for name, value in {**fields, **content_fields}.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def header_field(head: Column | str, name: str) -> Column:
    """Extract the first value of a WARC header field, or null if absent. `name` is case-insensitive."""
    header = F.substring_index(
        F.make_valid_utf8(_to_column(head).cast("string")), _BLANK_LINE.decode(), 1
    )
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        F.lit(""),
    )


def write_files(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write records to a new directory as one WARC file per partition, optionally compressed with `gzip`."""
    # The text writer passes bytes through unchanged, and WARC records are terminated by two CRLFs.
    content = records.select(F.concat("head", "payload").cast("string"))
    content.write.text(path, compression=compression, lineSep=_BLANK_LINE.decode())


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files. A task holds one raw file in memory, and a malformed file fails the job."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for file in batch["content"]
            for record in _parse_records(file.as_py())
        )
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column, pa.binary()) for column in zip(*chunk)],
                ["head", "payload"],
            )

    distribute_library(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "head binary, payload binary")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while (
            not header.endswith(_BLANK_LINE)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise VerificationError(f"broken WARC record: {header[:200]!r}")
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        http_header, separator, payload = (
            block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
        )
        yield header + http_header + separator, payload
