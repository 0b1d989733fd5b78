"""Polling of quote endpoints from the executors."""

import logging
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TIMEOUT_SECONDS = 30
MAX_BODY_BYTES = 16 << 20

# Takes an endpoint row and a timeout in seconds, and returns (status, body). Raises if there is no response.
Transport = Callable[[Mapping[str, Any], float], tuple[int, str | None]]

_RESPONSE_SCHEMA = "source_id BIGINT, url STRING, status INT, body STRING, fetched_at TIMESTAMP, latency_ms INT"

# This module runs on executors. Pickle it by value so that it does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(
    endpoint: Mapping[str, Any], timeout: float, max_bytes: int = MAX_BODY_BYTES
) -> tuple[int, str]:
    """Send one GET request to the endpoint's `url` and return the status and body, even for HTTP errors.

    This is the default transport. A body larger than `max_bytes` raises `ValueError`, since it cannot be a valid
    quote and could exhaust the task's memory.
    """
    url = endpoint["url"]
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("only http and https endpoints can be polled")
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        body = bytearray()
        # The socket timeout applies per read, so a slowly streamed response needs an overall deadline.
        while chunk := response.read1():
            body += chunk
            if len(body) > max_bytes:
                raise ValueError(f"the answer has more than {max_bytes} bytes")
            if time.monotonic() > deadline:
                raise TimeoutError(f"no whole answer within {timeout} seconds")
        return response.status, body.decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )


def replay_recorded(
    endpoint: Mapping[str, Any], timeout: float
) -> tuple[int, str | None]:
    """Return the `status` and `body` recorded in the endpoint row. Used as the transport for dry runs."""
    if endpoint["status"] is None:
        raise TimeoutError(f"no answer within {timeout} seconds")
    return endpoint["status"], endpoint["body"]


def _fetch_endpoint(
    endpoint: Mapping[str, Any], transport: Transport, timeout: float
) -> dict[str, Any]:
    start_time = time.monotonic()
    try:
        status, body = transport(endpoint, timeout)
    except Exception as error:
        # Log the source ID instead of the URL, which may contain an access key.
        logging.getLogger(__name__).info(
            "source %s: %s", endpoint.get("source_id"), type(error).__name__
        )
        status, body = None, None
    return {
        "source_id": endpoint.get("source_id"),
        "url": endpoint["url"],
        "status": status,
        "body": body,
        "fetched_at": datetime.now(UTC),
        "latency_ms": int((time.monotonic() - start_time) * 1000),
    }


def fetch(
    endpoints: DataFrame,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
    max_connections: int = 16,
) -> DataFrame:
    """Poll each row's `url` once, without retries, and return one quote response per row.

    Requests that fail or time out get a null status and body. Endpoints are distributed evenly across the
    cluster, and each task makes up to `max_connections` concurrent requests. Every action on the result polls
    again, so materialize it before use, as `tickflow.plans.ingest.poll` does.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_SCHEMA))

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                records = pool.map(
                    lambda endpoint: _fetch_endpoint(endpoint, transport, timeout),
                    batch.to_pylist(),
                )
                yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    num_partitions = endpoints.sparkSession.sparkContext.defaultParallelism
    responses = endpoints.repartition(num_partitions, "url").mapInArrow(
        fetch_batches, _RESPONSE_SCHEMA
    )
    return responses.select(F.xxhash64("url", "fetched_at").alias("request_id"), "*")
