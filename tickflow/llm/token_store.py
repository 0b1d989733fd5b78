"""Parquet storage for token id lists, sorted by `doc_id` and optimized for point lookups and metadata-only reads."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.arrays import to_list_array
from tickflow.llm.frames import freeing_shuffles
from tickflow.llm.tokenizing import encoder_for
from tickflow.llm.words import batch_by_size
from tickflow.llm.workers import distribute_library
from tickflow.operators.joins import join_lookup

_TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTS_SCHEMA = "part int, first_token long"
_SORT_PREFIX_LENGTH = 32
_ENCODE_BATCH_SIZE = 256 << 10


@dataclass(frozen=True)
class Layout:
    """Parquet file layout settings. Smaller row groups and pages improve data skipping for selective reads.

    `dictionary` bit-packs indices into a row group's distinct ids, and `delta` bit-packs the differences between ids.
    With either encoding, each column has a page index with the min/max values and first row of every page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options."""
        return {
            "compression": "zstd",
            "parquet.writer.version": {"dictionary": "v1", "delta": "v2"}[
                self.encoding
            ],
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


class TokenStore:
    """Stores the token ids of a corpus in `tokens/` and each file's global token offset in `parts/`."""

    def __init__(self, spark: SparkSession, root: str):
        distribute_library(spark)
        self.spark = spark
        self._tokens = f"{root}/tokens"
        self._parts = f"{root}/parts"

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int = 0,
        layout: Layout = Layout(),
    ) -> None:
        """Tokenize each text, append `end_id`, and write the documents to a new store in ascending `doc_id` order.

        Null or empty text produces only `end_id`. Null `doc_id` values sort first. Rows with the same `doc_id` are
        contiguous, may span files, and are sorted by text prefix and then text hash. Other columns are ignored.
        The tokenizer file is read on the driver and broadcast to the executors. The store is not readable until
        the write completes.
        """
        definition = self.spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = encoder_for(definition.value)
            partition_id = TaskContext.get().partitionId()
            token_offset = 0
            for batch in batches:
                row_offset = 0
                for texts in batch_by_size(batch["text"], _ENCODE_BATCH_SIZE):
                    ids, bounds = encoder.encode(texts)
                    ids = np.insert(ids, bounds[1:], end_id)
                    bounds = bounds + np.arange(len(bounds))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                            "part": np.full(len(texts), partition_id, np.int32),
                            "offset": token_offset + bounds[:-1],
                            "n_tokens": np.diff(bounds),
                            "ids": to_list_array(ids, bounds),
                        }
                    )
                    row_offset = row_offset + len(texts)
                    token_offset = token_offset + len(ids)
                pa.default_memory_pool().release_unused()

        # Spark collects a sample of the sort keys, so they must be short. The source partition id lets identical
        # rows spread across range partitions.
        tiebreaker = F.struct(
            F.left("text", F.lit(_SORT_PREFIX_LENGTH)), F.xxhash64("text")
        ).alias("tie")
        texts = documents.select(
            F.col("doc_id").cast("long"),
            "text",
            tiebreaker,
            F.spark_partition_id().alias("origin"),
        )
        ordered = texts.repartitionByRange(
            "doc_id", "tie", "origin"
        ).sortWithinPartitions("doc_id", "tie")
        encoded = ordered.select("doc_id", "text").mapInArrow(
            encode_partition, _TOKENS_SCHEMA
        )
        with freeing_shuffles(self.spark):
            encoded.write.options(**layout.options()).parquet(self._tokens)
        part_sizes = self._rows().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        first_token = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        part_sizes.select("part", first_token.alias("first_token")).write.parquet(
            self._parts
        )

    def read(self) -> DataFrame:
        """Return each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

        Token pages are not read unless `ids` is selected. A filter on `doc_id` skips files, row groups and pages.
        """
        with_offsets = join_lookup(
            self._rows(),
            self.spark.read.schema(_PARTS_SCHEMA).parquet(self._parts),
            ["part"],
        )
        return with_offsets.select(
            "doc_id",
            (F.col("first_token") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )

    def read_positions(self, first: int, end: int) -> DataFrame:
        """Return the tokens at global positions `[first, end)` as `doc_id`, `start` and `ids` for each document."""
        overlapping = self.read().filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first)
        )
        min_doc_id, max_doc_id = overlapping.agg(
            F.min("doc_id"), F.max("doc_id")
        ).first()
        pruned = overlapping.filter(
            F.col("doc_id").between(min_doc_id, max_doc_id) | F.col("doc_id").isNull()
        )
        start = F.greatest("start", F.lit(first))
        stop = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
        ids = F.slice(
            "ids", (start - F.col("start") + 1).cast("int"), (stop - start).cast("int")
        )
        return pruned.filter(stop > start).select(
            "doc_id", start.alias("start"), ids.alias("ids")
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(self._tokens)


def ids_checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of a list of token ids encoded as little-endian unsigned 32-bit integers."""

    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(bounds, bounds[1:])],
            pa.int64(),
        )

    return F.arrow_udf(checksums, "long")(ids)
