"""Corpus-wide aggregations and lookups on hashed keys, for operators that emit a key for nearly every word.

Shuffling one row per key would cost many times the size of the text. Instead, texts are grouped into blocks of a
few megabytes, and each block packs its distinct keys into one request row per hash range. Spark groups the requests
by range and the responses by block. A key is sent once per block regardless of its frequency, and blocks and ranges
grow in number rather than size. Spark reuses the initial shuffle of the texts when joining the responses back.

With many thousands of ranges, each row would hold little more than one key. For corpora that large, keys go through
a two-stage shuffle in which relays repack them, reducing each sender's fan-out to about the square root of the
number of ranges. The results are the same either way.

Keys that rarely repeat within a block, such as bigrams, produce requests and responses larger than the text. Their
blocks can be processed in a few sequential passes. The number of passes does not grow with the corpus.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.arrays import (
    Grouping,
    mix,
    pack_sequences,
    stable_argsort,
    unpack_sequences,
)
from tickflow.llm.frames import stepping_stones, materialize
from tickflow.llm.workers import distribute_library
from tickflow.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
# With this many ranges, a block still packs about a hundred keys into each row.
DIRECT_RANGES = 1 << 12
# The shuffle budget per pass is the larger of this many bytes and this multiple of the total text size.
PORTION_BYTES = 64 << 20
_PORTION_SHARE = 1.5
_MIN_BLOCK_BYTES = 64 << 10
_ROW_OVERHEAD_BYTES = 32
_REQUESTS = "block int, range int, keys binary, notes binary"
_REPLIES = "block int, range int, answers binary"


class LookupRequest(NamedTuple):
    """A block's distinct keys, a payload per key, and a callback that builds its result from the per-key responses."""

    keys: np.ndarray
    notes: np.ndarray
    conclude: Callable[[np.ndarray], pa.Table]


class _WireFormat(NamedTuple):
    """The bit shift that maps a key to its range, and the dtypes used to serialise requests and responses."""

    shift: int
    key_type: type
    note_type: type
    answer_type: type


LookupBuilder = Callable[[pa.Table], LookupRequest]
_Resolver = Callable[[GroupedData], DataFrame]


@dataclass(frozen=True)
class Census:
    """A corpus's partitioning scheme: the block count and the number of leading key bits that select a hash range.

    With `relay_bits`, blocks are grouped into bands and ranges into sectors, `2 ** relay_bits` of each.
    `heavy_repeats` flags skew: the duplicates of some row would overflow the block they hash to. `text_bytes` is
    the total text size.
    """

    blocks: int
    range_bits: int
    relay_bits: int = 0
    heavy_repeats: bool = False
    text_bytes: int = 0

    @classmethod
    def sized_for(cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Census":
        """Choose a partitioning from the total size of the `text` column and the size of each row's duplicates."""
        distribute_library(texts.sparkSession)
        size = _row_bytes()
        group_sizes = texts.groupBy(F.xxhash64(*texts.columns)).agg(
            F.sum(size).alias("all"), F.max(size).alias("one")
        )
        total_bytes, max_duplicate_bytes = (
            group_sizes.agg(F.sum("all"), F.max(F.col("all") - F.col("one")))
            .fillna(0)
            .first()
        )
        num_blocks = _choose_block_count(texts.sparkSession, total_bytes, block_bytes)
        range_bits = num_blocks.bit_length() - 1
        relay_bits = range_bits // 2 if 1 << range_bits > DIRECT_RANGES else 0
        return cls(
            num_blocks,
            range_bits,
            relay_bits,
            max_duplicate_bytes > block_bytes,
            total_bytes,
        )

    def asking(self, other: "Census") -> "Census":
        """Return the partitioning for looking up these blocks in another corpus's tables.

        Each pass shuffles a whole table and each range holds a slice of it, so both are sized for the larger corpus.
        """
        larger = max(self, other, key=lambda census: census.text_bytes)
        return replace(larger, blocks=self.blocks, heavy_repeats=self.heavy_repeats)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a `block`.

        With `heavy_repeats`, materialize the result: identical rows can only be split by their position, which is
        nondeterministic.
        """
        hash_columns = (
            [F.monotonically_increasing_id()] if self.heavy_repeats else rows.columns
        )
        return rows.withColumn(
            "block", F.pmod(F.xxhash64(*hash_columns), F.lit(self.blocks)).cast("int")
        )

    @contextmanager
    def in_blocks(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield the output of `dealt`, with block assignments that are stable across reads until the context exits."""
        with stepping_stones(rows.sparkSession, "blocks") as checkpoint:
            yield (
                checkpoint(self.dealt(rows)) if self.heavy_repeats else self.dealt(rows)
            )

    def portions(self, rows: DataFrame, shuffle_bytes: int) -> list[DataFrame]:
        """Split the output of `dealt` by block into one DataFrame per pass, given the lookup's total shuffle size."""
        num_passes = (
            ceil(shuffle_bytes / max(self.text_bytes * _PORTION_SHARE, PORTION_BYTES))
            or 1
        )
        return [
            rows.where(F.col("block") % num_passes == index)
            for index in range(min(num_passes, self.blocks))
        ]

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to their range prefix plus 32 bits. About one key in ten thousand then collides."""
        return hashes >> (32 - self.range_bits)

    def compare(
        self,
        texts: DataFrame,
        build_lookup: LookupBuilder,
        aggregate: Callable[[Grouping, np.ndarray, np.ndarray], np.ndarray],
        schema: str,
        *,
        note_type: type,
        answer_type: type,
    ) -> DataFrame:
        """Aggregate the payloads of each key across all blocks, and return each block's result.

        Keys must be truncated with `shorten`. `aggregate` receives one range's requests grouped by key, their
        payloads and their block ids in ascending order, and returns one value per group.
        """

        def resolve_range(requests: pa.Table) -> pa.Table:
            requests = requests.sort_by("block")
            keys, bounds = unpack_sequences(requests["keys"], np.uint32)
            by_key = Grouping.of(keys)
            block_ids = np.repeat(requests["block"].to_numpy(), np.diff(bounds))
            if self.relay_bits:
                block_ids += unpack_sequences(requests["senders"], np.uint16)[0]
            aggregates = aggregate(
                by_key, unpack_sequences(requests["notes"], note_type)[0], block_ids
            )
            return _build_responses(
                requests, by_key.spread(aggregates.astype(answer_type)), bounds
            )

        wire = _WireFormat(32, np.uint32, note_type, answer_type)
        rows = (
            materialize(self.dealt(texts), "blocks")
            if self.heavy_repeats
            else self.dealt(texts)
        )
        return self._round_trip(
            rows,
            build_lookup,
            lambda ranges: ranges.applyInArrow(resolve_range, _REPLIES),
            wire,
            schema,
        )

    def look_up(
        self,
        rows: DataFrame,
        build_lookup: LookupBuilder,
        table: DataFrame,
        defaults: Mapping[str, np.generic],
        schema: str,
        extract_keys: Callable[[pa.Table], np.ndarray] = lambda entries: entries["key"]
        .to_numpy()
        .view(np.uint64),
    ) -> DataFrame:
        """Look up each block's 64-bit keys in a table with one row per key, and return each block's result.

        `rows` must come from `dealt`. Each response is a record of the columns named in `defaults`, whose values set
        the dtypes and are used for keys missing from the table. Request payloads must be booleans and are ignored.
        The table is packed for the shuffle, like the keys.
        """
        record_dtype = np.dtype(
            [(name, value.dtype) for name, value in defaults.items()]
        )
        wire = _WireFormat(64 - self.range_bits, np.uint64, bool, record_dtype)

        def pack_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entries in _coalesce_batches(batches):
                keys = extract_keys(entries)
                records = np.empty(len(entries), record_dtype)
                for name in defaults:
                    records[name] = entries[name].to_numpy()
                yield from _pack_by_range(
                    keys >> wire.shift, keys=keys, records=records
                ).to_batches()

        def resolve_range(requests: pa.Table, entries: pa.Table) -> pa.Table:
            keys, bounds = unpack_sequences(requests["keys"], np.int64)
            records = np.append(
                unpack_sequences(entries["records"], record_dtype)[0],
                np.array(tuple(defaults.values()), record_dtype),
            )
            indices = pd.Index(
                unpack_sequences(entries["keys"], np.int64)[0]
            ).get_indexer(keys)
            return _build_responses(requests, records.take(indices), bounds)

        def resolve(ranges: GroupedData) -> DataFrame:
            packed_table = table.mapInArrow(
                pack_table, "range int, keys binary, records binary"
            )
            return ranges.cogroup(packed_table.groupBy("range")).applyInArrow(
                resolve_range, _REPLIES
            )

        return self._round_trip(rows, build_lookup, resolve, wire, schema)

    def totals(
        self,
        rows: DataFrame,
        extract_keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    ) -> DataFrame:
        """Count the signed 64-bit keys across all rows, returning `key` and `count` columns."""

        def extract_tuples(batch: pa.RecordBatch) -> Iterator[Sequence[np.ndarray]]:
            return ([keys] for keys in extract_keys(batch))

        return self.tuple_totals(
            rows,
            extract_tuples,
            {"key": np.int64},
            lambda keys: mix(keys.view(np.uint64)),
        )

    def tuple_totals(
        self,
        rows: DataFrame,
        extract_tuples: Callable[[pa.RecordBatch], Iterator[Sequence[np.ndarray]]],
        fields: Mapping[str, type],
        hash_fn: Callable[..., np.ndarray],
        min_count: int = 1,
    ) -> DataFrame:
        """Return the integer `fields` and the `count` of each tuple that occurs at least `min_count` times.

        Tuples are passed as one array per field and are identified by the 64-bit hash that `hash_fn` computes.
        """
        count_type = np.int64 if self.relay_bits else np.uint32
        packed_schema = ", ".join(
            ["range int", *(f"{name} binary" for name in (*fields, "count"))]
        )

        def count_tuples(
            columns: Sequence[np.ndarray], counts: np.ndarray | None = None
        ) -> dict[str, np.ndarray]:
            codes, hashes = pd.factorize(hash_fn(*columns))
            representatives = np.empty(len(hashes), np.int64)
            representatives[codes] = np.arange(len(codes))
            distinct = {
                name: column[representatives]
                for name, column in zip(fields, columns, strict=True)
            }
            return {**distinct, "count": np.bincount(codes, counts).astype(np.int64)}

        def pack_counts(tuple_counts: dict[str, np.ndarray], bits: int) -> pa.Table:
            ranges = hash_fn(*(tuple_counts[name] for name in fields)) >> (64 - bits)
            return _pack_by_range(
                ranges,
                **{**tuple_counts, "count": tuple_counts["count"].astype(count_type)},
            )

        def merge_counts(partials: pa.Table) -> dict[str, np.ndarray]:
            columns = [
                unpack_sequences(partials[name], dtype)[0]
                for name, dtype in fields.items()
            ]
            return count_tuples(
                columns, unpack_sequences(partials["count"], count_type)[0]
            )

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for occurrences in extract_tuples(batch):
                    yield from pack_counts(
                        count_tuples(occurrences), self.range_bits - self.relay_bits
                    ).to_batches()

        def forward_counts(partials: pa.Table) -> pa.Table:
            return pack_counts(merge_counts(partials), self.range_bits)

        def compute_final_counts(partials: pa.Table) -> pa.Table:
            tuple_counts = merge_counts(partials)
            is_frequent = tuple_counts["count"] >= min_count
            return pa.table(
                {
                    name: values[is_frequent].astype(np.int64)
                    for name, values in tuple_counts.items()
                }
            )

        partials = rows.mapInArrow(compute_partial_counts, packed_schema)
        if self.relay_bits:
            # A retried task may batch its rows differently, so all of its counts must go to the same band.
            band = F.spark_partition_id() % (self.blocks >> self.relay_bits)
            partials = (
                partials.withColumn("band", band)
                .groupBy("band", "range")
                .applyInArrow(forward_counts, packed_schema)
            )
        return partials.groupBy("range").applyInArrow(
            compute_final_counts,
            ", ".join(f"{name} long" for name in (*fields, "count")),
        )

    def _round_trip(
        self,
        rows: DataFrame,
        build_lookup: LookupBuilder,
        resolve: _Resolver,
        wire: _WireFormat,
        schema: str,
    ) -> DataFrame:
        """Shuffle each block's keys by range, apply `resolve`, and build the block's result from the responses."""
        shift = wire.shift + self.relay_bits
        key_type = np.uint64 if self.relay_bits else wire.key_type

        def build_requests(block: pa.Table) -> pa.Table:
            keys, payloads, _ = build_lookup(_sort_deterministically(block))
            return _with_block_id(
                block["block"][0].as_py(),
                _pack_by_range(
                    keys >> shift, keys=keys.astype(key_type), notes=payloads
                ),
            )

        def build_result(block: pa.Table, responses: pa.Table) -> pa.Table:
            lookup = build_lookup(_sort_deterministically(block))
            return lookup.conclude(
                _unpack_in_request_order(
                    responses, lookup.keys >> shift, wire.answer_type
                )
            )

        blocks = rows.groupBy("block")
        requests = blocks.applyInArrow(build_requests, _REQUESTS)
        resolved = (
            self._relayed(requests, resolve, wire)
            if self.relay_bits
            else resolve(requests.groupBy("range"))
        )
        return blocks.cogroup(resolved.groupBy("block")).applyInArrow(
            build_result, schema
        )

    def _relayed(
        self, requests: DataFrame, resolve: _Resolver, wire: _WireFormat
    ) -> DataFrame:
        """Resolve requests addressed to a sector of ranges. Each relay handles one band of blocks for one sector."""
        bits = self.relay_bits

        def group_by_relay(rows: DataFrame, sector: Column) -> GroupedData:
            return rows.withColumns(
                {"band": F.shiftright("block", bits), "sector": sector}
            ).groupBy("band", "sector")

        def forward_requests(received: pa.Table) -> pa.Table:
            received, first_block = (
                received.sort_by("block"),
                received["band"][0].as_py() << bits,
            )
            keys, bounds = unpack_sequences(received["keys"], np.uint64)
            senders = np.repeat(
                received["block"].to_numpy() - first_block, np.diff(bounds)
            ).astype(np.uint16)
            payloads = unpack_sequences(received["notes"], wire.note_type)[0]
            packed = _pack_by_range(
                keys >> wire.shift,
                keys=keys.astype(wire.key_type),
                notes=payloads,
                senders=senders,
            )
            return _with_block_id(first_block, packed)

        def route_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            received = received.sort_by("block")
            keys, bounds = unpack_sequences(received["keys"], np.uint64)
            return _build_responses(
                received,
                _unpack_in_request_order(
                    responses, keys >> wire.shift, wire.answer_type
                ),
                bounds,
            )

        forwarded = group_by_relay(requests, F.col("range")).applyInArrow(
            forward_requests, f"{_REQUESTS}, senders binary"
        )
        resolved = group_by_relay(
            resolve(forwarded.groupBy("range")), F.shiftright("range", bits)
        )
        return (
            group_by_relay(requests, F.col("range"))
            .cogroup(resolved)
            .applyInArrow(route_responses, _REPLIES)
        )


def count_blocks(texts: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks needed for the `text` column."""
    return _choose_block_count(
        texts.sparkSession, texts.agg(F.sum(_row_bytes())).first()[0] or 0, block_bytes
    )


def _row_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES


def _choose_block_count(spark: SparkSession, total_bytes: int, block_bytes: int) -> int:
    """Choose the block count, using smaller blocks for a small corpus so that every task gets one."""
    bytes_per_task = max(total_bytes / get_shuffle_partitions(spark), _MIN_BLOCK_BYTES)
    return max(ceil(total_bytes / min(bytes_per_task, block_bytes)), 2)


def _sort_deterministically(block: pa.Table) -> pa.Table:
    """Sort by all columns so that a retried task builds the same requests regardless of input row order."""
    return block.sort_by([(name, "ascending") for name in block.column_names])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about `BLOCK_BYTES` each."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_by_range(ranges: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack the column values into one row per distinct `range`."""
    range_ids, order, bounds = Grouping.of(ranges)
    packed = {
        name: pack_sequences(values[order], bounds) for name, values in columns.items()
    }
    return pa.table({"range": range_ids.astype(np.int32), **packed})


def _with_block_id(block_id: int, packed: pa.Table) -> pa.Table:
    return packed.add_column(
        0, "block", pa.array(np.full(len(packed), block_id, np.int32))
    )


def _build_responses(
    requests: pa.Table, values: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return requests.select(["block", "range"]).append_column(
        "answers", pack_sequences(values, bounds)
    )


def _unpack_in_request_order(
    responses: pa.Table, ranges: np.ndarray, answer_type: type
) -> np.ndarray:
    """Unpack the responses to requests packed by `_pack_by_range`, restoring the original key order."""
    values = np.empty(len(ranges), answer_type)
    values.put(
        stable_argsort(ranges),
        unpack_sequences(responses.sort_by("range")["answers"], answer_type)[0],
    )
    return values
