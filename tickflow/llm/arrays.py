"""NumPy and Arrow helpers for Spark tasks. Short sequences are stored as one flat array plus offsets (`bounds`)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Masks that keep the first 0 to 8 bytes of a little-endian number.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_bounds(lengths) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=dtype
    )
    return sums


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, which must be sorted by start. Spans that are only adjacent are not merged."""
    running_max_end = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= running_max_end[:-1]
    return starts[is_boundary[:-1]], running_max_end[is_boundary[1:]]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers."""
    key_bits = int(keys.max(initial=0)).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= 16:
        # NumPy uses radix sort for 16-bit integers.
        return np.argsort(keys.astype(np.uint16), kind="stable")
    if key_bits + index_bits > 64:
        return np.argsort(keys, kind="stable")
    # Packing the index into each key's low bits and sorting directly is much faster than argsort.
    packed_keys = keys.astype(np.uint64) << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed_keys.sort()
    return (packed_keys & (1 << index_bits) - 1).view(np.int64)


class Grouping(NamedTuple):
    """Element indices grouped by sorted key. The indices for `keys[i]` are `order[bounds[i]:bounds[i + 1]]`."""

    keys: np.ndarray
    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "Grouping":
        """Group elements by their non-negative integer keys."""
        order = stable_argsort(keys)
        sorted_keys = keys[order]
        bounds = run_bounds(sorted_keys)
        return cls(sorted_keys[bounds[:-1]], order, bounds)

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each group."""
        return np.diff(self.bounds)

    @property
    def firsts(self) -> np.ndarray:
        """The index of the first element in each group."""
        return self.order[self.bounds[:-1]]

    @property
    def lasts(self) -> np.ndarray:
        """The index of the last element in each group."""
        return self.order[self.bounds[1:] - 1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element `values` by group."""
        return segment_sums(values[self.order], self.bounds)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its elements, in the original element order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result


def pack_sequences(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value so that Spark can move it without per-element processing."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int64))
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    ).cast(pa.binary())


def unpack_sequences(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_sequences` into flat values and bounds."""
    large_binary = column.cast(pa.large_binary())
    array = (
        large_binary.combine_chunks()
        if isinstance(large_binary, pa.ChunkedArray)
        else large_binary
    )
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
    return (
        np.frombuffer(data[bounds[0] : bounds[-1]], dtype),
        (bounds - bounds[0]) // np.dtype(dtype).itemsize,
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert flat values and bounds to an Arrow array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def build_span_lists(
    segment_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_segments: int
) -> pa.ListArray:
    """Build a list of `(start, end)` spans for each segment. The input must be sorted by segment ID."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(
        spans, np.searchsorted(segment_ids, np.arange(num_segments + 1))
    )
