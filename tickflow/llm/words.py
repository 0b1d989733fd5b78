"""Finding and hashing the words of many texts at once, inside a task.

Words and windows of words are compared by 64-bit hashes, so two different ones are confused with a chance of about
one in 10^19.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickflow.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    sliding_uint64_view,
    mix,
    lengths_to_segment_ids,
    run_bounds,
    segment_sums,
)

_BATCH_BYTES = 1 << 20
_LONG_WORD_BYTES = 64


def byte_class(pattern: bytes) -> bytes:
    """A translation table that turns the bytes that match a pattern into 1, and all others into 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; none for null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def batch_by_size(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = _BATCH_BYTES
) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about `batch_bytes`. A text is never cut, and there is always one list."""
    contents = texts.cast(pa.large_binary())
    batch = (
        lengths_to_bounds(pc.binary_length(contents).fill_null(0).to_numpy())[:-1]
        // batch_bytes
    )
    for start, end in pairwise(run_bounds(batch) if len(contents) else (0, 0)):
        yield to_utf8_bytes(contents[start:end])


class WordBatch:
    """The words of some texts: the runs of bytes of one `byte_class`, which must not hold the line feed.

    `data` holds the texts with line feeds around them, and `text_bounds` says where. `starts` and `ends` are
    offsets into it, and the words of text `i` are those from `bounds[i]` to `bounds[i + 1]`.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        word_bytes: bytes = NON_WHITESPACE,
        *,
        lower: bool = False
    ):
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = joined.lower() if lower else joined
        self.text_bounds = lengths_to_bounds([len(text) + 1 for text in texts]) + 1
        inside = self._marked(word_bytes)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def _marked(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), bool)

    def count_bytes(self, table: bytes) -> np.ndarray:
        """How many bytes of a `byte_class` without the line feed each text has."""
        return segment_sums(self._marked(table), self.text_bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each whole word."""
        eights = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix(
            (eights[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        longer = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            rest = lengths[longer] - offset
            part = (
                eights[self.starts[longer] + offset]
                & LOW_BYTE_MASKS[np.minimum(rest, 8)]
            )
            hashes[longer] = mix(hashes[longer] ^ part)
            longer = longer[rest > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every `width` consecutive words of one text."""
        firsts = np.flatnonzero(self.remaining >= width)
        hashes = np.zeros(max(len(self.starts) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes += self.hashes[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        return firsts, hashes[firsts]
