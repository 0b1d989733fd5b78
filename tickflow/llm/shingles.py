"""Build the word shingle sets of a corpus, with shingles ordered by document frequency."""

import hashlib
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm import arrays
from tickflow.llm.arrays import Grouping
from tickflow.llm.census import Census, LookupRequest
from tickflow.llm.words import WordBatch, to_utf8_bytes

_SHINGLE_SETS_SCHEMA = "doc_id long, size long, digest binary, tokens array<long>, anchors array<long>, commonness double"
_NUM_ANCHORS = 3
_BUCKETS_PER_DOUBLING = 4


def shingle_sets(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per document with its `doc_id` and the `size` of its shingle set.

    A set can reach the similarity `threshold` with another only if at least that fraction of its shingles occurs
    in other documents. These columns are also populated for such sets:

    - `digest`: a hash of the set, shared by identical sets and null for all other rows;
    - `tokens`: the hashes of the shared shingles, in a global order of ascending document frequency;
    - `anchors`: a few tokens that similar sets are also likely to select;
    - `commonness`: the mean frequency bucket of its shingles, which among near duplicates is highest for the original.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    census = Census.sized_for(texts)

    def bucket_frequencies(
        by_key: Grouping, counts: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        return np.ceil(_BUCKETS_PER_DOUBLING * np.log2(by_key.sums(counts)))

    build_request = partial(
        _build_lookup_request, census=census, width=width, threshold=threshold
    )
    return census.compare(
        texts,
        build_request,
        bucket_frequencies,
        _SHINGLE_SETS_SCHEMA,
        note_type=np.uint16,
        answer_type=np.uint8,
    )


def _distinct_shingles(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the segment bounds of each text.

    A text with at least one word but fewer than `width` yields a single shingle.
    """
    words = WordBatch(texts, lower=True)
    window_starts, hashes = words.windows(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for offset in range(width - 1):
        has_word = words.counts[short_rows] > offset
        short_hashes[has_word] = arrays.mix(
            short_hashes[has_word]
            + words.hashes[words.bounds[short_rows[has_word]] + offset]
        )
    hashes = np.insert(
        hashes, np.searchsorted(window_starts, words.bounds[short_rows]), short_hashes
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    bounds = arrays.lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    run_bounds = arrays.run_bounds(hashes, arrays.lengths_to_segment_ids(counts))
    return hashes[run_bounds[:-1]], np.searchsorted(run_bounds, bounds)


def _build_lookup_request(
    block: pa.Table, census: Census, width: int, threshold: Fraction
) -> LookupRequest:
    hashes, bounds = _distinct_shingles(to_utf8_bytes(block["text"]), width)
    by_key = Grouping.of(census.shorten(hashes))

    def build_result(responses: np.ndarray) -> pa.Table:
        frequency_buckets = by_key.spread(responses)
        sizes = np.diff(bounds)
        shared_counts = arrays.segment_sums(frequency_buckets > 0, bounds)
        is_candidate = (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        ) & (sizes > 0)
        digests, tokens, anchors = ([None] * len(block) for _ in range(3))
        for row in np.flatnonzero(is_candidate & block["doc_id"].is_valid().to_numpy()):
            row_slice = slice(bounds[row], bounds[row + 1])
            order = np.argsort(frequency_buckets[row_slice], kind="stable")[
                -shared_counts[row] :
            ]
            sorted_tokens = hashes[row_slice][order].view(np.int64)
            sorted_buckets = frequency_buckets[row_slice][order]
            # Skip boilerplate: shingles far more frequent than the rest of the text are a weak similarity signal.
            informative_tokens = sorted_tokens[
                sorted_buckets
                <= sorted_buckets[len(order) // 2] + _BUCKETS_PER_DOUBLING
            ]
            digests[row], tokens[row] = (
                hashlib.sha256(hashes[row_slice]).digest(),
                sorted_tokens,
            )
            anchors[row] = np.sort(informative_tokens)[:_NUM_ANCHORS]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "anchors": pa.array(anchors, pa.list_(pa.int64())),
                "commonness": arrays.segment_sums(frequency_buckets, bounds)
                / np.maximum(sizes, 1),
            }
        )

    return LookupRequest(
        by_key.keys,
        np.minimum(by_key.sizes, np.iinfo(np.uint16).max).astype(np.uint16),
        build_result,
    )
