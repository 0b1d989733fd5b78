"""Exact substring deduplication against earlier documents, using run-length indexes.

A full corpus is too large to index in one task, so windows of `min_bytes` bytes are first partitioned into small
groups such that identical windows always share a group:

1. A window's signature is its minimizer: the smallest hash among its seeds (substrings a little over half its length).
   Consecutive windows usually share a signature. A signature found in only one document cannot be part of a duplicate.
2. All other windows are grouped by the location where their signature first occurs, so a copied span is shuffled as
   one passage and co-located with its original.
3. Very frequent signatures are hot keys that would skew one group. Their passages are regrouped with full windows as
   seeds, which strips the differing context around them. Identical passages are then deduplicated before the shuffle.

In each group, passages from earlier documents are indexed, and passages from later ones are streamed against them.
Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm import arrays
from tickflow.llm.arrays import Grouping
from tickflow.llm.census import BLOCK_BYTES, Census, LookupRequest, count_blocks
from tickflow.llm.columns import SPANS_TYPE, utf8, remove_spans
from tickflow.llm.frames import materialize, unique_column_name
from tickflow.llm.run_length_index import RunLengthIndex

_PASSAGES = "doc_id long, version long, start long, text binary, group long"
_UNIQUE, _CROWDED = 0, -1
# A signature with more occurrences than this is treated as a hot key.
_CROWD = 48
# Per-block signature metadata is bit-packed: first location, a multiple-documents flag, and the occurrence count.
_PLACE_SHIFT, _SEVERAL, _COUNT = 8, 0x80, 0x7F
_PIECE_BYTES = 1 << 20
_PLACE_BYTES, _CROWDED_PLACE_BYTES = 1024, 256
_BUNDLE_BYTES = 2 << 20
_HASHED_AT_ONCE = 1 << 15
# Each comparison of earlier and later passages gets its own symbol range: one unused, a separator, and 256 byte values.
_ALPHABET = 258


def remove_repeats(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add `removed_spans` (the maximal spans of duplicate bytes) and `kept_bytes` (the remaining bytes, concatenated).

    A UTF-8 byte is a duplicate if it lies in a substring of `min_bytes` bytes (at least 8) that also appears in an
    input document with a smaller `doc_id`. Spans are end-exclusive byte offsets and may split a multi-byte character.
    Repeats within a document are ignored, so rows that share an id are not deduplicated against each other.
    Rows with a null id, null text or text shorter than `min_bytes` are neither deduplicated nor matched against.
    """
    id_col = unique_column_name("spans_id", documents)
    version_col = unique_column_name("spans_version", documents)
    spans = repeated_spans(documents, min_bytes).toDF(
        id_col, version_col, "removed_spans"
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.xxhash64("text") == F.col(version_col)
    )
    joined = (
        documents.drop("removed_spans")
        .join(spans, join_condition, "left")
        .drop(id_col, version_col)
    )
    joined = joined.withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
    return joined.withColumn(
        "kept_bytes", remove_spans(utf8("text"), F.col("removed_spans"))
    )


def repeated_spans(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return the `spans` that `remove_repeats` removes, for each `doc_id` and `version` (text hash) that has any."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    seed_bytes = max(8, min_bytes * 3 // 5)
    passages = _group_by_signature(
        _split_into_chunks(documents, min_bytes), min_bytes, seed_bytes
    )
    skewed = passages.filter(F.col("group") == _CROWDED).drop("group")
    passages = passages.filter(F.col("group") != _CROWDED).union(
        _group_by_signature(skewed, min_bytes, min_bytes)
    )
    return materialize(_merge_spans(_matches(passages, min_bytes)), "repeated-spans")


def _split_into_chunks(documents: DataFrame, window: int) -> DataFrame:
    """Split very long texts into overlapping chunks so that each window lies in exactly one chunk."""
    texts = documents.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= window)
    )
    texts = texts.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        utf8("text").alias("text"),
    )
    start = F.explode(
        F.sequence(F.lit(0), F.length("text") - window, F.lit(_PIECE_BYTES))
    )
    chunk = F.col("text").substr(F.col("start") + 1, F.lit(_PIECE_BYTES + window - 1))
    return texts.withColumn("start", start).select(
        "doc_id", "version", "start", chunk.alias("text")
    )


def _group_by_signature(chunks: DataFrame, window: int, seed_bytes: int) -> DataFrame:
    """Extract passages whose window signatures also occur in another document, and assign each a `group`."""
    is_full_window = seed_bytes == window
    # Full-window seeds produce one signature per byte, so they need smaller blocks.
    block_bytes = BLOCK_BYTES // 8 if is_full_window else BLOCK_BYTES
    census = Census.sized_for(chunks, block_bytes)
    if census.heavy_repeats:
        chunks = materialize(chunks.distinct(), "distinct-pieces")
        census = Census.sized_for(chunks, block_bytes)
    place_bytes = _CROWDED_PLACE_BYTES if is_full_window else _PLACE_BYTES

    def assign_groups(
        by_key: Grouping, metadata: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        first_metadata = metadata[by_key.firsts]
        groups = (
            (block_ids[by_key.firsts].astype(np.int64) + 1) << 32
            | first_metadata >> _PLACE_SHIFT << 1
            | is_full_window
        )
        if not is_full_window:
            groups[by_key.sums(metadata & _COUNT) > _CROWD] = _CROWDED
        return np.where(
            (by_key.sizes > 1) | (first_metadata & _SEVERAL > 0), groups, _UNIQUE
        )

    build_request = partial(
        _build_lookup_request,
        census=census,
        window=window,
        seed_bytes=seed_bytes,
        place_bytes=place_bytes,
    )
    passages = census.compare(
        chunks,
        build_request,
        assign_groups,
        _PASSAGES,
        note_type=np.uint32,
        answer_type=np.int64,
    )
    return materialize(passages, "passages")


def _compute_signatures(data: bytes, window: int, seed_bytes: int) -> np.ndarray:
    """Compute the minimum seed hash of each window. Both the seed hashes and sliding minima are built by doubling."""
    hashes = arrays.sliding_uint64_view(data) * arrays.GOLDEN_RATIO_64
    width = 8
    while step := min(width, seed_bytes - width):
        hashes ^= hashes >> 29
        hashes = hashes[:-step] * arrays.GOLDEN_RATIO_64 + hashes[step:]
        width = width + step
    n_seeds = 1
    while step := min(n_seeds, window - seed_bytes + 1 - n_seeds):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_seeds = n_seeds + step
    return hashes


def _find_signature_runs(
    data: bytes, bounds: np.ndarray, window: int, seed_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, start, exclusive end and signature of each run of windows with the same signature."""
    batches = (
        data[offset : offset + _HASHED_AT_ONCE + window - 1]
        for offset in range(0, len(data) - window + 1, _HASHED_AT_ONCE)
    )
    signatures = np.concatenate(
        [_compute_signatures(batch, window, seed_bytes) for batch in batches]
    )
    is_boundary = np.concatenate([[True], signatures[1:] != signatures[:-1], [True]])
    is_boundary[bounds[:-1]] = is_boundary[bounds[1:] - window + 1] = True
    run_bounds = np.flatnonzero(is_boundary)
    chunk_ids = arrays.lengths_to_segment_ids(
        np.diff(np.searchsorted(run_bounds[:-1], bounds))
    )
    in_chunk = run_bounds[:-1] + window <= bounds[chunk_ids + 1]
    starts = run_bounds[:-1][in_chunk]
    return (
        chunk_ids[in_chunk],
        starts,
        run_bounds[1:][in_chunk],
        arrays.mix(signatures[starts]),
    )


def _build_lookup_request(
    block: pa.Table, census: Census, window: int, seed_bytes: int, place_bytes: int
) -> LookupRequest:
    texts = block["text"].to_pylist()
    data = b"".join(texts)
    bounds = arrays.lengths_to_bounds([len(text) for text in texts])
    chunk_ids, run_starts, run_ends, signatures = _find_signature_runs(
        data, bounds, window, seed_bytes
    )
    by_key = Grouping.of(census.shorten(signatures))
    doc_ids = block["doc_id"].to_numpy()[chunk_ids]
    metadata = run_starts[by_key.firsts] // place_bytes << _PLACE_SHIFT | np.minimum(
        by_key.sizes, _COUNT
    )
    metadata |= _SEVERAL * (doc_ids[by_key.firsts] != doc_ids[by_key.lasts])

    def extract_passages(results: np.ndarray) -> pa.Table:
        groups = by_key.spread(results)
        group_bounds = arrays.run_bounds(groups, chunk_ids)
        is_candidate = groups[group_bounds[:-1]] != _UNIQUE
        first_runs, ends = (
            group_bounds[:-1][is_candidate],
            run_ends[group_bounds[1:][is_candidate] - 1],
        )
        # Periodic text can stay in one group indefinitely, so split it into normal-sized passages.
        n_splits = -((run_starts[first_runs] - ends) // (2 * place_bytes))
        first_runs = np.repeat(first_runs, n_splits)
        starts = run_starts[first_runs] + 2 * place_bytes * arrays.ranges(0, n_splits)
        ends = (
            np.minimum(starts + 2 * place_bytes, np.repeat(ends, n_splits)) + window - 1
        )
        rows = block.select(["doc_id", "version", "start"]).take(chunk_ids[first_runs])
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "version": rows["version"],
                "start": rows["start"].to_numpy()
                + starts
                - bounds[chunk_ids[first_runs]],
                "text": pa.array(
                    [
                        data[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ],
                    pa.binary(),
                ),
                "group": groups[first_runs],
            }
        )

    return LookupRequest(by_key.keys, metadata.astype(np.uint32), extract_passages)


def _matches(passages: DataFrame, window: int) -> DataFrame:
    """Return the duplicate spans of all passages as document offsets."""
    n_bundles = count_blocks(passages, _BUNDLE_BYTES)
    deduplicated = passages.groupBy("group", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    bundle_id = F.pmod(F.xxhash64("group"), F.lit(n_bundles))
    bundled = deduplicated.withColumns(
        {"passage": F.xxhash64("text"), "bundle": bundle_id}
    )

    def search_bundle(bundle: pa.Table) -> pa.Table:
        return _find_repeated_spans(bundle, window)

    matches = bundled.groupBy("bundle").applyInArrow(
        search_bundle, f"group long, doc_id long, passage long, spans {SPANS_TYPE}"
    )
    occurrences = passages.withColumns(
        {"passage": F.xxhash64("text"), "length": F.length("text")}
    ).drop("text")
    joined = occurrences.withColumnRenamed("start", "at").join(
        matches, ["group", "doc_id", "passage"], "left"
    )
    # Only a passage's earliest document was searched. In all later ones, the entire passage is a duplicate.
    spans = F.coalesce("spans", F.array(F.struct(F.lit(0), "length")).cast(SPANS_TYPE))
    offsets = [(F.col("at") + F.col(field)).alias(field) for field in ("start", "end")]
    return joined.select("doc_id", "version", "at", F.inline(spans)).select(
        "doc_id", "version", *offsets
    )


def _generate_comparison_batches(
    groups: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Recursively bisect each group's documents so that every document is compared against all earlier ones.

    Yields batches of passage indices, their comparison ids, and a mask marking each comparison's later half.
    """
    group_bounds = arrays.run_bounds(groups)
    doc_indices = arrays.lengths_to_segment_ids(
        np.diff(arrays.run_bounds(groups, doc_ids))
    )
    first_doc = np.repeat(doc_indices[group_bounds[:-1]], np.diff(group_bounds))
    ranks = doc_indices - first_doc
    last_ranks = (
        np.repeat(doc_indices[group_bounds[1:] - 1], np.diff(group_bounds)) - first_doc
    )
    levels = np.arange(int(ranks.max()).bit_length())[:, None]
    level, passages = np.nonzero((ranks >> levels | 1) << levels <= last_ranks)
    half_ids = ranks[passages] >> level
    bounds = arrays.run_bounds(level, first_doc[passages], half_ids >> 1)
    batch_ids = (
        arrays.lengths_to_bounds(lengths[passages])[bounds[:-1]] // _BUNDLE_BYTES
    )
    for start, end in pairwise(arrays.run_bounds(batch_ids)):
        batch = slice(bounds[start], bounds[end])
        yield passages[batch], arrays.lengths_to_segment_ids(
            np.diff(bounds[start : end + 1])
        ), half_ids[batch] & 1 == 1


def _find_repeated_spans(bundle: pa.Table, window: int) -> pa.Table:
    bundle = bundle.sort_by([("group", "ascending"), ("doc_id", "ascending")])
    data, bounds = arrays.unpack_sequences(bundle["text"], np.uint8)
    lengths = np.diff(bounds)
    is_match_start = np.zeros(len(data), bool)

    def encode_passages(
        passages: np.ndarray, comparison_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        offsets = arrays.ranges(bounds[passages], lengths[passages])
        symbols = (
            np.repeat(
                (comparison_ids * _ALPHABET + 2).astype(np.int32), lengths[passages]
            )
            + data[offsets]
        )
        return symbols, arrays.lengths_to_bounds(lengths[passages]), offsets

    for passages, comparison_ids, is_later in _generate_comparison_batches(
        bundle["group"].to_numpy(), bundle["doc_id"].to_numpy(), lengths
    ):
        symbols, symbol_bounds, _ = encode_passages(
            passages[~is_later], comparison_ids[~is_later]
        )
        index = RunLengthIndex(
            np.insert(
                symbols, symbol_bounds[1:], comparison_ids[~is_later] * _ALPHABET + 1
            ),
            window,
        )
        symbols, symbol_bounds, offsets = encode_passages(
            passages[is_later], comparison_ids[is_later]
        )
        is_match_start[
            offsets[index.matching_statistics(symbols, symbol_bounds) >= window]
        ] = True

    match_starts = np.flatnonzero(is_match_start)
    starts, ends = arrays.merge_overlapping_spans(match_starts, match_starts + window)
    passage_ids = np.searchsorted(bounds, starts, "right") - 1
    spans = arrays.build_span_lists(
        passage_ids,
        starts - bounds[passage_ids],
        ends - bounds[passage_ids],
        len(bundle),
    )
    return bundle.select(["group", "doc_id", "passage"]).append_column("spans", spans)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and collect them into a sorted array."""
    window_spec = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("apart", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("apart").over(window_spec)
    )
    merged = runs.groupBy("doc_id", "version", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merged.groupBy("doc_id", "version").agg(sorted_spans.alias("spans"))
