"""Finding and removing benchmark text in training documents, with a broadcast set of the benchmark's word windows."""

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm import arrays
from tickflow.llm.columns import SPANS_TYPE, utf8, remove_spans
from tickflow.llm.frames import materialize, unique_column_name
from tickflow.llm.words import WordBatch, to_utf8_bytes, byte_class, batch_by_size
from tickflow.llm.workers import distribute_library

BLOCK_BYTES = 16 << 20
_FEW_POSITIONS_THRESHOLD = 8
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_NON_WORD_TO_SPACE = bytes(
    byte if inside else ord(" ") for byte, inside in enumerate(_WORD_BYTES)
)
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_TYPE}"
)


class NgramIndex:
    """The word windows of some benchmark items, in arrays of about ten times the size of their text.

    For each width, a hash set leads to the places of the windows in the normalised items. A window with many
    places, such as one of a question template, is compared with them once per worker, however often it is hit.
    """

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], width: int
    ):
        words = WordBatch([_normalise_text(text.lower()) for text in texts])
        self._item_ids = item_ids
        self._text = words.data
        self._by_width = {}
        self._verified: dict[bytes, frozenset] = {}
        widths = np.minimum(words.counts, width)
        for count in set(widths.tolist()) - {0}:
            firsts, hashes = words.windows(count)
            whole = widths[words.owners[firsts]] == count
            keys, order, bounds = arrays.Grouping.of(hashes[whole])
            firsts = firsts[whole][order]
            places = np.column_stack(
                [
                    words.owners[firsts],
                    words.starts[firsts],
                    words.ends[firsts + count - 1],
                ]
            )
            self._by_width[count] = pd.Index(keys), bounds, places.astype(np.int32)

    def occurrences(self, words: WordBatch) -> Iterator[tuple[int, int, frozenset]]:
        """The first word, the width and the items of each window in the texts. Hash hits are checked word by word."""
        for width, (keys, bounds, places) in self._by_width.items():
            firsts, hashes = words.windows(width)
            found = keys.get_indexer(hashes)
            for first, key in zip(
                firsts[found >= 0].tolist(), found[found >= 0].tolist(), strict=True
            ):
                window = _normalise_text(
                    words.data[words.starts[first] : words.ends[first + width - 1]]
                )
                if items := self._verified.get(window) or self._verify(
                    window, places[bounds[key] : bounds[key + 1]]
                ):
                    yield first, width, items

    def _verify(self, window: bytes, places: np.ndarray) -> frozenset:
        """The ids of the items that have exactly this window at one of the places."""
        holders = (
            item
            for item, start, end in places.tolist()
            if self._text[start:end] == window
        )
        items = frozenset(self._item_ids[item] for item in holders)
        if len(places) > _FEW_POSITIONS_THRESHOLD:
            self._verified[window] = items
        return items


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each document's `n_words`, `n_hit`, `item_ids`, `hit_spans` and whether it is `contaminated`.

    Words are runs of digits, letters and non-ASCII characters, with A to Z in lower case. Each `width` consecutive
    words of an item of `benchmark` (`item_id`, `text`) are a window, and so is a shorter item with any word. A word
    inside an occurrence of a window is hit. `item_ids` are the distinct ids of the items that occur, as sorted
    strings; an item with a null id hits words but is not listed. `hit_spans` are UTF-8 byte offsets.

    The benchmark is measured, and broadcast in blocks of about `block_bytes` of text. One block takes a single
    scan and no shuffle. Each further block takes a scan of its own, whose hits are stored and joined back.
    """
    name = unique_column_name("overlap", documents)
    marked = _with_overlap(documents, benchmark, width, block_bytes, name)
    columns = {
        field: F.col(name)[field] for field in marked.schema[name].dataType.names
    }
    return marked.withColumns({**columns, "contaminated": columns["n_hit"] > 0}).drop(
        name
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """The documents in which `find_overlap` finds nothing, with their own columns only."""
    name = unique_column_name("overlap", documents)
    marked = _with_overlap(
        documents, _without_item_ids(benchmark), width, BLOCK_BYTES, name
    )
    return marked.where(F.col(name)["n_hit"] == 0).drop(name)


def remove_overlap(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """All documents, with the `hit_spans` of `find_overlap` cut out of their texts. A null text stays null."""
    name = unique_column_name("overlap", documents)
    cleaned = F.when(
        F.col(name)["n_hit"] > 0,
        remove_spans(utf8("text"), F.col(name)["hit_spans"]).cast("string"),
    )
    marked = _with_overlap(
        documents, _without_item_ids(benchmark), width, BLOCK_BYTES, name
    )
    return marked.withColumn("text", cleaned.otherwise(F.col("text"))).drop(name)


def _without_item_ids(benchmark: DataFrame) -> DataFrame:
    """Items that hit the same words, but spare each document the list of all that share a template."""
    return benchmark.select(F.lit(None).alias("item_id"), "text")


def _with_overlap(
    documents: DataFrame, benchmark: DataFrame, width: int, block_bytes: int, name: str
) -> DataFrame:
    distribute_library(documents.sparkSession)
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where(F.length("text") > 0)
        .distinct()
    )
    blocks = max(
        ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes),
        1,
    )

    def window_set(block: int) -> Broadcast:
        some = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        ).toArrow()
        windows = NgramIndex(
            some["item_id"].to_pylist(), to_utf8_bytes(some["text"]), width
        )
        return documents.sparkSession.sparkContext.broadcast(windows)

    row = unique_column_name("row_hash", documents)
    nothing = F.lit(None).cast(f"struct<{_OVERLAP_SCHEMA}>")
    if blocks == 1:
        return documents.withColumn(
            name, _scan_for_overlap(window_set(0), F.array(nothing))
        )

    keyed = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    hits = []
    for block in range(1, blocks):
        windows = window_set(block)
        scanned = keyed.select(
            row, _scan_for_overlap(windows, F.array(nothing)).alias(name)
        )
        hits.append(
            materialize(scanned.where(F.col(name)["n_hit"] > 0), "benchmark-hits")
        )
        windows.destroy()
    earlier = (
        reduce(DataFrame.union, hits).groupBy(row).agg(F.collect_set(name).alias(name))
    )
    return (
        keyed.join(earlier, row, "left")
        .withColumn(name, _scan_for_overlap(window_set(0), F.col(name)))
        .drop(row)
    )


def _normalise_text(lowered: bytes) -> bytes:
    return b" ".join(lowered.translate(_NON_WORD_TO_SPACE).split())


def _scan_for_overlap(windows: Broadcast, earlier: Column) -> Column:
    """The overlap of `text` with the windows, merged with a list of `earlier` overlaps of the same text."""

    def scan(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        known = iter(overlaps.to_pylist())
        batches = batch_by_size(texts)
        return pa.concat_arrays(
            [
                _compute_batch_overlap(windows.value, some, [next(known) for _ in some])
                for some in batches
            ]
        )

    # Marked like this, the scan is not repeated for a filter on its result.
    return F.arrow_udf(scan, _OVERLAP_SCHEMA).asNondeterministic()("text", earlier)


def _compute_batch_overlap(
    windows: NgramIndex, texts: Sequence[bytes], earlier: Sequence[list | None]
) -> pa.StructArray:
    words = WordBatch(texts, _WORD_BYTES, lower=True)
    hits, items = [], [set() for _ in texts]
    for first, width, item_ids in windows.occurrences(words):
        hits.append((first, first + width))
        items[words.owners[first]].add(item_ids)
    for text, overlaps in enumerate(earlier):
        for overlap in filter(None, overlaps or ()):
            offsets = [
                [span["start"], span["end"]] for span in overlap["hit_spans"]
            ] + words.text_bounds[text]
            hits.extend(map(tuple, np.searchsorted(words.starts, offsets).tolist()))
            items[text].add(frozenset(overlap["item_ids"]))
    firsts, ends = arrays.merge_overlapping_spans(
        *np.array(sorted(hits), np.int64).reshape(-1, 2).T
    )
    owners = np.searchsorted(words.bounds, firsts, "right") - 1
    spans = (
        np.array([words.starts[firsts], words.ends[ends - 1]])
        - words.text_bounds[owners]
    )
    columns = {
        "n_words": words.counts,
        "n_hit": np.bincount(owners, ends - firsts, len(texts)).astype(np.int64),
        "item_ids": pa.array(
            [sorted(set().union(*id_sets) - {None}) for id_sets in items],
            pa.list_(pa.string()),
        ),
        "hit_spans": arrays.build_span_lists(owners, *spans, len(texts)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
