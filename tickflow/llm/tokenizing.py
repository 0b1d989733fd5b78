"""Encoding texts with a tokenizer file of the `tokenizers` library, inside a task."""

import json
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickflow.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    sliding_uint64_view,
    pack_sequences,
    ranges,
    unpack_sequences,
)
from tickflow.llm.words import byte_class

_SLOT_BITS = 21
_MAX_CACHED_IDS = 1 << 22
_MAX_CACHED_CHUNK_BYTES = 15
_CHUNKS_PER_CALL = 512

_BLANK = byte_class(rb"[ \n]")
_STOP = byte_class(rb"[.,]")
_LETTER = byte_class(rb"[A-Za-z]")
_VISIBLE_ASCII = byte_class(rb"[\x21-\x7E]")
# The first bytes of U+00C0 to U+07FF, among which there is no white space.
_VISIBLE_TWO_BYTE_LEAD = byte_class(rb"[\xC3-\xDF]")


class _ChunkCache:
    """The ids of short chunks, in a hash table of fixed size whose keys are the chunks' own bytes.

    Frequent chunks turn up early, so a slot stays with the first chunk that takes it.
    """

    def __init__(self):
        self._heads, self._tails = np.zeros((2, 1 << _SLOT_BITS), np.uint64)
        self._starts = np.zeros(1 << _SLOT_BITS, np.int32)
        self._counts = np.zeros(1 << _SLOT_BITS, np.uint8)
        self._ids = np.empty(_MAX_CACHED_IDS, np.int32)
        self._used = 0

    def recall(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Which chunks are known, how many ids each of those has, and their ids."""
        heads, tails, slots = _compute_cache_keys(data, starts, lengths)
        known = (
            (self._heads[slots] == heads)
            & (self._tails[slots] == tails)
            & (lengths <= _MAX_CACHED_CHUNK_BYTES)
        )
        slots = slots[known]
        counts = self._counts[slots]
        return known, counts, self._ids[ranges(self._starts[slots], counts)]

    def remember(
        self,
        data: bytes,
        chunk_bounds: np.ndarray,
        ids: np.ndarray,
        id_bounds: np.ndarray,
    ) -> None:
        """Keep the ids of those distinct chunks for which there is room."""
        lengths = np.diff(chunk_bounds)
        counts = np.diff(id_bounds)
        heads, tails, slots = _compute_cache_keys(data, chunk_bounds[:-1], lengths)
        fitting = np.flatnonzero(
            (self._counts[slots] == 0) & (lengths <= _MAX_CACHED_CHUNK_BYTES)
        )
        slots, firsts = np.unique(slots[fitting], return_index=True)
        kept = fitting[firsts]
        places = self._used + lengths_to_bounds(counts[kept])
        if places[-1] <= _MAX_CACHED_IDS:
            self._ids[self._used : places[-1]] = ids[
                ranges(id_bounds[kept], counts[kept])
            ]
            self._heads[slots], self._tails[slots] = heads[kept], tails[kept]
            self._starts[slots], self._counts[slots], self._used = (
                places[:-1],
                counts[kept],
                places[-1],
            )


def _compute_cache_keys(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Two numbers that hold a short chunk's bytes and length, and its slot."""
    eights = sliding_uint64_view(data + bytes(16))
    heads = eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tails = lengths.view(np.uint64) << 56
    longer = np.flatnonzero(lengths > 8)
    tails[longer] |= (
        eights[starts[longer] + 8] & LOW_BYTE_MASKS[np.minimum(lengths[longer] - 8, 7)]
    )
    return (
        heads,
        tails,
        ((heads * GOLDEN_RATIO_64 ^ tails) * GOLDEN_RATIO_64 >> (64 - _SLOT_BITS)).view(
            np.int64
        ),
    )


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, without special tokens, padding or truncation.

    A byte-level BPE never merges across the end of a word. For such a tokenizer, texts are cut at these points and
    each distinct chunk is encoded once, which is several times faster. Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._memory = _ChunkCache()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds between them."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode() for text in texts], add_special_tokens=False
            )
            ids = np.array(
                [token for encoding in encodings for token in encoding.ids], np.int32
            )
            return ids, lengths_to_bounds([len(encoding) for encoding in encodings])

        data = b"".join(texts)
        text_bounds = lengths_to_bounds([len(text) for text in texts])
        cuts = _word_boundary_mask(data)
        cuts[text_bounds] = True
        chunk_bounds = np.flatnonzero(cuts)
        known, known_counts, known_ids = self._memory.recall(
            data, chunk_bounds[:-1], np.diff(chunk_bounds)
        )
        others = (
            pack_sequences(np.frombuffer(data, np.uint8), chunk_bounds)
            .filter(~known)
            .dictionary_encode()
        )
        new_ids, new_bounds = self._encode_chunks(others.dictionary)
        which = others.indices.to_numpy()
        counts = np.empty(len(known), np.int64)
        counts[known], counts[~known] = known_counts, np.diff(new_bounds)[which]
        from_memory = np.repeat(known, counts)
        ids = np.empty(len(from_memory), np.int32)
        ids[from_memory], ids[~from_memory] = (
            known_ids,
            new_ids[ranges(new_bounds[which], counts[~known])],
        )
        return (
            ids,
            lengths_to_bounds(counts)[np.searchsorted(chunk_bounds, text_bounds)],
        )

    def _encode_chunks(self, chunks: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode and remember distinct chunks. The bytes that their ids stand for tell where each one ends."""
        found = []
        for words in batched(
            chunks.cast(pa.string()).to_numpy(zero_copy_only=False), _CHUNKS_PER_CALL
        ):
            found += self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids, (data, chunk_bounds) = np.array(found, np.int32), unpack_sequences(
            chunks, np.uint8
        )
        id_bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), chunk_bounds
        )
        self._memory.remember(data.tobytes(), chunk_bounds, ids, id_bounds)
        return ids, id_bounds


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The encoder for the content of a tokenizer file. A worker process keeps it from task to task."""
    return Encoder(definition)


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Mark the offsets between a visible character and a blank, and between a letter and a full stop or comma."""
    blank, stop, letter, visible, pair = (
        np.frombuffer(data.translate(table), bool)
        for table in (_BLANK, _STOP, _LETTER, _VISIBLE_ASCII, _VISIBLE_TWO_BYTE_LEAD)
    )
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = blank[1:] & visible[:-1] | stop[1:] & letter[:-1]
    cuts[2:-1] |= blank[2:] & pair[:-2]
    return cuts


def _token_bytes(definition: dict) -> np.ndarray | None:
    """The bytes of text that each id stands for, if the tokenizer is a plain byte-level BPE."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition["added_tokens"]
    byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and model.get("type") == "BPE"
    )
    alters_text = definition.get("normalizer") or splitter.get("add_prefix_space")
    alters_words = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    crosses_cuts = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _word_boundary_mask(token["content"].encode()).any()
        for token in added
    )
    if not byte_level or alters_text or alters_words or crosses_cuts:
        return None
    if sum(len(token) == 1 for token in model["vocab"]) != 256:
        return None
    lengths = {number: len(token) for token, number in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([lengths.get(number, 0) for number in range(max(lengths) + 1)])
