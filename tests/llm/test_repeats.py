"""Repeated-passage removal and the run-length index match brute-force searches over windows and suffixes."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows_of
from tickflow.llm import repeats
from tickflow.llm.arrays import lengths_to_bounds
from tickflow.llm.queries import repeated_passages
from tickflow.llm.run_length_index import RunLengthIndex


def brute_force_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    """Return each document's ID, original bytes, removed spans and remaining bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows, removal_mask = [
            data[offset : offset + width] for offset in range(len(data) - width + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + width] = b"\x01" * width
        seen.update(windows)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                data,
                [run.span() for run in re.finditer(b"\x01+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def assert_repeats_removed(frame, texts: list[str], width: int) -> None:
    result = repeats.remove_repeats(
        frame(list(enumerate(texts)), TEXT_SCHEMA), width
    ).drop("text")
    actual = [
        (doc_id, [tuple(span.values()) for span in spans], kept_bytes)
        for doc_id, spans, kept_bytes in rows_of(result)
    ]
    assert sorted(actual) == [
        (row[0], *row[2:])
        for row in brute_force_remove_repeats(list(enumerate(texts)), width)
    ]


def test_repeated_passages_match_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in brute_force_remove_repeats(
            read_rows(corpus, "documents", "doc_id", "text"), 50
        )
    ]
    assert_rows(repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize(("width", "alphabet"), [(8, "abé"), (17, "ab")])
def test_removes_repeats_when_every_seed_is_a_hot_key(frame, width, alphabet):
    rng = random.Random(width)
    assert_repeats_removed(
        frame,
        ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)],
        width,
    )


def test_repeats_at_minimum_length_and_at_document_and_chunk_boundaries(frame):
    rng = random.Random(1)
    long_text = "".join(rng.choices("abcdefghij", k=(1 << 20) + 500))
    near_boundary = (1 << 20) - 25
    texts = [
        long_text[:49],
        long_text[:50],
        long_text[:50],
        long_text[100:125],
        long_text[125:150],
        long_text[near_boundary : near_boundary + 50],
        long_text,
    ]
    assert_repeats_removed(
        frame,
        [
            *texts,
            long_text[near_boundary - 300 :],
            "a" * 60,
            "a" * 9000,
            long_text[200:250] + long_text[300:350],
        ],
        50,
    )


def test_handles_nulls_and_duplicate_ids(frame):
    text = generate_text(random.Random(1), 30)
    other_text = generate_text(random.Random(2), 30)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, other_text),
        (None, other_text),
        (3, None),
    ]
    result = repeats.remove_repeats(
        with_conflicting_columns(
            frame(rows, TEXT_SCHEMA), "removed_spans", "kept_bytes"
        )
    )
    assert_conflicting_columns_preserved(result)
    expected = [
        (doc_id, b"" if (doc_id, doc_text) == (2, text) else (doc_text or "").encode())
        for doc_id, doc_text in rows
    ]
    assert_rows(result.select("doc_id", "kept_bytes"), expected)


def test_passage_shared_by_all_documents_does_not_skew_groups(frame, monkeypatch):
    rng = random.Random(1)
    original_matches = repeats._matches
    max_group_sizes = []

    def spy_matches(passages, window):
        group_sizes = (
            passages.dropDuplicates(["group", "text"]).groupBy("group").count()
        )
        max_group_sizes.append(max(size for _, size in group_sizes.collect()))
        return original_matches(passages, window)

    monkeypatch.setattr(repeats, "_matches", spy_matches)
    passage = generate_text(rng, 40)
    assert_repeats_removed(
        frame,
        [
            f"{rng.getrandbits(128):x}{passage}{rng.getrandbits(128):x}"
            for _ in range(6000)
        ],
        50,
    )
    assert max_group_sizes[0] < 600


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=30), max_size=5),
    st.integers(1, 12),
)
def test_matching_statistics(text, patterns, limit):
    def to_code_points(letters: str) -> np.ndarray:
        return np.array([ord(letter) for letter in letters], np.int32)

    match_lengths = RunLengthIndex(to_code_points(text), limit).matching_statistics(
        to_code_points("".join(patterns)),
        lengths_to_bounds([len(pattern) for pattern in patterns]),
    )
    assert match_lengths.tolist() == [
        max(
            length
            for length in range(min(limit, len(pattern) - offset) + 1)
            if pattern[offset : offset + length] in text
        )
        for pattern in patterns
        for offset in range(len(pattern))
    ]


def test_repeating_text_adds_few_index_runs():
    text = np.random.default_rng(1).integers(1, 200, 1000, np.int32)
    assert (
        RunLengthIndex(np.tile(text, 100), 50).runs <= RunLengthIndex(text, 50).runs + 5
    )
