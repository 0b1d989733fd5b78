"""Test that benchmark overlap matches a brute-force n-gram comparison, regardless of the benchmark block size."""

import hashlib
from collections import defaultdict

import numpy as np

from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    read_rows,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, rows_of
from tickflow.llm import decontamination
from tickflow.llm.queries import benchmark_overlap, read_corpus_table
from tickflow.llm.words import WordBatch

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_overlap(corpus_dir: str) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return split_words(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    item_ids_by_ngram, results = defaultdict(set), []
    for item_id, text in read_rows(corpus_dir, "benchmark", "item_id", "text"):
        for ngram in sliding_windows(tokenize(text), min(10, len(tokenize(text)))):
            item_ids_by_ngram[ngram].add(str(item_id))
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return results


def test_overlap_matches_brute_force(spark, corpus):
    assert_rows(benchmark_overlap(spark, corpus), brute_force_overlap(corpus))


def test_overlap_is_independent_of_benchmark_block_size(spark, awkward_corpus):
    tables = [
        read_corpus_table(spark, awkward_corpus, table)
        for table in ("documents", "benchmark")
    ]
    single_block_rows, multi_block_rows = (
        rows_of(
            decontamination.find_overlap(*tables, block_bytes=size).orderBy("doc_id")
        )
        for size in (1 << 20, 500)
    )
    assert single_block_rows == multi_block_rows and any(
        row[-1] for row in single_block_rows
    )


def test_removes_overlapping_spans_or_drops_contaminated_documents(frame):
    benchmark_df = frame(
        [
            (1, "One two three four"),
            (1, "One two three four"),
            (None, "ünë"),
            (2, None),
        ],
        BENCHMARK_SCHEMA,
    )
    rows = [(1, "é: ONE, two-three four; five"), (None, "a ünë b"), (None, "a ünë b")]
    rows += [(2, "one two"), (3, "three"), (4, None)]
    documents_df = with_conflicting_columns(
        frame(rows, TEXT_SCHEMA), "n_hit", "contaminated"
    )
    assert_conflicting_columns_preserved(
        decontamination.find_overlap(documents_df, benchmark_df, width=3)
    )
    cleaned_df = decontamination.remove_overlap(documents_df, benchmark_df, width=3)
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "é: ; five"), (None, "a  b"), (None, "a  b"), *rows[3:]],
    )
    filtered_df = decontamination.drop_contaminated(documents_df, benchmark_df, width=3)
    assert filtered_df.columns == cleaned_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), rows[3:])
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_hash_collision_does_not_cause_false_match(monkeypatch):
    monkeypatch.setattr(
        WordBatch,
        "hashes",
        property(lambda batch: np.zeros(len(batch.starts), np.uint64)),
    )
    index = decontamination.NgramIndex(["item"], [b"a b"], width=2)
    assert list(index.occurrences(WordBatch([b"c d a b"]))) == [(2, 2, {"item"})]


def test_ngram_shared_by_many_items_is_verified_once(monkeypatch):
    item_ids = [str(i) for i in range(100)]
    original_verify = decontamination.NgramIndex._verify
    verified_ngrams = []

    def verify_spy(self, ngram, positions):
        verified_ngrams.append(ngram)
        return original_verify(self, ngram, positions)

    monkeypatch.setattr(decontamination.NgramIndex, "_verify", verify_spy)
    index = decontamination.NgramIndex(
        item_ids, [f"pick one {item_id}".encode() for item_id in item_ids], width=2
    )
    matches = list(index.occurrences(WordBatch([b"pick  one"] * 50)))
    assert matches == [
        (start, 2, set(item_ids)) for start in range(0, 100, 2)
    ] and verified_ngrams == [b"pick one"]


def test_handles_long_repetitive_items_and_documents(frame):
    documents_df = frame([(1, "la " * 100_000 + "end")], TEXT_SCHEMA)
    benchmark_df = frame([(7, "La, " * 100_000)], BENCHMARK_SCHEMA)
    overlap_df = decontamination.find_overlap(documents_df, benchmark_df)
    assert_rows(
        overlap_df.select("n_words", "n_hit", "item_ids"), [(100_001, 100_000, ["7"])]
    )
