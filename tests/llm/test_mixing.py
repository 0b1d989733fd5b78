"""Test that each source contributes exactly its word budget, using full epochs and at most one truncated document."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, rows_of
from tickflow.llm.mixing import mix, plan_mix
from tickflow.llm.queries import source_mix

WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def compute_expected_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, capped_sources = {}, set()
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(
            2 * sizes[source] for source in capped_sources
        )
        for source in sizes:
            share = source in capped_sources or Fraction(
                weights[source],
                sum(weights[other] for other in sizes.keys() - capped_sources),
            )
            targets[source] = (
                2 * sizes[source]
                if source in capped_sources
                else remaining_budget * share
            )
        if not (
            sources_over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


def test_each_source_meets_target_word_count(spark, corpus):
    documents = {
        doc_id: fields
        for doc_id, *fields in read_rows(
            corpus, "documents", "doc_id", "text", "source"
        )
    }
    sizes = Counter()
    sampled_totals = Counter()
    truncation_counts = Counter()
    for text, source in documents.values():
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    rows = rows_of(source_mix(spark, corpus))
    assert sorted(row[0] for row in rows) == sorted(documents)
    for doc_id, size, source_size, target, sampled_words, source in rows:
        assert [size, source_size, source] == [
            len(split_words(documents[doc_id][0])),
            sizes[source],
            documents[doc_id][1],
        ]
        assert target == pytest.approx(float(targets[source]))
        full_epochs = round(target) // max(source_size, 1)
        assert full_epochs * size <= sampled_words <= min(full_epochs + 1, 2) * size
        sampled_totals[source] += sampled_words
        truncation_counts[source] += sampled_words % max(size, 1) > 0
    assert all(
        abs(sampled_totals[source] - target) <= 0.5 and truncation_counts[source] <= 1
        for source, target in targets.items()
    )


def test_sampling_depends_on_seed_not_partitioning(frame, as_if_large):
    documents_df = frame(
        [(doc_id, "a b c", "s") for doc_id in range(300)], DOCUMENT_SCHEMA
    )
    weights_df = frame([("s", 1.0)], WEIGHT_SCHEMA)
    baseline_rows = sorted(rows_of(plan_mix(documents_df, weights_df, volume=0.5)))
    assert_rows(
        plan_mix(documents_df.repartition(7), weights_df, volume=0.5), baseline_rows
    )
    assert (
        sorted(rows_of(plan_mix(documents_df, weights_df, volume=0.5, seed=1)))
        != baseline_rows
    )


def test_mix_upsamples_and_truncates_edge_case_rows(frame):
    rows = [(None, " a\tb\n\nc d ", None)] * 2 + [
        (1, None, None),
        (2, "e f", "unweighted"),
        (3, "g h", "negative"),
    ]
    weights_df = frame(
        [
            (None, 1.0),
            (None, 1.0),
            ("negative", -1.0),
            ("absent", 9.0),
            ("unweighted", None),
        ],
        WEIGHT_SCHEMA,
    )
    documents_df = with_conflicting_columns(
        frame(rows, DOCUMENT_SCHEMA), "size", "taken", "target"
    )
    assert_conflicting_columns_preserved(plan_mix(documents_df, weights_df))
    mixed_df = mix(documents_df, weights_df, volume=19 / 12, max_epochs=3)
    assert mixed_df.dtypes == documents_df.dtypes
    assert_rows(
        mixed_df.select("text", "SIZE"),
        [(" a\tb\n\nc d ", "SIZE")] * 4 + [(" a\tb\n\nc", "SIZE")],
    )
    assert mix(documents_df, weights_df, volume=10).count() == 4
