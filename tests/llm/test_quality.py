"""Document statistics match a Python reference, and the boosted trees are accurate and monotonic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    read_rows,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, data_folder, rows_of
from tickflow.llm.boosting import fit_boosted_trees
from tickflow.llm.quality import assess_quality, fit_quality_model, filter_by_quality
from tickflow.llm.queries import quality_verdicts, read_corpus_table

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def make_numbered_words(count: int, start: int = 0) -> str:
    return "".join(f"word{i} " for i in range(start, start + count))


def test_statistics_and_base_rules_match_reference(spark, corpus):
    rows = rows_of(quality_verdicts(spark, corpus))
    texts = read_rows(corpus, "documents", "doc_id", "text")
    assert sorted(row[:7] for row in rows) == sorted(
        (doc_id, *statistics(text)) for doc_id, text in texts
    )
    assert all(
        kept == (not base_failed and score >= 0.5)
        for *_, base_failed, kept, score in rows
    )


def test_model_predicts_held_out_labels(spark):
    documents, labels = (
        read_corpus_table(spark, data_folder("sf0.1"), table)
        for table in ("documents", "labels")
    )
    model = fit_quality_model(
        documents, labels.filter("doc_id % 2 = 0"), max_examples=1000
    )
    predictions = (
        assess_quality(documents, model)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rate_by_label = dict(
        rows_of(predictions.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert keep_rate_by_label[1] > 0.995 and keep_rate_by_label[0] < 0.03


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    margin = (
        features[:, 0]
        + np.sin(12 * features[:, 0]) / 4
        - features[:, 1]
        + np.sin(6 * features[:, 2])
    )
    model = fit_boosted_trees(features, (margin > 0).astype(float), [1, -1, 0])
    assert np.mean((model.probability(features) > 0.5) == (margin > 0)) > 0.9
    for row in rng.random((30, 3)):
        increasing, decreasing, unconstrained = (
            np.diff(
                model.probability(
                    np.where(
                        np.arange(3) == feature, np.linspace(0, 1, 200)[:, None], row
                    )
                )
            )
            for feature in range(3)
        )
        assert (
            increasing.min() >= -1e-12
            and decreasing.max() <= 1e-12
            and unconstrained.min() < 0 < unconstrained.max()
        )


@pytest.mark.parametrize(
    "labels", [[], [(None, 0), (1, None), (99, 0)], [(1, 1), (1, 1)]]
)
def test_rule_thresholds_with_nulls_and_duplicates(frame, labels):
    at_limit, over_limit = (
        make_numbered_words(15)
        + make_numbered_words(filler_count, 100)
        + make_numbered_words(15)
        for filler_count in (70, 69)
    )
    valid_rows = [
        (1, make_numbered_words(20)),
        (1, make_numbered_words(20)),
        (None, at_limit),
    ]
    input_df = frame(
        [*valid_rows, (2, make_numbered_words(19)), (3, over_limit), (4, None)],
        TEXT_SCHEMA,
    )
    documents = with_conflicting_columns(input_df, "kept", "n_words", "quality")
    model = fit_quality_model(documents, frame(labels, LABEL_SCHEMA))
    assert_conflicting_columns_preserved(assess_quality(documents, model))
    assert filter_by_quality(documents, model).columns == documents.columns
    assert_rows(
        filter_by_quality(documents, model).select("doc_id", "text"), valid_rows
    )
