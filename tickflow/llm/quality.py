"""Quality filtering with two fixed rules and a boosted tree classifier over document statistics."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.arrays import merge_overlapping_spans, mix, segment_sums
from tickflow.llm.boosting import BoostingConfig, BoostedTrees, fit_boosted_trees
from tickflow.llm.frames import unique_column_name
from tickflow.llm.words import WordBatch, byte_class, batch_by_size
from tickflow.llm.workers import distribute_library

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_BYTE_CLASSES = {
    # Count code points by skipping UTF-8 continuation bytes.
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.!?]"),
}
STATISTICS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)

# Ratio features as (numerator, denominator, monotonic constraint): -1 for a non-increasing score, 1 for non-decreasing.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train a classifier on document statistics using `labels` (`doc_id`, and `quality`: 1 for good, 0 for bad).

    Statistics are collected for at most `max_examples` labelled documents, sampled by hash. Labels with nulls or no
    matching document are ignored, rows are deduplicated, and conflicting labels count as bad. Without labels,
    the model accepts every document.
    """
    distribute_library(documents.sparkSession)
    valid_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)

    def extract_statistics(texts: pa.Array) -> pa.Array:
        return _as_struct(_compute_statistics(texts))

    statistics = F.arrow_udf(extract_statistics, _STATISTICS_SCHEMA)("text").alias(
        "statistics"
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        examples.select("doc_id", "quality", statistics)
        .distinct()
        .orderBy("doc_id", "statistics")
    )
    sample = (
        examples.limit(max_examples)
        .select("quality", "statistics.*")
        .toArrow()
        .to_pandas()
    )
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_boosted_trees(
        _build_features(sample),
        (sample["quality"] > 0).to_numpy(float),
        constraints,
        config,
    )


def assess_quality(
    documents: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add each document's `STATISTICS`, `base_failed`, the model's `quality_score`, and the `kept` flag.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts the words covered by repeated n-grams of `REPEAT_WINDOW` words. A document is rejected with
    `base_failed` if it has fewer than `MIN_WORDS` words (including null or empty text) or more than
    `MAX_REPEAT_PERCENT` percent repeated words. Others are kept if they score at least `min_score`. Does not shuffle.
    """
    distribute_library(documents.sparkSession)
    prediction_col = unique_column_name("verdict", documents)
    scored = documents.withColumn(prediction_col, _predict_quality(model, min_score))
    columns = {
        name: F.col(prediction_col)[name]
        for name in scored.schema[prediction_col].dataType.names
    }
    return scored.withColumns(columns).drop(prediction_col)


def filter_by_quality(
    documents: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that `assess_quality` marks as `kept`, with only their original columns."""
    distribute_library(documents.sparkSession)
    return documents.where(_predict_quality(model, min_score)["kept"])


def _predict_quality(model: BoostedTrees, min_score: float) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        statistics = _compute_statistics(texts)
        is_repetitive = (
            100 * statistics["n_repeat_words"]
            > MAX_REPEAT_PERCENT * statistics["n_words"]
        )
        failed = (statistics["n_words"] < MIN_WORDS) | is_repetitive
        score = model.probability(_build_features(statistics))
        return _as_struct(
            statistics.assign(
                base_failed=failed,
                quality_score=score,
                kept=~failed & (score >= min_score),
            )
        )

    schema = (
        f"{_STATISTICS_SCHEMA}, base_failed boolean, quality_score double, kept boolean"
    )
    return F.arrow_udf(predict, schema)("text")


def _as_struct(pdf: pd.DataFrame) -> pa.StructArray:
    return pa.StructArray.from_arrays([pdf[name].to_numpy() for name in pdf], list(pdf))


def _build_features(statistics: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator] / statistics[denominator].clip(lower=1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_statistics(texts: pa.Array) -> pd.DataFrame:
    return pd.DataFrame(
        np.vstack([_compute_batch_statistics(batch) for batch in batch_by_size(texts)]),
        columns=STATISTICS,
    )


def _compute_batch_statistics(texts: list[bytes]) -> np.ndarray:
    words = WordBatch(texts)
    # Salt with a hash of the text index so that identical words in different texts are not counted as duplicates.
    salts = mix(np.arange(len(texts), dtype=np.uint64))[words.owners]
    window_starts, window_hashes = words.windows(REPEAT_WINDOW)
    repeat_starts = window_starts[
        pd.Index(window_hashes + salts[window_starts]).duplicated(keep=False)
    ]
    starts, ends = merge_overlapping_spans(repeat_starts, repeat_starts + REPEAT_WINDOW)
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    columns = {
        "n_words": words.counts,
        **{name: words.count_bytes(table) for name, table in _BYTE_CLASSES.items()},
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": np.bincount(words.owners[starts], ends - starts, len(texts)),
        "n_distinct_words": segment_sums(
            ~pd.Index(words.hashes + salts).duplicated(), words.bounds
        ),
    }
    return np.column_stack([columns[name] for name in STATISTICS]).astype(np.int64)
