"""Test that token counts are exact and the suffix tree yields valid distributions and retains informative contexts."""

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import (
    TEXT_SCHEMA,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, rows_of
from tickflow.llm.census import Census
from tickflow.llm.language_model import TrainingConfig, _tokens, fit_language_model
from tickflow.llm.queries import language_model_scores
from tickflow.llm.suffix_tree import START_SYMBOL, SuffixTree, smallest_index_dtype
from tickflow.llm.workers import distribute_library


def compute_reference_scores(
    training_texts: list[str], texts: list[str]
) -> list[float]:
    """Score the texts with a dictionary-based reference implementation of the model, using the default config."""

    def tokenize(text: str) -> list[int]:
        return _tokens([text.encode()])[0].tolist()

    def to_symbols(tokens: list[int]) -> tuple:
        return "start", *(
            token if token_counts[token] >= 5 or not token else f"ending {token % 64}"
            for token in tokens
        )

    def get_probability(context: tuple, symbol) -> float:
        if not context:
            return counts[symbol,] / root_total
        explicit_probs, backoff = retained_contexts.get(context, ({}, 1))
        return explicit_probs.get(symbol) or backoff * get_probability(
            context[1:], symbol
        )

    token_counts = Counter(token for text in training_texts for token in tokenize(text))
    retained_contexts = {}
    counts = Counter((f"ending {bucket}",) for bucket in range(64))
    for token, count in token_counts.items():
        counts[to_symbols([token])[1:]] += count + 1
    root_total, counts["start",] = counts.total(), len(training_texts)
    sequences = [to_symbols(tokenize(text)) for text in training_texts]
    for width in (2, 3, 4):
        ngram_counts = Counter(
            sequence[end - width : end]
            for sequence in sequences
            for end in range(width, len(sequence) + 1)
        )
        successors_by_context = defaultdict(list)
        for ngram, count in ngram_counts.items():
            if count >= 5:
                successors_by_context[ngram[:-1]].append(
                    (ngram[-1], count, get_probability(ngram[1:-1], ngram[-1]))
                )
        for context, successors in successors_by_context.items():
            total = counts[context]
            residual_count = total - sum(row[1] for row in successors)
            residual_prob = 1 - sum(row[2] for row in successors)
            outcomes = [*successors, (None, residual_count, residual_prob)]
            divergence = sum(
                count * math.log(count / total / prior)
                for _, count, prior in outcomes
                if count
            )
            if divergence > len(successors) * math.log(total) / 2:
                explicit_probs = {
                    symbol: (count + 50 * prior) / (total + 50)
                    for symbol, count, prior in successors
                }
                retained_contexts[context] = explicit_probs, (
                    residual_count / residual_prob + 50
                ) / (total + 50)
        counts.update(ngram_counts)

    def score_tokens(tokens: list[int]) -> float:
        sequence = to_symbols(tokens)
        return sum(
            math.log10(
                get_probability(sequence[max(end - 3, 0) : end], sequence[end])
                * (token_counts[token] + 1)
                / counts[sequence[end],]
            )
            for end, token in enumerate(tokens, 1)
        )

    return [score_tokens(tokenize(text)) for text in texts]


def fit_and_score(
    frame, training_df, texts: list[str], settings: TrainingConfig = TrainingConfig()
) -> list[float]:
    scored_df = fit_language_model(training_df, settings).score(
        frame(list(enumerate(texts)), TEXT_SCHEMA)
    )
    return [score for _, score in sorted(rows_of(scored_df.select("doc_id", "score")))]


def measure_peak_shuffle_bytes(spark, job: Callable[[], list]) -> tuple[list, int]:
    """Run the job and return its result and the peak observed disk usage of its shuffle files, in bytes."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.02).not_done:
            with suppress(FileNotFoundError):
                peak_bytes = max(
                    peak_bytes,
                    sum(
                        file.stat().st_size
                        for file in list_shuffle_files() - existing_files
                    ),
                )
    return future.result(), peak_bytes


def test_corpus_token_counts_and_scores(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: [*split_words(text, lower=True), None] for doc_id, text in rows
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    expected = [
        (
            *(
                doc_id,
                doc_id in held_out_ids,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    scored_df = language_model_scores(spark, corpus)
    assert_rows(scored_df.drop("score"), expected, tolerance=1e-9)
    scores = rows_of(scored_df.select("held_out", "base_score", "score"))
    assert all(-math.inf < score < 0 for _, _, score in scores)
    if corpus.endswith("sf0.01"):
        assert (
            sum(
                score - base_score
                for is_held_out, base_score, score in scores
                if is_held_out
            )
            > 0
        )


def test_learns_two_word_context(frame):
    rng = random.Random(1)

    def generate_markov_text() -> str:
        numbers = [rng.randrange(5), rng.randrange(5)]
        while len(numbers) < 100:
            numbers.append(
                sum(numbers[-2:]) % 5 if rng.random() < 0.9 else rng.randrange(5)
            )
        return " ".join(map(str, numbers))

    training_df = frame(
        [(doc_id, generate_markov_text()) for doc_id in range(200)], TEXT_SCHEMA
    )
    unseen_text = generate_markov_text()
    held_out_df = frame(
        [(1, unseen_text), (2, " ".join(rng.sample(unseen_text.split(), 100)))],
        TEXT_SCHEMA,
    )
    shallow_scores, deep_scores = (
        dict(
            rows_of(
                fit_language_model(training_df, TrainingConfig(max_depth=depth))
                .score(held_out_df)
                .select("doc_id", "score")
            )
        )
        for depth in (1, 3)
    )
    assert deep_scores[1] > shallow_scores[1] / 2 and deep_scores[2] < shallow_scores[2]


def test_suffix_tree_normalizes_probabilities_and_prunes_redundant_contexts(
    spark, frame
):
    rng, symbols = random.Random(1), [START_SYMBOL, 1]
    for _ in range(30_000):
        symbols.append(
            3
            if symbols[-2:] == [1, 2]
            else rng.choices(range(1, 7), [30, 30, 20, 10, 1, 0.1])[0]
        )
    counts = np.bincount(symbols).tolist()
    census = Census(blocks=2, range_bits=1)

    def create_sequences_df(sequences: list[tuple]):
        rows = [
            (doc_id, np.array(sequence, smallest_index_dtype(7)).tobytes().hex())
            for doc_id, sequence in enumerate(sequences)
        ]
        return frame(rows, TEXT_SCHEMA).selectExpr(
            "doc_id", "0D AS score", "unhex(text) AS grams"
        )

    distribute_library(spark)
    alphabet_df = frame(list(enumerate(counts)), "place BIGINT, count BIGINT")
    tree = SuffixTree.grown(
        census,
        create_sequences_df([symbols]),
        alphabet_df,
        max_depth=3,
        min_count=20,
        smoothing=10,
        penalty=1,
    )
    _, retained_at_depth_2, retained_at_depth_3 = (
        level.contexts.filter("retained").count() for level in tree.levels
    )
    assert retained_at_depth_2 and not retained_at_depth_3
    histories = [
        (START_SYMBOL, *history)
        for history in ([], [6], [1, 2], [4, 1, 2], [5, 5, 2], [2, 3, 1, 1])
    ]
    sequences = [
        *histories,
        *((*history, symbol) for history in histories for symbol in range(1, 7)),
    ]
    gains = {
        sequences[doc_id]: gain
        for doc_id, gain in rows_of(
            tree.rescored(census, create_sequences_df(sequences))
        )
    }

    def get_probability(history: tuple, symbol: int) -> float:
        return (
            counts[symbol]
            / sum(counts[1:])
            * 10 ** (gains[*history, symbol] - gains[history])
        )

    assert get_probability((START_SYMBOL, 4, 1, 2), 3) > 0.99
    for history in histories:
        probabilities = [get_probability(history, symbol) for symbol in range(1, 7)]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)


def test_scores_match_reference_implementation(frame):
    rng = random.Random(1)
    phrases = [
        " ".join(str(int(rng.paretovariate(0.4))) for _ in range(4)) for _ in range(400)
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(20))) for _ in range(350)]
    scores = fit_and_score(
        frame, frame(list(enumerate(texts[:300])), TEXT_SCHEMA), [*texts, "1 unseen 2"]
    )
    assert scores == pytest.approx(
        compute_reference_scores(texts[:300], [*texts, "1 unseen 2"]), rel=1e-9
    )


def test_learns_rare_phrase_among_millions_of_unrelated_words(spark, frame):
    texts = [f"left {i}" for i in range(40)] * 6 + [" ".join(map(str, range(80)))] * 100
    filler_df = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('x ', 1000) AS text"
    )
    training_df = frame(list(enumerate(texts)), TEXT_SCHEMA).union(filler_df)
    seen_score, unseen_score = fit_and_score(
        frame, training_df, ["left 7 8", "left 47 48"], TrainingConfig(max_depth=1)
    )
    assert seen_score > unseen_score + 2


def test_word_at_min_count_gets_own_context_in_large_corpus(spark, frame):
    texts = ["walking slowly", "talking loudly"] * 5
    filler_df = spark.range(400).selectExpr(
        "id AS doc_id", "repeat('x ', 1000) AS text"
    )
    training_df = frame(list(enumerate(texts)), TEXT_SCHEMA).union(filler_df)
    seen_score, unseen_score = fit_and_score(
        frame,
        training_df,
        ["walking slowly", "walking loudly"],
        TrainingConfig(max_depth=1),
    )
    assert seen_score > unseen_score + 2


def test_batching_bounds_shuffle_disk_usage_without_changing_scores(
    spark, frame, monkeypatch
):
    # Synthetic data: short words in random order, so that few bigrams repeat within a block.
    rng = random.Random(1)
    texts = [
        " ".join(f"{rng.randrange(256):x}" for _ in range(500)) for _ in range(500)
    ]
    texts += texts[:20] * 5
    monkeypatch.setattr("tickflow.llm.census.PORTION_BYTES", 1)
    documents_df = frame(list(enumerate(texts)), TEXT_SCHEMA)
    model = fit_language_model(documents_df)
    scored_rows, peak_bytes = measure_peak_shuffle_bytes(
        spark, lambda: rows_of(model.score(documents_df).select("doc_id", "score"))
    )
    assert 0 < peak_bytes < 3 * sum(map(len, texts))
    assert [score for _, score in sorted(scored_rows)] == pytest.approx(
        compute_reference_scores(texts, texts), rel=1e-9
    )


def test_cleans_up_intermediate_text_copies_for_heavily_duplicated_input(spark):
    text = "made up " + "x" * 5000
    documents_df = spark.range(1000).selectExpr("1L AS doc_id", f"'{text}' AS text")
    assert Census.sized_for(documents_df).heavy_repeats
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "tickflow")
    existing_dirs = set(scratch_dir.iterdir())
    scored_df = fit_language_model(documents_df).score(documents_df)
    assert_rows(
        scored_df.select("score"),
        [tuple(compute_reference_scores([text] * 1000, [text]))] * 1000,
        tolerance=1e-9,
    )
    remaining_prefixes = {
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_dirs
    }
    assert "scores" in remaining_prefixes and not remaining_prefixes & {
        "blocks",
        "sequences",
    }


def test_handles_edge_case_rows_and_empty_training_set(frame):
    documents_df = with_conflicting_columns(
        frame([(1, "a A"), (1, "a A"), (None, "b"), (2, None)], TEXT_SCHEMA),
        "score",
        "count",
    )
    model = fit_language_model(documents_df)
    assert (model.tokens, model.distinct_tokens) == (9, 3)
    counts_df = model.score(documents_df).select("doc_id", "n_tokens", "n_known")
    assert_rows(counts_df, [(1, 3, 3), (1, 3, 3), (None, 2, 2), (2, 1, 1)])
    untrained_scores_df = fit_language_model(documents_df.limit(0)).score(documents_df)
    assert_rows(
        untrained_scores_df.selectExpr("n_known", "unigram_score", "score < 0"),
        [(0, 0.0, True)] * 4,
    )


@pytest.mark.parametrize(
    "settings",
    [
        TrainingConfig(max_depth=0),
        TrainingConfig(max_depth=2),
        TrainingConfig(min_count=7),
    ],
)
def test_training_scores_match_separate_scoring_pass(frame, settings):
    rows = [(1, "a A b")] * 5 + [
        (1, "a c"),
        (None, "a d"),
        (None, None),
        (2, None),
        (3, ""),
    ]
    documents_df = with_conflicting_columns(frame(rows, TEXT_SCHEMA), "score", "count")
    model = fit_language_model(documents_df, settings, score_training=True)
    rescored_df = model.score(documents_df)
    assert (
        model.training_scores().dtypes == rescored_df.dtypes
        and rescored_df.count() == len(rows)
    )
    assert_rows(model.training_scores(), rows_of(rescored_df))


def test_each_document_is_looked_up_once_per_table(spark, frame, tmp_path, monkeypatch):
    texts = {doc_id: f"a b c d {doc_id % 3}" for doc_id in range(40)}
    frame(list(texts.items()), TEXT_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_look_up = Census.look_up
    lookup_row_counts = []

    def look_up_spy(self, df, *args):
        lookup_row_counts.append(df.count())
        return original_look_up(self, df, *args)

    monkeypatch.setattr(Census, "look_up", look_up_spy)
    scored_df = language_model_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert sum(lookup_row_counts) == len(texts) * (1 + TrainingConfig().max_depth)
    training_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    assert_rows(
        scored_df,
        enumerate(compute_reference_scores(training_texts, list(texts.values()))),
        tolerance=1e-9,
    )
