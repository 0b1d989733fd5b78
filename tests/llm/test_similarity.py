"""Near-duplicate clusters and link counts match a brute-force comparison of all document pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_text,
    read_rows,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows
from tickflow.llm.queries import near_copy_classes
from tickflow.llm.similarity import drop_near_duplicates, cluster_near_duplicates
from tickflow.llm.token_groups import candidate_pairs


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Return each document's ID, shingle count, connected component ID and link count."""
    min_jaccard = Fraction(threshold)
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        shingle_sets[doc_id] = set(
            map(" ".join, sliding_windows(words, min(width, len(words))))
        )
    components, link_counts = {
        doc_id: {doc_id} for doc_id in shingle_sets
    }, dict.fromkeys(shingle_sets, 0)
    for (left_id, smaller), (right_id, larger) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            smaller
            and len(smaller) * min_jaccard.denominator
            >= len(larger) * min_jaccard.numerator
        ):
            overlap = len(smaller & larger)
            if overlap >= min_jaccard * (len(smaller) + len(larger) - overlap):
                link_counts[left_id], link_counts[right_id] = (
                    link_counts[left_id] + 1,
                    link_counts[right_id] + 1,
                )
                if components[left_id] is not components[right_id]:
                    merged = components[left_id] | components[right_id]
                    components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(components[doc_id]), link_counts[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def test_corpus_clusters_match_brute_force(spark, corpus):
    expected = brute_force_clusters(
        read_rows(corpus, "documents", "doc_id", "text"), 3, "0.9"
    )
    clusters = near_copy_classes(spark, corpus)
    assert clusters.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_rows(clusters, expected)


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(1, "0.7", False), (1, "0.7", True), (2, "0.5", False)],
)
def test_similarity_near_threshold_with_small_token_groups(
    frame, width, threshold, count_links
):
    rng = random.Random(width)
    letters = "abcdefghijklmnopqrstuv"[: 22 // width**2]
    texts = [" ".join(rng.choices(letters, k=rng.randrange(12))) for _ in range(400)]
    base_text = generate_text(rng, 30)
    texts += [
        replace_random_words(rng, base_text, rng.randrange(8)) for _ in range(150)
    ]
    texts += [make_numbered_words(start, start + 17) for start in range(0, 90, 3)]
    rows = list(zip(rng.sample(range(9999), len(texts)), texts, strict=True))
    clusters = cluster_near_duplicates(
        frame(rows, TEXT_SCHEMA),
        width,
        float(threshold),
        count_links=count_links,
        group_tokens=700,
    )
    assert_rows(
        clusters,
        [
            row[: 3 + count_links]
            for row in brute_force_clusters(rows, width, threshold)
        ],
    )


def test_large_cluster_avoids_all_pairs_comparison(frame, monkeypatch):
    rng, pair_counts = random.Random(1), []

    def spy_candidate_pairs(*args):
        pair_counts.append(candidate_pairs(*args).count())
        return candidate_pairs(*args)

    monkeypatch.setattr("tickflow.llm.similarity.candidate_pairs", spy_candidate_pairs)
    base_text = make_numbered_words(0, 200)
    rows = list(
        enumerate(
            [*(replace_random_words(rng, base_text, 2) for _ in range(3000)), base_text]
        )
    )
    clusters = cluster_near_duplicates(frame(rows, TEXT_SCHEMA), group_tokens=2000)
    assert_rows(clusters.groupBy("component_id").count(), [(0, 3001)])
    assert pair_counts[0] < 3000


def test_compares_long_texts_without_truncation(frame):
    rows = [
        (1, make_numbered_words(0, 900_004)),
        (2, make_numbered_words(100_000, 1_000_004)),
        (3, make_numbered_words(200_001, 1_100_005)),
    ]
    assert_rows(
        cluster_near_duplicates(frame(rows, TEXT_SCHEMA)),
        [(1, 900_000, 1), (2, 900_000, 1), (3, 900_000, 3)],
    )


def test_deduplication_keeps_one_row_per_cluster(frame):
    text = make_numbered_words(0, 13)
    at_threshold = make_numbered_words(1, 14)
    below_threshold = make_numbered_words(3, 16)
    expected = [
        (1, text),
        (3, below_threshold),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
        (6, "A b"),
    ]
    input_df = frame(
        [*expected, (1, text), (2, at_threshold), (2, at_threshold), (7, "a\nB ")],
        TEXT_SCHEMA,
    )
    documents = with_conflicting_columns(input_df, "component_id", "size", "digest")
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert_conflicting_columns_preserved(result)
    assert_rows(result.select("doc_id", "text"), expected)
