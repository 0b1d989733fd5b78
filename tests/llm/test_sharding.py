"""Shards are balanced, slots are contiguous, and linked documents are colocated."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows_of
from tickflow.llm.queries import balanced_shards
from tickflow.llm.sharding import assign_shards, link_exact_duplicates, stored_size

LINK_SCHEMA = "doc_id BIGINT, other_id BIGINT"


def compute_shard_sizes(assignments: list[tuple], num_shards: int) -> list[int]:
    """Return each shard's total size from (size, shard, slot) rows, asserting that slots are contiguous from 0."""
    assert all(0 <= shard < num_shards for _, shard, _ in assignments)
    for shard_id in range(num_shards):
        slots = sorted(slot for _, shard, slot in assignments if shard == shard_id)
        assert slots == list(range(len(slots)))
    return [
        sum(size for size, shard, _ in assignments if shard == shard_id)
        for shard_id in range(num_shards)
    ]


def test_assigns_every_document_a_slot_in_a_balanced_shard(spark, corpus):
    contents = {
        doc_id: (text or "").encode()
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    }
    rows = rows_of(balanced_shards(spark, corpus))
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes", None)
        for doc_id, content in contents.items()
    ]
    assert sorted((*row[:4], row[6]) for row in rows) == sorted(expected)
    shard_sizes = compute_shard_sizes([(row[1], row[4], row[5]) for row in rows], 8)
    assert max(shard_sizes) <= 1.01 * sum(shard_sizes) / 8 + max(
        (row[1] for row in rows), default=0
    )
    if corpus.endswith("sf0.01"):
        assert max(shard_sizes) < 1.02 * min(shard_sizes)
        assert len({(contents[row[0]], row[4]) for row in rows}) == len(
            set(contents.values())
        )


def test_colocates_communities_within_shard_capacity(spark, frame):
    rng = random.Random(1)
    links = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(5)
    ]
    documents = spark.range(800).toDF("doc_id")
    assignments = assign_shards(
        documents, frame(links, LINK_SCHEMA), F.lit(1), shards=4, slack=0.05, rounds=6
    )
    rows = rows_of(assignments)
    shard_by_doc = {doc_id: shard for doc_id, _, shard, _ in rows}
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.15 * len(links)
    assert max(compute_shard_sizes([row[1:] for row in rows], 4)) <= 210


def test_splits_oversized_group_deterministically(spark):
    text = F.when(F.col("id") % 3 == 0, "copy!").otherwise(
        F.format_string("%05d", "id")
    )
    documents = spark.range(6000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    rows = rows_of(
        assign_shards(documents, link_exact_duplicates(documents), stored_size("text"))
    )
    shard_sizes = compute_shard_sizes([row[2:] for row in rows], 8)
    assert max(shard_sizes) <= 1.02 * min(shard_sizes)
    assert (
        max(Counter(shard for _, text, _, shard, _ in rows if text == "copy!").values())
        > 740
    )
    shuffled = documents.repartition(5)
    assert_rows(
        assign_shards(shuffled, link_exact_duplicates(shuffled), stored_size("text")),
        rows,
    )


def test_colocates_duplicate_pairs_despite_oversized_group(spark):
    text = F.when(F.col("id") >= 60_000, "copy!").otherwise(
        F.format_string("%05d", F.col("id") % 30_000)
    )
    documents = spark.range(120_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    links = link_exact_duplicates(documents.filter("doc_id < 90000"))
    assignments = assign_shards(documents, links, stored_size("text"))
    rows = rows_of(assignments.select("text", "size", "shard", "slot"))
    assert (
        len({(text, shard) for text, _, shard, _ in rows if text != "copy!"}) == 30_000
    )
    shard_sizes = compute_shard_sizes([row[1:] for row in rows], 8)
    assert max(shard_sizes) <= 1.01 * sum(shard_sizes) / 8


def test_warns_when_round_limit_is_reached_before_convergence(spark, frame):
    with pytest.warns(UserWarning, match="rounds=0 with 1 links still cut"):
        assign_shards(
            spark.range(2).toDF("doc_id"),
            frame([(0, 1)], LINK_SCHEMA),
            F.lit(1),
            shards=2,
            slack=1,
            rounds=0,
        )


def test_handles_nulls_duplicates_and_invalid_links(frame):
    rows = [(1, "a"), (1, "a"), (1, "bb"), (None, "a"), (None, None), (2, ""), (3, "c")]
    links = frame([(1, 1), (1, None), (2, 99), (2, 3), (3, 2), (2, 3)], LINK_SCHEMA)
    documents = with_conflicting_columns(
        frame(rows, TEXT_SCHEMA), "size", "shard", "slot"
    )
    assignments = assign_shards(documents, links, F.length("text"), shards=2)
    assert_conflicting_columns_preserved(assignments)
    assert_rows(assignments.select("doc_id", "text"), rows)
    compute_shard_sizes(rows_of(assignments.select("size", "shard", "slot")), 2)
    shards_by_doc = defaultdict(set)
    for doc_id, shard in rows_of(assignments.select("doc_id", "shard")):
        shards_by_doc[doc_id].add(shard)
    assert len(shards_by_doc[1]) == 1


@pytest.mark.parametrize("hot_id", [7, None])
def test_shards_stay_balanced_with_skewed_doc_id(frame, hot_id):
    rows = [(i, f"{i:05}") if i % 3 else (hot_id, "copy!") for i in range(9000)]
    documents = with_conflicting_columns(
        frame(rows, TEXT_SCHEMA), "content", "part", "one"
    )
    assignments = assign_shards(documents, frame([], LINK_SCHEMA), stored_size("text"))
    assert_conflicting_columns_preserved(assignments)
    assert_rows(assignments.select("doc_id", "text"), rows)
    shard_sizes = compute_shard_sizes(
        rows_of(assignments.select("size", "shard", "slot")), 8
    )
    assert max(shard_sizes) <= 1.02 * min(shard_sizes)
