"""Tests for Census partitioning.

Relay shuffles keep rows densely packed at scale, and duplicates do not cause oversized blocks. Neither affects results.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of
from tickflow.llm import census
from tickflow.llm.queries import (
    language_model_scores,
    read_corpus_table,
    repeated_passages,
)
from tickflow.llm.repeats import remove_repeats


@pytest.mark.parametrize("query", [language_model_scores, repeated_passages])
def test_relay_shuffle_matches_direct_shuffle(
    spark, awkward_corpus, monkeypatch, settings_changed, query
):
    direct_rows = rows_of(query(spark, awkward_corpus))
    monkeypatch.setattr(census, "DIRECT_RANGES", 2)
    with settings_changed({"spark.sql.shuffle.partitions": "19"}):
        assert (
            census.Census.sized_for(
                read_corpus_table(spark, awkward_corpus, "documents")
            ).relay_bits
            == 2
        )
        assert_rows(query(spark, awkward_corpus), direct_rows, tolerance=1e-12)


def test_shuffle_fan_out_is_bounded_for_millions_of_blocks(frame):
    layout = census.Census.sized_for(
        frame([("x" * 25_000_000,)], "text STRING"), block_bytes=1
    )
    assert layout.blocks > 25_000_000
    assert (
        1 << max(layout.relay_bits, layout.range_bits - layout.relay_bits)
        <= census.DIRECT_RANGES
    )


def test_small_lookup_against_large_corpus_uses_one_batch_and_all_ranges(frame):
    small = census.Census(256, 8, text_bytes=1 << 30)
    large = census.Census(16_384, 14, 7, text_bytes=64 << 30)
    layout = small.asking(large)
    df = frame([], "block INT")
    assert (layout.blocks, layout.range_bits, layout.relay_bits) == (
        256,
        14,
        7,
    ) and large.asking(small) == large
    assert len(layout.portions(df, 4 << 30)) == 1 < len(small.portions(df, 4 << 30))


def test_duplicate_rows_are_distributed_across_blocks_and_all_counted(spark):
    documents_df = spark.range(3000).selectExpr(
        "IF(id % 3 > 0, id, 0) AS doc_id", "repeat('x', 100) AS text"
    )

    def build_lookup_request(block):
        keys, counts = np.unique(block["doc_id"].to_numpy(), return_counts=True)
        columns = {"doc_id": keys, "in_block": counts}
        return census.LookupRequest(
            keys.view(np.uint64),
            counts,
            lambda totals: pa.table({**columns, "total": totals}),
        )

    def sum_counts(key_groups, counts, _):
        return key_groups.sums(counts)

    layout = census.Census.sized_for(documents_df, block_bytes=40_000)
    schema = "doc_id long, in_block long, total long"
    rows = rows_of(
        layout.compare(
            documents_df,
            build_lookup_request,
            sum_counts,
            schema,
            note_type=np.int64,
            answer_type=np.int64,
        )
    )
    assert sum(row[1] for row in rows) == 3000 and max(row[1] for row in rows) < 200
    assert all(total == (1 if doc_id else 1000) for doc_id, _, total in rows)


def test_remove_repeats_is_consistent_for_duplicate_rows_spanning_blocks(spark):
    passage, suffix = (
        " ".join(map(str, numbers)) for numbers in (range(100), range(1000, 3000))
    )
    text_col = F.when(F.col("id") > 0, f"{passage}|{suffix}").otherwise(passage)
    documents_df = spark.range(501).select(
        F.least("id", F.lit(1)).alias("doc_id"), text_col.alias("text")
    )
    assert census.Census.sized_for(documents_df).heavy_repeats
    counts_df = (
        remove_repeats(documents_df)
        .groupBy("doc_id", F.col("kept_bytes").cast("string"))
        .count()
    )
    assert_rows(counts_df, [(0, passage, 1), (1, f"|{suffix}", 500)])
