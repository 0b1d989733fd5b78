"""Test salted joins, prefix sums and connected components for correctness and skew handling.

The skewed input has a hot key that holds a third of the rows.
"""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from tests.support import assert_rows, rows_of
from tickflow.llm.arrays import stable_argsort
from tickflow.llm.components import find_connected_components
from tickflow.llm.frames import salted_join
from tickflow.llm.prefix_sums import hash_range, with_prefix_sum
from tickflow.llm.words import WordBatch

NUM_ROWS = 30_000


def skewed(spark):
    return spark.range(NUM_ROWS).withColumn(
        "group", F.when(F.col("id") % 3 > 0, F.col("id") % 1000).otherwise(7)
    )


def max_partition_rows(df) -> int:
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id())
        .agg(F.count(df.columns[-1]))
        .collect()
    )


def test_salted_join_distributes_hot_key(spark, as_if_large):
    lookup_df = spark.range(1000).select(
        F.col("id").cast("int").alias("group"), (F.col("id") * 2).alias("salt")
    )
    joined_df = salted_join(skewed(spark), lookup_df, "group", "id")
    assert_rows(
        joined_df.select("id", "salt"),
        [(row_id, 2 * group) for row_id, group in rows_of(skewed(spark))],
    )
    assert max_partition_rows(joined_df) < NUM_ROWS / 4


def test_salted_join_distributes_duplicate_rows(spark, as_if_large):
    df = spark.range(NUM_ROWS, numPartitions=32).select(
        (F.col("id") / NUM_ROWS).cast("long").alias("group")
    )
    joined_df = salted_join(
        df, spark.range(10).selectExpr("id AS group", "id AS value"), "group", "group"
    )
    assert (
        joined_df.count() == NUM_ROWS and max_partition_rows(joined_df) < NUM_ROWS * 0.6
    )


def test_salted_join_allows_column_pruning(spark, tmp_path, as_if_large):
    skewed(spark).withColumn("long_text", F.lit("x")).write.parquet(
        str(tmp_path / "rows")
    )
    joined_df = salted_join(
        spark.read.parquet(str(tmp_path / "rows")),
        spark.range(9).toDF("group"),
        "group",
        "id",
    )
    assert (
        "long_text"
        not in joined_df.select("id")._jdf.queryExecution().executedPlan().toString()
    )


def test_prefix_sum_spans_all_ranges_of_skewed_null_group(spark, as_if_large):
    key = F.xxhash64("id")
    df = skewed(spark).withColumn("group", F.nullif("group", F.lit(7)))
    df = df.withColumns({"key": key, "range": hash_range(spark, key)})
    result_df = with_prefix_sum(
        df, "before", "id", within=["group"], ranges=["range"], order=["key"]
    )
    ids, sums = zip(
        *rows_of(
            result_df.filter("group IS NULL").orderBy("key").select("id", "before")
        ),
        strict=True,
    )
    assert list(sums) == [0, *accumulate(ids)][:-1]
    assert max_partition_rows(result_df) < NUM_ROWS / 4


def test_connected_components_of_long_chain_and_large_star(frame):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2600)),
        (7000, 7000),
        (None, 1),
    ]
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 2000) for node in [*range(2001, 2600), 5000]]
    assert_rows(
        find_connected_components(frame(edges, "node BIGINT, other BIGINT")), expected
    )


@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.text("ab \n\x00é", max_size=30)
        | st.text()
    )
)
def test_word_hashes_match_only_for_equal_words(texts):
    batch = WordBatch([(text or "").encode() for text in texts])
    expected = [split_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert batch.counts.tolist() == [len(words) for words in expected]
    assert (
        len(set(zip(all_words, batch.hashes, strict=True)))
        == len(set(all_words))
        == len(set(batch.hashes))
    )


@pytest.mark.parametrize("scale", [1, 2**59])
def test_argsort_is_stable_for_small_and_large_keys(scale):
    keys = np.random.default_rng(1).integers(0, 9, 500) * scale
    assert stable_argsort(keys).tolist() == sorted(range(500), key=keys.__getitem__)
