"""Tests for binary search over sorted constant tuples."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from tickflow.functions.arrays import count_at_most


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 21])
def test_count_at_most_matches_bisect_right(frame, size):
    sorted_tuples = sorted((i % 5, i % 3) for i in range(size))
    pairs = [(first, second) for first in range(-1, 6) for second in range(-1, 4)]
    input_df = frame(pairs, "first BIGINT, second INT")
    result = input_df.withColumn(
        "count", count_at_most(sorted_tuples, [F.col("first"), F.col("second")])
    )
    assert_rows(result, [(*pair, bisect_right(sorted_tuples, pair)) for pair in pairs])


def test_count_at_most_avoids_per_row_array_allocation(spark):
    result = spark.range(1).select(
        count_at_most([(1, 2), (3, 4)], [F.col("id"), F.col("id")]).alias("count")
    )
    assert "array" not in result._jdf.queryExecution().optimizedPlan().toString()
