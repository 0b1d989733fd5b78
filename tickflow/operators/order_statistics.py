"""Exact medians and ranks, computed without sorting an entire large group in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.arrays import midpoint
from tickflow.operators.joins import find_hot_keys, is_hot_key, join_lookup
from tickflow.session import materialize


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = 10_000,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the exact median of `value_col` per group as `output_col`.

    Values must be finite. Nulls are ignored, and groups with only nulls are omitted.

    Spark's `median` holds all of a group's values in one task's memory. For each hot key, this first bounds the
    median with a quantile sketch: its rank error is at most 1/`accuracy`, so the quantiles at 0.5 +/- 3/`accuracy`
    enclose the median. Values outside the bounds are only counted, and just the few inside are sorted.
    """
    values_df = df.select(
        *keys, F.col(value_col).cast("double").alias("_value")
    ).filter(F.col("_value").isNotNull())
    hot = find_hot_keys(values_df, keys) if hot is None else hot
    if hot:
        margin = min(3 / accuracy, 0.5)
        bounds = F.percentile_approx(
            "_value", [0.5 - margin, 0.5 + margin], accuracy
        ).alias("_bracket")
        bounds_df = values_df.filter(is_hot_key(keys, hot)).groupBy(*keys).agg(bounds)
        bucketed_value = (
            F.when(F.col("_value") < F.col("_bracket")[0], -math.inf)
            .when(F.col("_value") > F.col("_bracket")[1], math.inf)
            .otherwise(F.col("_value"))
        )
        values_df = join_lookup(values_df, bounds_df, keys, "left").withColumn(
            "_value", bucketed_value
        )
    value_counts_df = values_df.groupBy(*keys, "_value").count()

    window = Window.partitionBy(*keys)
    cumulative_df = value_counts_df.withColumns(
        {
            "_through": F.sum("count").over(window.orderBy("_value")),
            "_total": F.sum("count").over(window),
        }
    )
    lower_median = F.min(
        F.when(2 * F.col("_through") >= F.col("_total"), F.col("_value"))
    )
    upper_median = F.min(
        F.when(2 * F.col("_through") > F.col("_total"), F.col("_value"))
    )
    return cumulative_df.groupBy(*keys).agg(
        midpoint(lower_median, upper_median).alias(output_col)
    )


def with_global_rank(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global rank, computed in parallel per range partition. `order_cols` must form a unique key."""
    # Range boundaries are sampled, so materialize once to give both uses below the same partition assignment.
    ranges_df = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    partition_sizes = dict(ranges_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    local_rank = (
        F.row_number()
        .over(Window.partitionBy("_range").orderBy(*order_cols))
        .cast("long")
        - 1
    )
    return ranges_df.withColumn(
        output_col, F.get(F.lit(list(offsets)), "_range") + local_rank
    ).drop("_range")
