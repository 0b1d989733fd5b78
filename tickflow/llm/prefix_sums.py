"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.frames import unique_column_name
from tickflow.session import get_shuffle_partitions

_RANGES_PER_TASK = 4


def hash_range(spark: SparkSession, key: Column | str, n_groups: int = 1) -> Column:
    """Bucket a 64-bit hash into equal-width ranges. Range ids preserve the sort order of the hashes.

    There are a few ranges per task. For `n_groups` groups of similar size, that total is split across the groups.
    """
    return F.shiftright(
        key,
        64
        - max(
            _RANGES_PER_TASK * get_shuffle_partitions(spark) // n_groups - 1, 1
        ).bit_length(),
    )


def range_totals(
    df: DataFrame, value_col: str, within: Sequence[str], ranges: Sequence[str]
) -> DataFrame:
    """Sum `value_col` per group and range, keeping the column name."""
    return df.groupBy(*within, *ranges).agg(F.sum(value_col).alias(value_col))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    *,
    within: Sequence[str] = (),
    ranges: Sequence[str],
    order: Sequence[str],
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of `value_col` for each `within` group, ordered by `ranges`, then `order`.

    Rows are only sorted within a range. Each range's starting offset comes from `range_totals` (one row per range),
    which requires a second pass over `df` unless passed in as `totals`. Extra columns in `totals` are joined onto
    the rows of their range. Nulls form a group like any other value.
    """
    join_key_col = unique_column_name("cell", df)
    offset_col = unique_column_name("offset", df)
    totals = range_totals(df, value_col, within, ranges) if totals is None else totals

    def exclusive_sum(
        partition_by: Sequence[Column | str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    join_key = F.struct(*within, *ranges)
    offsets = totals.withColumns(
        {join_key_col: join_key, offset_col: exclusive_sum(within, ranges)}
    ).drop(*within, *ranges, value_col)
    joined = df.withColumn(join_key_col, join_key).join(offsets, join_key_col)
    return joined.withColumn(
        output_col, F.col(offset_col) + exclusive_sum([join_key_col], order)
    ).drop(join_key_col, offset_col)
