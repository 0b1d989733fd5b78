"""Sample-based skew detection. The results only affect partitioning and never cause rows to be dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import get_shuffle_partitions

_SAMPLED_SHARE = 0.001
_SAMPLED_SHARE_FOR_CUTS = 0.01
# A value cannot overload a task if its row count is below the average rows per task divided by this factor.
_SPLITS_PER_TASK = 32


def find_frequent_values(
    df: DataFrame, columns: Sequence[Column], min_rows: int, distinct: bool = False
) -> list[tuple]:
    """Return the most frequent values of `columns` with an estimated row count of at least `min_rows`.

    The result size is capped at a multiple of the shuffle partition count, since rarer values cannot overload a
    task. With `distinct`, the sample is deduplicated before counting.
    """
    sample = df.sample(_SAMPLED_SHARE, seed=0)
    counts = (sample.distinct() if distinct else sample).groupBy(*columns).count()
    candidates = counts.filter(F.col("count") >= min_rows * _SAMPLED_SHARE)
    # At most n values can each account for 1/n of the rows, so the top n includes all of them.
    return [row[:-1] for row in candidates.orderBy(F.desc("count")).take(_parts(df))]


def sample_range_boundaries(df: DataFrame) -> list[tuple]:
    """Sample sorted, distinct boundaries that split `df` into ranges much smaller than an average shuffle partition."""
    sample = df.sample(_SAMPLED_SHARE_FOR_CUTS, seed=0).distinct()
    return sorted(map(tuple, sample.orderBy(F.xxhash64(*df.columns)).take(_parts(df))))


def _parts(df: DataFrame) -> int:
    return _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
