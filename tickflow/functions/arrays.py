"""Column expressions for small arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` for `withColumn` so that downstream filters reuse it instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the expressions it references, regardless of cost. It
    cannot do that with generator output, so this explodes a single-element array.
    """
    return F.explode(F.array(value))


def median_of_sorted(array_column: str) -> Column:
    """Return the median of a sorted array, or null if it is empty. Even sizes average the two middle values."""
    size = F.size(array_column)
    return midpoint(
        F.get(array_column, F.shiftright(size - 1, 1)),
        F.get(array_column, F.shiftright(size, 1)),
    )


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the mean of two doubles, even if their sum would overflow."""
    return F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)


def count_at_most(
    sorted_tuples: Sequence[tuple], key_columns: Sequence[Column]
) -> Column:
    """Count the sorted tuples that are less than or equal to `key_columns`, using binary search."""
    if not sorted_tuples:
        return F.lit(0)
    # Catalyst constant-folds these arrays. `arrays_zip` is not folded and would be re-evaluated at every step.
    field_arrays = [F.lit(list(column)) for column in zip(*sorted_tuples, strict=True)]
    search_key = F.struct(
        *(column.alias(str(i)) for i, column in enumerate(key_columns))
    )
    steps = F.lit(
        [1 << power for power in reversed(range(len(sorted_tuples).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        next_count = count + step
        probe_key = F.struct(
            *(
                F.get(array, next_count - 1).alias(str(i))
                for i, array in enumerate(field_arrays)
            )
        )
        return F.when(
            (next_count <= len(sorted_tuples)) & (probe_key <= search_key), next_count
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
