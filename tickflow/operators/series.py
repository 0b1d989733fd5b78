"""Skew-resistant window operations on time series that never process a whole series in one task.

One symbol, feed or job may hold a large share of all rows, so `Window.partitionBy(key)` over its rows would not
scale. Instead, each series is split into time slices that are processed in parallel. Only a few boundary rows per
slice go through a window partitioned by key, so its size depends on the time range rather than the row count.

Slices are one hour wide unless `spark.tickflow.sliceSeconds` is set. A burst (a slice in which one series has very
many rows) is split into one-second slices, each with at most a million distinct timestamps. If timestamps can tie,
bursts are also split at range boundaries sampled from the full sort key. Results are exact for any boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.arrays import count_at_most
from tickflow.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    add_seconds,
    time_bucket_index,
    period_start,
)
from tickflow.operators.sampling import sample_range_boundaries, find_frequent_values

SLICE_SETTING = "spark.tickflow.sliceSeconds"

_BURST_ROWS = 50_000
_SLICE = "_slice"

# The function that merges the partial aggregates of each statistic.
_MERGE_FUNCTIONS = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Series:
    """A view of `rows` as one time series per value of `keys`.

    `order` must start with a non-null timestamp column and be unique within a series. `bursts` holds (key hash,
    slice index) pairs. `cuts` holds sorted range boundaries on `order`, with the timestamp in microseconds.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    bursts: Sequence[tuple[int, int]] = ()
    cuts: Sequence[tuple] = ()

    def with_bursts_of(self, source: DataFrame) -> "Series":
        """Return a copy with the bursts detected by sampling `source`, an upstream DataFrame that is cheap to scan.

        Not needed for a series with at most one row per period, which has no bursts.
        """
        slice_key = [F.xxhash64(*self.keys), time_bucket_index(self._time, self._width)]
        has_tiebreakers = len(self.order) > 1 and set(self.order) <= set(source.columns)
        positions = source.select(
            *self.keys, *(self.order if has_tiebreakers else [self._time])
        ).dropna()
        series = replace(
            self,
            bursts=find_frequent_values(
                positions, slice_key, _BURST_ROWS, distinct=True
            ),
        )
        if series.bursts and has_tiebreakers:
            return replace(
                series,
                cuts=sample_range_boundaries(
                    positions.filter(series._in_burst()).select(*self._position())
                ),
            )
        return series

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        reach: int = 1,
    ) -> DataFrame:
        """Add new columns from `build_columns`, whose window expressions may lag or lead by at most `reach` rows.

        Interior rows are computed within their slice. Boundary rows are computed in a series-wide window that
        contains only those rows and their neighbours.
        """
        slice_window = self._in_slice()
        series_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        flagged = self._sliced().withColumns(
            {
                "_at_border": _is_near_slice_boundary(slice_window, reach),
                "_in_reach": _is_near_slice_boundary(slice_window, 2 * reach),
            }
        )
        interior_rows = flagged.withColumns(build_columns(slice_window)).filter(
            ~F.col("_at_border")
        )
        boundary_rows = (
            flagged.filter("_in_reach")
            .withColumns(build_columns(series_window))
            .filter("_at_border")
        )
        return interior_rows.unionByName(boundary_rows).drop(
            _SLICE, "_at_border", "_in_reach"
        )

    def with_running(
        self, agg_func: Callable[[str], Column], value: Column, name: str
    ) -> DataFrame:
        """Add column `name` with the running `F.max`, `F.min` or `F.sum` of `value`, including the current row.

        Each slice gets a carry-over row with the aggregate of earlier slices. Its timestamp is null so it sorts first.
        """
        sliced = self._sliced().withColumn(name, value)
        preceding_window = _preceding_frame(
            Window.partitionBy(*self.keys).orderBy(_SLICE)
        )
        slice_aggregates = sliced.groupBy(_SLICE, *self.keys).agg(
            agg_func(name).alias(name)
        )
        carry_over_rows = slice_aggregates.withColumn(
            name, agg_func(name).over(preceding_window)
        )
        return (
            sliced.unionByName(carry_over_rows, allowMissingColumns=True)
            .withColumn(name, agg_func(name).over(_cumulative_frame(self._in_slice())))
            .filter(F.col(self._time).isNotNull())
            .drop(_SLICE)
        )

    def runs(self, label: str, min_length: int, **sum_columns: Column) -> DataFrame:
        """Return one row per maximal run of at least `min_length` consecutive rows with the same `label`.

        Each row has the keys, the label, the run's `length`, the sum of each of `sum_columns`, and three structs of
        the `order` columns: the `first` row, the `last` row and the `following` row (null at the end of the series).
        """
        sum_exprs = {"length": F.lit(1), **sum_columns}
        sort_key = F.struct(*self.order)
        slice_window = self._in_slice()
        row_segments = self._sliced().withColumns(
            {
                "first": sort_key,
                "last": sort_key,
                "following": F.lead(sort_key).over(slice_window),
                "_starts_run": _differs_from_neighbour(label, F.lag, slice_window),
                "_ends_run": _differs_from_neighbour(label, F.lead, slice_window),
                "_at_border": _is_near_slice_boundary(slice_window, 1),
                **sum_exprs,
            }
        )
        if min_length > 1:
            row_segments = row_segments.filter(
                F.col("_at_border") | ~(F.col("_starts_run") & F.col("_ends_run"))
            )
        segments = _merge_run_segments(
            row_segments, slice_window, [_SLICE, *self.keys, label], sum_exprs
        )

        # Merge boundary segments across the series. Two segments in the same slice always belong to different runs.
        merge_window = Window.partitionBy(*self.keys, "_inside").orderBy("first")
        segments = segments.withColumn(
            "_inside", F.when(~F.col("_at_border"), F.col(_SLICE))
        ).withColumns(
            {
                "following": F.coalesce(
                    "following", F.lead("first").over(merge_window)
                ),
                "_starts_run": _differs_from_neighbour(label, F.lag, merge_window)
                | ~_differs_from_neighbour(_SLICE, F.lag, merge_window),
            }
        )
        merged_runs = _merge_run_segments(
            segments, merge_window, [*self.keys, "_inside", label], sum_exprs
        )
        return merged_runs.filter(F.col("length") >= min_length).drop(
            "_inside", "_at_border"
        )

    def trailing_statistics(self, value_column: str, seconds: int) -> DataFrame:
        """Add the `count`, `sum`, `min` and `max` of the non-null `value_column` over a trailing window of `seconds`.

        The window includes the current row and excludes rows exactly `seconds` older. Timestamps must be unique.
        """
        width = math.gcd(self._width, seconds)
        row_stats = {
            name: F.lit(1) if name == "count" else F.col(value_column)
            for name in _MERGE_FUNCTIONS
        }
        if not self.bursts:
            return self._trailing(
                self.rows, row_stats, seconds, [width], _cumulative_frame
            )
        has_burst = F.xxhash64(*self.keys).isin(
            [key_hash for key_hash, _ in self.bursts]
        )
        non_burst_stats = self._trailing(
            self.rows.filter(~has_burst), row_stats, seconds, [width], _cumulative_frame
        )
        return non_burst_stats.unionByName(
            self._trailing(
                self.rows.filter(has_burst),
                row_stats,
                seconds,
                [1, width],
                _cumulative_frame,
            )
        )

    def _trailing(
        self,
        df: DataFrame,
        row_stats: Mapping[str, Column],
        seconds: int,
        widths: Sequence[int],
        prefix_frame: Callable[[WindowSpec], WindowSpec],
    ) -> DataFrame:
        """Aggregate `row_stats` over each row's trailing window.

        A sliding frame would re-aggregate the whole window for every row. Instead, the window is split into three
        parts that each take linear time: a suffix of the slice `seconds` earlier, the full slices in between, and a
        prefix of the current slice. To compute the suffix, each row is duplicated and shifted forward by `seconds`.
        Nothing is subtracted, so an outlier cannot cause precision loss in other windows.
        """
        time_column = self._time
        is_shifted = F.col("_is_echo")
        slice_window = Window.partitionBy(_SLICE, *self.keys)
        suffix_window = _cumulative_frame(
            slice_window.orderBy(F.desc(time_column), is_shifted)
        )
        prefix_window = prefix_frame(slice_window.orderBy(time_column))
        suffix_stats = {
            f"_end_{name}": agg_func(F.when(is_shifted, row_stats[name])).over(
                suffix_window
            )
            for name, agg_func in _MERGE_FUNCTIONS.items()
        }
        prefix_stats = {
            f"_start_{name}": agg_func(row_stats[name]).over(prefix_window)
            for name, agg_func in _MERGE_FUNCTIONS.items()
        }
        partial_columns = {
            name: [f"_end_{name}", f"_whole_{name}", f"_start_{name}"]
            for name in _MERGE_FUNCTIONS
        }
        return (
            df.withColumn("_is_echo", F.explode(F.lit([False, True])))
            .withColumn(
                time_column,
                add_seconds(time_column, F.when(is_shifted, seconds).otherwise(0)),
            )
            .withColumn(_SLICE, period_start(time_column, widths[0]))
            .withColumns(suffix_stats)
            .filter(~is_shifted)
            .withColumns(prefix_stats)
            .join(
                self._whole_slices(df, row_stats, seconds, widths),
                [_SLICE, *self.keys],
                "left",
            )
            .select(
                *(name for name in df.columns if name not in _MERGE_FUNCTIONS),
                sum(map(F.zeroifnull, partial_columns["count"])).alias("count"),
                sum(map(F.zeroifnull, partial_columns["sum"])).alias("sum"),
                F.least(*partial_columns["min"]).alias("min"),
                F.greatest(*partial_columns["max"]).alias("max"),
            )
        )

    def _whole_slices(
        self,
        df: DataFrame,
        row_stats: Mapping[str, Column],
        seconds: int,
        widths: Sequence[int],
    ) -> DataFrame:
        """For each slice, aggregate the earlier slices that are fully inside the trailing window of all its rows."""
        width, *coarser_widths = widths
        slice_stats = df.groupBy(
            *self.keys, period_start(self._time, width).alias(self._time)
        ).agg(
            *(
                agg_func(row_stats[name]).alias(name)
                for name, agg_func in _MERGE_FUNCTIONS.items()
            )
        )
        if coarser_widths:
            # There are too many slices at this width for a sliding frame, so recurse with one row per slice.
            window_stats = self._trailing(
                slice_stats,
                {name: F.col(name) for name in _MERGE_FUNCTIONS},
                seconds,
                coarser_widths,
                _preceding_frame,
            )
        else:
            series_window = Window.partitionBy(*self.keys).orderBy(
                F.unix_micros(self._time)
            )
            frame = series_window.rangeBetween(1 - seconds * MICROS_PER_SECOND, -1)
            window_stats = slice_stats.withColumns(
                {
                    name: agg_func(name).over(frame)
                    for name, agg_func in _MERGE_FUNCTIONS.items()
                }
            )
        return window_stats.withColumnsRenamed(
            {self._time: _SLICE} | {name: f"_whole_{name}" for name in _MERGE_FUNCTIONS}
        )

    @property
    def _time(self) -> str:
        return self.order[0]

    @property
    def _width(self) -> int:
        return int(self.rows.sparkSession.conf.get(SLICE_SETTING, str(HOUR_SECONDS)))

    def _position(self) -> list[Column]:
        return [F.unix_micros(self._time), *map(F.col, self.order[1:])]

    def _in_burst(self) -> Column:
        slice_hash = F.xxhash64(*self.keys).bitwiseXOR(
            time_bucket_index(self._time, self._width)
        )
        return slice_hash.isin(
            [key_hash ^ slice_index for key_hash, slice_index in self.bursts]
        )

    def _sliced(self) -> DataFrame:
        """Add a slice ID derived from the slice's start second and the number of range boundaries up to it."""
        ids_per_second = len(self.cuts) + 1
        burst_slice_id = time_bucket_index(
            self._time, 1
        ) * ids_per_second + count_at_most(self.cuts, self._position())
        regular_slice_id = (
            time_bucket_index(self._time, self._width) * self._width * ids_per_second
        )
        return self.rows.withColumn(
            _SLICE, F.when(self._in_burst(), burst_slice_id).otherwise(regular_slice_id)
        )

    def _in_slice(self) -> WindowSpec:
        """Return the per-slice window. The slice ID leads because Spark sorts fastest on a high-cardinality prefix."""
        return Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_near_slice_boundary(window: WindowSpec, distance: int) -> Column:
    """Return whether a row is among the first or last `distance` rows of its slice."""
    return (
        F.lag(_SLICE, distance).over(window).isNull()
        | F.lead(_SLICE, distance).over(window).isNull()
    )


def _differs_from_neighbour(
    column: str, offset_func: Callable[[str], Column], window: WindowSpec
) -> Column:
    return ~F.col(column).eqNullSafe(offset_func(column).over(window))


def _merge_run_segments(
    segments: DataFrame,
    window: WindowSpec,
    group_columns: Sequence[str],
    sum_exprs: Mapping,
) -> DataFrame:
    """Merge each segment flagged `_starts_run` with the unflagged segments that follow it."""
    return (
        segments.withColumn(
            "_run", F.count_if("_starts_run").over(_cumulative_frame(window))
        )
        .groupBy(*group_columns, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "last").alias("following"),
            F.max("_at_border").alias("_at_border"),
            *(F.sum(name).alias(name) for name in sum_exprs),
        )
        .drop("_run")
    )
