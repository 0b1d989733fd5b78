"""Data quality checks for invalid, missing and anomalous ticks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.arrays import median_of_sorted
from tickflow.functions.days import collect_distinct_days, in_days, with_date_parts
from tickflow.functions.rules import has_key, has_valid_price, has_valid_symbol_length
from tickflow.functions.times import (
    DAY_SECONDS,
    time_bucket_index,
    period_start,
    seconds_between,
    utc_date,
)
from tickflow.operators.joins import find_hot_keys, join_per_key
from tickflow.operators.merge import select_non_null_keys
from tickflow.operators.prices import tick_series, filter_valid_rows
from tickflow.operators.series import Series
from tickflow.schemas import POLL_SECONDS, TICK_COLUMNS, TICK_KEY

QUALITY_FLAGS = ("bad_symbol", "bad_price", "repeated_key")

_SLOTS_PER_DAY = DAY_SECONDS // POLL_SECONDS


def find_invalid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that fail at least one check, with a boolean column for each of the `QUALITY_FLAGS`.

    A symbol is invalid if it is null, empty, too long for the warehouse or padded with spaces. A price must be
    finite and positive. All rows with a duplicate key are flagged, including the first.
    """
    symbol = F.col("symbol")
    flagged = _with_duplicate_key_flag(ticks.select(*TICK_COLUMNS)).select(
        *TICK_COLUMNS,
        (
            symbol.isNull()
            | (symbol == "")
            | ~has_valid_symbol_length()
            | (F.trim(symbol) != symbol)
        ).alias("bad_symbol"),
        (~has_valid_price()).alias("bad_price"),
        "repeated_key",
    )
    return flagged.filter(F.greatest(*QUALITY_FLAGS))


def _with_duplicate_key_flag(ticks: DataFrame) -> DataFrame:
    """Flag duplicate keys with a window count (one scan, one shuffle), or a join if hot keys would skew the window."""
    if hot_keys := find_hot_keys(ticks, TICK_KEY):
        key_counts = (
            ticks.filter(has_key())
            .groupBy(*TICK_KEY)
            .count()
            .filter(F.col("count") > 1)
        )
        with_counts = join_per_key(ticks, key_counts, TICK_KEY, "left", hot_keys)
        return with_counts.withColumn("repeated_key", F.col("count").isNotNull())
    return ticks.withColumn(
        "repeated_key",
        has_key() & (F.count(F.lit(1)).over(Window.partitionBy(*TICK_KEY)) > 1),
    )


def compute_daily_totals(ticks: DataFrame) -> DataFrame:
    """Compute the `row_count` and earliest `timestamp` for each `tick_date`."""
    by_day = ticks.groupBy(utc_date("timestamp").alias("tick_date"))
    return by_day.agg(
        F.count(F.lit(1)).alias("row_count"), F.min("timestamp").alias("timestamp")
    )


def evaluate_daily_quality(
    totals: DataFrame, invalid_ticks: DataFrame, max_invalid_percent: int
) -> DataFrame:
    """Join the output of `compute_daily_totals` with daily counts of the rows from `find_invalid_ticks`.

    A day passes if its date is non-null and at most `max_invalid_percent` percent of its rows are invalid.
    """
    tick_date = utc_date("timestamp").alias("tick_date")
    counts = {f"{flag}_rows": F.count_if(flag) for flag in QUALITY_FLAGS} | {
        "flagged_rows": F.count(F.lit(1))
    }
    invalid_counts = invalid_ticks.groupBy(tick_date).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    within_threshold = (
        F.col("flagged_rows") * 100 <= F.col("row_count") * max_invalid_percent
    )
    return (
        join_per_key(
            totals.drop("timestamp"), invalid_counts, ["tick_date"], "left", hot=[]
        )
        .fillna(0, list(counts))
        .withColumn("passed", F.col("tick_date").isNotNull() & within_threshold)
    )


def with_prior_tick(
    batch: DataFrame, fact: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add `prior_timestamp` and `prior_price` from the symbol's latest valid fact tick before each row.

    This as-of join has unbounded lookback and uses a running maximum over the union of fact ticks and batch keys.
    On days without batch rows only the last tick can match, so the other rows are dropped before the shuffle.
    Any `extra_columns` are copied from the prior tick under their original names.
    """
    batch_keys = select_non_null_keys(batch)
    grain = F.when(
        in_days(collect_distinct_days(batch_keys)), F.col("timestamp")
    ).otherwise(period_start("timestamp", DAY_SECONDS))
    history = (
        with_date_parts(filter_valid_rows(fact))
        .groupBy(grain, "symbol")
        .agg(F.max(F.struct("timestamp", "price", *extra_columns)).alias("tick"))
        .select("symbol", "tick.timestamp", "tick", F.lit(True).alias("is_fact"))
    )
    combined = history.unionByName(
        batch_keys.distinct().withColumn("is_fact", F.lit(False)),
        allowMissingColumns=True,
    )
    prior_ticks = (
        Series(combined, ["symbol"], ["timestamp", "is_fact"])
        .with_bursts_of(batch_keys.unionByName(select_non_null_keys(fact)))
        .with_running(F.max, F.col("tick"), "tick")
        .filter(~F.col("is_fact"))
        .withColumns(
            {
                "prior_timestamp": F.col("tick.timestamp"),
                "prior_price": F.col("tick.price"),
            }
        )
        .select(
            *TICK_KEY,
            "prior_timestamp",
            "prior_price",
            *(f"tick.{name}" for name in extra_columns),
        )
    )
    return join_per_key(batch, prior_ticks, TICK_KEY, "left")


def flag_price_jumps(
    batch: DataFrame, fact: DataFrame, min_ratio: float = 0.9, max_ratio: float = 1.1
) -> DataFrame:
    """Return valid `batch` rows with their ratio to the prior fact price, flagging ratios that are out of bounds."""
    with_prior = with_prior_tick(filter_valid_rows(batch).select(*TICK_COLUMNS), fact)
    ratio = F.col("price") / F.col("prior_price")
    return with_prior.withColumns(
        {
            "price_ratio": ratio,
            "is_jump": F.coalesce(~ratio.between(min_ratio, max_ratio), F.lit(False)),
        }
    )


def detect_poll_gaps(fact: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Find gaps longer than 1.5 polling intervals between consecutive rows of a symbol.

    Such a gap cannot fit within one interval, so only each interval's first and last timestamps are needed.
    """
    intervals = (
        fact.filter(has_key())
        .groupBy("symbol", time_bucket_index("timestamp", poll_seconds))
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last_at"))
    )
    series = Series(intervals, ["symbol"], ["gap_end"])
    gaps = series.with_neighbours(lambda w: {"gap_start": F.lag("last_at").over(w)})
    gap_seconds = seconds_between("gap_start", "gap_end")
    return gaps.filter(gap_seconds > 1.5 * poll_seconds).select(
        "symbol",
        "gap_start",
        "gap_end",
        (F.floor(gap_seconds / poll_seconds + 0.5) - 1).alias("missed_polls"),
    )


def compute_daily_completeness(fact: DataFrame) -> DataFrame:
    """Compute the fraction of polling slots with a non-null price for every day in each symbol's date range.

    Each day's filled slots are stored in a bitset, so they can be counted in a single aggregation.
    """
    slot = F.pmod(
        time_bucket_index("timestamp", POLL_SECONDS), F.lit(_SLOTS_PER_DAY)
    ).cast("int")
    slot_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot") % 64)
    bitset_words = [
        F.bit_or(F.when(F.shiftright("slot", 6) == word, slot_mask))
        for word in range(-(-_SLOTS_PER_DAY // 64))
    ]
    daily_counts = (
        fact.filter(has_key() & F.col("price").isNotNull())
        .withColumn("slot", slot)
        .groupBy("symbol", utc_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum(F.bit_count(F.zeroifnull(word)) for word in bitset_words).alias(
                "slots"
            ),
        )
    )
    days_until_next = F.datediff(
        F.lead("date").over(Window.partitionBy("symbol").orderBy("date")), "date"
    )
    date_spans = daily_counts.withColumn("span", F.coalesce(days_until_next, F.lit(1)))
    has_rows = F.col("offset") == 0
    return (
        date_spans.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .select(
            "symbol",
            F.date_add("date", "offset").alias("tick_date"),
            F.when(has_rows, F.col("rows")).otherwise(0).alias("tick_count"),
            F.when(has_rows, F.col("slots")).otherwise(0).alias("filled_slots"),
        )
        .withColumn("completeness", F.col("filled_slots") / _SLOTS_PER_DAY)
    )


def detect_frozen_prices(fact: DataFrame, min_ticks: int = 6) -> DataFrame:
    """Find runs of at least `min_ticks` consecutive ticks with the same price for each symbol."""
    runs = tick_series(fact).runs("price", min_ticks)
    return runs.select(
        "symbol",
        F.col("first.timestamp").alias("first_at"),
        F.col("last.timestamp").alias("last_at"),
        "price",
        F.col("length").alias("tick_count"),
    )


def detect_price_spikes(
    fact: DataFrame,
    half_window: int = 5,
    min_ratio: float = 0.8,
    max_ratio: float = 1.2,
) -> DataFrame:
    """Find ticks whose ratio to the centred rolling median (`half_window` ticks on each side) is out of bounds."""
    ticks = tick_series(fact).with_neighbours(
        lambda w: {
            "nearby": F.collect_list("price").over(
                w.rowsBetween(-half_window, half_window)
            )
        },
        half_window,
    )
    # The median lies between the min and max, so pre-filtering on those leaves few arrays to sort.
    is_candidate = (F.col("price") / F.array_max("nearby") < min_ratio) | (
        F.col("price") / F.array_min("nearby") > max_ratio
    )
    return (
        ticks.filter((F.size("nearby") >= 3) & is_candidate)
        .withColumn("nearby", F.sort_array("nearby"))
        .select(
            "symbol",
            "timestamp",
            "price",
            median_of_sorted("nearby").alias("local_median"),
        )
        .withColumn("price_ratio", F.col("price") / F.col("local_median"))
        .filter(~F.col("price_ratio").between(min_ratio, max_ratio))
    )
