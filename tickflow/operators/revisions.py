"""Reconstruct each tick's price history, which upserts overwrite."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.functions.rules import has_key
from tickflow.operators.joins import find_hot_keys, is_hot_key
from tickflow.operators.series import Series
from tickflow.schemas import TICK_KEY
from tickflow.session import materialize


def build_price_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each non-null key, with `version`, `valid_from` and `valid_to`.

    Ties on `written_at` resolve to the highest price. Rewriting an unchanged price does not create a new version.
    """
    keyed_versions = versions.filter(has_key())
    writes = keyed_versions.groupBy(*TICK_KEY, "written_at").agg(
        F.max("price").alias("price")
    )
    hot_keys = find_hot_keys(keyed_versions, TICK_KEY)
    revisions = _build_short_histories(writes.filter(~is_hot_key(TICK_KEY, hot_keys)))
    if hot_keys:
        hot_key_writes = Series(
            writes.filter(is_hot_key(TICK_KEY, hot_keys)), TICK_KEY, ["written_at"]
        ).with_bursts_of(keyed_versions)
        revisions = revisions.unionByName(_build_long_histories(hot_key_writes))
    return revisions.select(
        *TICK_KEY,
        F.col("version").cast("int"),
        "price",
        F.col("written_at").alias("valid_from"),
        "valid_to"
    )


def _price_changed(history: WindowSpec) -> dict[str, Column]:
    return {"changed": ~F.col("price").eqNullSafe(F.lag("price").over(history))}


def _valid_to(history: WindowSpec) -> dict[str, Column]:
    return {"valid_to": F.lead("written_at").over(history)}


def _build_short_histories(writes: DataFrame) -> DataFrame:
    """Build price histories for non-hot keys with a single window.

    Nearly all keys are written once or twice, so this is much cheaper than slicing them with `Series`.
    """
    history = Window.partitionBy("timestamp", "symbol").orderBy("written_at")
    changes = writes.withColumns(_price_changed(history)).filter("changed")
    return changes.withColumns(
        {"version": F.row_number().over(history), **_valid_to(history)}
    )


def _build_long_histories(writes: Series) -> DataFrame:
    changes = materialize(
        writes.with_neighbours(_price_changed).filter("changed"), "price-changes"
    )
    versioned_changes = replace(writes, rows=changes).with_running(
        F.sum, F.lit(1), "version"
    )
    return replace(writes, rows=versioned_changes).with_neighbours(_valid_to)
