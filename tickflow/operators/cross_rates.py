"""Value assets in a single settlement asset using cross rates derived from quoted pairs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.joins import find_hot_keys, join_per_key
from tickflow.operators.prices import get_latest_ticks
from tickflow.session import materialize, new_scratch_path, small_frame

_ASSET_VALUE_SCHEMA = "asset STRING, hops INT, via_asset STRING, unit_value DOUBLE"


def get_latest_pair_rates(ticks_df: DataFrame) -> DataFrame:
    """Return the latest `rate` for each BASE-QUOTE symbol, as an edge from `asset` (base) to `via_asset` (quote)."""
    return (
        get_latest_ticks(ticks_df)
        .filter(F.col("symbol").rlike(r"\A[^-]++-[^-]++\z"))
        .select(
            F.substring_index("symbol", "-", 1).alias("asset"),
            F.substring_index("symbol", "-", -1).alias("via_asset"),
            F.col("price").alias("rate"),
        )
    )


def compute_asset_values(ticks_df: DataFrame, settlement_asset: str) -> DataFrame:
    """Compute the `unit_value` of every asset with a base-to-quote path to `settlement_asset`.

    Uses the path with the fewest `hops`, breaking ties by the next asset, `via_asset`, in ascending order. Runs a
    breadth-first search from the settlement asset, one join per hop, until no new assets are found. Each level and
    the pairs of unvisited assets are written to scratch storage. This truncates lineage, shrinks the join input,
    and limits recomputation after an executor failure to one level.
    """
    spark = ticks_df.sparkSession
    pairs_df = materialize(
        get_latest_pair_rates(ticks_df).filter(F.col("asset") != settlement_asset),
        "pair-rates",
    )
    hot_quote_hashes = find_hot_keys(pairs_df, ["via_asset"])
    scratch_path = new_scratch_path(spark, "valued-assets")

    def read_levels(*levels: int) -> DataFrame:
        return spark.read.schema(_ASSET_VALUE_SCHEMA).parquet(
            *(f"{scratch_path}/{level}" for level in levels)
        )

    small_frame(
        spark, [(settlement_asset, 0, None, 1.0)], _ASSET_VALUE_SCHEMA
    ).write.parquet(f"{scratch_path}/0")
    for hops in count(1):
        frontier_df = read_levels(hops - 1).select(
            F.col("asset").alias("via_asset"), "unit_value"
        )
        next_hop = F.struct(
            "via_asset", (F.col("rate") * F.col("unit_value")).alias("unit_value")
        )
        (
            join_per_key(pairs_df, frontier_df, ["via_asset"], hot=hot_quote_hashes)
            .groupBy("asset")
            .agg(F.min(next_hop).alias("step"))
            .select("asset", F.lit(hops).alias("hops"), "step.*")
            .write.parquet(f"{scratch_path}/{hops}")
        )
        if read_levels(hops).isEmpty():
            return read_levels(*range(hops))
        pairs_df = materialize(
            pairs_df.join(read_levels(hops), "asset", "left_anti"), "open-pairs"
        )
