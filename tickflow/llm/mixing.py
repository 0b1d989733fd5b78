"""Weighted source mixing with exact word budgets, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.columns import leading_words, word_count
from tickflow.llm.frames import materialize, unique_column_name
from tickflow.llm.prefix_sums import hash_range, range_totals, with_prefix_sum

_PLAN_COLUMNS = "size", "source_size", "target", "taken"


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    sources = documents.select(
        "source", F.col("source").isNull().alias("last"), F.lit(1).alias("one")
    ).distinct()
    partitioned = materialize(
        sources.repartitionByRange("last", "source").withColumn(
            "range", F.spark_partition_id()
        ),
        "sources",
    )
    ranked = with_prefix_sum(
        partitioned, "rank", "one", ranges=["range"], order=["last", "source"]
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("rank") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (`size`), its source's `source_size` and `target`, and words sampled (`taken`).

    A budget of `volume` times the corpus word count is split by `weights` (columns `source` and `weight`). Each target
    is capped at `max_epochs` times the source size, and the excess is redistributed by weight. A source is repeated for
    as many full epochs as fit in its target. The remainder is sampled in an order that depends only on `seed`, ids and
    texts, and the last document is truncated so that the sampled word count equals the rounded target.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and duplicate weights are
    summed. Duplicate rows count as separate documents. Each source is summed by hash range to spread it over all tasks.
    """
    key_col, range_col, prefix_sum_col = (
        unique_column_name(name, documents) for name in ("key", "range", "before")
    )
    random_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed = documents.drop(*_PLAN_COLUMNS).withColumns(
        {"size": word_count("text"), key_col: random_key}
    )
    keyed = keyed.withColumn(range_col, hash_range(documents.sparkSession, key_col))
    totals = materialize(
        range_totals(keyed, "size", ["source"], [range_col]), "range-sizes"
    )
    targets = _compute_source_targets(
        totals, weights, volume, max_epochs
    ).withColumnRenamed("source", "planned")
    totals = totals.join(targets, F.col("source").eqNullSafe(F.col("planned"))).drop(
        "planned"
    )
    summed = with_prefix_sum(
        keyed,
        prefix_sum_col,
        "size",
        within=["source"],
        ranges=[range_col],
        order=[key_col],
        totals=totals,
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.greatest(
        F.lit(0), F.least("size", budget % epoch_size - F.col(prefix_sum_col))
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    return summed.withColumn("taken", sampled_words).drop(
        key_col, range_col, prefix_sum_col
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Apply `plan_mix`, emitting each row with its original columns once per epoch that samples from it.

    In each source, the row that exhausts the budget has its `text` truncated after the last sampled word.
    """
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    plan = plan_mix(
        documents.select("doc_id", "source", "text", row_struct),
        weights,
        volume,
        max_epochs,
        seed,
    )
    remaining_words = F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias(
        "left"
    )
    text = F.when(
        F.col("left") < F.col("size"), leading_words("text", F.col("left"))
    ).otherwise(F.col("text"))
    epochs = plan.filter(F.col("taken") > 0).select(
        "row", "text", "size", remaining_words
    )
    return epochs.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _compute_source_targets(
    totals: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    sizes_and_weights = totals.select("source", "size").unionByName(
        weights.filter(F.col("weight") > 0).select(
            "source", F.col("weight").cast("double")
        ),
        allowMissingColumns=True,
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = materialize(
        sources.filter(F.col("source_size").isNotNull()).fillna({"weight": 0.0}),
        "source-sizes",
    )
    cap, rate = F.col("source_size") * max_epochs, 0.0
    while True:
        is_capped = cap <= F.col("weight") * rate
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (next_rate := (volume * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * rate).alias("target"),
            )
        rate = next_rate
