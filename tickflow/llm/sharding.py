"""Assign documents to balanced shards, using balanced label propagation to co-locate linked documents.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). All per-document
work uses DataFrame operations. Only totals per shard and per shard pair are collected to the driver.
"""

import warnings
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.columns import content_address, utf8
from tickflow.llm.frames import salted_join, materialize, unique_column_name
from tickflow.llm.prefix_sums import hash_range, with_prefix_sum
from tickflow.session import small_frame


def stored_size(text: Column | str) -> Column:
    """Return the size of a text in UTF-8 bytes, plus one byte for a separator."""
    return F.length(utf8(text)).cast("long") + 1


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `(doc_id, other_id)` links from each duplicate document to the smallest id with the same text."""
    hashed = documents.select("doc_id", content_address(utf8("text")).alias("address"))
    hashed = materialize(hashed.filter(F.col("doc_id").isNotNull()), "addresses")
    groups = hashed.groupBy("address").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("copies")
    )
    duplicates = salted_join(
        hashed, groups.filter(F.col("copies") > 1), "address", "doc_id"
    )
    return duplicates.filter(F.col("doc_id") != F.col("other_id")).select(
        "doc_id", "other_id"
    )


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    size: Column,
    shards: int = 8,
    slack: float = 0.01,
    rounds: int | None = None,
    max_chunk_rows: int = 16,
) -> DataFrame:
    """Add each document's `size`, its zero-based `shard`, and its zero-based `slot` within that shard.

    Linked documents are first distributed evenly. Each round proposes moving them to the shard that holds most of
    their neighbours. Moves are accepted in order of gain, either as swaps or while the target shard is less than
    `slack` above the mean size, so a group larger than a shard is split. This repeats until no document fits its
    target shard, with a warning if the `rounds` limit is reached first. Unlinked documents are then assigned to
    balance the shards. Any further imbalance arises only because documents are never split.

    `links` has the columns `doc_id` and `other_id`. Link direction, duplicate links and links to unknown ids are
    ignored. Rows that share an id are assigned in chunks of up to `max_chunk_rows`, so a hot id skews neither a
    shard nor a task. Each chunk takes consecutive slots in one shard, and the first chunk keeps the id's links.
    Rows with a null id have no links. A null size counts as 0. Ties are broken by id, so the result is deterministic.
    """
    node_col = unique_column_name("node", documents)
    first_slot_col = unique_column_name("first_slot", documents)
    rows = documents.withColumn("size", F.coalesce(size.cast("long"), F.lit(0))).drop(
        "shard", "slot"
    )
    rows = rows.withColumn(
        node_col, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("size"))
    )

    endpoints = links.select(
        F.col("doc_id").cast("long").alias("node"),
        F.col("other_id").cast("long").alias("neighbour"),
    )
    endpoints = endpoints.filter(F.col("node") != F.col("neighbour"))
    both_directions = F.array(
        F.struct("node", "neighbour"),
        F.expr("struct(neighbour AS node, node AS neighbour)"),
    )
    edges = materialize(endpoints.select(F.inline(both_directions)).distinct(), "edges")
    nodes = _build_nodes(rows, node_col, edges)
    oversized_nodes = nodes.filter(F.col("copies") > max_chunk_rows).select(
        F.col("node").alias(node_col)
    )
    if not oversized_nodes.isEmpty():
        rows = _split_oversized_nodes(rows, oversized_nodes, node_col, max_chunk_rows)
        nodes = _build_nodes(rows, node_col, edges)

    placed = _with_hash_ordered_prefix_sum(
        _partition_graph(nodes, edges, shards, slack, rounds),
        "copies",
        ["shard"],
        even_groups=shards,
    )
    placed = placed.select(
        F.col("node").alias(node_col), "shard", F.col("before").alias(first_slot_col)
    )
    slot = (
        F.col(first_slot_col)
        + F.row_number().over(Window.partitionBy(node_col).orderBy("size"))
        - 1
    )
    return (
        rows.join(placed, node_col)
        .withColumn("slot", slot)
        .drop(node_col, first_slot_col)
    )


def _build_nodes(rows: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    nodes = rows.groupBy(F.col(node_col).alias("node")).agg(
        F.sum("size").alias("weight"), F.count("*").alias("copies")
    )
    return materialize(
        nodes.join(
            edges.groupBy("node").agg(F.count("*").alias("degree")), "node", "left"
        ),
        "nodes",
    )


def _split_oversized_nodes(
    rows: DataFrame, oversized_nodes: DataFrame, node_col: str, max_chunk_rows: int
) -> DataFrame:
    """Rank each oversized node's rows by content hash, and give every chunk after the first its own node id.

    The input partition id spreads out identical rows. They are interchangeable, so it does not affect the result.
    """
    hash_col, partition_col, flag_col, rank_col = (
        unique_column_name(name, rows) for name in ("content", "part", "one", "rank")
    )
    keyed = rows.withColumns(
        {
            hash_col: F.xxhash64(F.struct("*").cast("string")),
            partition_col: F.spark_partition_id(),
        }
    )
    flagged = materialize(
        salted_join(
            keyed,
            oversized_nodes.withColumn(flag_col, F.lit(1)),
            node_col,
            partition_col,
            "left",
        ),
        "marked-rows",
    )
    partitioned = flagged.filter(F.col(flag_col).isNotNull()).repartitionByRange(
        node_col, hash_col, partition_col
    )
    partitioned = materialize(
        partitioned.withColumn(partition_col, F.spark_partition_id()), "crowded-rows"
    )
    ranked = with_prefix_sum(
        partitioned,
        rank_col,
        flag_col,
        within=[node_col],
        ranges=[partition_col],
        order=[hash_col],
    )
    chunk_index = F.call_function("div", F.col(rank_col), F.lit(max_chunk_rows))
    chunked = ranked.withColumn(
        node_col,
        F.when(chunk_index > 0, F.xxhash64(node_col, chunk_index)).otherwise(
            F.col(node_col)
        ),
    ).drop(rank_col)
    return (
        flagged.filter(F.col(flag_col).isNull())
        .unionByName(chunked)
        .drop(hash_col, partition_col, flag_col)
    )


def _partition_graph(
    nodes: DataFrame, edges: DataFrame, shards: int, slack: float, rounds: int | None
) -> DataFrame:
    has_edges = F.col("degree").isNotNull()
    total_weight, mean_weight = (
        value or 0 for value in nodes.agg(F.sum("weight"), F.avg("weight")).first()
    )
    placed = _minimise_edge_cut(
        _fill_least_loaded_shards(nodes.filter(has_edges), [0] * shards),
        edges,
        shards,
        (1 + slack) * total_weight / shards,
        rounds,
    )
    # Assign small documents last, because they allow finer-grained balancing.
    for weight_filter in (
        F.col("weight") > mean_weight,
        F.col("weight") <= mean_weight,
    ):
        placed = placed.unionByName(
            _fill_least_loaded_shards(
                nodes.filter(~has_edges & weight_filter), _loads(placed, shards)
            )
        )
    return placed


def _minimise_edge_cut(
    placed: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    rounds: int | None,
) -> DataFrame:
    """Move nodes until the edge cut stops shrinking. Only steps that reduce it are kept, so the loop terminates."""
    cut_size = _count_cut_edges(placed, edges)
    previous_cut_size = None
    round_number = 0
    while cut_size and cut_size != previous_cut_size:
        if round_number == rounds:
            warnings.warn(
                f"label propagation stopped at rounds={rounds} with {cut_size} links still cut",
                stacklevel=4,
            )
            break
        previous_cut_size = cut_size
        for step in (_propagate_labels, _move_into_spare_capacity):
            proposed = (
                step(placed, edges, round_number, shards, capacity)
                if cut_size
                else None
            )
            if (
                proposed is not None
                and (new_cut_size := _count_cut_edges(proposed, edges)) < cut_size
            ):
                placed, cut_size = proposed, new_cut_size
        round_number += 1
    return placed


def _with_neighbour_shards(placed: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the neighbour's shard to each edge as `target`."""
    neighbour_shards = placed.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    return salted_join(edges, neighbour_shards, "neighbour", "node")


def _count_cut_edges(placed: DataFrame, edges: DataFrame) -> int:
    edge_counts = (
        _with_neighbour_shards(placed, edges.filter(F.col("node") > F.col("neighbour")))
        .groupBy("node", "target")
        .count()
    )
    return (
        edge_counts.join(placed, "node")
        .filter(F.col("shard") != F.col("target"))
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )


def _loads(placed: DataFrame, shards: int) -> list[int]:
    loads = dict(placed.groupBy("shard").agg(F.sum("weight")).collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _with_hash_ordered_prefix_sum(
    nodes: DataFrame,
    value_col: str,
    within: Sequence[str] = (),
    first: Sequence[str] = (),
    even_groups: int = 1,
) -> DataFrame:
    """Add the exclusive prefix sum of `value_col` as `before`, ordering by the `first` columns and then by hash."""
    # Shards are ranges of one such hash order, so a different hash is needed for a uniform spread within a shard.
    hash_key = F.xxhash64("node", *within)
    keyed = nodes.withColumns(
        {
            "key": hash_key,
            "range": hash_range(nodes.sparkSession, hash_key, even_groups),
        }
    )
    return with_prefix_sum(
        keyed,
        "before",
        value_col,
        within=within,
        ranges=[*first, "range"],
        order=["key", "node"],
    )


def _fill_least_loaded_shards(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign nodes by water-filling: given the current `loads`, bring the least loaded shards up to an equal load."""
    total_weight = nodes.agg(F.sum("weight")).first()[0] or 0
    target_load = min(
        (total_weight + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))
    midpoint = F.col("before") + F.col("weight") / 2
    shard = F.least(
        F.size(F.filter(F.lit(boundaries), lambda boundary: boundary <= midpoint)),
        F.lit(len(loads) - 1),
    )
    return materialize(
        _with_hash_ordered_prefix_sum(nodes, "weight").select(
            "node", "weight", "copies", shard.alias("shard")
        ),
        "placed",
    )


def _propagate_labels(
    placed: DataFrame, edges: DataFrame, number: int, shards: int, capacity: float
) -> DataFrame | None:
    """Move `ready` nodes within their quotas and return the new placement, or None if no node can move."""
    candidate_moves = materialize(
        _find_candidate_moves(placed, edges, number), "wishes"
    )
    flows = (
        candidate_moves.groupBy("shard", "target", "ready")
        .agg(F.sum("weight"), F.min("weight"))
        .collect()
    )
    demand = {
        (source, target): weight for source, target, ready, weight, _ in flows if ready
    }
    quotas = (
        _compute_move_quotas(demand, _loads(placed, shards), capacity) if demand else {}
    )
    if not any(
        ready and min_weight <= quotas[source, target]
        for source, target, ready, _, min_weight in flows
    ):
        return None

    quota_rows = [(*pair, quota) for pair, quota in quotas.items()]
    quota_table = small_frame(
        placed.sparkSession, quota_rows, "shard int, target int, quota long"
    )
    ranked_moves = _with_hash_ordered_prefix_sum(
        candidate_moves.filter("ready"),
        "weight",
        within=["shard", "target"],
        first=["added_cuts"],
    )
    accepted_moves = ranked_moves.join(quota_table, ["shard", "target"]).filter(
        F.col("before") + F.col("weight") <= F.col("quota")
    )
    return _apply_moves(placed, accepted_moves)


def _move_into_spare_capacity(
    placed: DataFrame, edges: DataFrame, number: int, shards: int, capacity: float
) -> DataFrame | None:
    """Move nodes, `ready` or not, into spare capacity. Return the new placement, or None if no node fits its target.

    If two neighbours both fit, one is deferred, so moves never cancel out and always reduce the edge cut.
    """
    spare_capacity = F.get(
        F.lit([int(capacity) - load for load in _loads(placed, shards)]),
        F.col("target"),
    )
    feasible_moves = materialize(
        _find_candidate_moves(placed, edges, number).filter(
            F.col("weight") <= spare_capacity
        ),
        "wishes",
    )
    if feasible_moves.isEmpty():
        return None
    conflicts = salted_join(
        edges,
        feasible_moves.select(F.col("node").alias("neighbour")),
        "neighbour",
        "node",
    )
    deferred = conflicts.filter(
        F.xxhash64("node", F.lit(number)) < F.xxhash64("neighbour", F.lit(number))
    )
    independent_moves = feasible_moves.join(
        deferred.select("node").distinct(), "node", "anti"
    )
    ranked_moves = _with_hash_ordered_prefix_sum(
        independent_moves, "weight", within=["target"], first=["added_cuts"]
    )
    return _apply_moves(
        placed, ranked_moves.filter(F.col("before") + F.col("weight") <= spare_capacity)
    )


def _apply_moves(placed: DataFrame, moves: DataFrame) -> DataFrame:
    joined = placed.join(moves.select("node", "target"), "node", "left")
    return materialize(
        joined.withColumn("shard", F.coalesce("target", "shard")).drop("target"),
        "placed",
    )


def _find_candidate_moves(
    placed: DataFrame, edges: DataFrame, number: int
) -> DataFrame:
    """Return the nodes that would reduce the edge cut by moving to a `target` shard in round `number`.

    Two neighbours would oscillate between shards if both moved. A node is therefore `ready` only if a neighbour in
    the target sorts before it: by id in the first round, and by a reseeded hash in each later round.
    """

    def get_sort_key(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(number)) if number else F.col(node_col)

    neighbour_shards = placed.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = salted_join(
        edges, neighbour_shards, "neighbour", "node"
    ).groupBy("node", "target")
    neighbour_counts = neighbour_counts.agg(
        F.count("*").alias("votes"), F.min(get_sort_key("neighbour")).alias("leader")
    )
    shard_options = neighbour_counts.groupBy("node").agg(
        F.collect_list(F.struct("votes", "leader", "target")).alias("options")
    )
    local_neighbour_count = F.get(
        F.filter("options", lambda option: option["target"] == F.col("shard")), 0
    )["votes"]
    best_option = F.array_max("options")
    return (
        placed.join(shard_options, "node")
        .withColumn(
            "added_cuts",
            F.coalesce(local_neighbour_count, F.lit(0)) - best_option["votes"],
        )
        .filter(F.col("added_cuts") < 0)
        .withColumns(
            {
                "target": best_option["target"],
                "ready": best_option["leader"] < get_sort_key("node"),
            }
        )
        .drop("options")
    )


def _compute_move_quotas(
    demand: Mapping[tuple[int, int], int], loads: Sequence[int], capacity: float
) -> dict[tuple[int, int], int]:
    """Return the weight quota per (source, target) pair: the swapped weight plus a share of the spare capacity."""
    swapped_weight = {
        pair: (
            min(weight, demand.get(pair[::-1], 0))
            if max(loads[shard] for shard in pair) <= capacity
            else 0
        )
        for pair, weight in demand.items()
    }
    unmet_demand = Counter()
    for pair, weight in demand.items():
        unmet_demand[pair[1]] += weight - swapped_weight[pair]
    spare_capacity = {
        target: min(weight, max(int(capacity) - loads[target], 0))
        for target, weight in unmet_demand.items()
    }
    return {
        pair: swapped_weight[pair]
        + (weight - swapped_weight[pair])
        * spare_capacity[pair[1]]
        // max(unmet_demand[pair[1]], 1)
        for pair, weight in demand.items()
    }
