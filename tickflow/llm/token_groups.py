"""Exact set similarity search with a token-group matrix, which stores the token union of each group of similar sets.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). A query's overlap with a union
is an upper bound on its overlap with every member, so groups whose bound is below the threshold are pruned.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm import arrays
from tickflow.llm.frames import salted_join

GROUP_TOKENS = 1 << 17
# Each set counts as at least this many tokens, which also limits the number of sets per group.
_MIN_WEIGHT = 128
_MAX_CELLS_PER_BATCH = 1 << 21
_RESULT_COLUMNS = ("doc_id", "node", "other", "links", "query")


def split_into_groups(members: DataFrame, group_tokens: int) -> DataFrame:
    """Split each `family` of similar sets into groups of about `group_tokens` tokens.

    Adds the family's `weight` and number of `parts`, and each set's `part` and `group`.
    """
    weight = F.sum(F.greatest("size", F.lit(_MIN_WEIGHT)))
    families = members.groupBy("family").agg(
        weight.alias("weight"), F.ceil(weight / group_tokens).alias("parts")
    )
    weighted = salted_join(members, families, "family", "doc_id")
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    return weighted.withColumns({"part": part, "group": F.xxhash64("family", part)})


def compare_group_pairs(
    pairs: DataFrame, queries: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find matching sets between each pair's `query` group in `queries` and its `target` group in `members`.

    Input sets have `group`, `doc_id`, `size`, `tokens`, a `copies` count and a graph `node` id. For each group pair,
    returns one row per matched set: its `doc_id` and `node`, the smallest reachable node (`other`), its match count
    weighted by copies (`links`), and the `query` group. Individual pairs of sets are never emitted as rows.
    """

    def collect_groups(sets: DataFrame, side: str, output_col: str) -> DataFrame:
        paired_sets = sets.withColumnRenamed("group", side).join(
            pairs.select(side).distinct(), side
        )
        set_struct = F.struct("doc_id", "node", "copies", "size", "tokens")
        return paired_sets.groupBy(side).agg(
            F.collect_list(set_struct).alias(output_col)
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if matches := [
                rows
                for pair in batch.to_struct_array()
                for rows in _compare_group_pair(pair, threshold)
            ]:
                yield pa.record_batch(
                    list(np.ascontiguousarray(np.hstack(matches))),
                    list(_RESULT_COLUMNS),
                )

    union = F.sort_array(F.array_distinct(F.flatten("targets.tokens")))
    matrix = collect_groups(members, "target", "targets").withColumn("union", union)
    pairs_with_queries = pairs.join(
        collect_groups(queries, "query", "queries"), "query", "left"
    )
    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    return salted_join(pairs_with_queries, matrix, "target", "query").mapInArrow(
        search, schema
    )


def candidate_pairs(grouped: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `query` and `target` group pairs that pass prefix filtering on their rarest tokens.

    The rarest token shared by two matching sets must be followed by enough tokens in both, so frequent tokens,
    which appear in nearly every union, never generate candidates. Groups in a `connected` family do not need to be
    compared with each other and are filtered as one unit.
    """
    size = F.col("size")
    overlap_ratio = threshold / (1 + threshold)
    first, last = (
        F.when(F.col("connected"), bound).otherwise(F.col("part"))
        for bound in (0, F.col("parts") - 1)
    )
    units = grouped.withColumn(
        "unit", F.struct("weight", "family", first.alias("first"), last.alias("last"))
    )

    def explode_prefix(min_overlap: Fraction) -> DataFrame:
        prefix_length = F.greatest(
            F.size("tokens") - _ceil_fraction(size, min_overlap) + 1, F.lit(0)
        ).cast("int")
        tokens = F.posexplode(F.slice("tokens", 1, prefix_length)).alias(
            "skipped", "token"
        )
        return units.select(
            "unit",
            "connected",
            "size",
            F.size("tokens").cast("long").alias("shared"),
            tokens,
        )

    index_side = explode_prefix(2 * overlap_ratio).groupBy(
        "token", F.col("unit").alias("partner")
    )
    index_side = index_side.agg(
        F.min(size).alias("smallest"), F.max(size).alias("largest")
    )
    max_size = (
        F.col("shared") - F.col("skipped")
    ) * overlap_ratio.denominator / overlap_ratio.numerator - size
    probe_side = explode_prefix(threshold).groupBy("token", "unit", "connected")
    probe_side = probe_side.agg(
        F.min(_ceil_fraction(size, threshold)).alias("low"),
        F.max(F.least(size, max_size)).alias("high"),
    )

    sizes_compatible = (F.col("largest") >= F.col("low")) & (
        F.col("smallest") <= F.col("high")
    )
    needs_comparison = (F.col("unit") != F.col("partner")) | ~F.col("connected")
    pairs = probe_side.join(index_side, "token").filter(
        sizes_compatible & needs_comparison
    )
    pairs = pairs.select(
        F.least("unit", "partner").alias("query"),
        F.greatest("unit", "partner").alias("target"),
    )
    pairs = pairs.distinct()
    for side in ("query", "target"):
        parts = pairs.withColumn(
            "part", F.explode(F.sequence(f"{side}.first", f"{side}.last"))
        )
        pairs = parts.withColumn(side, F.xxhash64(f"{side}.family", "part")).drop(
            "part"
        )
    return pairs


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Compute `ceil(size * fraction)` using exact integer arithmetic."""
    return F.call_function(
        "div",
        size * fraction.numerator + fraction.denominator - 1,
        F.lit(fraction.denominator),
    )


class _Sets(NamedTuple):
    """The sets of one group, with a sparse set-by-token matrix in coordinate format over the tokens of a union."""

    doc_ids: np.ndarray
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def within(cls, sets: pa.StructArray, union: np.ndarray) -> "_Sets":
        *fields, token_lists = sets.flatten()
        tokens = token_lists.flatten().to_numpy()
        rows = arrays.lengths_to_segment_ids(token_lists.value_lengths().to_numpy())
        columns = np.searchsorted(union, tokens) % len(union)
        in_union = union[columns] == tokens
        return cls(
            *(field.to_numpy() for field in fields), rows[in_union], columns[in_union]
        )

    def matrix(self, start: int, end: int) -> np.ndarray:
        in_range = (self.columns >= start) & (self.columns < end)
        matrix = np.zeros((len(self.sizes), end - start), np.float32)
        matrix[self.rows[in_range], self.columns[in_range] - start] = 1
        return matrix


def _compare_group_pair(
    pair: pa.StructScalar, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Prune queries by their overlap with the target's token union, then match the rest by Jaccard similarity."""
    if not pair["queries"].is_valid:
        return
    union = pair["union"].values.to_numpy()
    queries = _Sets.within(pair["queries"].values, union)
    max_overlap = np.bincount(queries.rows, minlength=len(queries.sizes))
    is_candidate = (
        max_overlap * threshold.denominator >= queries.sizes * threshold.numerator
    )
    if not is_candidate.any():
        return
    queries = _Sets.within(pair["queries"].values.filter(is_candidate), union)
    targets = _Sets.within(pair["targets"].values, union)
    overlaps = np.zeros((len(queries.sizes), len(targets.sizes)), np.int64)
    columns_per_batch = _MAX_CELLS_PER_BATCH // max(overlaps.shape) + 1
    for start in range(0, len(union), columns_per_batch):
        end = min(start + columns_per_batch, len(union))
        overlaps += (queries.matrix(start, end) @ targets.matrix(start, end).T).astype(
            np.int64
        )
    union_sizes = queries.sizes[:, None] + targets.sizes - overlaps
    is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    is_match &= queries.doc_ids[:, None] != targets.doc_ids

    query_roots, target_roots = _propagate_min_labels(
        is_match, queries.nodes, targets.nodes
    )
    # Avoid double counting: comparing a group with itself already finds each match in both directions.
    target_match_counts = queries.copies @ is_match * (pair["query"] != pair["target"])
    sides = (queries, query_roots, is_match @ targets.copies, 1), (
        targets,
        target_roots,
        target_match_counts,
        0,
    )
    for sets, roots, match_counts, axis in sides:
        query = np.full(len(roots), pair["query"].as_py())
        yield np.array([sets.doc_ids, sets.nodes, roots, match_counts, query])[
            :, is_match.any(axis=axis)
        ]


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label along the edges of a bipartite graph until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        new_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(new_left, left):
            return left, right
        left = new_left
