"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Identical sets are deduplicated, and similar sets are partitioned into groups. The first pass compares each group
with one representative, the likely original, which connects a cluster of near duplicates in linear time. The second
compares groups with each other to find all links between clusters. Partition quality affects only performance,
never the result.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.components import find_connected_components
from tickflow.llm.frames import salted_join, materialize, unique_column_name
from tickflow.llm.shingles import shingle_sets
from tickflow.llm.token_groups import (
    GROUP_TOKENS,
    candidate_pairs,
    split_into_groups,
    compare_group_pairs,
)


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Each document is represented by its distinct shingles of `width` words, with ASCII letters lowercased. A shorter
    text yields one shingle, and a text that is null or has no words has no links. Two documents are linked if their
    Jaccard similarity is at least `threshold`. Rows that share an id share a component; rows with a null id get null.

    If `count_links` is set, `n_links` holds the number of other rows each row is linked to. This requires a blocked
    pairwise comparison of all distinct members of a near-duplicate cluster, which otherwise takes linear time.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets = materialize(shingle_sets(documents, width, exact_threshold), "shingle-sets")
    distinct_sets = _with_representatives(sets, exact_threshold, group_tokens)

    is_connected = F.col("leader").isNotNull() & F.lit(not count_links)
    cluster_key = F.xxhash64(
        "leader", F.when(F.col("leader").isNull(), F.slice("anchors", 1, 2))
    )
    members = distinct_sets.withColumns(
        {
            "node": F.coalesce("leader", "doc_id"),
            "connected": is_connected,
            "family": cluster_key,
        }
    )
    grouped_sets = materialize(
        _with_tokens(split_into_groups(members, group_tokens), sets), "grouped-sets"
    )
    group_pairs = materialize(
        candidate_pairs(grouped_sets, exact_threshold), "group-pairs"
    )
    links = materialize(
        compare_group_pairs(group_pairs, grouped_sets, grouped_sets, exact_threshold),
        "links",
    )

    # A representative may itself be assigned to another, and may not have its cluster's smallest id. Add edges for both.
    min_id_edges = members.groupBy("node").agg(F.min("doc_id").alias("other"))
    representative_edges = members.join(
        min_id_edges.select(F.col("node").alias("doc_id")), "doc_id"
    ).select("node", "doc_id")
    roots = find_connected_components(
        links.select("node", "other").union(min_id_edges).union(representative_edges)
    )
    clusters = salted_join(members, roots, "node", "doc_id", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_link_counts = clusters.join(
        links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")

    rows = salted_join(
        sets,
        with_link_counts.select("digest", "root", n_links),
        "digest",
        "doc_id",
        "left",
    )
    columns = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    ]
    return rows.fillna({"n_links": 0}).select(*columns, *["n_links"] * count_links)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from `cluster_near_duplicates`, with all its columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(documents, width, threshold)
    duplicate_ids = clusters.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rank_col = unique_column_name("rank", documents)
    canonical_docs = documents.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "anti"
    )
    ranked = canonical_docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    )
    return documents.filter(F.col("doc_id").isNull()).unionByName(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def _with_tokens(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Add `tokens` from `sets`, joining on `doc_id` and `digest`."""
    candidate_sets = sets.filter(F.col("digest").isNotNull()).select(
        "doc_id", "digest", "tokens"
    )
    return rows.join(
        candidate_sets.dropDuplicates(["doc_id", "digest"]),
        ["doc_id", "digest"],
        "left",
    )


def _with_representatives(
    sets: DataFrame, threshold: Fraction, group_tokens: int
) -> DataFrame:
    """Return one row per distinct candidate set, with its smallest `doc_id`, its row count `copies` and its `leader`.

    For each anchor, the set containing it with the highest `commonness` is a candidate representative. A set's
    `leader` is the most common of its anchors' candidates that it is linked to. This may be the set itself, or null.
    """
    by_digest = sets.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "size", "anchors", "commonness"
    )
    distinct_sets = materialize(
        by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    set_anchors = distinct_sets.withColumn("anchor", F.explode("anchors")).drop(
        "anchors"
    )
    best_per_anchor = set_anchors.groupBy("anchor").agg(
        F.max(F.struct("commonness", "doc_id", "digest")).alias("candidate")
    )
    set_candidates = (
        salted_join(set_anchors, best_per_anchor, "anchor", "doc_id")
        .drop("anchor")
        .distinct()
    )
    key_columns = {
        "node": F.xxhash64("digest"),
        "family": F.xxhash64("candidate.digest"),
    }
    set_candidates = materialize(set_candidates.withColumns(key_columns), "offers")

    is_self_pair = F.col("node") == F.col("family")
    candidates = set_candidates.filter(is_self_pair)
    members = materialize(
        split_into_groups(set_candidates.filter(~is_self_pair), group_tokens), "voters"
    )
    group_pairs = members.select(
        F.col("family").alias("query"), F.col("group").alias("target")
    ).distinct()
    queries = _with_tokens(candidates.withColumn("group", F.col("family")), sets)
    links = compare_group_pairs(
        group_pairs, queries, _with_tokens(members, sets), threshold
    ).select("node", "query")
    matched_members = set_candidates.join(
        links.toDF("node", "family"), ["node", "family"], "left_semi"
    )
    representatives = (
        candidates.unionByName(matched_members)
        .groupBy("digest")
        .agg(F.max("candidate")["doc_id"].alias("leader"))
    )
    return materialize(
        distinct_sets.join(representatives, "digest", "left"), "families"
    )
