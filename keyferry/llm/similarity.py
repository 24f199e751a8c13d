"""Clusters sets by Jaccard similarity without comparing all pairs in each bucket.

1. Identical sets are deduplicated, so any number of exact duplicates counts as one set.
2. Each set in a MinHash bucket is compared only with the bucket's representative. The bucket is
   resolved if every member matches the representative, or if it has just two members.
3. Members of unresolved buckets go through prefix filtering, which has no false negatives (Xiao et
   al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This prunes sets that
   share only a common passage. The rest are compared with a representative again, and then only
   with sets in other components for which the threshold is still reachable.

Every edge is verified against the full sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    row_number,
    size,
    struct,
)

from keyferry.llm.corpus import filter_by_ids
from keyferry.llm.minhash import Banding, filter_colliding_keys
from keyferry.llm.tasks import StepMaterializer
from keyferry.operators.graphs import find_connected_components
from keyferry.operators.per_key import join_per_key, semi_join_keys, anti_join_keys


def similarity_components(
    signatures: DataFrame,
    banding: Banding,
    load_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    steps: StepMaterializer,
) -> DataFrame:
    """Label each set with the minimum id reachable through edges of at least `percent` similarity.

    Args:
        signatures: A materialised table with a unique `id` (a number or a struct of numbers) and
            the columns of `ShingleSets.signatures`.
        banding: The LSH banding configuration used to compute the signatures.
        load_sets: Returns `id` and `shingles` for a DataFrame of ids. Only candidates are loaded.

    Returns:
        `id`, `size` and `component` for every set. An empty set forms its own component.
    """
    duplicates = later_members(signatures, banding, load_sets, percent, steps)
    return _with_label(signatures.select("id", "size"), duplicates, "id", "component")


def later_members(
    signatures: DataFrame,
    banding: Banding,
    load_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    steps: StepMaterializer,
) -> DataFrame:
    """Return `id` and `component` as in `similarity_components`, only where the two differ.

    Most sets have no exact or near duplicate, so they skip the joins that assign labels.
    """
    non_empty = signatures.filter("size > 0")
    distinct = steps.materialize(
        non_empty.groupBy("fingerprint").agg(
            F.min("id").alias("id"),
            first("bands").alias("bands"),
            count("*").alias("copies"),
        )
    )
    components = _label_components(
        banding.collisions(distinct), load_sets, percent, steps
    )
    labels = steps.materialize(components.filter("node != label"))
    originals = distinct.filter("copies > 1").select(
        "fingerprint", col("id").alias("original")
    )
    exact_duplicates = join_per_key(non_empty, originals, ["fingerprint"]).filter(
        "id != original"
    )
    labelled_duplicates = _with_label(exact_duplicates, labels, "original", "component")
    return labelled_duplicates.select("id", "component").union(labels)


def _label_components(
    collisions: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    steps: StepMaterializer,
) -> DataFrame:
    """Return `node` and `label` for the distinct sets that have at least one edge."""
    members = steps.materialize(collisions)
    sets = steps.materialize(load_sets(members.select("id").distinct()))
    representatives = members.groupBy("key").agg(
        F.min("id").alias("other"), count("*").alias("count")
    )
    members = steps.materialize(join_per_key(members, representatives, ["key"]))
    edges = steps.materialize(_verify_candidates(members, sets, percent))

    non_representatives = members.filter("count > 2 AND id != other")
    unresolved_keys = (
        anti_join_keys(non_representatives, edges, ["id", "other"])
        .select("key")
        .distinct()
    )
    unresolved_members = semi_join_keys(members, unresolved_keys, ["key"])
    unresolved_ids = steps.materialize(unresolved_members.select("id").distinct())
    if unresolved_ids.isEmpty():
        return find_connected_components(edges, steps)
    return _label_components_exact(
        steps.materialize(filter_by_ids(sets, unresolved_ids, "id")),
        edges,
        percent,
        steps,
    )


def _label_components_exact(
    sets: DataFrame, edges: DataFrame, percent: int, steps: StepMaterializer
) -> DataFrame:
    """Label connected components using the known `edges` plus all remaining edges among `sets`."""
    entries = steps.materialize(_prefix_entries(sets, percent))
    by_prefix_position = struct(col("size") - col("rest"), "id", "size", "rest")
    representatives = entries.groupBy("key").agg(
        F.min(by_prefix_position).alias("partner")
    )
    candidates = join_per_key(entries, representatives, ["key"]).withColumn(
        "other", col("partner.id")
    )
    edges = edges.union(
        _verify_candidates(
            candidates.filter(_can_reach_threshold(percent)), sets, percent
        )
    )
    labels = steps.materialize(find_connected_components(edges, steps))

    candidates = _with_label(
        _with_label(candidates, labels, "id", "label"), labels, "other", "leading_label"
    )
    candidates = steps.materialize(candidates.drop("partner", "other"))
    new_edges = steps.materialize(
        _verify_candidates(_find_candidate_pairs(candidates, percent), sets, percent)
    )
    if new_edges.isEmpty():
        return labels
    return find_connected_components(labels.union(new_edges), steps)


def _find_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return cross-component (`id`, `other`) pairs that share a key and can reach the threshold.

    At least one side must be outside the representative's component. Each such entry is first
    joined to one row per set size, holding the maximum `rest` for that size, and then only to
    entries of the feasible sizes. This keeps the cost linear rather than quadratic for large
    groups of texts whose similarities all fall below the threshold, such as filled-in templates.
    """
    unmatched_entries = entries.filter("label != leading_label").select(
        "key", struct("id", "size", "rest", "label").alias("partner")
    )
    overlap_bounds = entries.groupBy("key", "size").agg(F.max("rest").alias("rest"))
    feasible_sizes = join_per_key(
        unmatched_entries, overlap_bounds, ["key"], where=_can_reach_threshold(percent)
    ).drop("rest")
    join_condition = (col("label") != col("partner.label")) & _can_reach_threshold(
        percent
    )
    pairs = join_per_key(entries, feasible_sizes, ["key", "size"], where=join_condition)
    return pairs.select("id", col("partner.id").alias("other"))


def _prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest shared with a similar set.

    `rest` counts the shingle and the set's more frequent ones, which is an upper bound on the
    overlap when that shingle is the rarest one shared.
    """
    shingles = sets.select(
        "id", size("shingles").cast("long").alias("size"), "shingles"
    )
    shared_shingles = filter_colliding_keys(
        shingles.select("id", "size", explode("shingles").alias("key"))
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "key")
    ranked = shared_shingles.select(
        "id", "size", "key", row_number().over(frequency_window).alias("rest")
    )
    return ranked.filter(col("rest").cast("long") * 100 >= col("size") * percent)


def _can_reach_threshold(percent: int) -> Column:
    sum_of_sizes = col("size") + col("partner.size")
    return _is_similar(least("rest", "partner.rest"), sum_of_sizes, percent)


def _is_similar(overlap: Column, sum_of_sizes: Column, percent: int) -> Column:
    return (100 + percent) * overlap.cast("long") >= percent * sum_of_sizes.cast("long")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct pairs, with `id` > `other`, whose full sets meet the threshold."""
    ordered_ids = [
        greatest("id", "other").alias("id"),
        least("id", "other").alias("other"),
    ]
    pairs = candidates.filter("id != other").select(*ordered_ids).distinct()
    other_sets = sets.select(col("id").alias("other"), col("shingles").alias("theirs"))
    joined = join_per_key(join_per_key(pairs, sets, ["id"]), other_sets, ["other"])
    overlap = size(array_intersect("shingles", "theirs"))
    sum_of_sizes = size("shingles") + size("theirs")
    return joined.filter(_is_similar(overlap, sum_of_sizes, percent)).select(
        "id", "other"
    )


def _with_label(
    df: DataFrame, labels: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Add the component label of `node_col` as `label_col`, defaulting to the node's own id."""
    joined = join_per_key(df, labels.toDF(node_col, label_col), [node_col], "left")
    return joined.withColumn(label_col, coalesce(label_col, node_col))
