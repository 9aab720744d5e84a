"""Near-duplicate reports: same place and day, summaries with Jaccard similarity of word
3-shingles at or above a threshold, clustered transitively. Shingles are compared by 64-bit hashes.

Candidate pairs come from prefix filtering, which is exact: order every shingle set by one
global order (here that of the hashes), keep the first ``|s| - ceil(t * |s|) + 1``
shingles, and any two sets with Jaccard >= t share at least one of those. Pairs are generated
only within a (state, city, date, prefix shingle) group and then verified with the exact
Jaccard, so no group emits all pairs of its place and day. Items with identical shingle sets
are merged before pairing. Clusters are connected components found by iterated min-label
propagation, checkpointed each round, until no label changes.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.keys import surrogate_key
from starlayer.plans.materialize import materialize

BLOCK = ["state", "city", "date"]
ITEM = [*BLOCK, "summary"]


def words(summary: Column) -> Column:
    """Maximal runs of letters or digits, lower-cased."""
    return F.regexp_extract_all(F.lower(summary), F.lit(r"[\p{L}\p{N}]+"), 0)


def shingles(word_list: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive words; the whole list when it is shorter.

    ``word_list`` should be a column reference: it is read once per shingle position, so an
    expression there would be re-evaluated that many times.
    """
    n = F.size(word_list)
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(word_list, i, size), " "),
    )
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(F.array_distinct(runs))


def _exact(threshold: float) -> Column:
    """The threshold as an exact decimal, so comparisons do not suffer binary rounding."""
    return F.lit(str(threshold)).cast("decimal(10,6)")


def prefix_length(set_size: Column, threshold: float) -> Column:
    return (set_size - F.ceil(_exact(threshold) * set_size) + 1).cast("int")


def similar_pairs(items: DataFrame, threshold: float = 0.8, checkpoint: bool = True) -> DataFrame:
    """Pairs (a, b) of item ids, a < b, in one block with shingle Jaccard >= ``threshold``.

    ``items`` has ``item_id``, the block columns and ``shingles``. Items meet by hashes of their blocks and
    prefix shingles alone; the sets themselves are only read for items that met another one. Items may
    repeat, and then so may pairs.
    """
    sets = items.select("item_id", F.xxhash64(*BLOCK).alias("block"), F.sort_array("shingles").alias("shingles"))
    # Shingle sets are kept sorted, so the global order is that of their values.
    prefix = F.slice("shingles", 1, prefix_length(F.size("shingles"), threshold))
    marked = sets.select(
        "item_id",
        F.xxhash64("block", "shingles").alias("set_key"),
        F.transform(prefix, lambda shingle: F.xxhash64("block", shingle)).alias("prefix"),
    )
    # Items with equal shingle sets link to one representative (the smallest id).
    reps = marked.groupBy("set_key").agg(F.min("item_id").alias("rep"), F.first("prefix").alias("prefix"))
    rep = F.min("item_id").over(Window.partitionBy("set_key"))
    exact = marked.select(rep.alias("a"), F.col("item_id").alias("b")).where(F.col("a") != F.col("b"))

    tokens = reps.select("rep", F.explode("prefix").alias("token"))
    met = tokens.withColumnRenamed("rep", "a").join(tokens.withColumnRenamed("rep", "b"), "token")
    candidates = met.where(F.col("a") < F.col("b")).select("a", "b").distinct()
    if checkpoint:
        candidates = materialize(candidates, "similar-candidates")
    ends = candidates.select(F.col("a").alias("item_id")).union(candidates.select("b")).distinct()
    members = sets.join(ends, "item_id", "left_semi").dropDuplicates(["item_id"])
    side = lambda name: members.select(
        F.col("item_id").alias(name), F.col("block").alias(f"block_{name}"), F.col("shingles").alias(f"shingles_{name}")
    )
    inter = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - inter
    similar = (F.col("block_a") == F.col("block_b")) & (inter >= _exact(threshold) * union)
    verified = candidates.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b")
    return verified.unionByName(exact)


def connected_components(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Component label (smallest node id) of every node that has an edge: node, label.

    Each round lowers every label to the smallest label among its neighbours, then jumps it
    to its label's own label (pointer jumping), so long chains converge in a logarithmic
    number of rounds. Labels only decrease and stay inside the component; at the fixed point
    they are constant on each component and equal its smallest id. Every round is
    checkpointed so the lineage does not grow with the number of rounds. Labels grow with the graph,
    so they are never broadcast.
    """
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct()
    if checkpoint:
        both = materialize(both)
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")).withColumnRenamed(
        "src", "node"
    )
    while True:
        offered = both.join(labels.hint("merge"), both["src"] == labels["node"]).groupBy("dst").agg(F.min("label").alias("offer"))
        lowered = labels.join(offered.hint("merge"), labels["node"] == offered["dst"], "left").select(
            "node", "label", F.least("label", F.coalesce("offer", "label")).alias("lowered")
        )
        parents = lowered.select(F.col("node").alias("_p"), F.col("lowered").alias("_pl"))
        jumped = lowered.join(parents.hint("merge"), lowered["lowered"] == parents["_p"], "left").select(
            "node",
            F.least("lowered", F.coalesce("_pl", "lowered")).alias("new_label"),
            "label",
        )
        updated = jumped.select(
            "node", F.col("new_label").alias("label"), (F.col("new_label") < F.col("label")).alias("_changed")
        )
        updated = materialize(updated) if checkpoint else updated.cache()
        if updated.where(F.col("_changed")).limit(1).count() == 0:
            return updated.select("node", "label")
        labels = updated.select("node", "label")


def clustered_rows(silver: DataFrame, columns: list[str], threshold: float = 0.8, checkpoint: bool = True) -> DataFrame:
    """``columns`` (of ``ITEM``), cluster_id and cluster_size of the rows in clusters of two or more near-copies.

    Rows of ``silver`` may repeat, and repeat here. They count once, since equal items have one id, so the
    texts of all rows needn't be compared to find the distinct ones.
    """
    items = (
        silver.select(*ITEM)
        .withColumn("item_id", surrogate_key(*ITEM))
        .withColumn("_words", words(F.col("summary")))
        .withColumn("shingles", F.transform(shingles(F.col("_words")), lambda shingle: F.xxhash64(shingle)))
        .select("item_id", "shingles", *dict.fromkeys([*BLOCK, *columns]))
    )
    if checkpoint:
        items = materialize(items)
    edges = similar_pairs(items, threshold, checkpoint)
    labels = connected_components(edges, checkpoint)
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        items.join(labels, items["item_id"] == labels["node"])
        .join(sized, "label")
        .where(F.col("cluster_size") >= 2)
        .select(*columns, F.col("label").alias("cluster_id"), "cluster_size")
    )


def near_duplicate_reports(silver: DataFrame, threshold: float = 0.8, checkpoint: bool = True) -> DataFrame:
    """Items of clusters of two or more near-copies: state, city, date, summary, cluster_id,
    cluster_size. Rows of ``silver`` may repeat."""
    return clustered_rows(silver, ITEM, threshold, checkpoint).distinct()


def min_prefix_size(set_size: int, threshold: float) -> int:
    """Prefix length for a set of ``set_size`` shingles, computed exactly as ``prefix_length``."""
    return set_size - math.ceil(Decimal(str(threshold)) * set_size) + 1


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Per state and year: clusters of near-copies, items in them, and the largest cluster."""
    per_cluster = clustered.groupBy("cluster_id").agg(
        F.first("state").alias("state"),
        F.year(F.first("date")).alias("year"),
        F.max("cluster_size").alias("size"),
    )
    return per_cluster.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.sum("size").cast("bigint").alias("items"),
        F.max("size").alias("largest"),
    )
