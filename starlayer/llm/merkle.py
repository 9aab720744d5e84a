"""A Merkle tree over documents that keeps only every third level.

Each document is a leaf. Within a source, leaves stand in the order of doc_id, and runs of sixteen
nodes become one node of the level above until one is left, the source's root. The roots of all
sources make another such tree, whose root stands for the whole dataset.

Only the leaves and every third level above them are stored. A proof needs the siblings of a leaf on
every level, so the missing nodes between two stored levels are hashed again from the stored ones
below. That happens for one aligned subtree of at most 4,096 nodes at a time, and nothing of it is kept.

NULL values count as such in a leaf, a NULL source comes first, and NULL ids precede all others. Rows
that are equal in all columns are leaves of their own. An empty table has no rows and no root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.temporal import bind
from starlayer.plans.materialize import materialize

FAN_OUT = 16
STORED_EVERY = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(text: str = "text") -> Column:
    """The digest of a document's columns, with the text taken from the column ``text``."""
    values = [F.col(c).cast("string") for c in (*LEAF_COLUMNS[:-1], text)]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """tree, place, left, digest and item of nodes: each one's rank in its tree, from 0, and the number
    of levels above it. Ranks come from one global sort and the row counts of its partitions."""
    numbered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = materialize(numbered.select("tree", "digest", "item", F.monotonically_increasing_id().alias("at")), "leaves")
    part = F.shiftright("at", 33).alias("part")
    counts = numbered.groupBy("tree", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    in_tree = F.sum("n").over(tree)
    height = sum((in_tree > F.lit(FAN_OUT**k)).cast("int") for k in range(16))
    starts = counts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("start"), height.alias("left"))
    return numbered.withColumn("part", part).join(starts, ["tree", "part"]).select(
        "tree", (F.col("at") + F.col("start")).alias("place"), "left", "digest", "item"
    )


def runs(nodes: Column, size: int) -> Column:
    """Consecutive runs of ``size`` items of an array that isn't empty; the last may be shorter."""
    last = F.floor((F.size(nodes) - 1) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(nodes, i * size + 1, size))


def parents(digests: Column) -> Column:
    return bind(digests, lambda known: F.transform(runs(known, FAN_OUT), lambda run: digest(F.array_join(run, ""))))


def subtrees(level: DataFrame, every: int) -> DataFrame:
    """The nodes of a stored level by their common ancestor on the next one: tree, place of the
    ancestor, below (its descendants in order), rise (levels between them) and left."""
    span = FAN_OUT**every
    nodes = F.sort_array(F.collect_list(F.struct("place", "digest", "item")))
    grouped = level.groupBy("tree", F.floor(F.col("place") / span).alias("place")).agg(nodes.alias("below"), F.first("left").alias("left"))
    rise = F.least("left", F.lit(every))
    return grouped.select("tree", "place", "below", rise.alias("rise"), (F.col("left") - rise).alias("left"))


def next_level(level: DataFrame, every: int) -> DataFrame:
    """The next stored level. A tree that has reached its root keeps it on all further levels."""
    nodes = F.transform("below", lambda node: node["digest"])
    for k in range(every):
        higher = F.col("rise") > k
        nodes = bind(nodes, lambda known: F.when(higher, parents(known)).otherwise(known))
    item = F.lit(None).cast("struct<none:string>")
    return subtrees(level, every).select("tree", "place", "left", F.get(nodes, F.lit(0)).alias("digest"), item.alias("item"))


def stored_levels(leaves: DataFrame, *order: str, every: int = STORED_EVERY) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves to a last one with only the roots."""
    levels = [materialize(placed(leaves, *order), "level")]
    height = levels[0].agg(F.max("left")).first()[0] or 0
    while (len(levels) - 1) * every < height:
        levels.append(materialize(next_level(levels[-1], every), "level"))
    return levels


def opened(blocks: DataFrame, every: int) -> DataFrame:
    """Each stored node below a subtree's top, with its ``path``: for every level from its own up to the
    root the digests ``before`` and ``after`` it in its run."""
    below, path = F.col("below"), F.col("path")
    for height in range(every, 0, -1):
        span = FAN_OUT ** (height - 1)

        def top(part: Column) -> Column:
            nodes = F.transform(part, lambda node: node["digest"])
            for _ in range(height - 1):
                nodes = parents(nodes)
            return F.get(nodes, F.lit(0))

        def children(parts: Column, tops: Column) -> Column:
            def child(part: Column, i: Column) -> Column:
                run = F.struct(
                    F.array_join(F.slice(tops, F.lit(1), i), "").alias("before"),
                    F.array_join(F.slice(tops, i + 2, F.lit(FAN_OUT)), "").alias("after"),
                )
                return F.struct(part.alias("below"), F.concat(F.array(run), path).alias("path"))

            return F.transform(parts, child)

        split = bind(runs(below, span), lambda parts: bind(F.transform(parts, top), lambda tops: children(parts, tops)))
        whole = F.array(F.struct(below.alias("below"), path.alias("path")))
        part = F.explode(F.when(F.col("rise") >= height, split).otherwise(whole)).alias("part")
        blocks = blocks.select("tree", "root", "rise", part).select("tree", "root", "rise", "part.below", "part.path")
    node = F.get("below", F.lit(0))
    return blocks.select("tree", "root", node["place"].alias("place"), node["digest"].alias("digest"), node["item"].alias("item"), "path")


def with_paths(levels: list[DataFrame], above: DataFrame, every: int = STORED_EVERY) -> DataFrame:
    """tree, root, place, digest, item and path of every leaf. ``above`` has the root and the path of
    each tree's top, which continues the paths below it."""
    nodes = levels[-1].join(above, "tree")
    for level in reversed(levels[:-1]):
        tops = nodes.select("tree", "place", "root", "path")
        nodes = opened(subtrees(level, every).join(tops, ["tree", "place"]), every)
    return nodes


@dataclass
class Manifest:
    """The root of a dataset (None if it is empty) and a proof for each document.

    ``proofs`` has doc_id, the columns that were to be kept, leaf, subroot (its source's root) and path.
    """

    root: str | None
    proofs: DataFrame


def manifest(docs: DataFrame, keep: tuple[str, ...] = (), every: int = STORED_EVERY) -> Manifest:
    """Build the tree of ``docs``; columns named in ``keep`` stay beside each document's proof."""
    # A sign in front keeps an empty source apart from a missing one, and behind it in order.
    source = F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit(""))
    item = F.struct("doc_id", *keep)
    leaves = docs.select(source.alias("tree"), leaf_digest().alias("digest"), item.alias("item"))
    levels = stored_levels(leaves.withColumn("doc_id", F.col("item.doc_id")), "doc_id", "digest", every=every)
    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", F.struct(F.col("tree").alias("source"), F.col("digest").alias("root")).alias("item"))
    sources = stored_levels(tops, "source", every=every)
    root = next((r["digest"] for r in sources[-1].select("digest").take(1)), None)
    start = sources[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    above = with_paths(sources, start, every).select("item.source", "item.root", "path").withColumnRenamed("source", "tree")
    proofs = with_paths(levels, above, every).select("item.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), "path")
    return Manifest(root, proofs)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda known, run: digest(F.concat(run["before"], known, run["after"])))


def siblings(path: Column) -> Column:
    """All digests of a path in one text, level by level."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")
