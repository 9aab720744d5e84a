"""Group near-copies of documents by the weighted Jaccard similarity of their word shingles.

Shingles of five words are weighted by TF-IDF. Improved consistent weighted sampling draws, for each
of many independent orders, one shingle of a document, such that two documents draw the same one
with a probability equal to their weighted similarity. Documents that agree on a whole band of
draws meet in a bucket, and the exact similarity decides whether they are linked.

Texts that differ only in case and white space are one text from the start. Each text is compared
with the heads of its buckets, which are drawn anew for each band, and linked texts form classes. In
buckets that still hold several classes, texts of different ones are then paired if they share one of
their rarest shingles, as all similar texts do. All pairs that the draws make likely are verified exactly. At the least similarity of 0.8 fewer than one pair in a
thousand shares no bucket.

Texts without five words are one shingle; texts without words are equal to each other. A NULL text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import text as tx
from starlayer.operators.near_duplicates import connected_components
from starlayer.plans.materialize import intermediate_tables, materialize
from starlayer.sources.inputs import table_path

SIMILARITY = 0.8
BANDS, ROWS = 20, 5
# Document frequencies are counted in this many buckets of shingle hashes. Shingles rarer than about
# one document in a hundred therefore weigh the same, at every size of the corpus.
FREQUENCY_BUCKETS = 1 << 16
VARIATES = 1 << 14
# Share of equal draws from which two texts are compared exactly: five standard errors below the
# least similarity.
LIKELY = 0.6
# Relative error allowed for in sums of weights.
MARGIN = 1e-6
# Two texts that met at one of so many shingles before the current one don't meet again.
RECENT = 16
SEED = 20_240_501


def shingled(docs: DataFrame) -> DataFrame:
    """doc_id, node (digest of the words) and shingles (32-bit hashes, repeats included)."""
    words = tx.words(F.lower(tx.whole("text")))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
    return split.select(
        "doc_id",
        F.unhex(F.md5(F.array_join("words", " "))).alias("node"),
        F.transform(tx.shingle_hashes("words"), lambda h: F.shiftright(h, 32).cast("int")).alias("shingles"),
    )


def _arrays(column) -> Iterator[np.ndarray]:
    """The items of an Arrow list column as numpy arrays."""
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket of shingle hashes, over all texts."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total, n = np.zeros(FREQUENCY_BUCKETS + 1, np.int64), 0
        for batch in batches:
            for shingles in _arrays(batch["shingles"]):
                total[np.unique(shingles & (FREQUENCY_BUCKETS - 1))] += 1
                n += 1
        total[-1] = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(FREQUENCY_BUCKETS + 1)
    for r in rows.collect():
        counts[r["bucket"]] = r["n"]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + np.float32(0.1)


def weighted(shingles: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, ascending, and their TF-IDF weights."""
    distinct, times = np.unique(shingles, return_counts=True)
    return distinct, times.astype(np.float32) * idf[distinct & (FREQUENCY_BUCKETS - 1)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of the smaller weights over that of the larger ones."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][at_a], b[1][at_b]).sum(dtype=np.float64))
    return common / max(float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - common, 1e-9)


def by_rarity(shingles: np.ndarray, weights: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text, rarest first, and the text's weight from each of them on."""
    order = np.lexsort((shingles, -idf[shingles & (FREQUENCY_BUCKETS - 1)]))
    return shingles[order], weights[order][::-1].cumsum(dtype=np.float64)[::-1]


def count_rarest(behind: np.ndarray, least: float) -> int:
    return int((behind >= (least - MARGIN) * behind[0]).sum())


def rarest(shingles: np.ndarray, weights: np.ndarray, idf: np.ndarray, least: float) -> np.ndarray:
    """The rarest shingles of a text, of which every text at least so similar has one among its own.

    In the order of rarity, the first shingle that two similar texts share has all their common weight at
    or behind it, and that is at least the share ``least`` of either text.
    """
    ordered, behind = by_rarity(shingles, weights, idf)
    return ordered[: count_rarest(behind, least)]


@lru_cache(1)
def sampler() -> Sampler:
    """One sampler for each worker process."""
    return Sampler()


class Sampler:
    """Improved consistent weighted sampling with ``BANDS * ROWS`` draws.

    Each draw needs two gamma variates and a uniform one for each shingle. They come from tables
    that three separate parts of the shingle's hash point into.
    """

    def __init__(self) -> None:
        random, shape = np.random.default_rng(SEED), (VARIATES, BANDS * ROWS)
        self.r = random.gamma(2, 1, shape).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, shape)).astype(np.float32)
        self.beta = random.random(shape, np.float32)
        self.mix = random.integers(1, 2**63, (3, BANDS * ROWS), np.uint64) | np.uint64(1)

    def draw(self, shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = shingles.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        rows = [(mixed >> np.uint64(shift) & np.uint64(VARIATES - 1)).astype(np.int64) for shift in (50, 36, 22)]
        r, beta = self.r[rows[0]], self.beta[rows[1]]
        level = np.floor(np.log(weights)[:, None] / r + beta)
        score = self.log_c[rows[2]] - r * (level - beta + 1)
        chosen = score.argmin(0)
        every = np.arange(BANDS * ROWS)
        return shingles[chosen], level[chosen, every], score[chosen, every]

    def signature(self, shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, bytes]:
        """A 64-bit hash of each band, and one byte of each draw. Long texts are sampled in parts."""
        parts = [self.draw(shingles[i : i + 4096], weights[i : i + 4096]) for i in range(0, len(shingles), 4096)]
        best, every = np.stack([p[2] for p in parts]).argmin(0), np.arange(BANDS * ROWS)
        shingle, level = (np.stack([p[k] for p in parts])[best, every].astype(np.int64).astype(np.uint64) for k in (0, 1))
        mixed = (shingle * self.mix[0] + level) * self.mix[1]
        mixed = (mixed ^ mixed >> np.uint64(31)) * self.mix[2]
        bands = mixed.reshape(BANDS, ROWS).sum(1, dtype=np.uint64).view(np.int64)
        return bands, (mixed >> np.uint64(56)).astype(np.uint8).tobytes()


def signatures(rows: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """node, bands (one hash each), draws (one byte each), rarest shingles and the weight from each of them
    on (``behind``) of each distinct text with words."""

    columns = ["node", "bands", "draws", "rarest", "behind"]

    def sample(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            # A filter in the query would be evaluated on the text, once more for each word.
            batch = batch.filter(pc.greater(pc.list_value_length(batch["shingles"]), 0))
            texts = [weighted(s, idf) for s in _arrays(batch["shingles"])]
            found = [sampler().signature(*text) for text in texts]
            bands = pa.array([f[0] for f in found], pa.list_(pa.int64()))
            draws = pa.array([f[1] for f in found], pa.binary())
            ordered = [by_rarity(*text, idf) for text in texts]
            rare = [count_rarest(behind, least) for _, behind in ordered]
            first = pa.array([o[0][:n] for o, n in zip(ordered, rare)], pa.list_(pa.int32()))
            behind = pa.array([o[1][:n] for o, n in zip(ordered, rare)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["node"], bands, draws, first, behind], names=columns)

    drawn = rows.select("node", "shingles").mapInArrow(
        sample, "node binary, bands array<long>, draws binary, rarest array<int>, behind array<double>"
    )
    return drawn.groupBy("node").agg(*[F.first(c).alias(c) for c in columns[1:]])


def alike(pairs: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) that agree in at least the share ``least`` of their draws, with ``agree``."""

    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            draws = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("draws_a", "draws_b"))
            agree = np.equal(*draws).mean(1)
            columns = [batch["a"], batch["b"], pa.array(agree)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "agree"]).filter(pa.array(agree >= least))

    side = lambda name: signed.select(F.col("node").alias(name), F.col("draws").alias(f"draws_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "draws_a", "draws_b")
    return joined.mapInArrow(compare, "a binary, b binary, agree double")


def verified(pairs: DataFrame, rows: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The pairs (a, b) whose exact similarity is at least ``least``."""

    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            both = zip(_arrays(batch["shingles_a"]), _arrays(batch["shingles_b"]))
            near = pa.array([similarity(weighted(a, idf), weighted(b, idf)) >= least for a, b in both], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(near)

    # Both sides grow with the corpus, so neither is ever sent to all executors.
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().hint("merge")
    wanted = rows.select("node", "shingles").join(ends, "node", "left_semi")
    texts = materialize(wanted.dropDuplicates(["node"]), "compared-texts")
    side = lambda name: texts.select(F.col("node").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    joined = pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b").select("a", "b", "shingles_a", "shingles_b")
    return joined.mapInArrow(compare, "a binary, b binary")


def shared_buckets(signed: DataFrame) -> DataFrame:
    """node, band, bucket and head for all buckets with several texts; a hash picks the head."""
    placed = materialize(signed.select("node", F.posexplode("bands").alias("band", "bucket")), "buckets")
    chance = F.xxhash64("node", "band")
    heads = placed.groupBy("band", "bucket").agg(F.min_by("node", chance).alias("head"), F.count(F.lit(1)).alias("n"))
    return placed.join(heads.where(F.col("n") > 1).drop("n"), ["band", "bucket"])


def meetings(rare: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts of different classes that share a shingle and have enough weight left from there on.

    ``rare`` has node, label, weight, shingle, the weight ``behind`` from it on and the shingles just before it
    (``rarer``). Texts that share many shingles meet at the first one, and hardly ever again.
    """
    both = 2 * least / (1 + least) - MARGIN
    lighter = rare.where(F.col("behind") >= both * F.col("weight"))
    left = lighter.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "label", "weight", "behind", "rarer")])
    right = rare.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "label", "weight", "behind", "rarer")])
    enough = F.least("behind_a", "behind_b") >= both / 2 * (F.col("weight_a") + F.col("weight_b"))
    in_order = F.struct("weight_a", "node_a") < F.struct("weight_b", "node_b")
    first_met = ~F.arrays_overlap("rarer_a", "rarer_b")
    met = left.join(right.hint("merge"), "shingle").where((F.col("label_a") != F.col("label_b")) & in_order & enough & first_met)
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def pairs_across(shared: DataFrame, classes: DataFrame, signed: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts in buckets of several classes that may still be similar.

    A bucket may hold thousands of texts that have much in common and are yet different. They aren't all
    paired. Two texts can only be similar if, from the first of their rarest shingles that they share, both have
    enough weight left. For the lighter text ``a`` that is more than ``least`` of its weight, so only its very rarest
    shingles count.
    """
    labelled = shared.join(classes.hint("merge"), "node", "left").select("band", "bucket", "node", F.coalesce("label", "node").alias("label"))
    several = lambda rows, *by: (
        rows.groupBy(*by).agg(F.min("label").alias("low"), F.max("label").alias("high")).where(F.col("low") != F.col("high")).select(*by)
    )
    open_ = labelled.join(several(labelled, "band", "bucket").hint("merge"), ["band", "bucket"]).select("node", "label").distinct()
    weighed = signed.select(
        "node",
        F.get("behind", F.lit(0)).alias("weight"),
        F.transform(
            F.arrays_zip("rarest", "behind"),
            lambda at, i: F.struct(
                at["rarest"].alias("shingle"),
                at["behind"].alias("behind"),
                F.slice("rarest", F.greatest(i - RECENT, F.lit(0)) + 1, F.least(i, F.lit(RECENT))).alias("rarer"),
            ),
        ).alias("rare"),
    )
    rare = materialize(weighed.join(open_.hint("merge"), "node").select("node", "label", "weight", F.inline("rare")), "rare-shingles")
    return meetings(rare, least).distinct()


def near_copy_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, node, label, class_id and class_size of every row.

    ``label`` tells classes apart. ``class_id``, the smallest doc_id of the class, does so only
    where every row has an id of its own. Only the result stays on disk.
    """
    with intermediate_tables(docs.sparkSession) as keep:
        return keep(_grouped(docs, least), "near-copy-classes")


def _grouped(docs: DataFrame, least: float) -> DataFrame:
    rows = materialize(shingled(docs), "shingles")
    idf = shingle_weights(rows)
    members = rows.select("doc_id", "node")
    signed = materialize(signatures(rows, idf, least), "signatures")
    shared = materialize(shared_buckets(signed), "shared-buckets")

    def links(pairs: DataFrame) -> DataFrame:
        likely = materialize(alike(pairs, signed, LIKELY).select("a", "b"), "likely-pairs")
        return materialize(verified(likely, rows, idf, least), "links")

    heads = shared.where(F.col("node") != F.col("head"))
    to_heads = links(heads.select(F.col("node").alias("a"), F.col("head").alias("b")).distinct())
    others = links(pairs_across(shared, connected_components(to_heads), signed, least))
    classes = connected_components(to_heads.union(others))
    labelled = members.join(classes, "node", "left").select("doc_id", "node", F.coalesce("label", "node").alias("label"))
    sizes = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return labelled.join(sizes, "label").select("doc_id", "node", "label", "class_id", "class_size")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of every document: doc_id, class_id, class_size."""
    return near_copy_classes(spark.read.parquet(table_path(source_dir, "documents"))).drop("node", "label")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class with its own columns: the one with the smallest doc_id, or any
    where none has an id."""
    doc_id, node = tx.unused(docs, "_doc_id", "_node")
    classes = near_copy_classes(docs)
    first = (
        classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
        .groupBy("label")
        .agg(F.min("node").alias(node), F.first("class_id").alias(doc_id))
        .drop("label")
    )
    digest = F.unhex(F.md5(F.array_join(tx.words(F.lower(tx.whole("text"))), " ")))
    kept = docs.withColumn(node, digest).join(first, [node]).where(F.col("doc_id").eqNullSafe(F.col(doc_id)))
    return kept.dropDuplicates(["doc_id", node]).select(*docs.columns)
