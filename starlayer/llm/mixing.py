"""Mix sources to target weights by dependent rounding.

Every source has a target number of words, so each of its documents would have to be taken a
fractional number of times. Pivotal rounding makes these numbers whole: of two documents with a
fraction left, one gives words to the other, in a random direction that keeps both expectations,
until one of them is whole. The words of a source thereby stay at its target up to one document.
Blocks of a source are rounded side by side; what is left of each block, one document at most, is
combined in groups of blocks, level by level.

All random choices are hashes of the documents' keys, so the same documents always give the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import text as tx
from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
ROWS_PER_BLOCK = 20_000
BLOCKS_PER_GROUP = 64


def targets(sizes: dict, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_COPIES) -> dict:
    """Words to take from each source.

    Sources in order of their names, None last, have the weights in turn and share the total of all
    sizes. What a source cannot supply with ``most`` copies goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    out, open_, left = {}, ordered, float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most * sizes[s]]
        if not full:
            return out | {s: share * weight[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return out


def chance(seed: int, *keys: int) -> float:
    """A number from 0 to 1 that depends on the keys alone."""
    return xxhash.xxh32_intdigest(repr(keys), seed) / 2**32


def settle(rows: Iterator[tuple[int, float, float]], seed: int) -> dict[int, tuple[float, bool]]:
    """Pivotal rounding of one block: rows of (key, words, fraction) in a fixed order.

    Returns for each key its fraction and whether it is whole; one at most is not.
    """
    out, held = {}, None
    for key, words, fraction in rows:
        if not 0 < fraction < 1:
            out[key] = (fraction, True)
            continue
        if held is None:
            held = key, words, fraction
            continue
        other, other_words, other_fraction = held
        # Words that can move to this document, and from it, before one of the two is whole.
        gain = min((1 - fraction) * words, other_fraction * other_words)
        loss = min(fraction * words, (1 - other_fraction) * other_words)
        moved = gain if chance(seed, key, other) * (gain + loss) < loss else -loss
        mine, others = fraction + moved / words, other_fraction - moved / other_words
        pair = [(key, words, mine), (other, other_words, others)]
        pair.sort(key=lambda r: min(r[2], 1 - r[2]))
        out[pair[0][0]] = (float(round(pair[0][2])), True)
        held = pair[1]
        if min(held[2], 1 - held[2]) < 1e-9:
            out[held[0]], held = (float(round(held[2])), True), None
    if held:
        out[held[0]] = (held[2], False)
    return out


ROUNDED = "source string, key long, words double, fraction double, whole boolean, block long"


def _round(level: DataFrame, number: int, last: bool) -> DataFrame:
    """Round the fractions of each source and block; with ``last`` also what is left over."""

    def block(rows):
        rows = rows.sort_values("key", ignore_index=True)
        settled = settle(zip(rows["key"].tolist(), rows["words"].tolist(), rows["fraction"].tolist()), number)
        if last:
            settled = {k: (f if done else float(chance(number, k) < f), True) for k, (f, done) in settled.items()}
        rows["fraction"] = [settled[k][0] for k in rows["key"]]
        rows["whole"] = [settled[k][1] for k in rows["key"]]
        return rows

    return level.groupBy("source", "block").applyInPandas(block, ROUNDED)


def copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """How often to take each document: key, source, size, source_size, target, copies.

    ``docs`` has a ``key`` (long), ``source`` and ``size`` in words. Rows with the same key and
    source are one document and are taken equally often. A document without words is not taken.
    """
    spark = docs.sparkSession
    # One row for each distinct document; its words count as often as it occurs.
    units = materialize(
        docs.groupBy("source", "key").agg(F.sum("size").alias("words"), F.max("size").alias("size")), "documents-to-mix"
    )
    sizes = {r["source"]: (r["words"], r["n"]) for r in units.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("n")).collect()}
    wanted = targets({s: w for s, (w, _) in sizes.items()}, weights, most)
    plan = spark.createDataFrame(
        [(s, int(w), float(wanted[s]), n // ROWS_PER_BLOCK + 1) for s, (w, n) in sizes.items()],
        "plan_source string, source_size long, target double, blocks long",
    )
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    shared = units.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    rated = shared.withColumn("base", F.when(F.col("words") > 0, F.floor(rate + 1e-12)).otherwise(0)).withColumn(
        "fraction", F.when(F.col("words") > 0, F.greatest(rate - F.col("base"), F.lit(0.0))).otherwise(0.0)
    )
    level = rated.select(
        "source", "key", F.col("words").cast("double").alias("words"), "fraction", F.lit(False).alias("whole"),
        F.pmod(F.xxhash64("key"), F.col("blocks")).alias("block"),
    )
    blocks, number, done = max((n // ROWS_PER_BLOCK + 1 for _, n in sizes.values()), default=1), 0, []
    while True:
        rounded = materialize(_round(level, number, blocks == 1), "mixing-level")
        done.append(rounded.where("whole"))
        if blocks == 1:
            break
        blocks, number = math.ceil(blocks / BLOCKS_PER_GROUP), number + 1
        level = rounded.where("NOT whole").withColumn("block", F.floor(F.col("block") / BLOCKS_PER_GROUP))
    extra = done[0]
    for part in done[1:]:
        extra = extra.unionByName(part)
    extra = extra.select(F.col("source").alias("extra_source"), F.col("key").alias("extra_key"), F.col("fraction").alias("extra"))
    same = (F.col("key") == F.col("extra_key")) & F.col("source").eqNullSafe(F.col("extra_source"))
    return rated.join(extra, same).select(
        "key", "source", "size", "source_size", "target", (F.col("base") + F.col("extra")).cast("long").alias("copies")
    )


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with ``key`` and ``size``, without their text."""
    text = tx.whole("text")
    return docs.select(
        "doc_id", "source", F.xxhash64("doc_id", text).alias("key"), F.size(tx.words(text)).cast("long").alias("size")
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document: doc_id, size, source_size, target, taken."""
    docs = materialize(_keyed(spark.read.parquet(table_path(source_dir, "documents"))), "document-sizes")
    taken = copies(docs).select(F.col("key").alias("taken_key"), F.col("source").alias("taken_source"), "source_size", "target", "copies")
    same = (F.col("key") == F.col("taken_key")) & F.col("source").eqNullSafe(F.col("taken_source"))
    return docs.join(taken, same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, each as often as it is taken."""
    key, source, times = tx.unused(docs, "_key", "_source", "_times")
    taken = copies(_keyed(docs)).where(F.col("copies") > 0)
    taken = taken.select(F.col("key").alias(key), F.col("source").alias(source), F.col("copies").alias(times))
    same = (F.xxhash64("doc_id", tx.whole("text")) == F.col(key)) & F.col("source").eqNullSafe(F.col(source))
    return docs.join(taken, same).select(
        *docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times))).alias(times)
    ).drop(times)
