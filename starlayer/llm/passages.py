"""Find passages that repeat word for word across documents.

A passage repeats where a window of ``min_words`` words occurs earlier in the corpus, wherever the
lines of either text begin. Each window is represented by an anchor: the short run of words in it
with the smallest hash. Equal windows have equal anchors. Neighbouring windows with the same anchor
form a stretch, and equal stretches repeat as a whole. Only where an anchor stands in different
stretches are their windows compared one by one, each distinct stretch once. This finds every
repeat without pairing texts.

The earliest occurrence, by doc_id and position, stays. Later ones are put together where they
overlap or follow each other, and reported with their places in the original text, from which they
can be cut. A window that overlaps its own earliest occurrence is no repeat.

Words are compared in lower case, whatever white space is between them. Rows with the same doc_id
and text are the same document. A NULL or empty text repeats nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.llm import text as tx
from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

MIN_WORDS = 50
# Odd factors of the rolling hashes, which have inverses modulo 2 ** 64.
ANCHOR_FACTOR, RUN_FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
SPACES = np.array([chr(c).isspace() for c in range(0x3002)])
STRETCHES = "doc_id long, document long, anchor long, stretch long, word int, n int, start int, end int"
WINDOWS = "doc_id long, document long, anchor long, stretch long, word int, offset int, start int, end int, window long"


@lru_cache(64)
def _powers(factor: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, factor, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _run_hashes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, factor: int) -> np.ndarray:
    """A hash of each run of words, from differences of one running sum."""
    bits = len(words).bit_length()
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(factor, bits)[: len(words)], out=sums[1:])
    mixed = (sums[starts + sizes] - sums[starts]) * _powers(pow(factor, -1, 2**64), bits)[starts]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(RUN_FACTOR)
    return (mixed ^ mixed >> np.uint64(32)).view(np.int64)


def _word_hashes(text: str) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code point positions at which the words of a text start and end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~SPACES[np.minimum(codes, len(SPACES) - 1)]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _batch(found: list[tuple], schema: str):
    """An Arrow batch of the rows of several documents: doc_id, which may be NULL, and document are
    single values, the other columns arrays."""
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    types = [{"long": pa.int64(), "int": pa.int32()}[kind] for kind in kinds]
    rows = pa.array(np.repeat(np.arange(len(found)), [len(f[-1]) for f in found]))
    columns = [pa.array([f[i] for f in found], types[i]).take(rows) for i in (0, 1)]
    for i in range(2, len(names)):
        values = np.concatenate([f[i] for f in found]) if found else []
        columns.append(pa.array(values, types[i]))
    return pa.RecordBatch.from_arrays(columns, names=list(names))


def stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """All stretches: the anchor, a hash of the words, the first word's index, the number of windows,
    and the code point positions of the whole."""
    size = max(1, min_words * 2 // 5)

    def split(batches: Iterator) -> Iterator:
        for batch in batches:
            found = []
            for doc_id, document, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "document", "text"))):
                words = _word_hashes(text)
                if len(words) < min_words:
                    continue
                runs = _run_hashes(words, np.arange(len(words) - size + 1), size, ANCHOR_FACTOR)
                windows = np.lib.stride_tricks.sliding_window_view(runs, min_words - size + 1)
                chosen = windows.argmin(1) + np.arange(len(windows))
                first = np.flatnonzero(np.diff(chosen, prepend=-1))
                n = np.diff(first, append=len(chosen))
                starts, ends = _word_bounds(text)
                hashes = _run_hashes(words, first, n + min_words - 1, RUN_FACTOR)
                found.append(
                    (doc_id, document, runs[chosen[first]], hashes, first, n, starts[first], ends[first + n + min_words - 2])
                )
            yield _batch(found, STRETCHES)

    return texts.mapInArrow(split, STRETCHES)


def windows_of(texts: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """Each window of the ``wanted`` stretches as a stretch of its own: ``window`` is its hash."""

    def split(batches: Iterator) -> Iterator:
        for batch in batches:
            found = []
            for doc_id, document, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "document", "text", "parts"))):
                words, (starts, ends) = _word_hashes(text), _word_bounds(text)
                anchor, stretch, word, n = (np.array([p[c] for p in parts]) for c in ("anchor", "stretch", "word", "n"))
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(word, n) + offset
                hashes = _run_hashes(words, at, min_words, RUN_FACTOR)
                found.append(
                    (doc_id, document, np.repeat(anchor, n), np.repeat(stretch, n), at, offset, starts[at], ends[at + min_words - 1], hashes)
                )
            yield _batch(found, WINDOWS)

    parts = wanted.groupBy("document").agg(F.collect_set(F.struct("anchor", "stretch", "word", "n")).alias("parts"))
    return texts.join(parts, "document").select("doc_id", "document", "text", "parts").mapInArrow(split, WINDOWS)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that stand earlier in the corpus too.

    Returns doc_id, document (a hash of doc_id and text), start, end (code points, end exclusive), n_words,
    and kept_doc_id with kept_start: where the passage's first ``min_words`` words occur earliest.
    """
    text = tx.whole("text")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("document"), text.alias("text")
    )
    place = F.struct("doc_id", "document", "word", "start")
    # The earliest occurrence lies in another document or ends before this one starts.
    apart = (F.col("document") != F.col("first.document")) | (F.col("word") - F.col("first.word") >= min_words)
    found = materialize(stretches(texts, min_words), "stretches")
    distinct = materialize(
        found.groupBy("anchor", "stretch").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")), "distinct-stretches"
    )
    varied = distinct.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("varied")).where("varied")
    repeated = distinct.join(varied, "anchor", "left").where((F.col("times") > 1) | F.col("varied")).drop("times")
    placed = materialize(found.join(repeated, ["anchor", "stretch"]), "repeated-stretches")
    whole = placed.where((place != F.col("first")) & apart)
    open_ = placed.where(F.col("varied") & ((place == F.col("first")) | ~apart))

    windows = materialize(windows_of(texts, open_, min_words), "windows")
    earliest = windows.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
    single = materialize(
        windows.join(earliest.where("times > 1"), ["anchor", "window"]).where(place != F.col("first")), "repeated-windows"
    )
    covered = whole.select(
        "doc_id", "document", "word", (F.col("word") + F.col("n") + min_words - 1).alias("to"), "start", "end", "first", "anchor", "stretch"
    ).unionByName(
        single.where(apart).select(
            "doc_id", "document", "word", (F.col("word") + min_words).alias("to"), "start", "end", "first",
            F.lit(None).cast("long").alias("anchor"), F.lit(None).cast("long").alias("stretch"),
        )
    )
    document = Window.partitionBy("document").orderBy("word", "to")
    before = F.max("to").over(document.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("word") <= F.col("before"), 0).otherwise(1)
    passages = (
        covered.withColumn("before", before)
        .withColumn("passage", F.sum(begins).over(document.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("document", "passage")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("to") - F.min("word")).alias("n_words"),
            F.min_by(F.struct("first", "anchor", "stretch"), "word").alias("head"),
        )
        .select("doc_id", "document", "start", "end", "n_words", "head.*")
    )
    # The first window of a repeated stretch may occur earlier still, in a different stretch.
    earlier = single.where("offset = 0").groupBy("anchor", "stretch").agg(F.min("first").alias("earlier"))
    kept = F.coalesce("earlier", "first")
    return passages.join(earlier, ["anchor", "stretch"], "left").select(
        "doc_id", "document", "start", "end", "n_words", kept["doc_id"].alias("kept_doc_id"), kept["start"].alias("kept_start")
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All documents without their repeated passages; the earliest occurrence of each stays.

    ``removed`` holds the start and end of what was cut, in code points of the original text, in ascending
    order: empty where nothing was, and the text is then unchanged, NULL included. Other columns and repeated
    rows stay. Documents and passages meet by doc_id and a hash of the text, so rows with the same doc_id or
    none keep their own passages.
    """
    document, parts = tx.unused(docs, "_document", "_parts")
    text = tx.whole("text")
    found = repeated_passages(docs, min_words)
    cuts = found.groupBy("document").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(parts))
    marked = docs.drop("removed").withColumn(document, F.xxhash64(F.col("doc_id").cast("long"), text))
    joined = marked.join(cuts.withColumnRenamed("document", document), document, "left")
    removed = F.coalesce(parts, F.array().cast("array<struct<start: int, end: int>>"))
    return (
        joined.withColumn("removed", removed)
        .withColumn("text", F.when(F.size("removed") > 0, without_spans("text", "removed")).otherwise(F.col("text")))
        .drop(document, parts)
    )


@F.arrow_udf(T.StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given spans, which are in ascending order and don't overlap."""
    out = []
    for text, cut in zip(texts.to_pylist(), spans.to_pylist()):
        starts = [0, *(s["end"] for s in cut or [])]
        ends = [*(s["start"] for s in cut or []), None]
        out.append(None if text is None else "".join(text[a:b] for a, b in zip(starts, ends)))
    return pa.array(out, pa.string())


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All passages of 50 words or more that repeat an earlier document."""
    return repeated_passages(spark.read.parquet(table_path(source_dir, "documents"))).drop("document")
