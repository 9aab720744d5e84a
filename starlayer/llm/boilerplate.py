"""Remove boilerplate: lines that many sites carry.

For each distinct line a HyperLogLog sketch collects the sites it was seen on; sketches of the same
line from all parts of the corpus are merged by aggregation. Lines near the limit are counted
exactly, so the error of the sketches never decides. The earliest occurrence of a line stays, so no
text is lost altogether. A document is left whole only where it has no other lines and all of them
stay in one earlier document: it is a copy of that one rather than a page with boilerplate on it.

Lines are compared in lower case without outer blanks. A NULL text counts as empty and a NULL source
as one site. Rows that agree in doc_id and text are the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import text as tx
from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

MIN_SITES = 10
SKETCH_BITS = 12
# Six standard errors of a sketch with 2 ** SKETCH_BITS registers.
SKETCH_ERROR = 0.1


def _line_table(docs: DataFrame) -> DataFrame:
    """One row for each line with words: document, place, site, line (hash), length."""
    text = tx.whole("text")
    rows = docs.select(
        F.xxhash64("doc_id", text).alias("document"),
        F.col("doc_id"),
        F.coalesce("source", F.lit("")).alias("site"),
        F.posexplode(tx.lines(text)).alias("place", "content"),
    )
    plain = F.lower(F.btrim("content", F.lit(tx.BLANKS)))
    return rows.where(tx.has_word(F.col("content"))).select(
        "document", "doc_id", "site", "place", F.xxhash64(plain).alias("line"), F.char_length("content").alias("length")
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines seen on at least ``min_sites`` sites: line, first (its earliest doc_id, place and
    document)."""
    spread = materialize(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct("doc_id", "place", "document")).alias("first"),
        ).where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR) - 1),
        "widespread-lines",
    )
    near = F.col("sites") <= min_sites * (1 + SKETCH_ERROR) + 1
    exact = (
        lines.join(spread.where(near).select("line"), "line", "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return spread.where(~near).unionByName(spread.join(exact, "line", "left_semi")).select("line", "first")


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text`` and their places in ``removed_lines``.

    ``removed_lines`` (positions from 0, ascending) is empty where nothing was cut, and replaces a
    column of that name.
    """
    lines = materialize(_line_table(docs), "document-lines")
    document, cut, split = tx.unused(docs, "_document", "_cut", "_split")
    later = F.coalesce(F.struct("doc_id", "place", "document") != F.col("first"), F.lit(True))
    found = lines.join(widespread_lines(lines, min_sites), "line").where(later)
    removable = found.groupBy("document").agg(
        F.array_sort(F.collect_set("place")).alias(cut),
        F.sum("length").alias("cut_length"),
        (F.min("first.document") == F.max("first.document")).alias("one_original"),
    )
    # Only documents that hold such lines at all are measured.
    whole = lines.join(removable.select("document"), "document", "left_semi").groupBy("document").agg(
        F.sum("length").alias("all_length")
    )
    copy = F.col("one_original") & (F.col("cut_length") == F.col("all_length"))
    cuts = removable.join(whole, "document").where(~copy)
    text = tx.whole("text")
    joined = docs.withColumn(document, F.xxhash64("doc_id", text)).join(
        cuts.select(F.col("document").alias(document), cut), document, "left"
    )

    def rest(parts: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(cut))
        return F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")

    cleaned = F.when(F.col(cut).isNull(), F.col("text")).otherwise(rest(F.col(split)))
    kept = [cleaned.alias("text") if c == "text" else F.col(c) for c in docs.columns if c.lower() != "removed_lines"]
    return joined.withColumn(split, F.when(F.col(cut).isNotNull(), tx.lines(text))).select(
        *kept, F.coalesce(cut, F.array().cast("array<int>")).alias("removed_lines")
    )


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents with their own columns and boilerplate lines cut out of the text."""
    own = tx.unused(docs, "removed_lines") if "removed_lines" in [c.lower() for c in docs.columns] else []
    renamed = docs.withColumnsRenamed({c: own[0] for c in docs.columns if c.lower() == "removed_lines"})
    return without_boilerplate(renamed).select(*renamed.columns).toDF(*docs.columns)


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its cleaned text: doc_id, text, removed_lines."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text", "source")
    return without_boilerplate(docs).select("doc_id", "text", "removed_lines")
