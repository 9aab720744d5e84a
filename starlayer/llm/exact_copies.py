"""Exact copies of documents, found by comparing short lists of chunk identifiers.

White space does not count: two texts are equal when they are identical without it. Each text is cut
where its own content says so, which gives equal texts equal chunks and lets long texts with common
passages share most of theirs. Distinct chunks move once, to verify that no two of them have the same
identifier. From then on a text is the ordered list of its identifiers, a small part of its size, and
only these lists are grouped and joined.

A NULL text counts as empty, and all texts without words are copies of each other. Documents with
the same id or none are told apart by their rows. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import text as tx
from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

# A chunk ends before two of these letters in a row, once it has the least length. Texts without such
# pairs are cut at the greatest length.
LEAST_CHUNK, GREATEST_CHUNK = 256, 2048
CHUNK = rf"(?s).{{{LEAST_CHUNK},{GREATEST_CHUNK - 1}}}?(?=[bdgkpvwy]{{2}}|\z)|.{{1,{GREATEST_CHUNK}}}"
IDENTIFIER_BYTES = 16


def without_blanks(text: Column) -> Column:
    return F.regexp_replace(text, tx.BLANK_RUN, "")


def chunks(text: Column) -> Column:
    """The text in pieces whose ends depend on the characters around them only."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, salt: int, size: int) -> Column:
    """The first ``size`` bytes of a chunk's salted digest."""
    return F.unhex(F.left(F.md5(F.concat(F.lit(f"{salt}:"), chunk)), F.lit(2 * size)))


def verified_salt(texts: DataFrame, size: int) -> int:
    """The first salt that gives all distinct chunks of the column ``bare`` different identifiers."""
    pieces = texts.select(F.explode(chunks(F.col("bare"))).alias("chunk"))
    for salt in count():
        distinct = pieces.select(identifier(F.col("chunk"), salt, size).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where(F.col("count") > 1).count() == 0:
            return salt


def exact_copies(docs: DataFrame, identifier_bytes: int = IDENTIFIER_BYTES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the one with the most characters stays, white space included; among those the
    smallest doc_id, ids before NULL, and of rows alike in all this any one. ``text_sha256`` is
    the digest of the text without white space.
    """
    texts = docs.select("doc_id", tx.whole("text").alias("text")).select(
        "doc_id", F.char_length("text").alias("n_chars"), without_blanks(F.col("text")).alias("bare")
    )
    salt = verified_salt(texts, identifier_bytes)
    recipe = F.transform(chunks(F.col("bare")), lambda chunk: identifier(chunk, salt, identifier_bytes))
    rows = materialize(
        texts.select(
            "doc_id",
            "n_chars",
            F.monotonically_increasing_id().alias("row"),
            F.sha2("bare", 256).alias("text_sha256"),
            recipe.alias("recipe"),
        ),
        "recipes",
    )
    # The complement turns the order of ids around and, unlike a minus sign, can't overflow.
    best = F.struct("n_chars", F.col("doc_id").isNotNull(), F.bitwise_not(F.col("doc_id").cast("long")), F.bitwise_not("row").alias("last"))
    shared = (
        rows.groupBy("recipe")
        .agg(F.max(F.struct(best.alias("order"), F.col("doc_id").alias("keep_id"))).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    alone = F.col("group_size").isNull()
    return rows.join(shared, "recipe", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.bitwise_not("row") == F.col("best.order.last"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark.read.parquet(table_path(source_dir, "documents")))
