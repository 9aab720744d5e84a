"""Keywords: words that are used more often for one shape than for all others.

The score of a word is the difference of its log odds inside and outside a shape, divided by the standard
error of that difference, so that a rare word needs a clearer difference than a common one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.plans.materialize import materialize

WORD = r"[\p{L}\p{Nd}]+"
NO_SHAPE = ("", "unknown")


def shape_keywords(described: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` highest-scoring words of each shape: shape, rank, word, reports and other_reports
    that use it, and score. Each report counts once per word; upper and lower case are one."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("summary", F.lit(WORD), F.lit(0)), F.lower))
    reports = described.select(F.lower(F.trim("shape")).alias("shape"), words.alias("words"))
    known = reports.where(F.col("shape").isNotNull() & ~F.col("shape").isin(*NO_SHAPE))
    uses = materialize(
        known.select("shape", F.explode("words").alias("word")).groupBy("shape", "word").agg(F.count(F.lit(1)).alias("reports")), "word-uses"
    )
    totals = uses.groupBy("word").agg(F.sum("reports").alias("all_reports"))
    # One row per shape.
    sizes = known.groupBy("shape").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("m", F.sum("n").over(Window.partitionBy()) - F.col("n"))
    counted = uses.join(totals, "word").join(sizes, "shape").withColumn("other_reports", F.col("all_reports") - F.col("reports"))
    half = lambda count: count + F.lit(0.5)
    used, unused = half(F.col("reports")), half(F.col("n") - F.col("reports"))
    other_used, other_unused = half(F.col("other_reports")), half(F.col("m") - F.col("other_reports"))
    error = F.sqrt(1 / used + 1 / unused + 1 / other_used + 1 / other_unused)
    scored = counted.withColumn("score", (F.log(used / unused) - F.log(other_used / other_unused)) / error)
    # Only the best rows of each task are shuffled for this, since no more are asked for.
    best = Window.partitionBy("shape").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
    return ranked.select("shape", "rank", "word", "reports", "other_reports", "score")
