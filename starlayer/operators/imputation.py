"""Guess the shape of reports that lack one from the words of their summary.

The model learns from reports that name a shape (label = shape lower-cased and trimmed;
``unknown`` and ``other`` are not shapes). For every (word, shape) pair it counts documents
with one aggregate and keeps the word as evidence for the shape only when the association is
positive and significant (2x2 chi-square above ``min_chi2``, p < 0.001 by default); the
evidence weight is the smoothed log ratio P(word | shape) / P(word | other shapes). A report's
score for a shape is the shape's log prior plus the weights of its words that are evidence for
that shape, so without evidence the most common shape wins. Words are joined to the selected
(word, shape) weights, so the model is never broadcast whole; only one row per shape (its
prior) is collected.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.near_duplicates import words
from starlayer.plans.materialize import materialize

NOT_SHAPES = ("unknown", "other")
MIN_CHI2 = 10.83


def shape_label(shape) -> F.Column:
    label = F.lower(F.trim(shape))
    return F.when((label != "") & ~label.isin(*NOT_SHAPES), label)


def _doc_words(docs: DataFrame) -> DataFrame:
    """Distinct words of each document."""
    return docs.select("doc_id", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))


def train(docs: DataFrame, min_chi2: float = MIN_CHI2, min_docs: int = 5) -> tuple[DataFrame, list[tuple[str, float]]]:
    """Fit on ``doc_id, text, label``; returns the evidence table (word, label, weight) and
    the per-label log priors."""
    labelled = _doc_words(docs).join(docs.select("doc_id", "label"), "doc_id")
    pair = labelled.groupBy("word", "label").agg(F.count(F.lit(1)).alias("a"))
    word_df = labelled.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    per_label = docs.groupBy("label").agg(F.count(F.lit(1)).alias("docs")).collect()
    total = sum(r["docs"] for r in per_label)
    priors = [(r["label"], math.log(r["docs"] / total)) for r in per_label]
    label_docs = F.create_map(*[x for r in per_label for x in (F.lit(r["label"]), F.lit(float(r["docs"])))])
    n = F.lit(float(total))
    a = F.col("a").cast("double")
    c_docs = F.element_at(label_docs, F.col("label"))
    b = F.col("df").cast("double") - a
    c = c_docs - a
    d = n - a - b - c
    chi2 = n * F.pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d))
    weight = F.log((a + 1) / (c_docs + 2)) - F.log((b + 1) / (n - c_docs + 2))
    evidence = (
        pair.join(word_df, "word")
        .where((F.col("a") >= min_docs) & (a * d > b * c) & (chi2 >= min_chi2))
        .select("word", "label", weight.alias("weight"))
    )
    return evidence, priors


def predict(docs: DataFrame, evidence: DataFrame, priors: list[tuple[str, float]]) -> DataFrame:
    """Best label per ``doc_id`` with its posterior probability, for docs of ``doc_id, text``."""
    label_array = F.array(*[F.struct(F.lit(n).alias("label"), F.lit(p).alias("prior")) for n, p in priors])
    bonus = (
        _doc_words(docs)
        .join(evidence, "word")
        .groupBy("doc_id", "label")
        .agg(F.sum("weight").alias("bonus"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("label", "bonus"))).alias("bonus"))
    )
    scored = docs.select("doc_id").join(bonus, "doc_id", "left").withColumn(
        "scores",
        F.transform(
            label_array,
            lambda lab: F.struct(
                # Rounded, so that the order in which weights are added never decides.
                F.round(lab["prior"] + F.coalesce(F.element_at(F.col("bonus"), lab["label"]), F.lit(0.0)), 6).alias("score"),
                lab["label"].alias("label"),
            ),
        ),
    )
    best = F.array_max("scores")
    norm = F.aggregate(F.transform("scores", lambda s: F.exp(s["score"] - best["score"])), F.lit(0.0), lambda x, y: x + y)
    return scored.select("doc_id", best["label"].alias("predicted_shape"), (F.lit(1.0) / norm).alias("confidence"))


def labelled_docs(rows: DataFrame) -> DataFrame:
    """Distinct (summary, label) of rows that name a shape, with a stable doc id."""
    return (
        rows.select(F.col("Summary").alias("text"), shape_label(F.col("Shape")).alias("label"))
        .where(F.col("label").isNotNull() & F.col("text").isNotNull())
        .distinct()
        .withColumn("doc_id", F.xxhash64("text", "label"))
    )


def held_out_accuracy(rows: DataFrame, test_share: float = 0.2) -> tuple[float, float]:
    """Accuracy on a hash-chosen test share, and the accuracy of always guessing the most
    common shape."""
    docs = labelled_docs(rows)
    in_test = F.pmod(F.col("doc_id"), F.lit(1000)) < int(test_share * 1000)
    train_docs, test_docs = docs.where(~in_test), docs.where(in_test)
    evidence, priors = train(train_docs)
    predicted = predict(test_docs.select("doc_id", "text"), evidence, priors).join(test_docs, "doc_id")
    stats = predicted.agg(
        F.avg((F.col("predicted_shape") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    majority = max(priors, key=lambda x: x[1])[0]
    baseline = test_docs.agg(F.avg((F.col("label") == majority).cast("double"))).first()[0]
    return float(stats["accuracy"] or 0.0), float(baseline or 0.0)


def impute_shapes(rows: DataFrame) -> DataFrame:
    """Reports without a shape, with the guessed shape and its posterior probability."""
    evidence, priors = train(labelled_docs(rows))
    missing = rows.where(F.col("Shape").isNull() | (F.trim(F.col("Shape")) == "")).where(F.col("Summary").isNotNull())
    texts = missing.select(F.col("Summary").alias("text")).distinct().withColumn("doc_id", F.xxhash64("text"))
    guesses = predict(texts, evidence, priors).join(texts, "doc_id").select(
        F.col("text").alias("Summary"), "predicted_shape", "confidence"
    )
    return missing.join(guesses, "Summary", "left")


FOLDS = 5
MIN_EXAMPLES = 100


def guess_described_shapes(reports: DataFrame, folds: int = FOLDS) -> DataFrame:
    """A guess for every report of ``report_id, shape, summary``: report_id, known_shape, guessed_shape.

    Reports are dealt into folds by their id, and each fold is guessed by a model of the others. A
    report's own shape therefore never touches its guess, which can be judged against it. With fewer
    than ``MIN_EXAMPLES`` shapes to learn from a guess is NULL.
    """
    shape = F.lower(F.trim("shape"))
    docs = materialize(
        reports.select(
            F.col("report_id").alias("doc_id"),
            F.col("summary").alias("text"),
            F.when((shape != "") & (shape != "unknown"), shape).alias("label"),
            F.pmod(F.xxhash64("report_id"), F.lit(folds)).alias("fold"),
        ),
        "described-reports",
    )
    named = {r["fold"]: r["count"] for r in docs.where(F.col("label").isNotNull()).groupBy("fold").count().collect()}
    if sum(named.values()) < MIN_EXAMPLES:
        return docs.select(
            F.col("doc_id").alias("report_id"), F.col("label").alias("known_shape"), F.lit(None).cast("string").alias("guessed_shape")
        )
    guesses = []
    for fold in range(folds):
        others = docs.where((F.col("fold") != fold) & F.col("label").isNotNull())
        evidence, priors = train(others.drop("fold"))
        guesses.append(predict(docs.where(F.col("fold") == fold).select("doc_id", "text"), evidence, priors))
    guessed = reduce(DataFrame.unionByName, guesses)
    return docs.join(guessed, "doc_id").select(
        F.col("doc_id").alias("report_id"), F.col("label").alias("known_shape"), F.col("predicted_shape").alias("guessed_shape")
    )


def share_correct(guesses: DataFrame) -> float | None:
    """Share of right guesses among reports that name a shape; None if there are none."""
    return guesses.agg(F.avg((F.col("guessed_shape") == F.col("known_shape")).cast("double"))).first()[0]
