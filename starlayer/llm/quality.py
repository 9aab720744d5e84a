"""Quality rules for documents: simple limits, then robust multivariate outliers.

Each text is described by a few counts. Texts that are too short or mostly repeat themselves
fail at once. The others are compared with the documents of their own language and source: a
minimum-covariance-determinant estimate finds the centre and spread of the best-behaved share of
the group's transformed counts, and documents at a large Mahalanobis distance from it are
rejected. All of it consists of built-in column functions and aggregates.

A group with fewer than ``MIN_GROUP`` documents is pooled with the small groups of its language,
and if these are still too few, compared with all documents. Where even these are too few to
estimate from, only the simple limits apply. A NULL language or source is a value of its own.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import text as tx
from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

SYMBOLS = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3

# Transformed statistics, each with the smallest standard deviation that is assumed for it. Most
# documents have no symbols or repeated lines at all; without a floor their spread would be zero.
SPREAD_FLOORS = {"length": 0.5, "word_length": 0.5, "symbols": 0.7, "dup_lines": 0.7, "repeats": 0.7}
CORE_SHARE = 0.75
STEPS = 3
MIN_GROUP = 200
# Tables of groups and their estimates up to this many rows are sent to all executors (about 50 MB).
SMALL_TABLE_ROWS = 100_000
# For five normal variables: what the covariance of the innermost 75% is multiplied by to estimate
# that of all, and the squared distance that one in ten thousand exceeds.
CONSISTENCY = 1.41
CUTOFF = 25.74


def run_hash(*words: Column) -> Column:
    return F.xxhash64(*words)


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` (long), which replace columns of these names.

    ``n_repeat_words`` counts the words that lie in a run of three words found at least twice in
    the text. Each run becomes one long, its hash in the high part and its position in the low
    part, so that one sort of plain longs brings equal runs together. Where hashes agree, the words
    themselves are compared, since in very long texts different runs meet in the same hash.
    """
    word_list, line_list, runs, hits = tx.unused(docs, "_words", "_lines", "_runs", "_hits")
    kept = [F.col(c) for c in docs.columns if c.lower() not in COUNTS]
    text = tx.whole(text_col)
    n = F.col("n_words")

    def run_key(word: Column, i: Column) -> Column:
        run = run_hash(word, *[F.get(F.col(word_list), i + k) for k in range(1, WINDOW)])
        high = F.shiftrightunsigned(run, 2)
        return high - high % F.size(word_list) + i

    def same_words(key: Column, other: Column) -> Column:
        word = lambda k, step: F.get(F.col(word_list), (k % n).cast("int") + step)
        return reduce(and_, [word(key, step) == word(other, step) for step in range(WINDOW)])

    def repeated(key: Column, i: Column) -> Column:
        run, around = key - key % n, [F.get(F.col(runs), i - 1), F.get(F.col(runs), i + 1)]
        meets = [F.coalesce(run == other - other % n, F.lit(False)) for other in around]
        equal = [meet & same_words(key, other) for meet, other in zip(meets, around)]
        # Between two equal runs may lie another one with their hash.
        farther = lambda: F.exists(runs, lambda other: (run == other - other % n) & (other != key) & same_words(key, other))
        return F.when(equal[0] | equal[1], True).when(meets[0] | meets[1], farther()).otherwise(False)

    def newly_covered(start: Column, i: Column) -> Column:
        following = F.get(F.col(hits), i + 1)
        return F.least(F.coalesce(following - start, F.lit(WINDOW)), F.lit(WINDOW))

    split = docs.select(
        *kept,
        tx.words(text).alias(word_list),
        F.filter(tx.lines(text), tx.has_word).alias(line_list),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    keyed = split.select(
        *kept,
        word_list,
        F.size(word_list).cast("long").alias("n_words"),
        F.char_length(F.array_join(word_list, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size(line_list) - F.size(F.array_distinct(line_list))).cast("long").alias("n_dup_lines"),
        F.sort_array(
            F.transform(F.slice(word_list, F.lit(1), F.greatest(F.size(word_list) - WINDOW + 1, F.lit(0))), run_key)
        ).alias(runs),
    )
    found = keyed.select(
        *kept, *COUNTS[:4], F.sort_array(F.transform(F.filter(runs, repeated), lambda k: k % n)).alias(hits)
    )
    return found.select(
        *kept,
        *COUNTS[:4],
        F.aggregate(F.transform(hits, newly_covered), F.lit(0).cast("long"), lambda a, b: a + b).alias(COUNTS[4]),
    )


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _statistics() -> list[Column]:
    """The counts of a document with words, transformed to be roughly symmetric."""
    per_word = lambda c: F.log1p(100 * F.col(c) / F.col("n_words"))
    return [
        F.log("n_words"),
        F.col("word_chars") / F.col("n_words"),
        per_word("n_symbols"),
        per_word("n_dup_lines"),
        per_word("n_repeat_words"),
    ]


DIMENSIONS = range(len(SPREAD_FLOORS))
PAIRS = [(i, j) for i in DIMENSIONS for j in range(i + 1)]


def _factored(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l<i>_<j>`` of the covariance ``c<i>_<j>`` and ``log_det``."""
    for j in DIMENSIONS:
        inner = lambda i: sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
        # Rounding may leave a trifle below zero where the floor is all there is.
        floor = list(SPREAD_FLOORS.values())[j] ** 2
        diagonal = F.sqrt(F.greatest(F.col(f"c{j}_{j}") + F.lit(floor) - inner(j), F.lit(floor)))
        estimates = estimates.withColumn(f"l{j}_{j}", diagonal)
        estimates = estimates.withColumns(
            {f"l{i}_{j}": (F.col(f"c{i}_{j}") - inner(i)) / F.col(f"l{j}_{j}") for i in DIMENSIONS if i > j}
        )
    return estimates.withColumn("log_det", sum((F.log(f"l{i}_{i}") for i in DIMENSIONS), F.lit(0.0)))


def _distance(values: list[Column], estimate: str = "") -> Column:
    """Squared Mahalanobis distance from the centre ``m<i>`` by forward substitution.

    ``estimate`` is the prefix of the columns that hold the centre and factor.
    """
    y: list[Column] = []
    for i, value in enumerate(values):
        explained = sum((F.col(f"{estimate}l{i}_{k}") * y[k] for k in range(i)), F.lit(0.0))
        y.append((value - F.col(f"{estimate}m{i}") - explained) / F.col(f"{estimate}l{i}_{i}"))
    return sum((v * v for v in y), F.lit(0.0))


def _moments(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in DIMENSIONS],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in PAIRS],
    )


def _medians(rows: DataFrame) -> DataFrame:
    """Medians as the centre and interquartile ranges as the spread, in the form of ``_moments``."""
    cuts = rows.groupBy("pool").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in DIMENSIONS],
    )
    spread = lambda i: F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(2))
    return cuts.select(
        "pool",
        "n",
        *[F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in DIMENSIONS],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"c{i}_{j}") for i, j in PAIRS],
    )


def _pools(counted: DataFrame, group: Column) -> DataFrame:
    """Which pool each language and source belongs to: group, pool."""
    sizes = (
        counted.where(~base_failed())
        .groupBy(group.alias("group"), F.to_json(F.struct("lang")).alias("language"))
        .agg(F.count(F.lit(1)).alias("size"))
    )
    small = sizes.where(F.col("size") < MIN_GROUP).groupBy("language").agg(F.sum("size").alias("together"))
    return sizes.join(small, "language", "left").select(
        "group",
        F.when(F.col("size") >= MIN_GROUP, F.col("group"))
        .when(F.col("together") >= MIN_GROUP, F.col("language"))
        .otherwise("all")
        .alias("pool"),
    )


def _compared(pools: DataFrame) -> DataFrame:
    """Which pools are estimated from each group: its own, and the pool of all where one needs it."""
    if pools.where("pool = 'all'").isEmpty():
        return pools
    return pools.unionByName(pools.select("group", F.lit("all").alias("pool"))).distinct()


def _beside(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows with a table of one row, or a few, for each pool or group. As a rule it is small and is
    sent to all executors, so that a large pool isn't gathered in one task; otherwise both are shuffled."""
    return rows.join(F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table, keys, how)


def minimum_covariance(rows: DataFrame) -> DataFrame:
    """A robust centre ``m<i>`` and Cholesky factor ``l<i>_<j>`` for each ``pool`` of ``x<i>``.

    Two first guesses, one from medians and one from all rows, are improved in steps that each
    re-estimate from the share ``CORE_SHARE`` of rows that lie closest; no step can increase the
    determinant. The guess that ends with the smaller determinant is taken. Only estimates pass
    from step to step, never rows.
    """
    guesses = _medians(rows).withColumn("start", F.lit(0)).unionByName(
        _moments(rows, "pool").withColumn("start", F.lit(1))
    )
    estimates = materialize(_factored(guesses))
    for _ in range(STEPS):
        measured = _beside(rows, estimates.drop("n"), ["pool"]).withColumn("d2", _distance([F.col(f"x{i}") for i in DIMENSIONS]))
        nearest = materialize(
            measured.groupBy("pool", "start").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("core"))
        )
        core = _beside(measured, nearest, ["pool", "start"]).where(F.col("d2") <= F.col("core"))
        estimates = materialize(_factored(_moments(core, "pool", "start")))
    best = estimates.groupBy("pool").agg(F.min_by(F.struct(*estimates.drop("pool").columns), "log_det").alias("e"))
    return best.select("pool", "e.*")


def judged(counted: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that have the counts, ``lang`` and ``source``.

    ``counted`` is read several times, so it should be a stored table.
    """
    own_group, estimate = tx.unused(counted, "_group", "_estimate")
    group = F.to_json(F.struct("lang", "source"))
    pools = materialize(_pools(counted, group))
    passed = counted.where(~base_failed()).select(
        group.alias("group"), *[x.cast("double").alias(f"x{i}") for i, x in enumerate(_statistics())]
    )
    rows = _beside(passed, _compared(pools), ["group"]).drop("group")
    estimates = materialize(pools.join(minimum_covariance(rows), "pool").where(F.col("n") >= CORE_SHARE * MIN_GROUP))
    fields = [f for f in estimates.columns if f not in ("pool", "group", "start", "n", "log_det")]
    by_group = estimates.select(F.col("group").alias(own_group), F.struct(*fields).alias(estimate))
    joined = _beside(counted.withColumn(own_group, group), by_group, [own_group], "left")
    near = _distance(_statistics(), f"{estimate}.") <= CUTOFF * CONSISTENCY
    return joined.select(
        *[F.col(c) for c in counted.columns if c.lower() not in ("base_failed", "kept")],
        base_failed().alias("base_failed"),
        F.when(base_failed(), False).otherwise(F.coalesce(near, F.lit(True))).alias("kept"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document: doc_id, the counts, base_failed, kept."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text", "lang", "source")
    counted = materialize(with_counts(docs).drop("text"), "document-counts")
    return judged(counted).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns.

    Only counts are stored, under a digest of the document, so no copy of the texts stays behind on disk.
    The digest covers ``doc_id``, which spreads the copies of a text over all tasks.
    """
    [document] = tx.unused(docs, "_document")
    digest = F.unhex(F.md5(F.concat(F.to_json(F.struct("doc_id", "lang", "source")), tx.whole("text"))))
    counts = with_counts(docs.select(digest.alias(document), "lang", "source", "text")).drop("text")
    good = judged(materialize(counts, "document-counts")).where("kept").select(document)
    # Both sides grow with the corpus, so neither is ever sent to all executors.
    return docs.withColumn(document, digest).join(good.hint("merge"), document, "left_semi").select(*docs.columns)
