"""Estimates within their stated error, samples, near-duplicate clusters against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re

from pyspark.sql import functions as F

from conftest import data_dir
from starlayer.operators import approx, near_duplicates, reports
from starlayer.plans import jobs
from starlayer.plans.materialize import materialize

AS_OF = dt.date(2025, 1, 1)


def test_distinct_cities_within_ten_percent(spark):
    sv = jobs.silver(spark, data_dir("sf0.01"))
    exact = {r.state: r.n for r in sv.groupBy("state").agg(F.countDistinct("city").alias("n")).collect()}
    est = {r.state: r.cities for r in approx.approx_distinct_cities_by_state(sv).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.1 * exact[s] for s in exact)


def test_lag_percentiles_within_rank_error(spark):
    lags = reports.posting_lag_rows(jobs.inputs.report_rows(spark, data_dir("sf0.01")), AS_OF)
    by_year = collections.defaultdict(list)
    for r in lags.where(F.col("lag").isNotNull()).collect():
        by_year[r.year].append(r.lag)
    for r in approx.approx_lag_percentiles(lags).collect():
        values = sorted(by_year[r.year])
        n = len(values)
        tolerance = max(1, 0.01 * n)
        for q, got in ((0.5, r.median_lag), (0.9, r.p90_lag)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.year, got)
            assert min(abs(k - q * n) for k in ranks) <= tolerance + 1


def test_frequent_shapes_meet_the_bounds(spark):
    sv = jobs.silver(spark, data_dir("sf0.01"))
    n = sv.count()
    exact = {r.shape: r.n for r in sv.groupBy("shape").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.shape: r.reports for r in approx.frequent_shapes(sv).collect()}
    for shape, count in exact.items():
        if count >= 0.02 * n:
            assert shape in got
        if count < 0.01 * n:
            assert shape not in got
    assert all(abs(got[s] - exact[s]) <= 0.005 * n for s in got)


def test_sample_is_reproducible_and_bounded(spark):
    sv = jobs.silver(spark, data_dir("sf0.01"))
    a = approx.sample_by_hash(sv.repartition(3), 0.01, seed=7)
    b = approx.sample_by_hash(sv.repartition(11), 0.01, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(sv).count() == 0
    per_state = {r.state: r.n for r in sv.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.state: r.n for r in a.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}
    for state, n in per_state.items():
        mean = n * 0.01
        assert abs(kept.get(state, 0) - mean) <= 4 * math.sqrt(mean) + 2
    other = approx.sample_by_hash(sv, 0.01, seed=8)
    assert other.exceptAll(a).count() > 0


def _brute_force_clusters(items, threshold=0.8):
    def shingle_set(text):
        words = re.findall(r"[^\W_]+", text.lower())
        if not words:
            return frozenset()
        if len(words) < 3:
            return frozenset([" ".join(words)])
        return frozenset(" ".join(words[i : i + 3]) for i in range(len(words) - 2))

    blocks = collections.defaultdict(list)
    for it in items:
        blocks[it[:3]].append(it)
    parent = {it: it for it in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for group in blocks.values():
        sets = [shingle_set(it[3]) for it in group]
        for i in range(len(group)):
            for j in range(i + 1, len(group)):
                a, b = sets[i], sets[j]
                if a and b and len(a & b) >= threshold * len(a | b) - 1e-12:
                    parent[find(group[i])] = find(group[j])
    clusters = collections.defaultdict(set)
    for it in items:
        clusters[find(it)].add(it)
    return {frozenset(c) for c in clusters.values() if len(c) >= 2}


def test_near_duplicates_match_brute_force(spark):
    sv = jobs.silver(spark, data_dir("sf0.01"))
    ordered = sv.orderBy(*sv.columns)
    # Made-up near copies: reports of the same place and day with an edited summary.
    extra = (
        ordered.limit(40)
        .withColumn("summary", F.concat(F.col("summary"), F.lit(" [edited]")))
        .unionByName(ordered.limit(5).withColumn("summary", F.upper("summary")))
    )
    data = sv.unionByName(extra).checkpoint()
    items = {tuple(r) for r in data.select("state", "city", "date", "summary").distinct().collect()}
    want = _brute_force_clusters(items)
    got_rows = near_duplicates.near_duplicate_reports(data).collect()
    got = collections.defaultdict(set)
    for r in got_rows:
        got[r.cluster_id].add((r.state, r.city, r.date, r.summary))
        assert r.cluster_size >= 2
    assert {frozenset(c) for c in got.values()} == want
    assert want


def test_prefix_length_is_exact(spark):
    sizes = spark.range(1, 200).select(F.col("id").cast("int").alias("n"))
    got = {r.n: r.p for r in sizes.select("n", near_duplicates.prefix_length(F.col("n"), 0.8).alias("p")).collect()}
    for n, p in got.items():
        assert p == near_duplicates.min_prefix_size(n, 0.8) == n - (4 * n + 4) // 5 + 1


def test_components_of_a_long_chain(spark):
    # A made-up path graph 0-1-2-...-199 plus a separate pair; one component each.
    edges = spark.createDataFrame([(i, i + 1) for i in range(199)] + [(500, 501)], "a long, b long")
    labels = {r.node: r.label for r in near_duplicates.connected_components(edges).collect()}
    assert {labels[i] for i in range(200)} == {0}
    assert labels[500] == labels[501] == 500


def test_cluster_summary_counts_clusters(spark):
    # Made-up clustered items: two clusters in one state and year, one in another.
    rows = [
        ("AZ", "Mesa", dt.date(2001, 1, 1), "a", 1, 2),
        ("AZ", "Mesa", dt.date(2001, 1, 1), "b", 1, 2),
        ("AZ", "Tempe", dt.date(2001, 5, 1), "c", 2, 3),
        ("AZ", "Tempe", dt.date(2001, 5, 1), "d", 2, 3),
        ("AZ", "Tempe", dt.date(2001, 5, 1), "e", 2, 3),
        ("CA", "Napa", dt.date(1999, 2, 2), "f", 3, 2),
        ("CA", "Napa", dt.date(1999, 2, 2), "g", 3, 2),
    ]
    df = spark.createDataFrame(
        rows, "state string, city string, date date, summary string, cluster_id long, cluster_size long"
    )
    got = {(r.state, r.year): (r.clusters, r.items, r.largest) for r in near_duplicates.cluster_summary(df).collect()}
    assert got == {("AZ", 2001): (2, 5, 3), ("CA", 1999): (1, 2, 2)}


def test_only_ids_are_repeated_for_each_shingle(spark):
    schema = "item_id long, state string, city string, date date, shingles array<long>"
    pairs = near_duplicates.similar_pairs(spark.createDataFrame([], schema), checkpoint=False)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    repeated = [line for line in plan if "Generate explode(" in line]
    assert repeated and not any("shingles" in line for line in repeated)


def test_summary_of_near_copies_takes_each_landed_row_once(spark, monkeypatch):
    # Silver itself isn't built: near-copies merge repeated rows on their own.
    monkeypatch.setattr(jobs, "silver", None)
    rows = jobs.near_duplicate_summary(spark, data_dir("sf0.001")).collect()
    assert all(r.largest >= 2 and r.items >= 2 * r.clusters for r in rows)


def test_summary_of_near_copies_neither_stores_nor_shuffles_texts(spark, monkeypatch):
    stored = []

    def store(df, *name):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        stored.append((df.columns, "Aggregate" in plan))
        return materialize(df, *name)

    monkeypatch.setattr(near_duplicates, "materialize", store)
    jobs.near_duplicate_summary(spark, data_dir("sf0.001"))
    assert stored[0][0] == ["item_id", "shingles", "state", "city", "date"] and not stored[0][1]
    assert not any("summary" in columns for columns, _ in stored)


def test_repeated_rows_count_once_among_near_copies(spark):
    # Made-up reports: two near-copies and one with the same words, each landed three times.
    text = " ".join(f"w{i}" for i in range(40))
    rows = [("AZ", "Mesa", dt.date(2001, 1, 1), t) for t in (text, text + " more", text.upper())] * 3
    df = spark.createDataFrame(rows, "state string, city string, date date, summary string")
    got = near_duplicates.near_duplicate_reports(df).collect()
    assert sorted(r.summary for r in got) == sorted({r[3] for r in rows})
    assert {r.cluster_size for r in got} == {3}
    clustered = near_duplicates.clustered_rows(df, ["state", "date"])
    assert [tuple(r) for r in near_duplicates.cluster_summary(clustered).collect()] == [("AZ", 2001, 1, 3, 3)]
