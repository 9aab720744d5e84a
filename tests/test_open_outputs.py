"""Durations, report versions and shape guessing: hand-made cases and brute-force checks."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starlayer.operators import durations, imputation, versions
from starlayer.sources import inputs


@pytest.mark.parametrize(
    "text, seconds",
    [
        ("5 minutes", 300.0),
        ("1-2 hr", 5400.0),
        ("~10 mins", 600.0),
        ("0:30", 30.0),
        ("1:00:00", 3600.0),
        ("few seconds", 3.0),
        ("several minutes", 300.0),
        ("a minute", 60.0),
        ("half an hour", 1800.0),
        ("30 to 45 sec", 37.5),
        ("2 days", 172800.0),
        ("  15 Min ", 900.0),
        ("ongoing", None),
        ("unknown", None),
        ("all night", None),
        ("", None),
        (None, None),
    ],
)
def test_duration_seconds(spark, text, seconds):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(durations.duration_seconds(F.col("d")).alias("s")).first().s == seconds


def test_versions_match_brute_force(spark):
    rows = inputs.report_rows(spark, data_dir("sf0.01"))
    got = versions.report_versions(rows).collect()
    history = collections.defaultdict(set)
    for r in rows.select(*versions.REPORT_IDENTITY, *versions.VERSIONED, "fetched_at").collect():
        history[tuple(r[c] for c in versions.REPORT_IDENTITY)].add(
            (r.fetched_at, tuple(r[c] for c in versions.VERSIONED))
        )
    expected = {}
    for key, seen in history.items():
        chain = []
        for fetched_at, value in sorted(seen, key=lambda x: (x[0], tuple("" if v is None else v for v in x[1]))):
            if not chain or chain[-1][1] != value:
                chain.append((fetched_at, value))
        expected[key] = chain
    by_key = collections.defaultdict(list)
    for r in got:
        by_key[tuple(r[c] for c in versions.REPORT_IDENTITY)].append(r)
    assert set(by_key) == set(expected)
    for key, chain in expected.items():
        rs = sorted(by_key[key], key=lambda r: r.version)
        assert [(r.valid_from, tuple(r[c] for c in versions.VERSIONED)) for r in rs] == chain
        assert [r.is_current for r in rs] == [False] * (len(rs) - 1) + [True]
        assert all(a.valid_to == b.valid_from for a, b in zip(rs, rs[1:]))


def test_shape_guess_learns_real_signal(spark):
    # Made-up reports whose summaries name their shape half of the time.
    shapes = ["triangle", "disk", "light", "orb"]
    filler = ["bright", "night", "sky", "moving", "slow", "west", "east", "quiet"]
    rows = []
    for i in range(1200):
        shape = shapes[i % 4]
        words = [filler[(i * 7 + k) % len(filler)] for k in range(6)]
        if i % 2 == 0:
            words.insert(i % 5, shape)
        rows.append((shape.title() if i % 10 else None, " ".join(words) + f" n{i}"))
    df = spark.createDataFrame(rows, "Shape string, Summary string")
    accuracy, baseline = imputation.held_out_accuracy(df)
    assert accuracy > baseline + 0.2


def test_shape_guess_never_below_majority_without_signal(spark):
    accuracy, baseline = imputation.held_out_accuracy(inputs.report_rows(spark, data_dir("sf0.01")))
    assert accuracy >= baseline - 0.02


def test_imputed_rows_are_the_rows_without_shape(spark):
    rows = inputs.report_rows(spark, data_dir("sf0.01"))
    out = imputation.impute_shapes(rows)
    missing = rows.where(F.col("Shape").isNull() | (F.trim("Shape") == "")).where(F.col("Summary").isNotNull())
    assert out.count() == missing.count()
    assert out.where(F.col("predicted_shape").isNull()).count() == 0
