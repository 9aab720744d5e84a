"""Keywords of shapes against counts in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from conftest import data_dir
from starlayer.plans import jobs
from starlayer.sources import inputs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keywords_equal_plain_counts(spark, scale):
    sizes, uses = Counter(), {}
    for r in inputs.read_input(spark, data_dir(scale), "described_reports").collect():
        shape = (r.shape or "").strip(" ").lower()
        if shape not in ("", "unknown"):
            sizes[shape] += 1
            uses.setdefault(shape, Counter()).update({w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", r.summary or "")})
    total, odds = sum(uses.values(), Counter()), lambda k, n: math.log((k + 0.5) / (n - k + 0.5))
    expected = {}
    for shape, counts in uses.items():
        n, m, scored = sizes[shape], sum(sizes.values()) - sizes[shape], []
        for word, a in counts.items():
            b = total[word] - a
            error = math.sqrt(sum(1 / (k + 0.5) for k in (a, n - a, b, m - b)))
            scored.append((-round((odds(a, n) - odds(b, m)) / error, 9), word, a, b))
        for rank, (score, word, a, b) in enumerate(sorted(scored)[:20], 1):
            expected[shape, rank] = (word, a, b, -score)
    found = {(r.shape, r["rank"]): (r.word, r.reports, r.other_reports, round(r.score, 9)) for r in jobs.shape_keywords(spark, data_dir(scale)).collect()}
    assert found.keys() == expected.keys()
    for key, (word, a, b, score) in expected.items():
        assert found[key][:3] == (word, a, b) and abs(found[key][3] - score) < 1e-6
