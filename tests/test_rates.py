"""The model of daily report counts against a plain Newton fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from starlayer.operators import rates


def _plain_fit(days):
    """days: (date, n, moon) -> {term: (ratio, low, high)}"""
    years = sorted({d.year for d, _, _ in days})
    x = np.array(
        [
            [moon, *(d.month == m for m in range(2, 13)), *(d.isoweekday() == w for w in range(2, 8)), *(d.year == y for y in years)]
            for d, _, moon in days
        ],
        float,
    )
    y = np.array([n for _, n, _ in days], float)
    beta = np.zeros(x.shape[1])
    beta[-len(years) :] = np.log(y.mean())
    for _ in range(50):
        mean = np.exp(x @ beta)
        beta += np.linalg.solve(x.T @ (x * mean[:, None]), x.T @ (y - mean))
    mean = np.exp(x @ beta)
    spread = ((y - mean) ** 2 / mean).sum() / (len(y) - x.shape[1])
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * mean[:, None]))) * spread)
    return {t: tuple(np.exp([b, b - 1.96 * s, b + 1.96 * s])) for t, b, s in zip(rates.TERMS, beta, error)}


def test_ratios_match_a_plain_fit_and_gap_years_are_left_out(spark):
    random = np.random.default_rng(3)
    start = dt.date(2001, 1, 1)
    dates = [start + dt.timedelta(days=int(i)) for i in range(365 * 5 + 1)]
    counts = {d: int(random.poisson(0.4 + (d.month == 7) + 0.5 * (d.isoweekday() == 6))) for d in dates if d.year != 2003}
    reports = spark.createDataFrame([(d,) for d, n in counts.items() for _ in range(n)], "date date")
    days = rates.daily_counts(reports)
    found = [tuple(r) for r in days.select("date", "n", "moon").orderBy("date").collect()]
    first, last = min(d for d, n in counts.items() if n), max(d for d, n in counts.items() if n)
    assert [(d, n) for d, n, _ in found] == [(d, n) for d, n in counts.items() if first <= d <= last]
    expected = _plain_fit(found)
    result = {r["term"]: tuple(r)[1:] for r in rates.rate_ratios(days).collect()}
    assert list(result) == rates.TERMS
    for term, values in expected.items():
        assert result[term] == pytest.approx(values, rel=1e-6)


def test_no_estimate_without_enough_days(spark):
    for rows in ([], [(dt.date(2001, 1, 1),)] * 3):
        result = rates.rate_ratios(rates.daily_counts(spark.createDataFrame(rows, "date date"))).collect()
        assert [tuple(r) for r in result] == [(t, None, None, None) for t in rates.TERMS]
