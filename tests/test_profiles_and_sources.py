"""Column profile, unusual months, meteor showers, silver of several sources, shapes guessed from texts."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from starlayer.operators import imputation, reports
from starlayer.plans.ingest import silver_of_sources
from starlayer.plans.refresh import compact_tables
from starlayer.schemas import REPORT_COLUMNS
from starlayer.sources.tables import TableStore

TEXTS = ", ".join(f"{c} string" for c in REPORT_COLUMNS)


def _report(**values):
    usual = dict(zip(REPORT_COLUMNS, ["01/02/03 04:05", "Mesa", "AZ", "USA", "Disk", "5 min", "seen", "01/05/03", None]))
    return tuple((usual | values)[c] for c in REPORT_COLUMNS)


def test_profile_counts_missing_blank_and_frequent_values(spark):
    rows = [_report(City=c, Images=None) for c in ["b", "b", "a", "a", "  ", "", None, "\U0001f6f8\U0001f6f8\U0001f6f8"]]
    got = {r.column_name: tuple(r)[1:] for r in reports.report_column_profile(spark.createDataFrame(rows, TEXTS)).collect()}
    assert got["City"] == (8, 1, 2, 5, 0, 3, "a", 2)
    assert got["Images"] == (8, 8, 0, 0, None, None, None, 0)
    empty = reports.report_column_profile(spark.createDataFrame([], TEXTS)).collect()
    assert sorted(tuple(r) for r in empty) == sorted((c, 0, 0, 0, 0, None, None, None, 0) for c in REPORT_COLUMNS)


def test_unusual_months_against_plain_python(spark):
    counts = {(2000 + m // 12, m % 12 + 1): (m * 7) % 5 for m in range(40)}
    counts[2000, 1] = counts[2003, 4] = 9
    days = [("AZ", dt.date(y, m, 1 + k)) for (y, m), n in counts.items() for k in range(n)] + [("NV", dt.date(2001, 1, 1))]
    got = reports.unusual_months_by_state(spark.createDataFrame(days, "state string, date date")).orderBy("month_start").collect()
    series = [counts[key] for key in sorted(counts)]
    assert len(got) == len(series) - 24
    for i, row in enumerate(got, start=24):
        mean, spread = statistics.fmean(series[i - 24 : i]), statistics.pstdev(series[i - 24 : i])
        assert (row.state, row.reports) == ("AZ", series[i])
        assert (row.expected, row.spread) == pytest.approx((mean, spread))
        assert row.score == pytest.approx((series[i] - mean) / max(spread, 1))


def test_showers_reach_over_the_turn_of_the_year(spark):
    days = [(dt.date(2001, 12, 31),), (dt.date(2002, 1, 1),), (dt.date(2002, 1, 1),), (dt.date(2002, 1, 7),)]
    silver = spark.createDataFrame(days, "date date")
    got = {r.shower: (r.dates, r.reports) for r in reports.reports_by_meteor_shower(silver).collect()}
    assert got == {"Quadrantids": (5, 2), "none": (3, 2)}
    wide = {r.shower: r.dates for r in reports.reports_by_meteor_shower(silver, days_around=9).collect()}
    assert wide == {"Quadrantids": 8, "Ursids": 1}


def test_sources_in_any_order_or_twice_give_one_silver(spark, scratch):
    a = spark.createDataFrame([_report(), _report(City="N/A"), _report(City="n/A")], TEXTS)
    b = spark.createDataFrame([_report(), _report(City="Yuma", Images="NA"), _report(DateTime=None)], TEXTS)
    as_of = dt.date(2025, 1, 1)

    def cities(name, **sources):
        return sorted(r.city for r in silver_of_sources(TableStore(spark, f"{scratch}/{name}"), sources, as_of).collect())

    assert cities("one", a=a, b=b) == cities("two", b=b.select(*reversed(b.columns)), a=a, again=a) == ["Mesa", "Yuma", "n/A"]
    with pytest.raises(ValueError):
        cities("none")


def test_own_shape_never_changes_its_guess(spark):
    # Made-up reports whose texts mostly name a word of their shape.
    hints = {"disk": "saucer", "light": "glow", "orb": "ball"}
    rows = [(i, s.upper() + " ", f"{hints[s]} in the sky {i % 7}") for i in range(300) for s in [list(hints)[i % 3]]]
    rows += [(1000, None, None), (1001, "Unknown", "SAUCER   in the SKY"), (1002, "", "?!")]
    schema = "report_id long, shape string, summary string"
    first = {r.report_id: r for r in imputation.guess_described_shapes(spark.createDataFrame(rows, schema)).collect()}
    assert len(first) == len(rows) and all(r.guessed_shape in hints for r in first.values())
    assert first[1001].guessed_shape == "disk" and first[1001].known_shape is None
    assert sum(r.guessed_shape == r.known_shape for r in first.values()) == 300
    changed = [(i, "orb" if i == 0 else s, t) for i, s, t in reversed(rows)]
    second = {r.report_id: r for r in imputation.guess_described_shapes(spark.createDataFrame(changed, schema)).collect()}
    assert second[0].guessed_shape == first[0].guessed_shape == "disk"
    few = imputation.guess_described_shapes(spark.createDataFrame(rows[:50], schema))
    assert few.where(F.col("guessed_shape").isNotNull()).count() == 0


def test_compaction_leaves_full_size_and_single_files(spark, scratch):
    store = TableStore(spark, scratch, {"t": spark.range(0).schema, "single": spark.range(0).schema})
    store.overwrite("t", spark.range(5000).repartition(4), compact=False, vacuum=False, rebalance=False)
    store.overwrite("single", spark.range(3).coalesce(1))
    single = store.parts("single")
    assert not store.compact("t", target_bytes=100)
    got = {r.table_name: tuple(r)[1:] for r in compact_tables(store).collect()}
    assert got == {"t": (5000, 4, 1), "single": (3, 1, 1)}
    assert store.parts("single") == single
