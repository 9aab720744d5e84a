"""Streams that stop and resume, incremental refresh across runs and failures, full refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starlayer.operators import cleaning
from starlayer.plans import jobs, refresh
from starlayer.sources import inputs
from starlayer.sources.tables import TableStore
from starlayer.streaming import reports as S

AS_OF = dt.date(2025, 1, 1)


def _same(a, b):
    cols = a.columns
    b = b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """report_rows split into one file per landing day, oldest first."""
    rows = inputs.report_rows(spark, data_dir("sf0.01"))
    folder = str(tmp_path_factory.mktemp("landing"))
    days = sorted(r.d for r in rows.select(F.to_date("fetched_at").alias("d")).distinct().collect())
    return rows, folder, days


def _drop_days(spark, rows, folder, days):
    for day in days:
        part = rows.where(F.to_date("fetched_at") == F.lit(day)).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(folder, f"day={day.isoformat()}"))


def _stream(spark, rows, folder):
    return (
        spark.readStream.schema(rows.schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(folder)
    )


def test_streams_resume_and_match_batch_results(spark, landing, tmp_path):
    rows, folder, days = landing
    out = str(tmp_path)
    half = len(days) // 2
    _drop_days(spark, rows, folder, days[:half])
    for start in range(2):
        if start == 1:
            _drop_days(spark, rows, folder, days[half:])
        stream = _stream(spark, rows, folder)
        S.run_to_end(S.start_silver_stream(stream, AS_OF, f"{out}/silver", f"{out}/ck_silver"))
        S.run_to_end(S.start_dedup_stream(stream, f"{out}/dedup", f"{out}/ck_dedup"))
        S.run_to_end(S.start_daily_new_stream(stream, AS_OF, f"{out}/daily", f"{out}/ck_daily"))
    silver = S.BatchDirSink(f"{out}/silver").read(spark, cleaning.SILVER)
    assert silver.count() == silver.distinct().count()
    assert _same(silver, cleaning.silver_clean(rows, AS_OF))
    dedup = S.fold_dedup(S.BatchDirSink(f"{out}/dedup").read(spark, S.DEDUP_SCHEMA))
    batch = rows.groupBy(*cleaning.REPORT_COLUMNS).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("copies")
    )
    assert _same(dedup, batch)
    daily = S.fold_daily_new(S.BatchDirSink(f"{out}/daily").read(spark, S.FIRST_SEEN_SCHEMA))
    firsts = (
        cleaning.landed_silver_rows(rows, AS_OF, keep=["fetched_at"])
        .groupBy(*cleaning.SILVER.fieldNames())
        .agg(F.min("fetched_at").alias("f"))
        .groupBy(F.to_date("f").alias("fetch_date"), "state")
        .agg(F.count(F.lit(1)).alias("new_reports"))
    )
    assert _same(daily, firsts)


def _changing_site():
    """Pages of two index pages that gain, repeat and lose links between fetches, made up for the test."""
    table = lambda *cells: "<table><tr><th>City</th></tr>" + "".join(f"<tr><td>{c}</td></tr>" for c in cells) + "</table>"
    index = lambda *links: "<table>" + "".join(f"<a href={link}>x</a>" for link in links) + "</table>"
    site = [
        # day, status, url, body
        (1, 200, "s/a/by_month.html", index("p1", "p2", "p2")),
        (1, 200, "s/a/p1", table("one")),
        (2, 200, "s/a/p2", table("two", "three")),
        (2, 200, "s/a/p3", table("waits")),
        (2, 503, "s/a/p4", "busy"),
        (3, 200, "s/a/./by_month.html", index("p1")),
        (4, 200, "s/a/by_month.html", index("p2", "p3", "p5")),
        (4, 200, "s/a/p2", table("four")),
        (5, 200, "s/a/by_month.html", index("p2", "gone")),
        (5, 200, "s/a/by_month.html", index("p2", "p3")),
        (6, 200, "s/a/p2", table("four")),
        (6, 200, "s/a/p5", ""),
    ]
    day = lambda n: dt.datetime(2024, 5, n, 7)
    return [(i, url, day(n), status, html) for i, (n, status, url, html) in enumerate(site)]


def test_incremental_refresh_survives_stops_and_repeats(spark, tmp_path):
    rows = inputs.report_rows(spark, data_dir("sf0.01"))
    target = refresh.IncrementalSilver(spark, str(tmp_path / "silver"))
    target.run(rows, AS_OF, dt.datetime(2024, 3, 15))
    first_mark = target.mark()
    # A run that stopped while writing leaves a directory without _SUCCESS; readers skip it.
    stopped = f"{target.root}/batch-00000099-mark-1"
    rows.limit(3).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert target.mark() == first_mark
    target.run(rows, AS_OF, dt.datetime(2024, 9, 1))
    target.run(rows, AS_OF)
    assert target.run(rows, AS_OF) == 0
    stored = target.read()
    assert stored.count() == stored.distinct().count()
    assert _same(stored, cleaning.silver_clean(rows, AS_OF))


def test_failed_refresh_changes_no_table(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "lake"))
    pages = inputs.web_pages(spark, data_dir("sf0.01"))
    refresh.full_refresh(store, pages.where("page_id % 2 = 0"), AS_OF)
    before = {name: store.content(name) for name in store.schemas}

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(refresh.star, "fact_counts", fail)
    with pytest.raises(RuntimeError, match="made up"):
        refresh.full_refresh(store, pages, AS_OF)
    assert {name: store.content(name) for name in store.schemas} == before
    monkeypatch.undo()
    refresh.full_refresh(store, pages, AS_OF)
    after = {name: store.content(name) for name in store.schemas}
    assert all(after[name] != before[name] for name in ("bronze", "silver", "fact"))


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_every_file_of_a_table(spark, scratch, files):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/report_rows.parquet")
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/web_pages.parquet")
    rows.repartition(files).write.parquet(f"{scratch}/report_rows.parquet")
    pages.repartition(files).write.parquet(f"{scratch}/web_pages.parquet")
    assert jobs.silver_stream(spark, scratch).count() == jobs.silver(spark, scratch).count() > 0
    assert jobs.stream_dedup_reports(spark, scratch).count() > 0
    assert jobs.bronze_stream_ingest(spark, scratch).count() == jobs.bronze_ingest(spark, scratch).count() > 0


def test_dimension_job_returns_stored_rows(spark, scratch):
    returned = jobs.dim_location(spark, data_dir("sf0.001"), root=scratch)
    assert TableStore(spark, scratch).read("dim_location").count() == returned.count() > 0
