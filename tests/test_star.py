"""Star building on rows with repeats and NULLs, checks, keys and location upserts."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starlayer.operators import cleaning, star
from starlayer.plans import jobs
from starlayer.plans.refresh import build_star, read_star, refresh_star
from starlayer.schemas import DIMENSIONS, FACT_MEASURES, SILVER
from starlayer.sources.tables import TableStore

D = dt.date(2020, 5, 1)


def _silver_rows():
    # Made-up silver rows for the test, with a repeat and a NULL city.
    base = ["Phoenix", "AZ", "USA", "Light", "5 min", "Lights", "No", D, 2020, 5, "Friday", 18, 21, 0.6]
    other = ["Mesa", "AZ", "USA", "Disk", "1 hr", "Disk", "Yes", D, 2020, 5, "Friday", 18, 22, 0.6]
    with_null = list(base)
    with_null[0] = None
    return [tuple(base), tuple(base), tuple(other), tuple(with_null)]


def test_fact_counts_on_repeats_and_nulls(spark):
    rows = spark.createDataFrame(_silver_rows(), SILVER)
    clean = rows.na.drop().distinct()
    dims = {name: star.build_dimension(clean, name) for name in DIMENSIONS}
    fact = star.fact_from_dimensions(rows, dims).collect()
    # Brute force: group the rows by their id tuple.
    ids = {}
    for name, (id_col, attrs) in DIMENSIONS.items():
        ids[name] = {tuple(r[a] for a in attrs): r[id_col] for r in dims[name].collect()}
    expected = collections.Counter()
    measures = collections.defaultdict(lambda: collections.Counter())
    for r in rows.collect():
        key = tuple(ids[n].get(tuple(r[a] for a in attrs)) for n, (_, attrs) in DIMENSIONS.items())
        expected[key] += 1
        for dst, src in FACT_MEASURES:
            measures[key][dst] += r[src] is not None
    assert len(fact) == len(expected) == 3
    for f in fact:
        key = tuple(f[id_col] for id_col, _ in DIMENSIONS.values())
        for dst, _ in FACT_MEASURES:
            assert f[dst] == measures[key][dst]
    assert any(f["location_id"] is None and f["city_count"] == 0 for f in fact)
    assert max(f["state_count"] for f in fact) == 2


def test_hash_fact_equals_join_fact(spark):
    sv = jobs.silver(spark, data_dir("sf0.01"))
    dims = {name: star.build_dimension(sv, name) for name in DIMENSIONS}
    a = star.fact_from_silver(sv)
    b = star.fact_from_dimensions(sv, dims)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keys_do_not_depend_on_partitioning(spark):
    sv = jobs.silver(spark, data_dir("sf0.01"))
    one = star.build_dimension(sv.coalesce(1), "dim_location")
    many = star.build_dimension(sv.repartition(13), "dim_location")
    assert one.exceptAll(many).count() == 0


def test_key_renders_nulls_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r.k for r in df.select(star.surrogate_key("x", "y").alias("k")).collect()]
    assert keys[0] != keys[1]


def test_built_star_passes_checks_and_corruption_is_found(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite("silver", jobs.silver(spark, data_dir("sf0.001")))
    t = build_star(store)
    dims = {name: t[name] for name in DIMENSIONS}
    checks = {r.check_name: r.failures for r in star.consistency_checks(store.read("silver"), dims, t["fact"]).collect()}
    assert set(checks) == {f"{n}_id_unique" for n in DIMENSIONS} | {"fact_ids_found", "fact_rebuilds_silver"}
    assert all(v == 0 for v in checks.values())
    broken = dict(dims)
    loc = dims["dim_location"]
    broken["dim_location"] = loc.unionByName(loc.limit(1))
    fact = t["fact"].withColumn(
        "astro_id", F.when(F.col("location_id") == F.lit(loc.first()["location_id"]), F.lit(None)).otherwise(F.col("astro_id"))
    )
    checks = {r.check_name: r.failures for r in star.consistency_checks(store.read("silver"), broken, fact).collect()}
    assert checks["fact_ids_found"] > 0
    assert checks["dim_location_id_unique"] == 2
    assert checks["fact_rebuilds_silver"] > 0


def test_collision_is_reported(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b")], "location_id long, city string")
    with pytest.raises(star.KeyCollisionError):
        star.assert_unique_ids(dim, "location_id")


def _with_short_keys(monkeypatch, bits):
    """Keys of so few bits clash, as keys of 63 bits do among billions of rows."""
    whole = star.dimension_key
    monkeypatch.setattr(star, "dimension_key", lambda name, attempt=0: whole(name, attempt) % (1 << bits))


def _checked(store):
    t = read_star(store)
    fact = t.pop("fact")
    return {r.check_name: r.failures for r in star.consistency_checks(store.read("silver"), t, fact).collect()}


def test_star_with_clashing_keys_is_consistent(spark, scratch, monkeypatch):
    _with_short_keys(monkeypatch, 12)
    store = TableStore(spark, scratch)
    store.overwrite("silver", jobs.silver(spark, data_dir("sf0.001")))
    build_star(store)
    stored = store.read("dim_description")
    moved = stored.where(F.col("description_id") != star.dimension_key("dim_description"))
    assert moved.count() > 10
    assert set(_checked(store).values()) == {0}


@pytest.mark.parametrize("bits", [62, 13])
def test_refreshed_star_keeps_ids_and_equals_a_rebuild(spark, scratch, monkeypatch, bits):
    _with_short_keys(monkeypatch, bits)
    rows = jobs.inputs.report_rows(spark, data_dir("sf0.001"))
    as_of, cutoff = dt.date(2025, 1, 1), F.lit(dt.datetime(2024, 6, 1))
    store = TableStore(spark, scratch)
    store.overwrite("silver", cleaning.silver_clean(rows.where(F.col("fetched_at") < cutoff), as_of))
    build_star(store)

    def ids():
        t = read_star(store)
        return {tuple(r)[4:]: tuple(r)[:4] for r in star.rebuild_silver(t.pop("fact"), t, with_ids=True).collect()}

    before, later = ids(), cleaning.silver_clean(rows.where(F.col("fetched_at") >= cutoff), as_of)
    assert refresh_star(store, later) > 0
    after, files = ids(), {name: store.files(name) for name in store.schemas}
    assert before.items() <= after.items() and len(after) == store.read("fact").count()
    assert set(after) == {tuple(r) for r in cleaning.silver_clean(rows, as_of).collect()}
    assert set(_checked(store).values()) == {0}
    assert refresh_star(store, later) == 0
    assert {name: store.files(name) for name in store.schemas} == files


@pytest.mark.parametrize("key_mode", ["hash", "sequence"])
def test_upsert_keeps_existing_ids(spark, key_mode):
    rows = jobs.inputs.report_rows(spark, data_dir("sf0.01"))
    as_of = dt.date(2025, 1, 1)
    early = cleaning.silver_clean(rows.where(F.col("fetched_at") < F.lit(dt.datetime(2024, 7, 1))), as_of)
    existing = star.build_dimension(early, "dim_location", key_mode).checkpoint()
    merged = star.merge_new_locations(existing, cleaning.silver_clean(rows, as_of), key_mode).checkpoint()
    attrs = ["city", "state", "country"]
    assert merged.select("location_id").distinct().count() == merged.count()
    assert merged.count() == cleaning.silver_clean(rows, as_of).select(*attrs).distinct().count()
    kept = existing.join(merged.withColumnRenamed("location_id", "after"), attrs)
    assert kept.count() == existing.count()
    assert kept.where(F.col("location_id") != F.col("after")).count() == 0


def test_sequence_keys_build_a_consistent_star(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite("silver", jobs.silver(spark, data_dir("sf0.001")))
    t = build_star(store, key_mode="sequence")
    dims = {name: t[name] for name in DIMENSIONS}
    checks = star.consistency_checks(store.read("silver"), dims, t["fact"]).collect()
    assert all(r.failures == 0 for r in checks)


def test_quarantine_and_silver_cover_every_landed_row(spark):
    bronze = jobs.inputs.report_rows(spark, data_dir("odd"))
    as_of = dt.date(2025, 1, 1)
    landed = cleaning.landed_silver_rows(bronze, as_of).count()
    rejected = cleaning.silver_quarantine(bronze, as_of).count()
    assert landed + rejected == bronze.count()
