"""Stored tables: create, overwrite safely, reject bad frames, compact, vacuum."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.sources.tables import SchemaMismatchError, TableStore, declared_schema_rows

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, scratch, {"t": SCHEMA}, target_file_bytes=1 << 20)


def _rows(store):
    return sorted(tuple(r) for r in store.read("t").collect())


def test_create_keeps_existing_rows(spark, store):
    assert store.create("t") is True
    store.overwrite("t", spark.createDataFrame([(1, "a")], SCHEMA))
    assert store.create("t") is False
    assert _rows(store) == [(1, "a")]


def test_overwrite_replaces_rows(spark, store):
    store.overwrite("t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    report = store.overwrite("t", spark.createDataFrame([(3, "c")], SCHEMA))
    assert _rows(store) == [(3, "c")]
    assert report.rows == 1


def test_extra_column_and_text_to_number_are_rejected(spark, store):
    store.overwrite("t", spark.createDataFrame([(1, "a")], SCHEMA))
    with pytest.raises(SchemaMismatchError):
        store.overwrite("t", spark.createDataFrame([(2, "b", 1.0)], "k int, v string, extra double"))
    with pytest.raises(SchemaMismatchError):
        store.overwrite("t", spark.createDataFrame([("2", "b")], "k string, v string"))
    with pytest.raises(SchemaMismatchError):
        store.overwrite("t", spark.createDataFrame([(2, "b")], "k long, v string"))
    assert _rows(store) == [(1, "a")]


def test_missing_nullable_column_is_stored_as_null(spark, store):
    store.overwrite("t", spark.createDataFrame([(7,)], "k int"))
    assert _rows(store) == [(7, None)]


def test_failed_write_keeps_old_rows(spark, store):
    store.overwrite("t", spark.createDataFrame([(1, "a")], SCHEMA))
    bad = spark.range(10).select(
        F.col("id").cast("int").alias("k"),
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.lit("x")).alias("v"),
    )
    with pytest.raises(Exception):
        store.overwrite("t", bad)
    assert _rows(store) == [(1, "a")]


def _numbers(spark, n, files):
    return spark.range(n).select(F.col("id").cast("int").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v")).repartition(files)


def _write_as_files(store, df):
    return store.overwrite("t", df, compact=False, vacuum=False, rebalance=False)


def test_compaction_merges_small_files_and_keeps_rows(spark, store):
    _write_as_files(store, _numbers(spark, 1000, 8))
    assert len(store.files("t")) == 8
    assert store.compact("t") and len(store.files("t")) == 1
    assert store.read("t").count() == 1000
    assert not store.compact("t")


def test_compaction_leaves_a_large_file_untouched(spark, store):
    _write_as_files(store, _numbers(spark, 20_000, 1))
    (large, size), = store.files("t").items()
    for i in range(5):
        store.append("t", _numbers(spark, 10 + i, 1))
    rows = _rows(store)
    assert len(store.files("t")) == 6
    assert store.compact("t", target_bytes=size)
    files = store.files("t")
    assert len(files) == 2 and files[large] == size
    assert _rows(store) == rows
    store.vacuum("t", dry_run=False)
    assert _rows(store) == rows


def test_failed_merge_leaves_the_table_as_it_was(spark, store, monkeypatch):
    _write_as_files(store, _numbers(spark, 100, 4))
    files = store.files("t")
    monkeypatch.setattr(store, "content", lambda name, parts: tuple(parts))
    with pytest.raises(RuntimeError):
        store.compact("t")
    assert store.files("t") == files and store.read("t").count() == 100


def test_tables_written_together_appear_together(spark, scratch):
    schemas = {"t": SCHEMA, "u": SCHEMA}
    store, reader = TableStore(spark, scratch, schemas), TableStore(spark, scratch, schemas)
    store.create_all()
    row = lambda k: spark.createDataFrame([(k, "x")], SCHEMA)
    with store.together():
        store.overwrite("t", row(1))
        store.overwrite("t", row(2))
        store.append("u", row(3))
        assert [r.k for r in store.read("t").collect()] == [2]
        assert reader.read("t").count() == reader.read("u").count() == 0
    assert [r.k for r in reader.read("t").union(reader.read("u")).collect()] == [2, 3]
    with pytest.raises(ZeroDivisionError), store.together():
        store.overwrite("t", row(4))
        store.append("u", row(5))
        1 / 0
    assert [r.k for r in reader.read("t").union(store.read("u")).collect()] == [2, 3]
    store.overwrite("u", row(6))
    assert [r.k for r in reader.read("t").union(reader.read("u")).collect()] == [2, 6]


def test_vacuum_removes_only_this_runs_stale_versions(spark, scratch):
    first = TableStore(spark, scratch, {"t": SCHEMA})
    first.overwrite("t", spark.createDataFrame([(1, "a")], SCHEMA))
    (kept,) = map(first.location, first.parts("t"))
    second = TableStore(spark, scratch, {"t": SCHEMA})
    second.overwrite("t", spark.createDataFrame([(2, "a")], SCHEMA), vacuum=False)
    (own,) = map(second.location, second.parts("t"))
    second.overwrite("t", spark.createDataFrame([(2, "b")], SCHEMA), vacuum=False)
    assert second.vacuum("t", retention_hours=1000, dry_run=False) == []
    assert second.vacuum("t") == [kept, own] and os.path.isdir(own)
    assert second.vacuum("t", dry_run=False) == [kept, own]
    assert os.path.isdir(kept) and not os.path.exists(own)
    assert _rows(second) == [(2, "b")]


def test_writes_are_sized_to_few_files(spark, store):
    store.overwrite("t", _numbers(spark, 1000, 8), compact=False, vacuum=False)
    assert len(store.files("t")) == 1


def test_declared_schema_rows(spark):
    rows = declared_schema_rows(spark).collect()
    fact = [r for r in rows if r.table_name == "fact"]
    assert [r.column_name for r in fact][:4] == ["location_id", "description_id", "date_id", "astro_id"]
    assert {r.data_type for r in fact} == {"bigint", "int"}
    assert len({r.table_name for r in rows}) == 7


def test_intermediate_tables_leave_no_shuffle_files(spark):
    from starlayer.plans import materialize as M

    tracked = lambda: spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses().size()
    before, setting = tracked(), spark.conf.get(M.SHUFFLE_CLEANUP, None)
    for _ in range(3):
        M.materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):
        if tracked() <= before:
            break
        time.sleep(0.1)
    assert tracked() <= before
    assert spark.conf.get(M.SHUFFLE_CLEANUP, None) == setting
