"""Composite refresh jobs over the stored tables.

``full_refresh`` rebuilds all seven tables from fetched pages. ``refresh_star`` adds new silver rows
to a stored star and keeps every id it has. ``incremental_refresh`` adds only newly landed report rows
to silver and persists its high-water mark atomically with the rows it appends.

The tables of a star are published together: readers see the old star until the new one is complete.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators import cleaning, star
from starlayer.plans.ingest import land_bronze
from starlayer.plans.materialize import materialize
from starlayer.schemas import DIMENSIONS, SILVER
from starlayer.sources.tables import TableStore

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

TABLE_ORDER = ["bronze", "silver", *DIMENSIONS, "fact"]


def _for_each_dimension(work: Callable[[str], Any]) -> dict[str, Any]:
    """Run independent jobs, one for each dimension, from separate threads, so that they share the
    cluster instead of running one after another. A failure is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        futures = {name: pool.submit(work, name) for name in DIMENSIONS}
    return {name: future.result() for name, future in futures.items()}


def write_star(store: TableStore, key_mode: str = "hash") -> dict[str, int]:
    """Replace the four dimensions and the fact by those of the stored silver table; returns the rows of
    each. The fact is written after the dimensions, whose ids are unique by then."""
    stored_silver = store.read("silver")

    def write(name: str) -> tuple[int, star.Rekeyed | None]:
        rows = store.overwrite(name, star.build_dimension(stored_silver, name, key_mode)).rows
        exceptions = star.rekey(name, store.read(name)) if key_mode == "hash" else None
        if exceptions:
            log.info("%s: %s rows got a new id because their keys clashed", name, exceptions.n_rows)
            store.overwrite(name, exceptions.look_up(name, store.read(name)))
        return rows, exceptions

    with store.together():
        written = _for_each_dimension(write)
        if key_mode == "hash":
            fact = star.fact_from_silver(stored_silver, {name: e for name, (_, e) in written.items() if e})
        else:
            dims = {name: store.read(name) for name in DIMENSIONS}
            star.assert_unique_dimension_ids(dims)
            fact = star.fact_from_dimensions(stored_silver, dims)
        rows = {name: rows for name, (rows, _) in written.items()}
        return rows | {"fact": store.overwrite("fact", fact).rows}


def read_star(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in [*DIMENSIONS, "fact"]}


def build_star(store: TableStore, key_mode: str = "hash") -> dict[str, DataFrame]:
    """Build the star of the stored silver table and return its tables read back."""
    write_star(store, key_mode)
    return read_star(store)


def refresh_star(store: TableStore, silver_rows: DataFrame) -> int:
    """Add silver rows to the stored silver and star; returns how many of them were new.

    Attributes that a dimension has keep their id, and others get one that was never used. Stored
    dimensions are read once, to look up the attributes of the given rows, and the fact's ids tell which
    rows it has; nothing stored is written again. New rows of all tables are published together. A
    repeated run finds nothing to add.
    """
    rows = materialize(silver_rows.distinct(), "silver-rows")

    def look_up(name: str) -> tuple[DataFrame, DataFrame]:
        """The ids of all attributes among the rows, and the dimension's new rows."""
        id_col, attrs = DIMENSIONS[name]
        stored = store.read(name)
        found = materialize(rows.select(*attrs).distinct().join(stored, attrs, "left").select(id_col, *attrs), "found-ids")
        new = found.where(F.col(id_col).isNull()).select(star.dimension_key(name).alias(id_col), *attrs)
        exceptions = star.rekey(name, new, stored)
        new = exceptions.look_up(name, new) if exceptions else new
        return found.where(F.col(id_col).isNotNull()).unionByName(new), new

    ids = _for_each_dimension(look_up)
    id_cols = [id_col for id_col, _ in DIMENSIONS.values()]
    known = star.with_joined_ids(rows, {name: all_ids for name, (all_ids, _) in ids.items()})
    added = materialize(known.join(store.read("fact").select(*id_cols), id_cols, "left_anti"), "new-silver")
    n_added = added.count()
    if n_added:
        with store.together():
            _for_each_dimension(lambda name: ids[name][1].isEmpty() or store.append(name, ids[name][1]))
            store.append("silver", added.select(*SILVER.fieldNames()))
            store.append("fact", star.fact_counts(added))
    return n_added


def compact_tables(store: TableStore, target_bytes: int = 1 << 30) -> DataFrame:
    """Merge the small files of every stored table; returns table_name, row_count, files_before and
    files_after. A failed merge raises and leaves the table's old files current."""
    rows = []
    for name in store.schemas:
        before = len(store.files(name))
        store.compact(name, target_bytes)
        rows.append((name, store.read(name).count(), before, len(store.files(name))))
    return store.spark.createDataFrame(
        rows, "table_name string, row_count bigint, files_before bigint, files_after bigint"
    )


def full_refresh(store: TableStore, pages: DataFrame, as_of: dt.date, key_mode: str = "hash") -> DataFrame:
    """Create missing tables, land bronze from pages, clean to silver, build the star.

    All seven tables are replaced together at the end: a failed step raises and leaves the rows of every
    table as they were. Each is compacted and vacuumed. Returns ``table_name, row_count`` from the row
    counts observed while writing; the elapsed time is logged.
    """
    started = time.perf_counter()
    store.create_all()
    with store.together():
        counts = {"bronze": land_bronze(store, pages).row_count}
        counts["silver"] = store.overwrite("silver", cleaning.silver_clean(store.read("bronze"), as_of)).rows
        counts |= write_star(store, key_mode)
    log.info("full refresh finished in %.1f s", time.perf_counter() - started)
    rows = [(name, int(counts[name])) for name in TABLE_ORDER]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


# -- incremental silver -------------------------------------------------------------------

_BATCH = re.compile(r"^batch-(\d{8})-mark-(-?\d+)$")


@dataclass
class IncrementalSilver:
    """Silver kept current by appending the rows of newly landed crawl batches.

    Each run appends one directory ``batch-<n>-mark-<microseconds>`` whose name carries the
    high-water mark (the largest ``fetched_at`` read by that run). Spark's ``_SUCCESS`` marker
    commits rows and mark together: a run stopped mid-write leaves no committed directory, so
    the next run starts again from the previous mark, and a repeated run finds nothing new.
    """

    spark: SparkSession
    root: str

    def _fs_path(self, *parts: str):
        jvm = self.spark._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join([self.root.rstrip("/"), *parts]))

    def _batches(self) -> list[tuple[int, int, bool]]:
        path = self._fs_path()
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            m = _BATCH.match(status.getPath().getName())
            if m and status.isDirectory():
                committed = fs.exists(self._fs_path(status.getPath().getName(), SUCCESS_MARKER))
                out.append((int(m.group(1)), int(m.group(2)), committed))
        return sorted(out)

    def mark(self) -> dt.datetime | None:
        committed = [m for _, m, ok in self._batches() if ok]
        if not committed:
            return None
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=max(committed))

    def read(self) -> DataFrame:
        dirs = [f"{self.root}/batch-{n:08d}-mark-{m}" for n, m, ok in self._batches() if ok]
        if not dirs:
            return self.spark.createDataFrame([], SILVER)
        return self.spark.read.schema(SILVER).parquet(*dirs)

    def run(self, report_rows: DataFrame, as_of: dt.date, upto: dt.datetime | None = None) -> int:
        """Clean rows landed after the mark (and up to ``upto``), append the new silver rows.

        Returns the number of rows appended.
        """
        mark = self.mark()
        fresh = report_rows
        if mark is not None:
            fresh = fresh.where(F.col("fetched_at") > F.lit(mark))
        if upto is not None:
            fresh = fresh.where(F.col("fetched_at") <= F.lit(upto))
        new_mark = fresh.agg(F.max("fetched_at")).first()[0]
        if new_mark is None:
            return 0
        cleaned = cleaning.silver_clean(fresh, as_of)
        appended = cleaned.join(self.read(), SILVER.fieldNames(), "left_anti")
        micros = int((new_mark - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
        number = max((n for n, _, _ in self._batches()), default=0) + 1
        target = f"{self.root}/batch-{number:08d}-mark-{micros}"
        appended.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target).count()


def incremental_refresh(
    spark: SparkSession,
    root: str,
    report_rows: DataFrame,
    as_of: dt.date,
    cutoffs: list[dt.datetime] | None = None,
) -> DataFrame:
    """Run the incremental refresh once per cutoff (then once over everything) and return
    the stored silver."""
    target = IncrementalSilver(spark, root)
    for cutoff in [*(cutoffs or []), None]:
        added = target.run(report_rows, as_of, cutoff)
        log.info("incremental refresh up to %s appended %s rows", cutoff, added)
    return target.read()
