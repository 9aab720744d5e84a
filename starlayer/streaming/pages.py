"""Continuous landing of month pages as fetches stream in.

Two streams read the fetched pages. The first parses each page once and stores its report rows under the
page's id. The second keeps two kinds of state, both by URL:

* for an index page, the links of its latest fetch. A newer fetch gives the links that came and went;
* for any page, how many links lead to it and which of its fetches is the latest. Whenever one of
  these changes, the page's new status is stored.

A page has landed while it is both linked and fetched, whichever comes last. The landed rows are those
stored for the latest fetch of each such page, once for each link. A micro-batch costs what its own
pages and links cost, however long the history is. State and progress live in the checkpoints and
both outputs are written exactly once, so the streams resume after a stop.

The state needs the RocksDB state store, which is switched on for these streams alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming import StreamingQuery

from starlayer.schemas import REPORT_COLUMNS
from starlayer.sources import pages as P
from starlayer.streaming.reports import _exists, run_to_end

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# What happened to a URL: a fetch (``at`` in microseconds, with a page_id if it was successful) or a
# change of the number of links that lead to it. ``day`` counts from 1970-01-01.
EVENT = "url string, day int, at long, page_id long, fetches long, links long"
ROWS = T.StructType([T.StructField("page_id", T.LongType()), *(T.StructField(c, T.StringType()) for c in ["page_url", *REPORT_COLUMNS])])
STATUS = (
    "url string, change long, day int, fetches long, page_id long, links long, was_fetched boolean, was_landed boolean, renewed boolean"
)


class LinkChanges(StatefulProcessor):
    """Per index page, turns each newer fetch into changes of the links to its targets."""

    def init(self, handle):
        self.latest = handle.getValueState("latest", "at long, page_id long, targets array<string>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fetches = sorted((r.at, r.page_id, r.day, list(r.targets)) for part in rows for r in part.itertuples())
        at, page_id, known = self.latest.get() if self.latest.exists() else (None, None, [])
        changes = []
        for fetch in fetches:
            if at is not None and fetch[:2] <= (at, page_id):
                continue
            at, page_id, day, targets = fetch
            counts = Counter(targets)
            counts.subtract(known)
            changes += [(url, day, None, None, 0, n) for url, n in counts.items() if n]
            known = targets
        self.latest.update((at, page_id, known))
        yield pd.DataFrame(changes, columns=["url", "day", "at", "page_id", "fetches", "links"]).astype({"at": "Int64", "page_id": "Int64"})

    def close(self):
        pass


class PageStatus(StatefulProcessor):
    """Per URL, counts links and keeps the latest fetch; gives the status after each day's events."""

    def init(self, handle):
        self.status = handle.getValueState("status", "change long, at long, page_id long, links long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        change, at, page_id, links = self.status.get() if self.status.exists() else (0, None, None, 0)
        out = []
        for day, events in pd.concat(rows).groupby("day"):
            was_fetched, was_landed = page_id is not None, page_id is not None and links > 0
            successful = events.dropna(subset=["page_id"])
            best = max(((int(a), int(p)) for a, p in zip(successful["at"], successful["page_id"])), default=None)
            renewed = best is not None and (at is None or best > (at, page_id))
            if renewed:
                at, page_id = best
            links, change = links + int(events["links"].sum()), change + 1
            out.append((key[0], change, day, int(events["fetches"].sum()), page_id, links, was_fetched, was_landed, renewed))
        self.status.update((change, at, page_id, links))
        names = [field.partition(" ")[0] for field in STATUS.split(", ")]
        yield pd.DataFrame(out, columns=names).astype({"page_id": "Int64"})

    def close(self):
        pass


def page_statuses(pages: DataFrame) -> DataFrame:
    """The status of every URL after each day that changes it, from a stream of fetches."""
    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', fetched_at)")
    seen = pages.select("url", F.unix_date(F.to_date("fetched_at")).alias("day"), micros.alias("at"), "page_id", "status", "html")
    ok = F.col("status") == P.OK_STATUS
    index = P.table_link_lists(seen.where(ok & P.is_index(F.col("url"))).select("url", "day", "at", "page_id", "html"))
    targets = F.transform("hrefs", lambda h: F.concat(P.H.base_of(F.col("url")), h))
    links = index.select("url", "day", "at", "page_id", targets.alias("targets"))
    changed = links.groupBy("url").transformWithStateInPandas(LinkChanges(), EVENT, "Append", "None")
    fetched = seen.select("url", "day", "at", F.when(ok, F.col("page_id")).alias("page_id"), F.lit(1).cast("long").alias("fetches"), F.lit(0).cast("long").alias("links"))
    return changed.unionByName(fetched).groupBy("url").transformWithStateInPandas(PageStatus(), STATUS, "Append", "None")


@dataclass
class PageLanding:
    """Lands a stream of fetched pages below ``root`` and reads what has landed."""

    spark: SparkSession
    root: str

    def _start(self, df: DataFrame, name: str) -> StreamingQuery:
        """Write everything that is there to the folder ``name``, where an earlier run left off."""
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        before = self.spark.conf.get(PROVIDER, None)
        self.spark.conf.set(PROVIDER, ROCKSDB)
        try:
            return writer.trigger(availableNow=True).start(f"{self.root}/{name}")
        finally:
            if before is None:
                self.spark.conf.unset(PROVIDER)
            else:
                self.spark.conf.set(PROVIDER, before)

    def run(self, pages: DataFrame) -> None:
        """Take in all pages that the stream has to offer. Rows are stored before a status names them."""
        ok = pages.where(F.col("status") == P.OK_STATUS).select("page_id", F.col("url").alias("page_url"), "html")
        run_to_end(self._start(P.table_rows_of(ok).select(*ROWS.fieldNames()), "rows"))
        run_to_end(self._start(page_statuses(pages), "statuses"))

    def _read(self, name: str, schema: T.StructType | str) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if _exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The rows of all pages that are linked and fetched, once for each link."""
        latest = self._read("statuses", STATUS).groupBy("url").agg(F.max_by(F.struct("page_id", "links"), "change").alias("now"))
        landed = latest.where((F.col("now.links") > 0) & F.col("now.page_id").isNotNull()).select("now.*")
        rows = self._read("rows", ROWS).join(landed, "page_id")
        return rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "links"))).select(*REPORT_COLUMNS, "page_url")

    def progress(self) -> DataFrame:
        """Per day of fetches, its effect on the month pages: batch_date, fetches, pages_landed,
        pages_replaced, pages_dropped and pages_waiting (fetched, but not linked, at the day's end).

        A day that several micro-batches brought in counts as one.
        """
        is_landed = F.col("page_id").isNotNull() & (F.col("links") > 0)
        by_url = self._read("statuses", STATUS).groupBy("day", "url").agg(
            F.sum("fetches").alias("fetches"),
            F.min_by(F.struct("was_fetched", "was_landed"), "change").alias("before"),
            F.max_by(F.struct(F.col("page_id").isNotNull().alias("fetched"), is_landed.alias("landed")), "change").alias("after"),
            F.bool_or("renewed").alias("renewed"),
        )
        month, was, now = ~P.is_index(F.col("url")), F.col("before.was_landed"), F.col("after.landed")
        waited, waits = F.col("before.was_fetched") & ~was, F.col("after.fetched") & ~now
        by_day = by_url.groupBy("day").agg(
            F.sum("fetches").alias("fetches"),
            F.count_if(month & ~was & now).alias("pages_landed"),
            F.count_if(month & was & now & F.col("renewed")).alias("pages_replaced"),
            F.count_if(month & was & ~now).alias("pages_dropped"),
            F.sum(F.when(month, waits.cast("long") - waited.cast("long")).otherwise(0)).alias("more_waiting"),
        )
        # One row per day of the crawl's history.
        waiting = F.sum("more_waiting").over(Window.orderBy("day"))
        return by_day.where(F.col("fetches") > 0).select(
            F.date_from_unix_date("day").alias("batch_date"),
            "fetches", "pages_landed", "pages_replaced", "pages_dropped", waiting.alias("pages_waiting"),
        )
