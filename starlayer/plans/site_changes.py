"""Carry what changed on a site's pages through bronze, silver and star.

A page has changed if its latest body or the number of links to it differs from what was landed. Only
the rows of such pages are parsed and cleaned, both the old and the new ones. A report that no page
shows any more leaves silver and the fact, and dimension rows that no fact row uses leave too. Everything
else keeps its place and its ids: stored files are only written again where they hold rows that leave.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.keys import render
from starlayer.operators import cleaning
from starlayer.plans.materialize import materialize
from starlayer.plans.refresh import refresh_star
from starlayer.schemas import DIMENSIONS, REPORT_COLUMNS, SILVER
from starlayer.sources import pages as P
from starlayer.sources.tables import TableStore

log = logging.getLogger(__name__)


def silver_key() -> Column:
    """A digest of all columns of a silver row."""
    return F.md5(F.concat(*map(render, SILVER.fieldNames())))


def changed_pages(latest: DataFrame, landed: DataFrame) -> DataFrame:
    """Pages that are new, gone or fetched again, or whose links changed in number.

    Returns the columns of ``landed`` as they are now, page_id being NULL for pages that are gone or no
    longer linked, and ``changed``: whether their rows differ. Bodies are read only for these pages.
    """
    counts = P.link_counts(P.html_links(latest))
    now = latest.select("page_id", "url").join(counts, F.col("url") == F.col("link_url"))
    before = landed.select("page_url", *[F.col(c).alias(f"old_{c}") for c in ("page_id", "links", "digest")])
    compared = (
        now.select(F.col("url").alias("page_url"), "page_id", F.col("_n").alias("links"))
        .join(before, "page_url", "full")
        .where(~(F.col("page_id").eqNullSafe(F.col("old_page_id")) & F.col("links").eqNullSafe(F.col("old_links"))))
    )
    digests = latest.select("page_id", F.md5("html").alias("digest"))
    same = F.col("links").eqNullSafe(F.col("old_links")) & F.col("digest").eqNullSafe(F.col("old_digest"))
    return compared.join(digests, "page_id", "left").select("page_url", "page_id", "links", "digest", (~same).alias("changed"))


def land_changes(store: TableStore, pages: DataFrame, as_of: dt.date) -> int:
    """Bring the stored tables in line with the latest fetches among ``pages``; returns the number of pages
    whose rows changed.

    ``pages`` holds all fetches so far, and ``as_of`` is the same in every run. All tables are published
    together, so a failed run leaves the old ones, and a repeated run changes nothing. The first run, on
    a store without tables, lands everything.
    """
    store.create_all()
    latest = P.page_latest_fetch(pages)
    seen = materialize(changed_pages(latest, store.read("landed_pages")), "seen-pages")
    changed = seen.where("changed")
    n_changed = changed.count()
    with store.together():
        if n_changed:
            _replace_rows(store, latest, changed, as_of)
        if not seen.isEmpty():
            present = seen.where(F.col("page_id").isNotNull()).drop("changed")
            store.rewrite("landed_pages", seen.select("page_url"), present)
    log.info("%s pages changed", n_changed)
    return n_changed


def _replace_rows(store: TableStore, latest: DataFrame, changed: DataFrame, as_of: dt.date) -> None:
    urls = changed.select("page_url")
    bodies = latest.join(changed.select("page_id", F.col("links").alias("_n")), "page_id")
    parsed = P.table_rows_of(bodies.select(F.col("url").alias("page_url"), "html", "_n"))
    new = materialize(P.once_per_link(parsed), "new-bronze")
    old = store.read("bronze").join(urls, "page_url", "left_semi").select(*REPORT_COLUMNS, "page_url")
    clean = lambda rows: cleaning.landed_silver_rows(rows, as_of, ["page_url"]).distinct().withColumn("silver_key", silver_key())
    new_silver = materialize(clean(new), "new-silver")
    old_silver = materialize(clean(old).drop("page_url").distinct(), "old-silver")

    store.rewrite("bronze", urls, new)
    store.rewrite("silver_origins", urls, new_silver.select("silver_key", "page_url"))
    gone = old_silver.join(store.read("silver_origins"), "silver_key", "left_anti").drop("silver_key")
    for name, (_, attributes) in DIMENSIONS.items():
        gone = gone.join(store.read(name), attributes)
    gone = materialize(gone, "withdrawn-reports")
    ids = [id_col for id_col, _ in DIMENSIONS.values()]
    store.rewrite("silver", gone.select(*SILVER.fieldNames()))
    store.rewrite("fact", gone.select(*ids))
    refresh_star(store, new_silver.select(*SILVER.fieldNames()))
    # Only now is it known which ids the new reports use.
    for name, (id_col, _) in DIMENSIONS.items():
        unused = gone.select(id_col).distinct().join(store.read("fact"), id_col, "left_anti")
        store.rewrite(name, materialize(unused, "unused-ids"))
