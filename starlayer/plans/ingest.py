"""Crawl-and-land: from fetched pages to the stored bronze table."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starlayer.operators import cleaning
from starlayer.schemas import REPORT_COLUMNS
from starlayer.sources import pages as P
from starlayer.sources.tables import TableStore

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    rows: DataFrame
    rejects: DataFrame
    row_count: int | None = None
    column_count: int = len(REPORT_COLUMNS)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Stack report rows landed from several sources, matching columns by name.

    Pages of one source need no union (they are parsed from one scan); this joins sources
    whose column order may differ. An empty list is an error.
    """
    if not frames:
        raise ValueError("no sources to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


# Texts that stand for a missing value in tables on web pages.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def silver_of_sources(
    store: TableStore, sources: dict[str, DataFrame], as_of: dt.date, missing_tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Replace stored silver by the clean rows of several named sources of report rows.

    Texts equal to one of ``missing_tokens`` count as missing. The rows read from each source are
    logged. Returns the stored rows.
    """
    read = {name: Observation(f"rows_of_{name}") for name in sources}
    counted = [
        rows.select(*REPORT_COLUMNS).observe(read[name], F.count(F.lit(1)).alias("rows")) for name, rows in sources.items()
    ]
    rows = union_sources(counted).select(
        *[F.when(~F.col(c).isin(*missing_tokens), F.col(c)).alias(c) if missing_tokens else c for c in REPORT_COLUMNS]
    )
    timed = rows.where(cleaning.length_rule(F.col("DateTime"), longer_than=6, shorter_than=13))
    store.overwrite("silver", cleaning.silver_clean(timed, as_of))
    log.info("rows read: %s", {name: observed.get["rows"] for name, observed in read.items()})
    return store.read("silver")


def bronze_ingest(pages: DataFrame) -> IngestResult:
    """Plan the landing of every linked page's report rows, and the list of unusable pages.

    Bad pages never stop the run: they appear in ``rejects`` with the reason they failed.
    """
    latest = P.page_latest_fetch(pages)
    links = P.html_links(latest)
    rows = P.bronze_rows(latest, links)
    rejects = P.ingest_rejects(pages, latest, links)
    return IngestResult(rows, rejects)


def land_bronze(store: TableStore, pages: DataFrame, strict: bool = False) -> IngestResult:
    """Parse pages once (checkpointed), replace the stored bronze table, report what landed.

    With ``strict=True`` any rejected page raises instead of being returned.
    """
    result = bronze_ingest(pages)
    observation = Observation("bronze_ingest")
    rows = result.rows.observe(observation, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    result.rows = rows
    result.row_count = int(observation.get["rows"])
    if strict:
        bad = result.rejects.limit(1).collect()
        if bad:
            raise ValueError(f"unusable page {bad[0]['url']}: {bad[0]['reason']}")
    store.overwrite("bronze", rows.select(*REPORT_COLUMNS))
    log.info("ingested %s rows and %s columns", result.row_count, result.column_count)
    return result
