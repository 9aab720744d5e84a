"""Report versions as a type-2 slowly changing dimension.

A report has no id on the site, so it is identified by where and what was reported: its month
page and the date-time, place, shape and duration texts. Re-crawls may change the summary (an
appended editor note), the posting date or the pictures flag; each change starts a new
version. Every version keeps the crawl time it was first seen (``valid_from``) and the time the
next version replaced it (``valid_to``, NULL while current).

The window runs per report over its distinct crawl observations, so its partitions hold a
report's few re-crawls, never a whole state or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.keys import surrogate_key

REPORT_IDENTITY = ["page_url", "DateTime", "City", "State", "Country", "Shape", "Duration"]
VERSIONED = ["Summary", "Posted", "Images"]


def report_versions(rows: DataFrame) -> DataFrame:
    """One row per version of each report: report_key, identity, versioned values, version,
    valid_from, valid_to, is_current."""
    observed = (
        rows.groupBy(*REPORT_IDENTITY, *VERSIONED, "fetched_at")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("report_key", surrogate_key(*REPORT_IDENTITY))
        .withColumn("_value", surrogate_key(*VERSIONED))
    )
    by_report = Window.partitionBy("report_key").orderBy("fetched_at", "_value")
    changes = observed.withColumn("_prev", F.lag("_value").over(by_report)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_value"))
    )
    return changes.select(
        "report_key",
        *REPORT_IDENTITY,
        *VERSIONED,
        F.row_number().over(by_report).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_report).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _versions_sql() -> str:
    from starlayer.functions.keys import _duckdb_surrogate_key

    identity = ", ".join(REPORT_IDENTITY)
    versioned = ", ".join(VERSIONED)
    window = "PARTITION BY report_key ORDER BY fetched_at, _value"
    return (
        f"WITH observed AS (SELECT {identity}, {versioned}, fetched_at,"
        f" {_duckdb_surrogate_key(REPORT_IDENTITY)} AS report_key, {_duckdb_surrogate_key(VERSIONED)} AS _value"
        f" FROM report_rows GROUP BY {identity}, {versioned}, fetched_at),"
        f" changes AS (SELECT * FROM (SELECT *, lag(_value) OVER ({window}) AS _prev FROM observed)"
        " WHERE _prev IS NULL OR _prev <> _value)"
        f" SELECT report_key, {identity}, {versioned},"
        f" CAST(row_number() OVER ({window}) AS INT) AS version, fetched_at AS valid_from,"
        f" lead(fetched_at) OVER ({window}) AS valid_to,"
        f" lead(fetched_at) OVER ({window}) IS NULL AS is_current FROM changes"
    )


# Reference SQL (DuckDB, over a view named report_rows): every version of each report.
REPORT_VERSIONS_SQL = _versions_sql()
