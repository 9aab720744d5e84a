"""Bronze to silver: filter, parse, enrich and deduplicate landed report rows.

Silver holds distinct, complete US reports at hour resolution. The rules, in order:

1. ``Country`` must equal ``USA`` exactly (NULL fails).
2. NULL ``Images`` becomes ``No``; an empty string stays.
3. ``DateTime`` is parsed with the sliding-century rule; unparsed rows are dropped.
4. Years must lie in 1000..9999 and not after ``as_of``'s year.
5. Calendar attributes and the Moon's lit fraction are derived.
6. ``DateTime``, ``Posted`` and landing columns are dropped, rows with a NULL anywhere are
   dropped and the remaining rows are made distinct, so reports differing only in minute or
   ``Posted`` merge.

All of it is one narrow projection/filter followed by one aggregate (the distinct), whose
partial, map-side step collapses exact repeats before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.moon import FIRST_YEAR as MOON_FIRST_YEAR
from starlayer.functions.moon import LAST_YEAR as MOON_LAST_YEAR
from starlayer.functions.moon import with_moon_fraction
from starlayer.functions.temporal import bind, calendar_columns, parse_report_time, with_report_time
from starlayer.schemas import REPORT_COLUMNS, SILVER

TARGET_COUNTRY = "USA"
DEFAULT_IMAGES = "No"
MIN_YEAR, MAX_YEAR = 1000, 9999

# Report columns renamed to their silver spelling; DateTime and Posted are not carried.
SILVER_RENAMES = {
    "City": "city",
    "State": "state",
    "Country": "country",
    "Shape": "shape",
    "Duration": "duration",
    "Summary": "summary",
    "Images": "images",
}

# Columns whose NULL removes a row from silver (the derived ones are NULL only via the moon).
REQUIRED_TEXT = ["City", "State", "Shape", "Duration", "Summary"]


def country_rule() -> Column:
    return F.col("Country") == F.lit(TARGET_COUNTRY)


def length_rule(text: Column, longer_than: int | None = None, shorter_than: int | None = None) -> Column:
    """Trimmed length above ``longer_than`` OR below ``shorter_than`` (either bound optional).

    With both bounds set as (6, 13) every non-NULL text passes, so on report times the rule
    only rejects NULL; with neither bound it is ``IS NOT NULL``.
    """
    size = F.length(F.trim(text))
    parts = []
    if longer_than is not None:
        parts.append(size > longer_than)
    if shorter_than is not None:
        parts.append(size < shorter_than)
    if not parts:
        return text.isNotNull()
    rule = parts[0]
    for p in parts[1:]:
        rule = rule | p
    return F.coalesce(rule, F.lit(False))


def year_rule(year: Column, as_of: dt.date) -> Column:
    return year.between(MIN_YEAR, MAX_YEAR) & (year <= F.lit(as_of.year))


def year_range(as_of: dt.date, with_moon: bool = False) -> tuple[int, int]:
    """Years a report may have; with ``with_moon``, also those with a moon fraction."""
    first, last = MIN_YEAR, min(MAX_YEAR, as_of.year)
    if with_moon:
        first, last = max(first, MOON_FIRST_YEAR), min(last, MOON_LAST_YEAR)
    return first, last


def enrich_reports(
    bronze: DataFrame, as_of: dt.date, keep: list[str] | None = None, with_moon: bool = False
) -> DataFrame:
    """Rows passing the country, timestamp and year rules, with silver's columns.

    Repeats and rows with NULLs are kept; ``keep`` names extra input columns to carry along
    (for example ``fetched_at``). With ``with_moon`` only years that have a moon fraction are
    kept. The parse and the year rule form one filter, which the optimizer pushes into the scan
    stage with the pattern evaluated once per row.
    """
    keep = keep or []
    cal = calendar_columns(F.col("_event_ts"))
    us = bronze.select(*REPORT_COLUMNS, *keep).where(country_rule())
    rows = (
        with_report_time(us, "DateTime", "_event_ts", as_of, year_range(as_of, with_moon))
        .where(F.col("_event_ts").isNotNull())
        .withColumns(cal)
    )
    rows = with_moon_fraction(rows, "date").withColumn(
        "Images", F.coalesce(F.col("Images"), F.lit(DEFAULT_IMAGES))
    )
    return rows.select(
        *[F.col(src).alias(dst) for src, dst in SILVER_RENAMES.items()],
        *[F.col(c) for c in ("date", "year", "month", "dayofweek", "week", "hour", "moonPhaseAngle")],
        *keep,
    )


# Silver columns that can still be NULL after the parse and year rules (country is 'USA',
# images has its default, and the derived columns follow from a kept timestamp).
NULLABLE_TEXT = ["city", "state", "shape", "duration", "summary"]


def complete(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (default: the text columns that can be NULL)."""
    return rows.na.drop(how="any", subset=columns or NULLABLE_TEXT)


def silver_clean(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct, complete US reports with calendar attributes and the moon fraction."""
    return landed_silver_rows(bronze, as_of).distinct()


def landed_silver_rows(bronze: DataFrame, as_of: dt.date, keep: list[str] | None = None) -> DataFrame:
    """Rows that pass every silver rule, before repeats merge (one row per landed row).

    A row without a moon fraction is incomplete, so only years with one are parsed as valid.
    """
    return complete(enrich_reports(bronze, as_of, keep, with_moon=True))


def silver_with_pictures(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """Silver with ``picture_urls``: the distinct ``report_url`` values of all landed rows that merge
    into a report with pictures, in ascending order. Other reports have an empty list."""
    urls = F.array_sort(F.collect_set(F.when(F.col("images") == "Yes", F.col("report_url"))))
    return landed_silver_rows(bronze, as_of, ["report_url"]).groupBy(*SILVER.fieldNames()).agg(urls.alias("picture_urls"))


QUARANTINE_REASONS = ("country", "timestamp", "year", "incomplete")


def silver_quarantine(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """Landed rows that silver rejects, each with the first rule that rejects it.

    Repeats are listed as often as they occur. Rows passing every rule are left out, even
    when they merge with others.
    """
    text_missing = F.lit(False)
    for c in REQUIRED_TEXT:
        text_missing = text_missing | F.col(c).isNull()

    def first_reason(ts: Column) -> Column:
        year = F.year(ts)
        return (
            F.when(~F.coalesce(country_rule(), F.lit(False)), F.lit("country"))
            .when(ts.isNull(), F.lit("timestamp"))
            .when(~year_rule(year, as_of), F.lit("year"))
            .when(text_missing | ~year.between(MOON_FIRST_YEAR, MOON_LAST_YEAR), F.lit("incomplete"))
        )

    reason = bind(parse_report_time(F.col("DateTime"), as_of), first_reason)
    return (
        bronze.select(*REPORT_COLUMNS)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB, over a view named report_rows) with as_of = 2025-01-01: rows after
# the country, timestamp and year rules with silver's columns (repeats and NULLs kept), and
# silver itself.
def _enriched_sql(extra: str = "") -> str:
    from starlayer.functions.moon import _duckdb_moon_fraction
    from starlayer.functions.temporal import REPORT_TIME_EXPR_SQL

    return f"""
  SELECT City AS city, State AS state, Country AS country, Shape AS shape, Duration AS duration,
         Summary AS summary, coalesce(Images, 'No') AS images, CAST(ts AS DATE) AS date,
         CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
         strftime(CAST(ts AS DATE), '%A') AS dayofweek, CAST(weekofyear(ts) AS INT) AS week,
         CAST(hour(ts) AS INT) AS hour,
         {_duckdb_moon_fraction('CAST(ts AS DATE)')} AS moonPhaseAngle{extra}
  FROM (SELECT *, {REPORT_TIME_EXPR_SQL} AS ts FROM report_rows WHERE Country = 'USA')
  WHERE ts IS NOT NULL AND year(ts) BETWEEN 1000 AND 9999 AND year(ts) <= 2025
"""


ENRICHED_SQL = _enriched_sql()
LANDED_SILVER_ROWS_SQL = f"""
SELECT * FROM ({ENRICHED_SQL})
WHERE city IS NOT NULL AND state IS NOT NULL AND shape IS NOT NULL AND duration IS NOT NULL
  AND summary IS NOT NULL AND moonPhaseAngle IS NOT NULL
"""
SILVER_SQL = f"SELECT DISTINCT * FROM ({LANDED_SILVER_ROWS_SQL})"
_SILVER_COLUMNS = ", ".join(SILVER.fieldNames())
FIRST_SEEN_BY_DAY_STATE_SQL = f"""
SELECT CAST(first_seen AS DATE) AS fetch_date, state, count(*) AS new_reports FROM (
  SELECT {_SILVER_COLUMNS}, min(fetched_at) AS first_seen FROM ({_enriched_sql(", fetched_at")})
  WHERE city IS NOT NULL AND state IS NOT NULL AND shape IS NOT NULL AND duration IS NOT NULL
    AND summary IS NOT NULL AND moonPhaseAngle IS NOT NULL
  GROUP BY {_SILVER_COLUMNS})
GROUP BY 1, 2
"""
DISTINCT_REPORT_VALUES_SQL = (
    "SELECT DateTime, City, State, Country, Shape, Duration, Summary, Posted, Images,"
    " min(fetched_at) AS first_fetched_at, count(*) AS copies FROM report_rows"
    " GROUP BY DateTime, City, State, Country, Shape, Duration, Summary, Posted, Images"
)


def _quarantine_sql() -> str:
    from starlayer.functions.temporal import REPORT_TIME_EXPR_SQL

    return f"""
SELECT DateTime, City, State, Country, Shape, Duration, Summary, Posted, Images, reason FROM (
  SELECT *, CASE
    WHEN Country IS DISTINCT FROM 'USA' THEN 'country'
    WHEN ts IS NULL THEN 'timestamp'
    WHEN year(ts) NOT BETWEEN 1000 AND 9999 OR year(ts) > 2025 THEN 'year'
    WHEN City IS NULL OR State IS NULL OR Shape IS NULL OR Duration IS NULL OR Summary IS NULL
      OR year(ts) NOT BETWEEN 1900 AND 2100 THEN 'incomplete'
  END AS reason
  FROM (SELECT *, {REPORT_TIME_EXPR_SQL} AS ts FROM report_rows))
WHERE reason IS NOT NULL
"""


# Reference SQL (DuckDB): rejected landed rows with their first failing rule, as_of 2025-01-01.
SILVER_QUARANTINE_SQL = _quarantine_sql()
