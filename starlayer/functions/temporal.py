"""Report time parsing and calendar attributes as native Column expressions.

The site types event times month first (``MM/dd/yy HH:mm`` and looser variants). A two-digit
year is placed in the hundred years ``[as_of - 80 years, as_of + 20 years)``, so the result
depends on an explicit ``as_of`` date rather than on the clock or on a session flag.
Everything stays inside whole-stage codegen: no Python UDF is involved, and the pattern is
evaluated once per value (its groups are split out of one ``regexp_replace``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month, day, two- or four-digit year, then an optional hour:minute. Text after a non-digit
# that follows the minute (such as "PM") is ignored; a missing time means 00:00.
REPORT_TIME_PATTERN = (
    r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?:\s+(\d{1,2}):(\d{1,2})(?:\D.*)?|\s*)$"
)


def window_start(as_of: dt.date) -> dt.date:
    """First day of the hundred-year window for two-digit years: ``as_of`` minus 80 years."""
    year = as_of.year - 80
    day = as_of.day
    if as_of.month == 2 and day == 29 and not _is_leap(year):
        day = 28
    return dt.date(year, as_of.month, day)


def _is_leap(year: int) -> bool:
    return year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)


def report_time_parts(text: Column) -> Column:
    """The five pattern groups as an array of strings (empty when a group did not take part),
    or NULL when the text does not match."""
    joined = F.regexp_replace(text, REPORT_TIME_PATTERN, "$1/$2/$3/$4/$5")
    return F.when(text.rlike(REPORT_TIME_PATTERN), F.split(joined, "/"))


def timestamp_from_parts(parts: Column, as_of: dt.date) -> Column:
    """Build the timestamp from matched groups with the sliding-century rule."""
    month = parts[0].try_cast("int")
    day = parts[1].try_cast("int")
    year_text = parts[2]
    yy = year_text.try_cast("int")
    lo = window_start(as_of)
    base = (lo.year // 100) * 100
    # A two-digit year takes the earliest century that does not put the date before `lo`.
    candidate = F.lit(base) + yy
    before_window = (candidate < lo.year) | (
        (candidate == lo.year) & ((month < lo.month) | ((month == lo.month) & (day < lo.day)))
    )
    year = (
        F.when(F.length(year_text) == 4, yy)
        .when(before_window, candidate + 100)
        .otherwise(candidate)
    )
    hour = F.coalesce(parts[3].try_cast("int"), F.lit(0))
    minute = F.coalesce(parts[4].try_cast("int"), F.lit(0))
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``).

    The optimizer copies expressions into every filter pushed below them; binding keeps each
    copy to a single evaluation of ``value``.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parse_report_time(
    text: Column | str, as_of: dt.date, years: tuple[int, int] | None = None
) -> Column:
    """Parse report text to TIMESTAMP_NTZ with the sliding-century rule; NULL when it fails.

    With ``years=(first, last)`` a timestamp outside those years is NULL too, so one
    ``IS NOT NULL`` test applies the parse and the year rule together.
    """
    text = F.col(text) if isinstance(text, str) else text

    def build(parts: Column) -> Column:
        ts = timestamp_from_parts(parts, as_of)
        if years is None:
            return ts
        return bind(ts, lambda t: F.when(F.year(t).between(years[0], years[1]), t))

    return bind(report_time_parts(text), build)


def with_report_time(
    df: DataFrame, text: str, out: str, as_of: dt.date, years: tuple[int, int] | None = None
) -> DataFrame:
    """Add the parsed timestamp of column ``text`` as ``out``."""
    return df.withColumn(out, parse_report_time(F.col(text), as_of, years))


def parse_report_date(text: Column | str, as_of: dt.date) -> Column:
    """Parse a date-only report text (such as ``Posted``) with the same rule, as a DATE."""
    return F.to_date(parse_report_time(text, as_of))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Calendar attributes of an event timestamp, keyed by their silver names.

    ``dayofweek`` is the full English day name and ``week`` the ISO week number; hour 0 also
    holds reports that gave no time.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    date = F.to_date(ts)
    return {
        "date": date,
        "year": F.year(date),
        "month": F.month(date),
        "dayofweek": F.date_format(date, "EEEE"),
        "week": F.weekofyear(date),
        "hour": F.hour(ts),
    }


def _duckdb_report_time(column: str, as_of: dt.date) -> str:
    """DuckDB expression of the same parse rule, used by the reference SQL below."""
    lo = window_start(as_of)
    base = (lo.year // 100) * 100
    pat = REPORT_TIME_PATTERN.replace("'", "''")

    def g(i: int) -> str:
        return f"regexp_extract({column}, '{pat}', {i})"

    m, d, y = f"TRY_CAST({g(1)} AS INT)", f"TRY_CAST({g(2)} AS INT)", g(3)
    cand = f"({base} + TRY_CAST({y} AS INT))"
    before = (
        f"({cand} < {lo.year} OR ({cand} = {lo.year} AND ({m} < {lo.month} OR ({m} = {lo.month} AND {d} < {lo.day}))))"
    )
    year = f"(CASE WHEN length({y}) = 4 THEN TRY_CAST({y} AS INT) WHEN {before} THEN {cand} + 100 ELSE {cand} END)"
    hh = f"coalesce(TRY_CAST({g(4)} AS INT), 0)"
    mi = f"coalesce(TRY_CAST({g(5)} AS INT), 0)"
    text = (
        f"lpad(CAST({year} AS VARCHAR), 4, '0') || '-' || lpad(CAST({m} AS VARCHAR), 2, '0') || '-' || "
        f"lpad(CAST({d} AS VARCHAR), 2, '0') || ' ' || lpad(CAST({hh} AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST({mi} AS VARCHAR), 2, '0')"
    )
    return (
        f"(CASE WHEN regexp_matches({column}, '{pat}') AND {hh} < 24 AND {mi} < 60 "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M') END)"
    )


# Reference SQL (DuckDB, over a view named report_rows): each distinct DateTime text and its
# parsed timestamp, with as_of = 2025-01-01.
REPORT_TIME_EXPR_SQL = _duckdb_report_time("DateTime", dt.date(2025, 1, 1))
PARSED_REPORT_TIMES_SQL = (
    f"SELECT DateTime, {REPORT_TIME_EXPR_SQL} AS event_ts FROM (SELECT DISTINCT DateTime FROM report_rows)"
)
