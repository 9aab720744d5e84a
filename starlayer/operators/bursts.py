"""Bursts: runs of reports from one place, each within a short gap of the one before.

A plain window over each place would put all events of a busy city in one task. Here events
are windowed per (place, day), and what crosses midnight comes from a small per-(place, day)
summary windowed per place (its size is the number of active days, not of events):

1. the previous event of each event is the previous one in its day, or for a day's first event
   the last event of the place's previous active day;
2. an event starts a burst when it has no previous event within the gap;
3. each event belongs to the burst of the latest start at or before it, found inside its day
   or carried over from earlier days the same way;
4. bursts are counted with one aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.temporal import parse_report_time
from starlayer.operators.cleaning import TARGET_COUNTRY

PLACE = ["state", "city"]


def sighting_events(bronze: DataFrame, as_of: dt.date, first_year: int = 1900) -> DataFrame:
    """Distinct (state, city, event_ts) of US rows with a place and a parsed time."""
    ts = parse_report_time(F.col("DateTime"), as_of, years=(first_year, as_of.year))
    return (
        bronze.where(
            (F.col("Country") == TARGET_COUNTRY) & F.col("City").isNotNull() & F.col("State").isNotNull()
        )
        .select(F.col("State").alias("state"), F.col("City").alias("city"), ts.alias("event_ts"))
        .where(F.col("event_ts").isNotNull())
        .distinct()
    )


def with_run_start(events: DataFrame, gap_minutes: int, place: list[str]) -> DataFrame:
    """Add ``start_ts``, the first event of the run that each event belongs to: all events of one place
    that follow each other with gaps of at most ``gap_minutes``."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    day_key = [*place, "day"]
    ev = events.withColumn("day", F.to_date("event_ts"))
    in_day = Window.partitionBy(*day_key).orderBy("event_ts")

    days = ev.groupBy(*day_key).agg(F.max("event_ts").alias("day_last"))
    by_place = Window.partitionBy(*place).orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("day_last").over(by_place))

    flagged = (
        ev.withColumn("prev_in_day", F.lag("event_ts").over(in_day))
        .join(days.select(*day_key, "prev_day_last"), day_key)
        .withColumn("prev_ts", F.coalesce("prev_in_day", "prev_day_last"))
        .withColumn("starts", F.col("prev_ts").isNull() | (F.col("event_ts") > F.col("prev_ts") + gap))
        .withColumn(
            "day_start",
            F.max(F.when(F.col("starts"), F.col("event_ts"))).over(
                in_day.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    day_starts = flagged.groupBy(*day_key).agg(F.max(F.when(F.col("starts"), F.col("event_ts"))).alias("last_start"))
    carried = day_starts.withColumn(
        "carried_start",
        F.last("last_start", ignorenulls=True).over(by_place.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assigned = flagged.join(carried.select(*day_key, "carried_start"), day_key)
    return assigned.select(*events.columns, F.coalesce("day_start", "carried_start").alias("start_ts"))


def sighting_bursts(events: DataFrame, gap_minutes: int = 60, min_events: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_events`` events per place with gaps of at most
    ``gap_minutes``: state, city, start_ts, end_ts, events."""
    return (
        with_run_start(events, gap_minutes, PLACE)
        .groupBy(*PLACE, "start_ts")
        .agg(F.max("event_ts").alias("end_ts"), F.count(F.lit(1)).alias("events"))
        .where(F.col("events") >= min_events)
        .select(*PLACE, "start_ts", "end_ts", "events")
    )


def _bursts_sql() -> str:
    from starlayer.functions.temporal import REPORT_TIME_EXPR_SQL

    return (
        "WITH e AS (SELECT DISTINCT State AS state, City AS city, ts AS event_ts FROM ("
        f" SELECT *, {REPORT_TIME_EXPR_SQL} AS ts FROM report_rows WHERE Country = 'USA'"
        " AND City IS NOT NULL AND State IS NOT NULL) WHERE ts IS NOT NULL AND year(ts) BETWEEN 1900 AND 2025),"
        " f AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts > lag(event_ts) OVER w"
        " + INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS s FROM e WINDOW w AS (PARTITION BY state, city ORDER BY event_ts)),"
        " g AS (SELECT *, sum(s) OVER (PARTITION BY state, city ORDER BY event_ts) AS b FROM f)"
        " SELECT state, city, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events"
        " FROM g GROUP BY state, city, b HAVING count(*) >= 3"
    )


# Reference SQL (DuckDB, over a view named report_rows): bursts with a 60-minute gap,
# as_of = 2025-01-01, written as the direct per-place window formulation.
SIGHTING_BURSTS_SQL = _bursts_sql()
