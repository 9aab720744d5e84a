"""Free-text durations ("5 minutes", "1-2 hr", "~10 mins", "0:30", "few seconds") to seconds.

Parsing is a chain of native regular expressions over the lower-cased, trimmed text:

* ``h:mm:ss`` and ``m:ss`` clock forms;
* a number or a range (``1-2``, ``1 to 2``; the midpoint is used), optionally after ``~``,
  ``about`` or ``approx``, followed by a unit;
* a counting word (``a``, ``an``, ``one``, ``a couple``, ``few``, ``several``, ``half an``)
  followed by a unit.

Units are seconds, minutes, hours and days in their usual spellings. Text without a
recognisable amount and unit (``ongoing``, ``unknown``, ``all night``) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Seconds per unit, keyed by the unit spellings seen in reports.
UNIT_SECONDS = {
    "s": 1, "sec": 1, "secs": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "mins": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hr": 3600, "hrs": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
}

# Amounts meant by counting words placed before a unit.
WORD_AMOUNTS = {"a": 1.0, "an": 1.0, "one": 1.0, "a couple": 2.0, "couple": 2.0, "few": 3.0, "a few": 3.0,
                "several": 5.0, "half an": 0.5, "half a": 0.5}

_UNITS = "|".join(sorted(UNIT_SECONDS, key=len, reverse=True))
_WORDS = "|".join(sorted((w.replace(" ", r"\s+") for w in WORD_AMOUNTS), key=len, reverse=True))
_NUM = r"(\d+(?:\.\d+)?)"
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"
AMOUNT_PATTERN = rf"^(?:~|about|approx\.?|approximately|around)?\s*{_NUM}(?:\s*(?:-|to)\s*{_NUM})?\s*\+?\s*({_UNITS})\b"
WORD_PATTERN = rf"^(?:about\s+)?({_WORDS})\s+({_UNITS})\b"


def _unit_seconds(unit: Column) -> Column:
    mapping = F.create_map(*[x for k, v in UNIT_SECONDS.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.element_at(mapping, unit)


def _word_amount(word: Column) -> Column:
    mapping = F.create_map(*[x for k, v in WORD_AMOUNTS.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, F.regexp_replace(word, r"\s+", " "))


def duration_seconds(text: Column) -> Column:
    """Seconds described by a duration text, or NULL when it names no amount and unit."""
    t = F.lower(F.trim(text))
    h = F.regexp_extract(t, CLOCK_PATTERN, 1).try_cast("double")
    m = F.regexp_extract(t, CLOCK_PATTERN, 2).try_cast("double")
    s = F.regexp_extract(t, CLOCK_PATTERN, 3).try_cast("double")
    clock = F.when(s.isNotNull(), h * 3600 + m * 60 + s).otherwise(h * 60 + m)
    lo = F.regexp_extract(t, AMOUNT_PATTERN, 1).try_cast("double")
    hi = F.regexp_extract(t, AMOUNT_PATTERN, 2).try_cast("double")
    amount = F.when(hi.isNotNull(), (lo + hi) / 2).otherwise(lo) * _unit_seconds(
        F.regexp_extract(t, AMOUNT_PATTERN, 3)
    )
    worded = _word_amount(F.regexp_extract(t, WORD_PATTERN, 1)) * _unit_seconds(F.regexp_extract(t, WORD_PATTERN, 2))
    return (
        F.when(t.rlike(CLOCK_PATTERN), clock)
        .when(t.rlike(AMOUNT_PATTERN), amount)
        .when(t.rlike(WORD_PATTERN), worded)
    )


def with_duration_seconds(silver: DataFrame) -> DataFrame:
    """Silver rows with ``duration_seconds``, parsed in place."""
    return silver.withColumn("duration_seconds", duration_seconds(F.col("duration")))


def duration_by_shape_decade(with_seconds: DataFrame) -> DataFrame:
    """Per shape and decade: reports with a parsed duration and their median and 90th
    percentile length in seconds (the smallest value with at least that share at or below)."""
    return (
        with_seconds.withColumn("decade", (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int"))
        .groupBy("shape", "decade")
        .agg(
            F.count("duration_seconds").alias("reports"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds)").alias("median_seconds"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY duration_seconds)").alias("p90_seconds"),
        )
        .where(F.col("reports") > 0)
    )


def _duckdb_duration_seconds(col: str) -> str:
    """DuckDB expression of the same parse, used by the reference SQL."""
    t = f"lower(trim({col}))"

    def rx(pattern: str, group: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {group})"

    def lookup(key: str, table: dict) -> str:
        cases = " ".join(f"WHEN '{k}' THEN {float(v)}" for k, v in table.items())
        return f"(CASE {key} {cases} END)"

    h, m, s = (f"TRY_CAST({rx(CLOCK_PATTERN, i)} AS DOUBLE)" for i in (1, 2, 3))
    clock = f"(CASE WHEN {s} IS NOT NULL THEN {h} * 3600 + {m} * 60 + {s} ELSE {h} * 60 + {m} END)"
    lo, hi = (f"TRY_CAST({rx(AMOUNT_PATTERN, i)} AS DOUBLE)" for i in (1, 2))
    amount = (
        f"((CASE WHEN {hi} IS NOT NULL THEN ({lo} + {hi}) / 2 ELSE {lo} END)"
        f" * {lookup(rx(AMOUNT_PATTERN, 3), UNIT_SECONDS)})"
    )
    word = f"regexp_replace({rx(WORD_PATTERN, 1)}, '\\s+', ' ', 'g')"
    worded = f"({lookup(word, WORD_AMOUNTS)} * {lookup(rx(WORD_PATTERN, 2), UNIT_SECONDS)})"
    return (
        f"(CASE WHEN regexp_matches({t}, '{CLOCK_PATTERN}') THEN {clock}"
        f" WHEN regexp_matches({t}, '{AMOUNT_PATTERN}') THEN {amount}"
        f" WHEN regexp_matches({t}, '{WORD_PATTERN}') THEN {worded} END)"
    )


def _duration_sql() -> tuple[str, str]:
    from starlayer.operators.cleaning import SILVER_SQL

    seconds = _duckdb_duration_seconds("duration")
    return (
        f"WITH silver AS ({SILVER_SQL}), d AS (SELECT *, {seconds} AS duration_seconds FROM silver)"
        " SELECT shape, CAST(year - year % 10 AS INT) AS decade, count(*) AS reports,"
        " quantile_disc(duration_seconds, 0.5) AS median_seconds,"
        " quantile_disc(duration_seconds, 0.9) AS p90_seconds"
        " FROM d WHERE duration_seconds IS NOT NULL GROUP BY 1, 2"
    ), f"WITH silver AS ({SILVER_SQL}) SELECT *, {seconds} AS duration_seconds FROM silver"


# Reference SQL (DuckDB, over a view named report_rows, as_of 2025-01-01): silver with parsed
# durations, and the duration percentiles per shape and decade.
DURATION_BY_SHAPE_DECADE_SQL, SILVER_DURATIONS_SQL = _duration_sql()
