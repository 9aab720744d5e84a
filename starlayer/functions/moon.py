"""The Moon's illuminated fraction per date, as a native Column expression.

Short lunar series after Meeus, *Astronomical Algorithms* (2nd ed., chapters 47-48). ``D`` is
the mean elongation, ``M`` the Sun's mean anomaly and ``M'`` the Moon's mean anomaly, all in
degrees, at 00:00 UTC of the date. The phase angle ``i`` gives the lit fraction
``(1 + cos i) / 2``, rounded half up to two decimals. Outside 1900-2100 the value is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = dt.date(2000, 1, 1)
DAYS_PER_CENTURY = 36525.0

# Polynomial terms (constant, rate per Julian century) of D, M and M', in degrees.
ELONGATION = (297.8501921, 445267.1114034)
SUN_ANOMALY = (357.5291092, 35999.0502909)
MOON_ANOMALY = (134.9633964, 477198.8675055)

# Periodic terms of the phase angle, in degrees.
PHASE_TERMS = {
    "sin M'": 6.289,
    "sin M": 2.100,
    "sin(2D - M')": 1.274,
    "sin 2D": 0.658,
    "sin 2M'": 0.214,
    "sin D": 0.110,
}

FIRST_YEAR, LAST_YEAR = 1900, 2100


def _sin_deg(x: Column) -> Column:
    return F.sin(F.radians(x))


def moon_fraction(date: Column | str) -> Column:
    """Illuminated fraction of the Moon (0.00 to 1.00) at 00:00 UTC of ``date``."""
    date = F.col(date) if isinstance(date, str) else date
    t = (F.datediff(date, F.lit(EPOCH)) - F.lit(0.5)) / F.lit(DAYS_PER_CENTURY)
    d = F.lit(ELONGATION[0]) + F.lit(ELONGATION[1]) * t
    m = F.lit(SUN_ANOMALY[0]) + F.lit(SUN_ANOMALY[1]) * t
    mp = F.lit(MOON_ANOMALY[0]) + F.lit(MOON_ANOMALY[1]) * t
    return _fraction(date, d, m, mp)


def with_moon_fraction(df: DataFrame, date: str, out: str = "moonPhaseAngle") -> DataFrame:
    """Add the lit fraction of column ``date`` as ``out``.

    Equivalent to ``moon_fraction`` but computes the century fraction and the three mean
    arguments once each, as intermediate columns, which keeps the generated code small when the
    expression sits inside a larger fused stage.
    """
    tmp = [f"_moon_{n}" for n in ("t", "d", "m", "mp")]
    t, d, m, mp = (F.col(c) for c in tmp)
    staged = df.withColumn(tmp[0], (F.datediff(F.col(date), F.lit(EPOCH)) - F.lit(0.5)) / F.lit(DAYS_PER_CENTURY))
    staged = staged.withColumns(
        {
            tmp[1]: F.lit(ELONGATION[0]) + F.lit(ELONGATION[1]) * t,
            tmp[2]: F.lit(SUN_ANOMALY[0]) + F.lit(SUN_ANOMALY[1]) * t,
            tmp[3]: F.lit(MOON_ANOMALY[0]) + F.lit(MOON_ANOMALY[1]) * t,
        }
    )
    staged = staged.withColumn(out, _fraction(F.col(date), d, m, mp))
    return staged.drop(*tmp)


def _fraction(date: Column, d: Column, m: Column, mp: Column) -> Column:
    phase = (
        F.lit(180.0)
        - d
        - F.lit(PHASE_TERMS["sin M'"]) * _sin_deg(mp)
        + F.lit(PHASE_TERMS["sin M"]) * _sin_deg(m)
        - F.lit(PHASE_TERMS["sin(2D - M')"]) * _sin_deg(F.lit(2.0) * d - mp)
        - F.lit(PHASE_TERMS["sin 2D"]) * _sin_deg(F.lit(2.0) * d)
        - F.lit(PHASE_TERMS["sin 2M'"]) * _sin_deg(F.lit(2.0) * mp)
        - F.lit(PHASE_TERMS["sin D"]) * _sin_deg(d)
    )
    fraction = F.round((F.lit(1.0) + F.cos(F.radians(phase))) / F.lit(2.0), 2)
    return F.when(F.year(date).between(FIRST_YEAR, LAST_YEAR), fraction).cast("double")


def _duckdb_moon_fraction(date: str) -> str:
    """DuckDB expression of the same series, used by the reference SQL."""
    t = f"((({date}) - DATE '2000-01-01') - 0.5) / {DAYS_PER_CENTURY}"
    d = f"({ELONGATION[0]} + {ELONGATION[1]} * {t})"
    m = f"({SUN_ANOMALY[0]} + {SUN_ANOMALY[1]} * {t})"
    mp = f"({MOON_ANOMALY[0]} + {MOON_ANOMALY[1]} * {t})"
    phase = (
        f"(180.0 - {d} - 6.289 * sin(radians({mp})) + 2.100 * sin(radians({m}))"
        f" - 1.274 * sin(radians(2.0 * {d} - {mp})) - 0.658 * sin(radians(2.0 * {d}))"
        f" - 0.214 * sin(radians(2.0 * {mp})) - 0.110 * sin(radians({d})))"
    )
    return (
        f"(CASE WHEN year({date}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR} "
        f"THEN round((1.0 + cos(radians({phase}))) / 2.0, 2) END)"
    )


# Reference SQL expression (DuckDB) of the lit fraction of a DATE column named "date".
MOON_FRACTION_EXPR_SQL = _duckdb_moon_fraction("date")


def _moon_dates_sql() -> str:
    from starlayer.functions.temporal import REPORT_TIME_EXPR_SQL

    return (
        f"SELECT date, {_duckdb_moon_fraction('date')} AS moon_fraction FROM ("
        f" SELECT DISTINCT CAST({REPORT_TIME_EXPR_SQL} AS DATE) AS date FROM report_rows) WHERE date IS NOT NULL"
    )


# Reference SQL (DuckDB, over a view named report_rows): the lit fraction of every distinct
# parsed report date, as_of 2025-01-01.
MOON_DATES_SQL = _moon_dates_sql()
