"""Reporting queries over silver and the star.

Each function takes DataFrames and returns a lazy DataFrame. Aggregations run as partial
(map-side) plus final hash aggregates, so hot keys such as one large state are combined before
the shuffle. Windows are used only over already aggregated rows; a window without a partition
key appears only where the number of groups is bounded by the calendar (weekday-hours,
months, years) rather than by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.temporal import parse_report_date, parse_report_time
from starlayer.operators.cleaning import TARGET_COUNTRY, MIN_YEAR
from starlayer.schemas import DIMENSIONS, REPORT_COLUMNS, SILVER


def _count(alias: str = "reports"):
    return F.count(F.lit(1)).alias(alias)


def _share_of_all(df: DataFrame, count_col: str = "reports") -> DataFrame:
    """Add ``share``: the count over the total of all (few, bounded) rows."""
    return df.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def reports_by_state_year(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Reports per state and year, summed from the fact's ``state_count``."""
    loc_id = DIMENSIONS["dim_location"][0]
    date_id = DIMENSIONS["dim_date"][0]
    return (
        fact.select(loc_id, date_id, "state_count")
        .join(dim_location.select(loc_id, "state"), loc_id)
        .join(dim_date.select(date_id, "year"), date_id)
        .groupBy("state", "year")
        .agg(F.sum("state_count").cast("bigint").alias("reports"))
    )


def reports_by_shape_year(silver: DataFrame) -> DataFrame:
    return silver.groupBy("shape", "year").agg(_count())


def reports_by_weekday_hour(silver: DataFrame) -> DataFrame:
    """Heat map of reports per weekday and hour with each cell's share of all reports."""
    return _share_of_all(silver.groupBy("dayofweek", "hour").agg(_count()))


def reports_by_month_of_year(silver: DataFrame) -> DataFrame:
    return _share_of_all(silver.groupBy("month").agg(_count()))


def reports_by_moon_fraction(silver: DataFrame) -> DataFrame:
    """Reports and distinct report dates per lunar lit fraction."""
    return (
        silver.groupBy("moonPhaseAngle")
        .agg(_count(), F.countDistinct("date").alias("dates"))
        .withColumn("reports_per_date", F.col("reports") / F.col("dates"))
    )


def top_cities_per_state(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reported cities of each state; ties broken by city, so ranks are unique."""
    counts = silver.groupBy("state", "city").agg(_count())
    w = Window.partitionBy("state").orderBy(F.col("reports").desc(), F.col("city").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state", F.col("rank").cast("int"), "city", "reports")
    )


def shape_rank_by_decade(silver: DataFrame, top: int = 3) -> DataFrame:
    """The most reported shapes of each decade with their share of the decade's reports."""
    counts = (
        silver.withColumn("decade", (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int"))
        .groupBy("decade", "shape")
        .agg(_count())
    )
    by_decade = Window.partitionBy("decade")
    ranked = Window.partitionBy("decade").orderBy(F.col("reports").desc(), F.col("shape").asc())
    return (
        counts.withColumn("share", F.col("reports") / F.sum("reports").over(by_decade))
        .withColumn("rank", F.row_number().over(ranked).cast("int"))
        .where(F.col("rank") <= top)
        .select("decade", "rank", "shape", "reports", "share")
    )


def yearly_trend(silver: DataFrame) -> DataFrame:
    """Reports per year, running total, and change from the previous calendar year."""
    per_year = silver.groupBy("year").agg(_count())
    ordered = Window.orderBy("year")
    prior_year = F.lag("year").over(ordered)
    prior_reports = F.lag("reports").over(ordered)
    return per_year.select(
        "year",
        "reports",
        F.sum("reports").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_reports"),
        (
            F.col("reports")
            - F.when(prior_year == F.col("year") - 1, prior_reports).otherwise(F.lit(0))
        ).alias("change_from_prior"),
    )


def state_share_of_year(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("state", "year").agg(_count())
    return counts.withColumn("share", F.col("reports") / F.sum("reports").over(Window.partitionBy("year")))


def images_share_by_state(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy("state")
        .agg(_count(), F.count(F.when(F.col("images") == "Yes", 1)).alias("with_images"))
        .withColumn("share", F.col("with_images") / F.col("reports"))
    )


def duplicate_rate_by_state(landed: DataFrame) -> DataFrame:
    """Landed rows per distinct silver row, per state.

    ``landed`` holds the rows that pass every silver rule, before repeats merge. One aggregate
    counts the copies of each silver row; a second, much smaller one sums per state.
    """
    copies = landed.groupBy(*SILVER.fieldNames()).agg(_count("copies"))
    return (
        copies.groupBy("state")
        .agg(
            F.sum("copies").cast("bigint").alias("landed_rows"),
            F.count(F.lit(1)).alias("silver_rows"),
        )
        .withColumn("dup_ratio", F.col("landed_rows") / F.col("silver_rows"))
    )


def posting_lag_rows(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct US report values with event year and lag (posting date minus event date, days).

    A value whose event or posting date does not parse keeps a NULL year and lag instead of
    being filtered out: a filter on the parsed dates would be pushed below the distinct and
    parse every landed row, while aggregates skip the NULLs after the distinct for free.
    """
    event = parse_report_time(F.col("DateTime"), as_of, years=(MIN_YEAR, as_of.year))
    posted = parse_report_date(F.col("Posted"), as_of)
    lag = F.datediff(F.col("_posted"), F.col("_event"))
    return (
        bronze.select(*REPORT_COLUMNS)
        .where(F.col("Country") == TARGET_COUNTRY)
        .distinct()
        .select(F.to_date(event).alias("_event"), posted.alias("_posted"))
        .select(F.when(lag.isNotNull(), F.year("_event")).alias("year"), lag.alias("lag"))
    )


def report_posting_lag(lags: DataFrame) -> DataFrame:
    """Per event year: rows, exact median and 90th percentile lag (inverse CDF), max lag.

    ``percentile_disc`` keeps a value -> count map per group, so its state is bounded by the
    number of distinct lags, not by the number of rows.
    """
    return (
        lags.groupBy("year")
        .agg(
            F.count("lag").alias("reports"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag)").cast("int").alias("p90_lag"),
            F.max("lag").cast("int").alias("max_lag"),
        )
        .where(F.col("reports") > 0)
    )


def reports_monthly_series(silver: DataFrame) -> DataFrame:
    """Reports per calendar month, gaps filled with 0, with a trailing twelve-month mean.

    The month spine comes from ``sequence`` over the single (min, max) row, so its length is
    bounded by the calendar span, not by the data volume.
    """
    per_month = silver.groupBy(F.make_date("year", "month", F.lit(1)).alias("month_start")).agg(_count())
    spine = per_month.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = spine.join(per_month, "month_start", "left").select(
        "month_start", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports")
    )
    trailing = Window.orderBy("month_start").rowsBetween(-11, 0)
    return filled.withColumn("avg_12m", F.avg("reports").over(trailing).cast("double"))


def preview(silver: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` silver rows in a fixed order of all columns (a top-k, not a full sort)."""
    return silver.orderBy(*SILVER.fieldNames()).limit(n)


def normalised_city(city):
    """City lower-cased with white-space runs made one space, trimmed."""
    return F.trim(F.lower(F.regexp_replace(city, r"\s+", " ")))


def city_variant_groups(silver: DataFrame) -> DataFrame:
    """Place names within a state that differ only by case or spacing."""
    return (
        silver.withColumn("norm_city", normalised_city(F.col("city")))
        .groupBy("state", "norm_city")
        .agg(F.array_sort(F.collect_set("city")).alias("variants"), _count())
        .where(F.size("variants") >= 2)
    )


def crawl_batch_profile(rows: DataFrame, as_of: dt.date, late_days: int = 365) -> DataFrame:
    """Per landing day: rows, distinct report values, values new to the landing, late ones.

    One aggregate over (report values, day) feeds both the per-day counts and the first day of
    each value; NULLs group together, so values compare NULL-equal.
    """
    per_value_day = rows.select(*REPORT_COLUMNS, F.to_date("fetched_at").alias("batch_date")).groupBy(
        *REPORT_COLUMNS, "batch_date"
    ).agg(_count("n"))
    per_day = per_value_day.groupBy("batch_date").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    first_seen = per_value_day.groupBy(*REPORT_COLUMNS).agg(F.min("batch_date").alias("batch_date"))
    event_date = F.to_date(parse_report_time(F.col("DateTime"), as_of))
    late = event_date < F.date_sub(F.col("batch_date"), late_days)
    new = first_seen.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("new_reports"),
        F.count(F.when(late, 1)).alias("late_reports"),
    )
    return per_day.join(new, "batch_date", "left").select(
        "batch_date",
        "rows",
        "distinct_rows",
        F.coalesce("new_reports", F.lit(0)).alias("new_reports"),
        F.coalesce("late_reports", F.lit(0)).alias("late_reports"),
    )


def reports_by_grid_cell(silver: DataFrame, locations_geo: DataFrame) -> DataFrame:
    """Reports and distinct places per one-degree cell of the resolved place coordinates."""
    attrs = ["city", "state", "country"]
    placed = silver.select(*attrs).join(
        locations_geo.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            *attrs, "latitude", "longitude"
        ),
        attrs,
    )
    return (
        placed.withColumn("lat_cell", F.floor("latitude").cast("int"))
        .withColumn("lon_cell", F.floor("longitude").cast("int"))
        .groupBy("lat_cell", "lon_cell")
        .agg(_count(), F.countDistinct(*attrs).alias("places"))
    )



def unusual_months_by_state(silver: DataFrame, months: int = 24) -> DataFrame:
    """How far each state's reports of a month lie from those of the ``months`` months before.

    Months between a state's first and last report count as 0. The score is the difference from the
    mean in standard deviations, which count as 1 at least.
    """
    counted = silver.groupBy("state", F.trunc("date", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("n"))
    span = F.sequence(F.min("month_start"), F.max("month_start"), F.expr("interval 1 month"))
    calendar = counted.groupBy("state").agg(span.alias("_all")).select("state", F.explode("_all").alias("month_start"))
    by_state = Window.partitionBy("state").orderBy("month_start")
    before = by_state.rowsBetween(-months, -1)
    reports = F.coalesce("n", F.lit(0))
    scored = calendar.join(counted, ["state", "month_start"], "left").select(
        "state",
        "month_start",
        reports.alias("reports"),
        F.avg(reports).over(before).alias("expected"),
        F.stddev_pop(reports).over(before).alias("spread"),
        F.row_number().over(by_state).alias("_nth"),
    )
    score = (F.col("reports") - F.col("expected")) / F.greatest("spread", F.lit(1.0))
    return scored.where(F.col("_nth") > months).drop("_nth").withColumn("score", score)


# Month and day on which each yearly meteor shower peaks.
METEOR_SHOWERS = {
    "Quadrantids": (1, 3),
    "Lyrids": (4, 22),
    "Eta Aquariids": (5, 6),
    "Perseids": (8, 12),
    "Orionids": (10, 21),
    "Leonids": (11, 17),
    "Geminids": (12, 14),
    "Ursids": (12, 22),
}


def reports_by_meteor_shower(silver: DataFrame, days_around: int = 2) -> DataFrame:
    """Reports per date near the peak of each meteor shower, and on all other dates (``none``).

    Every date from the first to the last report counts, also those without reports.
    """
    counted = silver.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    dates = counted.agg(F.sequence(F.min("date"), F.max("date")).alias("_all")).select(F.explode("_all").alias("date"))

    def near(month: int, day: int) -> Column:
        peaks = [F.make_date(F.year("date") + k, F.lit(month), F.lit(day)) for k in (-1, 0, 1)]
        return F.least(*[F.abs(F.datediff("date", peak)) for peak in peaks]) <= days_around

    showers = F.array_compact(F.array(*[F.when(near(*peak), name) for name, peak in METEOR_SHOWERS.items()]))
    named = F.when(F.size(showers) > 0, showers).otherwise(F.array(F.lit("none")))
    return (
        dates.join(counted, "date", "left")
        .select(F.explode(named).alias("shower"), F.coalesce("n", F.lit(0)).alias("n"))
        .groupBy("shower")
        .agg(F.count(F.lit(1)).alias("dates"), F.sum("n").alias("reports"))
        .withColumn("reports_per_date", F.col("reports") / F.col("dates"))
    )


def report_column_profile(rows: DataFrame) -> DataFrame:
    """Missing and blank values, distinct values, lengths and the most frequent value of each
    report column. Equal values are counted together before anything else is."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in REPORT_COLUMNS])
    values = rows.select(F.explode(pairs).alias("_pair")).select("_pair.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    given, size = F.col("value").isNotNull(), F.char_length("value")
    # The first by code point wins among equally frequent values.
    top = F.min(F.when(given, F.struct((-F.col("n")).alias("less"), F.col("value").alias("value"))))
    profile = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~given, F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value").rlike(r"(?U)^\s*$"), F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(size).alias("min_length"),
        F.max(size).alias("max_length"),
        top.alias("_top"),
    )
    names = rows.sparkSession.createDataFrame([(c,) for c in REPORT_COLUMNS], "column_name string")
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return names.join(profile, "column_name", "left").select(
        "column_name",
        *[zero(F.col(c)).alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")],
        "min_length",
        "max_length",
        F.col("_top.value").alias("top_value"),
        zero(-F.col("_top.less")).alias("top_count"),
    )


# Reference SQL (DuckDB, over a view named report_rows, as_of = 2025-01-01) for the reports.
def _with_silver(body: str) -> str:
    from starlayer.operators.cleaning import SILVER_SQL

    return f"WITH silver AS ({SILVER_SQL}) {body}"


REPORTS_BY_STATE_YEAR_SQL = _with_silver("SELECT state, year, count(*) AS reports FROM silver GROUP BY state, year")
REPORTS_BY_SHAPE_YEAR_SQL = _with_silver("SELECT shape, year, count(*) AS reports FROM silver GROUP BY shape, year")
REPORTS_BY_WEEKDAY_HOUR_SQL = _with_silver(
    "SELECT dayofweek, hour, count(*) AS reports, count(*) / sum(count(*)) OVER () AS share "
    "FROM silver GROUP BY dayofweek, hour"
)
REPORTS_BY_MONTH_OF_YEAR_SQL = _with_silver(
    "SELECT month, count(*) AS reports, count(*) / sum(count(*)) OVER () AS share FROM silver GROUP BY month"
)
REPORTS_BY_MOON_FRACTION_SQL = _with_silver(
    "SELECT moonPhaseAngle, count(*) AS reports, count(DISTINCT date) AS dates, "
    "count(*) / count(DISTINCT date) AS reports_per_date FROM silver GROUP BY moonPhaseAngle"
)
TOP_CITIES_PER_STATE_SQL = _with_silver(
    "SELECT state, CAST(rank AS INT) AS rank, city, reports FROM ("
    " SELECT state, city, count(*) AS reports,"
    " row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city ASC) AS rank"
    " FROM silver GROUP BY state, city) WHERE rank <= 10"
)
SHAPE_RANK_BY_DECADE_SQL = _with_silver(
    "SELECT decade, CAST(rank AS INT) AS rank, shape, reports, share FROM ("
    " SELECT decade, shape, count(*) AS reports,"
    " count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share,"
    " row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC, shape ASC) AS rank"
    " FROM (SELECT *, CAST(year - year % 10 AS INT) AS decade FROM silver) GROUP BY decade, shape) WHERE rank <= 3"
)
YEARLY_TREND_SQL = _with_silver(
    "SELECT y.year, y.reports, sum(y.reports) OVER (ORDER BY y.year) AS cumulative_reports,"
    " y.reports - coalesce(p.reports, 0) AS change_from_prior"
    " FROM (SELECT year, count(*) AS reports FROM silver GROUP BY year) y"
    " LEFT JOIN (SELECT year, count(*) AS reports FROM silver GROUP BY year) p ON p.year = y.year - 1"
)
STATE_SHARE_OF_YEAR_SQL = _with_silver(
    "SELECT state, year, count(*) AS reports, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share "
    "FROM silver GROUP BY state, year"
)
IMAGES_SHARE_BY_STATE_SQL = _with_silver(
    "SELECT state, count(*) AS reports, count(*) FILTER (WHERE images = 'Yes') AS with_images,"
    " count(*) FILTER (WHERE images = 'Yes') / count(*) AS share FROM silver GROUP BY state"
)
PREVIEW_SQL = _with_silver(
    "SELECT * FROM silver ORDER BY city, state, country, shape, duration, summary, images, date, year, month,"
    " dayofweek, week, hour, moonPhaseAngle LIMIT 20"
)
REPORTS_MONTHLY_SERIES_SQL = _with_silver(
    "SELECT m.month_start, coalesce(c.reports, 0) AS reports,"
    " avg(coalesce(c.reports, 0)) OVER (ORDER BY m.month_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS avg_12m"
    " FROM (SELECT CAST(unnest(generate_series(min(make_date(year, month, 1)), max(make_date(year, month, 1)),"
    " INTERVAL 1 MONTH)) AS DATE) AS month_start FROM silver) m"
    " LEFT JOIN (SELECT make_date(year, month, 1) AS month_start, count(*) AS reports FROM silver GROUP BY 1) c"
    " USING (month_start)"
)
CITY_VARIANT_GROUPS_SQL = _with_silver(
    "SELECT state, norm_city, list_sort(list(DISTINCT city)) AS variants, count(*) AS reports FROM ("
    " SELECT *, trim(lower(regexp_replace(city, '\\s+', ' ', 'g'))) AS norm_city FROM silver)"
    " GROUP BY state, norm_city HAVING count(DISTINCT city) >= 2"
)


def _duplicate_rate_sql() -> str:
    from starlayer.operators.cleaning import LANDED_SILVER_ROWS_SQL

    return (
        f"WITH landed AS ({LANDED_SILVER_ROWS_SQL}) SELECT state, sum(copies) AS landed_rows,"
        " count(*) AS silver_rows, sum(copies) / count(*) AS dup_ratio FROM ("
        " SELECT state, count(*) AS copies FROM landed GROUP BY ALL_COLUMNS) GROUP BY state"
    ).replace(
        "GROUP BY ALL_COLUMNS",
        "GROUP BY city, state, country, shape, duration, summary, images, date, year, month, dayofweek, week,"
        " hour, moonPhaseAngle",
    )


DUPLICATE_RATE_BY_STATE_SQL = _duplicate_rate_sql()


def _posting_lag_sql() -> str:
    from starlayer.functions.temporal import REPORT_TIME_EXPR_SQL

    posted = REPORT_TIME_EXPR_SQL.replace("DateTime", "Posted")
    return (
        "SELECT CAST(year AS INT) AS year, count(*) AS reports,"
        " CAST(quantile_disc(lag, 0.5) AS INT) AS median_lag, CAST(quantile_disc(lag, 0.9) AS INT) AS p90_lag,"
        " CAST(max(lag) AS INT) AS max_lag FROM ("
        f" SELECT year(e) AS year, CAST(p AS DATE) - CAST(e AS DATE) AS lag FROM ("
        f"  SELECT {REPORT_TIME_EXPR_SQL} AS e, {posted} AS p FROM ("
        "   SELECT DISTINCT DateTime, City, State, Country, Shape, Duration, Summary, Posted, Images"
        "   FROM report_rows WHERE Country = 'USA'))"
        " WHERE e IS NOT NULL AND p IS NOT NULL AND year(e) BETWEEN 1000 AND 2025) GROUP BY year"
    )


REPORT_POSTING_LAG_SQL = _posting_lag_sql()


def _crawl_batch_profile_sql() -> str:
    from starlayer.functions.temporal import REPORT_TIME_EXPR_SQL

    cols = "DateTime, City, State, Country, Shape, Duration, Summary, Posted, Images"
    return (
        f"WITH r AS (SELECT {cols}, CAST(fetched_at AS DATE) AS batch_date FROM report_rows),"
        " per_day AS (SELECT batch_date, count(*) AS rows FROM r GROUP BY batch_date),"
        f" dist AS (SELECT batch_date, count(*) AS distinct_rows FROM (SELECT DISTINCT {cols}, batch_date FROM r) GROUP BY batch_date),"
        f" firsts AS (SELECT {cols}, min(batch_date) AS batch_date FROM r GROUP BY ALL),"
        f" new AS (SELECT batch_date, count(*) AS new_reports,"
        f"  count(*) FILTER (WHERE CAST({REPORT_TIME_EXPR_SQL} AS DATE) < batch_date - INTERVAL 365 DAY) AS late_reports"
        "  FROM firsts GROUP BY batch_date)"
        " SELECT per_day.batch_date, rows, distinct_rows, coalesce(new_reports, 0) AS new_reports,"
        " coalesce(late_reports, 0) AS late_reports FROM per_day JOIN dist USING (batch_date)"
        " LEFT JOIN new USING (batch_date)"
    )


CRAWL_BATCH_PROFILE_SQL = _crawl_batch_profile_sql()
