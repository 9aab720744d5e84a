"""What changes the number of reports per day: a Poisson regression over daily counts.

The log of a day's expected number of reports is the sum of an effect of its year, its month, its
weekday and the Moon's lit fraction. Each effect is thereby estimated with the others held equal.
Spark counts the reports and fits the model; only the list of years and one row for each term reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.moon import with_moon_fraction

TERMS = ["moon", *(f"month_{m}" for m in range(2, 13)), *(f"weekday_{d}" for d in range(2, 8))]
# Half the width of a 95% interval, in standard errors.
INTERVAL = 1.96


def daily_counts(reports: DataFrame) -> DataFrame:
    """date, n and moon of every day from the first report to the last, days without reports included.
    Years without any report are left out."""
    counts = reports.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    span = reports.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last")).alias("date")).withColumn("year", F.year("date"))
    years = counts.select(F.year("date").alias("year")).distinct()
    every = days.join(years, "year", "left_semi").join(counts, "date", "left").select("date", F.coalesce("n", F.lit(0)).alias("n"))
    return with_moon_fraction(every, "date", "moon")


def rate_ratios(days: DataFrame) -> DataFrame:
    """term, rate_ratio, low and high of each effect: by what the number of reports is multiplied in a
    month against January, on a weekday against Monday, and at full against new moon.

    The interval allows for counts that vary more than Poisson counts do. Without reports in every month
    and on every weekday, or with no more days than effects, there is no unique estimate: all are NULL.
    """
    days = days.select(
        F.year("date").alias("year"), F.month("date").alias("month"), (F.weekday("date") + 1).alias("weekday"), "moon", "n"
    ).cache()
    try:
        seen = days.where("n > 0").agg(F.count_distinct("month"), F.count_distinct("weekday")).first()
        years = sorted(r["year"] for r in days.select("year").distinct().collect())
        fitted = len(years) + len(TERMS)
        if tuple(seen) != (12, 7) or days.count() <= fitted:
            rows = [(term, None, None, None) for term in TERMS]
        else:
            rows = _fit(days, years)
    finally:
        days.unpersist()
    return days.sparkSession.createDataFrame(rows, "term string, rate_ratio double, low double, high double")


def _fit(days: DataFrame, years: list[int]) -> list[tuple[str, float, float, float]]:
    groups = [("month", range(2, 13)), ("weekday", range(2, 8)), ("year", years)]
    flags = [(F.col(name) == value).cast("double") for name, values in groups for value in values]
    data = days.select(F.col("n").cast("double").alias("label"), array_to_vector(F.array("moon", *flags)).alias("features"))
    model = GeneralizedLinearRegression(family="poisson", link="log", fitIntercept=False, tol=1e-12, maxIter=100).fit(data)
    summary = model.summary
    excess = summary.residuals("pearson").agg(F.sum(F.pow("pearsonResiduals", F.lit(2)))).first()[0]
    spread = math.sqrt(excess / summary.residualDegreeOfFreedom)
    rows = []
    for term, estimate, error in zip(TERMS, model.coefficients, summary.coefficientStandardErrors):
        width = INTERVAL * error * spread
        rows.append((term, *(math.exp(float(e)) for e in (estimate, estimate - width, estimate + width))))
    return rows
