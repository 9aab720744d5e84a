"""Cheap estimates and samples over silver.

* Distinct cities per state: HyperLogLog++ (``approx_count_distinct``), a fixed-size sketch per
  group merged across partitions.
* Lag percentiles: Greenwald-Khanna summaries (``percentile_approx``) with bounded rank error.
* Frequent shapes: one partial/final aggregate; counts are exact, so they meet any stated
  error, and the frequency threshold sits halfway between the must-appear and must-not-appear
  shares. The total is one scalar count, so no task ever holds every shape.
* Samples: a row is kept when a seeded hash of its values falls below the fraction, so the same
  seed and input give the same sample however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.plans.materialize import materialize
from starlayer.schemas import SILVER

HASH_BUCKETS = 1 << 52


def approx_distinct_cities_by_state(rows: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Repeated rows don't change the estimate, so ``rows`` need not be distinct."""
    return rows.groupBy("state").agg(F.approx_count_distinct("city", rsd=relative_sd).alias("cities"))


def approx_lag_percentiles(lags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile lag per year; rank error at most ``1 / accuracy`` of the rows."""
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (
        lags.groupBy("year")
        .agg(q.alias("_q"), F.count("lag").alias("_n"))
        .where(F.col("_n") > 0)
        .select("year", F.col("_q")[0].cast("int").alias("median_lag"), F.col("_q")[1].cast("int").alias("p90_lag"))
    )


def frequent_shapes(silver: DataFrame, must_share: float = 0.02, never_share: float = 0.01) -> DataFrame:
    """Shapes holding at least ``must_share`` of silver rows, none under ``never_share``."""
    threshold = (must_share + never_share) / 2.0
    counts = materialize(silver.groupBy("shape").agg(F.count(F.lit(1)).alias("reports")), "shape-counts")
    total = counts.agg(F.sum("reports")).first()[0] or 0
    return counts.where(F.col("reports") >= F.lit(threshold * total)).select("shape", "reports")


def sample_by_hash(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (reproducible per seed)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in SILVER.fieldNames()])
    u = F.pmod(h, F.lit(HASH_BUCKETS)).cast("double") / F.lit(float(HASH_BUCKETS))
    return silver.where(u < F.lit(fraction))


def _frequent_shapes_sql() -> str:
    from starlayer.operators.cleaning import SILVER_SQL

    return (
        f"WITH silver AS ({SILVER_SQL}) SELECT shape, count(*) AS reports FROM silver GROUP BY shape"
        " HAVING count(*) >= CAST(0.015 AS DOUBLE) * (SELECT count(*) FROM silver)"
    )


# Reference SQL (DuckDB, over a view named report_rows, as_of 2025-01-01): shapes holding at
# least 1.5% of silver rows, with their exact counts.
FREQUENT_SHAPES_SQL = _frequent_shapes_sql()
