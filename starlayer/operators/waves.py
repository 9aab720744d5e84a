"""Waves: sightings from several towns that are close in space and time, with all that they lead to.

Two sightings are linked when their places and their times are near each other, and a wave is all that
links connect. Pairs of single sightings would grow with the square of a busy evening, so:

1. the sightings of one place that follow each other within the time limit form a run. They are
   linked anyway, and another place's run has a sighting near one of them exactly when the two runs'
   time ranges, one of them widened by the limit, overlap;
2. nearby places are found once, whatever the number of sightings. Each place lies in a cube of a grid
   through the globe, and all places within the distance are in that cube or in one of the 26 around it.
   Such a grid has no seam at the date line and no narrow cells near the poles;
3. runs of nearby places meet in short periods of time, of which each holds only a few runs of a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.operators.bursts import with_run_start
from starlayer.operators.cleaning import TARGET_COUNTRY
from starlayer.operators.geocode import locations_geo
from starlayer.operators.near_duplicates import connected_components
from starlayer.plans.materialize import materialize

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    height = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_a - lon_b) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(height), F.lit(1.0)))


def nearby_places(places: DataFrame, km: float) -> DataFrame:
    """Pairs (a, b), a < b, of place ids at most ``km`` apart."""
    lat, lon, side = F.radians("latitude"), F.radians("longitude"), max(km, 1.0)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = {name: F.floor(value * EARTH_RADIUS_KM / side) for name, value in axes.items()}
    located = places.select("place_id", "latitude", "longitude", *[cube.alias(name) for name, cube in cubes.items()])
    around = located
    for name in cubes:
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    a, b = located.alias("a"), around.alias("b")
    same_cube = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in cubes]
    apart = distance_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    near = a.join(b, [*same_cube, F.col("a.place_id") < F.col("b.place_id")]).where(apart <= km)
    return near.select(F.col("a.place_id").alias("a"), F.col("b.place_id").alias("b"))


def linked_runs(runs: DataFrame, pairs: DataFrame, minutes: int) -> DataFrame:
    """Pairs (a, b) of runs (run, place_id, start_ts, end_ts) of nearby places that touch in time."""
    limit = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    length = 4 * max(int(minutes), 15)
    period = lambda ts: F.floor(F.timestamp_diff("MINUTE", F.lit("1900-01-01").cast("timestamp_ntz"), ts) / length)
    periods = lambda first, last: F.explode(F.sequence(period(first), period(last)))
    wide = runs.select(
        F.col("place_id").alias("a"), F.col("run").alias("run_a"), (F.col("start_ts") - limit).alias("first"), (F.col("end_ts") + limit).alias("last")
    )
    left = wide.join(pairs, "a").withColumn("period", periods(F.col("first"), F.col("last")))
    right = runs.select(F.col("place_id").alias("b"), F.col("run").alias("run_b"), "start_ts", "end_ts").withColumn(
        "period", periods(F.col("start_ts"), F.col("end_ts"))
    )
    touching = (F.col("start_ts") <= F.col("last")) & (F.col("end_ts") >= F.col("first"))
    return left.join(right, ["b", "period"]).where(touching).select(F.col("run_a").alias("a"), F.col("run_b").alias("b")).distinct()


def sighting_waves(events: DataFrame, gazetteer: DataFrame, km: float = 100, minutes: int = 60) -> DataFrame:
    """Sightings (state, city, event_ts) of waves over at least two places, with the wave's id and its
    numbers of sightings and places. Sightings whose place isn't known are left out."""
    towns = events.select("city", "state", F.lit(TARGET_COUNTRY).alias("country")).distinct()
    known = materialize(locations_geo(towns, gazetteer).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()), "places")
    located = events.join(known.select("city", "state", "place_id"), ["city", "state"])
    times = with_run_start(located.select("place_id", "event_ts").distinct(), minutes, ["place_id"])
    members = materialize(times, "sighting-times")
    runs = members.groupBy("place_id", "start_ts").agg(F.max("event_ts").alias("end_ts"))
    runs = materialize(runs.withColumn("run", F.monotonically_increasing_id()), "runs")
    pairs = nearby_places(known.dropDuplicates(["place_id"]), km)
    waves = connected_components(linked_runs(runs, pairs, minutes))
    wave_of = runs.join(waves, runs["run"] == waves["node"]).select("place_id", "start_ts", F.col("label").alias("wave_id"))
    found = materialize(
        located.join(members.join(wave_of, ["place_id", "start_ts"]), ["place_id", "event_ts"]), "waves"
    )
    sizes = found.groupBy("wave_id").agg(F.count(F.lit(1)).alias("sightings"), F.countDistinct("place_id").alias("places"))
    return found.join(sizes, "wave_id").select("state", "city", "event_ts", "wave_id", "sightings", "places")
