"""Waves of sightings against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from conftest import data_dir
from starlayer.operators import bursts, geocode, waves
from starlayer.plans import jobs
from starlayer.sources import inputs


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _plain_waves(sightings, km, minutes):
    """sightings: (state, city, ts, place_id, (lat, lon)); returns frozensets of (state, city, ts)."""
    sightings = sorted(sightings, key=lambda s: s[2])
    parent = list(range(len(sightings)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(sightings):
        for j in range(i + 1, len(sightings)):
            if sightings[j][2] - a[2] > dt.timedelta(minutes=minutes):
                break
            if _km(a[4], sightings[j][4]) <= km:
                parent[root(i)] = root(j)
    groups = {}
    for i, s in enumerate(sightings):
        groups.setdefault(root(i), []).append(s)
    several = [g for g in groups.values() if len({s[3] for s in g}) > 1]
    return {frozenset(s[:3] for s in g): len({s[3] for s in g}) for g in several}


def _found(df):
    groups = {}
    for r in df.collect():
        groups.setdefault((r.wave_id, r.sightings, r.places), []).append((r.state, r.city, r.event_ts))
    assert all(len(g) == len(set(g)) == n for (_, n, _), g in groups.items())
    assert len({wave for wave, *_ in groups}) == len(groups)
    return {frozenset(g): places for (_, _, places), g in groups.items()}


# Made-up places around the date line, a pole and the equator.
SPOTS = [(lat + i * 0.4, lon) for lat in (-0.8, 52.0, 88.9) for i in range(3) for lon in (179.6, -179.9, 0.0, 0.9)]


@pytest.mark.parametrize(("km", "minutes"), [(100, 60), (50, 15)])
def test_waves_equal_all_pairs_over_the_date_line(spark, km, minutes):
    rng = random.Random(km)
    gazetteer = [(i, f"town{i}, zz, usa", 1, f"Town{i}", None, None, "ZZ", "USA", *spot) for i, spot in enumerate(SPOTS)]
    gazetteer.append((99, "nowhere, zz, usa", 1, "Nowhere", None, None, "ZZ", "USA", None, 1.0))
    schema = "place_id long, address_key string, rank int, city string, town string, village string, state string, country string, latitude double, longitude double"
    events = set()
    for _ in range(900):
        town = rng.choice([f"{name}{rng.randrange(len(SPOTS))}" for name in ("Town", "TOWN ")] + ["Nowhere", "Unknown"])
        events.add(("ZZ", town.replace(" ", ""), dt.datetime(2020, 1, 1, 12) + dt.timedelta(minutes=rng.randrange(0, 6000, 5))))
    df = spark.createDataFrame(sorted(events), "state string, city string, event_ts timestamp_ntz")
    located = [(s, c, t, int(c[4:]), SPOTS[int(c[4:])]) for s, c, t in events if c.lower().startswith("town")]
    expected = _plain_waves(located, km, minutes)
    assert len(expected) > 3
    assert _found(waves.sighting_waves(df, spark.createDataFrame(gazetteer, schema), km, minutes)) == expected


@pytest.mark.parametrize(("scale", "km", "minutes"), [("sf0.01", 100, 60), ("sf0.01", 400, 3000), ("odd", 400, 3000)])
def test_waves_of_reports_equal_all_pairs(spark, scale, km, minutes):
    source = data_dir(scale)
    events = bursts.sighting_events(inputs.report_rows(spark, source), jobs.DEFAULT_AS_OF).collect()
    towns = spark.createDataFrame([(r.city, r.state, "USA") for r in events], "city string, state string, country string")
    places = {(r.state, r.city): r for r in geocode.locations_geo(towns, inputs.gazetteer(spark, source)).collect()}
    located = []
    for r in events:
        place = places[r.state, r.city]
        if place.latitude is not None and place.longitude is not None:
            located.append((r.state, r.city, r.event_ts, place.place_id, (place.latitude, place.longitude)))
    expected = _plain_waves(located, km, minutes)
    assert len(expected) > 100 or km == 100
    assert _found(jobs.sighting_waves(spark, source, km=km, minutes=minutes)) == expected


def test_no_sightings_give_no_waves(spark):
    events = spark.createDataFrame([], "state string, city string, event_ts timestamp_ntz")
    assert waves.sighting_waves(events, inputs.gazetteer(spark, data_dir("sf0.001"))).count() == 0
