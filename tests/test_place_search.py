"""Free-text place search against a brute-force search over the gazetteer."""

from __future__ import annotations

import random
import re

from conftest import data_dir
from starlayer.operators import geocode
from starlayer.sources import inputs

US = set(geocode.US_NAMES)


def _parts(address):
    if address is None:
        return None
    parts = [re.sub(r"\s+", " ", p.lower()).strip() for p in address.split(",")]
    if len(parts) < 2:
        return None
    city = re.sub(r"\s+", " ", re.sub(r"\s*\([^)]*\)\s*", " ", parts[0])).strip()
    if not city:
        return None
    country = "usa" if parts[-1] in US else parts[-1]
    state = parts[1] if len(parts) >= 3 else ""
    return city, state, country


def _grams(city):
    if len(city) < 3:
        return {city}
    return {city[i : i + 3] for i in range(len(city) - 2)}


def brute_force(requests, gazetteer, threshold):
    best = {}
    for g in gazetteer:
        key = g["address_key"]
        if key not in best or (g["rank"], g["place_id"]) < (best[key]["rank"], best[key]["place_id"]):
            best[key] = g
    places = [(p, _parts(k)) for k, p in best.items() if _parts(k)]
    out = {}
    for r in requests:
        q = _parts(r["address"])
        if q is None:
            out[r["request_id"]] = None
            continue
        exact = [p for p, k in places if k == q]
        if exact:
            out[r["request_id"]] = (exact[0]["place_id"], "exact")
            continue
        scored = []
        for p, k in places:
            if k[1:] != q[1:]:
                continue
            a, b = _grams(q[0]), _grams(k[0])
            sim = len(a & b) / len(a | b)
            if len(a & b) * 10 >= threshold * 10 * len(a | b):
                scored.append((sim, -p["rank"], -p["place_id"], p["place_id"]))
        out[r["request_id"]] = (max(scored)[3], "fuzzy") if scored else None
    return out


def test_search_matches_brute_force_on_perturbed_addresses(spark):
    gaz = inputs.gazetteer(spark, data_dir("sf0.01"))
    keys = sorted({r.address_key for r in gaz.collect() if r.address_key})
    rng = random.Random(3)
    # Made-up requests: gazetteer places typed with typos, notes, case and country variants.
    rows = []
    for i, key in enumerate(keys[:300]):
        city, *rest = key.split(", ")
        choice = i % 5
        if choice == 0 and len(city) > 4:
            j = rng.randrange(len(city))
            city = city[:j] + city[j + 1 :]
        elif choice == 1:
            city = city + "h"
        elif choice == 2:
            city = city.upper() + " (near the lake)"
        elif choice == 3 and rest and rest[-1] == "usa":
            rest = [*rest[:-1], "United States"]
        rows.append((i, ", ".join([city, *rest])))
    rows += [(1000, None), (1001, ""), (1002, "Nowhere, ZZ, USA")]
    requests = spark.createDataFrame(rows, "request_id long, address string")
    got = {
        r.request_id: (None if r.match is None else (r.place_id, r.match))
        for r in geocode.search_places(requests, gaz, 0.5).collect()
    }
    want = brute_force([r.asDict() for r in requests.collect()], [r.asDict() for r in gaz.collect()], 0.5)
    assert got == want
    assert sum(1 for v in got.values() if v and v[1] == "fuzzy") > 20
