"""Address resolution against a gazetteer.

Free-text addresses are normalised (split at commas, each part trimmed, inner white space
squashed, lower-cased, joined with ``", "``) and matched exactly against the gazetteer's
``address_key``; the candidate with the lowest ``(rank, place_id)`` wins. Resolution runs once
per distinct normalised address and is joined back to every request, so a popular address
costs one lookup; the resolved addresses can be stored and reused by later runs. Requests that
share a hot address are split across tasks by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE_COLUMNS = ["city", "state", "country", "latitude", "longitude"]
MISSING_PART = "None"


def normalise_address(address: Column) -> Column:
    """Normalised address key, or NULL for a NULL or empty address."""
    parts = F.transform(F.split(address, ","), lambda p: F.lower(F.trim(F.regexp_replace(p, r"\s+", " "))))
    joined = F.array_join(parts, ", ")
    return F.when(joined != "", joined)


def best_places(gazetteer: DataFrame) -> DataFrame:
    """One winning place per address key: lowest (rank, place_id); city falls back to town
    and then village."""
    place_city = F.coalesce(
        F.nullif(F.col("city"), F.lit("")), F.nullif(F.col("town"), F.lit("")), F.nullif(F.col("village"), F.lit(""))
    )
    candidates = gazetteer.select(
        "address_key",
        F.struct("rank", "place_id").alias("_order"),
        F.struct(
            "place_id",
            place_city.alias("city"),
            "state",
            "country",
            "latitude",
            "longitude",
        ).alias("_place"),
    )
    return candidates.groupBy("address_key").agg(F.min_by("_place", "_order").alias("_place")).select(
        "address_key", "_place.*"
    )


def place_label(city: Column, state: Column, country: Column) -> Column:
    """``city, state, country`` with ``None`` for a missing part."""
    return F.concat_ws(
        ", ",
        F.coalesce(city, F.lit(MISSING_PART)),
        F.coalesce(state, F.lit(MISSING_PART)),
        F.coalesce(country, F.lit(MISSING_PART)),
    )


def resolve_keys(keys: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolved places for distinct normalised keys (column ``address_key``); only matches."""
    return (
        keys.select("address_key")
        .where(F.col("address_key").isNotNull())
        .distinct()
        .join(best_places(gazetteer), "address_key")
        .withColumn("label", place_label(F.col("city"), F.col("state"), F.col("country")))
    )


def geocode_addresses(requests: DataFrame, gazetteer: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """One row per request with its resolved place, or NULLs when nothing matches.

    ``resolved`` is a previously stored table of resolved keys, used where the gazetteer has none.
    """
    keyed = requests.withColumn("address_key", normalise_address(F.col("address")))
    cache = resolved_cache(keyed, gazetteer, resolved)
    return keyed.join(cache, "address_key", "left").select(
        "request_id", *PLACE_COLUMNS, "label"
    )


def resolved_cache(keyed: DataFrame, gazetteer: DataFrame, resolved: DataFrame | None) -> DataFrame:
    """Resolved keys of ``keyed`` and of earlier runs, all by the gazetteer as it is now; stored
    resolutions that the gazetteer has no place for any more are kept."""
    if resolved is None:
        return resolve_keys(keyed, gazetteer)
    fresh = resolve_keys(keyed.select("address_key").union(resolved.select("address_key")), gazetteer)
    gone = resolved.join(fresh.select("address_key"), "address_key", "left_anti")
    return fresh.unionByName(gone.select(*fresh.columns))


def locations_geo(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each (city, state, country) with the place id and coordinates of its resolved place."""
    attrs = ["city", "state", "country"]
    keyed = locations.select(*attrs).distinct().withColumn(
        "address_key", normalise_address(F.concat_ws(", ", *[F.col(a) for a in attrs]))
    )
    places = resolve_keys(keyed, gazetteer).select("address_key", "place_id", "latitude", "longitude")
    return keyed.join(places, "address_key", "left").select(*attrs, "place_id", "latitude", "longitude")


# Reference SQL (DuckDB, over views named geocode_requests, gazetteer and report_rows).
_NORM = (
    "nullif(array_to_string(list_transform(string_split({c}, ','),"
    " lambda p: lower(trim(regexp_replace(p, '\\s+', ' ', 'g')))), ', '), '')"
)
_BEST = (
    "SELECT address_key, place_id, coalesce(nullif(city, ''), nullif(town, ''), nullif(village, '')) AS city,"
    " state, country, latitude, longitude FROM (SELECT *, row_number() OVER (PARTITION BY address_key"
    " ORDER BY rank, place_id) AS pick FROM gazetteer) WHERE pick = 1"
)
GEOCODE_ADDRESSES_SQL = (
    "SELECT r.request_id, b.city, b.state, b.country, b.latitude, b.longitude,"
    " CASE WHEN b.address_key IS NOT NULL THEN coalesce(b.city, 'None') || ', ' || coalesce(b.state, 'None')"
    " || ', ' || coalesce(b.country, 'None') END AS label"
    f" FROM geocode_requests r LEFT JOIN ({_BEST}) b ON b.address_key = {_NORM.format(c='r.address')}"
)


def _locations_geo_sql() -> str:
    from starlayer.operators.cleaning import SILVER_SQL

    key = _NORM.format(c="concat_ws(', ', l.city, l.state, l.country)")
    return (
        f"WITH silver AS ({SILVER_SQL}), geo AS (SELECT l.city, l.state, l.country, b.place_id, b.latitude,"
        f" b.longitude FROM (SELECT DISTINCT city, state, country FROM silver) l LEFT JOIN ({_BEST}) b"
        f" ON b.address_key = {key})"
    )


DIM_LOCATION_GEO_SQL = _locations_geo_sql() + " SELECT * FROM geo"
REPORTS_BY_GRID_CELL_SQL = _locations_geo_sql() + (
    " SELECT CAST(floor(g.latitude) AS INT) AS lat_cell, CAST(floor(g.longitude) AS INT) AS lon_cell,"
    " count(*) AS reports, count(DISTINCT (s.city, s.state, s.country)) AS places"
    " FROM silver s JOIN geo g USING (city, state, country) WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL"
    " GROUP BY 1, 2"
)


# -- free-text place search -----------------------------------------------------------------

# Spellings of the United States as reports type them, mapped to the gazetteer's "usa".
US_NAMES = ("usa", "us", "u.s.", "u.s.a.", "united states", "united states of america", "america")
CITY_NOTE = r"\s*\([^)]*\)\s*"


def address_parts(address: Column) -> Column:
    """(city, state, country) of a free-text ``City, ST, Country`` address, normalised:
    lower-case, notes in parentheses removed, white space squashed, US spellings folded."""
    parts = F.transform(F.split(address, ","), lambda p: F.trim(F.regexp_replace(F.lower(p), r"\s+", " ")))
    n = F.size(parts)
    city = F.trim(F.regexp_replace(F.regexp_replace(F.get(parts, 0), CITY_NOTE, " "), r"\s+", " "))
    country = F.get(parts, n - 1)
    country = F.when(country.isin(*US_NAMES), F.lit("usa")).otherwise(country)
    state = F.when(n >= 3, F.get(parts, 1))
    return F.when(
        (n >= 2) & (city != ""), F.struct(city.alias("city"), state.alias("state"), country.alias("country"))
    )


def city_trigrams(city: Column) -> Column:
    """Distinct character trigrams of a city name (the whole name when shorter)."""
    n = F.length(city)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(city, i, 3))
    return F.array_sort(F.array_distinct(grams))


def search_places(requests: DataFrame, gazetteer: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Resolve free-text addresses to gazetteer places: an exact key first, else the most
    similar city (trigram Jaccard >= ``threshold``) of the same state and country.

    Fuzzy candidates come from prefix filtering of the sorted trigram sets within a (state,
    country) block, so pairs are formed only for names sharing a prefix trigram, then verified
    with the exact Jaccard. One row per request: request_id, address, place_id, city, state,
    country, latitude, longitude, match ('exact', 'fuzzy' or NULL) and similarity.
    """
    from starlayer.operators.near_duplicates import _exact, prefix_length

    places = best_places(gazetteer).withColumn("_p", address_parts(F.col("address_key"))).where(F.col("_p").isNotNull())
    places = places.select(
        "place_id", "city", "state", "country", "latitude", "longitude",
        F.col("_p.city").alias("k_city"), F.coalesce("_p.state", F.lit("")).alias("k_state"),
        F.col("_p.country").alias("k_country"),
    )
    rank = gazetteer.select("place_id", "rank")
    keyed = requests.withColumn("_p", address_parts(F.col("address")))
    wanted = keyed.where(F.col("_p").isNotNull()).select(
        F.col("_p.city").alias("k_city"), F.coalesce("_p.state", F.lit("")).alias("k_state"),
        F.col("_p.country").alias("k_country"),
    ).distinct()
    block = ["k_state", "k_country"]
    # Several keys of the gazetteer may reduce to one city.
    named = wanted.join(places, [*block, "k_city"]).join(rank, "place_id").groupBy(*block, "k_city").agg(
        F.min(F.struct("rank", "place_id"))["place_id"].alias("place_id")
    )
    exact = named.select(
        *block, "k_city", "place_id", F.lit("exact").alias("match"), F.lit(1.0).alias("similarity")
    )
    unresolved = wanted.join(exact.select(*block, "k_city"), [*block, "k_city"], "left_anti")

    def prefixed(df: DataFrame, side: str) -> DataFrame:
        grams = df.withColumn(f"g_{side}", city_trigrams(F.col(f"c_{side}")))
        return grams.withColumn(
            "_token", F.explode(F.slice(f"g_{side}", 1, prefix_length(F.size(f"g_{side}"), threshold)))
        )

    left = prefixed(unresolved.withColumnRenamed("k_city", "c_r"), "r")
    right = prefixed(places.select(*block, F.col("k_city").alias("c_p"), "place_id"), "p")
    pairs = left.join(right, [*block, "_token"]).dropDuplicates([*block, "c_r", "place_id"])
    inter = F.size(F.array_intersect("g_r", "g_p"))
    union = F.size(F.array_union("g_r", "g_p"))
    scored = pairs.where(inter >= _exact(threshold) * union).withColumn("similarity", inter / union)
    scored = scored.join(rank, "place_id")
    order = F.struct(F.col("similarity"), -F.col("rank"), -F.col("place_id"))
    fuzzy = scored.groupBy(*block, F.col("c_r").alias("k_city")).agg(
        F.max_by("place_id", order).alias("place_id"), F.max("similarity").alias("similarity")
    ).select(*block, "k_city", "place_id", F.lit("fuzzy").alias("match"), "similarity")
    resolved = exact.unionByName(fuzzy).join(
        places.select("place_id", "city", "state", "country", "latitude", "longitude"), "place_id"
    )
    return keyed.select(
        "request_id",
        "address",
        F.col("_p.city").alias("k_city"),
        F.coalesce("_p.state", F.lit("")).alias("k_state"),
        F.col("_p.country").alias("k_country"),
    ).join(resolved, [*block, "k_city"], "left").select(
        "request_id", "address", "place_id", "city", "state", "country", "latitude", "longitude", "match", "similarity"
    )
