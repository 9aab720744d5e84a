"""Declared schemas of the seven stored tables and names of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine report columns of a landed row, in site order.
REPORT_COLUMNS = [
    "DateTime",
    "City",
    "State",
    "Country",
    "Shape",
    "Duration",
    "Summary",
    "Posted",
    "Images",
]

# Header text of each report column on the site's month pages.
HEADER_NAMES = {
    "Date / Time": "DateTime",
    "City": "City",
    "State": "State",
    "Country": "Country",
    "Shape": "Shape",
    "Duration": "Duration",
    "Summary": "Summary",
    "Posted": "Posted",
    "Images": "Images",
}


def _struct(pairs: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


S, I, L, D, DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()

BRONZE = _struct([(c, S) for c in REPORT_COLUMNS])

SILVER = _struct(
    [
        ("city", S),
        ("state", S),
        ("country", S),
        ("shape", S),
        ("duration", S),
        ("summary", S),
        ("images", S),
        ("date", DT),
        ("year", I),
        ("month", I),
        ("dayofweek", S),
        ("week", I),
        ("hour", I),
        ("moonPhaseAngle", D),
    ]
)

# Silver with the addresses of the reports that have pictures.
SILVER_WITH_PICTURES = T.StructType([*SILVER.fields, T.StructField("picture_urls", T.ArrayType(S, False), True)])

# Each dimension: id column and the silver attributes it holds.
DIMENSIONS: dict[str, tuple[str, list[str]]] = {
    "dim_location": ("location_id", ["city", "state", "country"]),
    "dim_description": ("description_id", ["shape", "duration", "summary", "images"]),
    "dim_date": ("date_id", ["date", "year", "month", "dayofweek", "week", "hour"]),
    "dim_astro": ("astro_id", ["moonPhaseAngle"]),
}

# Fact measures: count column and the silver attribute whose non-NULL rows it counts.
FACT_MEASURES = [
    ("state_count", "state"),
    ("city_count", "city"),
    ("shape_count", "shape"),
    ("year_count", "year"),
    ("month_count", "month"),
    ("week_count", "week"),
    ("day_count", "dayofweek"),
    ("hour_count", "hour"),
    ("phaseangle_count", "moonPhaseAngle"),
]

_SILVER_TYPES = {f.name: f.dataType for f in SILVER.fields}


def _dimension_schema(name: str) -> T.StructType:
    id_col, attrs = DIMENSIONS[name]
    return _struct([(id_col, L)] + [(a, _SILVER_TYPES[a]) for a in attrs])


FACT = _struct([(DIMENSIONS[d][0], L) for d in DIMENSIONS] + [(m, I) for m, _ in FACT_MEASURES])

TABLES: dict[str, T.StructType] = {
    "bronze": BRONZE,
    "silver": SILVER,
    **{name: _dimension_schema(name) for name in DIMENSIONS},
    "fact": FACT,
}

# The tables of a site whose pages are followed over time: bronze rows know their page, and two more
# tables tell what was landed from each page and which pages a silver row came from.
SITE_TABLES: dict[str, T.StructType] = TABLES | {
    "bronze": _struct([*((c, S) for c in REPORT_COLUMNS), ("page_url", S)]),
    "landed_pages": _struct([("page_url", S), ("page_id", L), ("links", L), ("digest", S)]),
    "silver_origins": _struct([("silver_key", S), ("page_url", S)]),
}
