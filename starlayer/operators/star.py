"""Silver to a star schema: four dimensions with unique ids and a fact of counts.

Dimension ids are content keys (``functions.keys.surrogate_key``) of the dimension's
attributes. Because the key of a silver row's attributes *is* the id of the matching dimension
row, the fact is built from silver alone: no join of the fact against ``dim_description``,
which grows with the fact, is needed.

Keys have 63 bits, so among billions of rows some will clash. Of rows with the same key one keeps
it, and the others get new ids. These few rows form a small table per dimension (``Rekeyed``), the
only one that the fact has to look ids up in. ``key_mode="sequence"`` numbers the rows of a dimension
instead, and the fact then looks up all ids with equi-joins against the stored dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.keys import surrogate_key
from starlayer.plans.materialize import materialize
from starlayer.schemas import DIMENSIONS, FACT_MEASURES, SILVER

KEY_MODES = ("hash", "sequence")

# Dimensions whose size is bounded by construction: the moon fraction has two decimals in
# [0, 1], so dim_astro never exceeds 101 rows and is always safe to broadcast.
BOUNDED_DIMENSIONS = {"dim_astro"}


# Tables of new ids up to this many rows are sent to all executors.
SMALL_TABLE_ROWS = 100_000


class KeyCollisionError(RuntimeError):
    """Two different dimension rows received the same id."""


def dimension_key(name: str, attempt: int = 0) -> Column:
    """The id expression of a dimension, over its attribute columns. Each attempt gives other ids."""
    _, attrs = DIMENSIONS[name]
    return surrogate_key(*attrs) if attempt == 0 else surrogate_key(F.lit(attempt), *attrs)


def build_dimension(silver: DataFrame, name: str, key_mode: str = "hash") -> DataFrame:
    """Distinct attribute values of ``silver`` for one dimension, each with an id."""
    id_col, attrs = DIMENSIONS[name]
    distinct = silver.select(*attrs).distinct()
    if key_mode == "hash":
        key = dimension_key(name)
    elif key_mode == "sequence":
        key = F.monotonically_increasing_id()
    else:
        raise ValueError(f"key_mode must be one of {KEY_MODES}")
    return distinct.select(key.alias(id_col), *attrs)


def duplicate_id_rows(dimension: DataFrame, id_col: str) -> DataFrame:
    """Dimension rows whose id occurs more than once (NULL ids count as offending)."""
    counted = dimension.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    return counted.where((F.col("_n") > 1) | F.col(id_col).isNull()).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures")
    )


def assert_unique_ids(dimension: DataFrame, id_col: str) -> None:
    """Raise ``KeyCollisionError`` when any id of ``dimension`` is repeated or NULL."""
    failures = duplicate_id_rows(dimension, id_col).first()["failures"]
    if failures:
        raise KeyCollisionError(
            f"{failures} rows share an id in column {id_col}"
        )


def assert_unique_dimension_ids(dimensions: dict[str, DataFrame]) -> None:
    """Check the ids of several dimensions in one job; raise ``KeyCollisionError`` on a repeat."""
    tagged = None
    for name, dim in dimensions.items():
        id_col = DIMENSIONS[name][0]
        part = dim.select(F.lit(name).alias("_dim"), F.col(id_col).alias("_id"))
        tagged = part if tagged is None else tagged.unionByName(part)
    bad = (
        tagged.groupBy("_dim", "_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | F.col("_id").isNull())
        .groupBy("_dim")
        .agg(F.sum("_n").alias("_rows"))
        .collect()
    )
    if bad:
        detail = ", ".join(f"{r['_dim']}: {r['_rows']} rows" for r in bad)
        raise KeyCollisionError(f"repeated ids ({detail})")


@dataclass
class Rekeyed:
    """The rows of a dimension whose id is not the key of their attributes: attributes and id."""

    rows: DataFrame
    n_rows: int

    def look_up(self, name: str, rows: DataFrame) -> DataFrame:
        """Put the ids of this table in place of those that ``rows`` has for the dimension."""
        id_col, attrs = DIMENSIONS[name]
        renamed = self.rows.withColumnRenamed(id_col, "_new_id")
        small = F.broadcast(renamed) if self.n_rows <= SMALL_TABLE_ROWS else renamed
        replaced = rows.join(small, attrs, "left").withColumn(id_col, F.coalesce("_new_id", id_col))
        return replaced.select(*rows.columns)


def rekey(name: str, members: DataFrame, stored: DataFrame | None = None) -> Rekeyed | None:
    """New ids for the rows of ``members`` that share theirs; None when all ids are unique.

    ``members`` has distinct attributes and their keys. Rows of ``stored``, the dimension that they are
    to be added to, keep their ids in any case. Only the ids are compared for all rows; the rows
    that clash are few, and they alone are read in full.
    """
    id_col, attrs = DIMENSIONS[name]
    taken = members.select(id_col) if stored is None else members.select(id_col).union(stored.select(id_col))
    repeated = taken.groupBy(id_col).count().where(F.col("count") > 1).select(id_col)
    if repeated.count() == 0:
        return None
    clashing = materialize(members.join(repeated, id_col, "left_semi"), "clashing-ids")
    # One row stays with each id, unless a stored row has it.
    first = clashing.groupBy(id_col).agg(F.min(F.struct(*attrs)).alias("_first"))
    if stored is not None:
        first = first.join(stored.select(id_col), id_col, "left_anti")
    open_ = clashing.join(first.select("_first.*"), attrs, "left_anti").select(*attrs)
    done, attempt = None, 0
    while True:
        attempt += 1
        tried = materialize(open_.select(dimension_key(name, attempt).alias(id_col), *attrs), "new-ids")
        others = taken if done is None else taken.union(done.select(id_col))
        used = tried.select(id_col).distinct().join(others, id_col, "left_semi")
        unique = tried.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1).select(id_col)
        free = tried.join(unique, id_col, "left_semi").join(used, id_col, "left_anti")
        done = materialize(free if done is None else done.unionByName(free), "new-ids")
        open_ = tried.join(done, attrs, "left_anti").select(*attrs)
        if open_.isEmpty():
            return Rekeyed(done, done.count())


def with_hash_ids(rows: DataFrame, rekeyed: dict[str, Rekeyed] | None = None) -> DataFrame:
    """Add the four dimension ids to silver-shaped rows by computing their content keys.

    Valid when every attribute combination of ``rows`` is in its dimension, which holds for
    silver and the dimensions built from it. A NULL attribute gives a NULL id. ``rekeyed`` has the
    exceptions of each dimension that has any.
    """
    ids = {}
    for name, (id_col, attrs) in DIMENSIONS.items():
        any_null = F.lit(False)
        for a in attrs:
            any_null = any_null | F.col(a).isNull()
        ids[id_col] = F.when(~any_null, dimension_key(name))
    out = rows.withColumns(ids)
    for name, exceptions in (rekeyed or {}).items():
        out = exceptions.look_up(name, out)
    return out


def with_joined_ids(rows: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Add the four ids by left equi-joins on each dimension's attributes.

    A NULL or unmatched attribute gives a NULL id. Small dimensions are broadcast by adaptive
    execution once their real size is known; large ones are joined by shuffle.
    """
    out = rows
    for name, (id_col, attrs) in DIMENSIONS.items():
        dim = dimensions[name].select(id_col, *attrs)
        if name in BOUNDED_DIMENSIONS:
            dim = F.broadcast(dim)
        out = out.join(dim, on=attrs, how="left")
    return out


def fact_counts(rows_with_ids: DataFrame) -> DataFrame:
    """One row per id combination with nine INT counts of non-NULL attributes."""
    id_cols = [DIMENSIONS[d][0] for d in DIMENSIONS]
    measures = [F.count(F.col(src)).cast("int").alias(dst) for dst, src in FACT_MEASURES]
    return rows_with_ids.groupBy(*id_cols).agg(*measures)


def fact_from_silver(silver: DataFrame, rekeyed: dict[str, Rekeyed] | None = None) -> DataFrame:
    """The fact of a distinct, complete silver table, with content-key ids."""
    return fact_counts(with_hash_ids(silver, rekeyed))


def fact_from_dimensions(rows: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The fact of any silver-shaped rows, with ids looked up in stored dimensions."""
    return fact_counts(with_joined_ids(rows, dimensions))


def rebuild_silver(fact: DataFrame, dimensions: dict[str, DataFrame], with_ids: bool = False) -> DataFrame:
    """Join the fact back to its dimensions, giving silver's columns, after the four ids if wanted."""
    out = fact
    for name, (id_col, _) in DIMENSIONS.items():
        out = out.join(dimensions[name], on=id_col, how="inner")
    ids = [id_col for id_col, _ in DIMENSIONS.values()] if with_ids else []
    return out.select(*ids, *SILVER.fieldNames())


def row_digest(columns: list[str]) -> Column:
    """A 128-bit hash of the values of several columns, NULLs included. Groups by it move and compare
    a few bytes for each row instead of its texts."""
    values = [value for c in columns for value in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low"))


def multiset_difference_size(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in the multiset difference of two frames, both directions, in one aggregate."""
    row = row_digest(columns).alias("_row")
    tagged = left.select(row, F.lit(1).alias("_side")).unionByName(right.select(row, F.lit(-1).alias("_side")))
    per_row = tagged.groupBy("_row").agg(F.sum("_side").alias("_d"))
    return per_row.agg(F.coalesce(F.sum(F.abs("_d")), F.lit(0)).cast("bigint").alias("failures"))


def consistency_checks(silver: DataFrame, dimensions: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """One row per check of a built star: check_name and failures (0 when the star is right)."""
    parts = []
    for name, (id_col, _) in DIMENSIONS.items():
        parts.append(
            duplicate_id_rows(dimensions[name], id_col).select(
                F.lit(f"{name}_id_unique").alias("check_name"), "failures"
            )
        )
    flagged = fact
    missing = F.lit(False)
    for name, (id_col, _) in DIMENSIONS.items():
        ids = dimensions[name].select(id_col).distinct().withColumn(f"_in_{name}", F.lit(True))
        flagged = flagged.join(ids, on=id_col, how="left")
        missing = missing | F.col(id_col).isNull() | F.col(f"_in_{name}").isNull()
    parts.append(
        flagged.agg(F.count(F.when(missing, 1)).cast("bigint").alias("failures")).select(
            F.lit("fact_ids_found").alias("check_name"), "failures"
        )
    )
    parts.append(
        multiset_difference_size(rebuild_silver(fact, dimensions), silver, SILVER.fieldNames()).select(
            F.lit("fact_rebuilds_silver").alias("check_name"), "failures"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_new_locations(existing: DataFrame, places: DataFrame, key_mode: str = "hash") -> DataFrame:
    """Add places not yet in a location dimension, keeping every existing id.

    With ``key_mode="hash"`` a new place gets its content key, the id it would have had in a
    full rebuild; the caller checks uniqueness after the merge. With ``"sequence"`` new places
    are numbered above the current maximum (``max + 1 + monotonically_increasing_id``), so no
    single task numbers them; the caller materialises that result once, because such ids
    depend on partitioning. Nothing is deleted.
    """
    id_col, attrs = DIMENSIONS["dim_location"]
    new = places.select(*attrs).distinct().join(existing.select(*attrs), on=attrs, how="left_anti")
    if key_mode == "hash":
        key = dimension_key("dim_location")
    elif key_mode == "sequence":
        top = existing.agg(F.max(id_col)).first()[0]
        key = F.lit(0 if top is None else top + 1) + F.monotonically_increasing_id()
    else:
        raise ValueError(f"key_mode must be one of {KEY_MODES}")
    return existing.select(id_col, *attrs).unionByName(new.select(key.alias(id_col), *attrs))


# Reference SQL (DuckDB, over a view named report_rows, as_of = 2025-01-01) for the
# dimensions, the fact and the raw fact counts.
def _star_sql() -> dict[str, str]:
    from starlayer.functions.keys import _duckdb_surrogate_key
    from starlayer.operators.cleaning import ENRICHED_SQL, SILVER_SQL

    out = {}
    for name, (id_col, attrs) in DIMENSIONS.items():
        cols = ", ".join(attrs)
        out[name] = (
            f"WITH silver AS ({SILVER_SQL}) SELECT {_duckdb_surrogate_key(attrs)} AS {id_col}, {cols} "
            f"FROM (SELECT DISTINCT {cols} FROM silver)"
        )
    ids = ", ".join(
        f"CASE WHEN {' AND '.join(f'{a} IS NOT NULL' for a in attrs)} THEN {_duckdb_surrogate_key(attrs)} END AS {id_col}"
        for id_col, attrs in DIMENSIONS.values()
    )
    id_cols = ", ".join(id_col for id_col, _ in DIMENSIONS.values())
    counts = ", ".join(f"CAST(count({src}) AS INT) AS {dst}" for dst, src in FACT_MEASURES)
    out["fact"] = (
        f"WITH silver AS ({SILVER_SQL}) SELECT {id_cols}, {counts} FROM (SELECT *, {ids} FROM silver) "
        f"GROUP BY {id_cols}"
    )
    joins = " ".join(
        f"LEFT JOIN (SELECT DISTINCT {', '.join(attrs)}, {_duckdb_surrogate_key(attrs)} AS {id_col} FROM silver) "
        f"USING ({', '.join(attrs)})"
        for id_col, attrs in DIMENSIONS.values()
    )
    out["fact_counts_raw"] = (
        f"WITH silver AS ({SILVER_SQL}), rows AS ({ENRICHED_SQL}) "
        f"SELECT {id_cols}, {counts} FROM rows {joins} GROUP BY {id_cols}"
    )
    return out


STAR_SQL = _star_sql()
DIM_LOCATION_SQL = STAR_SQL["dim_location"]
DIM_DESCRIPTION_SQL = STAR_SQL["dim_description"]
DIM_DATE_SQL = STAR_SQL["dim_date"]
DIM_ASTRO_SQL = STAR_SQL["dim_astro"]
FACT_SQL = STAR_SQL["fact"]
FACT_COUNTS_RAW_SQL = STAR_SQL["fact_counts_raw"]
