"""Job functions: read a source folder of input tables and return a result DataFrame.

Each job takes ``(spark, source_dir)`` plus keyword parameters with documented defaults. Jobs
whose purpose includes writing stored tables write them under ``root`` (default: a fresh
folder below the cluster's ``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators import cleaning, reports, star
from starlayer.sources import inputs
from starlayer.plans.materialize import materialize
from starlayer.plans.refresh import build_star
from starlayer.sources.tables import TableStore, scratch_root
from starlayer.schemas import DIMENSIONS, SILVER_WITH_PICTURES, SITE_TABLES
from starlayer.schemas import SILVER as SILVER_SCHEMA

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _store(spark: SparkSession, root: str | None, name: str) -> TableStore:
    return TableStore(spark, root or scratch_root(spark, name))


def silver(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Silver of ``report_rows``, computed lazily (nothing is written)."""
    return cleaning.silver_clean(inputs.report_rows(spark, source_dir), as_of)


def silver_clean(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Clean report rows into silver, replace the stored silver table, return its rows."""
    store = _store(spark, root, "silver_clean")
    store.overwrite("silver", silver(spark, source_dir, as_of))
    return store.read("silver")


def gold_star(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    root: str | None = None,
    key_mode: str = "hash",
) -> DataFrame:
    """Write silver, the four dimensions and the fact; return the stored fact."""
    store = _store(spark, root, "gold_star")
    store.overwrite("silver", silver(spark, source_dir, as_of))
    return build_star(store, key_mode)["fact"]


def _star_tables(spark, source_dir, as_of, root, name):
    store = _store(spark, root, name)
    store.overwrite("silver", silver(spark, source_dir, as_of))
    tables = build_star(store)
    return store, tables


def reports_by_state_year(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Reports per state and year, summed from the stored star's fact."""
    _, t = _star_tables(spark, source_dir, as_of, root, "reports_by_state_year")
    return reports.reports_by_state_year(t["fact"], t["dim_location"], t["dim_date"])


def _stored_dimension(
    spark: SparkSession, source_dir: str, as_of: dt.date, root: str | None, name: str
) -> DataFrame:
    """Build one dimension from silver, write it and return the stored rows."""
    store = TableStore(spark, root or scratch_root(spark, name))
    store.overwrite(name, star.build_dimension(silver(spark, source_dir, as_of), name))
    return store.read(name)


def dim_location(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    return _stored_dimension(spark, source_dir, as_of, root, "dim_location")


def dim_description(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    return _stored_dimension(spark, source_dir, as_of, root, "dim_description")


def dim_date(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    return _stored_dimension(spark, source_dir, as_of, root, "dim_date")


def dim_astro(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    return _stored_dimension(spark, source_dir, as_of, root, "dim_astro")


def fact_counts_raw(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fact counts over cleaned rows before repeats and incomplete rows are removed.

    Ids are looked up by equi-joins against the dimensions built from silver, so a NULL or
    unmatched attribute gives a NULL id.
    """
    bronze = inputs.report_rows(spark, source_dir)
    rows = materialize(cleaning.enrich_reports(bronze, as_of))
    sv = materialize(cleaning.complete(rows.where(F.col("moonPhaseAngle").isNotNull())).distinct())
    dims = {name: star.build_dimension(sv, name) for name in DIMENSIONS}
    return star.fact_from_dimensions(rows, dims)


def star_consistency_check(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    store, t = _star_tables(spark, source_dir, as_of, root, "star_consistency_check")
    dims = {name: t[name] for name in DIMENSIONS}
    return star.consistency_checks(store.read("silver"), dims, t["fact"])


def parse_report_time(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every distinct raw DateTime text with its parsed timestamp (NULL when it fails)."""
    from starlayer.functions.temporal import parse_report_time as parse

    texts = inputs.report_rows(spark, source_dir).select("DateTime").distinct()
    return texts.withColumn("event_ts", parse("DateTime", as_of))


def moon_illumination(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The Moon's lit fraction for every distinct parsed report date."""
    from pyspark.sql import functions as F

    from starlayer.functions.moon import moon_fraction
    from starlayer.functions.temporal import parse_report_time as parse

    dates = (
        inputs.report_rows(spark, source_dir)
        .select("DateTime")
        .distinct()
        .select(F.to_date(parse("DateTime", as_of)).alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return dates.withColumn("moon_fraction", moon_fraction("date"))


def preview(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.preview(silver(spark, source_dir, as_of))


def reports_by_shape_year(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.reports_by_shape_year(silver(spark, source_dir, as_of))


def reports_by_weekday_hour(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.reports_by_weekday_hour(silver(spark, source_dir, as_of))


def reports_by_month_of_year(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.reports_by_month_of_year(silver(spark, source_dir, as_of))


def reports_by_moon_fraction(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.reports_by_moon_fraction(silver(spark, source_dir, as_of))


def top_cities_per_state(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    return reports.top_cities_per_state(silver(spark, source_dir, as_of), k)


def shape_rank_by_decade(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.shape_rank_by_decade(silver(spark, source_dir, as_of))


def yearly_trend(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.yearly_trend(silver(spark, source_dir, as_of))


def state_share_of_year(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.state_share_of_year(silver(spark, source_dir, as_of))


def images_share_by_state(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.images_share_by_state(silver(spark, source_dir, as_of))


def duplicate_rate_by_state(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    landed = cleaning.landed_silver_rows(inputs.report_rows(spark, source_dir), as_of)
    return reports.duplicate_rate_by_state(landed)


def report_posting_lag(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    lags = reports.posting_lag_rows(inputs.report_rows(spark, source_dir), as_of)
    return reports.report_posting_lag(lags)


def reports_monthly_series(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.reports_monthly_series(silver(spark, source_dir, as_of))


def city_variant_groups(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.city_variant_groups(silver(spark, source_dir, as_of))


def crawl_batch_profile(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.crawl_batch_profile(inputs.report_rows(spark, source_dir), as_of)


def silver_quarantine(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Rejected rows with the first rule that rejects each; written to a quarantine table.

    Counts per reason are logged after the write.
    """
    import logging

    from starlayer.schemas import BRONZE
    from pyspark.sql import types as T

    schema = T.StructType(BRONZE.fields + [T.StructField("reason", T.StringType(), True)])
    store = TableStore(spark, root or scratch_root(spark, "silver_quarantine"), {"quarantine": schema})
    report = store.overwrite("quarantine", cleaning.silver_quarantine(inputs.report_rows(spark, source_dir), as_of))
    stored = store.read("quarantine")
    counts = {r["reason"]: r["rows"] for r in cleaning.quarantine_counts(stored).collect()}
    logging.getLogger(__name__).info("quarantined %s rows: %s", report.rows, counts)
    return stored


def page_latest_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import pages as P

    return P.page_latest_fetch(inputs.web_pages(spark, source_dir))


def html_links(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import pages as P

    return P.html_links(P.page_latest_fetch(inputs.web_pages(spark, source_dir)))


def html_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import pages as P

    return P.html_table_rows(P.page_latest_fetch(inputs.web_pages(spark, source_dir)))


def follow_links(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import pages as P

    latest = P.page_latest_fetch(inputs.web_pages(spark, source_dir))
    return P.follow_links(P.html_links(latest), latest)


def crawl_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import pages as P

    return P.crawl_coverage(P.page_latest_fetch(inputs.web_pages(spark, source_dir)))


def bronze_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land report rows from the crawled pages into the stored bronze table; return them
    with the page each came from."""
    from starlayer.plans.ingest import land_bronze

    store = _store(spark, root, "bronze_ingest")
    return land_bronze(store, inputs.web_pages(spark, source_dir)).rows


def bronze_ingest_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.plans.ingest import bronze_ingest as plan

    return plan(inputs.web_pages(spark, source_dir)).rejects


def silver_picture_links(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Replace stored silver by the reports on the fetched pages, with links to those that have
    pictures; return the stored rows."""
    from starlayer.sources import pages as P

    rows = P.linked_rows(P.page_latest_fetch(inputs.web_pages(spark, source_dir)))
    linked = rows.withColumn("report_url", P.absolute_link("page_url", "row_link"))
    store = TableStore(spark, root or scratch_root(spark, "silver_picture_links"), {"silver": SILVER_WITH_PICTURES})
    store.overwrite("silver", cleaning.silver_with_pictures(linked, as_of))
    return store.read("silver")


def sighting_rate_model(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How moonlight, season and weekday each change the number of reports per day."""
    from starlayer.operators import rates

    return rates.rate_ratios(rates.daily_counts(silver(spark, source_dir, as_of)))


DEFAULT_SNAPSHOT_TIME = dt.datetime(2024, 6, 1)
DEFAULT_VACUUM_TIME = dt.datetime(2025, 1, 1)


def table_live_files(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import commit_log as C

    return C.table_live_files(inputs.commit_log(spark, source_dir))


def table_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_SNAPSHOT_TIME) -> DataFrame:
    from starlayer.sources import commit_log as C

    return C.table_as_of(inputs.commit_log(spark, source_dir), as_of)


def table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import commit_log as C

    return C.table_history(inputs.commit_log(spark, source_dir))


def missing_live_files(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import commit_log as C

    return C.missing_live_files(inputs.commit_log(spark, source_dir), inputs.file_listing(spark, source_dir))


def orphan_files(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import commit_log as C

    return C.orphan_files(inputs.commit_log(spark, source_dir), inputs.file_listing(spark, source_dir))


def table_vacuum(
    spark: SparkSession,
    source_dir: str,
    now: dt.datetime = DEFAULT_VACUUM_TIME,
    retention_hours: float = 0.0,
) -> DataFrame:
    """Stale files a vacuum with the given retention removes (reported, as a dry run)."""
    from starlayer.sources import commit_log as C

    return C.vacuum_candidates(
        inputs.commit_log(spark, source_dir), inputs.file_listing(spark, source_dir), now, retention_hours
    )


DEFAULT_RESTORE_TIME = dt.datetime(2024, 3, 1)


def table_restore(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime = DEFAULT_RESTORE_TIME,
    now: dt.datetime = DEFAULT_VACUUM_TIME,
    root: str | None = None,
) -> DataFrame:
    """Roll all tables back to how they stood at ``as_of``, where their old files still exist: the log rows
    of the new versions are stored as the table ``restored_versions``. Returns the outcome per table."""
    from starlayer.sources import commit_log as C

    log = inputs.commit_log(spark, source_dir)
    report = materialize(C.restore_report(log, inputs.file_listing(spark, source_dir), as_of), "restore-report")
    rows = C.restore_log_rows(log, report, as_of, now)
    store = TableStore(spark, root or scratch_root(spark, "table_restore"), {"restored_versions": rows.schema})
    store.overwrite("restored_versions", rows)
    return report


def table_size_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import commit_log as C

    return C.table_size_report(inputs.commit_log(spark, source_dir), inputs.file_listing(spark, source_dir))


RESOLVED_ADDRESSES_SCHEMA = (
    "address_key string, place_id bigint, city string, state string, country string,"
    " latitude double, longitude double, label string"
)


def geocode_addresses(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Resolve queued addresses; the resolved normalised addresses are stored for reuse."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import _parse_datatype_string

    from starlayer.operators import geocode as G

    schema = _parse_datatype_string(RESOLVED_ADDRESSES_SCHEMA)
    store = TableStore(spark, root or scratch_root(spark, "geocode_addresses"), {"resolved_addresses": schema})
    requests = inputs.geocode_requests(spark, source_dir)
    gaz = inputs.gazetteer(spark, source_dir)
    previous = store.read("resolved_addresses") if store.exists("resolved_addresses") else None
    keyed = requests.withColumn("address_key", G.normalise_address(F.col("address")))
    store.overwrite("resolved_addresses", G.resolved_cache(keyed, gaz, previous))
    cache = store.read("resolved_addresses")
    return keyed.join(cache, "address_key", "left").select("request_id", *G.PLACE_COLUMNS, "label")


def dim_location_geo(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    from starlayer.operators import geocode as G

    return G.locations_geo(silver(spark, source_dir, as_of), inputs.gazetteer(spark, source_dir))


def reports_by_grid_cell(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    from starlayer.operators import geocode as G

    sv = materialize(silver(spark, source_dir, as_of))
    return reports.reports_by_grid_cell(sv, G.locations_geo(sv, inputs.gazetteer(spark, source_dir)))


def sighting_bursts(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, gap_minutes: int = 60
) -> DataFrame:
    from starlayer.operators import bursts

    events = materialize(bursts.sighting_events(inputs.report_rows(spark, source_dir), as_of))
    return bursts.sighting_bursts(events, gap_minutes)


def sighting_waves(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, km: float = 100, minutes: int = 60
) -> DataFrame:
    """Sightings that form one event seen from several towns."""
    from starlayer.operators import bursts, waves

    events = materialize(bursts.sighting_events(inputs.report_rows(spark, source_dir), as_of))
    return waves.sighting_waves(events, inputs.gazetteer(spark, source_dir), km, minutes)


def approx_distinct_cities_by_state(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    from starlayer.operators import approx

    return approx.approx_distinct_cities_by_state(
        cleaning.landed_silver_rows(inputs.report_rows(spark, source_dir), as_of)
    )


def approx_lag_percentiles(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    from starlayer.operators import approx

    return approx.approx_lag_percentiles(reports.posting_lag_rows(inputs.report_rows(spark, source_dir), as_of))


def approx_top_shapes(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    from starlayer.operators import approx

    return approx.frequent_shapes(silver(spark, source_dir, as_of))


def sample_reports_by_state(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    fraction: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    from starlayer.operators import approx

    return approx.sample_by_hash(silver(spark, source_dir, as_of), fraction, seed)


def near_duplicate_reports(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, threshold: float = 0.8
) -> DataFrame:
    from starlayer.operators import near_duplicates

    rows = cleaning.landed_silver_rows(inputs.report_rows(spark, source_dir), as_of)
    return near_duplicates.near_duplicate_reports(rows, threshold)


def table_create(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Create the seven stored tables when absent (twice, to show it is idempotent) and list
    their stored schemas: table_name, position, column_name, data_type."""
    from starlayer.sources.tables import declared_schema_rows

    store = _store(spark, root, "table_create")
    store.create_all()
    store.create_all()
    stored = {name: store.read(name).schema for name in store.schemas}
    return declared_schema_rows(spark, stored)


def table_overwrite(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Replace the stored silver table's rows (safely, then compact and vacuum); read them back."""
    store = _store(spark, root, "table_overwrite")
    store.create("silver")
    store.overwrite("silver", silver(spark, source_dir, as_of))
    return store.read("silver")


def full_refresh(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    from starlayer.plans import refresh

    store = _store(spark, root, "full_refresh")
    return refresh.full_refresh(store, inputs.web_pages(spark, source_dir), as_of)


DEFAULT_UPSERT_CUTOFF = dt.datetime(2024, 7, 1)


def dim_location_upsert(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    cutoff: dt.datetime = DEFAULT_UPSERT_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Build dim_location from rows fetched before ``cutoff``, then merge in the places of all
    rows: existing ids are kept and new places get fresh ids."""
    from pyspark.sql import functions as F

    store = _store(spark, root, "dim_location_upsert")
    rows = inputs.report_rows(spark, source_dir)
    early = cleaning.silver_clean(rows.where(F.col("fetched_at") < F.lit(cutoff)), as_of)
    store.overwrite("dim_location", star.build_dimension(early, "dim_location"))
    existing = store.read("dim_location")
    merged = star.merge_new_locations(existing, cleaning.silver_clean(rows, as_of))
    store.overwrite("dim_location", merged)
    star.assert_unique_ids(store.read("dim_location"), "location_id")
    return store.read("dim_location")


def star_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    cutoff: dt.datetime = DEFAULT_UPSERT_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Build the star from rows fetched before ``cutoff``, then bring it up to date with the others;
    returns the stored fact with its ids and the attributes they stand for."""
    from starlayer.plans import refresh

    store = _store(spark, root, "star_incremental_refresh")
    rows = inputs.report_rows(spark, source_dir)
    early = F.col("fetched_at") < F.lit(cutoff)
    with store.together():
        store.overwrite("silver", cleaning.silver_clean(rows.where(early), as_of))
        refresh.write_star(store)
    refresh.refresh_star(store, cleaning.silver_clean(rows.where(~early), as_of))
    tables = refresh.read_star(store)
    return star.rebuild_silver(tables.pop("fact"), tables, with_ids=True)


DEFAULT_SITE_CUTOFF = dt.datetime(2024, 4, 1)


def site_changes_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    cutoff: dt.datetime = DEFAULT_SITE_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Land the pages fetched before ``cutoff``, then what the later fetches changed, withdrawn reports
    included; returns the stored fact with its ids and the attributes they stand for."""
    from starlayer.plans import refresh, site_changes

    store = TableStore(spark, root or scratch_root(spark, "site_changes_refresh"), dict(SITE_TABLES))
    pages = inputs.web_pages(spark, source_dir)
    site_changes.land_changes(store, pages.where(F.col("fetched_at") < F.lit(cutoff)), as_of)
    site_changes.land_changes(store, pages, as_of)
    tables = refresh.read_star(store)
    return star.rebuild_silver(tables.pop("fact"), tables, with_ids=True)


DEFAULT_INCREMENT_CUTOFFS = (dt.datetime(2024, 4, 1), dt.datetime(2024, 8, 1))


def incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    cutoffs: tuple[dt.datetime, ...] = DEFAULT_INCREMENT_CUTOFFS,
    root: str | None = None,
) -> DataFrame:
    """Bring stored silver up to date in several runs (one per cutoff, then the rest)."""
    from starlayer.plans import refresh

    target = root or scratch_root(spark, "incremental_refresh")
    return refresh.incremental_refresh(spark, target, inputs.report_rows(spark, source_dir), as_of, list(cutoffs))


def _report_stream(spark: SparkSession, source_dir: str):
    from starlayer.streaming import reports as S

    schema = inputs.report_rows(spark, source_dir).schema
    return S.table_stream(spark, inputs.table_path(source_dir, "report_rows"), schema)


def stream_dedup_reports(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Distinct report values with first fetch time and copies, maintained by a stream."""
    from starlayer.streaming import reports as S

    root = root or scratch_root(spark, "stream_dedup_reports")
    rows = _report_stream(spark, source_dir)
    S.run_to_end(S.start_dedup_stream(rows, f"{root}/updates", f"{root}/checkpoint"))
    return S.fold_dedup(S.BatchDirSink(f"{root}/updates").read(spark, S.DEDUP_SCHEMA))


def state_daily_new_reports_stream(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """New silver rows per first-seen day and state, maintained by a stream."""
    from starlayer.streaming import reports as S

    root = root or scratch_root(spark, "state_daily_new_reports_stream")
    rows = _report_stream(spark, source_dir)
    S.run_to_end(S.start_daily_new_stream(rows, as_of, f"{root}/updates", f"{root}/checkpoint"))
    return S.fold_daily_new(S.BatchDirSink(f"{root}/updates").read(spark, S.FIRST_SEEN_SCHEMA))


def silver_stream(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Silver appended by a stream, each cleaned report once."""
    from starlayer.streaming import reports as S

    root = root or scratch_root(spark, "silver_stream")
    rows = _report_stream(spark, source_dir)
    S.run_to_end(S.start_silver_stream(rows, as_of, f"{root}/silver", f"{root}/checkpoint"))
    return S.BatchDirSink(f"{root}/silver").read(spark, SILVER_SCHEMA)


def duration_seconds(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Silver reports with their duration in seconds (NULL when the text names none)."""
    from starlayer.operators import durations

    return durations.with_duration_seconds(silver(spark, source_dir, as_of))


def scd2_report_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each landed report with its validity range."""
    from starlayer.operators import versions

    return versions.report_versions(inputs.report_rows(spark, source_dir))


def shape_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """A guessed shape for every described report, learned from other reports; the share of right
    guesses is logged."""
    import logging

    from starlayer.operators import imputation

    guesses = materialize(imputation.guess_described_shapes(inputs.read_input(spark, source_dir, "described_reports")))
    logging.getLogger(__name__).info("share of shapes guessed right: %s", imputation.share_correct(guesses))
    return guesses


def shape_keywords(spark: SparkSession, source_dir: str, top_n: int = 20) -> DataFrame:
    """The words that set the witness texts of each shape apart from those of all others."""
    from starlayer.operators import keywords

    return keywords.shape_keywords(inputs.read_input(spark, source_dir, "described_reports"), top_n)


def _landed_pages(spark: SparkSession, source_dir: str, root: str):
    from starlayer.streaming import pages as SP
    from starlayer.streaming import reports as S

    schema = inputs.web_pages(spark, source_dir).schema
    landing = SP.PageLanding(spark, root)
    landing.run(S.table_stream(spark, inputs.table_path(source_dir, "web_pages"), schema))
    return landing


def bronze_stream_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land month pages continuously from a stream of fetches; returns the landed rows."""
    return _landed_pages(spark, source_dir, root or scratch_root(spark, "bronze_stream_ingest")).read()


def bronze_stream_ingest_progress(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """What each day of a continuous crawl changed: pages landed, replaced, dropped and waiting."""
    return _landed_pages(spark, source_dir, root or scratch_root(spark, "bronze_stream_ingest_progress")).progress()


def report_duration_by_shape(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Typical sighting length per shape and decade: median and 90th percentile seconds."""
    from starlayer.operators import durations

    return durations.duration_by_shape_decade(durations.with_duration_seconds(silver(spark, source_dir, as_of)))


def near_duplicate_summary(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, threshold: float = 0.8
) -> DataFrame:
    """How often one event is reported by several witnesses: near-copy clusters per state and
    year, the reports in them and the largest cluster."""
    from starlayer.operators import near_duplicates

    rows = cleaning.landed_silver_rows(inputs.report_rows(spark, source_dir), as_of)
    clustered = near_duplicates.clustered_rows(rows, ["state", "date"], threshold)
    return near_duplicates.cluster_summary(clustered)


def geocode_free_text(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Resolve free-text addresses with a place search over the gazetteer (exact key, then the
    most similar city of the same state and country)."""
    from starlayer.operators import geocode as G

    return G.search_places(inputs.geocode_requests(spark, source_dir), inputs.gazetteer(spark, source_dir), threshold)


def silver_all_sources(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """One stored silver table of the landed report rows and the reports on fetched pages."""
    from starlayer.plans.ingest import silver_of_sources
    from starlayer.sources import pages as P

    on_pages = P.bronze_rows(P.page_latest_fetch(inputs.web_pages(spark, source_dir)))
    sources = {"report_rows": inputs.report_rows(spark, source_dir), "web_pages": on_pages}
    return silver_of_sources(_store(spark, root, "silver_all_sources"), sources, as_of)


def crawl_frontier(spark: SparkSession, source_dir: str) -> DataFrame:
    from starlayer.sources import pages as P

    return P.crawl_frontier(inputs.web_pages(spark, source_dir))


def unusual_months_by_state(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.unusual_months_by_state(silver(spark, source_dir, as_of))


def reports_by_meteor_shower(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, days_around: int = 2
) -> DataFrame:
    return reports.reports_by_meteor_shower(silver(spark, source_dir, as_of), days_around)


def report_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_column_profile(inputs.report_rows(spark, source_dir))
