"""Views of stored tables from their transaction log and a file listing.

The log has one row per file action (``add``/``remove``) of a table version, or one row for a
version without file actions. A file is live at version ``v`` when its action with the highest
version not above ``v`` is ``add``. Every view is a distributed job over the log and the
listing: file states come from one aggregate per (table, file), and listed files are matched
to table roots by an equi-join on their path prefixes (not a ``startswith`` theta join), so
the work scales with the number of files rather than files x tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADD, REMOVE = "add", "remove"


def file_actions(log: DataFrame) -> DataFrame:
    """File actions with exact copies removed."""
    return log.where(F.col("action").isNotNull() & F.col("file_path").isNotNull()).dropDuplicates(
        ["table_path", "version", "action", "file_path"]
    )


def current_versions(log: DataFrame) -> DataFrame:
    """Highest version of each table."""
    return log.groupBy("table_path").agg(F.max("version").alias("version"))


def versions_as_of(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per table, its highest version committed at or before ``as_of``."""
    return (
        log.where(F.col("committed_at") <= F.lit(as_of))
        .groupBy("table_path")
        .agg(F.max("version").alias("version"))
    )


def live_files(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Files live at each table's snapshot version, with size and rows of their latest add.

    ``snapshots`` holds ``table_path, version``.
    """
    acts = file_actions(log).join(
        snapshots.select("table_path", F.col("version").alias("_snap")), "table_path"
    ).where(F.col("version") <= F.col("_snap"))
    latest = acts.groupBy("table_path", "file_path").agg(
        F.max_by(F.struct("action", "size_bytes", "num_records"), "version").alias("_last"),
        F.first("_snap").alias("version"),
    )
    return latest.where(F.col("_last.action") == ADD).select(
        "table_path",
        F.col("version").cast("bigint").alias("version"),
        "file_path",
        F.col("_last.size_bytes").alias("size_bytes"),
        F.col("_last.num_records").alias("num_records"),
    )


def table_live_files(log: DataFrame) -> DataFrame:
    return live_files(log, current_versions(log))


def table_as_of(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    return live_files(log, versions_as_of(log, as_of))


def table_history(log: DataFrame) -> DataFrame:
    """Per table version: commit time, operation, files, bytes and records added and removed."""
    rows = log.dropDuplicates(["table_path", "version", "action", "file_path"])

    def summed(action: str, col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("action") == action, F.col(col))), F.lit(0)).cast("bigint")

    return rows.groupBy("table_path", "version").agg(
        F.min("committed_at").alias("committed_at"),
        F.min("operation").alias("operation"),
        F.count(F.when(F.col("action") == ADD, 1)).alias("files_added"),
        F.count(F.when(F.col("action") == REMOVE, 1)).alias("files_removed"),
        summed(ADD, "size_bytes").alias("bytes_added"),
        summed(REMOVE, "size_bytes").alias("bytes_removed"),
        summed(ADD, "num_records").alias("records_added"),
        summed(REMOVE, "num_records").alias("records_removed"),
    )


def _path_prefixes(path: Column) -> Column:
    """Every prefix of a path that ends just before one of its ``/`` separators."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )


def files_under_roots(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct listed files that lie under a table root, outside ``_`` and ``.`` segments.

    A file under nested roots belongs to the longest one. Listing repeats count once.
    """
    roots = log.select("table_path").distinct()
    candidates = listing.select(
        "file_path", "size_bytes", "modified_at", F.explode(_path_prefixes(F.col("file_path"))).alias("table_path")
    ).join(roots, "table_path")
    per_file = candidates.groupBy("file_path").agg(
        F.max_by("table_path", F.length("table_path")).alias("table_path"),
        F.first("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )
    relative = F.expr("substring(file_path, length(table_path) + 2)")
    hidden = F.exists(F.split(relative, "/"), lambda s: s.startswith("_") | s.startswith("."))
    return per_file.where(~hidden)


def restore_differences(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Files that are live at a table's version of that time or now: ``then`` and ``now`` tell which."""
    side = lambda files, name: files.select("table_path", "file_path", "size_bytes", "num_records", F.lit(True).alias(name))
    then, now = side(table_as_of(log, as_of), "then"), side(table_live_files(log), "now").drop("size_bytes", "num_records")
    return then.join(now, ["table_path", "file_path"], "full").fillna(False, ["then", "now"])


def restore_report(log: DataFrame, listing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What rolling each table back to a moment takes, and whether its old files still allow it."""
    listed = listing.select("file_path").distinct().withColumn("listed", F.lit(True))
    by_table = restore_differences(log, as_of).join(listed, "file_path", "left").groupBy("table_path").agg(
        F.count_if(F.col("then") & ~F.col("now")).alias("files_to_add"),
        F.count_if(~F.col("then") & F.col("now")).alias("files_to_remove"),
        F.count_if(F.col("then") & F.col("listed").isNull()).alias("missing_files"),
    )
    versions = versions_as_of(log, as_of).withColumnRenamed("version", "target_version").join(
        current_versions(log).withColumnRenamed("version", "current_version"), "table_path"
    )
    counts = ["files_to_add", "files_to_remove", "missing_files"]
    changed = F.col("files_to_add") + F.col("files_to_remove") > 0
    outcome = F.when(F.col("missing_files") > 0, "blocked").when(changed, "restored").otherwise("unchanged")
    return (
        versions.join(by_table, "table_path", "left")
        .fillna(0, counts)
        .select("table_path", "current_version", "target_version", *counts, outcome.alias("outcome"))
    )


def restore_log_rows(log: DataFrame, report: DataFrame, as_of: dt.datetime, now: dt.datetime) -> DataFrame:
    """The log rows of the version that follows the current one of each restored table."""
    restored = report.where("outcome = 'restored'").select("table_path", (F.col("current_version") + 1).alias("version"))
    changed = restore_differences(log, as_of).where(F.col("then") != F.col("now")).join(restored, "table_path")
    rows = changed.withColumns(
        {
            "committed_at": F.lit(now).cast("timestamp_ntz"),
            "operation": F.lit("RESTORE"),
            "action": F.when(F.col("then"), F.lit(ADD)).otherwise(F.lit(REMOVE)),
        }
    )
    return rows.select("table_path", "version", "committed_at", "operation", "action", "file_path", "size_bytes", "num_records")


def missing_live_files(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Live files of each table's current version that the listing lacks."""
    listed = listing.select("file_path").distinct()
    return table_live_files(log).join(listed, "file_path", "left_anti").select(
        "table_path", "file_path", "size_bytes"
    )


def orphan_files(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed data files under a table root that no version ever referenced."""
    referenced = log.where(F.col("file_path").isNotNull()).select("file_path").distinct()
    return files_under_roots(listing, log).join(referenced, "file_path", "left_anti").select(
        "table_path", "file_path", "size_bytes", "modified_at"
    )


def stale_files(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed data files under a table root that are not live at the current version."""
    live = table_live_files(log).select("table_path", "file_path")
    return files_under_roots(listing, log).join(live, ["table_path", "file_path"], "left_anti")


def vacuum_candidates(
    log: DataFrame, listing: DataFrame, now: dt.datetime, retention_hours: float = 0.0
) -> DataFrame:
    """Stale files older than the retention: what a vacuum removes (a dry run)."""
    cutoff = now - dt.timedelta(hours=retention_hours)
    return (
        stale_files(log, listing)
        .where(F.col("modified_at") < F.lit(cutoff))
        .select("table_path", "file_path", "size_bytes")
    )


def table_size_report(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Per table: current version, live files, bytes and records, and stale files and bytes."""
    live = table_live_files(log).groupBy("table_path").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum("size_bytes").alias("live_bytes"),
        F.sum("num_records").alias("live_records"),
    )
    stale = stale_files(log, listing).groupBy("table_path").agg(
        F.count(F.lit(1)).alias("stale_files"), F.sum("size_bytes").alias("stale_bytes")
    )
    zero = F.lit(0).cast("bigint")
    return (
        current_versions(log)
        .join(live, "table_path", "left")
        .join(stale, "table_path", "left")
        .select(
            "table_path",
            "version",
            F.coalesce("live_files", zero).alias("live_files"),
            F.coalesce("live_bytes", zero).cast("bigint").alias("live_bytes"),
            F.coalesce("live_records", zero).cast("bigint").alias("live_records"),
            F.coalesce("stale_files", zero).alias("stale_files"),
            F.coalesce("stale_bytes", zero).cast("bigint").alias("stale_bytes"),
        )
    )


# Reference SQL (DuckDB, over views named commit_log and file_listing) for the log views,
# with the default parameters: as_of 2024-06-01, now 2025-01-01, retention 0 hours.
_ACTIONS = (
    "SELECT DISTINCT ON (table_path, version, action, file_path) * FROM commit_log"
    " WHERE action IS NOT NULL AND file_path IS NOT NULL"
)


def _live_sql(snapshots: str) -> str:
    return (
        f"SELECT a.table_path, s.snap AS version, a.file_path,"
        f" arg_max(a.action, a.version) AS action, arg_max(a.size_bytes, a.version) AS size_bytes,"
        f" arg_max(a.num_records, a.version) AS num_records"
        f" FROM ({_ACTIONS}) a JOIN ({snapshots}) s ON a.table_path = s.table_path AND a.version <= s.snap"
        f" GROUP BY a.table_path, s.snap, a.file_path"
    )


_CURRENT = "SELECT table_path, max(version) AS snap FROM commit_log GROUP BY table_path"
_LIVE = f"SELECT table_path, version, file_path, size_bytes, num_records FROM ({_live_sql(_CURRENT)}) WHERE action = 'add'"
_UNDER_ROOTS = (
    "SELECT file_path, arg_max(table_path, length(table_path)) AS table_path, any_value(size_bytes) AS size_bytes,"
    " max(modified_at) AS modified_at FROM file_listing f JOIN (SELECT DISTINCT table_path FROM commit_log) r"
    " ON starts_with(f.file_path, r.table_path || '/') GROUP BY file_path"
)
_VISIBLE = (
    f"SELECT * FROM ({_UNDER_ROOTS}) WHERE NOT list_bool_or(list_transform("
    "string_split(substr(file_path, length(table_path) + 2), '/'), lambda s: starts_with(s, '_') OR starts_with(s, '.')))"
)
_STALE = f"SELECT v.* FROM ({_VISIBLE}) v ANTI JOIN ({_LIVE}) l USING (table_path, file_path)"

TABLE_LIVE_FILES_SQL = _LIVE
TABLE_AS_OF_SQL = (
    "SELECT table_path, version, file_path, size_bytes, num_records FROM ("
    + _live_sql(
        "SELECT table_path, max(version) AS snap FROM commit_log"
        " WHERE committed_at <= TIMESTAMP '2024-06-01 00:00:00' GROUP BY table_path"
    )
    + ") WHERE action = 'add'"
)
TABLE_HISTORY_SQL = (
    "SELECT table_path, version, min(committed_at) AS committed_at, min(operation) AS operation,"
    " count(*) FILTER (WHERE action = 'add') AS files_added, count(*) FILTER (WHERE action = 'remove') AS files_removed,"
    " coalesce(sum(size_bytes) FILTER (WHERE action = 'add'), 0)::BIGINT AS bytes_added,"
    " coalesce(sum(size_bytes) FILTER (WHERE action = 'remove'), 0)::BIGINT AS bytes_removed,"
    " coalesce(sum(num_records) FILTER (WHERE action = 'add'), 0)::BIGINT AS records_added,"
    " coalesce(sum(num_records) FILTER (WHERE action = 'remove'), 0)::BIGINT AS records_removed"
    " FROM (SELECT DISTINCT ON (table_path, version, action, file_path) * FROM commit_log) GROUP BY table_path, version"
)
MISSING_LIVE_FILES_SQL = (
    f"SELECT table_path, file_path, size_bytes FROM ({_LIVE}) l"
    " WHERE NOT EXISTS (SELECT 1 FROM file_listing f WHERE f.file_path = l.file_path)"
)
ORPHAN_FILES_SQL = (
    f"SELECT table_path, file_path, size_bytes, modified_at FROM ({_VISIBLE}) v"
    " WHERE NOT EXISTS (SELECT 1 FROM commit_log c WHERE c.file_path = v.file_path)"
)
TABLE_VACUUM_SQL = (
    f"SELECT table_path, file_path, size_bytes FROM ({_STALE}) WHERE modified_at < TIMESTAMP '2025-01-01 00:00:00'"
)
TABLE_SIZE_REPORT_SQL = (
    "SELECT c.table_path, c.version, coalesce(l.n, 0) AS live_files, coalesce(l.b, 0)::BIGINT AS live_bytes,"
    " coalesce(l.r, 0)::BIGINT AS live_records, coalesce(s.n, 0) AS stale_files, coalesce(s.b, 0)::BIGINT AS stale_bytes"
    " FROM (SELECT table_path, max(version) AS version FROM commit_log GROUP BY table_path) c"
    f" LEFT JOIN (SELECT table_path, count(*) AS n, sum(size_bytes) AS b, sum(num_records) AS r FROM ({_LIVE}) GROUP BY table_path) l"
    " USING (table_path)"
    f" LEFT JOIN (SELECT table_path, count(*) AS n, sum(size_bytes) AS b FROM ({_STALE}) GROUP BY table_path) s"
    " USING (table_path)"
)
