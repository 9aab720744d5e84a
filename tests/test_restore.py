"""Rolling tables back against a replay of the transaction log in plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starlayer.plans import jobs
from starlayer.sources import commit_log, inputs
from starlayer.sources.tables import TableStore


def _live(rows, version):
    files = {}
    for r in sorted((r for r in rows if r.action and r.version <= version), key=lambda r: r.version):
        files[r.file_path] = r.action
    return {path for path, action in files.items() if action == "add"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restored_tables_equal_a_replay_of_the_log(spark, scratch, scale):
    source, as_of = data_dir(scale), jobs.DEFAULT_RESTORE_TIME
    log = inputs.commit_log(spark, source)
    tables = {}
    for r in log.collect():
        tables.setdefault(r.table_path, []).append(r)
    # Every other table's files count as present, so that some tables can be restored.
    whole = sorted(tables)[::2]
    listing = inputs.file_listing(spark, source).select("file_path").union(log.where(F.col("table_path").isin(whole)).select("file_path"))
    listed, expected = {r.file_path for r in listing.collect()}, set()
    for path, rows in tables.items():
        early = [r.version for r in rows if r.committed_at <= as_of]
        if early:
            current, target = max(r.version for r in rows), max(early)
            now, then = _live(rows, current), _live(rows, target)
            missing = len(then - listed)
            outcome = "blocked" if missing else "restored" if now != then else "unchanged"
            expected.add((path, current, target, len(then - now), len(now - then), missing, outcome))
    report = commit_log.restore_report(log, listing, as_of)
    assert {tuple(r) for r in report.collect()} == expected
    assert "restored" in {row[-1] for row in expected}
    added = commit_log.restore_log_rows(log, report, as_of, jobs.DEFAULT_VACUUM_TIME)
    again = commit_log.restore_report(log.unionByName(added), listing, as_of).collect()
    assert {r.outcome for r in again} <= {"blocked", "unchanged"}


def test_job_stores_the_new_versions(spark, scratch):
    outcomes = jobs.table_restore(spark, data_dir("sf0.001"), root=scratch)
    log = inputs.commit_log(spark, data_dir("sf0.001"))
    stored = TableStore(spark, scratch, {"restored_versions": log.schema}).read("restored_versions")
    restored = {r.table_path for r in outcomes.where("outcome = 'restored'").collect()}
    assert {r.table_path for r in stored.collect()} == restored
