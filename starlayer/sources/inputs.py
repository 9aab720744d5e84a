"""Readers for the input tables.

Each input table is one Parquet dataset ``<source_dir>/<name>.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "report_rows",
    "web_pages",
    "gazetteer",
    "geocode_requests",
    "commit_log",
    "file_listing",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed report rows: nine report columns plus page_url, row_no and fetched_at."""
    return read_input(spark, source_dir, "report_rows")


def web_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched pages: page_id, url, fetched_at, status, html."""
    return read_input(spark, source_dir, "web_pages")


def gazetteer(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "gazetteer")


def geocode_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "geocode_requests")


def commit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "commit_log")


def file_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "file_listing")
