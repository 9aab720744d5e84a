"""Structured Streaming versions of the landing, dedup and cleaning jobs.

Every stream reads landed Parquet files as they appear, keeps its progress and any state in a
checkpoint folder, and writes each micro-batch with ``foreachBatch`` into a directory named by
the batch id, replacing that directory if a batch is replayed after a failure. Output is
therefore exactly once, and a stopped stream resumes where its checkpoint says. Aggregates
whose values only move one way (a first-seen time only decreases, a copy count only grows)
are emitted in ``update`` mode and folded on read with ``min``/``max``, so no batch has to
rewrite earlier output.

Deduplication has no lateness limit, so its state grows with the number of distinct keys; on
a cluster use the RocksDB state store provider, which keeps that state on local disk.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starlayer.functions.keys import surrogate_key
from starlayer.operators import cleaning
from starlayer.schemas import REPORT_COLUMNS, SILVER

BATCH_PREFIX = "batch-"


def landing_stream(
    spark: SparkSession,
    directory: str,
    schema: T.StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream all files of a Parquet table, which may be a folder or a single file.

    A stream refuses a plain path to a single file but accepts a pattern that matches it.
    """
    return landing_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


@dataclass
class BatchDirSink:
    """A ``foreachBatch`` sink writing each micro-batch to ``<root>/batch-<id>``."""

    root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/{BATCH_PREFIX}{batch_id:010d}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").option(
            "recursiveFileLookup", "true"
        ).parquet(self.root) if _exists(spark, self.root) else spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _start(df: DataFrame, sink: BatchDirSink, checkpoint: str, mode: str, once: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- stream_dedup_reports -----------------------------------------------------------------

DEDUP_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS]
    + [T.StructField("first_fetched_at", T.TimestampNTZType()), T.StructField("copies", T.LongType())]
)


def dedup_updates(rows: DataFrame) -> DataFrame:
    """Streaming aggregate per distinct report value: first fetch time and copies so far."""
    return rows.groupBy(*REPORT_COLUMNS).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("copies")
    )


def fold_dedup(updates: DataFrame) -> DataFrame:
    """Final value per report from all emitted updates (NULL-equal grouping)."""
    return updates.groupBy(*REPORT_COLUMNS).agg(
        F.min("first_fetched_at").alias("first_fetched_at"), F.max("copies").alias("copies")
    )


def start_dedup_stream(rows: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    return _start(dedup_updates(rows), BatchDirSink(output), checkpoint, "update", once, None)


# -- state_daily_new_reports_stream -------------------------------------------------------

FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("report_key", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("first_seen", T.TimestampNTZType()),
    ]
)


def first_seen_updates(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Streaming aggregate: per silver row, the earliest fetch of any landed row cleaning to it."""
    cleaned = cleaning.landed_silver_rows(rows, as_of, keep=["fetched_at"])
    return cleaned.groupBy(*SILVER.fieldNames()).agg(F.min("fetched_at").alias("first_seen")).select(
        surrogate_key(*SILVER.fieldNames()).alias("report_key"), "state", "first_seen"
    )


def fold_daily_new(updates: DataFrame) -> DataFrame:
    """New silver rows per first-seen day and state, from all emitted updates."""
    firsts = updates.groupBy("report_key", "state").agg(F.min("first_seen").alias("first_seen"))
    return firsts.groupBy(F.to_date("first_seen").alias("fetch_date"), "state").agg(
        F.count(F.lit(1)).alias("new_reports")
    )


def start_daily_new_stream(
    rows: DataFrame, as_of: dt.date, output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    return _start(first_seen_updates(rows, as_of), BatchDirSink(output), checkpoint, "update", once, None)


# -- silver_stream ------------------------------------------------------------------------


def silver_appends(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Streaming silver: each cleaned report emitted once, when its first copy arrives."""
    return cleaning.landed_silver_rows(rows, as_of).dropDuplicates(SILVER.fieldNames())


def start_silver_stream(
    rows: DataFrame, as_of: dt.date, output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    return _start(silver_appends(rows, as_of), BatchDirSink(output), checkpoint, "append", once, None)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
