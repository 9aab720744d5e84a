"""Materialise a frame that several branches of a job read."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starlayer.sources.tables import scratch_root


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
_writers: list[str | None] = []
_short_lived = threading.local()


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as the query ends.

    Otherwise they stay on the executors' disks, and are tracked by Spark's driver, until that happens to collect
    its garbage. The session's own setting is back when the last of several threads has left.
    """
    with _lock:
        _writers.append(_writers[0] if _writers else spark.conf.get(SHUFFLE_CLEANUP, None))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            before = _writers.pop()
            if not _writers and before is None:
                spark.conf.unset(SHUFFLE_CLEANUP)
            elif not _writers:
                spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that ``materialize`` writes within the block as soon as it ends.

    Gives a function that materialises a frame to outlast the block, for its result. Tables written by other
    threads aren't affected.
    """
    outer = getattr(_short_lived, "paths", None)
    paths = _short_lived.paths = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        _short_lived.paths = outer
        try:
            return materialize(df, name)
        finally:
            _short_lived.paths = paths

    try:
        yield keep
    finally:
        _short_lived.paths = outer
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as Parquet into the cluster's shared folder and return the table read back.

    Without it each branch that reads ``df`` would repeat its parse and shuffles. The table
    survives the loss of executors, and branches read only the columns they need. It lies below
    the session's ``spark.checkpoint.dir``, without which this is an error, and stays there until
    that folder is cleaned or a block of ``intermediate_tables`` ends.
    """
    path = f"{scratch_root(df.sparkSession, name)}-{uuid.uuid4().hex[:8]}"
    if getattr(_short_lived, "paths", None) is not None:
        _short_lived.paths.append(path)
    with without_leftovers(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
