"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starlayer.sources.tables import scratch_root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path, used by nobody else, below the session's ``spark.checkpoint.dir``."""
    return f"{scratch_root(spark, name)}-{uuid.uuid4().hex[:8]}"


def create_file(folder: str, name: str):
    """Open a new file of a shared folder for writing, on whatever machine this runs.

    ``folder`` is a path or URI that ``pyarrow`` can open: a shared disk, HDFS or an object store.
    """
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return store.open_output_stream(f"{path}/{name}")


def open_file(folder: str, name: str):
    """Open a file of a shared folder for reading from start to end."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_stream(f"{path}/{name}")


def one_task_each(files: DataFrame, order: str) -> DataFrame:
    """Deal out a small list of files so that about one task reads each."""
    return files.repartitionByRange(max(1, files.count()), order)
