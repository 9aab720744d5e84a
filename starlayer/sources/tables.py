"""Stored tables: create, read, overwrite or extend safely, compact and vacuum.

Each write of a table goes to a folder of its own, ``<root>/<table>/version-<number>``. What a table
consists of stands in the latest file below ``<root>/_published``: for each table the folders, or
single files of them, that hold its rows. Readers go by that list alone. A write becomes visible when
a new list is put in place, after all of its files are complete, so a failed or interrupted write
changes nothing for readers. Within ``together()`` the writes of several tables share one such list:
they become visible at once or not at all. One writer for each root is assumed.

File system access goes through Hadoop's ``FileSystem`` API, so the same code works on a local
disk, HDFS or an object store. The driver only lists metadata: folders, and the files of a table that
is to be compacted.

Vacuum removes only folders that this store wrote during the current run (for example the version
of a load before its compaction). Older folders are reported as stale and left in place, so a run
never deletes files it did not create.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlayer.schemas import TABLES

VERSION_PREFIX = "version-"
PUBLISHED = "_published"
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


class SchemaMismatchError(ValueError):
    """A frame does not fit a table's declared schema."""


@dataclass
class WriteReport:
    table: str
    rows: int
    seconds: float


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir`` for a job's tables."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit table root")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/starlayer/{name}-{stamp}"


@dataclass
class TableStore:
    """The seven report tables (or any declared tables) under one root folder."""

    spark: SparkSession
    root: str
    schemas: dict[str, T.StructType] = field(default_factory=lambda: dict(TABLES))
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES
    _written: set[str] = field(default_factory=set)
    _staged: dict[str, list[str]] | None = None
    _lock: threading.RLock = field(default_factory=threading.RLock)

    # -- file system helpers -------------------------------------------------------------
    def _path(self, *parts: str):
        jvm = self.spark._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join([self.root.rstrip("/"), *parts]))

    def _fs(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, *parts: str) -> list[str]:
        """Names below a folder, in order; none where it doesn't exist."""
        fs, path = self._fs(), self._path(*parts)
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def location(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}"

    # -- what tables consist of ----------------------------------------------------------
    def _published(self) -> tuple[int, dict[str, list[str]]]:
        """Number and content of the latest published list."""
        lists = [name for name in self._names(PUBLISHED) if name.endswith(".json")]
        if not lists:
            return 0, {}
        stream = self._fs().open(self._path(PUBLISHED, lists[-1]))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(lists[-1].removesuffix(".json")), json.loads(text)

    def _publish(self, changed: dict[str, list[str]]) -> None:
        """Make the changed tables visible, or keep them back until ``together()`` ends."""
        with self._lock:
            if self._staged is not None:
                self._staged.update(changed)
                return
            number, tables = self._published()
            fs, name = self._fs(), f"{number + 1:010d}.json"
            draft = self._path(PUBLISHED, f".{name}-{uuid.uuid4().hex}")
            out = fs.create(draft, False)
            out.write(bytearray(json.dumps(tables | changed, indent=1).encode()))
            out.close()
            if fs.exists(self._path(PUBLISHED, name)) or not fs.rename(draft, self._path(PUBLISHED, name)):
                raise RuntimeError(f"another writer has published tables under {self.root}")

    @contextmanager
    def together(self) -> Iterator[None]:
        """Publish all tables written within the block at its end, or none if it fails.

        Meanwhile this store reads the new rows, and all others read the old ones. Blocks may be nested;
        the outermost one publishes.
        """
        if self._staged is not None:
            yield
            return
        self._staged = {}
        try:
            yield
            changed = self._staged
        finally:
            self._staged = None
        if changed:
            self._publish(changed)
            for name in changed:
                self.vacuum(name, dry_run=False)

    def parts(self, name: str) -> list[str] | None:
        """The folders and files that hold a table's rows, below the root; None for no table."""
        staged = (self._staged or {}).get(name)
        return self._published()[1].get(name) if staged is None else staged

    def exists(self, name: str) -> bool:
        return self.parts(name) is not None

    # -- create and read -----------------------------------------------------------------
    def create(self, name: str) -> bool:
        """Create an empty table with its declared schema; leave an existing one alone."""
        if self.exists(name):
            return False
        self._publish({name: [self._write(name, self.spark.createDataFrame([], self.schemas[name]))]})
        return True

    def create_all(self) -> dict[str, bool]:
        return {name: self.create(name) for name in self.schemas}

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its folders and files."""
        parts = self.parts(name) if parts is None else parts
        if parts is None:
            raise FileNotFoundError(f"there is no table {name} under {self.root}")
        return self.spark.read.schema(self.schemas[name]).parquet(*map(self.location, parts))

    # -- writes --------------------------------------------------------------------------
    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Fit ``df`` to the declared schema or raise ``SchemaMismatchError``.

        Extra columns are rejected (``DataFrame.to`` would silently drop them); columns are
        reordered by name, missing nullable columns become NULL, and only widening casts are
        allowed.
        """
        schema = self.schemas[name]
        declared = {f.name.lower(): f.dataType for f in schema.fields}
        extra = [c for c in df.columns if c.lower() not in declared]
        if extra:
            raise SchemaMismatchError(f"{name}: columns not in the declared schema: {extra}")
        narrowing = [
            f"{f.name} {f.dataType.simpleString()} -> {declared[f.name.lower()].simpleString()}"
            for f in df.schema.fields
            if not widens(f.dataType, declared[f.name.lower()])
        ]
        if narrowing:
            raise SchemaMismatchError(f"{name}: types that do not widen to the declared ones: {narrowing}")
        try:
            return df.to(schema)
        except Exception as exc:  # AnalysisException for narrowing or text-to-number casts
            raise SchemaMismatchError(f"{name}: {exc}") from exc

    def _write(self, name: str, df: DataFrame) -> str:
        """Write rows into a new folder of a table and return it; readers don't see it yet."""
        numbers = [int(n.removeprefix(VERSION_PREFIX)) for n in self._names(name) if n.startswith(VERSION_PREFIX)]
        part = f"{name}/{VERSION_PREFIX}{max(numbers, default=0) + 1:08d}"
        df.write.mode("errorifexists").parquet(self.location(part))
        self._written.add(part)
        return part

    def _store(self, name: str, df: DataFrame, kept: list[str], compact: bool, vacuum: bool, rebalance: bool) -> WriteReport:
        started = time.perf_counter()
        observation = Observation(f"{name}_rows")
        observed = self.conform(name, df).observe(observation, F.count(F.lit(1)).alias("rows"))
        part = self._write(name, observed.hint("rebalance") if rebalance else observed)
        self._publish({name: [*kept, part]})
        rows = int(observation.get["rows"])
        if compact:
            self.compact(name)
        if vacuum:
            self.vacuum(name, dry_run=False)
        return WriteReport(name, rows, time.perf_counter() - started)

    def overwrite(
        self, name: str, df: DataFrame, compact: bool = True, vacuum: bool = True, rebalance: bool = True
    ) -> WriteReport:
        """Replace all rows of a table, then compact it and remove this run's stale versions.

        Adaptive execution evens out the partitions after all other work is done, so the files
        have a sensible size and the computation keeps its parallelism; without ``rebalance`` each
        partition of ``df`` becomes a file.
        The new rows become visible only when the write has fully succeeded; on any failure
        the previous rows stay current and the error is raised.
        """
        return self._store(name, df, [], compact, vacuum, rebalance)

    def append(self, name: str, df: DataFrame) -> WriteReport:
        """Add rows to a table; the files that it has are neither read nor written."""
        return self._store(name, df, self.parts(name) or [], compact=False, vacuum=False, rebalance=True)

    def rewrite(self, name: str, removed: DataFrame, added: DataFrame | None = None) -> int:
        """Take out the rows whose values are among ``removed``, in its columns, and add others.

        Only files that hold such rows are written again, without them. Rows with a NULL in one of these
        columns stay. Returns the number of these files.
        """
        keys, files = removed.columns, self.files(name)
        placed = self.read(name).select(*keys, F.col("_metadata.file_path").alias("_file"))
        found = placed.join(removed, keys, "left_semi").select("_file").distinct().collect()
        # Files are known by table, folder and name.
        touched = {"/".join(r["_file"].split("/")[-3:]) for r in found}
        parts = [self.read(name, sorted(touched)).join(removed, keys, "left_anti")] if touched else []
        parts += [] if added is None else [self.conform(name, added)]
        if parts:
            rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            written = self._write(name, rows.hint("rebalance"))
            self._publish({name: [*(file for file in files if file not in touched), written]})
        return len(touched)

    # -- maintenance ---------------------------------------------------------------------
    def files(self, name: str) -> dict[str, int]:
        """Bytes of each data file that a table consists of."""
        sizes, fs = {}, self._fs()
        for part in self.parts(name) or []:
            single = part.endswith(".parquet")
            for status in fs.listStatus(self._path(part)):
                file = status.getPath().getName()
                if file.endswith(".parquet"):
                    sizes[part if single else f"{part}/{file}"] = status.getLen()
        return sizes

    def compact(self, name: str, target_bytes: int | None = None) -> bool:
        """Merge a table's files below the target size into fewer ones; others stay as they are.

        The merged files are read back and compared with the small ones before they take their place: on
        a difference the table stays as it was and an error is raised. Returns whether files were merged.
        """
        target = target_bytes or self.target_file_bytes
        files = self.files(name)
        small = [file for file, size in files.items() if size < target]
        wanted = max(1, math.ceil(sum(files[file] for file in small) / target))
        if len(small) <= wanted:
            return False
        # coalesce merges whole input splits per task: no shuffle, rows unchanged.
        merged = self._write(name, self.read(name, small).coalesce(wanted))
        if self.content(name, [merged]) != self.content(name, small):
            raise RuntimeError(f"compaction of {name} changed its rows; the old files stay current")
        self._publish({name: [*(file for file in files if files[file] >= target), merged]})
        return True

    def content(self, name: str, parts: list[str] | None = None) -> tuple:
        """Number of rows and a sum of row hashes, which don't depend on the rows' order."""
        digest = F.sum(F.xxhash64(*self.schemas[name].fieldNames()).cast("decimal(38,0)"))
        return tuple(self.read(name, parts).agg(F.count(F.lit(1)), digest).first())

    def stale_versions(self, name: str, retention_hours: float = 0.0) -> list[str]:
        """Folders of a table that hold none of its rows any more, older than the retention.

        While several tables are written together, both their old and their new rows count.
        """
        used = [*self._published()[1].get(name, []), *(self._staged or {}).get(name, [])]
        folders = {"/".join(part.split("/")[:2]) for part in used}
        fs, newest = self._fs(), (time.time() - retention_hours * 3600.0) * 1000.0
        unused = [f"{name}/{n}" for n in self._names(name) if n.startswith(VERSION_PREFIX) and f"{name}/{n}" not in folders]
        return [part for part in unused if fs.getFileStatus(self._path(part)).getModificationTime() <= newest]

    def vacuum(self, name: str, retention_hours: float = 0.0, dry_run: bool = True) -> list[str]:
        """Stale folders of a table; unless ``dry_run``, those that this store wrote are deleted."""
        stale = self.stale_versions(name, retention_hours)
        if not dry_run:
            for part in self._written.intersection(stale):
                self._fs().delete(self._path(part), True)
        return [self.location(part) for part in stale]


_INTEGRAL_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def widens(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` fits ``target`` without loss or parsing."""
    if source == target or isinstance(source, T.NullType):
        return True
    ranks = {cls: i for i, cls in enumerate(_INTEGRAL_ORDER)}
    if type(source) in ranks and type(target) in ranks:
        return ranks[type(source)] <= ranks[type(target)]
    if type(source) in ranks and isinstance(target, T.DoubleType):
        return ranks[type(source)] <= ranks[T.IntegerType]
    if isinstance(source, T.FloatType) and isinstance(target, T.DoubleType):
        return True
    if isinstance(source, T.DateType) and isinstance(target, (T.TimestampType, T.TimestampNTZType)):
        return True
    return False


def declared_schema_rows(spark: SparkSession, schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """One row per table and column of the declared schemas, with Spark SQL type names."""
    schemas = schemas or TABLES
    rows = [
        (table, i + 1, f.name, f.dataType.simpleString())
        for table, schema in schemas.items()
        for i, f in enumerate(schema.fields)
    ]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)
