"""Short codes for embedding vectors: eight codebook numbers stand for a vector.

Vectors become whole numbers and are cut into eight parts, each with a codebook of sixteen entries that
six rounds of k-means fit to all vectors. Everything is counted in whole numbers, so results don't
depend on how the rows are spread.

The parts are sorted along a Hilbert curve and stored in flat blocks of neighbours with the smallest and
largest value of each component and the sums. In each round the distances from a block's box to the
entries leave a short list of those that can be nearest to any of its parts. A list of one entry
takes the block's sums as they are; for others, a small kernel compares the parts with the listed
entries only.

Vectors that are NULL or hold NULL or non-finite components are left out. Where lengths differ or don't
divide by eight, vectors count as filled up with zeros. Components are bounded by 65,536 in size.
Rows with equal ids stay apart. With fewer than sixteen vectors, codebooks have as many entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 1 << 28
BLOCK = 256
BLOCK_SCHEMA = "part int, members array<long>, low array<int>, high array<int>, sums array<long>, points array<int>"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, member (a number for each row) and whole (integer components) of usable rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    kept = vectors.where(F.col("embedding").isNotNull() & finite)
    return kept.select("vec_id", "label", F.monotonically_increasing_id().alias("member"), F.transform("embedding", scaled).alias("whole"))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points whose coordinates are below ``2 ** bits``."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        # Turn each cell of this level so that the curve runs through it in the standard direction.
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(upper, low, swapped)
            x[i] = x[i] ^ swapped
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flip) >> level & 1
    return key


def _matrix(column, width: int) -> np.ndarray:
    """An Arrow column of lists as rows of a matrix, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def sorted_parts(wholes: DataFrame, width: int, spread: int) -> DataFrame:
    """part, member, key (its place on the curve) and values of each vector's parts, in order."""
    length = width // PARTS
    axes = min(length, 60)
    bits = max(1, min(8, 60 // axes))

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            values = _matrix(batch["whole"], width).reshape(-1, length)
            cells = np.clip((values[:, :axes] + spread) * (1 << bits) // (2 * spread), 0, (1 << bits) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.tile(np.arange(PARTS, dtype=np.int32), len(batch))),
                    pa.array(np.repeat(batch["member"].to_numpy(), PARTS)),
                    pa.array(hilbert_keys(cells, bits)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * length), pa.array(values.ravel().astype(np.int32))),
                ],
                names=["part", "member", "key", "values"],
            )

    parts = wholes.select("member", "whole").mapInArrow(cut, "part int, member long, key long, values array<int>")
    return parts.repartitionByRange("part", "key", "member").sortWithinPartitions("part", "key", "member")


def flat_blocks(parts: DataFrame) -> DataFrame:
    """Neighbours in blocks of up to 256, with their box and sums."""

    def build(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema(
            [("part", pa.int32()), ("members", pa.list_(pa.int64())), ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32()))]
            + [("sums", pa.list_(pa.int64())), ("points", pa.list_(pa.int32()))]
        )
        for batch in batches:
            part, member = batch["part"].to_numpy(), batch["member"].to_numpy()
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            rows = []
            for first, end in zip(edges[:-1], edges[1:]):
                for at in range(first, end, BLOCK):
                    points = values[at : min(at + BLOCK, end)]
                    box = points.min(0), points.max(0), points.sum(0, dtype=np.int64)
                    rows.append((part[at], member[at : at + len(points)], *box, points.ravel()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return parts.mapInArrow(build, BLOCK_SCHEMA)


def short_list(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Numbers of the entries that may be nearest to some point of a box, ties included."""
    outside = np.maximum(np.maximum(low - entries, entries - high), 0)
    farthest = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((outside**2).sum(1) <= (farthest**2).sum(1).min())


def nearest(points: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest listed entry of each point, the first of equals, and its squared distance."""
    distances = ((points[:, None, :] - entries[listed]) ** 2).sum(2)
    best = distances.argmin(1)
    return listed[best], distances[np.arange(len(points)), best]


def _blocks(batch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """part, members, low, high, sums and points of each block of an Arrow batch."""
    for i, part in enumerate(batch["part"].to_pylist()):
        members, low, high, sums, points = (
            batch[c][i].values.to_numpy().astype(np.int64) for c in ("members", "low", "high", "sums", "points")
        )
        yield part, members, low, high, sums, points.reshape(len(members), -1)


def refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round. Each task sums up what its blocks add to each entry."""
    n_entries, length = codebooks.shape[1:]

    def total(batches: Iterator) -> Iterator:
        import pyarrow as pa

        # The last number of each row counts the parts.
        sums = np.zeros((PARTS, n_entries, length + 1), np.int64)
        for batch in batches:
            for part, members, low, high, block_sums, points in _blocks(batch):
                listed = short_list(low, high, codebooks[part])
                if len(listed) == 1:
                    sums[part, listed[0], :length] += block_sums
                    sums[part, listed[0], length] += len(members)
                    continue
                entry, _ = nearest(points, codebooks[part], listed)
                np.add.at(sums[part, :, :length], entry, points)
                sums[part, :, length] += np.bincount(entry, minlength=n_entries)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], names=["at", "n"])

    rows = blocks.mapInArrow(total, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    sums = np.zeros(PARTS * n_entries * (length + 1), np.int64)
    for row in rows:
        sums[row["at"]] = row["n"]
    sums = sums.reshape(PARTS, n_entries, length + 1)
    counts = sums[..., length:]
    return np.where(counts > 0, sums[..., :length] // np.maximum(counts, 1), codebooks)


def assigned(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """member, code (eight bytes in one number) and error of each vector."""

    def assign(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for part, members, low, high, _, points in _blocks(batch):
                entry, error = nearest(points, codebooks[part], short_list(low, high, codebooks[part]))
                code = entry << 8 * (PARTS - 1 - part)
                yield pa.RecordBatch.from_arrays([pa.array(members), pa.array(code), pa.array(error)], names=["member", "code", "error"])

    found = blocks.mapInArrow(assign, "member long, code long, error long")
    return found.groupBy("member").agg(F.sum("code").alias("code"), F.sum("error").alias("error"))


@dataclass
class VectorCodes:
    """``rows`` has vec_id, label, code (two hex digits for each part) and error (squared distance);
    ``codebooks`` has the entries by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def encode(vectors: DataFrame, rounds: int = ROUNDS) -> VectorCodes:
    """Fit codebooks to the vectors (vec_id, embedding, label) and give each its code."""
    wholes = materialize(whole_vectors(vectors), "whole-vectors")
    size = F.aggregate("whole", F.lit(0).cast("long"), lambda total, x: total + F.abs(x))
    longest, total, count = wholes.agg(F.max(F.size("whole")), F.sum(size), F.sum(F.size("whole"))).first()
    width = max(1, -(-(longest or 0) // PARTS)) * PARTS
    first = wholes.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(ENTRIES).select("whole").collect()
    start = np.zeros((len(first), width), np.int64)
    for row, values in zip(start, first):
        row[: len(values["whole"])] = values["whole"]
    codebooks = start.reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)
    # Cells cover four times the mean size of a component; what lies beyond is in the outermost cells.
    spread = 4 * (total or 0) // max(count or 0, 1) + 1
    blocks = materialize(flat_blocks(sorted_parts(wholes, width, spread)), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        codebooks = refined(blocks, codebooks)
    code = F.lower(F.lpad(F.hex("code"), 2 * PARTS, "0"))
    rows = assigned(blocks, codebooks).join(wholes.select("member", "vec_id", "label"), "member")
    return VectorCodes(rows.select("vec_id", "label", code.alias("code"), "error"), codebooks)


def coded_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code and error of every embedding, with the errors of its label and a digest of the codebooks."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    coded = encode(vectors)
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    rows = materialize(coded.rows, "vector-codes")
    errors = rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return rows.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
