"""Pack token pieces into training sequences by best fit over their length histogram.

Which pieces share a sequence depends only on how many pieces of each length there are. The plan
is therefore made over counts: at most ``capacity`` of them, however large the corpus. It says for
runs of pieces of one length which sequences they go to and where. Pieces then find their place by
their rank among those of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.llm.tokens import encode_all, tokenizer_path
from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

CAPACITY = 2048
END_ID = 0
ROWS_PER_BLOCK = 20_000


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document with the end id, cut where they exceed a sequence.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids
    (little-endian 32-bit). A NULL or empty text has the end id alone.
    """
    path = tokenizer_path(tokenizer)

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_all(batch["text"], path, end_id)):
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append((doc_id, piece, at, len(part), part.tobytes()))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    import pyarrow as pa

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place pieces, given as a count for each length, into as few sequences as best fit needs.

    Longest first, each piece goes where the least room remains that still holds it. Sequences in
    the same state are handled together. Returns runs of (length, first rank, pieces, first
    sequence, offset): the pieces of a run go to consecutive sequences at the same offset.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        fitting = sorted((r for r in room if r >= length), reverse=True)
        while left:
            while fitting and not room[fitting[-1]]:
                fitting.pop()
            space = fitting[-1] if fitting else capacity
            # A sequence with the least room keeps having it until no further piece fits.
            each = min(space // length, left)
            wanted = left // each
            if fitting:
                first, n = room[space].pop()
                used = min(n, wanted)
                if used < n:
                    room[space].append((first + used, n - used))
            else:
                first, used = opened, wanted
                opened += used
            if space > each * length:
                room.setdefault(space - each * length, []).append((first, used))
            for k in range(each):
                plan.append((length, rank + k * used, used, first, capacity - space + k * length))
            rank, left = rank + each * used, left - each * used
        room = {r: groups for r, groups in room.items() if groups}
    return plan


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length``.

    ``pieces`` is read several times, so it should be a stored table. Ranks are counted within
    blocks of a length and then shifted by the pieces in earlier blocks, so that a length that
    most pieces share is still ranked by many tasks.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    blocks = sum(counts.values()) // ROWS_PER_BLOCK + 1
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocked.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = (
        blocked.withColumn("within", F.row_number().over(within) - 1)
        .join(before, ["length", "block"])
        .withColumn("rank", F.col("before") + F.col("within"))
    )
    plan = spark.createDataFrame(
        best_fit(counts, capacity), "planned long, first long, n long, sequence long, at long"
    )
    # The plan's size depends on the capacity, not on the number of pieces.
    placed = ranked.join(
        F.broadcast(plan),
        (F.col("length") == F.col("planned"))
        & (F.col("rank") >= F.col("first"))
        & (F.col("rank") < F.col("first") + F.col("n")),
    )
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
        F.col("at").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Documents that occur several times are packed as often."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return packed(materialize(pieces, "token-pieces"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(source_dir, "documents")))
