"""Token ids in compressed files: canonical Huffman codes of limited length.

Code lengths come from the counts of all ids, so frequent ids take few bits and all files share one
code. A file holds independent blocks. In each, the bit offset of every 256th id is noted; a reader
starts at all of these offsets together and looks up one id for each of them in every step.

File: ``MAGIC``, number of ids in the vocabulary (uint32), code length of each (uint8), then blocks.
Block: documents, ids, offsets and words (uint32 each), then doc_id (int64), flags (uint8) and number
of ids (uint32) of each document, the offsets (int64) and the bits in 64-bit words, first bit highest.
All numbers are little-endian. A document longer than a block goes on in the next one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.llm.storage import create_file, one_task_each, open_file, shared_folder
from starlayer.llm.tokens import encode_all, text_encoder, tokenizer_path
from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

MAGIC = b"TOKENHUF1\n"
END_ID = 2
MAX_BITS = 18
BLOCK_IDS = 1 << 19
# Ids that a task holds before it passes them on.
BATCH_BYTES = 32 << 20
STRIDE = 256
CONTINUES, NO_ID = 1, 2


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each id under a limit, by package-merge; 0 for ids that don't occur."""
    out = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need more than {max_bits} bits")
    if len(used) < 2:
        out[used] = 1
        return out
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        both = np.concatenate([weights, packages])
        by_weight = np.argsort(both, kind="stable")
        levels.append(by_weight < len(weights))
        both = both[by_weight]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(weights) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        out[order[:singles]] += 1
        take = 2 * (take - singles)
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    if len(order):
        # Left-aligned, each code is the sum of the shares of the code space before it.
        top = int(lengths.max())
        spans = np.left_shift(np.uint64(1), (top - lengths[order]).astype(np.uint64))
        aligned = np.concatenate([[np.uint64(0)], np.cumsum(spans)[:-1]]).astype(np.uint64)
        codes[order] = aligned >> (top - lengths[order]).astype(np.uint64)
    return codes


def pack_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of ids as 64-bit words, and the bit offset of every ``STRIDE``-th id."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    words = np.zeros(int(ends[-1] >> 6) + 1 if len(ids) else 0, np.uint64)
    if len(ids):
        code, word, over = codes[ids], at >> 6, (at & 63) + size - 64
        high = np.where(over <= 0, code << np.maximum(-over, 0).astype(np.uint64), code >> np.maximum(over, 0).astype(np.uint64))
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[firsts]] = np.bitwise_or.reduceat(high, firsts)
        split = np.flatnonzero(over > 0)
        words[word[split] + 1] |= code[split] << (64 - over[split]).astype(np.uint64)
    return words, at[::STRIDE]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Id and code length for every possible run of the longest code's number of bits."""
    top = max(1, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    entries = order.astype(np.int64) << 5 | lengths[order]
    table = np.repeat(entries, 1 << (top - lengths[order].astype(np.int64)))
    return np.concatenate([table, np.full((1 << top) - len(table), 1, np.int64)]), top


def unpack_bits(words: np.ndarray, starts: np.ndarray, n: int, table: np.ndarray, top: int) -> np.ndarray:
    """The first ``n`` ids, all stretches between offsets read side by side."""
    padded = np.concatenate([words, np.zeros(STRIDE * top // 64 + 2, np.uint64)])
    at, out = starts.astype(np.int64), np.empty((len(starts), min(STRIDE, n)), np.uint32)
    for k in range(out.shape[1]):
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        window = padded[word] << bit | padded[word + 1] >> np.uint64(1) >> (np.uint64(63) - bit)
        found = table[(window >> np.uint64(64 - top)).astype(np.int64)]
        out[:, k] = found >> 5
        at = at + (found & 31)
    return out.reshape(-1)[:n]


def _write_block(file, documents: list[tuple[int | None, int, np.ndarray]], codes, lengths) -> None:
    ids = np.concatenate([d[2] for d in documents])
    words, offsets = pack_bits(ids, codes, lengths)
    flags = [flag | (NO_ID if doc_id is None else 0) for doc_id, flag, _ in documents]
    for part, kind in (
        ([len(documents), len(ids), len(offsets), len(words)], "<u4"),
        ([doc_id or 0 for doc_id, _, _ in documents], "<i8"),
        (flags, "u1"),
        ([len(d[2]) for d in documents], "<u4"),
        (offsets, "<i8"),
        (words, "<u8"),
    ):
        file.write(np.asarray(part).astype(kind).tobytes())


def write_file(file, documents: Iterator[tuple[int | None, np.ndarray]], lengths: np.ndarray) -> tuple[int, int]:
    """Write documents in the given order; returns how many documents and ids."""
    codes, block, held, n_docs, n_ids = canonical_codes(lengths), [], 0, 0, 0
    file.write(MAGIC + np.uint32(len(lengths)).tobytes() + lengths.astype("u1").tobytes())
    for doc_id, ids in documents:
        n_docs, n_ids = n_docs + 1, n_ids + len(ids)
        for at in range(0, max(1, len(ids)), BLOCK_IDS):
            part = ids[at : at + BLOCK_IDS]
            block.append((doc_id, CONTINUES if at + BLOCK_IDS < len(ids) else 0, part))
            held += len(part)
            if held >= BLOCK_IDS:
                _write_block(file, block, codes, lengths)
                block, held = [], 0
    if block:
        _write_block(file, block, codes, lengths)
    return n_docs, n_ids


def read_file(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents and their ids in the order in which they were written."""
    take = lambda n, kind: np.frombuffer(file.read(n * np.dtype(kind).itemsize), kind)
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    table, top = decode_table(take(int(take(1, "<u4")[0]), "u1"))
    begun: list[np.ndarray] = []
    while len(head := take(4, "<u4")):
        docs, n, offsets, words = map(int, head)
        doc_ids, flags, sizes = take(docs, "<i8"), take(docs, "u1"), take(docs, "<u4")
        starts, bits = take(offsets, "<i8"), take(words, "<u8")
        ids = unpack_bits(bits, starts, n, table, top)
        for doc_id, flag, part in zip(doc_ids.tolist(), flags.tolist(), np.split(ids, np.cumsum(sizes[:-1], dtype=np.int64))):
            begun.append(part)
            if not flag & CONTINUES:
                yield None if flag & NO_ID else doc_id, np.concatenate(begun) if len(begun) > 1 else part
                begun = []


def id_type(tokenizer: str, end_id: int) -> str:
    """The smaller of two number types that holds all ids: 16 or 32 bits, little-endian."""
    largest = max(end_id, *text_encoder(tokenizer).tokenizer.get_vocab(with_added_tokens=True).values())
    return "<u2" if largest < 1 << 16 else "<u4"


def encoded(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """doc_id and ids (numbers of type ``kind``, with the end id) of every document."""

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found, size, first = [], 0, 0
            for ids in encode_all(batch["text"], tokenizer, end_id):
                found.append(ids.astype(kind).tobytes())
                size += len(found[-1])
                if size >= BATCH_BYTES or first + len(found) == len(batch):
                    columns = [batch["doc_id"][first : first + len(found)], pa.array(found, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids"])
                    found, size, first = [], 0, first + len(found)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(encode, "doc_id long, ids binary")


def _arrays(column, kind: str) -> Iterator[np.ndarray]:
    """The ids of each document of an Arrow column."""
    return (np.frombuffer(ids.as_buffer(), kind) for ids in column)


def id_counts(documents: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in the ``ids`` of all documents; one number for each id up to the
    largest that occurs."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.concatenate([*_arrays(batch["ids"], kind), np.zeros(0, kind)]), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    rows = documents.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents to files in ``folder``, in ascending order of doc_id.

    Returns one row for each file: file, first_doc, n_docs, n_ids. The order of the files is that
    of first_doc, NULL first. A NULL or empty text has the end id alone; documents with equal ids
    are written next to each other. A task that runs again writes a file of its own, and only
    files of tasks that succeeded are listed.
    """
    # The code needs the counts of all ids before the first is written, so the ids are stored.
    path = tokenizer_path(tokenizer)
    kind = id_type(path, end_id)
    documents = materialize(encoded(docs, path, end_id, kind), "token-ids")
    lengths = code_lengths(id_counts(documents, kind))

    def write(batches: Iterator) -> Iterator:
        import itertools

        import pyarrow as pa

        rows = (
            pair
            for batch in batches
            for pair in zip(batch["doc_id"].to_pylist(), _arrays(batch["ids"], kind))
        )
        first = next(rows, None)
        if first is not None:
            name = f"{uuid.uuid4().hex}.huf"
            with create_file(folder, name) as file:
                n_docs, n_ids = write_file(file, itertools.chain([first], rows), lengths)
            yield pa.RecordBatch.from_pylist([{"file": name, "first_doc": first[0], "n_docs": n_docs, "n_ids": n_ids}], schema)

    import pyarrow as pa

    schema = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    return materialize(ordered.mapInArrow(write, "file string, first_doc long, n_docs long, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of written files: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian 32-bit numbers)."""

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                with open_file(folder, name) as file:
                    for doc_id, ids in read_file(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    # One row for each file, so the running total over all of them is a small job.
    earlier = Window.orderBy(F.asc_nulls_first("first_doc")).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    return one_task_each(placed, "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def archived_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into token files below the shared folder and read them back."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    folder = shared_folder(spark, "token-files")
    return read_token_files(write_token_files(docs, folder), folder)
