"""Web archives of fetched pages, with a Zstandard dictionary for each archive.

Every archive is a ``.warc.zst`` file. A dictionary is built from records of the archive itself and
stands in a leading skippable frame; each record is then compressed as a frame of its own, so a
reader can start at any record. Pages whose payload another page of the whole collection has too
are written as revisit records without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm import text as tx
from starlayer.llm.storage import create_file, one_task_each, open_file, shared_folder
from starlayer.plans.materialize import materialize
from starlayer.sources.inputs import table_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# The dictionary is fitted to the beginnings of records, where pages of a site are most alike, in parts of this
# size. Records are held back until there are enough parts, or until the records take up too much memory.
PART_BYTES, PARTS_PER_RECORD = 4 << 10, 4
SAMPLE_BYTES, HELD_BYTES = 2 << 20, 64 << 20
LEVEL = 3
MIN_REVISIT_BYTES = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record. The stored HTTP header always gives the length of the full payload."""
    payload = (html or "").encode()
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        # A line break or blank in an address would end the field.
        "WARC-Target-URI": "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Page-ID": "" if page_id is None else page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archive(file, records: Iterable[bytes]) -> int:
    """Write records to an open file; returns their number. Archives with too few records to build a
    dictionary from have none."""
    import zstandard

    records, held, samples, n = iter(records), [], [], 0
    sampled = held_bytes = 0
    for item in records:
        held.append(item)
        held_bytes += len(item)
        for start in range(0, min(len(item), PARTS_PER_RECORD * PART_BYTES), PART_BYTES):
            samples.append(item[start : start + PART_BYTES])
            sampled += len(samples[-1])
        if sampled >= SAMPLE_BYTES or held_bytes >= HELD_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
        file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes())
    except zstandard.ZstdError:
        dictionary = None
    compressor = zstandard.ZstdCompressor(LEVEL, dict_data=dictionary)
    for part in (held, records):
        for item in part:
            file.write(compressor.compress(item))
            n += 1
    return n


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, one record in memory at a time."""
    import zstandard

    head = file.read(8)
    magic, size = struct.unpack("<II", head)
    dictionary, begun = None, head
    if magic == DICTIONARY_FRAME:
        dictionary, begun = zstandard.ZstdCompressionDict(file.read(size)), b""
    source = _Rest(begun, file)
    plain = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    reader = io.BufferedReader(plain, 1 << 20)
    while reader.readline():
        fields = {}
        while (line := reader.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, reader.read(int(fields["Content-Length"]))
        reader.read(4)


class _Rest(io.RawIOBase):
    """A stream that starts with bytes already read from it."""

    def __init__(self, begun: bytes, file):
        self.begun, self.file = begun, file

    def read(self, size: int = -1) -> bytes:
        if self.begun:
            begun, self.begun = self.begun, b""
            return begun
        return self.file.read(size)


def with_first_copies(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: for a page whose payload others share, the largest page_id that has it.

    It is NULL for that page itself, for unshared payloads and for those under ``min_bytes``. Only
    digests that occur several times are joined back, so common payloads weigh no more than others.
    """
    digest, latest = tx.unused(pages, "_digest", "_latest")
    html = tx.whole("html")
    coded = pages.drop("refers_to").withColumn(digest, F.sha1(html))
    shared = (
        pages.where(F.octet_length(html) >= min_bytes)
        .groupBy(F.sha1(html).alias(digest))
        .agg(F.max("page_id").alias(latest), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    other = F.when(F.col("page_id").eqNullSafe(F.col(latest)), None).otherwise(F.col(latest))
    return coded.join(shared, digest, "left").withColumn("refers_to", other).drop(digest, latest)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url and html of all pages to archives in ``folder``; returns file and n_records.

    Each partition becomes one archive. A task that runs again writes a file of its own, and only
    files of tasks that succeeded are listed. ``date`` is the WARC-Date, as pages carry no time.
    """

    def write(batches: Iterator) -> Iterator:
        import itertools

        import pyarrow as pa

        rows = (
            record(*row, date)
            for batch in batches
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to")))
        )
        first = next(rows, None)
        if first is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with create_file(folder, name) as file:
                n = write_archive(file, itertools.chain([first], rows))
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

    columns = [F.col("page_id").cast("long").alias("page_id"), "url", "html", F.col("refers_to").cast("long").alias("refers_to")]
    return materialize(with_first_copies(pages).select(*columns).mapInArrow(write, "file string, n_records long"), "archive-list")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row for each archived record: page_id, payload_bytes, payload_digest, record_type,
    refers_to. Lengths and digests are those of the full payload, also for revisits; a response
    whose payload does not match its digest is an error."""

    def summary(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(http.rpartition(b" ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        kind, refers_to = fields["WARC-Type"], fields.get("Refers-To-Page-ID")
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        return {
            "page_id": int(fields["Page-ID"]) if fields["Page-ID"] else None,
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": kind,
            "refers_to": int(refers_to) if refers_to else None,
        }

    def read(batches: Iterator) -> Iterator:
        import itertools

        import pyarrow as pa

        for batch in batches:
            for name in batch["file"].to_pylist():
                with open_file(folder, name) as file:
                    rows = (summary(*r) for r in read_archive(file))
                    while part := list(itertools.islice(rows, 10_000)):
                        yield pa.RecordBatch.from_pylist(part, schema)

    import pyarrow as pa

    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    result = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return one_task_each(files, "file").mapInArrow(read, result)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages below the shared folder and read the archives back."""
    pages = spark.read.parquet(table_path(source_dir, "pages")).select("page_id", "url", "html")
    folder = shared_folder(spark, "archives")
    return read_archives(write_archives(pages, folder), folder)
