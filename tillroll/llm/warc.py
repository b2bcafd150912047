"""Web archives of Zstandard-compressed WARC records, written and read back.

An archive begins with a skippable frame that holds its compression
dictionary; after it, every record is a frame of its own. A reader can
therefore start at any record, and small pages still compress well because
all share the dictionary. Pages with equal content are stored once: the page
with the smallest id is a response, the others are revisit records that point
to it and keep only the HTTP header.

The reader takes the dictionary from the leading frame, decodes frame by
frame and checks each record: version line, required fields, stated lengths
and the payload's digest. A damaged record is reported, not skipped.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_path
from tillroll.sources.tables import table_path

DICTIONARY_FRAME = 0x184D2A5D  # skippable frame that carries the dictionary
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 64  # first pages of an archive that train its dictionary
SAMPLE_BYTES = 16 << 10
ARCHIVE_BYTES = 64 << 20  # of records, before compression
LEVEL = 3
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
_ID = re.compile(r"<urn:page:(-?\d*)>")


def file_system(uri: str):
    """The pyarrow file system and path of a folder that Spark names."""
    from pyarrow import fs
    if re.match(r"file:/[^/]", uri):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, payload: bytes,
           first: int | None, date: str) -> bytes:
    """One WARC record. ``first`` is the page that holds the same payload, if
    this record only revisits it."""
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if first is not None else http + payload
    name = "" if page_id is None else page_id
    fields = [
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{name}>"), ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank",
                                  safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", f"sha1:{sha1}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block))]
    if first is not None:
        fields += [
            ("WARC-Refers-To", f"<urn:page:{first}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/"
                             "identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The bytes of an archive, in parts."""
    head = [r for _, r in zip(range(DICTIONARY_SAMPLES), records)]
    if not head:
        return
    samples = [r[i:i + 1024] for r in head
               for i in range(0, min(len(r), SAMPLE_BYTES), 1024)]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples,
                                             k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        trained = b"".join(samples)[:DICTIONARY_BYTES]
    yield struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained
    pack = zstandard.ZstdCompressor(
        level=LEVEL, dict_data=zstandard.ZstdCompressionDict(trained))
    for group in (head, records):
        for one in group:
            yield pack.compress(one)


def frames(data: bytes) -> Iterator[bytes]:
    """Decode the frames of an archive one by one."""
    view, place, trained = memoryview(data), 0, None
    if len(data) >= 8:
        magic, size = struct.unpack_from("<II", data)
        if magic == DICTIONARY_FRAME:
            trained, place = bytes(view[8:8 + size]), 8 + size
            if trained[:4] == ZSTD_FRAME:  # dictionaries may be compressed
                trained = zstandard.ZstdDecompressor().decompressobj() \
                    .decompress(trained)
    unpack = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    while place < len(data):
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            part = view[place:place + 65536]
            if not len(part):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(part))
            place += len(part) - len(frame.unused_data)
        yield b"".join(parts)


def parse(raw: bytes) -> dict:
    """Fields and payload of a record, or ``error`` with what is wrong."""
    out = dict.fromkeys(("page_id", "url", "payload_bytes", "payload_digest",
                         "record_type", "refers_to", "payload", "error"))
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    missing = [name for name in REQUIRED if name not in fields]
    if not version.startswith("WARC/1.") or missing or not gap:
        out["error"] = f"not a WARC record; missing: {', '.join(missing)}"
        return out
    number = _ID.fullmatch(fields["WARC-Record-ID"])
    out["page_id"] = int(number[1]) if number and number[1] else None
    out["url"] = fields.get("WARC-Target-URI")
    out["record_type"] = fields["WARC-Type"]
    out["payload_digest"] = fields.get("WARC-Payload-Digest", "") \
        .removeprefix("sha1:")
    size = fields["Content-Length"]
    if not size.isdigit() or len(rest) != int(size) + 4 \
            or rest[-4:] != b"\r\n\r\n":
        out["error"] = f"the block is not {size} bytes long"
        return out
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    if not gap or not stated:
        out["error"] = "the HTTP header is incomplete"
        return out
    out["payload_bytes"] = int(stated[1])
    if out["record_type"] == "revisit":
        number = _ID.fullmatch(fields.get("WARC-Refers-To", ""))
        out["refers_to"] = int(number[1]) if number else None
        out["error"] = None if number else "the revisit refers to nothing"
        return out
    out["payload"] = payload
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if len(payload) != out["payload_bytes"]:
        out["error"] = "the payload has another length than stated"
    elif sha1 != out["payload_digest"]:
        out["error"] = "the payload has another digest than stated"
    return out


def write_archives(pages: DataFrame, folder: str, date: str,
                   min_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write ``pages`` (page_id, url, html) as archives in ``folder`` and return
    the number of records. A partition begins a new archive after
    ``archive_bytes`` of records, so that a reader can hold a whole one.

    Payloads of at least ``min_bytes`` are stored once. A null html is an
    empty payload. Repeated rows of the page that is the response are
    responses too. An archive appears under its name only when it is whole,
    so a repeated task replaces it by the same bytes."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("content"))
    shared = (rows.where(F.length("payload") >= min_bytes)
              .groupBy("content")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # The page's own row of a popular content is one of many; this join is
    # split by Spark where one content has too many rows.
    marked = rows.join(shared, "content", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
        .alias("first")).sortWithinPartitions("page_id", "url", "payload")

    def run(batches):
        store, root = file_system(folder)
        context, count = TaskContext.get(), 0

        def records():
            nonlocal count
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    count += 1
                    yield record(*row, date)

        def volume(first, others):
            size = 0
            for one in itertools.chain([first], others):
                yield one
                size += len(one)
                if size >= archive_bytes:
                    return

        source = records()
        for number, first in enumerate(source):  # each begins an archive
            draft = f"{root}/_{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                for part in archive(volume(first, source)):
                    out.write(part)
            store.move(draft, f"{root}/archive-{context.partitionId():06d}-"
                              f"{number:04d}.warc.zst")
        yield pa.RecordBatch.from_pydict({"records": [count]})

    store, root = file_system(folder)
    store.create_dir(root, recursive=True)
    return marked.mapInArrow(run, "records bigint") \
        .agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str,
                  payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``: page_id, url,
    payload_bytes, payload_digest (base32 SHA-1), record_type, refers_to, the
    payload (responses only) and error (null for a sound record)."""
    kinds = {"page_id": pa.int64(), "url": pa.string(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(),
             "payload": pa.binary(), "error": pa.string()}
    if not payload:
        del kinds["payload"]

    def emit(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind)
             for k, kind in kinds.items()], names=list(kinds))

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows: list[dict] = []
                for raw in frames(content.as_py()):
                    rows.append(parse(raw))
                    if len(rows) == 500:
                        yield emit(rows)
                        rows = []
                if rows:
                    yield emit(rows)

    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.warc.zst").load(folder))
    return files.select("content").mapInArrow(run, ", ".join(
        f"{k} {'bigint' if kind == pa.int64() else kind}"
        for k, kind in kinds.items()))


def archived_pages_from(spark: SparkSession, base: str,
                        date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive the ``pages`` table in a new shared folder and read it back."""
    folder = work_path(spark, "warc")
    write_archives(spark.read.parquet(table_path(base, "pages")), folder, date)
    return read_archives(spark, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        "refers_to", "error")
