"""Web archives: write pages as WARC files, and normalise whole-file gzip to one member per record.

A gzip stream over a whole archive can only be read from its start. The normaliser inflates such a
stream once, writes every record as a gzip member of its own, and puts an index of their offsets
beside the archive, so that a reader can fetch any single record.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltrend.sources.tables import stored, work_dir

PIECE = 1 << 20
MIN_SHARED = 100  # bytes from which a repeated payload is stored once
ROWS = 500  # records handed back at once
GZIP = 31  # zlib's window setting for gzip headers


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address (a URI or a plain path) and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", address))


def record_name(page_id: int | None) -> str:
    """Record id of a page, the same in every run; random for a page without an id."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def render(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record around an HTTP response; a revisit keeps the response's headers without its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:none")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields["Page-Number"] = page_id
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page": refers_to}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[str, str]:
    """Fields of a header block, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def inflate(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file in pieces, whether it is one stream or many members."""
    engine, left = zlib.decompressobj(GZIP), b""
    while piece := left or source.read(PIECE):
        left = b""
        yield engine.decompress(piece, PIECE * 4)
        while engine.unconsumed_tail:
            yield engine.decompress(engine.unconsumed_tail, PIECE * 4)
        if engine.eof:
            left, engine = engine.unused_data, zlib.decompressobj(GZIP)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's header fields and its bytes; one record at a time is held in memory."""
    data = bytearray()
    for piece in pieces:
        data += piece
        while (end := data.find(b"\r\n\r\n")) >= 0:
            fields = header_fields(bytes(data[:end]))
            size = end + 4 + int(fields["content-length"]) + 4
            if len(data) < size:
                more = [data]
                held = len(data)
                while held < size and (piece := next(pieces, None)) is not None:
                    more.append(piece)
                    held += len(piece)
                data = bytearray().join(more)
                if held < size:
                    raise ValueError("the archive ends within a record")
            yield fields, bytes(data[:size])
            del data[:size]
    if data.strip():
        raise ValueError("the archive ends within a record's header")


def normalise(store: fs.FileSystem, monolith: str, target: str) -> int:
    """Rewrite archive ``monolith`` as ``target``, one gzip member per record, and index it.

    The index ``<target>.idx`` has a JSON line per record: offset, length, type, record id and
    address. Returns the number of records.
    """
    at = count = 0
    with store.open_input_stream(monolith, compression=None) as source, store.open_output_stream(target, compression=None) as out, store.open_output_stream(f"{target}.idx", compression=None) as index:
        for fields, record in records(inflate(source)):
            engine = zlib.compressobj(6, zlib.DEFLATED, GZIP)
            member = engine.compress(record) + engine.flush()
            out.write(member)
            entry = {"offset": at, "length": len(member), "type": fields["warc-type"], "id": fields["warc-record-id"], "url": fields.get("warc-target-uri")}
            index.write(json.dumps(entry).encode() + b"\n")
            at, count = at + len(member), count + 1
    return count


def with_first_copies(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """``pages`` with ``payload``, ``digest`` and ``refers_to``: the least id with the same payload.

    ``refers_to`` is null for that page itself, for payloads under MIN_SHARED bytes and for pages
    without an id. Rows that repeat the least id are all first copies.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    pages = pages.withColumn("payload", payload).withColumn("digest", F.sha2("payload", 256))
    shared = pages.where(F.octet_length("payload") >= MIN_SHARED).groupBy("digest").agg(F.min(page_id).alias("first"), F.count(F.lit(1)).alias("copies"))
    joined = pages.join(shared.where("copies > 1").select("digest", "first"), "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("first") < F.col(page_id), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write all pages as normalised WARC archives in ``folder``; one row (path, records) per archive.

    A task first writes its pages as one gzip stream, then normalises that file and removes it. File
    names are new in every attempt, so a repeated task leaves no half-written archive in the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        store.create_dir(top)
        name = f"{top}/pages-{uuid.uuid4().hex}"
        engine = zlib.compressobj(1, zlib.DEFLATED, GZIP)
        rows = 0
        with store.open_output_stream(f"{name}.whole.gz", compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):
                    number, address, payload, digest, refers_to = (c[i].as_py() for c in batch.columns)
                    out.write(engine.compress(render(number, address, payload, digest, refers_to, date)))
                    rows += 1
            out.write(engine.flush())
        if rows:
            written = normalise(store, f"{name}.whole.gz", f"{name}.warc.gz")
            yield pa.RecordBatch.from_pydict({"path": [f"{name}.warc.gz"], "records": pa.array([written], pa.int64())})
        store.delete_file(f"{name}.whole.gz")

    rows = with_first_copies(pages, page_id, html).select(F.col(page_id).cast("long"), url, "payload", "digest", F.col("refers_to").cast("long"))
    return stored(rows.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of the archives listed in ``path``: page_id, url, record_type, payload, payload_bytes,
    payload_digest (bare hex, as recorded) and refers_to. A revisit's payload is null, its size is that
    of the full payload."""
    names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]

    def row(fields: dict[str, str], record: bytes) -> tuple:
        block = record[record.index(b"\r\n\r\n") + 4 : -4]
        cut = block.index(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        number = lambda k: int(fields[k]) if k in fields else None
        size = int(header_fields(block[:cut])["content-length"])
        return number("page-number"), fields["warc-target-uri"], fields["warc-type"], None if revisit else block[cut + 4 :], size, fields["warc-payload-digest"].partition(":")[2], number("refers-to-page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            with store.open_input_stream(path, compression=None) as source:
                held = []
                for found in records(inflate(source)):
                    held.append(row(*found))
                    if len(held) == ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(run, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archive_pages(pages: DataFrame, date: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive all pages in a fresh shared folder and return the records read back from it."""
    folder = work_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, date, page_id, url, html), folder)
