"""Web archives (WARC): a writer with deduplicated payloads, and a reader that salvages damaged files.

The writer makes one gzip member per record.  Each task writes files of its own
and names them in its result, so what a failed attempt left behind is never read.

The reader checks each record (compression, header, length, payload digest).  Where
a check fails it looks for the next gzip member or version line that holds a record
again, goes on from there, and reports the bytes in between.  It reads plain and
compressed files, one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.llm.components import saved
from geoevents.session import work_path
from geoevents.sources.storage import filesystem

# Payloads of fewer bytes are always stored.
LEAST_SHARED = 1000
FILE_BYTES = 256 << 20
CHUNK = 256 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "path string, position long, size long, type string, record_id string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r?\n")


class Damaged(Exception):
    """No valid record at this place."""


def record_bytes(kind: str, record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One uncompressed record; a revisit keeps the HTTP header with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if kind == "revisit" else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response"]
    if uri:
        # Control characters and blanks would end the header line or the address.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict, int]:
    """The record at the start of the data and its length; raises ``Damaged`` if a check fails."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not gap or not lines[0].startswith("WARC/") or not fields.get("content-length", "").isdigit():
        raise Damaged("header")
    size = int(fields["content-length"])
    if rest[size : size + 4] != b"\r\n\r\n":
        raise Damaged("length")
    block, kind = rest[:size], fields.get("warc-type", "")
    http, payload, length = {}, block, size
    if "application/http" in fields.get("content-type", ""):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in top.decode("latin-1").split("\r\n")[1:])}
        length = len(payload)
    digest = hashlib.sha1(payload).digest()
    method, _, stated = fields.get("warc-payload-digest", "").partition(":")
    if method == "sha1":
        try:
            stated = base64.b32decode(stated) if len(stated) == 32 else bytes.fromhex(stated)
        except ValueError:
            raise Damaged("digest") from None
        if kind == "revisit":
            digest = stated
        elif stated != digest:
            raise Damaged("digest")
    if kind == "revisit":
        payload, length = None, int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    name = lambda field: fields[field].strip("<>") if field in fields else None
    record = {"type": kind, "record_id": name("warc-record-id"), "uri": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to"), "payload": payload, "payload_bytes": length, "payload_digest": digest.hex()}
    return record, len(head) + 4 + size + 4


def _member(file, position: int, size: int, most: int | None = None) -> tuple[bytes, int]:
    """What the gzip member at a position holds (``most`` bytes of it at least), and where it ends."""
    inflate, parts, got = zlib.decompressobj(31), [], 0
    try:
        while not inflate.eof and (most is None or got < most):
            chunk = file.read_at(min(CHUNK, size - position), position)
            if not chunk:
                raise Damaged("cut off")
            parts.append(inflate.decompress(chunk))
            got += len(parts[-1])
            position += len(chunk)
    except zlib.error as e:
        raise Damaged("compression") from e
    return b"".join(parts), position - len(inflate.unused_data)


def _plain(file, position: int, size: int) -> bytes:
    """The bytes of an uncompressed record, as far as its header says."""
    data = file.read_at(min(CHUNK, size - position), position)
    head, gap, _ = data.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
    if not gap or not length:
        raise Damaged("header")
    need = len(head) + 8 + int(length[1])
    if need > size - position:
        raise Damaged("length")
    return data[:need] if need <= len(data) else file.read_at(need, position)


def _next_start(file, position: int, size: int) -> int:
    """Where the next member or version line begins that looks like a record, or the end of the file."""
    while position < size:
        data = file.read_at(min(CHUNK, size - position), position)
        for m in _START.finditer(data):
            at = position + m.start()
            if m[0][:1] == b"W":
                return at
            try:
                if _member(file, at, size, 5)[0].startswith(b"WARC/"):
                    return at
            except Damaged:
                continue
        position += max(1, len(data) - 16) if position + len(data) < size else len(data)
    return size


def read_file(path: str) -> Iterator[dict]:
    """All records of a file in order; damaged stretches come as records of the type ``quarantined``.

    Records that were compressed together all have the position and size of their gzip member.  A damaged stretch
    between them has its unpacked size.
    """
    fs, plain = filesystem(path)
    with fs.open_input_file(plain) as file:
        yield from _records(file, file.size())


def _records(file, size: int) -> Iterator[dict]:
    position, lost = 0, None
    while position < size:
        try:
            if file.read_at(2, position) == b"\x1f\x8b":
                data, end = _member(file, position, size)
                found = _records(pa.BufferReader(data), len(data))
                first = next(found, None)
                if first is None or first["type"] == "quarantined" and first["size"] == len(data):
                    raise Damaged("no record")
            else:
                first, used = parse_record(_plain(file, position, size))
                end, found = position + used, ()
        except Damaged:
            lost = position if lost is None else lost
            position = _next_start(file, position + 1, size)
            continue
        if lost is not None:
            yield {"position": lost, "size": position - lost, "type": "quarantined"}
            lost = None
        for record in itertools.chain([first], found):
            yield record | {"position": position, "size": record["size"] if record["type"] == "quarantined" else end - position}
        position = end
    if lost is not None:
        yield {"position": lost, "size": size - lost, "type": "quarantined"}


def with_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """(key, uri columns..., ``original``): of equal payloads the row with the largest id is stored, the others refer to it."""
    marked = pages.withColumn("digest", F.sha1(F.coalesce(payload, F.lit(""))))
    shared = marked.where((F.octet_length(payload) >= LEAST_SHARED) & F.col(key).isNotNull()).select(key, "digest")
    latest = shared.groupBy("digest").agg(F.max(key).alias("original"), F.min(key).alias("first")).where("first < original").drop("first")
    # Joined on ids alone, so that the pages themselves are never gathered by payload.
    again = shared.join(latest, "digest").where(F.col(key) < F.col("original")).distinct()
    return marked.join(again, [key, "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html") -> DataFrame:
    """Write one record per row to files in ``folder``; returns (path, records, bytes) of the files that count.

    Null payloads are stored as empty ones, null addresses without a header line, and rows with a null id in full.
    """
    rows = with_revisits(pages.select(key, uri, payload), key, payload).select(key, uri, payload, "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, plain = filesystem(folder)
        fs.create_dir(plain, recursive=True)
        out, name, count = None, "", 0
        done: list[tuple[str, int, int]] = []

        def close() -> None:
            done.append((f"{folder}/{name}", count, out.tell()))
            out.close()

        for batch in batches:
            for page, address, body, original in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{plain}/{name}", compression=None)
                kind, refers = ("response", None) if original is None else ("revisit", page_name(original))
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(pack.compress(record_bytes(kind, page_name(page), address, (body or "").encode(), refers)) + pack.flush())
                count += 1
                if out.tell() >= FILE_BYTES:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "records", "bytes"), d)) for d in done], pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return saved(rows.mapInArrow(write, "path string, records long, bytes long"), "archives")


def page_name(page: int | None) -> str:
    """The record id of a page."""
    return f"urn:page:{'' if page is None else page}"


def read_archives(files: DataFrame, path: str = "path") -> DataFrame:
    """All records of the files that a column names, one file per task at a time.

    Damaged stretches come as rows of the type ``quarantined`` with their position and size only.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                for record in read_file(name):
                    rows.append({"path": name} | record)
                    held += len(record.get("payload") or b"")
                    if held > 8 << 20 or len(rows) >= 2000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select(path).mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the session's work folder and read the records back."""
    written = write_archives(pages, work_path(pages.sparkSession, "warc"))
    return read_archives(written)
