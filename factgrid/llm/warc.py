"""Write web pages to WARC archives and read archives back, damaged ones too.

Every record is a gzip member of its own. Pages whose payload an earlier page
already has become revisit records without a body.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.sinks.partitioned import new_table_path, stage_table
from factgrid.sources.tables import read_table

FILE_BYTES = 256 << 20
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
RECORD = "path string, offset long, size long, record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, checked boolean"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; a plain path is a folder that all machines share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _record(key: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <urn:record:{key}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if first:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:record:{first}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write one record per page to `.warc.gz` files in `folder`; returns their `path`, `records` and `bytes`.

    Of pages with equal payloads of `least_bytes` or more, the one with the
    smallest id is a response and the others revisit it. A null payload is
    empty and a null URL is left out. Ids must not repeat. A task that runs
    again writes new files, and only those of finished tasks are returned.

    `folder` must be reachable from every machine: a shared path or a URI that
    Arrow's file systems know.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    hashed = rows.where(F.octet_length("payload") >= least_bytes).select("id", F.sha1("payload").alias("digest"))
    shared = hashed.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Only the revisits are kept, so the pages themselves are shuffled only where these are many.
    revisits = stage_table(hashed.join(shared, "digest").where("id <> first").select("id", "first"), "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, records, size = None, "", 0, 0
        done = []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                first = None if row["first"] is None else str(row["first"])
                data = packer.compress(_record(str(row["id"]), row["url"], row["payload"], first, date)) + packer.flush()
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= FILE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", records, size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records, size))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "records", "bytes"])

    written = rows.join(revisits, "id", "left").mapInArrow(write, "path string, records long, bytes long")
    return stage_table(written, "archives")


def _unchunked(body: bytes) -> bytes | None:
    """A body without its chunked transfer encoding; None if it is not whole."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9A-Fa-f]+)\s*(?:;.*)?", body[at : max(end, at)])
        if not size:
            return None
        if not int(size[1], 16):
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + int(size[1], 16)])
        at = end + 4 + int(size[1], 16)


def _agrees(told: str, http: bytes, payload: bytes) -> bool | None:
    """Whether a payload has the digest it names, in hex, base32 or base64; None if the algorithm is unknown.

    Some writers take the digest before and some after removing the transfer encoding.
    """
    name, _, value = told.rpartition(":")
    name = re.sub(r"^sha-(?=\d)", "sha", name.strip().lower()) or "sha1"
    if name not in hashlib.algorithms_available or not hashlib.new(name).digest_size:
        return None
    bodies = [payload]
    if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", http):
        bodies.append(_unchunked(payload))
    value = value.strip().rstrip("=")
    for body in bodies:
        if body is not None:
            digest = hashlib.new(name, body).digest()
            plain = [base64.b64encode(digest), base64.urlsafe_b64encode(digest)]
            if value.lower() == digest.hex() or value.upper() == base64.b32encode(digest).decode().rstrip("=") or value in [x.decode().rstrip("=") for x in plain]:
                return True
    return False


def _parse(data: bytes) -> dict | None:
    """The fields of one complete record, or None if a check fails."""
    head, split, rest = data.partition(b"\r\n\r\n")
    if not split or not head.startswith(VERSION):
        return None
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdigit() or len(rest) < int(length) or rest[int(length) :].strip(b"\r\n"):
        return None
    block, kind = rest[: int(length)], fields.get("warc-type")
    http, payload, size = b"", block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(told[1]) if told and kind == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "")
    agrees = _agrees(digest, http, payload) if digest and kind != "revisit" else None
    if agrees is False:
        return None
    bare = lambda name: re.sub(r"^<(?:urn:record:)?|>$", "", fields[name]) if name in fields else None
    return {
        "record_type": kind, "record_id": bare("warc-record-id"), "target_uri": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
        "payload_digest": digest.removeprefix("sha1:") or None, "payload_bytes": size,
        "payload": None if kind == "revisit" else payload, "checked": agrees is True,
    }


def _record_at(file: pa.NativeFile, start: int) -> tuple[dict, int] | None:
    """The record that starts at a position, and where it ends; None if nothing valid does."""
    file.seek(start)
    data = file.read(CHUNK)
    if data.startswith(GZIP):
        unpacker, parts, read = zlib.decompressobj(31), [], len(data)
        try:
            while data and not unpacker.eof:
                parts.append(unpacker.decompress(data))
                if len(parts) == 1 and not (parts[0][:7] or VERSION).startswith(VERSION[: len(parts[0][:7])]):
                    return None
                if not unpacker.eof:
                    data = file.read(CHUNK)
                    read += len(data)
        except zlib.error:
            return None
        record = _parse(b"".join(parts)) if unpacker.eof else None
        return record and (record, start + read - len(unpacker.unused_data))
    if not data.startswith(VERSION):
        return None
    head = data.find(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", data[: max(head, 0)])
    if not length:
        return None
    end = head + 8 + int(length[1])
    data += file.read(max(0, end - len(data)))
    record = _parse(data[:end])
    return record and (record, start + min(end, len(data)))


def _next_start(file: pa.NativeFile, start: int, size: int) -> int:
    """The next position at or after `start` that looks like a gzip member or a version line; `size` if none."""
    while start < size:
        file.seek(start)
        data = file.read(CHUNK)
        found = [i for i in (data.find(GZIP), data.find(VERSION)) if i >= 0]
        if found:
            return start + min(found)
        if start + len(data) >= size:
            break
        start += len(data) - len(VERSION)
    return size


def salvage(file: pa.NativeFile, size: int) -> Iterator[dict]:
    """All valid records of an archive in order, and a `gap` for each run of bytes that belongs to none.

    A record is valid if its member unpacks, its length is right and its payload
    has the digest it names, if the algorithm is known. After a failed check, reading goes on at the next
    member or version line that starts a valid record.
    """
    start, lost = 0, None
    while start < size:
        found = _record_at(file, start)
        if found and lost is not None:
            yield {"record_type": "gap", "offset": lost, "size": start - lost}
            lost = None
        if found:
            record, end = found
            yield record | {"offset": start, "size": end - start}
            start = end
        else:
            lost = start if lost is None else lost
            start = _next_start(file, start + 1, size)
    if lost is not None:
        yield {"record_type": "gap", "offset": lost, "size": size - lost}


def read_archives(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Read every archive named in `path_col`: one row per record or damaged gap.

    Columns are `path`, `offset` and `size` (place in the file), `record_type`,
    `record_id`, `target_uri`, `refers_to`, `payload_digest`, `payload_bytes`,
    `payload` (as stored) and `checked`, which tells whether the payload was
    compared with a digest. Rows of type `gap` log quarantined bytes and have no other
    fields. Records are streamed, so memory holds one at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split(" ")[0] for part in RECORD.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.bool_()]
        for batch in batches:
            for path in filter(None, batch.column(0).to_pylist()):
                store, place = _store(path)
                with store.open_input_file(place) as file:
                    rows, held = [], 0
                    for row in salvage(file, file.size()):
                        rows.append(row | {"path": path})
                        held += len(row.get("payload") or b"")
                        if held > CHUNK or len(rows) == 1000:
                            yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds)], names)

    return files.select(path_col).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive all pages, then read the archives back: how each page is recorded.

    Archives go to `target`, or to a new folder in the session's shared folder.
    """
    target = target or new_table_path(spark, "warc")
    files = write_archives(read_table(spark, folder, "pages"), target)
    dealt = files.repartition(max(1, files.count()))
    return read_archives(dealt).where("record_type <> 'gap'").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
