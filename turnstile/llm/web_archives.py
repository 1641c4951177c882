"""Web pages as WARC records in ZIP packages, written and read in ranges.

A package holds a compressed WARC file and an index of its records, both as
stored (uncompressed) members.  So each record is a byte range of the package:
the reader parses the package's directory at its end, ZIP64 included, reads the
index, and then only the ranges it wants; nothing is unpacked to disk.

Tasks open packages through ``pyarrow.fs``, so the folder may lie on a shared
mount or in any store that it supports.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import zipfile
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import id_and, stored
from turnstile.session import scratch_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed once it has this many bytes.
PACKAGE_BYTES = 1 << 30
#: Bytes of records that one read fetches.
READ_BYTES = 8 << 20

_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END, _END64, _LOCATOR, _ENTRY = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2"
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _headers(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def _parse_headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows the empty line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in fields}, rest


def _uri(key: str) -> str:
    return f"<urn:page:{key}>"


def record(key: str | None, url: str | None, payload: bytes, date: str, original: str | None) -> bytes:
    """One WARC record: the HTTP response with its payload, or a revisit of the
    record ``original`` with the HTTP headers only."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if original is not None else http + payload
    head = _headers("WARC/1.1", {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid4()}>" if key is None else _uri(key),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": _IDENTICAL if original is not None else None,
        "WARC-Refers-To": _uri(original) if original is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)})
    return head + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What ``record`` was given, with the payload's size and SHA-1 as hex.  A
    response whose payload differs from its digest raises."""
    fields, rest = _parse_headers(data)
    http, payload = _parse_headers(rest[:int(fields["content-length"])])
    digest = fields["warc-payload-digest"].partition(":")[2]
    digest = digest.lower() if len(digest) == 40 else b32decode(digest).hex()
    is_response = fields["warc-type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    key = re.compile("<urn:page:(.*)>", re.S)
    own, other = key.fullmatch(fields["warc-record-id"]), key.fullmatch(fields.get("warc-refers-to", ""))
    return {"key": own and own[1], "url": fields.get("warc-target-uri"), "type": fields["warc-type"],
            "payload_bytes": int(http["content-length"]), "payload_digest": digest,
            "refers_to": other and other[1], "payload": payload if is_response else None}


class Package:
    """A new package; ``close`` adds the index."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid4().hex}.wacz"
        store, path = _file_system(self.path)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = store.open_output_stream(path)
        self._zip = zipfile.ZipFile(self._out, "w", zipfile.ZIP_STORED)
        self._archive = self._zip.open(ARCHIVE, "w", force_zip64=True)
        self._index, self.size = [], 0

    def add(self, url: str | None, data: bytes) -> None:
        data = gzip.compress(data, 3, mtime=0)
        place = {"url": url, "offset": self.size, "length": len(data), "filename": ARCHIVE.rpartition("/")[2]}
        self._index.append(json.dumps(place))
        self._archive.write(data)
        self.size += len(data)

    def close(self) -> tuple[str, int]:
        self._archive.close()
        self._zip.writestr(INDEX, "\n".join(self._index))
        self._zip.close()
        self._out.close()
        return self.path, len(self._index)


def write(pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str, least_bytes: int = 1000,
          package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every row of ``pages`` as a record into packages in ``folder``;
    returns ``(path, records)`` of each.

    Of equal payloads of ``least_bytes`` or more, the one with the largest id is
    kept as the response (several, if its row repeats), and the others become
    revisits of it.  A null payload is an empty one; ids may be null.  Only
    packages that are returned count: a task that is repeated leaves files behind
    that no row names.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    kept = (rows.where("digest is not null").groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1").drop("copies"))
    is_copy = F.coalesce(F.col("id") != F.col("original"), F.col("original").isNotNull())
    rows = rows.join(kept, "digest", "left").select(
        F.col("id").cast("string"), "url", F.col("payload").cast("binary"), F.when(is_copy, F.col("original").cast("string")).alias("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for key, url, payload, original in zip(*batch.columns):
                package = package or Package(folder)
                package.add(url.as_py(), record(key.as_py(), url.as_py(), payload.as_py(), date, original.as_py()))
                if package.size >= package_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_pylist([{"path": p, "records": n} for p, n in done],
                                         pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return stored(rows.mapInArrow(run, "path string, records long"), "packages")


def _range(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the package ends early")
    return data


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member lies in a ZIP file, as
    ``name: (offset, size)``, from the directory at its end."""
    total = file.size()
    tail_start = max(0, total - 22 - _FULL16)  # a comment of up to 65,535 bytes may follow
    tail = _range(file, tail_start, total - tail_start)
    end = tail.rfind(_END)
    while end >= 0 and (end + 22 > len(tail) or end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail)):
        end = tail.rfind(_END, 0, end)
    if end < 0:
        raise ValueError("no ZIP directory")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    end += tail_start
    if end >= 20 and (locator := _range(file, end - 20, 20)).startswith(_LOCATOR):
        end64 = _range(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        if not end64.startswith(_END64):
            raise ValueError("no ZIP64 directory")
        count, size, start = struct.unpack_from("<QQQ", end64, 32)
    directory, at, found = _range(file, start, size), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if v == _FULL32 else v for v in (full, packed, offset))
            extra = extra[4 + length:]
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", _range(file, offset, 30), 26)
            found[name] = offset + 30 + own_name + own_extra, packed
        at += 46 + name_size + extra_size + note_size
    return found


def record_ranges(path: str, read_bytes: int = READ_BYTES) -> Iterator[dict]:
    """Runs of neighbouring records in a package: where the first starts, and
    the length of each."""
    store, name = _file_system(path)
    with store.open_input_file(name) as file:
        places = members(file)
        archives = {member.rpartition("/")[2]: start for member, (start, _) in places.items() if member.startswith("archive/")}
        records = []
        for member, (start, size) in places.items():
            if member.startswith("indexes/"):
                lines = _range(file, start, size).splitlines()
                entries = (json.loads(line[line.index(b"{"):]) for line in lines if b"{" in line)
                records += [(archives[e["filename"]] + int(e["offset"]), int(e["length"])) for e in entries]
    start, lengths = 0, []
    for offset, length in sorted(records):
        if lengths and (offset != start + sum(lengths) or sum(lengths) + length > read_bytes or len(lengths) == 1000):
            yield {"path": path, "start": start, "lengths": lengths}
            lengths = []
        start = start if lengths else offset
        lengths.append(length)
    if lengths:
        yield {"path": path, "start": start, "lengths": lengths}


def _spread(work: DataFrame, rows_a_task: int = 8) -> DataFrame:
    """``work`` over a number of tasks that suits its rows, each of which stands
    for far more data than it holds itself."""
    rows = work.count()
    return work.repartition(max(1, min(rows, work.sparkSession.sparkContext.defaultParallelism), rows // rows_a_task))


def read(packages: DataFrame) -> DataFrame:
    """Every record of the packages named by the column ``path``: ``(key, url,
    type, payload_bytes, payload_digest, refers_to, payload)``.

    Keys are text, null for records that ``write`` did not name.  Revisits have
    no payload.
    """
    ranges = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pylist(list(record_ranges(path)), ranges)

    columns = pa.schema([("key", pa.string()), ("url", pa.string()), ("type", pa.string()), ("payload_bytes", pa.int64()),
                         ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                store, name = _file_system(run["path"])
                with store.open_input_file(name) as file:
                    data, at, records = _range(file, run["start"], sum(run["lengths"])), 0, []
                for length in run["lengths"]:
                    records.append(parse_record(gzip.decompress(data[at:at + length])))
                    at += length
                yield pa.RecordBatch.from_pylist(records, columns)

    # the ranges of a large package spread over all tasks
    found = stored(_spread(packages.select("path"))
                   .mapInArrow(locate, "path string, start long, lengths array<long>"), "record-ranges")
    return _spread(found).mapInArrow(fetch, (
        "key string, url string, type string, payload_bytes long, payload_digest string, refers_to string, payload binary"))


def round_trip(pages: DataFrame, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """The records of ``pages`` after a way through packages in a new folder of
    the shared checkpoint folder."""
    return read(write(pages, scratch_dir(pages.sparkSession, "archives"), id_col, url_col, payload_col))
