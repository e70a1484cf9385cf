"""WARC records in ZIP packages: written by tasks, and read by range without unpacking.

A package holds `archive/data.warc.gz`, one gzip member per record, and `indexes/index.json`, one
line per record with its place in that member; both are stored, not compressed again. Readers find
them through the ZIP directories, ZIP64 ones included.
"""

from __future__ import annotations

import gzip
import json
import struct
import zipfile
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.files import opened, written
from linetally.session import new_work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.json"
RECORD_ID = "urn:page:"
DATE = "1970-01-01T00:00:00Z"
_BIG = 0xFFFFFFFF


class Member(NamedTuple):
    """A file inside a ZIP package: its compression method, size and where its header starts."""

    method: int
    size: int
    header: int


def members(file: pa.NativeFile) -> dict[str, Member]:
    """The central directory of a ZIP file."""
    length = file.size()
    tail_size = min(length, 22 + 0xFFFF)
    tail = file.read_at(tail_size, length - tail_size)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    at = length - tail_size + end
    if at >= 20 and (locator := file.read_at(20, at - 20))[:4] == b"PK\6\7":
        record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    directory, found, at = file.read_at(size, start), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                plain, packed, header = (next(large) if x == _BIG else x for x in (plain, packed, header))
            extra = extra[4 + own:]
        found[name] = Member(method, packed, header)
        at += 46 + name_size + extra_size + comment_size
    return found


def data_start(file: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError("only stored members can be read by range")
    name_size, extra_size = struct.unpack("<HH", file.read_at(4, member.header + 26))
    return member.header + 30 + name_size + extra_size


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A response record, or a revisit of page `first` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Date": DATE,
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{RECORD_ID}{first}>",
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class Record(NamedTuple):
    """A record read back; `payload` is None for a revisit."""

    page_id: int | None
    url: str
    kind: str
    digest: str
    payload_bytes: int
    refers_to: int | None
    payload: bytes | None


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def parse(data: bytes) -> Record:
    """The record in one unpacked gzip member."""
    head, rest = data.split(b"\r\n\r\n", 1)
    warc = _fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = warc["WARC-Type"] == "revisit"
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {warc['WARC-Record-ID']}")
    return Record(
        _page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI", ""), warc["WARC-Type"], digest,
        int(_fields(http)["Content-Length"]), _page(warc.get("WARC-Refers-To")), None if revisit else payload)


def read_package(path: str, chosen: slice = slice(None)) -> Iterator[Record]:
    """The records of a package in index order, or some of them, each by a read of its range."""
    with opened(path) as file:
        found = members(file)
        index = file.read_at(found[INDEX].size, data_start(file, found[INDEX]))
        start = data_start(file, found[DATA])
        for line in index.splitlines()[chosen]:
            place = json.loads(line)
            yield parse(gzip.decompress(file.read_at(place["length"], start + place["offset"])))


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> list[str]:
    """Archive pages (page_id, url, html); returns the packages, one for each task with pages.

    Of pages with equal payloads of at least `least_bytes` bytes, the one with the smallest page_id
    keeps its payload and the others refer to it; a row that repeats that page_id keeps it too. A
    null html is an empty payload. Pages without an id keep their payload unless another page with
    an id has it. Only digests are grouped; a payload that very many pages share is spread over tasks.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")).withColumn("digest", F.sha1("html"))
    shared = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    told = rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        path, index, at = f"{folder}/pages-{TaskContext.get().partitionId():06d}.zip", [], 0
        with written(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                for batch in (b for x in ([first], batches) for b in x):
                    for row in zip(*batch.columns, strict=True):
                        packed = gzip.compress(record(*(x.as_py() for x in row)), 6, mtime=0)
                        data.write(packed)
                        index.append(json.dumps({"offset": at, "length": len(packed)}))
                        at += len(packed)
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
        yield pa.record_batch([[path]], ["path"])

    return sorted(r.path for r in told.mapInArrow(write, "path string").collect())


ROWS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def archived_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive a table of pages in the shared folder and describe each record from the packages."""
    spark = pages.sparkSession
    paths = write_packages(pages, new_work_dir(spark, "web-archive"), least_bytes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in ROWS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = [(r.page_id, r.payload_bytes, r.digest, r.kind, r.refers_to, r.url) for r in read_package(path)]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    listed = spark.createDataFrame([(p,) for p in paths], "path string")
    return listed.repartition(max(1, len(paths))).mapInArrow(read, ROWS)
