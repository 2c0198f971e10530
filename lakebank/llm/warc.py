"""A Spark data source for web archives (WARC 1.1), and storing pages in them.

``spark.read.format("warc").load(folder)`` reads ``*.warc`` and ``*.warc.gz``
files, ``df.write.format("warc").save(folder)`` writes them.  Files are opened
with pyarrow's file systems, so a folder may lie wherever those reach and must
be shared by all executors.

Reading plans one task per group of files of about ``partitionBytes``.  A
record's headers are parsed first.  Filters on ``record_type``, ``record_id``,
``target_uri`` and ``refers_to`` are pushed down, and records that fail them are
passed over without decoding their payloads; ``option("payload", "false")``
does the same for all records.  Compressed records written here note their size
in a gzip extra field (``sl``, as the format's appendix describes), so passing
over them is a seek.
"""

from __future__ import annotations

import base64
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, WriterCommitMessage)

from lakebank.session import run_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
FIELDS = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_length", "payload"]
HEADER_OF = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
             "refers_to": "warc-refers-to"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
PARTITION_BYTES = 64 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


# ---------------------------------------------------------------- writing

def encode_record(row: dict, date: str) -> bytes:
    """One record as it stands in the archive: a response with its payload, or a revisit without."""
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"" if row["record_type"] == "response" else b"")
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
               "WARC-Target-URI": "".join((row["target_uri"] or "about:blank").split()),
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if row["record_type"] == "revisit":
        headers |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member whose extra field tells its compressed and plain size."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes its own files; only files named in a list that the commit leaves count as written."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.date = options.get("date", "1970-01-01T00:00:00Z")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        files, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(gzip_member(encode_record(batch.slice(i, 1).to_pylist()[0], self.date)))
                if out.tell() > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/_written-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        for name in (f for m in messages if m for f in m.files):
            system.delete_file(f"{folder}/{name}")


# ---------------------------------------------------------------- reading

class _Member(io.RawIOBase):
    """The plain bytes of one gzip member, inflated only as far as they are read."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.position = file, start
        self.inflater, self.rest = zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while not self.inflater.eof:
            if not self.rest:
                self.file.seek(self.position)
                self.rest = self.file.read(1 << 16)
                self.position += len(self.rest)
                if not self.rest:
                    raise EOFError("a gzip member is cut off")
            data = self.inflater.decompress(self.rest, len(target))
            self.rest = self.inflater.unconsumed_tail
            if data:
                target[:len(data)] = data
                return len(data)
        return 0

    def end(self) -> int:
        """Where the next member begins."""
        while self.read(1 << 20):
            pass
        return self.position - len(self.inflater.unused_data)


def read_headers(stream: io.BufferedReader) -> dict[str, str]:
    """The header lines up to the blank one, by lower-case name; empty at the end of a file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def record_row(headers: dict[str, str], stream: io.BufferedReader, with_payload: bool) -> tuple:
    """The columns of one record; the stream stands at the beginning of its block."""
    payload, length = None, int(headers.get("content-length", 0))
    if headers.get("content-type", "").startswith("application/http"):
        lines, used = {}, 0
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            used += len(line)
            name, _, value = line.decode("latin-1").partition(":")
            lines[name.strip().lower()] = value.strip()
        length -= used + len(line)
        full = int(lines.get("content-length", length))
    else:
        full = length
    if with_payload and headers.get("warc-type") != "revisit":
        payload = stream.read(length)
    digest = headers.get("warc-payload-digest", "").partition(":")[2]
    if len(digest) == 32:
        digest = base64.b32decode(digest).hex()
    plain = lambda name: headers[name].strip("<>") if name in headers else None
    return (plain("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri"), plain("warc-refers-to"),
            digest or None, full, payload)


def read_archive(file: pa.NativeFile, compressed: bool, wanted: dict[str, set], with_payload: bool) -> Iterator[tuple]:
    """All records of an archive whose headers have one of the ``wanted`` values for each name."""
    fits = lambda h: all(h.get(name, "").strip("<>") in values for name, values in wanted.items())
    at, size = 0, file.size()
    plain = None if compressed else io.BufferedReader(file, 1 << 16)
    while at < size:
        if compressed:
            file.seek(at)
            start = file.read(24)
            member = _Member(file, at)
            stream = io.BufferedReader(member, 1 << 12)
        else:
            stream = plain
            stream.seek(at)
        headers = read_headers(stream)
        if not headers:
            break
        if not compressed:
            begin = stream.tell()
        if fits(headers):
            yield record_row(headers, stream, with_payload)
        if not compressed:
            at = begin + int(headers.get("content-length", 0)) + 4
        elif start[3] & 4 and start[12:14] == b"sl":
            at += struct.unpack("<I", start[16:20])[0]
        else:
            at = member.end()


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = HEADER_OF.get(f.attribute[0]) if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (isinstance(f, IsNotNull) and f.attribute in (("record_type",), ("record_id",))):
                yield f

    def partitions(self) -> list[InputPartition]:
        system, folder = _open(self.path)
        found = {f.base_name: f for f in system.get_file_info(fs.FileSelector(folder))}
        lists = [n for n in found if n.startswith("_written-")]
        names = [n for n in found if n.endswith((".warc", ".warc.gz"))]
        if lists:
            committed = {n for x in lists for n in json.loads(system.open_input_stream(f"{folder}/{x}").read())}
            names = [n for n in names if n in committed]
        groups, size = [[]], 0
        for name in sorted(names):
            if groups[-1] and size + found[name].size > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(name)
            size += found[name].size
        return [InputPartition(g) for g in groups]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        system, folder = _open(self.path)
        for name in partition.value:
            with system.open_input_file(f"{folder}/{name}") as file:
                yield from read_archive(file, name.endswith(".gz"), self.wanted, self.with_payload)


class WarcSource(DataSource):
    """Registered under the name ``warc`` by :func:`register`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets Spark push filters down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# ---------------------------------------------------------------- pages

def archive_records(pages: DataFrame, least_shared: int = 1000, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages as records: of equal payloads of at least ``least_shared`` bytes only one is stored.

    The page with the largest id is the response, the others revisit it.
    Null html is an empty payload.  Rows without an id are responses under a UUID
    made from their url, their digest and a row number.  Rows that repeat an id are records of their own, each with its
    payload.  Other columns are ignored.
    """
    body = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("target_uri"), body.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")})
    slim = rows.where(F.col("payload_length") >= least_shared).select("id", "payload_digest", "payload_length")
    # Grouped by one column and joined by two, both sides are shuffled for the join and a hot payload can be split.
    kept = slim.groupBy("payload_digest").agg(F.max("id").alias("kept"), F.max("payload_length").alias("payload_length"))
    revisits = (slim.join(kept, ["payload_digest", "payload_length"]).where("id < kept")
                .select("id", "payload_digest", "kept").distinct())
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    again = F.col("kept").isNotNull()
    digest = F.md5(F.concat_ws(" ", "target_uri", "payload_digest", F.monotonically_increasing_id().cast("string")))
    own = F.concat(F.lit("urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-8$3-a$4-$5"))
    return rows.join(revisits, ["id", "payload_digest"], "left").select(
        F.coalesce(name("id"), own).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, name("kept")).alias("refers_to"), "payload_digest", "payload_length",
        F.when(~again, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes the pages table to web archives in ``folder`` (else a new shared one) and returns what they hold.

    Pages without an id come back with a null ``page_id``.  Sizes and digests of responses are taken from the payloads read back.
    """
    register(spark)
    folder = folder or run_dir(spark, "warc")
    archive_records(spark.read.parquet(f"{root}/pages.parquet")).write.format("warc").mode("append").save(folder)
    found = spark.read.format("warc").load(folder)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    stored = F.col("payload").isNotNull()
    return found.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
