"""Web archives (WARC files) as a Spark data source, and an archive of pages without repeats.

`spark.read.format("warc")` plans one partition per file. Filters on `record_type`,
`record_id` and `target_uri` reach the reader, which parses a record's headers first and
passes over the content of records that no filter wants. `df.write.format("warc")` writes one
compressed file per task, each record a gzip member of its own whose header tells its length,
so that readers can step over it.
"""

from __future__ import annotations

import base64
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from posixpath import basename
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from inkprint.llm.tables import read_table
from inkprint.session import work_dir
from inkprint.sources.files import open_folder

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_BLOCK = 1 << 16
_HEADERS = 1 << 11  # bytes read at a time where only headers matter


def gzip_member(record: bytes) -> bytes:
    """A record as a gzip member with its packed and plain length in the extra field `sl`."""
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush()
    size = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size, len(record) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def write_record(row: dict) -> bytes:
    """A WARC record; a revisit holds the HTTP headers of its page but not the content."""
    payload = row["payload"] or b""
    length = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    content = http if row["record_type"] == "revisit" else http + payload
    lines = ["WARC/1.1"] + [f"{header}: {' '.join(str(row[name]).split())}" for name, header in HEADERS.items()
                            if row[name] is not None]
    lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] * (
        row["record_type"] == "revisit")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {k.strip().decode("latin-1").lower(): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _payload_bytes(fields: dict[str, str], content: bytes) -> int:
    """Size of a record's payload, from its headers and the start of its content. A revisit has
    no payload; its HTTP headers tell how long that of the page is."""
    length, http = int(fields["content-length"]), b""
    if content.startswith(b"HTTP/"):
        http = content.partition(b"\r\n\r\n")[0]
        told = _fields(http).get("content-length")
        if fields.get("warc-type") == "revisit" and told:
            return int(told)
        length -= len(http) + 4
    return max(length, 0)


def read_records(file: pa.NativeFile, wanted: dict[str, set], headers_only: bool = False) -> Iterator[tuple]:
    """Rows of the records of a gzip-compressed archive whose headers hold the `wanted` values.

    With `headers_only` the payload is null, and all but the start of a record that tells its
    length stays unread.
    """
    size, at, block = file.size(), 0, _HEADERS if headers_only else _BLOCK
    while at < size:
        file.seek(at)
        data = file.read(block)
        length = struct.unpack_from("<I", data, 16)[0] if data[3:4] == b"\x04" and data[12:14] == b"sl" else 0
        inflate, plain, read = zlib.decompressobj(31), b"", len(data)
        plain = inflate.decompress(data)
        while b"\r\n\r\n" not in plain and not inflate.eof and (data := file.read(block)):
            read += len(data)
            plain += inflate.decompress(data)
        head, _, content = plain.partition(b"\r\n\r\n")
        fields = _fields(head)
        row = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        keep = all(row[name] in values for name, values in wanted.items())
        if not keep and length:
            at += length
            continue
        while headers_only and b"\r\n\r\n" not in content and not inflate.eof and (data := file.read(block)):
            read += len(data)
            content += inflate.decompress(data)
        if headers_only and length:
            yield (*row.values(), _payload_bytes(fields, content), None)
            at += length
            continue
        parts = [content]
        while not inflate.eof and (data := file.read(_BLOCK)):
            read += len(data)
            more = inflate.decompress(data)
            if keep:
                parts.append(more)
        if not inflate.eof:
            raise ValueError(f"archive ends within the record at byte {at}")
        at += read - len(inflate.unused_data)
        if keep:
            content = b"".join(parts)[:int(fields["content-length"])]
            payload = content.partition(b"\r\n\r\n")[2] if content.startswith(b"HTTP/") else content
            yield (*row.values(), _payload_bytes(fields, content),
                   None if headers_only or row["record_type"] == "revisit" else payload)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, headers_only: bool):
        self.path, self.headers_only, self.wanted = path, headers_only, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADERS:
                yield f
            else:
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[ArchiveFile]:
        store, path = open_folder(self.path)
        found = store.get_file_info(fs.FileSelector(path))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.base_name.endswith(".warc.gz")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, _ = open_folder(self.path)
        with store.open_input_file(partition.path) as file:
            yield from read_records(file, self.wanted, self.headers_only)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Tasks write to a folder of their own run; only files of tasks that count are moved out."""

    def __init__(self, path: str):
        self.path, self.run = path, uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = open_folder(self.path)
        store.create_dir(f"{path}/_{self.run}")
        name = f"{path}/_{self.run}/{uuid4().hex}.warc.gz"
        with store.open_output_stream(name, compression=None) as file:
            for batch in iterator:
                for start in range(0, batch.num_rows, 64):
                    for row in batch.slice(start, 64).to_pylist():
                        file.write(gzip_member(write_record(row)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = open_folder(self.path)
        for done in filter(None, messages):
            store.move(done.path, f"{path}/{basename(done.path)}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = open_folder(self.path)
        for done in filter(None, messages):
            store.delete_file(done.path)


class WarcSource(DataSource):
    """Format `warc`: a folder of `.warc.gz` files named by the option `path`. With the option `headersOnly`
    payloads are null and stay unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("headersOnly", "false").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format `warc` known to a session and lets filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Writes `page_id`, `url`, `html` of `pages` to archives in the folder `path`.

    Of pages with the same content, the one with the largest `page_id` is a response and the
    others are revisits that refer to it. Null content is empty content. Only ids and digests
    are shuffled to find repeats; a digest that very many pages share is no single group.
    """
    base32 = F.pandas_udf(lambda hexes: hexes.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode()), "string")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    repeats = digests.join(latest, "digest").filter("page_id < refers_to").select("page_id", "refers_to").distinct()
    name = "urn:page:"
    records = pages.select("page_id", "url", payload.alias("payload")).join(repeats, "page_id", "left").select(
        F.concat(F.lit(name), F.col("page_id")).alias("record_id"),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit(name), F.col("refers_to")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.sha1("payload"))).alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all of `pages` and lists the records read back from the archives."""
    register(spark)
    path = work_dir(spark, "llm", "archives", uuid4().hex)
    archive_pages(read_table(spark, folder, "pages"), path)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return spark.read.format("warc").option("headersOnly", True).load(path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
