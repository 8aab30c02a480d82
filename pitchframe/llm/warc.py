"""Web archives (WARC) as a Spark data source.

``register(spark)`` makes the format ``warc`` known. Writing gives one archive
per task, with every record compressed on its own; a list of the finished
archives is written last, so readers never see those of lost or repeated tasks.
Reading plans one partition per archive and takes filters on the record type
and other headers: headers are parsed first, and the payload of a record that
no filter wants is skipped without being decompressed.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from pitchframe.sources.tables import read_table, shared_dir

SCHEMA = "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, payload_bytes long, payload binary"
#: Columns that stand in WARC headers, where filters can be checked before the payload is read.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTING = "finished-"
BATCH_BYTES = 8_000_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path or URI, and the path in it."""
    path = path.removeprefix("file:") if path.startswith("file:/") else path
    return fs.FileSystem.from_uri("/" + path.lstrip("/") if path.startswith("/") else path)


def head(fields: dict[str, str | None]) -> bytes:
    """Header lines and the empty line after them. Nulls are left out; line breaks in values are percent-encoded."""
    lines = [f"{k}: {str(v).replace('\r', '%0D').replace('\n', '%0A')}\r\n" for k, v in fields.items() if v is not None]
    return "".join(lines).encode() + b"\r\n"


def record(row: dict, now: str) -> bytes:
    """One WARC record. A revisit has the HTTP head only, which still tells the length of the payload."""
    payload = row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\n" + head({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    fields = {name: row.get(column) for column, name in HEADERS.items()}
    fields |= {"WARC-Date": row.get("date") or now, "WARC-Profile": SAME_PAYLOAD if revisit else None}
    return b"WARC/1.1\r\n" + head(fields | {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"


def packed(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its compressed and full length, so that readers can skip it."""
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    length = 24 + len(body) + 8
    sizes = b"sl" + struct.pack("<HII", 8, length % 2**32, len(data) % 2**32)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(sizes)) + sizes + body + struct.pack("<II", zlib.crc32(data), len(data) % 2**32)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = [line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def archived(stream: BufferedReader) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Headers of every record of an archive, and a function that reads its block if it is wanted."""
    while start := stream.peek(1)[:1]:
        if start == b"\x1f":
            at = stream.tell()
            first = stream.read(24)
            length = struct.unpack("<I", first[16:20])[0] if first[3] & 4 and first[12:14] == b"sl" else None
            unpack, text = zlib.decompressobj(31), b""
            stream.seek(at)

            def more(least: bytes | None) -> None:
                nonlocal text
                parts = [text]
                while not unpack.eof and (least is None or least not in parts[-1]) and (chunk := stream.read(1 << 12 if least else 1 << 20)):
                    parts = [b"".join(parts) + unpack.decompress(chunk)] if least else [*parts, unpack.decompress(chunk)]
                text = b"".join(parts)

            more(b"\r\n\r\n")
            lines, _, _ = text.partition(b"\r\n\r\n")
            fields = _fields(lines)

            def block(begin: int = len(lines) + 4, size: int = int(fields.get("content-length", 0))) -> bytes:
                more(None)
                return text[begin : begin + size]

            yield fields, block
            if length is None:
                more(None)
                length = stream.tell() - at - len(unpack.unused_data)
            stream.seek(at + length)
        else:
            lines = bytearray()
            while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
                lines += line
            fields = _fields(bytes(lines))
            at, size = stream.tell(), int(fields.get("content-length", 0))
            yield fields, lambda size=size: stream.read(size)
            stream.seek(at + size + 4)


class Archives(InputPartition):
    def __init__(self, path: str) -> None:
        super().__init__(path)


class WarcReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path, self.wanted = path, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep equality filters on headers; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In) else None
            if column in HEADERS and len(f.attribute) == 1:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[HEADERS[column].lower()] = self.wanted.get(HEADERS[column].lower(), values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = file_system(self.path)
        files = store.get_file_info(fs.FileSelector(path, recursive=False))
        listed = [f.path for f in files if f.base_name.startswith(LISTING)]
        if listed:
            names = [name for f in listed for name in store.open_input_stream(f).read().decode().split()]
        else:
            names = [f.base_name for f in files if f.base_name.endswith((".warc", ".warc.gz"))]
        return [Archives(f"{self.path.rstrip('/')}/{name}") for name in sorted(names)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, path = file_system(partition.value)
        rows, size = [], 0
        with store.open_input_file(path) as file:
            for fields, block in archived(BufferedReader(file, 1 << 20)):
                if any(fields.get(name) not in values for name, values in self.wanted.items()):
                    continue
                # Only HTTP messages have a head of their own; other records are payload throughout.
                is_http = fields.get("content-type", "").lower().startswith("application/http")
                http, _, payload = block().partition(b"\r\n\r\n") if is_http else (b"", b"", block())
                known = _fields(http).get("content-length") if fields.get("warc-type") == "revisit" else None
                rows.append([*(fields.get(name.lower()) for name in HEADERS.values()), int(known or len(payload)), payload])
                size += len(payload)
                if size > BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[list]) -> pa.RecordBatch:
        kinds = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=[*HEADERS, "payload_bytes", "payload"])


class Finished(WriterCommitMessage):
    def __init__(self, name: str) -> None:
        self.name = name


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path, self.now = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in iterator:
                for at in range(batch.num_rows):
                    out.write(packed(record({k: batch[k][at].as_py() for k in batch.schema.names}, self.now)))
        return Finished(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{LISTING}{uuid.uuid4().hex}") as out:
            out.write("\n".join(m.name for m in messages if m).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Unlisted archives are never read, so they can stay."""


class WarcSource(DataSource):
    """Reads archives below a folder and appends archives to it. Written rows need ``record_type`` and ``payload``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only appended to a folder")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, smallest_shared: int = 1000) -> DataFrame:
    """A record for every page (``page_id``, ``url``, ``html``), in the columns that the format writes.

    Of pages with the same payload of at least ``smallest_shared`` bytes, that
    with the largest id holds it and the others refer to it. A null payload is
    empty. Rows that repeat the largest id each hold their payload, and a null
    id counts as smaller than any other.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit("").cast("binary"))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    shared = rows.filter(F.octet_length("payload") >= smallest_shared).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1 and holder is not null")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return rows.join(shared, "payload_digest", "left").select(
        F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")).alias("record_id"),
        F.when(F.col("holder").isNotNull() & refers.isNotNull(), "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
        F.when(F.col("holder").isNotNull(), F.concat(F.lit("<urn:page:"), refers, F.lit(">"))).alias("refers_to"),
        "payload",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and read them back.

    The digest of a response is computed from the payload read; that of a
    revisit stands in its header.
    """
    register(spark)
    folder = f"{shared_dir(spark)}/pitchframe/archives/{uuid.uuid4().hex}"
    archive_records(read_table(spark, sf_dir, "pages")).write.format("warc").mode("append").save(folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    digest = F.when(F.col("record_type") == "revisit", F.substring("payload_digest", 6, 40)).otherwise(F.sha1("payload"))
    return spark.read.format("warc").load(folder).select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"), "target_uri")
