"""Deterministic, sharded WARC archives of web pages.

Pages are dealt into shards by ranges of page_id of about equal size and
sorted inside them.  A task writes a shard as files that roll over at a
compressed size, one gzip member for each record, with headers and digests
made anew.  The same pages always give the same bytes in the same files.

Payloads of at least ``LEAST_SHARED`` bytes are stored once: the first record
of the smallest page_id keeps the response and the others are revisits.

Files are written under temporary names of their own for each attempt.  Only
attempts that Spark commits are listed, a second job gives the listed files
their final names, and the manifest is written last.  Readers follow the
manifest, so a lost executor or an interrupted run leaves nothing half-written
in sight.

Defined results: a null html is an empty payload, a null url an empty one.  A
null page_id is a record without that header, counts as the largest and is
dealt into shards by payload.  Rows with equal page_id have a record each, also
when they are equal throughout.  An empty table gives an empty manifest.
Other columns of the input are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_path

LEAST_SHARED = 100
SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
# Page ids from which the borders of shards are taken, about.
SAMPLE = 10_000
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "temporary string, name string, records long, bytes long"
_FILES_ARROW = pa.schema([("temporary", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_RECORDS_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, '/'.join(map(str, parts)))}>"


def record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {DATE}", *(f"{name}: {value}" for name, value in headers.items()),
             f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str, html: bytes, digest: str, copy: int, refers_to: tuple[int | None] | None) -> bytes:
    """The record of a page, the ``copy``-th of its page_id and payload; a revisit of the first one of page ``refers_to``, if given."""
    headers = {"WARC-Record-ID": record_id("page", page_id, digest, copy), "WARC-Target-URI": " ".join(url.split()), "Page-ID": page_id,
               "WARC-Payload-Digest": f"sha256:{digest}", "Payload-Length": len(html)}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    kind, block = "response", http + html
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id("page", *refers_to, digest, 0), "Refers-To-Page-ID": refers_to[0]}
        kind, block = "revisit", http
    headers = {name: value for name, value in headers.items() if value is not None}
    return record(kind, headers | {"Content-Type": "application/http; msgtype=response"}, block)


class _Shard:
    """Files of one shard, written one after the other under temporary names."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.attempt, self.shard, self.file_bytes = uuid.uuid4().hex, shard, file_bytes
        self.stream, self.files = None, []

    def add(self, data: bytes) -> None:
        if self.stream is None:
            name = f"pages-{self.shard:08d}-{len(self.files):05d}.warc.gz"
            self.files.append([f"_temporary/{self.attempt}-{name}", name, 0, 0])
            self.stream = self.system.open_output_stream(f"{self.folder}/{self.files[-1][0]}", compression=None)
            self._write(record("warcinfo", {"WARC-Record-ID": record_id("file", name), "WARC-Filename": name,
                                            "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._write(data)
        self.files[-1][2] += 1
        if self.files[-1][3] >= self.file_bytes:
            self.close()

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.files[-1][3] += len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write sorted pages; a row without html comes before those of its page_id and payload and names their response."""
    shard, refers, before, copy = None, (None, None), None, 0

    def listed(done: _Shard) -> pa.RecordBatch:
        done.close()
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*done.files), _FILES_ARROW)],
                                          schema=_FILES_ARROW)

    for batch in batches:
        for number, page_id, digest, refers_to, url, html in zip(*(batch[name] for name in ("shard", "page_id", "digest", "refers_to", "url", "html"))):
            number, page = number.as_py(), (page_id.as_py(), digest.as_py())
            if refers_to.is_valid:
                refers = page, (refers_to.as_py(),)
                continue
            if shard is None or shard.shard != number:
                if shard is not None:
                    yield listed(shard)
                shard = _Shard(folder, number, file_bytes)
            payload = html.as_buffer().to_pybytes()
            before, copy = page, copy + 1 if page == before else 0
            response = refers[1] if refers[0] == page else page[:1] if copy and len(payload) >= LEAST_SHARED else None
            shard.add(page_record(page[0], url.as_py(), payload, page[1].hex(), copy, response))
    if shard is not None:
        yield listed(shard)


def _rename(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Give written files their final names; a repeated attempt finds them moved already."""
    system, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for temporary, name in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist()):
            if system.get_file_info(f"{root}/{temporary}").type != fs.FileType.NotFound:
                system.move(f"{root}/{temporary}", f"{root}/{name}")
        yield batch


def revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of every payload that a page with a smaller page_id has."""
    payloads = pages.filter(F.octet_length("html") >= LEAST_SHARED).select("page_id", "digest")
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    return payloads.join(firsts, "digest").filter("refers_to < page_id or page_id is null and refers_to is not null").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` (columns page_id, url, html) as archives in a new ``folder``.

    ``folder`` must be reachable by all executors.  ``shard_bytes`` counts
    html, ``file_bytes`` compressed records.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.unhex(F.sha2("html", 256)))
    # Borders come from every ``step``-th page_id by hash, so they follow the pages however unevenly ids are spread.
    step = max(1, pages.count() // SAMPLE)
    known = F.col("page_id").isNotNull()
    held, borders, without_id = 0, [], 0
    for row in (pages.filter(~known | (F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0)).groupBy("page_id")
                .agg(F.sum(F.octet_length("html") + 500).alias("bytes")).orderBy("page_id").toLocalIterator()):
        if row.page_id is None:
            without_id = row.bytes
            continue
        if held >= shard_bytes:
            borders.append(row.page_id)
            held = 0
        held += row.bytes * step
    number = F.size(F.filter(F.array(*map(F.lit, borders)), lambda border: border <= F.col("page_id"))) if borders else F.lit(0)
    of_payload = len(borders) + 1 + F.pmod(F.xxhash64("digest"), F.lit(without_id // shard_bytes + 1)).cast("int")
    number = F.when(F.col("page_id").isNull(), of_payload).otherwise(number)

    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{root}/_temporary", recursive=True)
    empty = F.lit(None).cast("string")
    rows = (pages.withColumn("refers_to", F.lit(None).cast("long"))
            .unionByName(revisits(pages).withColumns({"url": empty, "html": empty}))
            .withColumn("shard", number))
    (rows.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", F.col("refers_to").asc_nulls_last(), "url")
     .withColumn("html", F.col("html").cast("binary"))
     .mapInArrow(partial(_write, folder=folder, file_bytes=file_bytes), _FILES).write.parquet(f"{folder}/_written"))
    (spark.read.parquet(f"{folder}/_written").mapInArrow(partial(_rename, folder=folder), _FILES)
     .select("name", "records", "bytes").write.parquet(f"{folder}/manifest"))


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a file, each decompressed."""
    inflater, parts, data = zlib.decompressobj(31), [], b""
    while data := data or stream.read(1 << 20):
        parts.append(inflater.decompress(data))
        data = inflater.unused_data
        if inflater.eof:
            yield b"".join(parts)
            inflater, parts = zlib.decompressobj(31), []


def _read(batches: Iterator[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    system, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            rows, size = [], 0
            with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for member in _members(stream):
                    head, _, block = member.partition(b"\r\n\r\n")
                    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
                    response = headers["WARC-Type"] == "response"
                    digest = hashlib.sha256(payload).hexdigest() if response else headers["WARC-Payload-Digest"].partition(":")[2]
                    if f"sha256:{digest}" != headers["WARC-Payload-Digest"]:
                        raise ValueError(f"{name}: page {headers.get('Page-ID')} does not match its digest")
                    page_id, refers_to = (int(headers[name]) if name in headers else None for name in ("Page-ID", "Refers-To-Page-ID"))
                    rows.append((page_id, headers.get("WARC-Target-URI", ""), len(payload) if response else int(headers["Payload-Length"]), digest,
                                 headers["WARC-Type"], refers_to, payload if payloads and response else None))
                    size += len(payload) if payloads else 0
                    if len(rows) >= 10_000 or size >= 1 << 24:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _RECORDS_ARROW)], schema=_RECORDS_ARROW)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the archives in ``folder``; digests are checked on the way.

    ``payload`` is null for revisits, and for all records without ``payloads``.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("name")
    # A task for each file: the list is so short that Spark would otherwise read all files in one.
    files = files.coalesce(1).repartition(max(1, files.count()))
    return files.mapInArrow(partial(_read, folder=folder, payloads=payloads), _RECORDS)


def run_warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report the records read back."""
    folder = work_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, payloads=False).drop("payload", "url")
