"""Web pages as WARC archives, written in deterministic shards and read back.

Pages are range-partitioned by page id between splitters that depend on the
data alone, and sorted within each shard. So every run, and every repeated task,
writes the same files. A task rolls to a new file by compressed size, writes under a
temporary name and renames when the file is whole. A manifest, written last, completes the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.session import filesystem, new_work_path, qualified

RECORD_ID = "urn:page:"
MANIFEST = "file string, records bigint, bytes bigint, sha256 string"
PAGE = ("page_id bigint, url string, payload string, payload_bytes bigint, payload_digest string, "
        "record_type string, refers_to bigint")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member of its own.

    A revisit record keeps the HTTP header, whose length field tells the payload's size, and leaves out the payload.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    target = "".join(c for c in url or "" if c > " ")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
            f"WARC-Record-ID: <{RECORD_ID}{'none' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
            f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class ShardWriter:
    """Writes the records of one shard into files of bounded size."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.files, self.folder = filesystem(folder)
        self.shard, self.file_bytes, self.number, self.stream = shard, file_bytes, 0, None

    def add(self, data: bytes) -> Iterator[tuple]:
        if self.stream is None:
            self.name = f"{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.files.open_output_stream(self.temporary)
            self.records, self.size, self.digest = 0, 0, hashlib.sha256()
        self.stream.write(data)
        self.digest.update(data)
        self.records, self.size = self.records + 1, self.size + len(data)
        if self.size >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        """Give the finished file its name; a repeated task replaces it with the same bytes."""
        if self.stream is not None:
            self.stream.close()
            self.files.move(self.temporary, f"{self.folder}/{self.name}")
            yield self.name, self.records, self.size, self.digest.hexdigest()
            self.number, self.stream = self.number + 1, None


def splitters(pages: DataFrame, shard_bytes: int, samples: int = 50) -> np.ndarray:
    """Page ids that cut the pages into shards of about equal row counts.

    Samples are picked by a hash of the id: about ``samples`` for each shard, and the same in every run.
    """
    rows, size = pages.agg(F.count(F.lit(1)), F.sum(F.octet_length("html"))).first()
    shards = max(1, -(-(size or 0) // shard_bytes))
    step = max(1, rows // (samples * shards))
    picked = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).select("page_id").dropna()
    ids = np.sort(picked.toPandas()["page_id"].to_numpy(dtype=np.int64))
    return np.unique(ids[[len(ids) * k // shards for k in range(1, shards)]]) if len(ids) else ids


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0, shard_bytes: int = 32 << 20,
                  file_bytes: int = 64 << 20, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) and return the manifest.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the largest
    id is a response and the others are revisits of it; of rows that are equal in both, one is the response. A
    NULL html is an empty payload. A NULL page id is written as ``none`` and counts as the smallest.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    cuts = splitters(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(-2**63).to_numpy(dtype=np.int64), side="right"))

    digests = pages.where(F.octet_length("html") >= least_revisit_bytes).select("page_id", F.sha1("html").alias("digest"))
    largest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (digests.join(largest.where("n > 1").drop("n"), "digest")
                .where("not (page_id <=> refers_to)").distinct())
    # A page's notes sort before the page itself, so that the writer knows them when it comes.
    rows = pages.select("page_id", "url", "html", F.sha1("html").alias("digest"), F.lit(None).cast("bigint").alias("refers_to"),
                        F.lit(1).alias("part"))
    notes = revisits.select("page_id", F.lit("").alias("url"), F.lit("").alias("html"), "digest", "refers_to",
                            F.lit(0).alias("part"))
    order = ["page_id", "part", "digest", "url"]
    sharded = (rows.unionByName(notes).withColumn("shard", shard_of("page_id"))
               .repartitionById(len(cuts) + 1, F.col("shard")).sortWithinPartitions(*order))
    spark_path = qualified(spark, path)
    folder = f"{spark_path}/data"
    files, local = filesystem(folder)
    files.create_dir(local, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter(folder, TaskContext.get().partitionId(), file_bytes)
        page, notes, written = None, {}, set()
        done: list[tuple] = []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to", "part")]
            for page_id, url, html, digest, refers_to, part in zip(*columns, strict=True):
                if page_id != page:
                    page, notes, written = page_id, {}, set()
                if part == 0:
                    notes[digest] = refers_to
                    continue
                payload = html.encode()
                target = notes.get(digest)
                if target is None and digest in written and len(payload) >= least_revisit_bytes:
                    target = "none" if page_id is None else page_id
                written.add(digest)
                done += writer.add(record(page_id, url, payload, None if target is None else str(target), date))
        done += writer.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)],
                                             names=["file", "records", "bytes", "sha256"])

    sharded.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def members(data: bytes) -> Iterator[bytes]:
    """The content of each gzip member."""
    view, at = memoryview(data), 0
    while at < len(view):
        step = 1 << 16
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            chunk = view[at:at + step]
            if not chunk:
                raise ValueError("the archive ends within a record")
            parts.append(reader.decompress(chunk))
            at += len(chunk) - len(reader.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes) -> tuple:
    """Page id, url, payload, payload size, payload digest, record type and the page it refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: None if fields.get(name, "none>").endswith("none>") else int(fields[name].strip("<>")[len(RECORD_ID):])
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], payload.decode(), size,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"], number("WARC-Refers-To"))


def check_files(spark: SparkSession, path: str) -> None:
    """Raise unless the archive holds exactly the files of its manifest, with the same bytes. Only names, sizes and digests are shuffled."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")  # raises if the archive was never completed
    found = spark.read.format("binaryFile").load(f"{path}/data").select(
        F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("found_bytes"), F.sha2("content", 256).alias("found_sha256"))
    wrong = manifest.join(found, "file", "full").where("not (bytes <=> found_bytes and sha256 <=> found_sha256)")
    names = [row["file"] for row in wrong.select("file").limit(10).collect()]
    if names:
        raise ValueError(f"files missing from the archive, changed, or not in its manifest: {', '.join(sorted(names))}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of a complete archive, checking files and records by their digests. A revisit's payload is empty."""
    check_files(spark, path)
    names = [part.split()[0] for part in PAGE.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for data in members(content.as_buffer()):
                    rows.append(parse_record(data))
                    size += len(data)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return spark.read.format("binaryFile").load(f"{path}/data").select("content").mapInArrow(parse, PAGE)


def page_archive(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Archive all pages and list the records as read back from the archive."""
    path = path or new_work_path(spark, "archive")
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
