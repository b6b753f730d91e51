"""Web pages as WARC archives: a sharded writer with the same files on every run, and its reader.

Pages are sorted by id and cut into shards by a running total of their bytes, so a
shard holds the same pages however Spark had partitioned them. Each shard is
written by one task as files of a limited compressed size. Headers and digests are
made anew from the payload. A payload that occurs on several pages is stored once,
with the page of the largest id; the others are ``revisit`` records that refer to it.

A file is written under a temporary name and renamed when complete. A task that is
run again writes equal bytes under equal names. The archive consists of the
files in the manifest, which Spark commits last; what a failed run left is not read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.skew import join_skewed
from canopy.session import checkpointed, run_folder
from canopy.sources.tables import read_table

MOST_SHARDS = 100_000        # shards grow beyond their given size rather than past this number
PAGE = "urn:page:"
UNSAFE = re.compile(r"[\x00-\x20\x7f<>%]")
MANIFEST = "file string, records long, compressed_bytes long, first_page long, last_page long"
RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
          "payload binary")


@dataclass(frozen=True)
class Archive:
    """Sizes of shards and files, and the date that all records carry."""

    shard_bytes: int = 32_000_000
    file_bytes: int = 64_000_000
    least_revisited: int = 1000       # bytes of a payload from which on it is stored once
    date: str = "2000-01-01T00:00:00Z"
    level: int = 6


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def record(kind: str, date: str, block: bytes, more: dict[str, str]) -> bytes:
    """A WARC record with its length and digest."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    head = {"WARC-Type": kind, "WARC-Date": date, **more, "WARC-Block-Digest": f"sha1:{digest}", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as response, or as revisit of the page with an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>", "Content-Type": "application/http;msgtype=response",
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    if url is not None:
        head["WARC-Target-URI"] = UNSAFE.sub(lambda c: f"%{ord(c.group()):02X}", url)
    if refers_to is None:
        return record("response", date, http + payload, head)
    head |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return record("revisit", date, http, head)


class Writer:
    """Files of one shard, each renamed to its final name when it is complete."""

    def __init__(self, folder: str, shard: int, archive: Archive):
        (self.files, self.folder), self.shard, self.archive = file_system(folder), shard, archive
        self.number, self.out = 0, None

    def add(self, page_id: int | None, data: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.records, self.first = self.files.open_output_stream(self.temporary, compression=None), 0, 0, page_id
            self.put(record("warcinfo", self.archive.date, b"format: WARC File Format 1.1\r\n",
                            {"WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}))
        self.put(data)
        self.records, self.last = self.records + 1, page_id

    def put(self, data: bytes) -> None:
        """Append a record as a gzip member of its own."""
        packer = zlib.compressobj(self.archive.level, wbits=31)
        data = packer.compress(data) + packer.flush()
        self.out.write(data)
        self.size += len(data)

    def close(self) -> pa.RecordBatch:
        """Give the file its name and return its line of the manifest."""
        self.out.close()
        self.files.move(self.temporary, f"{self.folder}/{self.name}")
        self.out, self.number = None, self.number + 1
        return pa.RecordBatch.from_arrays([pa.array([self.name]), *(pa.array([x], pa.int64()) for x in (
            self.records, self.size, self.first, self.last))], names=["file", "records", "compressed_bytes", "first_page", "last_page"])


def shard_starts(heads: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first page of every shard, from a running total of bytes in order of page ids.

    The total is taken per range of ids and carried on from range to range. It does
    not depend on where Spark puts the limits of the ranges.
    """
    ranged = checkpointed(heads.where("page_id IS NOT NULL").repartitionByRange("page_id").select("page_id", "n_bytes", F.spark_partition_id().alias("range")))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.sum("n_bytes").alias("total")).withColumn("before", F.coalesce(F.sum("total").over(before), F.lit(0)))
    total = ranges.agg(F.sum("total")).first()[0] or 0
    running = F.sum("n_bytes").over(Window.partitionBy("range").orderBy("page_id").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    shard = F.floor((F.col("before") + F.col("running")) / max(shard_bytes, total // MOST_SHARDS + 1))
    starts = ranged.withColumn("running", running).join(F.broadcast(ranges), "range").groupBy(shard.alias("shard")).agg(F.min("page_id").alias("first"))
    return np.array(sorted(r["first"] for r in starts.collect()), np.int64)


def shard_of(starts: np.ndarray) -> Column:
    """Number of the shard of ``page_id``; pages without an id go to the first."""

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(starts, ids.fillna(np.iinfo(np.int64).min).to_numpy(np.int64), "right") - 1, 0))

    return shard("page_id")


def write_archives(pages: DataFrame, folder: str, archive: Archive = Archive()) -> DataFrame:
    """Write pages (page_id, url, html) as archives into a new folder and return the manifest.

    Null html is an empty payload, a null url is left out, signs that would break a
    header are escaped in it. Rows repeated in full are written each, as responses
    alike. Pages without an id come first and are always responses. No pages make an
    empty manifest. Other columns are not read.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    heads = checkpointed(pages.select("page_id", F.length("payload").cast("long").alias("n_bytes"), F.sha1("payload").alias("digest")))
    large = heads.where((F.col("n_bytes") >= archive.least_revisited) & F.col("page_id").isNotNull())
    originals = (large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"), F.count(F.lit(1)).alias("copies"))
                 .where("least < refers_to").drop("least"))
    revisits = join_skewed(large, originals, "digest", "copies").where("page_id < refers_to").select("page_id", "digest", "refers_to")
    place, starts = file_system(folder), shard_starts(heads, archive.shard_bytes)
    place[0].create_dir(place[1], recursive=True)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, page, known = None, None, {}
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                for row in batch.slice(k, 64).to_pylist():
                    if writer is None or writer.shard != row["shard"]:
                        if writer and writer.out:
                            yield writer.close()
                        writer = Writer(folder, row["shard"], archive)
                    if row["page_id"] != page:
                        page, known = row["page_id"], {}
                    if row["payload"] is None:     # where this page's payload is stored, ahead of the page itself
                        known[row["digest"]] = row["refers_to"]
                        continue
                    target = known.get(hashlib.sha1(row["payload"]).hexdigest()) if known else None
                    writer.add(page, page_record(page, row["url"], row["payload"], target, archive.date))
                    if writer.size >= archive.file_bytes:
                        yield writer.close()
        if writer and writer.out:
            yield writer.close()

    rows = pages.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard_of(starts))
    order = ["shard", "page_id", F.col("payload").isNotNull(), "payload", "url"]
    files = rows.repartitionById(max(len(starts), 1), "shard").sortWithinPartitions(*order).mapInArrow(written, MANIFEST)
    files.write.json(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).json(f"{folder}/manifest")


def records(stream, with_payload: bool) -> Iterator[tuple]:
    """The page records of one archive file, as ``RECORD``; damaged ones raise an error."""
    with gzip.open(stream) as data:
        while line := data.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
            head = fields(data)
            block = data.read(int(head["content-length"]))
            data.read(4)
            if base64.b32encode(hashlib.sha1(block).digest()).decode() != head["warc-block-digest"][5:]:
                raise ValueError(f"damaged record {head['warc-record-id']}")
            if head["warc-type"] == "warcinfo":
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http).group(1))
            page, target = (head.get(k, "").removeprefix(f"<{PAGE}").removesuffix(">") for k in ("warc-record-id", "warc-refers-to"))
            url = re.sub("%([0-9A-F]{2})", lambda c: chr(int(c.group(1), 16)), head["warc-target-uri"]) if "warc-target-uri" in head else None
            yield (int(page) if page else None, url, head["warc-type"], size, base64.b32decode(head["warc-payload-digest"][5:]).hex(),
                   int(target) if target else None, payload if with_payload and not target else None)


def fields(data) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    found = {}
    while (line := data.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The pages of an archive folder, one row (``RECORD``) per record of the files in its manifest.

    Size and digest are those of the whole payload; revisits have no payload of
    their own but the id of the page that has it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = file_system(folder)
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for name in (n for b in batches for n in b["file"].to_pylist()):
            with files.open_input_stream(f"{place}/{name}", compression=None) as stream:
                rows, size = [], 0
                for row in records(stream, with_payload):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size >= 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    manifest = spark.read.schema(MANIFEST).json(f"{folder}/manifest").select("file")
    return manifest.repartition(min(max(manifest.count(), 1), MOST_SHARDS)).mapInArrow(read, RECORD)


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder and return what the archives hold of each."""
    place = run_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), place)
    return read_archives(spark, place, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
