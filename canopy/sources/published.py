"""Sets of written tables that change together or not at all.

Tables are written to new folders, and a small commit file then names the folders
that make up each table. Readers follow the newest commit, so a write that fails
halfway leaves every table as it was, and the tables of one batch change at once.

A table may be laid out in buckets of its key. A batch then rewrites only the
buckets that its keys fall into; the commit keeps naming the old folders of the others.
Older folders stay, so a job that began reading before a commit can finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"


class PublishedTables:
    """The tables under ``place``, an empty or new folder at first."""

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(place).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [s.getPath().getName() for s in self._files.listStatus(path)] if self._files.exists(path) else []

    def version(self) -> int:
        """Number of the newest commit, 0 before the first."""
        return max((int(n.removesuffix(".json")) for n in self._names(f"{self.place}/commits") if n[0].isdigit()), default=0)

    def commit(self, version: int | None = None) -> dict:
        """A commit as written: the ``tables`` with their folders, and the ``summary`` of the batch."""
        number = self.version() if version is None else version
        if not number:
            return {"tables": {}, "summary": {}}
        stream = self._files.open(self._path(f"{self.place}/commits/{number:012d}.json"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, name: str, buckets: list[int] | None = None, version: int | None = None) -> DataFrame:
        """A table, or only some of its buckets, as of the newest or a given commit."""
        table = self.commit(version)["tables"][name]
        folders = [f for b, f in table["folders"].items() if buckets is None or int(b) in buckets]
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.place}/{f}" for f in folders))

    def written(self, name: str, rows: DataFrame, key: str | None = None, buckets: int = 1) -> dict:
        """Write a whole table, to be named in a commit."""
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        placed = rows.withColumn(BUCKET, _bucket(key, buckets))
        (placed.repartition(BUCKET) if key else placed).write.partitionBy(BUCKET).parquet(f"{self.place}/{folder}")
        found = {n.removeprefix(f"{BUCKET}="): f"{folder}/{n}" for n in self._names(f"{self.place}/{folder}") if n.startswith(f"{BUCKET}=")}
        return {"key": key, "buckets": buckets, "schema": json.loads(rows.schema.json()), "folders": found}

    def merged(self, name: str, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> dict:
        """Write the buckets that the keys of ``batch`` fall into, as ``combine(old rows, batch)``."""
        table = self.commit()["tables"][name]
        hit = [r[0] for r in batch.select(_bucket(table["key"], table["buckets"])).distinct().collect()]
        new = self.written(name, combine(self.read(name, hit), batch), table["key"], table["buckets"])
        kept = {b: f for b, f in table["folders"].items() if int(b) not in hit}
        return new | {"folders": kept | new["folders"]}

    def publish(self, tables: dict[str, dict], summary: dict | None = None, dropped: tuple[str, ...] = (), after: int | None = None) -> int:
        """Make the written tables the current ones, all at once; other tables stay as they are.

        With ``after``, the batch was worked out from that commit, and is refused if
        another one has been published since.
        """
        number = self.version()
        if after is not None and after != number:
            raise RuntimeError(f"commit {number} was published since commit {after} was read")
        names = {n: t for n, t in self.commit(number)["tables"].items() if n not in dropped} | tables
        content = json.dumps({"tables": names, "summary": summary or {}}, ensure_ascii=False)
        final, draft = (self._path(f"{self.place}/commits/{n}") for n in (f"{number + 1:012d}.json", f".{uuid.uuid4().hex}"))
        stream = self._files.create(draft, False)
        stream.write(bytearray(content.encode()))
        stream.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"commit {number + 1} was published by another job")
        return number + 1


def _bucket(key: str | None, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int") if key else F.lit(0)
