"""How quality filters overlap, and what each order of applying them removes.

Whole texts become a sparse document-term matrix. Tasks cut their texts into
shards in compressed row layout, numbering the words of a shard as they come. One
dictionary of all words then gives every word its number in the whole corpus, and
the shards take these over. A document's row sum is its number of words and the
filled places of its row are its distinct words.

Five filters, named by letters, may fail a document:

A  too few words
B  too small a share of distinct words
C  too many capitals A-Z
D  any of a set of symbols
E  a text that a document with a smaller id holds as well

Every document is then one of 32 patterns of failures. Only the counts of the
patterns are replayed in all 120 orders, never the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import count, permutations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.session import checkpointed, run_folder
from canopy.sources.tables import read_table

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUED = bytes(range(0x80, 0xC0))     # bytes of UTF-8 that begin no code point
SHARD_BYTES = 32_000_000                 # text in one shard, unless a single text is longer
SHARD_BITS = 24                          # shards of a task

FACTS = "struct<doc_id:long,lang:string,n_chars:long,n_capitals:long,n_symbols:long,digest:binary>"
SHARD = f"shard long, documents array<{FACTS}>, ends binary, codes binary, counts binary, words array<string>"
ROW = f"document {FACTS}, terms array<long>, counts array<int>"


@dataclass(frozen=True)
class Limits:
    """When a filter fails a document."""

    least_words: int = 200
    least_distinct_percent: int = 50
    most_capitals_percent: int = 3
    symbols: str = "#$%&*|"


def packed(values: np.ndarray) -> bytes:
    """Compressed differences of 32-bit numbers. First bytes, second bytes and so on lie together, as the higher ones hardly vary."""
    steps = np.diff(values, prepend=np.int32(0)).astype("<i4")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view("<i4").ravel(), dtype=np.int32)


class Shard:
    """Rows of the matrix in the making, with word numbers of their own."""

    def __init__(self, symbols: bytes):
        self.symbols, self.numbers = symbols, defaultdict(count().__next__)
        self.facts, self.codes, self.counts, self.size = [], [], [], 0

    def add(self, doc_id: int | None, lang: str | None, text: bytes) -> None:
        words = text.split()
        codes = np.sort(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
        self.codes.append(codes[first])
        self.counts.append(np.diff(np.append(first, len(codes))).astype(np.int32))
        removed = [len(text) - len(text.translate(None, gone)) for gone in (CONTINUED, CAPITALS, self.symbols)]
        self.facts.append((doc_id, lang, len(text) - removed[0], removed[1], removed[2], sha256(text).digest()))
        self.size += len(text)

    def batch(self, number: int) -> pa.RecordBatch:
        ends = np.cumsum([len(c) for c in self.codes], dtype=np.int32)
        names = ("doc_id", "lang", "n_chars", "n_capitals", "n_symbols", "digest")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        facts = pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(zip(*self.facts, strict=True), kinds, strict=True)], names)
        words = pa.array(self.numbers, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(facts)], pa.int32()), facts), pa.array([packed(ends)]),
            pa.array([packed(np.concatenate(self.codes))]), pa.array([packed(np.concatenate(self.counts))]),
            pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)],
            names=["shard", "documents", "ends", "codes", "counts", "words"])


def document_terms(docs: DataFrame, symbols: str = Limits.symbols) -> DataFrame:
    """The document-term matrix, one row (``ROW``) per document.

    ``terms`` are the numbers of a document's distinct words in the dictionary of
    all documents, in no order and with gaps between them, ``counts`` how often it
    holds each. Words are whatever stands between ASCII white space; null and
    empty texts have none. Repeated rows give a row each. Of other columns only
    ``lang`` is read.
    """

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        number, shard = (context.partitionId() if context else 0) << SHARD_BITS, Shard(symbols.encode())
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                for row in zip(part["doc_id"].to_pylist(), part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                    shard.add(*row)
                    if shard.size >= SHARD_BYTES:
                        yield shard.batch(number)
                        number, shard = number + 1, Shard(symbols.encode())
        if shard.facts:
            yield shard.batch(number)

    def renumbered(shards: pa.Table, numbers: pa.Table) -> pa.Table:
        if not shards.num_rows:
            return pa.table({"document": [], "terms": [], "counts": []})
        ids = np.zeros(numbers.num_rows, np.int64)
        ids[numbers["code"].to_numpy()] = numbers["id"].to_numpy()
        ends, codes, counts = (unpacked(shards[c][0].as_py()) for c in ("ends", "codes", "counts"))
        bounds = pa.array(np.append(np.int32(0), ends))
        return pa.table({"document": shards["documents"].combine_chunks().flatten(),
                         "terms": pa.ListArray.from_arrays(bounds, pa.array(ids[codes])),
                         "counts": pa.ListArray.from_arrays(bounds, pa.array(counts))})

    spark, place = docs.sparkSession, run_folder(docs.sparkSession, "terms")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), text).mapInArrow(sharded, SHARD).write.parquet(place)
    shards = spark.read.parquet(place).drop("words")
    words = spark.read.parquet(place).select("shard", F.posexplode("words").alias("code", "word"))
    dictionary = checkpointed(words.groupBy("word").agg(F.lit(0)).select("word", F.monotonically_increasing_id().alias("id")))
    numbers = words.join(dictionary, "word").select("shard", "code", "id")
    return shards.groupBy("shard").cogroup(numbers.groupBy("shard")).applyInArrow(renumbered, ROW)


def failures(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(doc_id, lang, digest, fails) per document: the letters of the filters A to D that fail it."""
    doc, n_words = F.col("document"), F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    rows = document_terms(docs, limits.symbols).select("document", n_words.alias("n_words"), F.size("terms").alias("n_distinct"))
    failed = {"A": F.col("n_words") < limits.least_words,
              "B": 100 * F.col("n_distinct") < limits.least_distinct_percent * F.col("n_words"),
              "C": 100 * doc["n_capitals"] > limits.most_capitals_percent * doc["n_chars"],
              "D": doc["n_symbols"] > 0}
    return rows.select("document.doc_id", "document.lang", "document.digest",
                       F.concat(*(F.when(c, letter).otherwise("") for letter, c in failed.items())).alias("fails"))


def patterns(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic, n): how many documents fail which filters, E included.

    The first document of each text passes E. It is found among counts per text,
    language, label and pattern, so that a text of any number of copies is spread
    over all tasks. Documents without an id are compared with none and pass E.
    """
    known = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")))
    kind = ["digest", "part", "fails", "good", "toxic"]
    rows = failed.join(known, "doc_id", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"), F.coalesce("lang", F.lit("")).alias("part"), "fails",
        F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    counted = (rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")))
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.when(F.col("digest").isNull(), F.col("n")).when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    split = counted.withColumn("passing", passing).select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", F.col("passing").alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("passing")).alias("n")))).alias("p"))
    return split.groupBy("part", "p.fails", "good", "toxic").agg(F.sum("p.n").alias("n")).where("n > 0")


def all_orders(found: DataFrame) -> DataFrame:
    """Replay the counts of ``patterns`` in every order of the filters, one row per part, order and step.

    ``shapley`` is what a filter removes, summed over all orders: divided by their
    number it is the filter's fair share of all removals.
    """
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = (found.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("own", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    fails, gone = F.contains("fails", "own"), F.call_function("translate", "fails", "before", F.lit("")) != F.col("fails")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counted = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"), total(fails & ~gone & (F.col("good") == 1)).alias("good_lost"),
        total(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def filter_interactions(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Effect of the five filters in every order, per language; no documents give no rows.

    Labels that are missing or null count as neither good nor toxic.
    """
    return all_orders(patterns(failures(docs, limits), labels))


def filter_interactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of the filters on all documents of a folder, with what is lost of labelled ones."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
