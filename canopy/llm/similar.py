"""Near-duplicate documents: Jaccard similarity of word shingles, by signature trees.

A document is the set of its runs of ``Rule.words`` words. Documents with equal
sets form a class, and one of each class goes on:

1. Minwise hashes bring classes that may be similar into one block. A linked pair
   fails to meet with a chance under ``(1 - similarity ** rows) ** bands``, about
   one in ten thousand million with the defaults, as rare as a clash of hashes.
2. Each block's sets are arranged in a signature tree. A node holds the range of
   set sizes below it and the union of their bitmaps; two nodes are compared only
   if the greatest overlap that these allow reaches the similarity asked for.
   Sets that meet are compared exactly.

A block of very many sets (copies of one text with small edits) is not held by
one task: sets similar to its most typical member are linked at once, and only the
others are compared, with each other and with those. Both are cut into parts of
bounded size, and each pair of parts is one piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrays import common, distinct
from canopy.llm.graph import components
from canopy.session import checkpointed, run_folder
from canopy.sources.tables import read_table

REMEMBERED_WORDS = 150_000
CHUNK = 2000          # sets of a part; a block of no more is one piece of work
FAN_OUT = 4


@dataclass(frozen=True)
class Rule:
    """When documents count as near duplicates: ``percent`` x union <= 100 x intersection."""

    words: int = 5
    percent: int = 80
    bands: int = 56
    rows: int = 5


def shingle_sets(texts: Iterator[str | None], words: int, known: dict[bytes, int]) -> Iterator[np.ndarray]:
    """Hashes of the distinct shingles of each text, in order.

    Latin capitals are lowered and words end at ASCII white space. A text with
    fewer than ``words`` words is one shingle; one without words has none.
    """
    steps = (np.uint64(0x9E3779B97F4A7C15), np.uint64(29), np.uint64(0xD6E8FEB86659FD93))
    for text in texts:
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(found).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashed = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        if len(hashed) < words:
            yield np.array([xxhash.xxh3_64_intdigest(b" ".join(found))] if found else [], np.uint64)
            continue
        total = np.zeros(len(hashed) - words + 1, np.uint64)
        for i in range(words):
            total = (total ^ hashed[i:len(hashed) - words + 1 + i]) * steps[0]
            total ^= total >> steps[1]
        yield distinct(total * steps[2])


def minwise(shingles: np.ndarray, rule: Rule) -> np.ndarray:
    """Keys of a set: one per band, equal if the band's ``rows`` minwise hashes are."""
    count = rule.bands * rule.rows
    rng = np.random.default_rng(7)
    factors, mask = rng.integers(0, 2 ** 31, count, np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 2 ** 32, count, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 2 ** 32 - 1, np.uint32)
    for i in range(0, len(low), 256):
        np.minimum(least, ((low[i:i + 256] ^ mask[:, None]) * factors[:, None]).min(axis=1), out=least)
    keys = np.arange(rule.bands).astype(np.uint64)
    for row in least.reshape(rule.rows, rule.bands).astype(np.uint64):
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def described(text: Column, rule: Rule) -> Column:
    """Struct of a text's number of shingles, a digest of the set, and its band keys."""

    @F.pandas_udf("n_shingles long, digest binary, bands array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for texts in batches:
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), minwise(s, rule) if len(s) else None)
                    for s in shingle_sets(texts, rule.words, known)]
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"])

    return sets(text)


def linked(shared: int, a: int, b: int, rule: Rule) -> bool:
    return 100 * shared >= rule.percent * (a + b - shared)


class Node:
    """A node of a signature tree; a leaf holds one set."""

    __slots__ = ("bits", "low", "high", "shared", "children", "item")

    def __init__(self, children: list[Node], item: int = -1, bits: int = 0, size: int = 0):
        self.children, self.item = children, item
        self.bits, self.low, self.high, self.shared = bits, size, size, size - bits.bit_count()
        if children:
            for c in children:
                self.bits |= c.bits
            self.low, self.high = min(c.low for c in children), max(c.high for c in children)
            self.shared = max(c.shared for c in children)      # shingles that share a bit with another of their set

    def may_link(self, other: Node, rule: Rule) -> bool:
        """Whether some set below one node can be similar enough to some set below the other."""
        most = min(self.high, other.high, (self.bits & other.bits).bit_count() + min(self.shared, other.shared))
        return linked(most, max(self.low, most), max(other.low, most), rule)


def signature_tree(sets: list[np.ndarray]) -> Node:
    """A tree over sets ordered by size; bitmaps have about two bits per shingle of the largest set."""
    width = 1 << int(2 * max(map(len, sets))).bit_length()
    level = []
    for i in sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0]))):
        flags = np.zeros(width, np.uint8)
        flags[sets[i] & np.uint64(width - 1)] = 1
        level.append(Node([], i, int.from_bytes(np.packbits(flags).tobytes(), "big"), len(sets[i])))
    while len(level) > 1:
        level = [Node(level[i:i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
    return level[0]


def link_sets(sets: list[np.ndarray], joined: list[bool], rule: Rule) -> list[int]:
    """For each set the first one it is connected to by similar pairs.

    Sets flagged in ``joined`` are connected already and not compared with each other.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(i: int, j: int) -> None:
        a, b = sorted((root(i), root(j)))
        parent[b] = a

    known = [i for i, flag in enumerate(joined) if flag]
    for i in known[1:]:
        join(known[0], i)
    tree = signature_tree(sets)
    pairs = [(tree, tree)]
    while pairs:
        a, b = pairs.pop()
        if a.children or b.children:
            if a is b:
                pairs.extend((x, y) for i, x in enumerate(a.children) for y in a.children[i:] if x is y or x.may_link(y, rule))
            elif a.children and (not b.children or a.high >= b.high):
                pairs.extend((x, b) for x in a.children if x.may_link(b, rule))
            else:
                pairs.extend((a, y) for y in b.children if a.may_link(y, rule))
        elif a is not b and root(a.item) != root(b.item):
            x, y = sets[a.item], sets[b.item]
            if linked(common(x, y), len(x), len(y), rule):
                join(a.item, b.item)
    return [root(i) for i in range(len(sets))]


def pieces_of_work(sets: DataFrame, flags: DataFrame) -> DataFrame:
    """``sets`` with task, chunk and joined: what each task compares, at most about two parts of a large block.

    ``flags`` tells of each node of a large block whether it is joined to the typical one.
    """
    counts = flags.groupBy("block").agg(*(F.ceil(F.count(F.when(c, 1)) / CHUNK).cast("int").alias(n)
                                          for c, n in ((~F.col("joined"), "apart"), (F.col("joined"), "together"))))
    parts = F.col("apart") + F.col("together")
    own = F.when(F.col("joined"), F.col("apart") + F.pmod(F.xxhash64("node"), "together")).otherwise(F.pmod(F.xxhash64("node"), "apart"))
    others = F.sequence(F.lit(0), F.when(F.col("joined"), F.col("apart")).otherwise(parts) - 1)
    placed = (flags.join(counts, "block").where("apart > 0").select("node", "joined", parts.alias("parts"), own.alias("own"), F.explode(others).alias("other"))
              .where("own <> other").select("node", "joined", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("chunk")))
    large = F.col("size") > CHUNK
    whole = sets.where(~large).withColumns({"joined": F.lit(False), "chunk": F.lit(0).cast("long")})
    groups = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return whole.withColumn("task", F.pmod(F.xxhash64("block"), F.lit(groups))).unionByName(
        sets.where(large).join(placed, "node").withColumn("task", -F.abs(F.xxhash64("block", "chunk")) - 1))


def similar_links(sets: DataFrame, rule: Rule) -> DataFrame:
    """Links (a, b) that connect exactly the similar sets of each block.

    ``sets`` has block, node, size (sets of the block), typical (its most typical
    node) and shingles (packed 64-bit hashes).
    """

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = [(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b, strict=True)]
        return pd.Series([linked(common(x, y), len(x), len(y), rule) for x, y in pairs])

    def compare(table: pa.Table) -> pa.Table:
        blocks: dict[tuple, list[int]] = {}
        for i, key in enumerate(zip(table["block"].to_pylist(), table["chunk"].to_pylist(), strict=True)):
            blocks.setdefault(key, []).append(i)
        nodes, joined = table["node"].to_pylist(), table["joined"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        out = []
        for members in blocks.values():
            members.sort(key=nodes.__getitem__)
            first = link_sets([sets[i] for i in members], [joined[i] for i in members], rule)
            out.extend((nodes[i], nodes[members[f]]) for i, f in zip(members, first, strict=True) if members[f] != i)
        return pa.table(list(zip(*out, strict=True)) or [[], []], schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    large = sets.where(F.col("size") > CHUNK)
    centre = large.where(F.col("node") == F.col("typical")).select("block", F.col("shingles").alias("centre"))
    flags = checkpointed(large.join(centre, "block").select("block", "node", "typical", alike("shingles", "centre").alias("joined")))
    return pieces_of_work(sets, flags).groupBy("task").applyInArrow(compare, "a long, b long").unionAll(
        flags.where("joined").select(F.col("node").alias("a"), F.col("typical").alias("b")))


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least id reachable by similar pairs.

    Texts that are null or hold no word have no shingles and are linked with
    nothing. Rows that share an id are returned each. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    folder = run_folder(spark, "shingles")
    texts.select("doc_id", described(F.col("text"), rule).alias("s")).select("doc_id", "s.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("node"))
    bands = filled.join(classes, "digest").where("doc_id = node").select("node", F.explode("bands").alias("band")).distinct()
    met = bands.groupBy("band").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    meetings = bands.join(met, "band").groupBy("node", "low").agg(F.sum("n").alias("n"))
    meetings.write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")
    blocks = components(meetings.select(F.col("node").alias("a"), F.col("low").alias("b")))
    ranked = blocks.join(meetings.groupBy("node").agg(F.sum("n").alias("n")), "node")
    sizes = ranked.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.max_by("node", F.struct("n", -F.col("node"))).alias("typical"))
    members = ranked.join(sizes, "component").select(F.col("component").alias("block"), "node", "size", "typical")

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, int] = {}
        for series in batches:
            yield pd.Series([s.tobytes() for s in shingle_sets(series, rule.words, known)], dtype=object)

    one_each = texts.join(members, texts["doc_id"] == members["node"]).select("block", "node", "size", "typical", packed("text").alias("shingles"))
    one_each.write.parquet(f"{folder}/blocks")
    found = components(similar_links(spark.read.parquet(f"{folder}/blocks"), rule))
    groups = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return sets.join(groups, sets["digest"] == groups["digest"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """The documents with one left of each group of near duplicates, the one with the least id."""
    gone = near_duplicates(docs, rule).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of which 85 percent of all four-word runs agree."""
    return near_duplicates(read_table(spark, folder, "documents"), Rule(words=4, percent=85, bands=40))
