"""Groups of spelling variants among all words of a corpus.

Two words are near if one edit (a letter put in, left out or replaced) turns one
into the other. One edit changes the letter counts of a word by a squared
distance of two at most, and its length by one at most. So words are compared
block by block: a matrix product of the letter counts of two blocks gives all
their squared distances, and only the few pairs within two are compared letter by
letter.

Blocks are made of words with equal counts in five classes of letters. An edit
changes these counts by one letter put in, taken out or moved from a class to
another, which leaves few blocks to compare a block with and misses no pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import checkpointed

RUN = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ALPHABET = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
COLUMNS = np.zeros(256, np.int64)
COLUMNS[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
PIECES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))   # A-Z lowered, other ASCII blank
CLASSES = 5                  # a letter's class is its code point modulo this
BLOCK = 2048                 # words of a block that others are compared with
COUNTED_WORDS = 200_000      # distinct words that a task counts before it passes them on


@dataclass(frozen=True)
class Rule:
    """Which words take part, and how much more frequent a word's form has to be."""

    least_letters: int = 5
    least_count: int = 3
    times: int = 2


def word_counts(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """(word, n): the words of whole texts, runs of Latin letters with A-Z in lower case. Null texts have none.

    Texts are first split at all ASCII signs but letters, which is fast. Only the
    distinct pieces are then searched for runs.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Counter()
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                for text in batch["text"].slice(k, 256).to_pylist():
                    pieces.update(text.translate(PIECES).split())
                if len(pieces) >= COUNTED_WORDS:
                    yield as_batch(pieces)
                    pieces.clear()
        yield as_batch(pieces)

    def as_batch(pieces: Counter) -> pa.RecordBatch:
        kept = [(w, n) for piece, n in pieces.items() if len(piece) >= rule.least_letters
                for w in ((piece.decode(),) if piece.isalpha() else RUN.findall(piece.decode())) if len(w) >= rule.least_letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

    texts = docs.where(F.col("text").isNotNull()).select(F.col("text").cast("binary"))
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rule.least_count)


def letters(words: pa.Array) -> np.ndarray:
    """Equally long words, a byte a letter, as rows of a matrix."""
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    return np.frombuffer(words.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each word (row) holds each letter (column)."""
    places = COLUMNS[rows] + np.arange(len(rows))[:, None] * len(ALPHABET)
    return np.bincount(places.ravel(), minlength=len(rows) * len(ALPHABET)).reshape(len(rows), -1).astype(np.float32)


def near_pairs(shorter: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the words that one edit turns into one another; ``longer`` has equally long words or one letter more."""
    a, b = letter_counts(shorter), letter_counts(longer)
    used = a.any(axis=0)
    half = (a * a).sum(axis=1)[:, None] / 2 + ((b * b).sum(axis=1) / 2 - 1)
    i, j = np.nonzero(a[:, used] @ b[:, used].T >= half)      # a squared distance of two at most
    n = shorter.shape[1]
    if longer.shape[1] == n:
        good = (shorter[i] != longer[j]).sum(axis=1) == 1
    else:     # the letters before and after the one put in agree
        before = np.cumprod(shorter[i] == longer[j, :n], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
        after = np.cumprod((shorter[i] == longer[j, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
        good = before + after >= n
    return i[good], j[good]


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between near words, both ways, from rows sorted by block, the words of the block itself first."""
    host = None
    for batch in batches:
        keys = np.column_stack([batch[c].cast(pa.int64()).to_numpy() for c in ("block", "part", "guest", "length")])
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))).tolist()
        for k, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            if host != tuple(keys[k, :2]):
                host, words, counts = tuple(keys[k, :2]), pa.array([], pa.binary()), pa.array([], pa.int64())
            for at in range(k, end, BLOCK):
                new, n = (batch[c].slice(at, min(BLOCK, end - at)) for c in ("word", "n"))
                if not keys[k, 2]:
                    i, j = near_pairs(letters(new), letters(new))
                    yield both_ways(new, n, new, n, i[i < j], j[i < j])
                if len(words):
                    yield both_ways(words, counts, new, n, *near_pairs(letters(words), letters(new)))
                if not keys[k, 2]:
                    words, counts = pa.concat_arrays([words, new]), pa.concat_arrays([counts, n])


def both_ways(a: pa.Array, n: pa.Array, b: pa.Array, m: pa.Array, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    a, n, b, m = a.take(pa.array(i)), n.take(pa.array(i)), b.take(pa.array(j)), m.take(pa.array(j))
    return pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in ((a, b), (b, a), (m, n))], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of near words of ``words`` (word, n), once in each direction.

    A block of more than ``BLOCK`` words is split into parts, each of which meets
    the words of all blocks that an edit may lead to.
    """
    sizes = [F.length("word") - F.length(F.translate("word", "".join(c for c in ALPHABET if ord(c) % CLASSES == k), "")) for k in range(CLASSES)]
    placed = words.withColumn("cell", F.array(*sizes))
    # The numbers are written before use, so that they stay the same when a task is run again.
    cells = checkpointed(placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
                         .withColumn("number", F.monotonically_increasing_id()))
    # A word meets its own block, those with a letter less, and those with a letter of a later class in place of one of its own.
    steps = [[0] * CLASSES] + [[-(k == i) for k in range(CLASSES)] for i in range(CLASSES)]
    steps += [[(k == j) - (k == i) for k in range(CLASSES)] for i, j in combinations(range(CLASSES), 2)]
    to = F.array(*(F.array(*(F.col("cell")[k] + step[k] for k in range(CLASSES))) for step in steps))
    hosts = cells.select(F.col("cell").alias("host"), F.col("number").alias("block"), F.col("parts").alias("block_parts"))
    meets = (cells.select("cell", "parts", F.explode(to).alias("host")).join(hosts, "host").groupBy("cell", "parts")
             .agg(F.collect_list(F.struct("block", "block_parts", (F.col("host") == F.col("cell")).alias("home"))).alias("blocks")))
    sent = (placed.join(meets, "cell")
            .select(F.encode("word", "ISO-8859-1").alias("word"), "n", F.length("word").alias("length"),
                    F.pmod(F.xxhash64("word"), F.col("parts")).alias("own"), F.explode("blocks").alias("b"))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("b.block_parts") - 1)).alias("part"))
            .where(~F.col("b.home") | (F.col("part") <= F.col("own")))
            .select("b.block", "part", (~F.col("b.home") | (F.col("part") < F.col("own"))).cast("int").alias("guest"), "length", "word", "n"))
    links = (sent.repartition("block", "part").sortWithinPartitions("block", "part", "guest", "length")
             .mapInArrow(compared, "word binary, near binary, near_n long"))
    return links.select(*(F.decode(c, "ISO-8859-1").alias(c) for c in ("word", "near")), "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the end of each chain of forms, by joining chains of doubled length.

    Counts at least double from a word to its form, so chains are short.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(roots.join(further, "root", "left"))
        if joined.where("next IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Every word with its number of near words, its more usual form and the last form that leads to.

    A word's form is its most frequent near word (the first in code-point order
    among equals), if that is ``times`` as frequent as the word itself. Columns:
    word, n, n_near, form, form_n, root. Null and empty texts hold no words; no
    words give no rows.
    """
    words = checkpointed(word_counts(docs, rule))
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= rule.times * F.col("n")
    found = checkpointed(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
