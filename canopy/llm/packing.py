"""Packing of tokenised documents into training sequences, in their given order.

The documents of a partition form one stream of ids, which is cut into sequences
of at most ``Layout.length`` ids. Dynamic programming picks the cuts that cost
least in padding plus truncation: a cut between documents is free, one between
sentences costs a little, one inside a sentence more. The best previous cut
within reach comes from a monotone queue, so a stream takes time in proportion
to its possible cuts.

Partitions are packed apart from each other: nothing is shuffled, and sequence
numbers are unique, not consecutive, across partitions.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.arrays import distinct
from canopy.sources.tables import read_table

REMEMBERED_WORDS = 1_500_000
BUFFERED_IDS = 4_000_000      # a stream is packed in stretches of about this many ids
PARTITION_BITS = 36           # sequences a partition can number
AFTER_WORD = re.compile(r"([a-zß-öø-ÿ])([.,]) ")     # a comma or full stop after a letter is a token of its own
PLAIN = re.compile(r"[a-zß-öø-ÿ]+")                   # words that the tokenizer neither changes nor splits
# Byte-level models write each byte as a printable character: itself where it is one, else the next from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
AS_BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
SENTENCE_ENDS = (".", "!", "?", "。", "！", "？", "…")


@dataclass(frozen=True)
class Layout:
    """Length of sequences and what cuts cost, in ids of padding.

    Sequences are padded to ``length``, except those whose size is a power of two.
    """

    length: int = 4096
    end_id: int = 2
    sequence_cost: float = 4.0
    sentence_cut: float = 2.0
    word_cut: float = 24.0
    smallest_power: int = 5


class Words:
    """A tokenizer that remembers the ids of words, as packed 32-bit numbers.

    Spaces carry no ids and no token crosses them, so words are tokenised apart.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        self.remembered = remembered
        self.model = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        strings = self.model.decode_batch([[i] for i in range(self.model.get_vocab_size())])
        self.ends_sentence = np.array([s.removesuffix("</w>").endswith(SENTENCE_ENDS) for s in strings])

    def learn(self, words: set[str]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.known.clear()
            new = words
        plain = {w for w in new if PLAIN.fullmatch(w)}
        for word in plain:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(AS_BYTES)
            self.known[word] = array("I", [t.id for t in self.model.model.tokenize(written)]).tobytes()
        other = list(new - plain)
        found = self.model.encode_batch_fast(other, add_special_tokens=False)
        self.known.update((w, np.array(f.ids, np.uint32).tobytes()) for w, f in zip(other, found, strict=True))

    def ids(self, text: str) -> bytes:
        text = text.replace("\n", " ")
        if "\u03a3" not in text and "<|" not in text:     # the tokenizer lowers letter by letter, and special tokens as they stand
            lowered = text.lower()
            if is_normalized("NFC", text) and is_normalized("NFC", lowered):     # the tokenizer composes marks before it lowers
                text = lowered
        words = AFTER_WORD.sub(r"\1 \2 ", text).split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def tokenizer(path: str, remembered: int) -> Words:
    return Words(path, remembered)


def tokenized(texts: list[str | None], path: str, layout: Layout, remembered: int = REMEMBERED_WORDS) -> Iterator[tuple[bytes, np.ndarray]]:
    """Packed ids of each text with its end id, and the places after sentences."""
    words, end = tokenizer(path, remembered), np.uint32(layout.end_id).tobytes()
    for text in texts:
        ids = words.ids(text or "")
        yield ids + end, np.flatnonzero(words.ends_sentence[np.frombuffer(ids, np.uint32)]) + 1


def possible_cuts(sentences: np.ndarray, documents: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream may be cut, from 0 to its end, and what each costs.

    Besides the ends of sentences and documents there are places inside long
    sentences, and a fine grid over the last sequence, which lets the rest of a
    stream end in sequences that need no padding.
    """
    total = int(documents[-1])
    tail = total - np.arange(0, min(total, layout.length), 32)
    places = distinct(sentences, documents, tail, np.zeros(1, np.int64))
    step = layout.length // 4
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > step)
    inside = [np.arange(places[i] + step, places[i + 1], step) for i in long]
    places = distinct(places, *inside)
    cost = np.full(len(places), layout.word_cut)
    cost[np.searchsorted(places, sentences)] = layout.sentence_cut
    cost[np.searchsorted(places, documents)] = 0.0
    return places.astype(np.int64), cost + layout.sequence_cost


def best_cuts(places: np.ndarray, costs: np.ndarray, layout: Layout) -> np.ndarray:
    """The places, first and last included, where padding plus ``costs`` is least."""
    unpadded = defaultdict(list)      # place -> earlier places at the distance of a power of two
    size = 1 << layout.smallest_power
    while size < layout.length:
        found = np.minimum(np.searchsorted(places, places - size), len(places) - 1)
        for j in np.flatnonzero(places[found] == places - size).tolist():
            unpadded[j].append(int(found[j]))
        size *= 2
    at, cost, n = places.tolist(), costs.tolist(), len(places)
    total, before = [0.0] * n, [0] * n
    queue: deque[tuple[float, int]] = deque()   # cost so far plus place, rising; its head is the best start
    for j in range(1, n):
        entry = total[j - 1] + at[j - 1]
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, j - 1))
        first = at[j] - layout.length
        while at[queue[0][1]] < first:
            queue.popleft()
        best, start = queue[0][0] - first, queue[0][1]
        for i in unpadded.get(j, ()):
            if total[i] < best:
                best, start = total[i], i
        total[j], before[j] = best + cost[j], start
    chosen = [n - 1]
    while chosen[-1]:
        chosen.append(before[chosen[-1]])
    return places[chosen[::-1]]


class Stream:
    """Documents of a partition that are not packed yet."""

    def __init__(self, layout: Layout, first_sequence: int):
        self.layout, self.sequence = layout, first_sequence
        self.clear()

    def clear(self) -> None:
        self.ids, self.sentences, self.docs, self.size = [], [], [], 0

    def add(self, doc_id: int, start: int, total: int, ids: bytes, sentences: np.ndarray) -> None:
        self.ids.append(ids)
        self.sentences.append(sentences + self.size)
        self.size += len(ids) // 4
        self.docs.append((doc_id, start, total, self.size))

    def pack(self, last: bool) -> pa.RecordBatch | None:
        """Cut what is held into sequences; unless ``last``, the final one stays for the next call."""
        if not self.docs:
            return None
        names, starts, totals, ends = (np.array(c, np.int64) for c in zip(*self.docs, strict=True))
        sentences, ids = np.concatenate(self.sentences), b"".join(self.ids)
        cuts = best_cuts(*possible_cuts(sentences, ends, self.layout), self.layout)
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1])
        bounds = distinct(cuts, ends[ends <= done])
        begin, length = bounds[:-1], np.diff(bounds)
        doc, seq = np.searchsorted(ends, begin, "right"), np.searchsorted(cuts, begin, "right") - 1
        doc_begin = np.append(0, ends[:-1])
        packed = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
        out = pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (names[doc], begin - doc_begin[doc] + starts[doc], length, totals[doc], seq + self.sequence,
                                   begin - cuts[seq])] + [packed], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += len(cuts) - 1
        rest = [(int(names[i]), int(starts[i] + max(0, done - doc_begin[i])), int(totals[i]), ids[4 * max(done, int(doc_begin[i])):4 * int(ends[i])],
                 sentences[(sentences > max(done, doc_begin[i])) & (sentences <= ends[i])] - max(done, doc_begin[i]))
                for i in np.flatnonzero(ends > done)]
        self.clear()
        for r in rest:
            self.add(*r)
        return out if len(begin) else None


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizer_path: str, layout: Layout = Layout(), remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Pieces of documents with their place in a sequence, as ``PIECES``.

    ``start`` counts the ids of the same document before the piece, ``offset``
    those of the same sequence; ``ids`` holds little-endian 32-bit numbers. Null
    and empty texts give the end id alone. Documents keep the order they have in
    ``docs``; repeated rows are packed each for itself. A Python worker keeps the ids
    of up to ``remembered`` words, about 200 bytes each.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        stream = Stream(layout, (context.partitionId() if context else 0) << PARTITION_BITS)
        for batch in batches:
            found = tokenized(batch["text"].to_pylist(), tokenizer_path, layout, remembered)
            for doc_id, (ids, sentences) in zip(batch["doc_id"].to_pylist(), found, strict=True):
                stream.add(doc_id, 0, len(ids) // 4, ids, sentences)
                if stream.size >= BUFFERED_IDS and (out := stream.pack(last=False)):
                    yield out
        if out := stream.pack(last=True):
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level byte-pair tokenizer in a folder of tokenizer files."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences, with a checksum in place of each piece's ids."""
    pieces = pack(read_table(spark, folder, "documents"), word_tokenizer(tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
