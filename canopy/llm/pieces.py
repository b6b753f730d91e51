"""SentencePiece encoding and decoding of byte-pair models, by backtracking.

A merge-type model joins neighbouring pieces, best score first, until none can be
joined. The same result is found here from left to right: take the longest piece
that starts at the current place (one Aho-Corasick pass finds all of them), check
that merging the previous and the new piece again would leave both as they are,
and fall back to shorter pieces, or to the piece before, where it would not. A
bit per place remembers from where no valid rest was found.

Pieces never reach across the start of a word, so words are encoded once and
remembered, up to a bound.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.tables import read_table

SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6   # kinds of pieces in a model file
REMEMBERED_WORDS = 1_500_000


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        else:
            size, at = number(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


class PieceModel:
    """A byte-pair model with byte fallback, read from a SentencePiece model file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            parts = list(fields(f.read()))
        self.pieces, self.scores, self.bytes = {}, {}, {}
        self.raw = []            # bytes that each id decodes to
        for number, value in parts:
            if number != 1:
                continue
            piece = dict(fields(value))
            text, kind, i = piece[1].decode(), piece.get(3, NORMAL), len(self.raw)
            self.raw.append(text.replace(SPACE, " ").encode() if kind in (NORMAL, USER_DEFINED) else b"")
            if kind == BYTE:
                self.bytes[int(text[3:5], 16)] = i
                self.raw[-1] = bytes([int(text[3:5], 16)])
            elif kind in (NORMAL, USER_DEFINED):
                self.pieces[text] = i
                self.scores[text] = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
        rules = dict(fields(next(v for n, v in parts if n == 3)))
        if rules.get(2) or rules.get(4, 1) or any(p.lstrip(SPACE).count(SPACE) for p in self.pieces):
            raise ValueError("only models that keep the text as it is and join no words are supported")
        self.prefix = SPACE if rules.get(3, 1) else ""
        # Text is cut where no piece can join it: before space marks, and between a letter and a sign that follows a letter in no piece.
        letter, sign = r"[^\W\d_]", rf"(?:[^\w{SPACE}]|[\d_])"
        joined = {c for p in self.pieces for c in re.findall(f"{letter}({sign})", p)}
        rest = f"{letter}*(?:[{re.escape(''.join(sorted(joined)))}][^{SPACE}]*)?" if joined else f"{letter}*"
        self.words = re.compile(f"{SPACE}+{sign}*{rest}|{sign}+{rest}|{letter}{rest}")
        self.matcher = ahocorasick.Automaton()
        for text in self.pieces:
            if self.merged(text) == [text]:
                self.matcher.add_word(text, len(text))
        self.matcher.make_automaton()
        self.compatible = lru_cache(maxsize=200_000)(lambda a, b: self.merged(a + b) == [a, b])
        self.known: dict[str, tuple[int, str, bytes]] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best-scored pair first, the leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -1e30), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -1e30:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def split(self, word: str) -> list[str]:
        """Pieces of a word by backtracking."""
        lengths: list[list[int]] = [[] for _ in word]
        for end, n in self.matcher.iter(word):
            lengths[end - n + 1].append(n)
        for at, found in enumerate(lengths):
            if not found or found[0] > 1:
                found.insert(0, 1)
        open_places = (1 << len(word) + 1) - 1
        chosen: list[tuple[str, int]] = []   # pieces with the number of shorter choices left at their place
        at, choice = 0, len(lengths[0]) - 1
        while at < len(word):
            before = chosen[-1][0] if chosen else None
            while choice >= 0:
                end = at + lengths[at][choice]
                if open_places >> end & 1 and (before is None or self.compatible(before, word[at:end])):
                    break
                choice -= 1
            if choice >= 0:
                chosen.append((word[at:end], choice))
                at = end
                choice = len(lengths[at]) - 1 if at < len(word) else 0
            else:
                open_places &= ~(1 << at)
                piece, choice = chosen.pop()
                at -= len(piece)
                choice -= 1
        return [piece for piece, _ in chosen]

    def word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in self.split(word):
            i = self.pieces.get(piece)
            ids.extend([self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")] if i is None else [i])
        return ids

    def encoded(self, text: str | None) -> list[tuple[int, str, bytes]]:
        """Per word of a text: number of ids, the ids joined by commas, and the bytes they decode to."""
        if not text:
            return []
        words = self.words.findall(self.prefix + text.replace(" ", SPACE))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            ids = self.word_ids(word)
            self.known[word] = len(ids), ",".join(map(str, ids)), self.joined(ids)
        return [self.known[w] for w in words]

    def encode(self, text: str | None) -> list[int]:
        return [int(i) for _, ids, _ in self.encoded(text) for i in ids.split(",")]

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.raw.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.text(self.joined(ids))

    def text(self, raw: bytes) -> str:
        """Decoded bytes as text, without the space that encoding puts in front."""
        return raw.removeprefix(b" " if self.prefix else b"").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load(path: str) -> PieceModel:
    return PieceModel(path)


def encode(text: Column, model_path: str) -> Column:
    """Ids of a text column as array<int>; null and empty texts give an empty array."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(load(model_path).encode)

    return ids(text)


def decode(ids: Column, model_path: str) -> Column:
    """Text of a column of ids; null counts as empty."""

    @F.pandas_udf("string")
    def texts(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: load(model_path).decode([] if x is None else list(x)))

    return texts(ids)


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids joined by commas, and of the text they decode to."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        model = load(model_path)
        rows = []
        for text in texts:
            counts, ids, raw = zip(*found, strict=True) if (found := model.encoded(text)) else ((), (), ())
            rows.append((sum(counts), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                         hashlib.sha256(model.text(b"".join(raw)).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("_d")).select("doc_id", "_d.*")


def piece_round_trip_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; ``tokenizers`` is the folder of the model file."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip(read_table(spark, folder, "documents"), path)
