"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of
labelled text. A new text is parsed against it from left to right into the
longest phrases that the sample contains. Few phrases mean that the text is made
of what the language is made of: phrases times log2(sample length) over text
length estimates the cross-entropy in bits per character, and the language with
the least wins.

The sample is bounded by ``Sampling``; predictions read whole texts. Texts are
cut into blocks of ``BLOCK`` symbols and all blocks of an Arrow batch advance
through the automaton together, one symbol at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.sources.tables import read_table

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
BLOCK = 256
LANES = 16384           # blocks that advance together, so that their states stay in cache
SYMBOL_CLASSES = 64     # 0 end of text, 1 any symbol rare in the samples, 2 not a letter


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numbers such as ½ or Ⅷ are none."""
    return any(c.group().isalpha() for c in LETTER.finditer(text))


@dataclass(frozen=True)
class Sampling:
    """Bound of the labelled text an automaton is built from, per language."""

    documents: int = 200
    chars_each: int = 300


@dataclass(frozen=True)
class Samples:
    """Sample text per language, in order of language."""

    languages: tuple[str, ...]
    texts: tuple[str, ...]


def sample_languages(docs: DataFrame, sampling: Sampling = Sampling(), text: str = "text", language: str = "lang") -> Samples:
    """Draw the bounded sample: per language the documents with the smallest text hashes.

    Rows without text or language are left out. Each document gives one passage
    that starts at a place drawn from its hash. Only the sample reaches the driver.
    """
    hashed = (docs.where(F.col(language).isNotNull() & (F.length(text) > 0))
              .select(F.col(language).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h")))
    order = Window.partitionBy("lang").orderBy("h", "text")
    start = F.pmod("h", F.greatest(F.length("text") - sampling.chars_each, F.lit(0)) + 1).cast("int") + 1
    chosen = (hashed.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sampling.documents)
              .select("lang", "n", F.substr("text", start, F.lit(sampling.chars_each)).alias("text")))
    rows = sorted(chosen.collect())
    languages = tuple(sorted({r.lang for r in rows}))
    return Samples(languages, tuple("\n".join(r.text for r in rows if r.lang == lang) for lang in languages))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Alphabet:
    """Maps text to symbol classes: frequent letters one by one, all else by kind."""

    def __init__(self, texts: tuple[str, ...]):
        counts = Counter("".join(texts).lower())
        letters = sorted((c for c in counts if c.isalpha()), key=lambda c: (-counts[c], c))
        self.table = np.full(0x110000, 2, np.uint8)
        self.table[[i for i in range(0x3000) if chr(i).isalpha()]] = 1
        self.table[0x3000:0xE000] = 1
        for k, c in enumerate(letters[:SYMBOL_CLASSES - 3]):
            self.table[ord(c)] = k + 3

    def symbols(self, text: str) -> np.ndarray:
        """Classes of a text in lower case, runs of other than letters as one."""
        found = self.table[code_points(text.lower())]
        return found[(found != 2) | (np.append(found[1:], 0) != 2)]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``; state 0 is the start."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] > length[p] + 1:  # q also ends longer substrings that c does not extend
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return steps


class Parser:
    """Counts the phrases of texts against the automaton of one sample."""

    def __init__(self, symbols: np.ndarray):
        steps = suffix_automaton(symbols.tolist())
        # A step is the next state times SYMBOL_CLASSES, negative where a new phrase starts.
        table = np.zeros((len(steps), SYMBOL_CLASSES), np.int32)
        for c, state in steps[0].items():
            table[:, c] = -state * SYMBOL_CLASSES
        fresh = np.setdiff1d(np.arange(1, SYMBOL_CLASSES), list(steps[0]))
        for state, following in enumerate(steps):
            for c, then in following.items():
                table[state, c] = then * SYMBOL_CLASSES
        table[0] = -np.abs(table[0])
        # Symbols that the sample lacks are phrases of their own and lead back to the start,
        # which is written as a state of its own so that it can carry a sign.
        self.start = len(steps) * SYMBOL_CLASSES
        table = np.vstack([table, table[:1]])
        table[:, fresh] = -self.start
        table[:, 0] = self.start
        self.table = table.ravel()
        self.bits = np.log2(len(symbols) + 2)

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Number of phrases of each column of ``blocks``."""
        state = np.full(blocks.shape[1], self.start, np.int32)
        count = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            step = self.table[state + row]
            count += step < 0
            np.abs(step, out=state)
        return count


@lru_cache(maxsize=2)
def parsers(samples: Samples) -> tuple[Alphabet, list[Parser]]:
    alphabet = Alphabet(samples.texts)
    return alphabet, [Parser(alphabet.symbols(t)) for t in samples.texts]


def cross_entropies(texts: list[str], samples: Samples) -> np.ndarray:
    """Bits per symbol of each text (row) under each language (column)."""
    alphabet, by_language = parsers(samples)
    symbols = [alphabet.symbols(t) for t in texts]
    sizes = np.array([len(s) for s in symbols])
    per_text = -(-sizes // BLOCK)
    flat = np.zeros(int(per_text.sum()) * BLOCK, np.uint8)
    starts = (np.cumsum(per_text) - per_text) * BLOCK
    for s, at in zip(symbols, starts, strict=True):
        flat[at:at + len(s)] = s
    blocks = flat.reshape(-1, BLOCK)
    owner = np.repeat(np.arange(len(texts)), per_text)
    bits = np.empty((len(texts), len(by_language)))
    for k, parser in enumerate(by_language):
        counts = [parser.phrases(np.ascontiguousarray(blocks[i:i + LANES].T)) for i in range(0, len(blocks), LANES)]
        total = np.bincount(owner, np.concatenate(counts) if counts else None, len(texts))
        bits[:, k] = total * parser.bits / np.maximum(sizes, 1)
    return bits


def language(text: Column, samples: Samples) -> Column:
    """Struct(lang_pred, score, bits) for a text column.

    ``lang_pred`` is the language with the least cross-entropy, the first by name
    among equals; it is ``und`` for null texts, texts without a letter and when
    nothing was learned. ``score`` is the lead over the runner-up, from 0 to 1.
    """

    @F.pandas_udf("lang_pred string, score double, bits double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "bits": np.nan}, index=range(len(series)))
            known = [i for i, t in enumerate(series) if t and has_letter(t)]
            if known and samples.languages:
                bits = cross_entropies([series.iat[i] for i in known], samples)
                best = np.sort(bits, axis=1)
                lead = 1 - best[:, 0] / best[:, 1] if bits.shape[1] > 1 else np.ones(len(known))
                out.loc[known, "lang_pred"] = np.array(samples.languages, object)[bits.argmin(axis=1)]
                out.loc[known, "score"] = lead
                out.loc[known, "bits"] = best[:, 0]
            yield out

    return predicted(text)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id, as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def document_language(docs: DataFrame, samples: Samples) -> DataFrame:
    """Predicted language of every document."""
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), language(F.col("text"), samples).alias("_l")).select(
        "doc_id", "held_out", "_l.*")


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return document_language(docs, sample_languages(docs.where(~held_out(4, 2))))
