"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the subsequences of three letters that they
share, each discounted by how far it is stretched. An insult with letters put
between its own, or written with gaps, keeps most of its subsequences and so
stays close to the plain word.

Training reads a bounded sample of labelled documents, cut into sentences. Words
that toxic sentences hold and clean ones hardly ever are to blame for the label, if
they and their related forms explain several documents. They and the clean words closest to them are the Nyström
landmarks and examples of a linear machine. Its kernel expansion over the landmarks is then
summed up into one weight per subsequence, so that a word is scored without
comparing it to any landmark. A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.language import code_points, held_out
from canopy.sources.tables import read_table

LETTERS = 40                 # 0 nothing, 1-26 plain Latin letters, 27-39 all other letters by hash
DECAY = 0.5                  # discount per letter that a subsequence skips
WINDOW = 16                  # longer words are read in overlapping windows of this many letters
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S(?!\S)){2,}")   # a word written letter by letter
REMEMBERED_WORDS = 200_000
SLICE = 256                  # texts whose words are held at once
TOGETHER = 1000              # words or windows of one length that are normalised at once
SENTENCE = r"[.!?\n]+"


@dataclass(frozen=True)
class Training:
    """Bounds of the labelled sample and settings of the machine."""

    documents_per_label: int = 3000
    toxic_words: int = 1000       # candidates
    alike: float = 0.6            # least kernel between two forms of one toxic word
    least_documents: int = 5      # toxic ones that only the forms of one word explain
    least_share: float = 0.25     # of the documents that hold the most widespread toxic word
    clean_words: int = 40_000
    hard_words: int = 4000        # clean words closest to toxic ones, as counterexamples
    landmarks: int = 200          # of them, besides the toxic words
    inserted: str = "xeo"         # toxic words also count with one of these letters put in
    rounds: int = 5
    penalty: float = 100.0
    clean_weight: float = 4.0     # a clean word taken for toxic costs so many times the reverse
    doubt: float = 0.7            # a word is toxic if its decision exceeds this; toxic examples lie at 1 and above


@dataclass(frozen=True, eq=False)
class Machine:
    """Weight of each subsequence of three letters, and the offset of the decision."""

    weights: np.ndarray
    offset: float


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Letter class of each code point; other signs are nothing."""
    table = np.zeros(0x110000, np.uint8)
    for i in range(0x3000):
        base = chr(i).lower()[:1]
        base = LOOKALIKES.get(base, base)
        if "a" <= base <= "z":
            table[i] = ord(base) - 96
        elif base.isalpha():
            table[i] = 27 + ord(base) % 13
    table[0x3000:0xE000] = 27 + np.arange(0x3000, 0xE000) % 13
    return table


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words as letter classes, grouped by length: (indexes of the words, their windows as rows)."""
    points = code_points("\n".join(words) + "\n")
    letters = letter_table()[points]
    owner = np.cumsum(points == 10) - (points == 10)
    kept = letters > 0
    letters, owner = letters[kept], owner[kept]
    size = np.bincount(owner, minlength=len(words))
    start = np.cumsum(size) - size
    for n in range(3, WINDOW):
        found = np.flatnonzero(size == n)
        if len(found):
            yield found, letters[start[found, None] + np.arange(n)]
    for i in np.flatnonzero(size >= WINDOW):
        steps = np.append(np.arange(0, size[i] - WINDOW, WINDOW // 2), size[i] - WINDOW)
        for k in range(0, len(steps), 1000):
            part = steps[k:k + 1000]
            yield np.full(len(part), i), letters[start[i] + part[:, None] + np.arange(WINDOW)]


@lru_cache(maxsize=None)
def triples(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of every subsequence of three among ``n`` letters, and its discount."""
    places = np.array(list(combinations(range(n), 3)), np.int64)
    return places.T, (DECAY ** (places[:, 2] - places[:, 0] - 2)).astype(np.float32)


def subsequences(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's subsequences, and their discounts."""
    (i, j, k), weight = triples(rows.shape[1])
    wide = rows.astype(np.int32)
    return (wide[:, i] * LETTERS + wide[:, j]) * LETTERS + wide[:, k], weight


def norms(rows: np.ndarray) -> np.ndarray:
    """Square root of each word's kernel with itself, by dynamic programming over pairs of prefixes."""
    count, n = rows.shape
    same = rows.T[:, None] == rows.T[None]
    before = np.ones((n + 1, n + 1, count), np.float32)
    for _ in range(2):
        run, here = same * before[:n, :n], np.zeros((n + 1, n + 1, count), np.float32)
        for b in range(1, n):
            run[:, b] += DECAY * run[:, b - 1]
        for a in range(n):
            here[a + 1, 1:] = DECAY * here[a, 1:] + run[a]
        before = here
    return np.sqrt(sum((same * before[:n, :n]).reshape(n * n, count)) + 1e-12)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel of every word (row) with every landmark (column)."""
    dense = np.zeros((len(landmarks), LETTERS ** 3), np.float32)
    for which, rows in by_length(landmarks):
        found, weight = subsequences(rows)
        np.add.at(dense, (np.repeat(which, found.shape[1]), found.ravel()), np.tile(weight, len(which)))
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    columns, out = np.ascontiguousarray(dense.T), np.zeros((len(words), len(landmarks)), np.float32)
    for which, rows in by_length(words):
        for k in range(0, len(which), 256):
            found, weight = subsequences(rows[k:k + 256])
            likeness = np.einsum("t,btm->bm", weight, columns[found]) / norms(rows[k:k + 256])[:, None]
            np.maximum.at(out, which[k:k + 256], likeness)
    return out


def words_of(text: str) -> set[str]:
    """Distinct words of a text in lower case, and those written letter by letter."""
    text = text.lower()
    return {*text.split(), *("".join(s.split()) for s in SPACED.findall(text))}


def blamed(documents: dict[str, set[int]], settings: Training = Training()) -> list[str]:
    """The toxic words among candidates, given which toxic documents hold each.

    Forms of one word, alike by the kernel, count together: a rare insult with many
    endings is found by the documents of all its forms. A family is taken if it occurs
    in ``least_documents`` that hold no word taken before, however many toxic documents
    there are; words that merely recur next to an insult, as in copies of one text,
    explain nothing more. A word as widespread as ``least_share`` of the most widespread
    one is taken as well.
    """
    words = sorted(documents, key=lambda w: (-len(documents[w]), w))
    alike = [np.flatnonzero(row) for k in range(0, len(words), 200) for row in kernel(words, words[k:k + 200]).T >= settings.alike]
    held = [documents[w].union(*(documents[words[j]] for j in forms)) for w, forms in zip(words, alike, strict=True)]
    chosen, explained = set(), set()
    for i in sorted(range(len(words)), key=lambda i: -len(held[i])):
        if len(held[i] - explained) >= settings.least_documents:
            chosen.update([words[i], *(words[j] for j in alike[i])])
        elif len(documents[words[i]]) >= max(2, settings.least_share * len(documents[words[0]])):
            chosen.add(words[i])
        else:
            continue
        explained |= held[i]
    return sorted(chosen)


def train(toxic: list[str], clean: list[str], settings: Training = Training()) -> Machine:
    """Fit the machine to toxic words against clean ones; without toxic words nothing is toxic."""
    if not toxic or not clean:
        return Machine(np.zeros(LETTERS ** 3, np.float32), -1.0)
    order = np.argsort(-kernel(clean, toxic), axis=0, kind="stable")    # per toxic word its closest clean ones
    hard = dict.fromkeys(order[:settings.hard_words // len(toxic) + 1].ravel().tolist())
    landmarks = dict.fromkeys([*toxic, *(clean[i] for i in list(hard)[:settings.landmarks])])
    examples = [*toxic, *(w[:i] + c + w[i:] for w in toxic for i in range(2, len(w) - 1) for c in settings.inserted)]
    for _ in range(settings.rounds):     # clean words that the machine takes for toxic join the examples
        machine = fit(list(landmarks), examples, [clean[i] for i in hard], settings)
        values = decisions(clean, machine)
        missed = [i for i in np.argsort(-values, kind="stable")[:settings.hard_words].tolist() if values[i] > -0.5 and i not in hard]
        if not missed:
            break
        hard.update(dict.fromkeys(missed))
        landmarks.update(dict.fromkeys(clean[i] for i in missed[:settings.landmarks // 4]))
    return Machine(machine.weights, machine.offset - settings.doubt)


def fit(landmarks: list[str], toxic: list[str], clean: list[str], settings: Training) -> Machine:
    """A linear machine on Nyström features, its expansion summed up per subsequence."""
    among = kernel(landmarks, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    good = values > 1e-4 * values[-1]
    mapping = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([kernel([*toxic, *clean], landmarks) @ mapping, np.ones(len(toxic) + len(clean))])
    y = np.where(np.arange(len(x)) < len(toxic), 1.0, -1.0)
    importance = settings.penalty * np.where(y > 0, 1.0, settings.clean_weight)
    ridge, w = np.diag([1.0] * mapping.shape[1] + [1e-6]), np.zeros(x.shape[1])
    for _ in range(60):     # Newton's method on the squared hinge loss
        active = y * (x @ w) < 1
        weighted = x[active] * importance[active, None]
        new = np.linalg.solve(ridge + weighted.T @ x[active], weighted.T @ y[active])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    weights = np.zeros(LETTERS ** 3)
    for which, rows in by_length(landmarks):
        found, weight = subsequences(rows)
        share = (mapping @ w[:-1])[which] / norms(rows)
        np.add.at(weights, found.ravel(), (share[:, None] * weight).ravel())
    return Machine(weights.astype(np.float32), float(w[-1]))


def decisions(words: list[str], machine: Machine) -> np.ndarray:
    """The machine's decision per word; words of under three letters get the offset."""
    out, near = np.full(len(words), min(machine.offset, -1.0)), defaultdict(list)
    for which, rows in by_length(words):
        out[which] = machine.offset
        step = max(1, 400_000 // max(1, len(triples(rows.shape[1])[1])))
        for k in range(0, len(which), step):
            found, weight = subsequences(rows[k:k + step])
            likeness = machine.weights[found] @ weight
            above = np.flatnonzero(likeness > 0)
            near[rows.shape[1]].append((which[k:k + step][above], rows[k:k + step][above], likeness[above]))
    for parts in near.values():     # long words come one by one, but are normalised together
        which, rows, likeness = map(np.concatenate, zip(*parts, strict=True))
        for k in range(0, len(which), TOGETHER):
            value = (likeness[k:k + TOGETHER] / norms(rows[k:k + TOGETHER])).astype(np.float64)
            np.maximum.at(out, which[k:k + TOGETHER], machine.offset + value)
    return out


def labelled_words(docs: DataFrame, labels: DataFrame, settings: Training = Training()) -> DataFrame:
    """Words of a bounded, repeatable sample of the labelled documents.

    Those that occur almost only in toxic sampled sentences come with these documents, in
    ``toxic``; of the others a fixed number of the most frequent, with null. Both are
    taken from the same counts in one query, so that the texts are read once.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.documents_per_label).unionAll(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.documents_per_label))
    sentences = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", F.explode(F.split(F.lower("text"), SENTENCE)).alias("sentence"))
    words = (sentences.select("doc_id", "toxic", F.explode(F.split("sentence", r"[^\p{L}]+")).alias("word"))
             .where(F.length("word").between(3, 40)).distinct())
    counted = words.groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.collect_set(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("toxic"))
    toxic = counted.where(F.size("toxic") >= F.greatest(F.lit(2), 20 * F.col("clean"))).orderBy(F.size("toxic").desc(), "word").limit(settings.toxic_words)
    clean = counted.where(20 * F.col("clean") > F.size("toxic")).orderBy(F.desc("clean"), "word").limit(settings.clean_words)
    return toxic.select("word", "toxic").unionAll(clean.select("word", F.lit(None)))


def learn(docs: DataFrame, labels: DataFrame, settings: Training = Training()) -> Machine:
    """Train on ``labelled_words``; only these reach the driver."""
    words = labelled_words(docs, labels, settings).collect()
    return train(blamed({r.word: set(r.toxic) for r in words if r.toxic}, settings), sorted(r.word for r in words if not r.toxic), settings)


def toxicity(text: Column, machine: Machine) -> Column:
    """Score of a text column from 0 to 1; 0.5 and more is toxic.

    Null and empty texts, and texts without letters, get a low score.
    """
    shared = SparkSession.active().sparkContext.broadcast((machine.weights, machine.offset))

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, known = Machine(*shared.value), {}
        for texts in batches:
            worst = np.empty(len(texts))
            for k in range(0, len(texts), SLICE):
                found = [words_of(t) if t else set() for t in texts[k:k + SLICE]]
                new = list(set().union(*found).difference(known))
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known.clear()
                    new = list(set().union(*found))
                known.update(zip(new, decisions(new, own).tolist(), strict=True))
                worst[k:k + SLICE] = [max(map(known.__getitem__, words), default=-1.0) for words in found]
            yield pd.Series(1 / (1 + np.exp(-4 * worst)))

    return scores(text)


def document_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """Score and verdict of every document."""
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_clean(docs: DataFrame, machine: Machine) -> DataFrame:
    """The documents that are not toxic, with their columns unchanged."""
    return docs.where(toxicity(F.col("text"), machine) < 0.5)


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return document_toxicity(docs, learn(docs, read_table(spark, folder, "labels").where(~held_out(5, 0))))
