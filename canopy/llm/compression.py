"""Quality rules on repetition and compressibility of whole texts.

Natural prose compresses by a predictable factor that depends on its length.
Text far below that band repeats itself (templates, tables, spam), text far
above it carries no language (keys, encoded data). A document is judged twice:
as a whole, and by its fixed chunks, so that a bad half cannot hide behind a
good one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

# (least bytes, least ratio, greatest ratio) of compressed to plain size of prose
# at zstandard level 3. Shorter texts than the first entry are not judged.
BANDS = ((256, 0.48, 0.90), (512, 0.47, 0.80), (1024, 0.45, 0.72), (2048, 0.43, 0.70), (4096, 0.41, 0.70),
         (8192, 0.39, 0.70), (16384, 0.375, 0.70), (32768, 0.36, 0.70), (65536, 0.34, 0.70))


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; the defaults suit prose of web pages."""

    least_words: int = 50
    most_repeated_percent: int = 50
    chunk_bytes: int = 2048
    most_bad_chunks: float = 0.5
    bands: tuple[tuple[int, float, float], ...] = BANDS


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "kept boolean, ratio double, bad_chunks double")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    again = np.fromiter(map(seen.__getitem__, windows), np.int64, len(windows)) > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= again
    return int(covered.sum())


def outside_band(size: int, packed: int, rules: Rules) -> bool:
    """Whether a text of ``size`` bytes that packs into ``packed`` bytes is unlike prose of its length."""
    fitting = [b for b in rules.bands if size >= b[0]]
    return bool(fitting) and not fitting[-1][1] <= packed / size <= fitting[-1][2]


def measure(text: str | None, compressor: zstandard.ZstdCompressor, rules: Rules) -> tuple:
    """All columns of ``RESULT`` for one text; null counts as a text without words."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = n < rules.least_words or 100 * repeated > rules.most_repeated_percent * n
    packed = len(compressor.compress(data)) if data else 0
    chunks = [data[i:i + rules.chunk_bytes] for i in range(0, len(data) - rules.chunk_bytes + 1, rules.chunk_bytes)]
    bad = sum(outside_band(len(c), len(compressor.compress(c)), rules) for c in chunks) / max(1, len(chunks))
    kept = not failed and not outside_band(len(data), packed, rules) and bad <= rules.most_bad_chunks
    spaces = len(data) - len(data.translate(None, WHITE_SPACE))
    return (n, len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed, kept, packed / len(data) if data else None, bad)


def quality(text: Column, rules: Rules = Rules()) -> Column:
    """Struct of counts and verdicts (``RESULT``) for a text column.

    Null, empty and very short texts fail the word rule. Each row is judged by
    itself, so repeated rows get equal results.
    """

    @F.pandas_udf(RESULT)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        names = [c.split()[0] for c in RESULT.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(t, compressor, rules) for t in texts], columns=names)

    return measured(text)


def document_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per document: its id and the columns of ``RESULT``."""
    return docs.select("doc_id", quality(F.col("text"), rules).alias("_q")).select("doc_id", "_q.*")


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return docs.where(quality(F.col("text"), rules)["kept"])


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return document_quality(read_table(spark, folder, "documents"))
