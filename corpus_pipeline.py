"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as
Parquet, so that a failed run can go on after the last finished stage. Documents
without text or words fail the quality rules; repeated rows are near duplicates of
each other; an empty table gives no sequences:

quality rules -> toxicity -> near duplicates -> repeated passages -> packing
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import compression, packing, repeats, similar, toxicity
from canopy.plans.storage import path_exists
from canopy.session import run_folder
from canopy.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not compress like prose."""
    return compression.keep_good(docs)


def toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled ones among them."""
    return toxicity.keep_clean(docs, toxicity.learn(docs, read_table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds as well."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences.

    Python workers live on after the stages before, so they get to remember fewer words.
    """
    return packing.pack(docs, packing.word_tokenizer(), remembered=200_000)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_texts),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed pieces.

    ``place`` is the folder for the results of the stages, a new one by default. Run
    again with the ``place`` of a run that failed, it goes on after the last stage
    that was finished; what an unfinished stage left behind is not read.
    """
    docs, place = read_table(spark, folder, "documents"), place or run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        attempts = (f"{place}/{number}-{attempt}" for attempt in count())
        out = next(a for a in attempts if path_exists(spark, f"{a}/_SUCCESS") or not path_exists(spark, a))
        if not path_exists(spark, out):
            stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
