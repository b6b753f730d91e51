"""Label catalogs: lookups from survey labels to catalog ids and status weights.

Catalogs are small fixed dimensions. Each lookup is reduced to one row per
(catalog, label key) before it is joined, and joined through a size-checked
broadcast so the large survey side is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.text import norm_label
from canopy.operators.dimension import bounded_broadcast


def catalog_names(catalog_entries: DataFrame, languages: tuple[str, ...] = ("es", "en")) -> DataFrame:
    """One row per (catalog, entry, name key) for the chosen languages."""
    names = [F.col(f"name_{lang}") for lang in languages]
    return (catalog_entries
            .select("catalog", "id", "dead_value", "alive_value",
                    F.explode(F.array(*[norm_label(n) for n in names])).alias("label_key"))
            .filter(F.col("label_key").isNotNull()))


def label_lookup(catalog_entries: DataFrame, languages: tuple[str, ...] = ("es", "en")) -> DataFrame:
    """(catalog, label_key) -> smallest matching id, with that entry's weights."""
    names = catalog_names(catalog_entries, languages)
    best = names.groupBy("catalog", "label_key").agg(
        F.min_by(F.struct("id", "dead_value", "alive_value"), F.col("id")).alias("e"))
    return best.select("catalog", "label_key", F.col("e.id").alias("id"),
                       F.col("e.dead_value").alias("dead_value"), F.col("e.alive_value").alias("alive_value"))


def status_weights(catalog_entries: DataFrame) -> DataFrame:
    """Status label key -> (dead, alive) weights; the smallest matching id wins."""
    look = label_lookup(catalog_entries.filter(F.col("catalog") == "status"))
    return bounded_broadcast(look.select(
        F.col("label_key").alias("_status_key"),
        F.coalesce(F.col("dead_value"), F.lit(0)).alias("_dead"),
        F.coalesce(F.col("alive_value"), F.lit(0)).alias("_alive")))


def with_dead_alive(df: DataFrame, catalog_entries: DataFrame, status_col: str = "status") -> DataFrame:
    """Add ``dead_tree`` and ``alive_tree`` from the status catalog; unknown status gives 0, 0."""
    w = status_weights(catalog_entries)
    out = df.withColumn("_status_key", norm_label(status_col)).join(w, "_status_key", "left")
    return (out.withColumn("dead_tree", F.coalesce(F.col("_dead"), F.lit(0)).cast("int"))
            .withColumn("alive_tree", F.coalesce(F.col("_alive"), F.lit(0)).cast("int"))
            .drop("_status_key", "_dead", "_alive"))


def with_label_ids(df: DataFrame, catalog_entries: DataFrame, columns: list[str],
                   language_col: str | None = None) -> DataFrame:
    """Add ``<col>_id`` for each label column, matched trimmed and case-blind.

    With ``language_col`` (values 'en' or 'es') a row matches only names of its
    language; otherwise either language matches. The smallest id wins.
    """
    if language_col is None:
        look = label_lookup(catalog_entries).withColumn("_lang", F.lit(None).cast("string"))
    else:
        look = (label_lookup(catalog_entries, ("es",)).withColumn("_lang", F.lit("es"))
                .unionByName(label_lookup(catalog_entries, ("en",)).withColumn("_lang", F.lit("en"))))
    look = bounded_broadcast(look.select("catalog", "label_key", "_lang", "id"))
    out = df
    for c in columns:
        side = look.filter(F.col("catalog") == c).select(
            F.col("label_key").alias(f"_k_{c}"), F.col("_lang").alias(f"_l_{c}"), F.col("id").alias(f"{c}_id"))
        cond = norm_label(F.col(c)) == F.col(f"_k_{c}")
        if language_col is not None:
            cond = cond & (F.col(language_col) == F.col(f"_l_{c}"))
        out = out.join(side, cond, "left").drop(f"_k_{c}", f"_l_{c}")
    return out
