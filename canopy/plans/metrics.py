"""Inventory metrics: survival, size and timber volume per contract and year.

The per-contract statistics are algebraic aggregates (sums, means, sample
standard deviations, counts), so Spark computes them with a partial aggregate
on each map task before a shuffle of one row per (task, contract, year). A
contract holding a large share of the trees therefore costs no more than any
other. Metrics-history jobs (current rows, fusing, ages) work on the much
smaller ``metric_history`` table and pick newest rows with ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.dates import age_label, age_months
from canopy.functions.domain import survival_fraction
from canopy.functions.numbers import round_half_even
from canopy.functions.text import clean_text, non_blank, norm_code, norm_label, strip
from canopy.operators.latest import (current_contracts, current_survival_rows, latest_rows, metric_ordering,
                                     newest_metrics, with_code)
from canopy.plans.survey import survey_trees
from canopy.session import run_folder, stored
from canopy.sources.tables import Tables

R2 = round_half_even
NEW_LOAD = 2 ** 62          # rows just computed come after every numbered load


def contract_metrics_from_trees(trees: DataFrame, filter_valid: bool = False) -> DataFrame:
    """Per (contract, year) survival, mortality, size and Doyle statistics of typed tree rows.

    With ``filter_valid`` rows lacking DBH, total height or Doyle are dropped
    first (this inflates survival, so it is off by default).
    """
    if filter_valid:
        trees = trees.filter(F.col("dbh_in").isNotNull() & F.col("tht_ft").isNotNull() & F.col("doyle_bf").isNotNull())
    g = trees.groupBy("contract_code", "inventory_year").agg(
        F.sum("alive_tree").alias("_alive"), F.sum("dead_tree").alias("_dead"),
        F.avg("dbh_in").alias("dbh_mean"), F.stddev_samp("dbh_in").alias("dbh_std"),
        F.avg("tht_ft").alias("tht_mean"), F.stddev_samp("tht_ft").alias("tht_std"),
        F.avg("merch_ht_ft").alias("mht_mean"), F.stddev_samp("merch_ht_ft").alias("mht_std"),
        F.avg("doyle_bf").alias("doyle_bf_mean"), F.stddev_samp("doyle_bf").alias("doyle_bf_std"),
        F.sum("doyle_bf").alias("doyle_bf_total"), F.count_if(F.col("dbh_in") < 8).alias("small_dbh"))
    total = (F.col("_alive") + F.col("_dead")).cast("bigint")

    def pct(x):
        return F.when(total > 0, R2(F.col(x) / total * 100))

    return g.select(
        "contract_code", F.col("inventory_year").cast("int").alias("inventory_year"), total.alias("total_trees"),
        pct("_alive").alias("survival"), pct("_dead").alias("mortality"),
        *[R2(c).alias(c) for c in ("dbh_mean", "dbh_std", "tht_mean", "tht_std", "mht_mean", "mht_std",
                                   "doyle_bf_mean", "doyle_bf_std")],
        R2(F.coalesce("doyle_bf_total", F.lit(0.0))).alias("doyle_bf_total"),
        F.col("small_dbh").cast("bigint").alias("small_dbh"))


def contract_metrics(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Survival, mortality, size and timber volume per contract and inventory year."""
    return contract_metrics_from_trees(survey_trees(tree_records, catalog_entries))


def sampling_audit(tree_records: DataFrame, catalog_entries: DataFrame, contract_loads: DataFrame) -> DataFrame:
    """Per contract: dead, alive and sampled trees against contracted trees."""
    trees = survey_trees(tree_records, catalog_entries)
    per = trees.groupBy("contract_code").agg(
        F.sum("dead_tree").cast("bigint").alias("dead"), F.sum("alive_tree").cast("bigint").alias("alive"),
        F.count_if(non_blank("tree_number")).alias("sampled"))
    cur = current_contracts(contract_loads).select("contract_code", "trees_contract")
    j = per.join(cur, "contract_code", "inner")

    def share(num, den):
        d = F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(1)).otherwise(den)
        return round_half_even(num / d * 100, 1)

    return j.select("contract_code", "dead", "alive", "sampled",
                    share(F.col("sampled"), F.col("trees_contract")).alias("pct_sampled"),
                    share(F.col("dead"), F.col("sampled")).alias("pct_dead"),
                    share(F.col("alive"), F.col("sampled")).alias("pct_alive"),
                    (F.col("trees_contract") - F.col("alive")).cast("bigint").alias("remaining"))


def contract_volume_summary(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Tree count, mean diameter and total Doyle volume per contract over all years."""
    trees = survey_trees(tree_records, catalog_entries)
    return trees.groupBy("contract_code").agg(
        F.count(F.lit(1)).alias("trees"), R2(F.avg("dbh_in")).alias("dbh_mean"),
        R2(F.coalesce(F.sum("doyle_bf"), F.lit(0.0))).alias("volume_total"))


def fuse_duplicate_rows(metric_history: DataFrame) -> DataFrame:
    """Fuse metrics rows of one (contract, year, date): each column's first usable value by load order."""
    df = with_code(metric_history)
    keys = ["contract_code", "inventory_year", "inventory_date"]
    values = [c for c in df.columns if c not in keys + ["load_seq"]]
    types = dict(df.dtypes)

    def usable(c):
        return non_blank(c) if types[c] == "string" else F.col(c).isNotNull()

    fused = df.groupBy(*keys).agg(*[F.min_by(F.col(c), F.when(usable(c), F.col("load_seq"))).alias(c) for c in values],
                                  F.min("load_seq").alias("load_seq"))
    pkid = F.concat(F.col("contract_code"), F.lit(" "), F.coalesce(F.col("inventory_year").cast("string"), F.lit("")))
    progress = F.when(F.col("total_trees").isNotNull() & F.col("survival").isNotNull(), F.lit("OK")).otherwise(F.lit("error"))
    return fused.withColumn("pkid", pkid).withColumn("progress", progress)


def latest_per_key(contract_loads: DataFrame) -> DataFrame:
    """Newest load per contract, with the number of distinct loads seen."""
    df = with_code(contract_loads).filter(F.col("contract_code").isNotNull())
    loads = df.distinct().groupBy("contract_code").agg(F.count(F.lit(1)).alias("loads"))
    return current_contracts(contract_loads).join(loads, "contract_code")


def current_metrics(metric_history: DataFrame, contract_loads: DataFrame) -> DataFrame:
    """Metrics ranked newest first per contract, with status, plus an empty row for contracts without metrics."""
    from canopy.operators.ranking import numbered_within_groups
    df = with_code(metric_history).filter(F.col("contract_code").isNotNull())
    order = [F.col("inventory_year").desc_nulls_last(), F.col("inventory_date").desc_nulls_last(),
             F.col("load_seq").desc()]
    ranked = numbered_within_groups(df, ["contract_code"], order, "rn")
    status = current_contracts(contract_loads).select("contract_code", "status")
    with_status = ranked.join(status, "contract_code", "left")
    missing = status.join(df.select("contract_code").distinct(), "contract_code", "left_anti")
    empty = missing.select("contract_code", F.lit(1).alias("rn"), "status")
    return with_status.unionByName(empty, allowMissingColumns=True)


def current_survival(metric_history: DataFrame) -> DataFrame:
    """Current survival per contract from its newest metrics row, labelled with its source."""
    rows = current_survival_rows(metric_history)
    source = (F.when(norm_label("type_of_metric") == "placeholder", F.lit("Placeholder (IMC)"))
              .when(F.col("inventory_year").isNotNull(), F.concat(F.lit("Inventory "), F.col("inventory_year").cast("string")))
              .otherwise(F.lit("IMC (unspecified)")))
    return rows.select("contract_code", F.col("survival").alias("current_survival_pct"),
                       F.col("total_trees").alias("current_surviving_trees"),
                       source.alias("survival_metric_source"), "inventory_year", "inventory_date", "mortality")


def tree_age(metric_history: DataFrame, contract_loads: DataFrame) -> DataFrame:
    """Age of the trees at each metrics inventory, in months and as years and twelfths."""
    cur = current_contracts(contract_loads).select("contract_code", "planting_date")
    m = with_code(metric_history).select("load_seq", "contract_code", "inventory_date")
    j = m.join(cur, "contract_code", "inner").filter(F.col("inventory_date").isNotNull() & F.col("planting_date").isNotNull())
    months = age_months("inventory_date", "planting_date")
    return j.select("load_seq", "contract_code", round_half_even(months, 1).alias("months"), age_label(months).alias("label"))


def enrich_metrics(metric_history: DataFrame, contract_loads: DataFrame) -> DataFrame:
    """Planting year, planting date and tree age from the current contract on each metrics row."""
    cur = current_contracts(contract_loads).select("contract_code", F.col("planting_year").alias("_py"),
                                                   F.col("planting_date").alias("_pd"))
    m = with_code(metric_history).drop("planting_year", "planting_date", "tree_age", "type_of_metric")
    j = m.join(cur, "contract_code", "left")
    label = F.coalesce(age_label(age_months("inventory_date", "_pd")), F.lit("pending"))
    return j.select("*", F.col("_py").alias("planting_year"), F.col("_pd").alias("planting_date"),
                    label.alias("tree_age"), F.lit("inventory").alias("type_of_metric")).drop("_py", "_pd")


def normalize_survival(survival_archive: DataFrame) -> DataFrame:
    """Archived survival values as fractions."""
    return survival_archive.withColumn("survival_fraction", survival_fraction("survival_value"))


def inventory_metrics(tree_records: DataFrame, catalog_entries: DataFrame, contract_loads: DataFrame) -> DataFrame:
    """The whole metrics job: per contract-year metrics with cruise dates, age, keys and progress.

    One row per (contract, year, cruise date): metrics are repeated on each
    distinct cruise date of that contract-year, as the history table expects.
    """
    from canopy.functions.dates import parse_cruise_date
    # One pass of cleaning feeds both the metrics and the cruise dates; only what they read is written.
    trees = survey_trees(tree_records, catalog_entries, fill_date=True)
    trees = stored(trees.select("contract_code", "inventory_year", "cruise_date", "alive_tree", "dead_tree", "dbh_in", "tht_ft",
                                "merch_ht_ft", "doyle_bf"))
    metrics = contract_metrics_from_trees(trees)
    # Parsing a date costs more than all else here. The distinct texts are few; written first, they are parsed once each,
    # while Spark would move the filter on parsed dates below ``distinct`` and so parse the text of every tree.
    texts = stored(trees.select("contract_code", "inventory_year", "cruise_date").distinct())
    dates = (texts.select("contract_code", "inventory_year", parse_cruise_date("cruise_date").alias("inventory_date"))
             .filter(F.col("inventory_date").isNotNull()).distinct())
    dated = metrics.join(dates, ["contract_code", "inventory_year"], "left")
    cur = current_contracts(contract_loads).select("contract_code", "planting_year", "planting_date")
    out = dated.join(cur, "contract_code", "left")
    months = age_months("inventory_date", "planting_date")
    return out.select(
        "contract_code", "inventory_year", "inventory_date", "planting_year", "planting_date",
        F.coalesce(age_label(months), F.lit("pending")).alias("tree_age"),
        "total_trees", (F.col("survival") / 100).alias("survival"), (F.col("mortality") / 100).alias("mortality"),
        "dbh_mean", "dbh_std", F.col("small_dbh").alias("noncom_dbh_count"), "tht_mean", "tht_std",
        "mht_mean", "mht_std", "doyle_bf_mean", "doyle_bf_std", "doyle_bf_total",
        F.concat_ws(" ", "contract_code", F.col("inventory_year").cast("string")).alias("pkid"),
        F.when(F.col("total_trees").isNotNull() & F.col("survival").isNotNull(), F.lit("OK"))
        .otherwise(F.lit("error")).alias("progress"),
        F.lit("inventory").alias("type_of_metric"))


def write_metrics_history(metrics: DataFrame, place: str, history: DataFrame | None = None) -> DataFrame:
    """Write ``metrics`` as a history partitioned by year into a new folder, and read it back.

    Rows of one contract, year and date are fused, also with those of an earlier
    ``history``, whose values come first.
    """
    loaded = metrics.withColumn("load_seq", F.lit(NEW_LOAD))
    if history is not None:
        loaded = history.unionByName(loaded, allowMissingColumns=True)
    fused = fuse_duplicate_rows(loaded)
    fused.repartition("inventory_year").write.partitionBy("inventory_year").parquet(place)
    return metrics.sparkSession.read.schema(fused.schema).parquet(place).select(*fused.columns)


def duplicate_keys(metric_history: DataFrame) -> DataFrame:
    """Contract codes on more than one metrics row, with the row count and years involved."""
    df = with_code(metric_history)
    g = df.groupBy("contract_code").agg(F.count(F.lit(1)).alias("rows"),
                                        F.array_sort(F.collect_set("inventory_year")).alias("years"))
    return g.filter(F.col("rows") > 1)


def history_vs_current(metric_history: DataFrame) -> DataFrame:
    """Per contract, history rows against the first row per year, with year ranges."""
    df = with_code(metric_history).filter(F.col("contract_code").isNotNull())
    hist = df.groupBy("contract_code").agg(F.count(F.lit(1)).alias("history_rows"),
                                           F.min("inventory_year").alias("min_year"),
                                           F.max("inventory_year").alias("max_year"))
    cur = df.groupBy("contract_code", "inventory_year").agg(F.min("load_seq").alias("_s")) \
        .groupBy("contract_code").agg(F.count(F.lit(1)).alias("current_rows"))
    return hist.join(cur, "contract_code").select(
        "contract_code", "history_rows", "current_rows", "min_year", "max_year",
        (F.col("history_rows") - F.col("current_rows")).alias("extra_rows"))


def repair_metrics_history(metric_history: DataFrame, tree_records: DataFrame, catalog_entries: DataFrame,
                           codes: DataFrame | None = None) -> DataFrame:
    """Recompute metrics of chosen contracts from their latest survey year and rebuild the history.

    ``codes`` (one column ``contract_code``) chooses the contracts; by default
    the contracts whose newest metrics lack survival. Recomputed rows are
    appended, rows with neither survival nor year are dropped, and the first
    measured row by load order is kept per contract-year.
    """
    hist = with_code(metric_history)
    if codes is None:
        codes = newest_metrics(metric_history).filter(F.col("survival").isNull()).select("contract_code")
    # Trees are reduced to a row per contract and year before any join, so that none of them moves for it.
    surveys = contract_metrics(tree_records, catalog_entries).filter(F.col("inventory_year").isNotNull())
    recomputed = stored(latest_rows(surveys.join(codes, "contract_code", "left_semi"), ["contract_code"], [F.col("inventory_year")]))
    new_rows = (recomputed
                .select("contract_code", "inventory_year", F.lit(None).cast("date").alias("inventory_date"),
                        "total_trees", (F.col("survival") / 100).alias("survival"),
                        (F.col("mortality") / 100).alias("mortality"), "dbh_mean", "tht_mean",
                        F.col("mht_mean"), "doyle_bf_mean", "doyle_bf_total",
                        F.lit(None).cast("bigint").alias("load_seq"), F.lit("recomputed").alias("type_of_metric")))
    allrows = hist.unionByName(new_rows, allowMissingColumns=True)
    allrows = allrows.filter(F.col("survival").isNotNull() | F.col("inventory_year").isNotNull())
    measured = allrows.filter(F.col("survival").isNotNull())
    # Appended rows carry no load number and come after every loaded row.
    first = latest_rows(measured, ["contract_code", "inventory_year"],
                        [F.col("load_seq").isNull() == F.lit(False), -F.coalesce(F.col("load_seq"), F.lit(0))])
    unmeasured = allrows.filter(F.col("survival").isNull()).join(
        first.select("contract_code", "inventory_year"), ["contract_code", "inventory_year"], "left_anti")
    return first.unionByName(unmeasured)


# ---------------------------------------------------------------- (spark, folder) entry points

def contract_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contract_metrics(t.tree_records, t.catalog_entries)


def sampling_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sampling_audit(t.tree_records, t.catalog_entries, t.contract_loads)


def contract_volume_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contract_volume_summary(t.tree_records, t.catalog_entries)


def fuse_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuse_duplicate_rows(Tables(spark, folder).metric_history).select(
        "contract_code", "inventory_year", "inventory_date", "total_trees", "survival", "dbh_mean", "tht_mean",
        "doyle_bf_mean", "pkid", "progress")


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(Tables(spark, folder).contract_loads)


def current_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return current_metrics(t.metric_history, t.contract_loads).select(
        "contract_code", "rn", "inventory_year", "inventory_date", "survival", "total_trees", "status", "load_seq")


def current_survival_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_survival(Tables(spark, folder).metric_history)


def tree_age_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tree_age(t.metric_history, t.contract_loads)


def enrich_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrich_metrics(t.metric_history, t.contract_loads).select(
        "load_seq", "planting_year", "planting_date", "tree_age", "type_of_metric")


def normalize_survival_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_survival(Tables(spark, folder).survival_archive)


def inventory_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics of all surveys, written as the metrics history."""
    t = Tables(spark, folder)
    return write_metrics_history(inventory_metrics(t.tree_records, t.catalog_entries, t.contract_loads), run_folder(spark, "metrics"))


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(Tables(spark, folder).metric_history)


def history_vs_current_job(spark: SparkSession, folder: str) -> DataFrame:
    return history_vs_current(Tables(spark, folder).metric_history)


def repair_metrics_history_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return repair_metrics_history(t.metric_history, t.tree_records, t.catalog_entries)
