"""Portfolio reports: the monthly base table and the tables built from it.

The monthly base table has one row per current contract (contract master,
newest allocation, current survival, survivor split, reporting populations).
Every report is an aggregate of it, so it is built once and reused. Country
columns are always Costa Rica, Guatemala, Mexico and USA: reports pivot on that
fixed list, which needs no extra pass over the data to discover values.

Month-over-month changes compare the report with the newest snapshot that an
earlier run stored before the report month. The counts of a snapshot are those of
its time: they hold the survival known then, which later surveys change. Each run
writes its own month's snapshot, and a repeated run writes the same month anew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import (COP_YEARS, COUNTRIES, COUNTRY_NAMES, FILTER_OMIT, FILTER_PENDING_PLANTING, MIXED_YEARS,
                           OBLIGATION_FULFILLED_UNTIL, STATUS_OUT_OF_PROGRAM)
from canopy.functions.domain import default_pool_type, percent_label, region_from_name, survival_as_fraction
from canopy.functions.numbers import round_half_even
from canopy.functions.text import clean_text, is_blank, norm_code, norm_label, strip
from canopy.operators.dimension import bounded_broadcast
from canopy.operators.latest import current_allocations, current_contracts, join_on_keys, newest_metrics
from canopy.operators.ranking import grouped_mode, grouped_quantiles
from canopy.plans.masterdata import contract_pool_label
from canopy.session import checkpointed, run_folder
from canopy.sources.tables import Tables

METRIC_ORDER = ["Contracted", "Planted", "Surviving", "Rate"]


# ---------------------------------------------------------------- base table

def report_populations_of(df: DataFrame) -> DataFrame:
    """Add the three reporting-population flags (filter and status compared trimmed, case as stored)."""
    flt, st = strip("report_filter"), strip("status")
    not_omit = F.coalesce(flt != FILTER_OMIT, F.lit(True))
    not_pending = F.coalesce(flt != FILTER_PENDING_PLANTING, F.lit(True))
    return (df.withColumn("in_contracted", not_omit)
            .withColumn("in_planted", not_omit & not_pending)
            .withColumn("in_survival", F.coalesce(st != STATUS_OUT_OF_PROGRAM, F.lit(True)) & is_blank("report_filter")))


def report_populations(contract_loads: DataFrame) -> DataFrame:
    """Membership of each current contract in the contracted, planted and survival populations."""
    cur = report_populations_of(current_contracts(contract_loads))
    return cur.select("contract_code", "in_contracted", "in_planted", "in_survival")


def monthly_base_table(contract_loads: DataFrame, fund_allocations: DataFrame, metric_history: DataFrame) -> DataFrame:
    """One row per current contract with allocation, current survival, survivor split and populations."""
    cur = current_contracts(contract_loads)
    alloc = current_allocations(fund_allocations).drop("loaded_at")
    newest = newest_metrics(metric_history)
    surv = newest.select(
        "contract_code",
        F.when(F.col("survival").isNotNull(), F.col("total_trees")).alias("alive"),
        F.when(F.col("survival").isNotNull(), F.col("survival")).alias("measured_survival"),
        F.when(F.col("survival").isNull(), F.lit(None))
        .when(norm_label("type_of_metric") == "placeholder", F.lit("Placeholder"))
        .when(F.col("inventory_year").isNotNull(), F.concat(F.lit("Inventory "), F.col("inventory_year").cast("string")))
        .otherwise(F.lit("Unknown Source")).alias("survival_source"))
    j = cur.join(alloc, "contract_code", "left").join(surv, "contract_code", "left")
    t, alive = F.col("trees_contract"), F.col("alive")
    stored_type = clean_text("etp_type")
    stored_type = F.when(stored_type == "None", F.lit(None)).otherwise(stored_type)
    kind = F.coalesce(stored_type, default_pool_type("etp_year"))
    share = F.coalesce(F.col("usa_allocation_pct"), F.lit(0).cast("decimal(9,6)"))
    mixed_etp = F.ceil(alive.cast("decimal(20,0)") * share).cast("bigint")
    split_etp = (F.when(kind == "ETP", alive).when(kind == "COP", F.lit(0)).when(kind == "ETP/COP", mixed_etp)
                 .otherwise(F.lit(0)))
    split_cop = (F.when(kind == "ETP", F.lit(0)).when(kind == "COP", alive).when(kind == "ETP/COP", alive - mixed_etp)
                 .otherwise(F.lit(0)))
    out = j.select(
        "contract_code", "region", region_from_name("region").alias("country"), "status", "report_filter",
        "etp_year", "planting_year", "planting_date", "trees_contract",
        F.coalesce("planted", F.lit(0)).alias("planted"), alive.alias("alive"),
        F.when(t.isNotNull() & alive.isNotNull(), F.greatest(t - alive, F.lit(0))).cast("bigint").alias("dead"),
        F.when(t > 0, round_half_even(alive / t, 4)).alias("survival"),
        "measured_survival", "survival_source",
        kind.alias("etp_type"), F.coalesce(F.col("canada_2017_trees") > 0, F.lit(False)).alias("etp_2017"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("contracted_etp", "contracted_cop", "planted_etp", "planted_cop", "canada_trees_contracted",
                                                     "canada_2017_trees", "total_can_allocation", "usa_trees_planted")],
        "usa_allocation_pct",
        F.when(alive.isNotNull(), split_etp).otherwise(F.col("surviving_etp")).cast("bigint").alias("surviving_etp"),
        F.when(alive.isNotNull(), split_cop).otherwise(F.col("surviving_cop")).cast("bigint").alias("surviving_cop"))
    return report_populations_of(out)


def monthly_base(contract_loads: DataFrame, fund_allocations: DataFrame, metric_history: DataFrame) -> DataFrame:
    """The monthly base table in its published layout."""
    b = monthly_base_table(contract_loads, fund_allocations, metric_history)
    return b.select("contract_code", "region", "status", "etp_year", "trees_contract", "planted", "alive", "dead",
                    "survival", "etp_type", "etp_2017", "contracted_etp", "contracted_cop")


# ---------------------------------------------------------------- helpers

def by_country(long: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Pivot a long (keys, country, value) table to the four country columns plus Total."""
    wide = long.groupBy(*keys).pivot("country", list(COUNTRIES)).agg(F.sum(value))
    for c in COUNTRIES:
        wide = wide.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return wide.withColumn("Total", sum((F.col(c) for c in COUNTRIES), F.lit(0)))


def stats_text(df: DataFrame, keys: list[str], ratio: str, spread: bool = False) -> DataFrame:
    """Per group: 'mean: X%, median: Y%, max: Z%, min: W%' of a ratio column (fractions).

    With ``spread`` the mode follows the median, and the range ends the text.
    """
    rounded = df.withColumn("_r", round_half_even(F.col(ratio), 3))
    q = grouped_quantiles(rounded, keys, "_r", {"_median": 0.5})
    basic = rounded.groupBy(*keys).agg(F.avg("_r").alias("_mean"), F.max("_r").alias("_max"), F.min("_r").alias("_min"))
    j = join_on_keys(basic, q, keys)
    if spread:
        j = join_on_keys(j, grouped_mode(rounded, keys, "_r", "_mode"), keys).withColumn("_range", F.col("_max") - F.col("_min"))

    def pct(c):
        # Averages differ in the last bits with summation order; settle them
        # at 9 decimals before the half-even rounding to one decimal.
        return F.format_string("%.1f%%", round_half_even(F.round(F.col(c) * 100, 9), 1))

    text = F.when(F.col("_mean").isNotNull(), F.concat_ws(", ", F.concat(F.lit("mean: "), pct("_mean")),
                                                             F.concat(F.lit("median: "), pct("_median")),
                                                             *([F.concat(F.lit("mode: "), pct("_mode"))] if spread else []),
                                                             F.concat(F.lit("max: "), pct("_max")),
                                                             F.concat(F.lit("min: "), pct("_min")),
                                                             *([F.concat(F.lit("range: "), pct("_range"))] if spread else [])))
    return j.select(*keys, text.alias("stats"))


def obligations(plan_targets: DataFrame) -> DataFrame:
    """Trees owed per funding cohort (a fixed small dimension)."""
    return bounded_broadcast(plan_targets.filter(F.col("measure") == "series_obligation")
                             .select(F.col("year").alias("etp_year"), F.col("target_value").alias("series")))


# ---------------------------------------------------------------- reports

def cohort_summary(base: DataFrame) -> DataFrame:
    """Per pool, country and cohort: contracts in total, by status and by planting year, survival sources,
    surviving trees and survival percent (surviving over planted, out-of-program contracts included).

    Long layout: ``(pool, country, etp_year, measure, label, value)``.
    """
    members = base.filter(F.col("in_contracted")).select(
        "*", F.explode(F.array(
            F.when((F.col("contracted_etp") > 0) & ~F.coalesce(F.col("etp_year") == 2017, F.lit(False)),
                   F.struct(F.lit("ETP").alias("pool"), F.col("etp_year").alias("cohort"))),
            F.when((F.col("contracted_cop") > 0) & ~(F.col("etp_2017") & F.coalesce(F.col("etp_year") == 2017, F.lit(False))),
                   F.struct(F.lit("COP").alias("pool"), F.col("etp_year").alias("cohort"))),
            F.when(F.col("etp_2017"), F.struct(F.lit("COP").alias("pool"), F.lit(2017).alias("cohort"))),
        )).alias("m")).filter(F.col("m").isNotNull() & F.col("m.cohort").isNotNull())
    m = members.select("contract_code", "country", "status", "planting_year", "survival_source", "in_survival",
                       "alive", "planted", F.col("m.pool").alias("pool"), F.col("m.cohort").alias("etp_year"))
    keys = ["pool", "country", "etp_year"]
    total = m.groupBy(*keys).agg(F.countDistinct("contract_code").cast("double").alias("value")) \
        .select(*keys, F.lit("contracts").alias("measure"), F.lit("total").alias("label"), "value")
    by_status = m.groupBy(*keys, "status").agg(F.countDistinct("contract_code").cast("double").alias("value")) \
        .select(*keys, F.lit("contracts_by_status").alias("measure"), F.coalesce(strip("status"), F.lit("(none)")).alias("label"), "value")
    by_year = m.groupBy(*keys, "planting_year").agg(F.countDistinct("contract_code").cast("double").alias("value")) \
        .select(*keys, F.lit("contracts_by_planting_year").alias("measure"),
                F.coalesce(F.col("planting_year").cast("string"), F.lit("(none)")).alias("label"), "value")
    sv = m.filter("in_survival")
    by_source = sv.groupBy(*keys, "survival_source").agg(F.countDistinct("contract_code").cast("double").alias("value")) \
        .select(*keys, F.lit("contracts_by_source").alias("measure"),
                F.coalesce("survival_source", F.lit("No survival")).alias("label"), "value")
    surviving = sv.groupBy(*keys).agg(F.sum("alive").cast("double").alias("s"))
    planted = m.groupBy(*keys).agg(F.sum("planted").cast("double").alias("p"))
    sp = planted.join(surviving, keys, "left")
    surv_rows = sp.select(*keys, F.lit("surviving").alias("measure"), F.lit("total").alias("label"),
                          F.coalesce("s", F.lit(0.0)).alias("value"))
    pct_rows = sp.select(*keys, F.lit("survival_pct").alias("measure"), F.lit("total").alias("label"),
                         F.when(F.col("p") > 0, round_half_even(F.coalesce("s", F.lit(0.0)) / F.col("p") * 100, 1)).alias("value"))
    return total.unionByName(by_status).unionByName(by_year).unionByName(by_source).unionByName(surv_rows).unionByName(pct_rows)


def allocation_label(etp_year: Column) -> Column:
    return (F.when(etp_year.isin(*COP_YEARS), F.lit("COP")).when(etp_year.isin(*MIXED_YEARS), F.lit("COP/ETP"))
            .when(etp_year.isNotNull(), F.lit("ETP")))


def allocation_summary(base: DataFrame) -> DataFrame:
    """Per cohort, country, cohort label and contract label: status counts, total and non-OOP survival ratio."""
    b = base.withColumn("cohort_label", allocation_label(F.col("etp_year"))).withColumn("contract_label", contract_pool_label())
    keys = ["etp_year", "country", "cohort_label", "contract_label"]
    per_status = b.groupBy(*keys, "status").agg(F.count(F.lit(1)).alias("n"))
    counts = per_status.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce(strip("status"), F.lit("(none)")).alias("status"), "n")))
        .alias("status_counts"), F.sum("n").alias("total"))
    non_oop = b.filter(F.col("in_survival"))
    ratio = non_oop.groupBy(*keys).agg(F.sum("alive").alias("_s"), F.sum("trees_contract").alias("_t"))
    return (counts.join(ratio, keys, "left")
            .select(*keys, "status_counts", "total",
                    F.when(F.col("_t") > 0, round_half_even(F.col("_s") / F.col("_t"), 4)).alias("survival_ratio")))


def trees_by_cohort(base: DataFrame, plan_targets: DataFrame) -> DataFrame:
    """Contracted, planted and surviving trees of ETP cohorts by country, with statistics and obligation.

    Contracted and planted count the trees of the US pool only. Surviving trees
    include contracts that left the program, but none whose planting is pending.
    """
    etp = base.filter(F.col("etp_type").isin("ETP", "ETP/COP") & F.col("etp_year").isNotNull())
    rows = etp.select("etp_year", "etp_type", "country", F.explode(F.array(
        F.struct(F.lit("Contracted").alias("metric"), F.when(F.col("in_contracted"), F.col("contracted_etp")).alias("v")),
        F.struct(F.lit("Planted").alias("metric"), F.when(F.col("in_planted"), F.col("planted_etp")).alias("v")),
        F.struct(F.lit("Surviving").alias("metric"), F.when(F.col("in_planted"), F.col("alive")).alias("v")),
    )).alias("r")).select("etp_year", "etp_type", "country", "r.metric", F.coalesce("r.v", F.lit(0)).alias("value"))
    wide = by_country(rows, ["etp_year", "etp_type", "metric"])
    stats = stats_text(etp.filter(F.col("in_planted") & (F.col("trees_contract") > 0))
                       .withColumn("_ratio", F.coalesce("alive", F.lit(0)) / F.col("trees_contract")), ["etp_year", "etp_type"], "_ratio", spread=True)
    owed = etp.filter("in_contracted").groupBy("etp_year").agg(F.sum("contracted_etp").alias("_c")).join(obligations(plan_targets), "etp_year", "left")
    owed = owed.select("etp_year", F.when(F.col("etp_year") <= OBLIGATION_FULFILLED_UNTIL, F.lit("Fulfilled"))
                       .otherwise((F.col("series") - F.col("_c")).cast("bigint").cast("string")).alias("obligation"))
    surv = F.col("metric") == "Surviving"
    return (wide.join(stats, ["etp_year", "etp_type"], "left").join(owed, "etp_year", "left")
            .withColumn("stats", F.when(surv, F.col("stats")))
            .withColumn("obligation", F.when(surv, F.col("obligation"))))


def cop_trees_by_cohort(base: DataFrame) -> DataFrame:
    """Canadian-pool contracted and surviving trees per cohort, flagged 2017 contracts moved to 2017."""
    y = F.col("etp_year")
    cop = base.filter(((F.col("contracted_cop") > 0) | (F.col("planted_cop") > 0)) & F.col("in_contracted"))
    cop = cop.withColumn("cohort", F.when(F.col("etp_2017"), F.lit(2017)).when(y.isin(2015, 2016, 2018), y))
    cop = cop.filter(F.col("cohort").isNotNull())
    rows = cop.select("cohort", "country", F.explode(F.array(
        F.struct(F.lit("Contracted").alias("metric"), F.col("contracted_cop").alias("v")),
        F.struct(F.lit("Surviving").alias("metric"), F.col("surviving_cop").alias("v")),
    )).alias("r")).select(F.col("cohort").alias("etp_year"), "country", "r.metric", F.coalesce("r.v", F.lit(0)).alias("value"))
    wide = by_country(rows, ["etp_year", "metric"])
    ratio_rows = cop.filter(is_blank("report_filter") & (F.col("contracted_cop") > 0)).withColumn(
        "_ratio", F.col("surviving_cop") / F.col("contracted_cop")).withColumnRenamed("cohort", "etp_year_")
    stats = stats_text(ratio_rows.drop("etp_year").withColumnRenamed("etp_year_", "etp_year"), ["etp_year"], "_ratio")
    return wide.join(stats, "etp_year", "left").withColumn(
        "stats", F.when(F.col("metric") == "Surviving", F.col("stats")))


def planting_year_rows(base: DataFrame) -> DataFrame:
    """Per contract: report year (planting year, else planting-date year, else cohort), planted and clamped survivors."""
    year = F.coalesce(F.col("planting_year"), F.year("planting_date"), F.col("etp_year"))
    surv = F.least(F.greatest(F.coalesce(F.col("alive"), F.lit(0)), F.lit(0)), F.col("planted"))
    return base.select("contract_code", "country", year.alias("year"), "planted", surv.alias("surviving"),
                       "trees_contract")


def trees_by_planting_year(base: DataFrame) -> DataFrame:
    """Planted and surviving trees per planting year by country, with the rate, statistics and grand totals."""
    p = planting_year_rows(base)
    rows = p.select("year", "country", F.explode(F.array(
        F.struct(F.lit("Planted").alias("metric"), F.col("planted").cast("double").alias("v")),
        F.struct(F.lit("Surviving").alias("metric"), F.col("surviving").cast("double").alias("v")),
    )).alias("r")).select("year", "country", "r.metric", F.col("r.v").alias("value"))
    per_year = by_country(rows, ["year", "metric"])
    totals = by_country(rows.withColumn("year", F.lit(None).cast("int")), ["year", "metric"])
    both = per_year.withColumn("is_total", F.lit(False)).unionByName(totals.withColumn("is_total", F.lit(True)))
    cols = list(COUNTRIES) + ["Total"]
    planted = both.filter(F.col("metric") == "Planted").select("year", "is_total", *[F.col(c).alias(f"_p_{c}") for c in cols])
    surviving = both.filter(F.col("metric") == "Surviving").select("year", "is_total", *[F.col(c).alias(f"_s_{c}") for c in cols])
    rate = planted.join(surviving, [planted["year"].eqNullSafe(surviving["year"]), planted["is_total"] == surviving["is_total"]]).select(
        planted["year"], planted["is_total"], F.lit("Rate").alias("metric"),
        *[F.when(F.col(f"_p_{c}") > 0, round_half_even(F.col(f"_s_{c}") / F.col(f"_p_{c}"), 4)).alias(c) for c in cols])
    stats = stats_text(p.filter(F.col("trees_contract") > 0).withColumn("_ratio", F.col("surviving") / F.col("trees_contract")),
                       ["year"], "_ratio")
    out = both.unionByName(rate).join(stats, "year", "left")
    return out.withColumn("stats", F.when((F.col("metric") == "Rate") & ~F.col("is_total"), F.col("stats")))


def trees_by_region(contract_loads: DataFrame, fund_allocations: DataFrame, etp_year: int, kind: str) -> DataFrame:
    """For one cohort, trees per region: Canadian allocation (COP), US planted (ETP) or both (mixed)."""
    cur = current_contracts(contract_loads).filter(F.col("etp_year") == etp_year).select(
        "contract_code", region_from_name("region").alias("region"))
    alloc = current_allocations(fund_allocations)
    j = cur.join(alloc, "contract_code", "inner")
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("total_can_allocation", "planted_etp", "usa_trees_planted")}
    value = {"COP": z["total_can_allocation"], "ETP": z["planted_etp"],
             "mixed": z["total_can_allocation"] + z["usa_trees_planted"]}[kind]
    return j.groupBy("region").agg(F.sum(value).cast("bigint").alias("trees"))


def current_survival_by_contract(contract_loads: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Current contracts with their current survival (as a fraction) and its row."""
    cur = current_contracts(contract_loads)
    surv = newest_metrics(metric_history).filter(F.col("survival").isNotNull()).select(
        "contract_code", survival_as_fraction("survival").alias("cur_survival"), F.col("total_trees").alias("cur_trees"),
        F.col("inventory_year").alias("cur_year"), F.col("type_of_metric").alias("cur_type"))
    return cur.join(surv, "contract_code", "left")


def survival_by_source(contract_loads: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Per cohort, region and survival source (and 'all'): contracts, surviving trees, mean survival."""
    j = current_survival_by_contract(contract_loads, metric_history)
    has = F.col("cur_survival").isNotNull()
    source = (F.when(has & F.col("cur_year").isNotNull(), F.concat(F.lit("Inventory "), F.col("cur_year").cast("string")))
              .when(has & (norm_label("cur_type") == "placeholder"), F.lit("Placeholder"))
              .otherwise(F.lit("Unknown Source")))
    j = j.select("contract_code", "etp_year", region_from_name("region").alias("region"), "cur_survival", "cur_trees",
                 F.explode(F.array(source, F.lit("all"))).alias("source"))
    return j.groupBy("etp_year", "region", "source").agg(
        F.countDistinct("contract_code").alias("contracts"),
        F.coalesce(F.sum(F.when(F.col("cur_survival").isNotNull(), F.col("cur_trees"))), F.lit(0)).cast("bigint").alias("surviving"),
        F.avg("cur_survival").alias("mean_survival"))


def region_crosstab(contract_loads: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Counts, tree sums and sorted code lists by region, status and cohort, for a list of contracts.

    Without codes, or with an empty list of them, all contracts count.
    """
    cur = current_contracts(contract_loads)
    if codes is not None and not codes.isEmpty():
        cur = cur.join(codes.select(norm_code("contract_code").alias("contract_code")), "contract_code", "left_semi")
    g = cur.select("contract_code", region_from_name("region").alias("region"), strip("status").alias("status"),
                   "etp_year", "trees_contract")
    return g.groupBy("region", "status", "etp_year").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum(F.coalesce("trees_contract", F.lit(0))).cast("bigint").alias("trees"),
        F.array_join(F.array_sort(F.collect_list("contract_code")), ", ").alias("codes"))


def percent_labels(contract_loads: DataFrame) -> DataFrame:
    """Planted share of contracted trees of each current contract as a percent label."""
    cur = current_contracts(contract_loads)
    return cur.select("contract_code", percent_label("planted", "trees_contract").alias("label"))


def survival_stats(contract_loads: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Mean, median, mode, max, min and range of current survival per funding cohort, with a summary text."""
    surv = newest_metrics(metric_history).filter(F.col("survival").isNotNull()).select(
        "contract_code", survival_as_fraction("survival").alias("s"))
    cur = current_contracts(contract_loads).select("contract_code", "etp_year")
    j = surv.join(cur, "contract_code", "left")
    basic = j.groupBy("etp_year").agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean"), F.max("s").alias("max"),
                                      F.min("s").alias("min"))
    med = grouped_quantiles(j, ["etp_year"], "s", {"median": 0.5}).drop("n")
    mode = grouped_mode(j, ["etp_year"], "s")
    out = join_on_keys(join_on_keys(basic, med, ["etp_year"]), mode, ["etp_year"])

    def pct(c):
        # Averages differ in the last bits with summation order; settle them
        # at 9 decimals before the half-even rounding to one decimal.
        return F.format_string("%.1f%%", round_half_even(F.round(F.col(c) * 100, 9), 1))

    return out.select("etp_year", "n", "mean", "median", "mode", "max", "min", (F.col("max") - F.col("min")).alias("range"),
                      F.concat(F.lit("mean: "), pct("mean"), F.lit(", median: "), pct("median")).alias("text"))


def weighted_mean(contract_loads: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Survival per region weighted by contracted trees."""
    j = current_survival_by_contract(contract_loads, metric_history)
    j = j.filter(F.col("trees_contract") > 0).withColumn("region", F.substring("contract_code", 1, 2))
    g = j.groupBy("region").agg(F.sum(F.col("cur_survival") * F.col("trees_contract")).alias("_num"),
                                F.sum("trees_contract").alias("_w"))
    return g.select("region", F.when(F.col("_w") > 0, F.coalesce("_num", F.lit(0.0)) / F.col("_w")).alias("weighted_survival"))


# ---------------------------------------------------------------- snapshots and month-over-month change

def as_of(df: DataFrame, moment) -> DataFrame:
    """Loads made strictly before ``moment``."""
    return df.filter(F.col("loaded_at") < F.lit(moment).cast("timestamp"))


def cohort_long(t2: DataFrame) -> DataFrame:
    """Cohort tree table to long (year, metric, country, value), types summed (each cohort counted once)."""
    cols = list(COUNTRIES)
    return (t2.select(F.col("etp_year").alias("year"), "metric",
                      F.explode(F.array(*[F.struct(F.lit(c).alias("country"), F.col(c).cast("double").alias("value"))
                                          for c in cols])).alias("x"))
            .select("year", "metric", "x.country", "x.value")
            .groupBy("year", "metric", "country").agg(F.sum("value").alias("value")))


def planting_long(t3: DataFrame) -> DataFrame:
    cols = list(COUNTRIES)
    return (t3.filter(~F.col("is_total") & F.col("metric").isin("Planted", "Surviving"))
            .select("year", "metric", F.explode(F.array(*[
                F.struct(F.lit(c).alias("country"), F.col(c).cast("double").alias("value")) for c in cols])).alias("x"))
            .select("year", "metric", "x.country", "x.value"))


def stored_snapshots(report_snapshots: DataFrame) -> DataFrame:
    """Snapshots of earlier runs in the layout of ``snapshot_rows``, with countries as prefixes."""
    prefix = F.create_map(*(F.lit(x) for cc, name in COUNTRY_NAMES.items() for x in (name, cc)))
    return report_snapshots.select("report", F.col("run_month").alias("snapshot_month"), F.col("year_base").alias("year"), "metric",
                                   prefix[F.col("country")].alias("country"), F.col("value").cast("double").alias("value"))


def snapshot_rows(report: str, month: _dt.date, long: DataFrame) -> DataFrame:
    return long.select(F.lit(report).alias("report"), F.lit(month).cast("date").alias("snapshot_month"), "*")


def previous_snapshot(history: DataFrame, report: str, run_month: _dt.date) -> DataFrame:
    """Rows of the newest snapshot strictly before the run month (empty if none).

    The newest month is a one-row aggregate joined back, not a global window.
    """
    h = history.filter((F.col("report") == report) & (F.col("snapshot_month") < F.lit(run_month).cast("date")))
    newest = h.agg(F.max("snapshot_month").alias("_m"))
    return h.join(newest, h["snapshot_month"] == newest["_m"], "left_semi").drop("report", "snapshot_month")


def month_change(current: DataFrame, previous: DataFrame, how: str) -> DataFrame:
    """Cell-by-cell change of a long (year, metric, country, value) table; missing cells count 0."""
    prev = previous.select(F.col("year").alias("_py"), F.col("metric").alias("_pm"), F.col("country").alias("_pc"),
                           F.col("value").alias("_prev"))
    cur = current.select("year", "metric", "country", F.col("value").alias("_cur"))
    keys = [F.col("year").eqNullSafe(F.col("_py")), F.col("metric") == F.col("_pm"), F.col("country") == F.col("_pc")]
    j = cur.join(prev, keys, how)
    return j.select(F.coalesce("year", "_py").alias("year"), F.coalesce("metric", "_pm").alias("metric"),
                    F.coalesce("country", "_pc").alias("country"),
                    round_half_even(F.coalesce("_cur", F.lit(0.0)) - F.coalesce("_prev", F.lit(0.0)), 2).alias("change"))


def change_matrix(changes: DataFrame, plan_targets: DataFrame | None = None, percent: bool = False) -> DataFrame:
    """Changes reshaped to year x metric rows with country columns, totals recomputed and a survival row."""
    wide = by_country(changes.withColumnRenamed("change", "value"), ["year", "metric"])
    cols = list(COUNTRIES) + ["Total"]
    p = wide.filter(F.col("metric") == "Planted").select("year", *[F.col(c).alias(f"_p_{c}") for c in cols])
    s = wide.filter(F.col("metric") == "Surviving").select("year", *[F.col(c).alias(f"_s_{c}") for c in cols])
    scale = 100.0 if percent else 1.0
    rate = p.join(s, p["year"].eqNullSafe(s["year"])).select(
        p["year"], F.lit("Survival").alias("metric"),
        *[F.when(F.col(f"_p_{c}") != 0, round_half_even(F.col(f"_s_{c}") / F.col(f"_p_{c}") * scale, 2)).alias(c) for c in cols])
    out = wide.unionByName(rate)
    if plan_targets is not None:
        c = wide.filter(F.col("metric") == "Contracted").join(obligations(plan_targets).withColumnRenamed("etp_year", "year"),
                                                              "year", "left")
        owed = c.select("year", F.lit("Obligation").alias("metric"), *[F.lit(None).cast("double").alias(x) for x in COUNTRIES],
                        F.when(F.col("year") <= OBLIGATION_FULFILLED_UNTIL, F.lit(0.0))
                        .otherwise(F.greatest(F.lit(0.0), F.col("series") - F.col("Total"))).alias("Total"))
        out = out.unionByName(owed)
    return out


def report_month(contract_loads: DataFrame) -> _dt.date:
    """Default run month: the month of the newest load (one-row aggregate)."""
    newest = contract_loads.agg(F.max("loaded_at")).first()[0]
    d = newest.date() if newest is not None else _dt.date.today()
    return d.replace(day=1)


def build_reports(contract_loads, fund_allocations, metric_history, plan_targets) -> dict[str, DataFrame]:
    # Every report reads the base table (one row per contract); write it once.
    base = checkpointed(monthly_base_table(contract_loads, fund_allocations, metric_history))
    return {"base": base, "trees_by_cohort": trees_by_cohort(base, plan_targets),
            "trees_by_planting_year": trees_by_planting_year(base)}


def monthly_changes(spark: SparkSession, contract_loads: DataFrame, fund_allocations: DataFrame, metric_history: DataFrame,
                    plan_targets: DataFrame, report_snapshots: DataFrame, place: str, run_month: _dt.date | None = None) -> dict[str, DataFrame]:
    """Compare this month's reports with the newest snapshots before it, and write this month's snapshot.

    Returns the reports and the long change tables. The snapshot goes to a
    partition per report and month under ``place``, replacing that of an earlier
    run for the same month. Without an earlier snapshot every count is a change.
    """
    run_month = run_month or report_month(contract_loads)
    now = build_reports(contract_loads, fund_allocations, metric_history, plan_targets)
    current = {"cohort": cohort_long(now["trees_by_cohort"]), "planting_year": planting_long(now["trees_by_planting_year"])}
    rows = [snapshot_rows(report, run_month, long) for report, long in current.items()]
    (rows[0].unionByName(rows[1]).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("report", "snapshot_month").parquet(place))
    written = spark.read.parquet(place).where(F.col("snapshot_month") == F.lit(run_month).cast("date"))
    earlier, changes = stored_snapshots(report_snapshots), {}
    for report, how in (("cohort", "left"), ("planting_year", "full")):
        changes[f"{report}_change"] = month_change(written.where(F.col("report") == report), previous_snapshot(earlier, report, run_month), how)
    return now | changes


def fill_report_gaps(report: DataFrame, base: DataFrame, keys: list[str]) -> DataFrame:
    """Null or zero country cells of ``report`` replaced from ``base``; a zero total recomputed when countries sum above 0."""
    b = base.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in COUNTRIES])
    j = report.join(b, [report[k].eqNullSafe(b[k]) for k in keys], "left").drop(*[b[k] for k in keys])
    for c in COUNTRIES:
        j = j.withColumn(c, F.coalesce(F.when(F.col(c) != 0, F.col(c)), F.col(f"_b_{c}"), F.lit(0)))
    countries = sum((F.col(c) for c in COUNTRIES), F.lit(0))
    j = j.withColumn("Total", F.when((F.coalesce(F.col("Total"), F.lit(0)) == 0) & (countries > 0), countries)
                     .otherwise(F.col("Total")))
    return j.drop(*[f"_b_{c}" for c in COUNTRIES])


def report_ordering(df: DataFrame, column: str, categories: list[str], then: list[str] | None = None,
                    total_flag: str | None = None) -> DataFrame:
    """Rows sorted by a custom category order (unknown and null last), then by other keys, totals last."""
    pos = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col(column))
    key = F.when(pos > 0, pos).otherwise(F.lit(len(categories) + 1))
    order = ([F.col(total_flag).asc()] if total_flag else []) + [F.col(t).asc_nulls_last() for t in (then or [])] + [key]
    return df.orderBy(*order)


# ---------------------------------------------------------------- (spark, folder) entry points

def _base(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return monthly_base_table(t.contract_loads, t.fund_allocations, t.metric_history)


def monthly_base_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return monthly_base(t.contract_loads, t.fund_allocations, t.metric_history)


def report_populations_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_populations(Tables(spark, folder).contract_loads)


def cohort_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_summary(_base(spark, folder))


def allocation_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return allocation_summary(_base(spark, folder))


def trees_by_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    return trees_by_cohort(_base(spark, folder), Tables(spark, folder).plan_targets)


def cop_trees_by_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    return cop_trees_by_cohort(_base(spark, folder))


def trees_by_planting_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return trees_by_planting_year(_base(spark, folder))


def _changes(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return monthly_changes(spark, t.contract_loads, t.fund_allocations, t.metric_history, t.plan_targets,
                           t.report_snapshots, run_folder(spark, "report-snapshots"))


def cohort_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return _changes(spark, folder)["cohort_change"]


def planting_year_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return _changes(spark, folder)["planting_year_change"]


def change_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    ch = _changes(spark, folder)
    t4 = change_matrix(ch["cohort_change"], Tables(spark, folder).plan_targets).withColumn("report", F.lit("cohort"))
    t5 = change_matrix(ch["planting_year_change"], percent=True).withColumn("report", F.lit("planting_year"))
    return t4.unionByName(t5)


def monthly_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole monthly job; returns every report cell in one long table."""
    t = Tables(spark, folder)
    ch = _changes(spark, folder)
    base = ch["base"]
    cols = list(COUNTRIES) + ["Total"]

    def cells(name, df, year_col, metric_col):
        return df.select(F.lit(name).alias("report"), F.col(year_col).cast("int").alias("year"),
                         F.col(metric_col).alias("metric"), F.explode(F.array(*[
                             F.struct(F.lit(c).alias("country"), F.col(c).cast("double").alias("value")) for c in cols]))
                         .alias("x")).select("report", "year", "metric", "x.country", "x.value")

    out = (cells("trees_by_cohort", trees_by_cohort(base, t.plan_targets), "etp_year", "metric")
           .unionByName(cells("cop_trees_by_cohort", cop_trees_by_cohort(base), "etp_year", "metric"))
           .unionByName(cells("trees_by_planting_year", trees_by_planting_year(base).filter(~F.col("is_total")), "year", "metric"))
           .unionByName(cells("cohort_change", change_matrix(ch["cohort_change"], t.plan_targets), "year", "metric"))
           .unionByName(cells("planting_year_change", change_matrix(ch["planting_year_change"], percent=True), "year", "metric")))
    return out


def trees_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return trees_by_region(t.contract_loads, t.fund_allocations, 2016, "mixed")


def survival_by_source_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return survival_by_source(t.contract_loads, t.metric_history)


def region_crosstab_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_crosstab(Tables(spark, folder).contract_loads)


def percent_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return percent_labels(Tables(spark, folder).contract_loads)


def survival_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return survival_stats(t.contract_loads, t.metric_history)


def weighted_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return weighted_mean(t.contract_loads, t.metric_history)


def fill_report_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """The planting-year table with empty country cells taken from the table as it stood before this month."""
    t = Tables(spark, folder)
    month = report_month(t.contract_loads)
    now = trees_by_planting_year(monthly_base_table(t.contract_loads, t.fund_allocations, t.metric_history))
    before = trees_by_planting_year(monthly_base_table(as_of(t.contract_loads, month), as_of(t.fund_allocations, month),
                                                       t.metric_history))
    return fill_report_gaps(now.drop("stats"), before.drop("stats"), ["year", "metric", "is_total"])


def report_ordering_job(spark: SparkSession, folder: str) -> DataFrame:
    t3 = trees_by_planting_year(_base(spark, folder))
    return report_ordering(t3, "metric", ["Planted", "Surviving", "Rate"], then=["year"], total_flag="is_total")
