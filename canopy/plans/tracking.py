"""Following things over time: trees from survey to survey, contract terms from load to load, timber to its harvest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.config import CM_PER_IN, IN_PER_CM, STATUS_OUT_OF_PROGRAM
from canopy.functions.domain import region_from_prefix, survival_as_fraction
from canopy.functions.numbers import int_part
from canopy.functions.text import clean_text, folder_year, non_blank, norm_code, norm_label, strip
from canopy.operators.catalog import with_dead_alive
from canopy.operators.dealing import brought_together
from canopy.operators.filldown import fill_down
from canopy.operators.latest import current_contracts, newest_metrics, with_code
from canopy.plans.survey import doyle, imperial_measures
from canopy.session import stored
from canopy.sources.tables import Tables

# What a contract is held to; a change of any of these starts a new period.
TERMS = ("status", "etp_year", "planting_year", "trees_contract", "planted")
YEARS_TO_HARVEST = 10
CONFIDENCE = 1.96           # standard errors that hold 95 percent of all samples
WANTED_MARGIN = 0.05        # of survival, either way


def placed_trees(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Survey rows with their contract, plot and year, and whether the status says alive or dead.

    Contract and plot are filled from the last value above in the file, else from
    the first below. Rows that lack one of the three are left out.
    """
    rows = imperial_measures(tree_records, dbh_per_in=IN_PER_CM).withColumns({"contract_code": norm_code("contract_code"), "plot": F.upper(clean_text("plot"))})
    rows = fill_down(rows, "source_file", "source_row", ["contract_code", "plot"], backfill=True, drop_copies=True)
    rows = rows.withColumn("inventory_year", folder_year("source_file"))
    return with_dead_alive(rows.where("contract_code IS NOT NULL AND plot IS NOT NULL AND inventory_year IS NOT NULL"), catalog_entries)


def tree_states(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """(contract_code, inventory_year, plot, tree, alive, dead, dbh): each numbered tree once a year.

    A tree is alive if any of its rows says so, else dead if any does.
    """
    rows = placed_trees(tree_records, catalog_entries).withColumn("tree", int_part("tree_number")).where("tree IS NOT NULL")
    rows = brought_together(rows, tree_records.count(), "contract_code", "plot", "tree")      # all years of a tree, for ``tree_changes``
    alive, dead = F.max("alive_tree") == 1, F.max("dead_tree") == 1
    return rows.groupBy("contract_code", "inventory_year", "plot", "tree").agg(
        alive.alias("alive"), (~alive & dead).alias("dead"), F.avg("dbh_in").alias("dbh"))


def tree_changes(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """The states of ``tree_states``, each with the years that saw the tree last and next, and with its state then.

    ``gain`` is the yearly growth of the diameter since the last of them.
    """
    tree = Window.partitionBy("contract_code", "plot", "tree").orderBy("inventory_year")
    last = {c: F.lag(c).over(tree) for c in ("inventory_year", "alive", "dbh")}
    return tree_states(tree_records, catalog_entries).select(
        "contract_code", "inventory_year", "alive", "dead", last["inventory_year"].alias("seen_last"), F.lead("inventory_year").over(tree).alias("seen_next"),
        last["alive"].alias("alive_before"), ((F.col("dbh") - last["dbh"]) / (F.col("inventory_year") - last["inventory_year"])).alias("gain"))


def survey_growth(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """What became of each contract's trees since the survey before: growth, deaths and trees not found.

    Trees are first counted by contract, by year and by the years that saw them last and
    next. Only these few counts are then held against the contract's surveyed years, so
    that no survey is joined with another.
    """
    before, still = F.col("alive_before"), F.col("alive_before") & F.col("alive")
    counts = stored(tree_changes(tree_records, catalog_entries).groupBy("contract_code", "inventory_year", "seen_last", "seen_next").agg(
        F.count_if("alive").alias("alive"), F.count_if(before).alias("alive_before"), F.count_if(still).alias("still_alive"),
        F.count_if(before & F.col("dead")).alias("died"), F.sum(F.when(still, F.col("gain"))).alias("gain"),
        F.count(F.when(still, F.col("gain"))).alias("measured")))      # the surveyed years and the result both read them
    years = counts.select("contract_code", "inventory_year").distinct()
    nearby = Window.partitionBy("contract_code").orderBy("inventory_year")
    years = years.select("contract_code", "inventory_year", F.lag("inventory_year").over(nearby).alias("previous_year"),
                         F.lead("inventory_year").over(nearby).alias("next_year"))
    seen = counts.join(years, ["contract_code", "inventory_year"])

    followed = F.col("seen_last").eqNullSafe(F.col("previous_year"))
    found = seen.where("previous_year IS NOT NULL").select(
        "contract_code", "inventory_year", "previous_year", F.when(~followed, F.col("alive")).alias("new_trees"),
        *(F.when(followed, F.col(c)).alias(c) for c in ("alive_before", "still_alive", "died", "gain", "measured")))
    # Trees without rows in the contract's next survey count there, as alive before and as nothing else.
    missed = seen.where("next_year IS NOT NULL AND NOT seen_next <=> next_year").select(
        "contract_code", F.col("next_year").alias("inventory_year"), F.col("inventory_year").alias("previous_year"), F.col("alive").alias("alive_before"))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0))

    return found.unionByName(missed, allowMissingColumns=True).groupBy("contract_code", "inventory_year", "previous_year").agg(
        total("alive_before").alias("alive_before"), total("still_alive").alias("still_alive"), total("died").alias("died"),
        (total("alive_before") - total("still_alive") - total("died")).alias("not_found"), total("new_trees").alias("new_trees"),
        (F.sum("gain") / F.nullif(F.sum("measured"), F.lit(0))).alias("dbh_growth"))


def survival_precision(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """How far each survey's survival can be trusted, given that it sampled whole plots.

    Trees of a plot tend to share their fate, so the error follows from the spread
    between plots (a ratio estimate), not from the number of trees. ``plots_needed``
    would bring survival within five points at 95 percent confidence.
    """
    trees = placed_trees(tree_records, catalog_entries).where("alive_tree = 1 OR dead_tree = 1")
    plots = trees.groupBy("contract_code", "inventory_year", "plot").agg(
        F.count(F.lit(1)).alias("m"), F.count_if(F.col("alive_tree") == 1).alias("a"))
    sums = plots.groupBy("contract_code", "inventory_year").agg(
        F.count(F.lit(1)).alias("plots"), F.sum("m").alias("trees"), F.sum("a").alias("alive"), F.sum(F.col("a") * F.col("a")).alias("aa"),
        F.sum(F.col("a") * F.col("m")).alias("am"), F.sum(F.col("m") * F.col("m")).alias("mm"))
    n, p, trees, alive = F.col("plots"), F.col("survival"), F.col("trees").cast("double"), F.col("alive").cast("double")
    # Sum of the squared differences a - p * m, times trees squared: whole numbers, so that equal plots give exactly 0.
    spread = F.greatest(F.col("aa") * trees * trees - 2 * F.col("am") * alive * trees + F.col("mm") * alive * alive, F.lit(0.0))
    error = F.when(n > 1, F.sqrt(n / (n - 1) * spread) / trees / trees)
    out = sums.withColumn("survival", F.col("alive") / F.col("trees")).withColumn("std_error", error)
    margin = CONFIDENCE * F.col("std_error")
    return out.select("contract_code", "inventory_year", "plots", "trees", "survival", "std_error",
                      F.when(margin.isNotNull(), F.greatest(p - margin, F.lit(0.0))).alias("low"),
                      F.when(margin.isNotNull(), F.least(p + margin, F.lit(1.0))).alias("high"),
                      (n * F.pow(margin / WANTED_MARGIN, 2)).alias("plots_needed"))


def growth_projection(contract_loads: DataFrame, metric_history: DataFrame, plan_targets: DataFrame) -> DataFrame:
    """Whether each contract's trees are on course for their target diameter, and their timber at harvest.

    Trees are taken to go on growing at their average rate so far. The newest
    survey with a mean diameter counts; past the harvest age trees stay as measured.
    """
    loads = with_code(contract_loads).where(F.col("contract_code").isNotNull()).groupBy("contract_code", "loaded_at").agg(
        F.max("planting_year").alias("planted"), F.max("harvest_year").alias("harvest"))
    contracts = loads.groupBy("contract_code").agg(F.max_by(F.struct("planted", "harvest"), "loaded_at").alias("c")).select("contract_code", "c.*")
    surveys = newest_metrics(metric_history.where("dbh_mean IS NOT NULL AND inventory_year IS NOT NULL"))
    age = F.col("inventory_year") - F.col("planted")
    rows = surveys.select("contract_code", "inventory_year", "dbh_mean", "tht_mean").join(contracts, "contract_code").withColumn("age", age).where("age >= 1")
    rows = rows.withColumn("harvest_age", F.coalesce("harvest", F.col("planted") + YEARS_TO_HARVEST) - F.col("planted"))
    targets = plan_targets.where("measure = 'dbh_cm'").select("year", (F.col("target_value") / CM_PER_IN).alias("target"))
    rows = (rows.join(targets.toDF("age", "target_now"), "age", "left").join(targets.toDF("harvest_age", "target_then"), "harvest_age", "left"))
    left = F.greatest(F.col("harvest_age") - F.col("age"), F.lit(0))
    rows = rows.withColumns({f"projected_{c}": F.col(f"{c}_mean") * (1 + left / F.col("age")) for c in ("dbh", "tht")})
    return rows.select("contract_code", "inventory_year", "age", "harvest_age", "dbh_mean",
                       (100 * F.col("dbh_mean") / F.col("target_now")).alias("dbh_pct_of_target"),
                       F.when(left > 0, (F.col("target_then") - F.col("dbh_mean")) / left).alias("growth_needed"),
                       "projected_dbh", "projected_tht", doyle("projected_dbh", "projected_tht").alias("projected_doyle_bf"))


def contract_timeline(contract_loads: DataFrame) -> DataFrame:
    """Periods in which a contract's terms stayed the same, from its first load to the current one.

    Rows of one load are merged, each term taking its greatest value. A load that
    differs from the one before starts a period, also where it brings back old terms.
    """
    rows = with_code(contract_loads).where(F.col("contract_code").isNotNull()).withColumn("status", norm_label("status"))
    loads = rows.groupBy("contract_code", "loaded_at").agg(*(F.max(c).alias(c) for c in TERMS))
    ordered = Window.partitionBy("contract_code").orderBy("loaded_at")
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.lag(c).over(ordered)), F.lit(c)) for c in TERMS)))
    first = F.lag("loaded_at").over(ordered).isNull()
    loads = loads.withColumns({"first": first, "changed": F.when(first, F.array().cast("array<string>")).otherwise(differing)})
    period = F.sum(F.when(F.col("first") | (F.size("changed") > 0), 1).otherwise(0)).over(ordered).cast("int")
    periods = loads.withColumn("period", period).groupBy("contract_code", "period").agg(
        F.min("loaded_at").alias("valid_from"), F.min_by(F.struct(*TERMS, "changed"), "loaded_at").alias("terms"), F.count(F.lit(1)).alias("loads"))
    until = F.lead("valid_from").over(Window.partitionBy("contract_code").orderBy("period"))
    return periods.select("contract_code", "period", "valid_from", until.alias("valid_to"), *(f"terms.{c}" for c in TERMS), "loads", "terms.changed")


def harvest_outlook(contract_loads: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Surviving trees and standing timber of the contracts in the programme, by country and expected harvest year.

    Both are scaled from the surveyed trees to all contracted ones. A contract that
    lacks a figure adds nothing to a sum; ``measured`` counts those with timber figures.
    """
    contracts = current_contracts(contract_loads).where(
        ~F.coalesce(strip("status") == STATUS_OUT_OF_PROGRAM, F.lit(False)) & ~F.coalesce(non_blank("report_filter"), F.lit(False)))
    contracts = contracts.select("contract_code", region_from_prefix("contract_code").alias("country"), "trees_contract",
                                 F.coalesce("harvest_year", F.col("planting_year") + YEARS_TO_HARVEST).alias("harvest_year"))
    metrics = newest_metrics(metric_history).select("contract_code", "survival", "doyle_bf_total", "total_trees")
    surviving = F.col("trees_contract") * survival_as_fraction("survival")
    standing = F.when(F.col("total_trees") != 0, F.col("trees_contract") * F.col("doyle_bf_total") / F.col("total_trees"))
    return contracts.join(metrics, "contract_code", "left").groupBy("country", "harvest_year").agg(
        F.count(F.lit(1)).alias("contracts"), F.count(standing).alias("measured"),
        F.coalesce(F.sum("trees_contract"), F.lit(0)).cast("bigint").alias("trees_contract"),
        F.coalesce(F.sum(surviving), F.lit(0.0)).alias("surviving_trees"), F.coalesce(F.sum(standing), F.lit(0.0)).alias("standing_bf"))


# ---------------------------------------------------------------- (spark, folder) entry points

def survey_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return survey_growth(t.tree_records, t.catalog_entries)


def survival_precision_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return survival_precision(t.tree_records, t.catalog_entries)


def growth_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return growth_projection(t.contract_loads, t.metric_history, t.plan_targets)


def contract_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_timeline(Tables(spark, folder).contract_loads)


def harvest_outlook_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return harvest_outlook(t.contract_loads, t.metric_history)
