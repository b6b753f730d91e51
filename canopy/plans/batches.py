"""Batches of requests that change several master tables at once.

The master data is a set of published tables: ``contracts`` and ``allocations`` in
buckets of the contract code, ``farmers`` in buckets of the farmer number. A batch
works out what to write, writes the buckets it touches, and publishes all tables
together with a record of the requests it handled. Run again, a batch finds its
requests in that record and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.dates import parse_day_first
from canopy.functions.numbers import int_part, whole_number
from canopy.functions.text import clean_text, norm_code, strip
from canopy.operators.latest import current_allocations, current_contracts
from canopy.plans.masterdata import (ALLOCATION_FIELDS, CONTRACT_FIELDS, PERSONAL_FIELDS, apply_allocation_changes,
                                     apply_contract_changes, attach_farmer_contracts, farmer_links, onboard_contracts,
                                     ready_requests, sync_allocation_rows)
from canopy.session import checkpointed, run_folder
from canopy.sources.published import PublishedTables
from canopy.sources.tables import Tables

BUCKETS = 64
# Edits of these fields change how a contract's trees are allocated to the pools.
ALLOCATING_FIELDS = ("trees_contract", "planted", "planting_year", "etp_year")
OUTCOMES = ("applied", "superseded", "skipped_field", "skipped_contract", "skipped_farmer", "skipped_allocation")
HANDLED = "batch string, seq long, contract_code string, target_field string, outcome string"


def publish_master_data(spark: SparkSession, tables: Tables, place: str, buckets: int = BUCKETS) -> PublishedTables:
    """The current master rows as a new set of published tables."""
    master = PublishedTables(spark, place)
    master.publish({
        "contracts": master.written("contracts", current_contracts(tables.contract_loads), "contract_code", buckets),
        "farmers": master.written("farmers", tables.farmer_records, "farmer_number", buckets),
        "allocations": master.written("allocations", current_allocations(tables.fund_allocations), "contract_code", buckets),
        "handled": master.written("handled", spark.createDataFrame([], HANDLED))})
    return master


def appended(master: PublishedTables, name: str, rows: DataFrame) -> dict:
    """A log table with more rows: their folders beside the ones it has."""
    old, new = master.commit()["tables"].get(name, {"folders": {}}), master.written(name, rows)
    return new | {"folders": old["folders"] | {str(-len(old["folders"]) - int(b)): f for b, f in new["folders"].items()}}


def unhandled(requests: DataFrame, master: PublishedTables, batch: str) -> DataFrame:
    """The ready requests that no earlier run of this kind of batch handled."""
    return ready_requests(requests).join(master.read("handled").where(F.col("batch") == batch).select("seq"), "seq", "left_anti")


def change_outcomes(requests: DataFrame, contracts: DataFrame, farmers: DataFrame, allocations: DataFrame) -> DataFrame:
    """What becomes of each request, a row per farmer that a personal field reaches.

    Contract and allocation fields go to the contract's row, personal fields to
    every farmer who holds the contract. The last request per row and field is
    applied, earlier ones are superseded. Skipped are unknown fields, and requests
    whose contract, farmer or allocation does not exist.
    """
    rows = requests.select("seq", norm_code("contract_code").alias("contract_code"), strip("target_field").alias("target_field"), "change")
    field = F.col("target_field")
    personal = field.isin(*PERSONAL_FIELDS)
    rows = (rows.join(contracts.select("contract_code", F.lit(True).alias("in_contracts")), "contract_code", "left")
            .join(allocations.select("contract_code", F.lit(True).alias("in_allocations")), "contract_code", "left"))
    owners = farmer_links(farmers)
    rows = rows.where(personal).join(owners, "contract_code", "left").unionByName(rows.where(~personal | field.isNull()), allowMissingColumns=True)
    reason = (F.when(personal, F.when(F.col("farmer_number").isNull(), "skipped_farmer"))
              .when(field.isin(*CONTRACT_FIELDS), F.when(F.col("in_contracts").isNull(), "skipped_contract"))
              .when(field.isin(*ALLOCATION_FIELDS), F.when(F.col("in_allocations").isNull(), "skipped_allocation"))
              .otherwise("skipped_field"))
    rows = rows.withColumns({"reason": reason, "target": F.when(personal, F.col("farmer_number")).otherwise(F.col("contract_code"))})
    last = F.max(F.when(F.col("reason").isNull(), F.col("seq"))).over(Window.partitionBy("target", "target_field"))
    outcome = F.coalesce("reason", F.when(F.col("seq") == last, "applied").otherwise("superseded"))
    return rows.select("seq", "contract_code", "target_field", "change", "farmer_number", outcome.alias("outcome"))


def apply_farmer_edits(farmers: DataFrame, edits: DataFrame) -> DataFrame:
    """Farmers with the applied requests on personal fields written in; a null change sets null."""
    new = edits.groupBy("farmer_number").agg(F.map_from_entries(F.collect_list(F.struct("target_field", "change"))).alias("new"))
    rows = farmers.join(new, "farmer_number", "left")
    return rows.select(*(F.when(F.coalesce(F.map_contains_key("new", c), F.lit(False)), F.col("new")[c]).otherwise(F.col(c)).alias(c)
                         if c in PERSONAL_FIELDS else c for c in farmers.columns))


def apply_change_batch(master: PublishedTables, change_requests: DataFrame) -> DataFrame:
    """Apply the ready requests that were not handled before to all master tables, and return their outcomes.

    Allocations are derived anew only where trees, planting year or cohort changed.
    The counts per outcome are stored with the commit.
    """
    version, contracts, farmers, allocations = master.version(), *(master.read(n) for n in ("contracts", "farmers", "allocations"))
    outcomes = checkpointed(change_outcomes(unhandled(change_requests, master, "changes"), contracts, farmers, allocations))
    applied = outcomes.where(F.col("outcome") == "applied")
    edits = {"contracts": applied.where(F.col("target_field").isin(*CONTRACT_FIELDS)), "farmers": applied.where(F.col("target_field").isin(*PERSONAL_FIELDS)),
             "allocations": applied.where(F.col("target_field").isin(*ALLOCATION_FIELDS, *ALLOCATING_FIELDS))}

    def reallocated(old: DataFrame, batch: DataFrame) -> DataFrame:
        old = apply_allocation_changes(old, batch)
        affected = batch.where(F.col("target_field").isin(*ALLOCATING_FIELDS)).select("contract_code").distinct()
        new = apply_contract_changes(contracts.join(affected, "contract_code", "left_semi"), edits["contracts"])
        derived = sync_allocation_rows(new, old.join(affected, "contract_code", "left_semi")).select(*old.columns)
        return derived.unionByName(old.join(affected, "contract_code", "left_anti"))

    combine = {"contracts": apply_contract_changes, "farmers": apply_farmer_edits, "allocations": reallocated}
    # A request that reaches several farmers counts once: as applied if it is the last one for any of them.
    rank = F.when(F.col("outcome") == "applied", 0).otherwise(1)
    report = outcomes.groupBy("seq").agg(F.min_by(F.struct("contract_code", "target_field", "outcome"), F.struct(rank, "outcome")).alias("r")).select("seq", "r.*")
    counts = Observation()
    handled = appended(master, "handled", report.select(F.lit("changes").alias("batch"), "*").observe(
        counts, *(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES)))
    if sum(counts.get.values()):
        master.publish({n: master.merged(n, edits[n], combine[n]) for n in edits} | {"handled": handled}, {"outcomes": counts.get}, after=version)
    return report


def onboard_batch(master: PublishedTables, onboarding_requests: DataFrame) -> DataFrame:
    """Create the contracts of valid ready requests, link them to their farmers and log each one.

    Returns a row per request; invalid ones have no code and stay open. Existing contracts are never overwritten,
    existing farmers only gain codes.
    """
    version, contracts, farmers = master.version(), master.read("contracts"), master.read("farmers")
    requests = unhandled(onboarding_requests, master, "onboarding")
    found = checkpointed(onboard_contracts(requests, farmers, contracts))
    created = found.where("contract_code IS NOT NULL")
    given = requests.select("seq", *(clean_text(c).alias(c) for c in ("species", "strain", "land_location")), parse_day_first("planting_date").alias("planting_date"),
                            *(whole_number(c).try_cast("int").alias(c) for c in ("planting_year", "trees_contract", "planted")))
    rows = created.join(given, "seq").withColumn("loaded_at", F.current_timestamp())
    fresh = rows.join(contracts.select("contract_code"), "contract_code", "left_anti")
    typed = fresh.select(*(F.col(c).cast(t).alias(c) if c in fresh.columns else F.lit(None).cast(t).alias(c) for c, t in contracts.dtypes))
    linked = requests.drop("contract_code", "farmer_number").join(created.select("seq", "contract_code", "farmer_number"), "seq")
    log = created.select(F.lit("onboarding").alias("batch"), "seq", "contract_code", F.lit("contract").alias("target_field"), F.lit("created").alias("outcome"))
    count = Observation()
    handled = appended(master, "handled", log.observe(count, F.count(F.lit(1)).alias("created")))
    if count.get["created"]:
        master.publish({"contracts": master.merged("contracts", typed, lambda old, new: old.unionByName(new)),
                        "farmers": master.merged("farmers", linked, lambda old, new: attach_farmer_contracts(old, new).select(*farmers.columns)),
                        "handled": handled}, count.get, after=version)
    return found


# Headers of the master sheet, with white space collapsed and in lower case, and the fields of the tables that they fill.
SHEET_FIELDS = {
    "contracts": {"region": "region", "status": "status", "etp year": "etp_year int", "planting year": "planting_year int",
                  "harvest year (10 year)": "harvest_year int", "#treescontract": "trees_contract int", "#planted": "planted int",
                  "species": "species", "strain": "strain", "land location (gps)": "land_location", "latitude": "latitude double",
                  "longitude": "longitude double"},
    "farmers": {"farmer#": "farmer_number", "representative": "representative", "contract name": "contract_name", "phone": "phone",
                "email": "email", "address": "address", "shipping address": "shipping_address"},
    "allocations": {"usa allocation %": "usa_allocation_pct decimal(9,6)", "usa trees/allocation/contracted": "usa_trees_contracted int",
                    "usa trees/allocation/planted": "usa_trees_planted int", "canada allocation-tree #'s": "canada_trees_contracted int",
                    "can trees/allocation 2017": "canada_2017_trees int", "total can allocation": "total_can_allocation int"},
    "replacements": {"% of contract replaced": "pct_replaced double", "#total replacements": "total_replacements int",
                     **{f"#replace {y}": f"replace_{y} int" for y in range(25, 15, -1)}},
}


def sheet_value(column: Column, kind: str) -> Column:
    """A cell as text, whole number or decimal; what does not read as such is null."""
    if kind == "string":
        return clean_text(column)
    return (int_part(column) if kind == "int" else F.translate(strip(column), ",%", ".")).try_cast(kind)


def import_master_sheet(sheet: DataFrame, loaded_at: str | None = None) -> dict[str, DataFrame]:
    """The four master tables from the rows of the master sheet, which are all text under loose headers.

    Every row is stamped with ``loaded_at``, by default the current time. Columns
    that the sheet lacks are null; rows without a contract code are left out.
    """
    columns = {" ".join(c.split()).lower(): F.col(f"`{c}`") for c in sheet.columns}
    stamp = (F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")).alias("loaded_at")
    code = norm_code(columns["contract code"]).alias("contract_code")
    tables = {}
    for name, fields in SHEET_FIELDS.items():
        typed = [(columns.get(header, F.lit(None).cast("string")), *f"{field} string".split()[:2]) for header, field in fields.items()]
        tables[name] = sheet.select(code, *(sheet_value(c, kind).alias(field) for c, field, kind in typed), stamp).where("contract_code IS NOT NULL")
    return tables


def load_master_sheet(spark: SparkSession, sheet: DataFrame, place: str) -> DataFrame:
    """Publish the four tables of a master sheet together, and return how many rows each holds."""
    master, counts, written = PublishedTables(spark, place), {}, {}
    for name, rows in import_master_sheet(sheet).items():
        counts[name] = Observation()
        written[name] = master.written(name, rows.observe(counts[name], F.count(F.lit(1)).alias("rows")), "contract_code", BUCKETS)
    found = {name: count.get["rows"] for name, count in counts.items()}
    master.publish(written, found)
    return spark.createDataFrame(list(found.items()), "table_name string, rows long")


# ---------------------------------------------------------------- (spark, folder) entry points

def apply_change_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return apply_change_batch(publish_master_data(spark, t, run_folder(spark, "master")), t.change_requests)


def onboard_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return onboard_batch(publish_master_data(spark, t, run_folder(spark, "master")), t.onboarding_requests)
