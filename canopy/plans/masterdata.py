"""Master data: contracts, farmers, funding allocations and change requests.

Each mutation is a pure ``(target, changes) -> new target`` transformation;
writing the result is a separate step, so a dry run simply skips the write.
Farmer-to-contract links are arrays on the farmer row; they are exploded into
a (farmer, code) edge table and joined by equality, never by array search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.config import COP_YEARS, COUNTRIES, FARMER_BANDS, MIXED_YEARS, MODERN_COHORT_YEAR
from canopy.functions.dates import parse_day_first
from canopy.functions.domain import cohort_pools, region_from_name, region_from_prefix
from canopy.functions.geo import transverse_mercator
from canopy.functions.numbers import int_part, whole_number
from canopy.functions.text import clean_text, is_blank, non_blank, norm_code, strip
from canopy.operators.latest import (current_allocations, current_contracts, newest_measured_metrics,
                                     newest_metrics, with_code)
from canopy.operators.ranking import numbered_within_groups
from canopy.session import run_folder
from canopy.sources.tables import Tables

# Contract fields a change request may edit, and which of them are whole numbers.
CONTRACT_FIELDS = ("status", "planted", "trees_contract", "planting_year", "etp_year", "report_filter",
                   "species", "strain", "land_location")
NUMERIC_FIELDS = ("planted", "trees_contract", "planting_year", "etp_year")
# Farmer fields that a change to one contract carries to all of the farmer's contracts.
PERSONAL_FIELDS = ("representative", "phone", "email", "address", "shipping_address", "contract_name")
# Allocation fields a change request may edit.
ALLOCATION_FIELDS = ("etp_type", "usa_allocation_pct")
# Reason code of a change that applies to every contract of the farmer.
FARMER_WIDE_REASON = 5


def is_state(c, state: str):
    """Request state test: trimmed of spaces and NBSP, case-blind."""
    return F.coalesce(F.lower(strip(c)) == state, F.lit(False))


def farmer_links(farmer_records: DataFrame) -> DataFrame:
    """(farmer_number, contract_code) edges from the farmers' code arrays, normalised and distinct."""
    return (farmer_records
            .select("farmer_number", F.explode(F.coalesce("contract_codes", F.array().cast("array<string>")))
                    .alias("contract_code"))
            .select("farmer_number", norm_code("contract_code").alias("contract_code"))
            .filter(F.col("contract_code").isNotNull()).distinct())


def expand_farmer_contracts(farmer_records: DataFrame) -> DataFrame:
    """One row per farmer and contract code, with the code's country."""
    return farmer_links(farmer_records).withColumn("region", region_from_prefix("contract_code"))


def contract_farmer_link(contract_loads: DataFrame, farmer_records: DataFrame,
                         fund_allocations: DataFrame) -> DataFrame:
    """Each current contract with every farmer listing it and its allocation type."""
    cur = current_contracts(contract_loads).select("contract_code")
    links = farmer_links(farmer_records).join(
        farmer_records.select("farmer_number", "representative"), "farmer_number", "left")
    alloc = current_allocations(fund_allocations).select("contract_code", "etp_type")
    return (cur.join(links, "contract_code", "left").join(alloc, "contract_code", "left")
            .select("contract_code", "farmer_number", "representative", "etp_type"))


def master_join(farmer_records: DataFrame, contract_loads: DataFrame, fund_allocations: DataFrame,
                metric_history: DataFrame) -> DataFrame:
    """Full outer join of farmer links, current contracts, allocations and current survival on code."""
    links = farmer_links(farmer_records)
    cur = current_contracts(contract_loads).select("contract_code", "status", "trees_contract")
    alloc = current_allocations(fund_allocations).select("contract_code", "etp_type")
    surv = (newest_metrics(metric_history).filter(F.col("survival").isNotNull())
            .select("contract_code", F.col("survival").alias("current_survival_pct")))
    j = links.join(cur, "contract_code", "full").join(alloc, "contract_code", "full").join(surv, "contract_code", "full")
    farmer = F.when(is_blank("farmer_number"), F.lit("NO_FARMER")).otherwise(F.col("farmer_number"))
    return j.select("contract_code", farmer.alias("farmer_number"), "status", "trees_contract", "etp_type",
                    "current_survival_pct")


def active_contracts(farmer_records: DataFrame, contract_loads: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Farmer contracts present in the contract table or in the metrics, with their newest metrics."""
    links = farmer_links(farmer_records)
    cur = current_contracts(contract_loads)
    known = cur.select("contract_code").unionByName(
        with_code(metric_history).select("contract_code")).filter(F.col("contract_code").isNotNull()).distinct()
    latest = newest_metrics(metric_history).select(
        "contract_code", "inventory_year", "inventory_date", "survival", "mortality", "total_trees")
    return (links.join(known, "contract_code", "left_semi")
            .join(cur.select("contract_code", "region", "status", "planting_year", "trees_contract"), "contract_code", "left")
            .join(latest, "contract_code", "left"))


def farmer_profile(farmer_records: DataFrame) -> DataFrame:
    """Farmer details; a blank contract name falls back to the name on the farmer's highest-coded named contract."""
    own = clean_text("contract_name")
    links = farmer_links(farmer_records)
    named = farmer_records.filter(own.isNotNull()).select(
        F.col("farmer_number").alias("_other"), own.alias("_name"))
    name_by_code = (links.join(named, links["farmer_number"] == named["_other"])
                    .groupBy("contract_code").agg(F.min_by("_name", "_other").alias("_name")))
    fallback = (links.join(name_by_code, "contract_code")
                .groupBy("farmer_number").agg(F.max_by("_name", "contract_code").alias("_fallback")))
    return (farmer_records.join(fallback, "farmer_number", "left")
            .select("farmer_number", "representative", "email", "phone",
                    F.coalesce(own, F.when(own.isNull(), F.col("_fallback"))).alias("contract_name")))


def farmer_link_audit(contract_loads: DataFrame, farmer_records: DataFrame) -> DataFrame:
    """Contracts no farmer lists, contracts several farmers claim, and single farmers without contact."""
    cur = current_contracts(contract_loads).select("contract_code")
    links = farmer_links(farmer_records)
    per = links.groupBy("contract_code").agg(F.array_sort(F.collect_set("farmer_number")).alias("farmers"))
    contact = farmer_records.select("farmer_number", (is_blank("phone") & is_blank("email")).alias("_no_contact"))
    j = cur.join(per, "contract_code", "left").withColumn(
        "farmers", F.coalesce("farmers", F.array().cast("array<string>")))
    n = F.size("farmers")
    j = j.withColumn("_only", F.when(n == 1, F.col("farmers")[0]))
    j = j.join(contact, j["_only"] == contact["farmer_number"], "left")
    state = F.when(n == 0, F.lit("unlinked")).when(n > 1, F.lit("shared")).otherwise(F.lit("linked"))
    return j.select("contract_code", "farmers", state.alias("state"),
                    F.when(n == 1, F.col("_no_contact")).alias("missing_contact"))


# ---------------------------------------------------------------- change requests

def ready_requests(change_requests: DataFrame) -> DataFrame:
    return change_requests.filter(is_state("change_in_db", "ready"))


def changelog_outcomes(change_requests: DataFrame, current: DataFrame) -> DataFrame:
    """Outcome of each ready request against the current contracts.

    ``skipped_field`` for fields outside the contract table, ``skipped_contract``
    for codes with no current contract, else ``applied`` for the last request
    per (code, field) and ``superseded`` for earlier ones.
    """
    req = ready_requests(change_requests).select(
        "seq", norm_code("contract_code").alias("contract_code"), strip("target_field").alias("target_field"), "change")
    known = current.select(F.col("contract_code").alias("_known"))
    req = req.join(known, req["contract_code"] == known["_known"], "left")
    last = (req.filter(F.col("_known").isNotNull() & F.col("target_field").isin(*CONTRACT_FIELDS))
            .groupBy("contract_code", "target_field").agg(F.max("seq").alias("_last")))
    req = req.join(last, ["contract_code", "target_field"], "left")
    outcome = (F.when(~F.col("target_field").isin(*CONTRACT_FIELDS), F.lit("skipped_field"))
               .when(F.col("_known").isNull(), F.lit("skipped_contract"))
               .when(F.col("seq") == F.col("_last"), F.lit("applied"))
               .otherwise(F.lit("superseded")))
    return req.select("seq", "contract_code", "target_field", "change", outcome.alias("outcome"))


def apply_contract_changes(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Current contracts with every applied request written in; a null change sets null."""
    applied = outcomes.filter(F.col("outcome") == "applied")
    aggs = []
    for f in CONTRACT_FIELDS:
        hit = F.col("target_field") == f
        aggs.append(F.max(F.when(hit, F.lit(True))).alias(f"_has_{f}"))
        aggs.append(F.max_by(F.when(hit, F.col("change")), F.when(hit, F.col("seq"))).alias(f"_new_{f}"))
    edits = applied.groupBy("contract_code").agg(*aggs)
    j = current.join(edits, "contract_code", "left")
    for f in CONTRACT_FIELDS:
        new = F.col(f"_new_{f}")
        new = int_part(new).try_cast("int") if f in NUMERIC_FIELDS else new
        j = j.withColumn(f, F.when(F.coalesce(F.col(f"_has_{f}"), F.lit(False)), new).otherwise(F.col(f)))
    return j.drop(*[c for c in j.columns if c.startswith("_has_") or c.startswith("_new_")])


def apply_changelog(change_requests: DataFrame, contract_loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes per ready request, updated current contracts)."""
    current = current_contracts(contract_loads)
    outcomes = changelog_outcomes(change_requests, current)
    return outcomes.drop("change"), apply_contract_changes(current, outcomes)


def propagate_farmer_changes(change_requests: DataFrame, farmer_records: DataFrame) -> DataFrame:
    """Farmer-wide personal-field requests fanned out to every contract of the same farmer.

    A ready request with reason 5 on a personal field reaches all contracts of
    each farmer listing its contract (only its own contract if no farmer lists
    it). Returns one row per (request, reached contract) and, per farmer and
    field, whether it is the winning (last) request.
    """
    req = ready_requests(change_requests).select(
        "seq", norm_code("contract_code").alias("source_code"), strip("target_field").alias("target_field"),
        "change", int_part("reason_id").alias("reason"))
    wide = req.filter(F.col("target_field").isin(*PERSONAL_FIELDS) & (F.col("reason") == FARMER_WIDE_REASON))
    links = farmer_links(farmer_records)
    owner = links.select(F.col("farmer_number"), F.col("contract_code").alias("source_code"))
    reached = wide.join(owner, "source_code", "left")
    fan = (reached.join(links.withColumnRenamed("contract_code", "target_code"), "farmer_number", "left")
           .withColumn("contract_code", F.coalesce("target_code", "source_code")).drop("target_code"))
    # Contracts that no farmer lists compete with nobody else's requests.
    last = Window.partitionBy("farmer_number", F.when(F.col("farmer_number").isNull(), F.col("contract_code")), "target_field")
    fan = fan.withColumn("winning", F.col("seq") == F.max("seq").over(last))
    return fan.select("seq", "source_code", "farmer_number", "contract_code", "target_field", "change", "winning")


def apply_farmer_changes(farmer_records: DataFrame, fanned: DataFrame) -> DataFrame:
    """Farmers with the winning personal-field changes written in."""
    win = fanned.filter(F.col("winning") & F.col("farmer_number").isNotNull())
    aggs = []
    for f in PERSONAL_FIELDS:
        hit = F.col("target_field") == f
        aggs.append(F.max(F.when(hit, F.lit(True))).alias(f"_has_{f}"))
        aggs.append(F.max_by(F.when(hit, F.col("change")), F.when(hit, F.col("seq"))).alias(f"_new_{f}"))
    edits = win.groupBy("farmer_number").agg(*aggs)
    j = farmer_records.join(edits, "farmer_number", "left")
    for f in PERSONAL_FIELDS:
        j = j.withColumn(f, F.when(F.coalesce(F.col(f"_has_{f}"), F.lit(False)), F.col(f"_new_{f}")).otherwise(F.col(f)))
    return j.select(*farmer_records.columns)


def apply_allocation_changes(allocations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Current allocations with the applied requests on their fields written in."""
    aggs = []
    for f in ALLOCATION_FIELDS:
        hit = F.col("target_field") == f
        aggs.append(F.max(F.when(hit, F.lit(True))).alias(f"_has_{f}"))
        aggs.append(F.max_by(F.when(hit, F.col("change")), F.when(hit, F.col("seq"))).alias(f"_new_{f}"))
    edits = outcomes.filter((F.col("outcome") == "applied") & F.col("target_field").isin(*ALLOCATION_FIELDS)).groupBy("contract_code").agg(*aggs)
    j = allocations.join(edits, "contract_code", "left")
    j = j.withColumn("etp_type", F.when(F.coalesce("_has_etp_type", F.lit(False)), clean_text("_new_etp_type"))
                     .otherwise(F.col("etp_type")))
    share = F.regexp_replace(strip("_new_usa_allocation_pct"), ",", ".").try_cast("decimal(9,6)")
    j = j.withColumn("usa_allocation_pct", F.when(F.coalesce("_has_usa_allocation_pct", F.lit(False)), share)
                     .otherwise(F.col("usa_allocation_pct")))
    return j.select(*allocations.columns)


# ---------------------------------------------------------------- onboarding

def onboard_contracts(onboarding_requests: DataFrame, farmer_records: DataFrame,
                      contract_loads: DataFrame) -> DataFrame:
    """Codes and farmer numbers for valid ready onboarding requests, in request order."""
    req = onboarding_requests.filter(is_state("change_in_db", "ready")).select(
        "seq", region_from_name("region").alias("region"), strip("farmer_number").alias("given_farmer"),
        whole_number("planting_year").try_cast("int").alias("planting_year"),
        whole_number("trees_contract").alias("_trees"), clean_text("status").alias("_status"))
    valid = F.col("region").isNotNull() & F.col("planting_year").isNotNull() & F.col("_trees").isNotNull()
    req = req.withColumn("_valid", valid)

    codes = (with_code(contract_loads).select("contract_code")
             .unionByName(farmer_links(farmer_records).select("contract_code")))
    prefix = F.regexp_extract("contract_code", r"^([A-Z]+)[0-9]+$", 1)
    number = F.regexp_extract("contract_code", r"^[A-Z]+([0-9]+)$", 1).try_cast("bigint")
    top_code = (codes.select(prefix.alias("region"), number.alias("_n")).filter(F.col("region").isin(*COUNTRIES))
                .groupBy("region").agg(F.max("_n").alias("_top_code")))

    valid_req = numbered_within_groups(req.filter("_valid"), ["region"], ["seq"], "_pos")
    known = farmer_records.select(strip("farmer_number").alias("given_farmer"), F.lit(True).alias("_known"))
    valid_req = valid_req.join(known, "given_farmer", "left")
    needs_new = valid_req.filter(F.col("_known").isNull())
    band = F.create_map(*[x for cc, d in FARMER_BANDS.items() for x in (F.lit(cc), F.lit(d))])
    needs_new = numbered_within_groups(needs_new.withColumn("_band", band[F.col("region")]), ["_band"], ["seq"], "_fpos")
    nums = farmer_records.select(strip("farmer_number").try_cast("bigint").alias("_fn")).filter(F.col("_fn").isNotNull())
    band_top = (nums.select(F.substring(F.col("_fn").cast("string"), 1, 1).cast("int").alias("_band"), "_fn")
                .groupBy("_band").agg(F.max("_fn").alias("_top_farmer")))
    new_numbers = needs_new.join(band_top, "_band", "left").select(
        "seq", (F.coalesce("_top_farmer", F.col("_band") * 10000) + F.col("_fpos")).cast("string").alias("_new_farmer"))

    out = (req.join(valid_req.select("seq", "_pos", "_known"), "seq", "left")
           .join(top_code, "region", "left").join(new_numbers, "seq", "left"))
    n = (F.coalesce("_top_code", F.lit(0)) + F.col("_pos")).cast("string")
    code = F.when(F.col("_valid"), F.concat(F.col("region"), F.lpad(n, F.greatest(F.length(n), F.lit(4)), "0")))
    farmer = F.when(F.col("_valid"), F.when(F.col("_known"), F.col("given_farmer")).otherwise(F.col("_new_farmer")))
    return out.select("seq", code.alias("contract_code"), "region", farmer.alias("farmer_number"),
                      F.col("planting_year").alias("etp_year"), (F.col("planting_year") + 10).alias("harvest_year"),
                      F.coalesce("_status", F.lit("Pending")).alias("status"))


def attach_farmer_contracts(farmer_records: DataFrame, onboarding_requests: DataFrame) -> DataFrame:
    """Farmers after linking ready requests' codes: new farmers inserted, existing ones only gain codes."""
    req = onboarding_requests.filter(is_state("change_in_db", "ready")).select(
        "seq", strip("farmer_number").alias("farmer_number"), norm_code("contract_code").alias("contract_code"),
        "representative", "phone", "email", "address", "shipping_address", "contract_name")
    req = req.filter(non_blank("farmer_number") & F.col("contract_code").isNotNull())
    present = farmer_links(farmer_records)
    new_links = (req.join(present, ["farmer_number", "contract_code"], "left_anti")
                 .groupBy("farmer_number", "contract_code").agg(F.min("seq").alias("_first")))
    added = new_links.groupBy("farmer_number").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_first", "contract_code"))), lambda s: s["contract_code"])
        .alias("_added"))
    existing = farmer_records.withColumn("_k", strip("farmer_number"))
    updated = existing.join(added, existing["_k"] == added["farmer_number"], "left").select(
        existing["farmer_number"], "representative", "phone", "email", "address", "shipping_address",
        "contract_name",
        F.concat(F.coalesce("contract_codes", F.array().cast("array<string>")),
                 F.coalesce("_added", F.array().cast("array<string>"))).alias("contract_codes"))
    first_req = (req.join(existing.select(F.col("_k").alias("farmer_number")), "farmer_number", "left_anti")
                 .groupBy("farmer_number").agg(F.min_by(F.struct("representative", "phone", "email", "address",
                                                                 "shipping_address", "contract_name"), "seq").alias("p")))
    inserted = first_req.join(added, "farmer_number").select(
        "farmer_number", "p.representative", "p.phone", "p.email", "p.address", "p.shipping_address",
        "p.contract_name", F.col("_added").alias("contract_codes"))
    return updated.unionByName(inserted)


def replay_done_requests(onboarding_requests: DataFrame, contract_loads: DataFrame) -> DataFrame:
    """Contracts to rebuild from done requests whose code is missing from the master data."""
    done = onboarding_requests.filter(is_state("change_in_db", "done")).withColumn("contract_code", norm_code("contract_code"))
    done = done.filter(F.col("contract_code").isNotNull())
    loaded = with_code(contract_loads).select("contract_code").filter(F.col("contract_code").isNotNull())
    missing = done.join(loaded, "contract_code", "left_anti")
    first = missing.groupBy("contract_code").agg(
        F.min_by(F.struct("seq", "region", "planting_year", "trees_contract"), "seq").alias("r"))
    return first.select("contract_code", "r.seq", "r.region",
                        whole_number("r.planting_year").try_cast("int").alias("planting_year"),
                        whole_number("r.trees_contract").try_cast("int").alias("trees_contract"))


def purge_contracts(contract_loads: DataFrame, fund_allocations: DataFrame, farmer_records: DataFrame,
                    codes: DataFrame) -> dict[str, DataFrame]:
    """Remove contracts (``codes``: one column ``contract_code``) from every master table.

    Returns the summary and the three tables without the purged contracts.
    Farmers whose non-empty array held only purged codes are dropped.
    """
    purge = codes.select(norm_code("contract_code").alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    purge = purge.withColumn("_hit", F.lit(True))

    loads_t = contract_loads.join(purge, norm_code(contract_loads["contract_code"]) == purge["_p"], "left")
    alloc_t = fund_allocations.join(purge, norm_code(fund_allocations["contract_code"]) == purge["_p"], "left")
    entries = farmer_records.select("farmer_number", F.posexplode_outer("contract_codes").alias("_pos", "_code"))
    entries = entries.join(purge, norm_code(entries["_code"]) == purge["_p"], "left")
    per_farmer = entries.groupBy("farmer_number").agg(
        F.count("_code").alias("_n"), F.count_if(F.coalesce("_hit", F.lit(False))).alias("_removed"),
        F.array_sort(F.collect_list(F.when(F.col("_hit").isNull() & F.col("_pos").isNotNull(),
                                           F.struct("_pos", "_code")))).alias("_kept"))
    dropped = (F.col("_n") > 0) & (F.col("_removed") == F.col("_n"))
    per_farmer = per_farmer.withColumn("_dropped", dropped)
    summary = (loads_t.agg(F.count_if(F.coalesce("_hit", F.lit(False))).alias("rows_removed"))
               .select(F.lit("contract_loads").alias("table_name"), "rows_removed", F.lit(0).cast("bigint").alias("codes_unlinked"))
               .unionByName(alloc_t.agg(F.count_if(F.coalesce("_hit", F.lit(False))).alias("rows_removed"))
                            .select(F.lit("fund_allocations").alias("table_name"), "rows_removed",
                                    F.lit(0).cast("bigint").alias("codes_unlinked")))
               .unionByName(per_farmer.agg(F.count_if("_dropped").alias("rows_removed"),
                                           F.coalesce(F.sum(F.when(~F.col("_dropped"), F.col("_removed"))), F.lit(0))
                                           .cast("bigint").alias("codes_unlinked"))
                            .select(F.lit("farmer_records").alias("table_name"), "rows_removed", "codes_unlinked")))
    kept_farmers = (farmer_records.join(per_farmer.filter(~F.col("_dropped")).select("farmer_number", "_kept", "_removed"),
                                        "farmer_number", "inner")
                    .withColumn("contract_codes", F.when(F.col("_removed") > 0, F.transform("_kept", lambda s: s["_code"]))
                                .otherwise(F.col("contract_codes")))
                    .select(*farmer_records.columns))
    return {"summary": summary,
            "contract_loads": loads_t.filter(F.col("_hit").isNull()).drop("_p", "_hit"),
            "fund_allocations": alloc_t.filter(F.col("_hit").isNull()).drop("_p", "_hit"),
            "farmer_records": kept_farmers}


def change_audit_trail(change_requests: DataFrame, run_date=None) -> DataFrame:
    """One log line per ready request with a code: date, contract, state and note."""
    day = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    req = ready_requests(change_requests).withColumn("contract_code", norm_code("contract_code"))
    req = req.filter(F.col("contract_code").isNotNull())
    return req.select("seq", "contract_code", F.date_format(day, "dd/MM/yyyy").alias("logged_on"),
                      F.lit("Done").alias("state"),
                      F.concat(F.col("target_field"), F.lit(": "), F.coalesce("change", F.lit(""))).alias("note"))


def clean_text_and_numbers(change_requests: DataFrame) -> DataFrame:
    """Request values normalised: blank to null, integer parts, numbered labels without their prefix."""
    c = clean_text("change")
    return change_requests.select(
        "seq", c.alias("change_clean"), int_part(c).alias("change_int"),
        int_part("reason_id").try_cast("int").alias("reason_int"),
        F.regexp_replace(c, r"^[0-9]+\) ?", "").alias("label"))


def conform_to_schema(onboarding_requests: DataFrame) -> DataFrame:
    """Onboarding requests cast to the typed contract layout."""
    return onboarding_requests.select(
        "seq", clean_text("contract_code").alias("contract_code"), clean_text("region").alias("region"),
        int_part("planting_year").try_cast("int").alias("planting_year"),
        int_part("trees_contract").try_cast("int").alias("trees_contract"),
        int_part("planted").try_cast("int").alias("planted"),
        parse_day_first("planting_date").alias("planting_date"),
        clean_text("species").alias("species"), clean_text("strain").alias("strain"),
        clean_text("status").alias("status"), clean_text("land_location").alias("land_location"),
        F.lit(None).cast("int").alias("harvest_year"))


# ---------------------------------------------------------------- allocation rules

def sync_allocation_rows(contracts: DataFrame, allocations: DataFrame) -> DataFrame:
    """Allocations re-derived from cohort year and contracted trees (contracts with both)."""
    c = contracts.select("contract_code", "etp_year", F.col("trees_contract").alias("_t"))
    j = allocations.join(c, "contract_code", "inner")
    y, t = F.col("etp_year"), F.col("_t")
    etp0, cop0 = F.coalesce("contracted_etp", F.lit(0)), F.coalesce("contracted_cop", F.lit(0))
    keep = y.isin(*MIXED_YEARS) & F.coalesce(etp0 + cop0 == t, F.lit(False))
    etp = F.when(y.isin(*COP_YEARS), F.lit(0)).when(keep, F.col("contracted_etp")).otherwise(t)
    cop = F.when(y.isin(*COP_YEARS), t).when(keep, F.col("contracted_cop")).otherwise(F.lit(0))
    c2017 = F.when(y == 2017, t).otherwise(F.lit(0))
    old = etp0 + cop0
    changed = F.coalesce((old != 0) & (old != t), F.lit(False))
    return (j.withColumn("changed", changed)
            .withColumn("contracted_etp", etp.cast("int")).withColumn("contracted_cop", cop.cast("int"))
            .withColumn("canada_2017_trees", c2017.cast("int")).drop("etp_year", "_t"))


def sync_allocations(contract_loads: DataFrame, fund_allocations: DataFrame) -> DataFrame:
    """Pool allocation re-derived per contract, flagging changed totals."""
    out = sync_allocation_rows(current_contracts(contract_loads), current_allocations(fund_allocations))
    return out.select("contract_code", "contracted_etp", "contracted_cop", "canada_2017_trees", "changed")


def backfill_allocations(contract_loads: DataFrame, fund_allocations: DataFrame) -> DataFrame:
    """Allocations created or filled for active contracts of recent cohorts."""
    cur = current_contracts(contract_loads).filter(is_state("status", "active") & (F.col("etp_year") > 2018))
    alloc = current_allocations(fund_allocations).select(
        "contract_code", "contracted_etp", "planted_etp", F.lit(True).alias("_has"))
    j = cur.select("contract_code", "trees_contract", "planted").join(alloc, "contract_code", "left")

    def empty(c):
        return F.coalesce(F.col(c), F.lit(0)) == 0

    fill = empty("contracted_etp") & empty("planted_etp")
    action = F.when(F.col("_has").isNull(), F.lit("insert")).when(fill, F.lit("fill")).otherwise(F.lit("keep"))
    j = j.withColumn("action", action)
    write = F.col("action").isin("insert", "fill")
    j = (j.withColumn("contracted_etp", F.when(write, F.col("trees_contract")).otherwise(F.col("contracted_etp")))
         .withColumn("planted_etp", F.when(write, F.col("planted")).otherwise(F.col("planted_etp"))))
    return j.select("contract_code", "action", F.col("contracted_etp").cast("int"), F.col("planted_etp").cast("int"),
                    (empty("contracted_etp") | empty("planted_etp")).alias("still_missing"))


def repair_modern_allocations(contract_loads: DataFrame, fund_allocations: DataFrame) -> DataFrame:
    """Allocations of cohorts from 2024 on forced to the US pool."""
    cur = current_contracts(contract_loads).filter(F.col("etp_year") >= MODERN_COHORT_YEAR).select("contract_code")
    alloc = current_allocations(fund_allocations).join(cur, "contract_code", "left_semi")
    bad = F.coalesce(F.col("contracted_cop") != 0, F.lit(False)) | F.coalesce(strip("etp_type") != "ETP", F.lit(True))
    return alloc.filter(bad).select("contract_code", F.lit("ETP").alias("etp_type"), F.lit(0).alias("contracted_cop"),
                                    F.lit(0).alias("planted_cop"), "contracted_etp")


def contract_positions(contract_loads: DataFrame) -> DataFrame:
    """Every current contract on one flat map in metres (UTM zone 17 north), to measure distances between plantations.

    The newest load counts; among rows of that moment the greatest latitude, then
    longitude. x and y are null without a usable position: a coordinate missing or
    not a number, beyond 84 degrees of latitude or 45 degrees from the meridian.
    """
    newest = (contract_loads.select(norm_code("contract_code").alias("contract_code"), "loaded_at", "latitude", "longitude")
              .where("contract_code is not null").groupBy("contract_code")
              .agg(F.max(F.struct("loaded_at", "latitude", "longitude")).alias("r")).select("contract_code", "r.latitude", "r.longitude"))
    meridian = -81.0
    usable = (F.abs("latitude") <= 84) & (F.abs(F.col("longitude") - meridian) <= 45)
    x, y = transverse_mercator(F.col("latitude"), F.col("longitude"), meridian)
    return newest.select("contract_code", "latitude", "longitude", F.when(usable, x + 500_000).alias("x"), F.when(usable, y).alias("y"))


def contract_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    return contract_positions(Tables(spark, folder).contract_loads)


def classify_allocation(contract_loads: DataFrame, fund_allocations: DataFrame) -> DataFrame:
    """Cohort pools and the contract's own pool label."""
    cur = current_contracts(contract_loads).select("contract_code", "etp_year")
    alloc = current_allocations(fund_allocations).select(
        "contract_code", "canada_trees_contracted", "total_can_allocation", "canada_2017_trees", "usa_allocation_pct")
    j = cur.join(alloc, "contract_code", "left")
    return j.select("contract_code", "etp_year", cohort_pools(F.col("etp_year")).alias("cohort_pools"), contract_pool_label().alias("contract_label"))


def contract_pool_label() -> Column:
    """The pool label of a contract from its cohort, Canadian tree counts and US share."""
    y = F.col("etp_year")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    can = z("canada_trees_contracted") + z("total_can_allocation") + F.when(y == 2017, z("canada_2017_trees")).otherwise(0)
    share = F.col("usa_allocation_pct")
    return (F.when(y.isin(*COP_YEARS), F.when(can > 0, F.lit("COP")).otherwise(F.lit("")))
            .when(y.isin(*MIXED_YEARS), F.when(share == 1, F.lit("ETP")).when(share == 0, F.lit("COP"))
                  .when((share > 0) & (share < 1), F.lit("COP/ETP")).otherwise(F.lit("")))
            .otherwise(F.lit("ETP")))


def split_survivors(fund_allocations: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Current surviving trees split between the US and Canadian pools."""
    alloc = current_allocations(fund_allocations)
    n = newest_measured_metrics(metric_history).select("contract_code", F.col("total_trees").alias("_n"))
    j = alloc.join(n, "contract_code", "left")
    kind = strip("etp_type")
    share = F.coalesce(F.col("usa_allocation_pct"), F.lit(0).cast("decimal(9,6)"))
    mixed_etp = F.ceil(F.col("_n").cast("decimal(20,0)") * share).cast("bigint")
    etp = (F.when(kind == "ETP", F.col("_n")).when(kind == "COP", F.lit(0))
           .when(kind == "ETP/COP", mixed_etp).otherwise(F.lit(0)))
    cop = (F.when(kind == "ETP", F.lit(0)).when(kind == "COP", F.col("_n"))
           .when(kind == "ETP/COP", F.col("_n") - mixed_etp).otherwise(F.lit(0)))
    known = F.col("_n").isNotNull()
    return j.select("contract_code",
                    F.when(known, etp).otherwise(F.col("surviving_etp")).cast("int").alias("surviving_etp"),
                    F.when(known, cop).otherwise(F.col("surviving_cop")).cast("int").alias("surviving_cop"))


def replacement_rates(replacement_log: DataFrame, contract_loads: DataFrame) -> DataFrame:
    """Trees replaced per contract and year, strains in first-seen order, and share of contracted trees."""
    ready = replacement_log.filter(is_state("change_in_db", "ready")).withColumn("contract_code", norm_code("contract_code"))
    totals = ready.groupBy("contract_code", "year").agg(F.sum("trees_replaced").cast("bigint").alias("replaced"))
    firsts = (ready.filter(F.col("species_strain").isNotNull())
              .groupBy("contract_code", "year", "species_strain").agg(F.min("seq").alias("_first")))
    strains = firsts.groupBy("contract_code", "year").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_first", "species_strain"))),
                                 lambda s: s["species_strain"]), " | ").alias("strains"))
    cur = current_contracts(contract_loads).select("contract_code", "trees_contract")
    j = (totals.join(strains, (totals["contract_code"] == strains["contract_code"])
                     & totals["year"].eqNullSafe(strains["year"]), "left")
         .select(totals["contract_code"], totals["year"], "replaced", F.coalesce("strains", F.lit("")).alias("strains"))
         .join(cur, "contract_code", "left"))
    return j.select("contract_code", "year", "replaced", "strains",
                    F.when(F.col("trees_contract") > 0, F.col("replaced") / F.col("trees_contract")).alias("pct"))


def keep_newest_n(contract_loads: DataFrame, n: int = 2) -> DataFrame:
    """Distinct master-row versions per contract ranked newest first; the newest n are kept."""
    df = with_code(contract_loads).filter(F.col("contract_code").isNotNull()).distinct()
    others = [c for c in df.columns if c not in ("contract_code", "loaded_at")]
    ranked = numbered_within_groups(df, ["contract_code"],
                                    [F.col("loaded_at").desc(), F.struct(*others).cast("string")], "rank")
    return ranked.select("contract_code", "loaded_at", "rank",
                         F.when(F.col("rank") <= n, F.lit("keep")).otherwise(F.lit("expire")).alias("action"))


# ---------------------------------------------------------------- (spark, folder) entry points

def expand_farmer_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    return expand_farmer_contracts(Tables(spark, folder).farmer_records)


def contract_farmer_link_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contract_farmer_link(t.contract_loads, t.farmer_records, t.fund_allocations)


def master_join_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return master_join(t.farmer_records, t.contract_loads, t.fund_allocations, t.metric_history)


def active_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return active_contracts(t.farmer_records, t.contract_loads, t.metric_history)


def farmer_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return farmer_profile(Tables(spark, folder).farmer_records)


def farmer_link_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return farmer_link_audit(t.contract_loads, t.farmer_records)


def apply_changelog_job(spark: SparkSession, folder: str, dry_run: bool = False) -> DataFrame:
    """Outcomes of the ready requests; unless a dry run, the updated contracts and the counts per outcome are written."""
    t = Tables(spark, folder)
    outcomes, contracts = apply_changelog(t.change_requests, t.contract_loads)
    if not dry_run:
        base = run_folder(spark, "changelog")
        contracts.write.parquet(f"{base}/contracts")
        outcomes.groupBy("outcome").count().write.json(f"{base}/outcome_counts")
    return outcomes


def propagate_farmer_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return propagate_farmer_changes(t.change_requests, t.farmer_records)


def attach_farmer_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attach_farmer_contracts(t.farmer_records, t.onboarding_requests).select(
        "farmer_number", "representative", "contract_codes")


def replay_done_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return replay_done_requests(t.onboarding_requests, t.contract_loads)


def purge_contracts_job(spark: SparkSession, folder: str, preview: bool = False) -> DataFrame:
    """Purge the contracts whose current status is 'Rescinded'; unless previewing, write the tables."""
    t = Tables(spark, folder)
    codes = current_contracts(t.contract_loads).filter(strip("status") == "Rescinded").select("contract_code")
    out = purge_contracts(t.contract_loads, t.fund_allocations, t.farmer_records, codes)
    if not preview:
        base = run_folder(spark, "purge")
        for name in ("contract_loads", "fund_allocations", "farmer_records"):
            out[name].write.mode("overwrite").parquet(f"{base}/{name}")
    return out["summary"]


def change_audit_trail_job(spark: SparkSession, folder: str) -> DataFrame:
    return change_audit_trail(Tables(spark, folder).change_requests)


def clean_text_and_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_text_and_numbers(Tables(spark, folder).change_requests)


def conform_to_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_to_schema(Tables(spark, folder).onboarding_requests)


def sync_allocations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sync_allocations(t.contract_loads, t.fund_allocations)


def backfill_allocations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return backfill_allocations(t.contract_loads, t.fund_allocations)


def repair_modern_allocations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return repair_modern_allocations(t.contract_loads, t.fund_allocations)


def classify_allocation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return classify_allocation(t.contract_loads, t.fund_allocations)


def split_survivors_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return split_survivors(t.fund_allocations, t.metric_history)


def replacement_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return replacement_rates(t.replacement_log, t.contract_loads)


def keep_newest_n_job(spark: SparkSession, folder: str) -> DataFrame:
    return keep_newest_n(Tables(spark, folder).contract_loads)
