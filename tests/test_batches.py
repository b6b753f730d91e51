"""Batches over published master tables, on rows made up here; names, numbers and addresses are invented."""

import datetime

import pytest
from pyspark.sql import functions as F

from canopy.plans import batches, metrics, storage
from canopy.session import run_folder
from canopy.sources.published import PublishedTables

DAY = datetime.datetime(2024, 1, 1)
CONTRACTS = ("contract_code string, region string, status string, report_filter string, etp_year int, planting_year int, planting_date date, harvest_year int, "
             "trees_contract int, planted int, species string, strain string, land_location string, latitude double, longitude double, loaded_at timestamp")
FARMERS = ("farmer_number string, representative string, phone string, email string, address string, shipping_address string, contract_name string, "
           "contract_codes array<string>")
ALLOCATIONS = ("contract_code string, etp_type string, usa_allocation_pct decimal(9,6), canada_2017_trees int, contracted_cop int, planted_cop int, "
               "contracted_etp int, planted_etp int, loaded_at timestamp")
REQUESTS = "seq long, contract_code string, target_field string, change string, reason_id string, change_in_db string"


class Given:
    """The stored tables that a master set starts from."""

    def __init__(self, spark):
        codes = [(f"CR{i:04d}", "CR", "Active", None, 2020, 2020, None, 2030, 100, 90, *[None] * 5, DAY) for i in range(1, 41)]
        self.contract_loads = spark.createDataFrame(codes, CONTRACTS)
        self.farmer_records = spark.createDataFrame(
            [("20001", "Ana", "1", *[None] * 4, ["CR0001", "cr0002 "]), ("20002", "Ben", "2", *[None] * 4, ["CR0002"]), ("20003", "Cy", "3", *[None] * 4, None)], FARMERS)
        self.fund_allocations = spark.createDataFrame(
            [("CR0001", "ETP", None, 0, 5, 0, 7, 0, DAY), ("CR0002", "ETP", None, 0, 5, 0, 7, 0, DAY), ("ZZ0001", "COP", None, 0, 1, 0, 1, 0, DAY)], ALLOCATIONS)


@pytest.fixture()
def master(spark):
    return batches.publish_master_data(spark, Given(spark), run_folder(spark, "master"), buckets=8)


def changes(spark, *rows):
    return spark.createDataFrame([(i, *row, "Ready") for i, row in enumerate(rows, 1)], REQUESTS)


def test_change_batch_reports_what_it_did_and_runs_once(spark, master):
    requests = changes(
        spark, ("cr0001 ", "status", "Old", None), ("CR0001", " status", "Done", None), ("CR0001", "trees_contract", "250.0", None),
        ("CR0002", "phone", "77", "1"), ("CR0001", "phone", "88", "5"), ("CR0009", "email", "x", "5"), ("CR0002", "etp_type", "COP", None),
        ("CR0009", "etp_type", "COP", None), ("GT0001", "species", "x", None), ("CR0001", "colour", "x", None), (None, "status", "x", None), ("CR0003", "species", None, None))
    requests = requests.unionByName(requests.limit(1).withColumns({"seq": F.lit(99), "change_in_db": F.lit("Done")}))
    got = {r.seq: r.outcome for r in batches.apply_change_batch(master, requests).collect()}
    assert got == {1: "superseded", 2: "applied", 3: "applied", 4: "applied", 5: "applied", 6: "skipped_farmer", 7: "applied", 8: "skipped_allocation",
                   9: "skipped_contract", 10: "skipped_field", 11: "skipped_contract", 12: "applied"}
    contracts = {r.contract_code: r for r in master.read("contracts").collect()}
    assert len(contracts) == 40 and (contracts["CR0001"].status, contracts["CR0001"].trees_contract) == ("Done", 250)
    # Request 4 reaches both holders of CR0002, and 5 then overrides it for the one who holds CR0001 too.
    assert {r.farmer_number: r.phone for r in master.read("farmers").collect()} == {"20001": "88", "20002": "77", "20003": "3"}
    # Only the contract whose trees changed is allocated anew; one without a contract stays as it is.
    allocations = {r.contract_code: (r.etp_type, r.contracted_etp, r.contracted_cop) for r in master.read("allocations").collect()}
    assert allocations == {"CR0001": ("ETP", 250, 0), "CR0002": ("COP", 7, 5), "ZZ0001": ("COP", 1, 1)}
    assert master.commit()["summary"]["outcomes"] == {"applied": 6, "superseded": 1, "skipped_field": 1, "skipped_contract": 2, "skipped_farmer": 1, "skipped_allocation": 1}
    version = master.version()
    assert batches.apply_change_batch(master, requests).collect() == [] and master.version() == version


def test_a_batch_of_one_contract_leaves_other_buckets_alone(spark, master):
    before = master.commit()["tables"]
    batches.apply_change_batch(master, changes(spark, ("CR0007", "status", "Done", None)))
    after = master.commit()["tables"]
    assert sum(f != before["contracts"]["folders"][b] for b, f in after["contracts"]["folders"].items()) == 1 < len(after["contracts"]["folders"])
    assert after["farmers"] == before["farmers"] and after["allocations"] == before["allocations"]
    assert master.read("contracts").where("status = 'Done'").count() == 1 and master.read("contracts").count() == 40


ONBOARDING = ("seq long, change_in_db string, contract_code string, region string, planting_year string, trees_contract string, planted string, planting_date string, "
              "species string, strain string, status string, land_location string, farmer_number string, contract_name string, representative string, phone string, "
              "email string, address string, shipping_address string")


def test_onboarding_writes_contracts_farmers_and_log(spark, master):
    rows = [(1, "ready", None, "Costa Rica", "2024", "50", "40", None, "Oak", None, None, None, "20003", None, "Other", *[None] * 4),
            (2, "Ready ", None, "cr", "2023.0", "60", "x", None, None, None, "Active", None, None, "New", "Dee", "9", *[None] * 3),
            (3, "ready", None, "Peru", "2024", "50", *[None] * 13), (4, "done", None, "cr", "2024", "50", *[None] * 13)]
    requests = spark.createDataFrame(rows, ONBOARDING)
    got = {r.seq: (r.contract_code, r.farmer_number) for r in batches.onboard_batch(master, requests).collect()}
    assert got == {1: ("CR0041", "20003"), 2: ("CR0042", "20004"), 3: (None, None)}
    new = {r.contract_code: (r.status, r.etp_year, r.harvest_year, r.trees_contract, r.planted, r.species) for r in master.read("contracts").where("contract_code > 'CR0040'").collect()}
    assert new == {"CR0041": ("Pending", 2024, 2034, 50, 40, "Oak"), "CR0042": ("Active", 2023, 2033, 60, None, None)}
    farmers = {r.farmer_number: (r.representative, r.contract_codes) for r in master.read("farmers").collect()}
    assert farmers["20003"] == ("Cy", ["CR0041"]) and farmers["20004"] == ("Dee", ["CR0042"]) and len(farmers) == 4
    assert {(r.seq, r.contract_code, r.outcome) for r in master.read("handled").collect()} == {(1, "CR0041", "created"), (2, "CR0042", "created")}
    version = master.version()
    assert [r.contract_code for r in batches.onboard_batch(master, requests).collect()] == [None] and master.version() == version


def test_a_failed_write_leaves_the_old_rows(spark):
    tables, snapshots = PublishedTables(spark, run_folder(spark, "tables")), run_folder(spark, "snapshots")
    storage.create_table_as(tables, "t", spark.range(5))
    with pytest.raises(FileExistsError):
        storage.create_table_as(tables, "t", spark.range(9))
    with pytest.raises(Exception, match="broken"):
        storage.replace_with_snapshot(tables, "t", spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), snapshots, "a")
    assert tables.read("t").count() == 5
    assert storage.replace_with_snapshot(tables, "t", spark.range(9), snapshots, "b").first().row_count == 5
    assert tables.read("t").count() == 9 and tables.read("t", version=1).count() == 5


def test_a_table_is_only_dropped_behind_a_snapshot(spark, tmp_path):
    tables = PublishedTables(spark, run_folder(spark, "tables"))
    storage.create_table_as(tables, "t", spark.range(5))
    (tmp_path / "file").write_text("in the way of the snapshots")
    with pytest.raises(Exception):
        storage.drop_table(tables, "t", f"file:{tmp_path}/file", "a")
    assert tables.read("t").count() == 5
    snapshots = run_folder(spark, "snapshots")
    storage.drop_table(tables, "t", snapshots, "a")
    assert "t" not in tables.commit()["tables"] and spark.read.parquet(f"{snapshots}/t__a").count() == 5


def test_batches_worked_out_from_an_old_commit_are_refused(spark):
    tables = PublishedTables(spark, run_folder(spark, "tables"))
    tables.publish({"t": tables.written("t", spark.range(5))})
    with pytest.raises(RuntimeError, match="since commit 0"):
        tables.publish({"t": tables.written("t", spark.range(6))}, after=0)


def test_master_sheet_fills_four_tables(spark):
    sheet = spark.createDataFrame([(" cr0001", "2020.0", "1,200", "50%", "20001", "3"), (None, "2020", "5", "1", "2", "3")],
                                  "`Contract  Code` string, `ETP Year ` string, `#TreesContract` string, `USA Allocation %` string, `Farmer#` string, `#Replace 24` string")
    place = run_folder(spark, "sheet")
    assert {r.table_name: r.rows for r in batches.load_master_sheet(spark, sheet, place).collect()} == dict.fromkeys(batches.SHEET_FIELDS, 1)
    master = PublishedTables(spark, place)
    row, = master.read("contracts").collect()
    assert (row.contract_code, row.etp_year, row.trees_contract, row.status) == ("CR0001", 2020, None, None) and row.loaded_at
    assert master.read("farmers").first().farmer_number == "20001" and master.read("replacements").first().replace_24 == 3


def test_metrics_history_is_fused_with_earlier_loads(spark):
    kinds = "contract_code string, inventory_year int, inventory_date date, total_trees long, survival double, pkid string, progress string"
    new = spark.createDataFrame([("CR0001", 2020, None, 10, 0.5, "", ""), ("CR0002", 2021, None, None, None, "", "")], kinds)
    old = spark.createDataFrame([("cr0001", 2020, None, None, 0.4, "", "", 7)], kinds + ", load_seq long")
    place = run_folder(spark, "history")
    got = {r.contract_code: (r.total_trees, r.survival, r.progress, r.load_seq) for r in metrics.write_metrics_history(new, place, old).collect()}
    assert got == {"CR0001": (10, 0.4, "OK", 7), "CR0002": (None, None, "error", metrics.NEW_LOAD)}
    plan = spark.read.parquet(place).where("inventory_year = 2020")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(inventory_year" in plan
