"""Results worked out by hand for small made-up contracts, requests and survey rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy.operators.ranking import numbered_within_groups
from canopy.plans import masterdata, portfolio, storage, survey, workbooks

BASE = ("contract_code string, country string, status string, report_filter string, etp_year int, planting_year int, trees_contract int, "
        "planted int, alive long, survival_source string, etp_type string, etp_2017 boolean, contracted_etp int, contracted_cop int, "
        "planted_etp int, canada_trees_contracted int, canada_2017_trees int, total_can_allocation int, usa_allocation_pct double")


@pytest.fixture(scope="module")
def base(spark):
    rows = [  # a mixed cohort, a flagged 2017 contract, one out of the program, one omitted, one not planted yet
        ("CR0001", "CR", "Active", None, 2018, 2018, 100, 90, 80, "Inventory 2020", "ETP/COP", False, 60, 40, 54, 0, 0, 40, 0.6),
        ("CR0002", "CR", "Active", None, 2017, 2017, 50, 50, 40, "Inventory 2020", "COP", True, 0, 50, 0, 50, 10, 0, 0.0),
        ("MX0003", "MX", "Out of Program", None, 2018, 2018, 200, 200, 20, "Inventory 2021", "ETP/COP", False, 120, 80, 110, 0, 0, 80, 0.6),
        ("MX0004", "MX", "Active", "Omit", 2018, 2018, 70, 70, 70, "Inventory 2021", "ETP/COP", False, 70, 0, 70, 0, 0, 0, 1.0),
        ("MX0005", "MX", "Active", "Pending Planting", 2018, None, 30, 0, 5, None, "ETP/COP", False, 30, 0, 30, 0, 0, 0, 1.0)]
    return portfolio.report_populations_of(spark.createDataFrame(rows, BASE))


def test_trees_by_cohort_counts_the_us_pool(spark, base):
    targets = spark.createDataFrame([("series_obligation", 2018, 0.0, 500.0, 0.0)],
                                    "measure string, year int, low_value double, target_value double, high_value double")
    got = {r.metric: r for r in portfolio.trees_by_cohort(base, targets).where("etp_year = 2018").collect()}
    assert {m: int(r.Total) for m, r in got.items()} == {"Contracted": 210, "Planted": 164, "Surviving": 100}
    assert got["Surviving"].stats == "mean: 45.0%, median: 45.0%, mode: 10.0%, max: 80.0%, min: 10.0%, range: 70.0%"


def test_flagged_contract_counts_once_in_its_cohort(base):
    rows = portfolio.cohort_summary(base).where("pool = 'COP' and etp_year = 2017 and measure = 'surviving'").collect()
    assert [r.value for r in rows] == [40.0]


def test_contract_label_uses_all_canadian_counts(base):
    rows = portfolio.allocation_summary(base).where("etp_year = 2017").collect()
    assert [r.contract_label for r in rows] == ["COP"]


def test_numbers_survive_unlike_range_boundaries(spark):
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        rows = spark.range(20000, numPartitions=7).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), F.col("id").cast("string").alias("payload"))
        got = numbered_within_groups(rows, ["g"], ["v"], "n")
        want = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v")))
        assert got.count() == 20000 and got.exceptAll(want).count() == 0
    finally:
        spark.conf.set(key, before)


def test_requests_of_unlisted_contracts_do_not_compete(spark):
    requests = spark.createDataFrame([(1, "CR0001", "phone", "1", "5", "Ready"), (2, "CR0002", "phone", "2", "5", "Ready")],
                                     "seq long, contract_code string, target_field string, change string, reason_id string, change_in_db string")
    farmers = spark.createDataFrame([("2001", ["CR0009"])], "farmer_number string, contract_codes array<string>")
    assert [r.winning for r in masterdata.propagate_farmer_changes(requests, farmers).collect()] == [True, True]


def test_numbers_beyond_an_integer_become_null(spark):
    requests = spark.createDataFrame([(1, "CR0001", "trees_contract", "99999999999", "99999999999", "Ready")],
                                     "seq long, contract_code string, target_field string, change string, reason_id string, change_in_db string")
    assert masterdata.clean_text_and_numbers(requests).first().reason_int is None


def test_dead_plots_are_sized_per_survey_year(spark):
    rows = [("CR0001", "1", str(n), 0, 2020) for n in range(1, 5)] + [("CR0001", "2", "1", 1, 2020), ("CR0001", "2", "2", 0, 2021), ("CR0001", "2", "3", 0, 2021)]
    found = survey.dead_plot_imputation(spark.createDataFrame(rows, "contract_code string, plot string, tree_number string, dead_tree int, year int"), ["year"])
    assert [(r.plot, r.year, r.copies_added) for r in found.collect()] == [("2", 2020, 3)]


def test_raw_rows_of_validated_contracts_stay_out(spark, small):
    out = survey.validated_override_job(spark, small)
    both = out.where("origin = 'raw'").join(out.where("origin = 'validated'").select("contract_code").distinct(), "contract_code", "left_semi")
    assert both.count() == 0 and out.where("origin = 'raw' and contract_code is null").count() < 100


def test_codes_in_file_names_keep_all_digits(spark):
    cells = [("x/2022/CR/CR12345_a.xlsx", "Input", 0, r, c, v, "s") for r, row in ((1, ("# Árbol", "Estado", "DAP (cm)")), (2, ("1", "Vivo", "12")))
             for c, v in enumerate(row, 1)]
    df = spark.createDataFrame(cells, "path string, sheet string, sheet_idx int, row int, col int, value string, cell_type string")
    assert [r.contract_code for r in workbooks.workbook_rows(df).collect()] == ["CR12345"]


def test_exported_files_are_sorted_by_code(spark, small, tmp_path):
    from canopy.sources.tables import read_table

    storage.export_tables(spark, read_table(spark, small, "metric_history"), str(tmp_path / "out"))
    for file in (tmp_path / "out").rglob("*.parquet"):
        codes = [r.contract_code for r in spark.read.parquet(str(file)).collect()]
        assert codes == sorted(codes)


def test_a_failing_history_read_is_an_error(spark, tmp_path):
    like = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    assert storage.read_or_empty(spark, str(tmp_path / "none"), like).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        storage.read_or_empty(spark, str(tmp_path / "bad"), like).count()


def test_contract_positions(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(" cr0001", day, 10.0, -84.0), ("CR0001", day, 9.0, -84.0), ("CR0001", day - dt.timedelta(1), 50.0, -84.0), ("MX0002", day, None, -84.0),
            ("MX0003", day, float("nan"), -84.0), ("US0004", day, 40.0, -130.0), (None, day, 1.0, 1.0)]
    got = {r.contract_code: r for r in masterdata.contract_positions(
        spark.createDataFrame(rows, "contract_code string, loaded_at timestamp, latitude double, longitude double")).collect()}
    assert (round(got["CR0001"].x, 3), round(got["CR0001"].y, 3)) == (171071.264, 1106908.854)
    assert set(got) == {"CR0001", "MX0002", "MX0003", "US0004"} and all(got[c].x is None for c in got if c != "CR0001")
