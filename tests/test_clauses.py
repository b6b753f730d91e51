"""Rules that hold on odd input, each on rows made up for it; tables kept by earlier months; reports over whole tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from canopy.plans import portfolio, survey
from canopy.session import run_folder
from canopy.sources.tables import Tables

DAY = datetime.datetime(2025, 3, 2)
LOADS = "contract_code string, region string, status string, etp_year int, trees_contract int, loaded_at timestamp"


def test_blanks_in_plot_number_and_status_stay_as_stored(spark):
    rows = spark.createDataFrame([("f", 1, " ", "3", "\t", " "), ("f", 2, " ", "", None, "CR0001")], "source_file string, source_row long, plot string, tree_number string, status string, contract_code string")
    assert [tuple(r) for r in survey.drop_blank_rows(rows).collect()] == [("f", 1, " ", "3", "\t", None)]


def test_regions_without_any_survival_average_to_zero(spark):
    loads = spark.createDataFrame([("CR0001", "CR", "x", 2020, 10, DAY), ("GT0001", "GT", "x", 2020, 10, DAY), ("GT0002", "GT", "x", 2020, 30, DAY), ("MX0001", "MX", "x", 2020, 0, DAY)], LOADS)
    metrics = spark.createDataFrame([("GT0001", 2020, None, 1, 80.0)], "contract_code string, inventory_year int, inventory_date date, load_seq long, survival double")
    metrics = metrics.selectExpr("*", "cast(1 as long) total_trees", "'' type_of_metric")
    assert {r.region: r.weighted_survival for r in portfolio.weighted_mean(loads, metrics).collect()} == {"CR": 0.0, "GT": pytest.approx(0.2)}


def test_crosstab_takes_codes_in_any_form_and_none_as_all(spark):
    loads = spark.createDataFrame([("CR0001", "cr", "x", 2020, 10, DAY), ("CR0002", "CR", "x", 2020, None, DAY)], LOADS)
    codes = spark.createDataFrame([(" cr0002 ",)], "contract_code string")
    assert [r.codes for r in portfolio.region_crosstab(loads, codes).collect()] == ["CR0002"]
    assert [r.codes for r in portfolio.region_crosstab(loads, codes.limit(0)).collect()] == ["CR0001, CR0002"]


def test_changes_follow_the_newest_earlier_snapshot(spark, small):
    t, place = Tables(spark, small), run_folder(spark, "snapshots")
    month = datetime.date(2025, 5, 1)
    kinds = "report string, run_month date, year_base int, metric string, country string, value long"
    stored = spark.createDataFrame([("planting_year", datetime.date(2025, 3, 1), 1999, "Planted", "USA", 40), ("planting_year", datetime.date(2025, 2, 1), 1999, "Planted", "USA", 9),
                                    ("planting_year", month, 1999, "Planted", "USA", 7), ("cohort", datetime.date(2025, 4, 1), 1999, "Planted", "USA", 7)], kinds)
    for _ in range(2):     # a repeated run replaces its month
        out = portfolio.monthly_changes(spark, t.contract_loads, t.fund_allocations, t.metric_history, t.plan_targets, stored, place, month)
        cells = spark.read.parquet(place)
        assert cells.count() == cells.select("report", "year", "metric", "country").distinct().count() > 0
    gone = out["planting_year_change"].where("year = 1999").collect()
    assert [(r.metric, r.country, r.change) for r in gone] == [("Planted", "US", -40.0)]
    assert out["cohort_change"].where("year = 1999").isEmpty()
    planted = out["trees_by_planting_year"].where("metric = 'Planted' AND NOT is_total").agg(F.sum("US")).first()[0]
    assert out["planting_year_change"].where("metric = 'Planted' AND country = 'US' AND year <> 1999").agg(F.sum("change")).first()[0] == planted
