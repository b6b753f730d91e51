"""Surveys, terms and timber over time, on rows made up to meet each rule once."""

import datetime

import pytest

from canopy.plans import tracking

CATALOG = [("status", 1, "Viva", "Alive", 0, 1), ("status", 2, "Muerta", "Dead", 1, 0)]
TREES = "source_file string, source_row long, contract_code string, plot string, tree_number string, status string, dbh string, source_unit string"


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, "catalog string, id int, name_es string, name_en string, dead_value int, alive_value int")


def trees_of(spark, surveys):
    """Rows per file, where contract and plot stand on some rows only; one file was loaded twice."""
    rows = [(f"data/{name}", i, *row) for name, unit, survey in surveys for i, row in enumerate([(*r, unit) for r in survey], 2)]
    frame = spark.createDataFrame(rows + rows[:3], TREES)
    return frame.selectExpr("*", "cast(null as string) tht", "cast(null as string) merch_ht", "cast(null as string) defect_ht")


def test_trees_are_followed_over_skipped_years(spark, catalog):
    first = [(None, None, "1", "Viva", "4"), ("cr0001 ", "a ", "2.0", "alive", "4,5"), (None, None, "3", "Viva", "5"), (None, None, "4", "Muerta", None),
             (None, "B", "1", "Viva", "6"), (None, None, "x", "Viva", "6"), (None, None, "5", "viva", None)]
    later = [("CR0001", "A", "1", "Viva", "15.24"), (None, None, "1", "Muerta", "15.24"), (None, None, "2", "Dead", "1"), (None, None, "4", "Viva", "3"),
             (None, "b", "1", "unknown", "17"), (None, None, "5", "Viva", "20"), (None, None, "9", "Viva", "20")]
    surveys = [("2019/CR/CR0001_2019.xlsx", "imperial", first), ("2021/CR/CR0001_2021.xlsx", "metric", later), ("2020/CR/x.xlsx", "metric", [("CR0002", "A", "1", "Viva", "9")])]
    row, = tracking.survey_growth(trees_of(spark, surveys), catalog).collect()
    # Alive in 2019: A1, A2, A3, B1, B5. Two years on A1 and B5 live, A2 is dead, A3 is missing and B1 has no known status.
    assert row[:8] == ("CR0001", 2021, 2019, 5, 2, 1, 2, 1)
    assert row.dbh_growth == pytest.approx((15.24 * 0.393701 - 4) / 2)


def test_trees_missing_from_one_survey_are_compared_with_no_earlier_one(spark, catalog):
    """Tree 2 is missing in 2020: not found then, and new in 2022. Tree 3 was known when dead, so it is not new. Rows without a plot or number count nowhere."""
    def survey(year, *trees, plot="A"):
        return (f"{year}/CR/CR0001_{year}.xlsx", "imperial", [("CR0001", plot, number, status, dbh) for number, status, dbh in trees])
    surveys = [survey(2019, ("1", "Viva", "4"), ("2", "Viva", "4"), ("3", "Muerta", None), ("4", "Viva", None)),
               survey(2020, ("1", "Viva", "5"), ("1", "Muerta", "7"), ("3", "Viva", "2"), ("4", "Viva", "2"), (None, "Viva", "2")),
               survey(2021, ("1", "Viva", "9"), plot=None), survey(2022, ("1", "Muerta", "9"), ("2", "Viva", "9"), ("3", None, "9"), ("4", "Viva", "5"))]
    got = sorted(map(tuple, tracking.survey_growth(trees_of(spark, surveys), catalog).collect()))
    assert got == [("CR0001", 2020, 2019, 3, 2, 0, 1, 0, 2.0), ("CR0001", 2022, 2020, 3, 1, 1, 1, 1, 1.5)]


def test_precision_follows_the_spread_between_plots(spark, catalog):
    plots = {"a": (3, 1), "b": (1, 1), "c": (0, 2)}
    rows = [("MX0001", plot, "1", status, None) for plot, (alive, dead) in plots.items() for status in ["Viva"] * alive + ["Muerta"] * dead]
    rows += [("MX0001", "a", "1", "unknown", None)]
    single = [("MX0002", "a", "1", "Viva", None)]
    got = {r.contract_code: r for r in tracking.survival_precision(
        trees_of(spark, [("2020/MX/a.xlsx", "metric", rows), ("2020/MX/b.xlsx", "metric", single)]), catalog).collect()}
    p, m = 4 / 8, {"a": 4, "b": 2, "c": 2}
    error = (3 / 2 * sum((plots[k][0] - p * m[k]) ** 2 for k in m)) ** 0.5 / 8
    row = got["MX0001"]
    assert (row.plots, row.trees, row.survival) == (3, 8, p) and row.std_error == pytest.approx(error)
    assert row.low == pytest.approx(max(0, p - 1.96 * error)) and row.high == pytest.approx(min(1, p + 1.96 * error))
    assert row.plots_needed == pytest.approx(3 * (1.96 * error / 0.05) ** 2)
    assert got["MX0002"][2:] == (1, 1, 1.0, None, None, None, None)


def day(n):
    return datetime.datetime(2024, 1, n)


def test_returning_terms_start_a_new_period(spark):
    loads = [("cr0001 ", day(1), "Active", 2020, 100), ("CR0001", day(2), " active ", 2020, 100), ("CR0001", day(3), "Done", 2021, 100),
             ("CR0001", day(4), "Active", 2020, 100), ("CR0001", day(4), None, None, 100), ("CR0001", day(4), None, None, 100),
             ("CR0002", day(5), " ", None, None), (None, day(1), "x", 1, 1)]
    frame = spark.createDataFrame(loads, "contract_code string, loaded_at timestamp, status string, etp_year int, trees_contract int")
    got = sorted(tracking.contract_timeline(frame.selectExpr("*", "cast(null as int) planting_year", "cast(null as int) planted")).collect())
    assert [(r.contract_code, r.period, r.valid_from, r.valid_to, r.status, r.etp_year, r.loads, r.changed) for r in got] == [
        ("CR0001", 1, day(1), day(3), "active", 2020, 2, []), ("CR0001", 2, day(3), day(4), "done", 2021, 1, ["status", "etp_year"]),
        ("CR0001", 3, day(4), None, "active", 2020, 1, ["status", "etp_year"]), ("CR0002", 1, day(5), None, None, None, 1, [])]


METRICS = "contract_code string, inventory_year int, inventory_date date, load_seq long, survival double, total_trees long, doyle_bf_total double, dbh_mean double, tht_mean double"


def test_outlook_scales_surveys_to_contracted_trees(spark):
    loads = [("CR0001", day(1), "Active", None, 2030, 2015, 100), ("CR0002", day(1), None, " ", None, 2020, 50), ("CR0003", day(1), "Active", None, 2030, 2015, None),
             ("CR0004", day(1), "Out of Program ", None, 2030, 2015, 9), ("CR0005", day(1), "Active", "Omit", 2030, 2015, 9), ("XX0001", day(1), "Active", None, None, None, 7)]
    frame = spark.createDataFrame(loads, "contract_code string, loaded_at timestamp, status string, report_filter string, harvest_year int, planting_year int, trees_contract int")
    metrics = [("CR0001", 2020, None, 1, 0.1, 5, 5.0, None, None), ("cr0001", 2021, None, 2, 80.0, 10, 40.0, None, None), ("CR0002", 2021, None, 3, 0.5, 0, 3.0, None, None),
               ("CR0003", 2021, None, 4, 0.5, 4, 3.0, None, None), ("XX0001", 2021, None, 5, None, 7, 0.0, None, None)]
    got = {(r.country, r.harvest_year): r[2:] for r in tracking.harvest_outlook(frame, spark.createDataFrame(metrics, METRICS)).collect()}
    # CR0002 was planted in 2020, so it is cut with CR0001; its survey has no trees to scale from.
    assert got == {("CR", 2030): (3, 1, 150, 105.0, 400.0), (None, None): (1, 1, 7, 0.0, 0.0)}


def test_projection_carries_growth_on_to_the_harvest(spark):
    loads = [("CR0001", day(1), 2000, None), ("CR0001", day(2), 2015, None), ("CR0001", day(2), None, 2023), ("CR0002", day(1), 2010, None), ("CR0003", day(1), 2021, None)]
    frame = spark.createDataFrame(loads, "contract_code string, loaded_at timestamp, planting_year int, harvest_year int")
    metrics = [("CR0001", 2019, None, 1, None, None, None, 5.0, 20.0), ("CR0001", 2021, None, 2, None, None, None, None, 9.0), ("CR0002", 2022, None, 3, None, None, None, 7.0, None),
               ("CR0003", 2021, None, 4, None, None, None, 1.0, 1.0)]
    targets = spark.createDataFrame([("dbh_cm", 4, 12.7), ("dbh_cm", 8, 30.48), ("height_m", 4, 1.0)], "measure string, year int, target_value double")
    got = {r.contract_code: r[1:] for r in tracking.growth_projection(frame, spark.createDataFrame(metrics, METRICS), targets).collect()}
    assert got["CR0001"] == pytest.approx((2019, 4, 8, 5.0, 100.0, 1.75, 10.0, 40.0, 90.0))
    assert got["CR0002"] == (2022, 12, 10, 7.0, None, None, 7.0, None, None) and len(got) == 2
