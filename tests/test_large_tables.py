"""Steps over the largest tables: how often rows are shuffled, and what is held or written for it."""

from __future__ import annotations

from canopy.config import LABEL_COLUMNS
from canopy.operators import dealing
from canopy.operators.filldown import fill_down
from canopy.plans.metrics import inventory_metrics, repair_metrics_history
from canopy.plans.survey import clean_tree_records, impute_dead_trees, unique_rows, validated_override_job
from canopy.plans.tracking import survey_growth, tree_changes

SHEET = "source_file string, source_row long, code string, note string"
TEXTS = ("source_sheet", "contract_code", "farmer_name", "cruise_date", "stand", "plot", "plot_coordinate", "tree_number", "defect_ht", "dbh",
         "tht", "merch_ht", "short_note", *LABEL_COLUMNS)
TREES = "source_file string, source_row long, source_unit string, " + ", ".join(f"{c} string" for c in TEXTS)
CATALOG = "catalog string, id int, name_en string, name_es string, dead_value int, alive_value int"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fill_down_drops_copies_in_its_only_shuffle(spark):
    rows = [("f", 1, "A", "x"), ("f", 2, None, "y"), ("f", 2, None, "y"), ("g", 1, None, "z"), ("g", 9000, "B", None), ("g", 9001, None, None)]
    df = spark.createDataFrame(rows, SHEET)
    got = fill_down(df, "source_file", "source_row", ["code"], backfill=True, drop_copies=True)
    assert sorted((r.source_file, r.source_row, r.code) for r in got.collect()) == [
        ("f", 1, "A"), ("f", 2, "A"), ("g", 1, "B"), ("g", 9000, "B"), ("g", 9001, "B")]
    short = fill_down(df.where("source_row < 100"), "source_file", "source_row", ["code"], drop_copies=True)
    assert _plan(short).count("Exchange") == 1


def test_tasks_sort_no_more_rows_when_a_table_grows(spark, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 100)
    df = spark.createDataFrame([(f"f{i // 50}", i % 50, "A" if i % 50 == 0 else None, "x") for i in range(2000)], SHEET)
    filled = fill_down(df, "source_file", "source_row", ["code"], drop_copies=True)
    assert filled.where("code = 'A'").count() == 2000
    assert filled.rdd.getNumPartitions() == unique_rows(df).rdd.getNumPartitions() == 21


def test_large_tables_are_read_without_holding_the_rows():
    """A shuffle to over 200 tasks holds the rows of each task that writes it, so only tables beyond 400 million rows take more."""
    assert [dealing.tasks_for(n) for n in (0, 1_000_000, 60_000_000, 360_000_000)] == [1, 5, 200, 200]
    assert all(n / dealing.tasks_for(n) <= 2_000_000 for n in (399_999_999, 400_000_000, 5_000_000_000))


def test_surveys_are_cleaned_once(spark):
    """Growth reads its counts of trees twice, and a repair its new metrics; both are written once before."""
    trees = spark.createDataFrame([], "source_file string, source_row long, source_unit string, " + ", ".join(f"{c} string" for c in TEXTS))
    catalog = spark.createDataFrame([("status", 1, "Alive", "Vivo", 0, 1)], CATALOG)
    assert "_fill_bucket" not in _plan(survey_growth(trees, catalog))
    history = spark.createDataFrame([], "contract_code string, inventory_year int, inventory_date date, survival double, total_trees long, mortality double, "
                                        "dbh_mean double, tht_mean double, mht_mean double, doyle_bf_mean double, doyle_bf_total double, load_seq long, type_of_metric string")
    assert "_fill_bucket" not in _plan(repair_metrics_history(history, trees, catalog))


def test_plots_are_counted_once(spark):
    """The usual plot sizes and the dead plots both come from one written copy of the plots."""
    rows = [tree(1, " 1", "1", "Alive"), tree(2, None, "2", "Alive"), tree(2, None, "2", "Alive"), tree(3, None, " 3", None), tree(4, "2", "1", "Dead"),
            tree(5, "3", None, "Dead"), tree(6, "4", "1", "Dead"), tree(7, "4", "1", "Dead"), tree(1, "1", "7", " dead", "US0002", "US0002"),
            tree(1, "1", "7", "Dead", None, "none"), tree(1, None, "7", "Dead", "US0003", "US0003")]
    catalog = spark.createDataFrame([("status", 1, "Alive", "Vivo", 0, 1), ("status", 2, "Dead", "Muerto", 1, 0)], CATALOG)
    plots = impute_dead_trees(spark.createDataFrame(rows, TREES), catalog)
    assert sorted(map(tuple, plots.collect())) == [("US0001", "2", 3.0, 2), ("US0002", "1", None, 0)]
    assert "_fill_bucket" not in _plan(plots)


def test_copies_are_dropped_without_a_table_of_rows_in_memory(spark):
    df = spark.createDataFrame([("f", 1, "A", "x"), ("f", 1, "A", "x"), ("f", 2, "A", "x")], SHEET)
    rows = unique_rows(df)
    assert rows.count() == 2
    assert "Aggregate" not in _plan(rows)


def test_trees_are_shuffled_once_to_compare_their_surveys(spark):
    """Besides the shuffle of the fill-down, one brings all years of a tree together."""
    catalog = spark.createDataFrame([("status", 1, "Alive", "Vivo", 0, 1)], CATALOG)
    changes = tree_changes(spark.createDataFrame([tree(1, "1", "1", "Alive")], TREES), catalog)
    assert _plan(changes).count("Exchange hashpartitioning") == 2


def tree(row, plot, number, status, code="US0001", file="US0001"):
    given = {"contract_code": code, "plot": plot, "tree_number": number, "status": status}
    return (f"campo/2024/US/{file}_2024.xlsx", row, "imperial", *(given.get(c) for c in TEXTS))


def test_raw_rows_move_only_for_files_that_add_some(spark, tmp_path):
    """Of a contract without any numbered tree, and of rows without a contract, the raw rows are taken."""
    valid = [tree(1, "1", "1", "Alive"), tree(2, "1", "x", "Alive", None)]
    raw = [tree(1, "1", "x", "Alive", " us0002", "US0002"), tree(2, "1", "x", "Alive", None, "US0002"), tree(3, "1", "1", "Alive", "US0001", "US0002"),
           tree(1, "1", "1", "Alive", None, "none")]
    spark.createDataFrame([("status", 1, "Alive", "Vivo", 0, 1)], CATALOG).write.parquet(str(tmp_path / "all" / "catalog_entries.parquet"))
    spark.read.parquet(str(tmp_path / "all" / "catalog_entries.parquet")).write.parquet(str(tmp_path / "valid" / "catalog_entries.parquet"))
    for name, rows in (("valid", valid), ("all", valid + raw)):
        spark.createDataFrame(rows, TREES).write.parquet(str(tmp_path / name / "tree_records.parquet"))
    out = validated_override_job(spark, str(tmp_path / "all")).collect()
    assert sorted((r.origin, r.contract_code or "", r.source_file[14:-10], r.source_row) for r in out) == [
        ("raw", "", "none", 1), ("raw", "US0002", "US0002", 1), ("raw", "US0002", "US0002", 2),
        ("validated", "US0001", "US0001", 1), ("validated", "US0001", "US0002", 3)]
    assert "_fill_bucket" not in _plan(validated_override_job(spark, str(tmp_path / "valid")))


def test_cleaned_rows_are_kept_in_columns(spark):
    """A dead tree alone on its plot gets stand-ins up to the usual plot size."""
    rows = [tree(1, "1", "1", "Alive"), tree(2, "1", "2", "Alive"), tree(3, "1", "3", "Alive"), tree(4, "2", "1", "Dead")]
    trees = spark.createDataFrame(rows, "source_file string, source_row long, source_unit string, " + ", ".join(f"{c} string" for c in TEXTS))
    catalog = spark.createDataFrame([("status", 1, "Alive", "Vivo", 0, 1), ("status", 2, "Dead", "Muerto", 1, 0)], CATALOG)
    clean = clean_tree_records(trees, catalog)
    assert sorted((r.source_row, r.imputed_seq) for r in clean.collect()) == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 1), (4, 2)]
    assert clean.inputFiles()


def test_each_date_text_is_parsed_once(spark):
    """Parsing is the slowest step of the metrics, so it reads the distinct texts of a survey instead of all trees."""
    given = {"contract_code": "US0001", "status": "Alive", "dbh": "9"}
    rows = [("campo/2024/US/US0001_2024.xlsx", i, "imperial", *({**given, "cruise_date": date}.get(c) for c in TEXTS))
            for i, date in enumerate(["02/12/2024"] * 20 + ["2024-02-12"] * 20 + ["soon"])]
    trees = spark.createDataFrame(rows, TREES)
    catalog = spark.createDataFrame([("status", 1, "Alive", "Vivo", 0, 1)], CATALOG)
    loads = spark.createDataFrame([], "contract_code string, planting_year int, planting_date date, loaded_at timestamp")
    metrics = inventory_metrics(trees, catalog, loads)
    assert [(r.total_trees, str(r.inventory_date)) for r in metrics.collect()] == [(41, "2024-02-12")]
    inputs = [spark.read.parquet(file) for file in metrics.inputFiles()]
    assert sum(texts.count() for texts in inputs if texts.columns == ["contract_code", "inventory_year", "cruise_date"]) == 3
