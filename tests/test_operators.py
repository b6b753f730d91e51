"""Operators and column functions on small rows built here, against brute-force answers."""

from __future__ import annotations

import datetime
import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from canopy.functions.domain import region_from_code, survival_fraction
from canopy.functions.numbers import int_part, parse_measure, round_half_even
from canopy.functions.text import norm_code, strip
from canopy.operators.filldown import fill_down
from canopy.operators.latest import latest_rows
from canopy.operators.ranking import grouped_mode, grouped_quantiles, numbered_within_groups
from canopy.plans.storage import insert_if_absent, upsert_by_key
from canopy.plans.survey import doyle, tree_ids, validated_override
from canopy.streaming.current_state import current_metrics_updates


def _values(spark, expr, inputs, schema="x string"):
    df = spark.createDataFrame([(v,) for v in inputs], schema)
    return [r[0] for r in df.select(expr.alias("y")).collect()]


# ---------------------------------------------------------------- fill-down

def _random_sheet(seed, files=4, rows=40):
    rnd = random.Random(seed)
    out = []
    for f in range(files):
        for r in range(rows):
            a = rnd.choice([None, None, None, f"a{f}{r}"])
            b = rnd.choice([None, None, f"b{r}"])
            out.append((f"file{f}" if f < files - 1 else None, r * 3 + f, a, b))
    rnd.shuffle(out)
    return out


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _brute_fill(rows, backfill):
    pdf = pd.DataFrame(rows, columns=["g", "o", "a", "b"])
    parts = []
    for _, grp in pdf.groupby(pdf["g"].fillna("<none>"), sort=False):
        grp = grp.sort_values("o").copy()
        for c in ("a", "b"):
            grp[c] = grp[c].ffill()
            if backfill:
                grp[c] = grp[c].bfill()
        parts.append(grp)
    out = pd.concat(parts)
    return sorted((tuple(None if pd.isna(x) else x for x in r) for r in out.itertuples(index=False, name=None)), key=_key)


def test_fill_down_matches_brute_force_across_buckets(spark):
    for seed in (1, 2, 3):
        rows = _random_sheet(seed)
        df = spark.createDataFrame(rows, "g string, o long, a string, b string")
        for backfill in (False, True):
            # Buckets of 4 rows force values to be carried across buckets.
            got = fill_down(df, "g", "o", ["a", "b"], backfill=backfill, bucket_rows=4)
            assert sorted((tuple(r) for r in got.select("g", "o", "a", "b").collect()), key=_key) == \
                _brute_fill(rows, backfill)


def test_fill_down_stays_within_its_group(spark):
    df = spark.createDataFrame([("f1", 1, "x"), ("f1", 2, None), ("f2", 1, None), ("f2", 2, None)],
                               "g string, o long, a string")
    got = {(r.g, r.o): r.a for r in fill_down(df, "g", "o", ["a"]).collect()}
    assert got == {("f1", 1): "x", ("f1", 2): "x", ("f2", 1): None, ("f2", 2): None}


# ---------------------------------------------------------------- ranking and statistics

def test_numbering_is_dense_per_group_even_for_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.random()) for _ in range(500)] + [(f"g{i % 9}", rnd.random()) for i in range(90)]
    rows.append((None, 0.5))
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    out = numbered_within_groups(df, ["k"], [F.col("v")], "rn").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.k, []).append((r.v, r.rn))
    for k, pairs in by_group.items():
        pairs.sort()
        assert [rn for _, rn in pairs] == list(range(1, len(pairs) + 1)), k
    assert len(out) == len(rows)


def test_grouped_median_and_mode(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", 3.0), ("a", 10.0), ("b", 2.0), ("b", 5.0), ("b", 2.0), ("b", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    med = {r.k: r.median for r in grouped_quantiles(df, ["k"], "v", {"median": 0.5}).collect()}
    assert med == {"a": float(np.median([1, 3, 3, 10])), "b": 3.5}
    mode = {r.k: r["mode"] for r in grouped_mode(df, ["k"], "v").collect()}
    assert mode == {"a": 3.0, "b": 2.0}


def test_latest_rows_takes_the_greatest_ordering(spark):
    df = spark.createDataFrame([("c1", 2020, 1, "old"), ("c1", 2021, 0, "new"), ("c2", None, 5, "only")],
                               "k string, y int, s int, v string")
    got = {r.k: r.v for r in latest_rows(df, ["k"], [F.col("y").isNotNull(), F.col("y"), F.col("s")]).collect()}
    assert got == {"c1": "new", "c2": "only"}


# ---------------------------------------------------------------- column functions

def test_strip_and_codes_treat_nbsp_as_space(spark):
    assert _values(spark, strip("x"), ["  ab \t", None]) == ["ab", None]
    assert _values(spark, norm_code("x"), [" cr0012 ", "  ", None]) == ["CR0012", None, None]


def test_measures_read_decimal_commas_and_reject_junk(spark):
    got = _values(spark, parse_measure("x"), ["12,5", " 7 ", "n/a", "", None, "NaN", "3.", "1e2", "4 cm"])
    assert got == [12.5, 7.0, None, None, None, None, 3.0, 100.0, None]


def test_integer_part_of_tree_numbers(spark):
    assert _values(spark, int_part("x"), ["12.0", "7", "x", "", "3.9", "-2"]) == [12, 7, None, None, 3, -2]


def test_rounding_is_half_even_on_the_scaled_value(spark):
    assert _values(spark, round_half_even("x", 2), [0.125, 0.375, 1.005, None], "x double") == [0.12, 0.38, 1.0, None]


def test_survival_values_become_fractions(spark):
    got = _values(spark, survival_fraction("x"), ["0.8543", "85.4%", "0,854", "85.4", "1", "junk", "", None])
    assert [None if g is None else round(g, 4) for g in got] == [0.8543, 0.854, 0.854, 0.854, 1.0, None, None, None]


def test_region_from_code(spark):
    assert _values(spark, region_from_code("x"), ["cr0012", "USA0100", "XX0001", " gt0005", None]) == \
        ["CR", "US", None, "GT", None]


def test_doyle_uses_total_height_from_eight_inches(spark):
    df = spark.createDataFrame([(10.0, 32.0), (7.9, 40.0), (8.0, None)], "dbh_in double, tht_ft double")
    assert [r[0] for r in df.select(doyle()).collect()] == [72.0, None, None]


def test_tree_ids_pad_without_truncating_and_give_reasons(spark):
    rows = [("cr0012", "3", "12b", "7"), ("CR0012", None, "5", "1234"), ("CR0012", "A", "5", "12.0"),
            (None, "1", "1", "1"), ("CR0012", "1", None, "1"), ("CR0012", "1", "1", "x")]
    df = spark.createDataFrame(rows, "contract_code string, stand string, plot string, tree_number string")
    got = [(r.id, r.reject_reason) for r in tree_ids(df).collect()]
    assert got == [("CR001203012b007", None), ("CR00120051234", None), ("CR0012A005012", None),
                   (None, "no contract"), (None, "no plot"), (None, "tree not numeric")]


# ---------------------------------------------------------------- keyed writes and precedence

def test_insert_if_absent_keeps_existing_rows_and_first_batch_row(spark):
    target = spark.createDataFrame([("k1", 1, "old")], "k string, seq int, v string")
    batch = spark.createDataFrame([("k1", 5, "x"), ("k2", 9, "late"), ("k2", 3, "early"), (None, 4, "n")],
                                  "k string, seq int, v string")
    once = insert_if_absent(target, batch, ["k"], "seq")
    assert sorted(map(tuple, once.collect()), key=_key) == sorted([("k1", 1, "old"), ("k2", 3, "early"), (None, 4, "n")],
                                                                  key=_key)
    twice = insert_if_absent(once, batch, ["k"], "seq")
    assert sorted(map(tuple, twice.collect()), key=_key) == sorted(map(tuple, once.collect()), key=_key)


def test_upsert_takes_the_last_row_per_key(spark):
    target = spark.createDataFrame([("k1", 1, "old"), ("k3", 1, "keep")], "k string, seq int, v string")
    batch = spark.createDataFrame([("k1", 5, "new"), ("k2", 2, "a"), ("k2", 8, "b")], "k string, seq int, v string")
    got = {r.k: r.v for r in upsert_by_key(target, batch, ["k"], "seq").collect()}
    assert got == {"k1": "new", "k2": "b", "k3": "keep"}


def test_validated_rows_win_per_contract_and_raw_types_are_conformed(spark):
    validated = spark.createDataFrame([("C1", datetime.date(2024, 1, 2), "t1")],
                                      "contract_code string, cruise_date date, tree_id string")
    raw = spark.createDataFrame([("C1", "2024-05-05", "x"), ("C2", "", "y"), ("C2", "2024-02-03", "z")],
                                "contract_code string, cruise_date string, id string")
    got = sorted(((r.contract_code, r.cruise_date, r.tree_id) for r in validated_override(validated, raw).collect()),
                 key=_key)
    assert got == [("C1", datetime.date(2024, 1, 2), "t1"), ("C2", datetime.date(2024, 2, 3), "z"), ("C2", None, "y")]


def test_current_metrics_ignore_late_and_equal_rows(spark):
    d = datetime.date
    rows = [("c1", 2023, d(2023, 5, 1), 0.9, 10, 1), ("c1", 2023, d(2023, 5, 1), 0.5, 10, 2),
            ("c1", 2022, d(2022, 5, 1), 0.7, 10, 3), ("c2", None, None, 0.4, 5, 4), ("c2", 2021, None, 0.6, 5, 5)]
    df = spark.createDataFrame(rows, "contract_code string, inventory_year int, inventory_date date, survival double, "
                                     "total_trees int, load_seq long")
    got = {r.contract_code: r.survival for r in current_metrics_updates(df).collect()}
    assert got == {"C1": 0.9, "C2": 0.6}


# ---------------------------------------------------------------- plan shape

def test_flagship_plan_prunes_columns_and_stays_in_the_jvm(spark, small):
    from canopy.plans.metrics import contract_metrics_job
    df = contract_metrics_job(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    tree_scan = [line for line in plan.splitlines() if "tree_records" in line and "FileScan" in line]
    assert tree_scan and all("short_note" not in line and "farmer_name" not in line for line in tree_scan)


def test_odd_rows_give_one_metrics_row_per_contract_year(spark, odd):
    from canopy.plans.metrics import contract_metrics_job
    df = contract_metrics_job(spark, odd)
    assert df.count() == df.select("contract_code", "inventory_year").distinct().count()
    assert os.path.isdir(odd)


def test_cleaning_keeps_every_non_blank_row_and_adds_the_imputed_copies(spark, odd):
    from canopy.plans.survey import clean_tree_records_job, dead_plot_imputation, drop_blank_rows_job
    clean = clean_tree_records_job(spark, odd)
    kept = drop_blank_rows_job(spark, odd).select("source_file", "source_row").distinct().count()
    assert clean.filter(F.col("imputed_seq") == 0).count() == kept
    # Copies belong to valid dead rows only, numbered 1..n per observed row.
    copies = clean.filter(F.col("imputed_seq") > 0)
    assert copies.filter(F.col("reject_reason").isNotNull() | (F.col("dead_tree") != 1)).count() == 0
    per_row = copies.groupBy("source_file", "source_row").agg(F.count(F.lit(1)).alias("n"), F.max("imputed_seq").alias("top"))
    assert per_row.filter(F.col("n") != F.col("top")).count() == 0
    # Plots are sized per survey: a plot dead in one year says nothing about another.
    observed = clean.filter(F.col("imputed_seq") == 0)
    planned = dead_plot_imputation(observed, ["country", "inventory_year"]).agg(F.sum("copies_added")).first()[0] or 0
    assert 0 < copies.count() <= planned
