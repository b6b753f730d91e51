"""Cleaning jobs over decoded survey rows (``tree_records``).

A survey row is one sheet row of a field workbook. Plot-level fields are
often written only on a plot's first row, measures are text in inches/feet or
centimetres/metres, labels mix Spanish and English, and some files were loaded
twice. The jobs here turn those rows into typed tree rows.

Copies of a row, equal in ``(source_file, source_row)``, are dropped in the one
shuffle that also fills down; measures are turned into numbers before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import CM_PER_IN, DOYLE_MIN_DBH_IN, FT_PER_M, IN_PER_CM, LABEL_COLUMNS, MEASURE_COLUMNS
from canopy.functions.dates import parse_cruise_date
from canopy.functions.domain import canonical_code, region_from_code
from canopy.functions.numbers import int_part, is_plain_number, parse_measure
from canopy.functions.text import (blank_to_null, clean_text, file_country, file_year, is_blank,
                                   non_blank, norm_code, norm_label, strip)
from canopy.operators.catalog import label_lookup, with_dead_alive, with_label_ids
from canopy.operators.dimension import bounded_broadcast
from canopy.operators.filldown import fill_down, without_copies
from canopy.operators.latest import join_on_keys
from canopy.operators.ranking import numbered_within_groups
from canopy.session import stored
from canopy.sources.tables import Tables

ROW_KEY = ["source_file", "source_row"]
HEADER_FIELDS = ["stand", "plot", "plot_coordinate", "permanent_plot", "contract_code", "farmer_name", "cruise_date"]
# Columns the typed tree rows carry (contact and note fields are left out).
TREE_COLUMNS = ["source_unit", "contract_code", "cruise_date", "stand", "plot", "tree_number",
                "defect_ht", "dbh", "tht", "merch_ht", *LABEL_COLUMNS]
FILLED_FIELDS = ["stand", "plot", "plot_coordinate", "permanent_plot", "short_note", "status",
                 "contract_code", "farmer_name", "cruise_date"]


# ---------------------------------------------------------------- shared steps

def unique_rows(tree_records: DataFrame, columns=None) -> DataFrame:
    """One row per (source_file, source_row), keeping the key and ``columns`` (default: all).

    Rows sharing that key are whole copies (a file loaded twice).
    """
    if columns is not None:
        tree_records = tree_records.select(*ROW_KEY, *[c for c in columns if c not in ROW_KEY])
    return without_copies(tree_records, *ROW_KEY)


def imperial_measures(df: DataFrame, dbh_per_in: float | None = None) -> DataFrame:
    """Add ``dbh_in, tht_ft, merch_ht_ft, defect_ht_ft`` from the text measures.

    Metric rows are converted once (centimetres divided by 2.54, or multiplied
    by ``dbh_per_in`` when given; metres times 3.28084); imperial rows pass
    unchanged. Each text is parsed once, in its own projection.
    """
    names = (("dbh", "dbh_in"), ("tht", "tht_ft"), ("merch_ht", "merch_ht_ft"), ("defect_ht", "defect_ht_ft"))
    parsed = df.select("*", *[parse_measure(src).alias(f"_v_{dst}") for src, dst in names])
    metric = F.col("source_unit") == "metric"
    dbh = F.col("_v_dbh_in")
    converted = {"dbh_in": dbh * F.lit(dbh_per_in) if dbh_per_in is not None else dbh / F.lit(CM_PER_IN)}
    for _, dst in names[1:]:
        converted[dst] = F.col(f"_v_{dst}") * F.lit(FT_PER_M)
    out = parsed.select(*[c for c in parsed.columns if c not in converted],
                        *[F.when(metric, converted[dst]).otherwise(F.col(f"_v_{dst}")).alias(dst) for _, dst in names])
    return out.drop(*[f"_v_{dst}" for _, dst in names])


def doyle(dbh_in: str = "dbh_in", tht_ft: str = "tht_ft"):
    """Doyle board feet: (dbh - 4)^2 x total height / 16 for dbh >= 8 in, else null."""
    d, h = F.col(dbh_in), F.col(tht_ft)
    return F.when((d >= DOYLE_MIN_DBH_IN) & h.isNotNull(), (d - 4) * (d - 4) * h / 16)


def survey_trees(tree_records: DataFrame, catalog_entries: DataFrame, fill_plot: bool = False,
                 fill_date: bool = False) -> DataFrame:
    """Typed tree rows shared by the metrics and report jobs.

    Rows with a status or tree number, once each; the contract (and, on
    request, the plot and the cruise date) filled from the last non-blank
    value above in the file;
    the year from the file name; measures in inches and feet; dead/alive
    weights from the status catalog; Doyle volume.
    """
    rows = imperial_measures(tree_records.select(*ROW_KEY, *TREE_COLUMNS)).withColumn("contract_code", norm_code("contract_code"))
    fill = ["contract_code"]
    if fill_plot:
        rows = rows.withColumn("plot", clean_text("plot"))
        fill.append("plot")
    if fill_date:
        rows = rows.withColumn("cruise_date", clean_text("cruise_date"))
        fill.append("cruise_date")
    rows = fill_down(rows, *ROW_KEY, fill, drop_copies=True)
    trees = rows.filter((non_blank("status") | non_blank("tree_number")) & F.col("contract_code").isNotNull())
    trees = trees.withColumn("inventory_year", file_year("source_file"))
    trees = trees.withColumn("doyle_bf", doyle())
    return with_dead_alive(trees, catalog_entries)


# ---------------------------------------------------------------- jobs

def drop_blank_rows(tree_records: DataFrame) -> DataFrame:
    """Survey rows that carry a plot, tree number or status, these three as stored; other blanks become null."""
    kept = tree_records.filter(~(is_blank("plot") & is_blank("tree_number") & is_blank("status")))
    return kept.select("source_file", "source_row", "plot", "tree_number", "status", blank_to_null("contract_code").alias("contract_code"))


def fill_down_headers(tree_records: DataFrame) -> DataFrame:
    """Plot-level fields filled from the rows above (else below) within each file."""
    rows = tree_records.filter(~_all_blank(HEADER_FIELDS))
    rows = rows.select(*ROW_KEY, *[blank_to_null(c).alias(c) for c in FILLED_FIELDS])
    filled = fill_down(rows, *ROW_KEY, FILLED_FIELDS, backfill=True, drop_copies=True)
    return filled.select(*ROW_KEY, "contract_code", "farmer_name", "cruise_date", "stand", "plot", "status")


def _all_blank(columns):
    cond = None
    for c in columns:
        cond = is_blank(c) if cond is None else cond & is_blank(c)
    return cond


def standardize_units(tree_records: DataFrame) -> DataFrame:
    """Measures in inches and feet, metric rows converted exactly once."""
    return unique_rows(imperial_measures(tree_records, dbh_per_in=IN_PER_CM), ["dbh_in", "tht_ft", "merch_ht_ft", "defect_ht_ft"])


def normalize_dates(tree_records: DataFrame) -> DataFrame:
    """Each distinct cruise-date text with its parsed date."""
    texts = tree_records.select(strip("cruise_date").alias("cruise_date")).filter(F.col("cruise_date") != "").distinct()
    return texts.select("cruise_date", parse_cruise_date("cruise_date").alias("parsed"))


def flag_dead_alive(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Dead and alive flags of each survey row from the status catalog weights."""
    rows = unique_rows(tree_records, ["status"])
    return with_dead_alive(rows, catalog_entries).select(*ROW_KEY, "status", "dead_tree", "alive_tree")


def encode_catalogs(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Catalog ids of the seven label columns, in the language of the row's country."""
    rows = unique_rows(tree_records, LABEL_COLUMNS).withColumn("_cc", file_country("source_file"))
    rows = rows.withColumn("_lang", F.when(F.col("_cc") == "US", F.lit("en"))
                           .when(F.col("_cc").isin("CR", "GT", "MX"), F.lit("es")))
    out = with_label_ids(rows, catalog_entries, list(LABEL_COLUMNS), language_col="_lang")
    return out.select(*ROW_KEY, *[F.col(f"{c}_id").cast("int").alias(f"{c}_id") for c in LABEL_COLUMNS])


def extend_catalogs(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Survey labels absent from their catalog, with proposed new ids."""
    stacked = tree_records.select(*ROW_KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("catalog"), strip(c).alias("label")) for c in LABEL_COLUMNS])).alias("l"))
    labels = (stacked.select(*ROW_KEY, "l.catalog", "l.label")
              .withColumn("label_key", F.lower("label"))
              .filter((F.col("label_key") != "") & (F.col("label_key") != "nan")))
    known = label_lookup(catalog_entries).select("catalog", "label_key")
    new = (labels.join(known, ["catalog", "label_key"], "left_anti")
           .groupBy("catalog", "label_key")
           .agg(F.min_by("label", F.struct(*ROW_KEY)).alias("label")))
    top = catalog_entries.groupBy("catalog").agg(F.max("id").alias("_top"))
    ranked = numbered_within_groups(new, ["catalog"], ["label_key"], "_n")
    return (ranked.join(top, "catalog", "left")
            .select("catalog", "label_key", "label", (F.coalesce("_top", F.lit(0)) + F.col("_n")).cast("int").alias("id")))


def doyle_volume(tree_records: DataFrame) -> DataFrame:
    """Doyle board-foot volume of each measured survey tree."""
    rows = unique_rows(imperial_measures(tree_records), ["dbh_in", "tht_ft"])
    return rows.withColumn("doyle_bf", doyle())


def _padded(s, width: int):
    """Left-pad with zeros to ``width`` without ever truncating."""
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def tree_ids(rows: DataFrame) -> DataFrame:
    """Add ``id`` and ``reject_reason`` to rows whose contract, stand and plot are already filled.

    The cleaned parts are projected as columns first and then combined, so
    each text rule runs once per row rather than once per use.
    """
    helper = ["_c", "_p", "_t", "_s", "_t_ok", "_t_int", "_s_ok", "_s_int"]
    parts = rows.select("*", norm_code("contract_code").alias("_c"), clean_text("plot").alias("_p"),
                        strip("tree_number").alias("_t"), clean_text("stand").alias("_s"))
    parts = parts.select("*", is_plain_number("_t").alias("_t_ok"), int_part("_t").cast("string").alias("_t_int"),
                         is_plain_number("_s").alias("_s_ok"), int_part("_s").cast("string").alias("_s_int"))
    reason = (F.when(F.col("_c").isNull(), F.lit("no contract"))
              .when(F.col("_p").isNull(), F.lit("no plot"))
              .when(~F.col("_t_ok"), F.lit("tree not numeric")))
    stand_part = (F.when(F.col("_s").isNull(), F.lit(""))
                  .when(F.col("_s_ok"), _padded(F.col("_s_int"), 2))
                  .otherwise(F.col("_s")))
    plot_part = F.concat(_padded(F.regexp_replace("_p", r"[^0-9]", ""), 3), F.regexp_replace("_p", r"[^A-Za-z]", ""))
    ident = F.concat(F.col("_c"), stand_part, plot_part, _padded(F.col("_t_int"), 3))
    out = parts.select("*", reason.alias("reject_reason"))
    out = out.select(*[c for c in out.columns if c not in ("id",)],
                     F.when(F.col("reject_reason").isNull(), ident).alias("id"))
    return out.drop(*helper)


def assign_tree_ids(tree_records: DataFrame) -> DataFrame:
    """Tree ids from contract, stand, plot and tree number, or the reason none can be built."""
    rows = tree_records.select(
        *ROW_KEY, *[blank_to_null(c).alias(c) for c in ("contract_code", "stand", "plot")], "tree_number")
    rows = fill_down(rows, "source_file", "source_row", ["contract_code", "stand", "plot"], backfill=True, drop_copies=True)
    return tree_ids(rows).select(*ROW_KEY, "id", "reject_reason")


def dead_plot_imputation(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per dead plot (one tree number, one dead tree): the contract's mean plot size and copies to add.

    ``rows`` needs filled ``contract_code`` and ``plot``, ``tree_number`` and ``dead_tree``.
    ``within`` names columns (such as the survey year) that keep plots of one name apart.
    """
    plots = (rows.filter(F.col("contract_code").isNotNull() & F.col("plot").isNotNull())
             .groupBy("contract_code", "plot", *within)
             .agg(F.countDistinct(clean_text("tree_number")).alias("_trees"), F.sum("dead_tree").alias("_dead")))
    plots = stored(plots)       # the usual sizes and the dead plots both read them
    sizes = (plots.filter(F.col("_trees") > 1).groupBy("contract_code", *within)
             .agg(F.avg("_trees").alias("mean_plot_size")))
    dead = plots.filter((F.col("_trees") == 1) & (F.col("_dead") == 1))
    return (join_on_keys(dead, sizes, ["contract_code", *within])
            .select("contract_code", "plot", *within, "mean_plot_size",
                    F.coalesce(F.floor("mean_plot_size") - 1, F.lit(0)).cast("bigint").alias("copies_added")))


def impute_dead_trees(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Dead plots and the number of stand-in dead rows each one receives."""
    rows = tree_records.select(
        *ROW_KEY, norm_code("contract_code").alias("contract_code"), clean_text("plot").alias("plot"),
        "tree_number", "status")
    rows = fill_down(rows, "source_file", "source_row", ["contract_code", "plot"], backfill=True, drop_copies=True)
    rows = with_dead_alive(rows, catalog_entries)
    return dead_plot_imputation(rows)


def derive_regions(contract_loads: DataFrame, tree_records: DataFrame) -> DataFrame:
    """Country prefix and canonical form of every distinct contract code text."""
    codes = (contract_loads.select(strip("contract_code").alias("code_text"))
             .unionByName(tree_records.select(strip("contract_code").alias("code_text")))
             .filter(F.col("code_text") != "").distinct())
    return codes.select("code_text", region_from_code("code_text").alias("region"),
                        canonical_code("code_text").alias("canonical"))


def basal_area_volume(tree_records: DataFrame) -> DataFrame:
    """Basal area (m2) and simple stem volume (m3) of each survey tree."""
    unit = F.col("source_unit")
    dbh_cm = F.when(unit == "metric", parse_measure("dbh")).when(unit == "imperial", parse_measure("dbh") * CM_PER_IN)
    tht_m = F.when(unit == "metric", parse_measure("tht")).when(unit == "imperial", parse_measure("tht") / FT_PER_M)
    area = F.pi() * F.pow(dbh_cm / 200, 2)
    return unique_rows(tree_records.select(*ROW_KEY, area.alias("basal_area"), (area * tht_m * 0.5).alias("volume")))


def observed_trees(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Typed tree rows with ids, flags and volume; labels as written, and no stand-ins yet."""
    rows = tree_records.select(*ROW_KEY, "source_unit", "tree_number", "dbh", "tht", "merch_ht", "defect_ht",
                               *[blank_to_null(c).alias(c) for c in FILLED_FIELDS],
                               *[c for c in LABEL_COLUMNS if c not in ("status", "permanent_plot")])
    rows = rows.withColumn("contract_code", norm_code("contract_code"))
    # Blank rows go before the fill-down, so they cannot inherit a plot and status.
    rows = rows.filter(~(is_blank("plot") & is_blank("tree_number") & is_blank("status")))
    rows = imperial_measures(rows).drop("source_unit", *MEASURE_COLUMNS)
    rows = fill_down(rows, *ROW_KEY, FILLED_FIELDS, backfill=True, drop_copies=True)
    rows = (rows.withColumn("country", file_country("source_file"))
            .withColumn("inventory_year", file_year("source_file"))
            .withColumn("cruise_date", parse_cruise_date("cruise_date")))
    rows = with_dead_alive(rows.withColumn("doyle_bf", doyle()), catalog_entries)
    rows = rows.withColumn("_lang", F.when(F.col("country") == "US", F.lit("en"))
                           .when(F.col("country").isin("CR", "GT", "MX"), F.lit("es")))
    rows = tree_ids(rows).withColumn("_plot_key", clean_text("plot"))
    return rows.withColumn("tree_number", int_part("tree_number").try_cast("int")).withColumn("imputed_seq", F.lit(0))


def tree_table(trees: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """The columns of the tree table, with catalog ids for the labels of ``observed_trees``."""
    out = with_label_ids(trees, catalog_entries, list(LABEL_COLUMNS), language_col="_lang")
    return out.select("country", "inventory_year", "id", "contract_code", "farmer_name", "cruise_date", "stand",
                      "plot", "plot_coordinate", "tree_number", "defect_ht_ft", "dbh_in", "tht_ft", "merch_ht_ft",
                      "short_note", *[f"{c}_id" for c in LABEL_COLUMNS], "doyle_bf", "dead_tree", "alive_tree",
                      "reject_reason", *ROW_KEY, "imputed_seq")


def clean_tree_records(tree_records: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """The whole cleaning job: typed tree rows with ids, flags, catalog ids, volume and imputed dead trees.

    Returns good and rejected rows together; ``reject_reason`` is null for good
    rows and ``imputed_seq`` is 0 for observed trees, 1.. for stand-in copies.
    """
    # The rows are cleaned once; the plots, their stand-ins and the result all read this copy.
    rows = stored(observed_trees(tree_records, catalog_entries))
    survey = ["country", "inventory_year"]
    plots = dead_plot_imputation(rows.select("contract_code", F.col("_plot_key").alias("plot"), *survey,
                                             "tree_number", "dead_tree"), survey)
    extra = plots.filter(F.col("copies_added") > 0).select("contract_code", F.col("plot").alias("_plot_key"), *survey, "copies_added")
    # Only dead trees can stand for a whole plot, so only they are joined with the plots.
    dead = join_on_keys(rows.filter(F.col("reject_reason").isNull() & (F.col("dead_tree") == 1)), extra,
                        ["contract_code", "_plot_key", *survey], "inner")
    stand_ins = dead.withColumn("imputed_seq", F.explode(F.sequence(F.lit(1), F.col("copies_added").cast("int")))).drop("copies_added")
    return tree_table(rows.unionByName(stand_ins), catalog_entries)


def union_inventories(tree_records: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Bag union by column name of survey rows from decoded sheets and from raw workbook cells."""
    from canopy.plans.workbooks import workbook_rows
    decoded = tree_records.withColumn("source", F.lit("tree_records"))
    from_cells = workbook_rows(sheet_cells).withColumn("source", F.lit("sheet_cells"))
    return decoded.unionByName(from_cells, allowMissingColumns=True)


def validated_override(validated: DataFrame, raw: DataFrame, key: str = "contract_code") -> DataFrame:
    """All validated rows plus raw rows of contracts that have no validated row.

    Precedence is per contract, not per tree. Raw columns shared with the
    validated side are converted to its types (unparsable values become null),
    and ``tree_id`` falls back to ``id`` where both exist.
    """
    keys = validated.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    rest = raw.join(keys, raw[key] == keys["_k"], "left_anti")
    types = dict(validated.dtypes)
    rest = rest.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types and types[c] != t else F.col(c)
                         for c, t in rest.dtypes])
    out = validated.unionByName(rest, allowMissingColumns=True)
    if "tree_id" in out.columns and "id" in out.columns:
        out = out.withColumn("tree_id", F.coalesce(F.col("tree_id").cast("string"), F.col("id").cast("string")))
    return out


def files_left_raw(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Files with a row whose contract may have no validated row: they name such a contract, or none at all."""
    known = validated.select(F.col("contract_code").alias("code")).distinct().withColumn("known", F.lit(True))
    codes = raw.select("source_file", norm_code("contract_code").alias("code")).distinct().join(known, "code", "left")
    named = F.col("code").isNotNull()
    return (codes.groupBy("source_file").agg(F.max(named & F.col("known").isNull()).alias("_new"), F.max(named).alias("_named"))
            .where("_new OR NOT _named").select("source_file"))


def repair_units(trees: DataFrame) -> DataFrame:
    """Convert stored metric tree measures to inches/feet once, recompute Doyle, flag the rows.

    ``trees`` holds ``dbh``, ``tht``, ``merch_ht``, ``defect_ht`` as stored,
    ``source_unit`` and an optional ``units_corrected`` flag; flagged rows are
    left alone, so running the repair twice changes nothing.
    """
    if "units_corrected" not in trees.columns:
        trees = trees.withColumn("units_corrected", F.lit(False))
    todo = (F.col("source_unit") == "metric") & ~F.coalesce(F.col("units_corrected"), F.lit(False))
    out = trees
    for c in ("dbh", "tht", "merch_ht", "defect_ht"):
        v = parse_measure(c)
        factor = (1.0 / CM_PER_IN) if c == "dbh" else FT_PER_M
        out = out.withColumn(c, F.when(todo, (v * factor).cast("string")).otherwise(F.col(c)))
    out = out.withColumn("units_corrected", F.coalesce(F.col("units_corrected"), F.lit(False)) | todo)
    out = out.withColumn("source_unit", F.when(todo, F.lit("imperial")).otherwise(F.col("source_unit")))
    d, h = parse_measure("dbh"), parse_measure("tht")
    return out.withColumn("doyle_bf", F.when((d >= DOYLE_MIN_DBH_IN) & h.isNotNull(), (d - 4) * (d - 4) * h / 16))


def coerce_mixed_columns(tree_records: DataFrame) -> DataFrame:
    """Per text measure column: values that would become numbers and values that would be lost."""
    cols = ["defect_ht", "dbh", "tht", "merch_ht", "tree_number", "stand", "plot"]
    aggs = []
    for c in cols:
        aggs.append(F.count_if(non_blank(c)).alias(f"{c}__nb"))
        aggs.append(F.count_if(is_plain_number(c)).alias(f"{c}__num"))
    one = tree_records.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nb").alias("non_blank"), F.col(f"{c}__num").alias("numeric"))
        for c in cols])).alias("s")).select("s.*")
    return stacked.select("column_name", "non_blank", "numeric",
                          (F.col("non_blank") - F.col("numeric")).alias("lost"),
                          (F.col("numeric") > 0).alias("convertible"))


def codes_in_text(text_col: str = "source_file"):
    """Every substring of the text shaped like a contract code (2-3 capitals, 4+ digits)."""
    runs = F.expr(f"regexp_extract_all({text_col}, '(?=([A-Z]{{2,3}}[0-9]{{4,}}))', 1)")
    return F.flatten(F.transform(runs, lambda m: F.transform(
        F.sequence(F.lit(4), F.length(F.regexp_extract(m, r"([0-9]+)$", 1))),
        lambda k: F.substring(m, F.lit(1), F.length(F.regexp_extract(m, r"^([A-Z]+)", 1)) + k))))


def import_summary(tree_records: DataFrame) -> DataFrame:
    """Tree numbers and files per contract, with the first file whose path names the contract."""
    rows = tree_records.select(*ROW_KEY, norm_code("contract_code").alias("contract_code"), "tree_number")
    rows = fill_down(rows, "source_file", "source_row", ["contract_code"])
    rows = rows.filter(F.col("contract_code").isNotNull())
    per = rows.groupBy("contract_code").agg(
        F.count_if(non_blank("tree_number")).alias("trees"), F.countDistinct("source_file").alias("files"))
    files = tree_records.select("source_file").distinct()
    named = (files.select("source_file", F.explode(F.array_distinct(codes_in_text("source_file"))).alias("contract_code"))
             .groupBy("contract_code").agg(F.min("source_file").alias("first_file")))
    return (per.join(named, "contract_code", "left")
            .select("contract_code", "trees", "files", F.coalesce("first_file", F.lit("—")).alias("first_file")))


def select_pending_files(tree_records: DataFrame, metric_history: DataFrame) -> DataFrame:
    """Survey files whose contract-year still lacks complete metrics."""
    files = tree_records.select("source_file").distinct().select(
        "source_file", F.upper(F.regexp_extract(F.regexp_extract("source_file", r"([^/]*)$", 1), r"^([^_]*)", 1))
        .alias("contract_code"), file_year("source_file").alias("inventory_year"))
    done = (metric_history.filter(F.col("tht_mean").isNotNull() & F.col("dbh_mean").isNotNull()
                                  & F.col("doyle_bf_mean").isNotNull())
            .select(norm_code("contract_code").alias("contract_code"), "inventory_year").distinct())
    return files.join(done, (files["contract_code"] == done["contract_code"])
                      & (files["inventory_year"] == done["inventory_year"]), "left_anti")


def cruise_catalog(tree_records: DataFrame) -> DataFrame:
    """One row per contract and cruise date with trees sampled and files."""
    rows = tree_records.select(
        *ROW_KEY, norm_code("contract_code").alias("contract_code"),
        clean_text("cruise_date").alias("cruise_date"), "tree_number", "status")
    rows = fill_down(rows, "source_file", "source_row", ["contract_code", "cruise_date"], drop_copies=True)
    rows = rows.filter((non_blank("tree_number") | non_blank("status"))
                       & F.col("contract_code").isNotNull() & F.col("cruise_date").isNotNull())
    return rows.groupBy("contract_code", "cruise_date").agg(
        F.count_if(non_blank("tree_number")).alias("trees"), F.countDistinct("source_file").alias("files"))


# ---------------------------------------------------------------- (spark, folder) entry points

def drop_blank_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return drop_blank_rows(Tables(spark, folder).tree_records)


def fill_down_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_down_headers(Tables(spark, folder).tree_records)


def standardize_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return standardize_units(Tables(spark, folder).tree_records)


def normalize_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_dates(Tables(spark, folder).tree_records)


def flag_dead_alive_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return flag_dead_alive(t.tree_records, t.catalog_entries)


def encode_catalogs_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return encode_catalogs(t.tree_records, t.catalog_entries)


def extend_catalogs_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extend_catalogs(t.tree_records, t.catalog_entries)


def doyle_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return doyle_volume(Tables(spark, folder).tree_records)


def assign_tree_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return assign_tree_ids(Tables(spark, folder).tree_records)


def impute_dead_trees_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return impute_dead_trees(t.tree_records, t.catalog_entries)


def derive_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return derive_regions(t.contract_loads, t.tree_records)


def basal_area_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return basal_area_volume(Tables(spark, folder).tree_records)


def clean_tree_records_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return clean_tree_records(t.tree_records, t.catalog_entries)


def union_inventories_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return union_inventories(t.tree_records, t.sheet_cells)


def repair_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair_units(unique_rows(Tables(spark, folder).tree_records))


def validated_override_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with an id are the validated set; the decoded rows are the raw set."""
    t = Tables(spark, folder)
    validated = stored(tree_table(observed_trees(t.tree_records, t.catalog_entries).where("reject_reason IS NULL"), t.catalog_entries))
    validated = validated.withColumn("origin", F.lit("validated"))
    raw = t.tree_records.withColumn("contract_code", blank_to_null("contract_code"))
    # Whole raw rows are moved only for files that can add any.
    raw = join_on_keys(raw, bounded_broadcast(files_left_raw(raw, validated)), ["source_file"], "left_semi")
    raw = fill_down(raw, *ROW_KEY, ["contract_code"], backfill=True, drop_copies=True)
    raw = raw.withColumn("contract_code", norm_code("contract_code")).withColumn("origin", F.lit("raw"))
    return validated_override(validated, raw)


def coerce_mixed_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_mixed_columns(Tables(spark, folder).tree_records)


def import_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return import_summary(Tables(spark, folder).tree_records)


def select_pending_files_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return select_pending_files(t.tree_records, t.metric_history)


def cruise_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return cruise_catalog(Tables(spark, folder).tree_records)
