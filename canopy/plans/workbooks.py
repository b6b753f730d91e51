"""Raw survey workbooks as a long cell table, and the ingest job that decodes them.

A workbook arrives as cells ``(path, sheet, sheet_idx, row, col, value,
cell_type)``. Choosing the input sheet, reading the summary labels, mapping the
bilingual headers and turning cells back into rows are all joins and
aggregates keyed by workbook, sheet and row; the one per-workbook decision
(which sheet) is a ``min_by`` over a priority struct, not a loop. Parallelism
is across workbooks and rows, so a large workbook spreads over many tasks.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.text import file_name, strip
from canopy.operators.ranking import numbered_within_groups
from canopy.session import run_folder
from canopy.sources.tables import Tables

# Header aliases of the tree columns (English, then Spanish spellings).
HEADER_ALIASES = {
    "stand": ("Stand #", "# Posición"),
    "plot": ("Plot #", "# Parcela"),
    "tree_number": ("Tree #", "# Árbol"),
    "dbh": ("DBH (in)", "DAP (cm)"),
    "tht": ("THT (ft)", "AT (m)"),
    "merch_ht": ("Merch. HT (ft)", "Alt. Com. (m)"),
    "defect_ht": ("Defect HT (ft)", "AT del Defecto (m)"),
    "status": ("Status", "Condición", "Estado"),
}
# Further label columns of the input sheets, used when decoding rows.
LABEL_ALIASES = {
    "species": ("Species", "Especie"),
    "defect": ("Defect", "Defecto"),
    "pest": ("Pest", "Plaga"),
    "disease": ("Disease", "Enfermedad"),
    "coppiced": ("Coppiced", "Rebrote"),
    "permanent_plot": ("Permanent Plot", "Parcela Permanente"),
    "short_note": ("Short Note", "Nota"),
}
# Measure columns whose English alias is in inches/feet and Spanish alias in centimetres/metres.
MEASURE_KEYS = ("dbh", "tht", "merch_ht", "defect_ht")

# Summary-sheet labels per metadata field, and the value used when a label is missing.
SUMMARY_LABELS = {
    "contract_code": ("contract code", "código de contrato"),
    "farmer_name": ("farmer name", "nombre del productor"),
    "start_date": ("start date", "fecha de inicio"),
}
SUMMARY_DEFAULTS = {"contract_code": "DESCONOCIDO", "farmer_name": "SIN_NOMBRE", "start_date": None}

# Input-sheet names in order of preference (compared trimmed and lower-cased).
INPUT_SHEET_PRIORITY = ("input (2)", "input", "datainput")
TREE_HEADERS = ("tree #", "# árbol")
STATUS_HEADERS = ("status", "condición", "estado")

# Accented letters and their plain forms, for header matching.
_ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"


def _plain(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))


_PLAIN = "".join(_plain(c) for c in _ACCENTED)


def header_key(c: str | Column) -> Column:
    """Header text to a comparable key: '#'/space runs to '_', accents stripped, other
    non-word characters dropped, '_' runs collapsed and trimmed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(col, r"[# ]+", "_")
    s = F.translate(s, _ACCENTED, _PLAIN)
    s = F.regexp_replace(s, r"[^0-9A-Za-z_]", "")
    s = F.regexp_replace(s, r"_+", "_")
    s = F.regexp_replace(s, r"^_|_$", "")
    return F.lower(s)


def header_key_text(text: str) -> str:
    """The same normalisation for alias constants, in Python."""
    import re
    s = re.sub(r"[# ]+", "_", text)
    s = "".join(_plain(ch) if ch in _ACCENTED else ch for ch in s)
    s = re.sub(r"[^0-9A-Za-z_]", "", s)
    s = re.sub(r"_+", "_", s).strip("_")
    return s.lower()


def alias_table(spark: SparkSession, with_labels: bool = False) -> DataFrame:
    """(header key, canonical key, unit) rows for the known aliases (a tiny constant table)."""
    rows = []
    groups = dict(HEADER_ALIASES, **(LABEL_ALIASES if with_labels else {}))
    for key, aliases in groups.items():
        for i, alias in enumerate(aliases):
            unit = ("imperial" if i == 0 else "metric") if key in MEASURE_KEYS else None
            rows.append((header_key_text(alias), key, unit))
    return spark.createDataFrame(rows, "hkey string, canonical string, unit string")


def readable_cells(sheet_cells: DataFrame) -> DataFrame:
    """Cells of workbooks a load reads: lock files ('~$') and combined outputs are skipped."""
    name = file_name("path")
    return sheet_cells.filter(~name.startswith("~$") & ~F.lower(name).contains("combined"))


def scan_workbooks(sheet_cells: DataFrame) -> DataFrame:
    """Workbooks a load would read, with sheet and cell counts and the first sheet's name."""
    return readable_cells(sheet_cells).groupBy("path").agg(
        F.count_distinct("sheet_idx").alias("sheets"), F.count(F.lit(1)).alias("cells"),
        F.min_by("sheet", "sheet_idx").alias("first_sheet"))


def chosen_input_sheets(sheet_cells: DataFrame) -> DataFrame:
    """Per workbook the input sheet: 'input (2)', then 'input', then 'datainput', else the first sheet."""
    sheets = readable_cells(sheet_cells).select("path", "sheet", "sheet_idx").distinct()
    name = F.lower(strip("sheet"))
    prio = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in INPUT_SHEET_PRIORITY]), name), F.lit(0))
    prio = F.when(prio == 0, F.lit(len(INPUT_SHEET_PRIORITY) + 1)).otherwise(prio)
    pick = sheets.groupBy("path").agg(F.min_by(F.struct("sheet", "sheet_idx"), F.struct(prio, F.col("sheet_idx"))).alias("s"))
    return pick.select("path", "s.sheet", "s.sheet_idx")


def select_input_sheet(sheet_cells: DataFrame) -> DataFrame:
    """The tree sheet of each workbook, whether its header has tree-number and status columns, and its data rows."""
    chosen = chosen_input_sheets(sheet_cells)
    cells = sheet_cells.join(chosen.select("path", "sheet_idx"), ["path", "sheet_idx"], "left_semi")
    head = F.lower(strip("value"))
    g = cells.groupBy("path").agg(
        F.max(F.when(F.col("row") == 1, head.isin(*TREE_HEADERS))).alias("_tree"),
        F.max(F.when(F.col("row") == 1, head.isin(*STATUS_HEADERS))).alias("_status"),
        F.count_distinct(F.when(F.col("row") > 1, F.col("row"))).alias("data_rows"))
    return chosen.join(g, "path", "left").select(
        "path", "sheet", "sheet_idx",
        (F.coalesce("_tree", F.lit(False)) & F.coalesce("_status", F.lit(False))).alias("accepted"),
        F.coalesce("data_rows", F.lit(0)).alias("data_rows"))


def extract_sheet_metadata(sheet_cells: DataFrame) -> DataFrame:
    """Contract code, farmer name and start date of each workbook, read from its summary sheet."""
    cells = readable_cells(sheet_cells)
    sheets = cells.select("path", "sheet", "sheet_idx").distinct()
    is_summary = F.lower(strip("sheet")) == "summary"
    summary = sheets.groupBy("path").agg(
        F.min_by("sheet_idx", F.struct((~is_summary).alias("_not"), F.col("sheet_idx"))).alias("sheet_idx"))
    sc = cells.join(summary, ["path", "sheet_idx"], "left_semi")
    key = F.regexp_replace(F.lower(strip("value")), r":$", "")
    field = None
    for f, labels in SUMMARY_LABELS.items():
        cond = key.isin(*labels)
        field = F.when(cond, F.lit(f)) if field is None else field.when(cond, F.lit(f))
    labels = (sc.withColumn("field", field).filter(F.col("field").isNotNull())
              .groupBy("path", "sheet_idx", "field").agg(F.min(F.struct("row", "col")).alias("at"))
              .select("path", "sheet_idx", "field", F.col("at.row").alias("row"), F.col("at.col").alias("_lcol")))
    values = sc.filter(strip("value") != "").select("path", "sheet_idx", "row", "col", "value")
    near = labels.join(values, ["path", "sheet_idx", "row"]).filter(
        (F.col("col") > F.col("_lcol")) & (F.col("col") <= F.col("_lcol") + 5))
    picked = near.groupBy("path", "field").agg(F.min_by("value", "col").alias("value"))
    wide = picked.groupBy("path").pivot("field", list(SUMMARY_LABELS)).agg(F.first("value"))
    out = summary.select("path").join(wide, "path", "left")
    return out.select("path", *[F.coalesce(F.col(f), F.lit(d)).alias(f) if d is not None else F.col(f)
                                for f, d in SUMMARY_DEFAULTS.items()])


def canonicalize_columns(sheet_cells: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Every header cell (row 1 of every sheet) with its canonical column key and unit."""
    spark = spark or sheet_cells.sparkSession
    aliases = F.broadcast(alias_table(spark))
    heads = sheet_cells.filter(F.col("row") == 1).select("path", "sheet_idx", "col", F.col("value").alias("header"))
    j = heads.withColumn("hkey", header_key("header")).join(aliases, "hkey", "left")
    return j.select("path", "sheet_idx", "col", "header", "canonical", "unit")


def mixed_type_cells(sheet_cells: DataFrame, examples: int = 3) -> DataFrame:
    """Sheet columns whose data cells hold more than one cell type, with counts and the first few values."""
    keys = ["path", "sheet_idx", "col"]
    data = sheet_cells.filter(F.col("row") > 1)
    counts = data.groupBy(*keys, "cell_type").agg(F.count(F.lit(1)).alias("cells"))
    mixed = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_types")).filter(F.col("_types") >= 2).drop("_types")
    cand = data.join(mixed, keys, "left_semi").select(*keys, "cell_type", "row", "value")
    first = numbered_within_groups(cand, keys + ["cell_type"], ["row", "value"], "_n").filter(F.col("_n") <= examples)
    ex = first.groupBy(*keys, "cell_type").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_n", "value"))), lambda s: s["value"]).alias("examples"))
    return counts.join(mixed, keys, "left_semi").join(ex, keys + ["cell_type"], "left")


def workbook_rows(sheet_cells: DataFrame) -> DataFrame:
    """Decode accepted workbooks into survey rows in the decoded-sheet layout.

    Header cells of the input sheet map to column keys; data cells pivot to
    one row per sheet row; contract, farmer and date come from the summary
    sheet when the row does not carry them; the unit follows the headers.
    """
    spark = sheet_cells.sparkSession
    chosen = select_input_sheet(sheet_cells).filter("accepted").select("path", "sheet", "sheet_idx")
    cells = sheet_cells.join(chosen.select("path", "sheet_idx"), ["path", "sheet_idx"], "left_semi")
    aliases = F.broadcast(alias_table(spark, with_labels=True))
    heads = (cells.filter(F.col("row") == 1).withColumn("hkey", header_key("value"))
             .join(aliases, "hkey", "inner").select("path", "sheet_idx", "col", "canonical", "unit"))
    unit = heads.groupBy("path", "sheet_idx").agg(
        F.when(F.max(F.col("unit") == "metric"), F.lit("metric")).otherwise(F.lit("imperial")).alias("source_unit"))
    data = cells.filter(F.col("row") > 1).join(heads.select("path", "sheet_idx", "col", "canonical"),
                                               ["path", "sheet_idx", "col"])
    keys = list(HEADER_ALIASES) + list(LABEL_ALIASES)
    wide = data.groupBy("path", "sheet_idx", "row").pivot("canonical", keys).agg(F.first("value"))
    meta = extract_sheet_metadata(sheet_cells)
    out = wide.join(chosen, ["path", "sheet_idx"]).join(unit, ["path", "sheet_idx"], "left").join(meta, "path", "left")
    # Without a summary value the code is read from the file name.
    code_in_name = F.regexp_extract(file_name("path"), r"([A-Z]{2,3}[0-9]{4,})", 1)
    return out.select(
        F.col("path").alias("source_file"), F.col("sheet").alias("source_sheet"), F.col("row").cast("bigint").alias("source_row"),
        F.coalesce("source_unit", F.lit("imperial")).alias("source_unit"),
        F.coalesce(F.when(F.col("contract_code") != "DESCONOCIDO", F.col("contract_code")),
                   F.when(code_in_name != "", code_in_name)).alias("contract_code"),
        F.when(F.col("farmer_name") != "SIN_NOMBRE", F.col("farmer_name")).alias("farmer_name"),
        F.col("start_date").alias("cruise_date"), "stand", "plot", F.lit(None).cast("string").alias("plot_coordinate"),
        "tree_number", "defect_ht", "dbh", "tht", "merch_ht", "short_note", "status", "species", "defect", "pest",
        "disease", "coppiced", "permanent_plot")


def ingest_workbooks(sheet_cells: DataFrame, catalog_entries: DataFrame, out_path: str | None = None) -> DataFrame:
    """The whole ingest: cells to typed tree rows with ids and rejects, written partitioned by country and
    year when ``out_path`` is given; returns the load summary per country, year and contract."""
    from canopy.plans.survey import clean_tree_records
    rows = workbook_rows(sheet_cells)
    trees = clean_tree_records(rows, catalog_entries)
    if out_path is not None:
        (trees.repartitionByRange("country", "inventory_year", "contract_code", "id")
         .sortWithinPartitions("country", "inventory_year", "contract_code", "id")
         .write.mode("overwrite").partitionBy("country", "inventory_year").parquet(out_path))
        trees = sheet_cells.sparkSession.read.parquet(out_path)
    return trees.groupBy("country", "inventory_year", "contract_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reject_reason").isNull()).alias("trees"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("imputed_seq") > 0).alias("imputed"),
        F.count_distinct("source_file").alias("files"))


# ---------------------------------------------------------------- (spark, folder) entry points

def scan_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_workbooks(Tables(spark, folder).sheet_cells)


def select_input_sheet_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_input_sheet(Tables(spark, folder).sheet_cells)


def extract_sheet_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_sheet_metadata(Tables(spark, folder).sheet_cells)


def canonicalize_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return canonicalize_columns(Tables(spark, folder).sheet_cells, spark)


def mixed_type_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return mixed_type_cells(Tables(spark, folder).sheet_cells)


def ingest_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest_workbooks(t.sheet_cells, t.catalog_entries, run_folder(spark, "trees"))
