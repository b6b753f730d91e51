"""Building blocks of the DuckDB SQL that states what the jobs return.

The jobs run on Spark; these SQL texts restate the same rules in plain SQL
over the raw tables so tests can compare the two on small data.
"""

# Characters trimmed from both ends of text: space, tab and NBSP.
WS = "(' ' || chr(9) || chr(160))"


def trim(x: str) -> str:
    return f"trim({x}, {WS})"


def blank_null(x: str) -> str:
    """The value as stored, or NULL when blank."""
    return f"CASE WHEN {trim(x)} <> '' THEN {x} END"


def clean(x: str) -> str:
    return f"NULLIF({trim(x)}, '')"


def code(x: str) -> str:
    return f"NULLIF(upper({trim(x)}), '')"


def label(x: str) -> str:
    return f"NULLIF(lower({trim(x)}), '')"


def measure(x: str) -> str:
    s = f"replace({trim(x)}, ',', '.')"
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def file_year(x: str = "source_file") -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(regexp_extract({x}, '[^/]*$'), '^[^_]*_([0-9]{{4}})', 1), '') AS INTEGER)"


def r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def r1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


# Status label key -> weights; the smallest id among entries naming it wins.
STATUS_WEIGHTS = f"""
SELECT k, arg_min(coalesce(dead_value, 0), id) AS dead, arg_min(coalesce(alive_value, 0), id) AS alive
FROM (
  SELECT {label('name_es')} AS k, id, dead_value, alive_value FROM catalog_entries WHERE catalog = 'status'
  UNION ALL
  SELECT {label('name_en')} AS k, id, dead_value, alive_value FROM catalog_entries WHERE catalog = 'status'
) WHERE k IS NOT NULL GROUP BY k
"""

# Typed tree rows: rows with a status or tree number, once each, contract filled
# down from above within the file, measures in inches/feet, weights and Doyle.
SURVEY_TREES = f"""
WITH u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_row ORDER BY source_file) AS _dup
    FROM tree_records) WHERE _dup = 1
), f AS (
  SELECT *,
    last_value({code('contract_code')} IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY source_row
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fcode,
    last_value({clean('plot')} IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY source_row
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fplot
  FROM u
), m AS (
  SELECT f.*, {file_year()} AS inventory_year,
    CASE WHEN source_unit = 'metric' THEN {measure('dbh')} / 2.54 ELSE {measure('dbh')} END AS dbh_in,
    CASE WHEN source_unit = 'metric' THEN {measure('tht')} * 3.28084 ELSE {measure('tht')} END AS tht_ft,
    CASE WHEN source_unit = 'metric' THEN {measure('merch_ht')} * 3.28084 ELSE {measure('merch_ht')} END AS merch_ht_ft
  FROM f
  WHERE ({trim('status')} <> '' OR {trim('tree_number')} <> '') AND fcode IS NOT NULL
)
SELECT m.*, fcode AS code, fplot AS plot_f,
  CASE WHEN dbh_in >= 8 AND tht_ft IS NOT NULL THEN (dbh_in - 4) * (dbh_in - 4) * tht_ft / 16 END AS doyle_bf,
  coalesce(sw.dead, 0) AS dead_tree, coalesce(sw.alive, 0) AS alive_tree
FROM m LEFT JOIN ({STATUS_WEIGHTS}) sw ON sw.k = {label('m.status')}
"""

# Current contract row per normalised code: the newest load.
CURRENT_CONTRACTS = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT * REPLACE ({code('contract_code')} AS contract_code),
    row_number() OVER (PARTITION BY {code('contract_code')} ORDER BY loaded_at DESC) AS _rn
  FROM contract_loads WHERE {code('contract_code')} IS NOT NULL) WHERE _rn = 1
"""

# Current allocation per normalised code: the newest load.
CURRENT_ALLOCATIONS = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT * REPLACE ({code('contract_code')} AS contract_code),
    row_number() OVER (PARTITION BY {code('contract_code')} ORDER BY loaded_at DESC) AS _rn
  FROM fund_allocations WHERE {code('contract_code')} IS NOT NULL) WHERE _rn = 1
"""

# Newest metrics row per normalised code (year, date desc nulls last, load order desc).
NEWEST_METRICS = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT * REPLACE ({code('contract_code')} AS contract_code),
    row_number() OVER (PARTITION BY {code('contract_code')}
      ORDER BY inventory_year DESC NULLS LAST, inventory_date DESC NULLS LAST, load_seq DESC) AS _rn
  FROM metric_history WHERE {code('contract_code')} IS NOT NULL) WHERE _rn = 1
"""

# Current survival rows: the newest metrics row when its survival is known.
CURRENT_SURVIVAL = f"SELECT * FROM ({NEWEST_METRICS}) WHERE survival IS NOT NULL"
