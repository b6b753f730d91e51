"""SQL statements of what the survey cleaning jobs return, for tests on small data."""

from canopy.plans.sql_parts import STATUS_WEIGHTS, blank_null, clean, code, file_year, label, measure, trim

UNIQUE_ROWS = """
SELECT * EXCLUDE (_dup) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, source_row ORDER BY source_file) AS _dup
  FROM tree_records) WHERE _dup = 1
"""


def fill(x: str, backfill: bool = True) -> str:
    up = (f"last_value({x} IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY source_row "
          f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    if not backfill:
        return up
    down = (f"first_value({x} IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY source_row "
            f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    return f"coalesce({up}, {down})"


def is_blank(x: str) -> str:
    return f"coalesce({trim(x)}, '') = ''"


def plain_number(x: str) -> str:
    return f"coalesce(regexp_full_match({trim(x)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)"


def int_part(x: str) -> str:
    s = trim(x)
    return (f"(CASE WHEN {plain_number(x)} THEN TRY_CAST(CASE WHEN regexp_extract({s}, '^([+-]?[0-9]*)', 1) "
            f"IN ('', '+', '-') THEN '0' ELSE regexp_extract({s}, '^([+-]?[0-9]*)', 1) END AS BIGINT) END)")


def pad(x: str, n: int) -> str:
    return f"lpad({x}, CAST(greatest(length({x}), {n}) AS INTEGER), '0')"


def country(x: str = "source_file") -> str:
    return f"NULLIF(upper(substr(regexp_extract({x}, '(^|/)[0-9]{{4}}/([^/]+)/', 2), 1, 2)), '')"


DROP_BLANK_ROWS_SQL = f"""
SELECT source_file, source_row, plot, tree_number, status, {blank_null('contract_code')} AS contract_code
FROM tree_records
WHERE NOT ({is_blank('plot')} AND {is_blank('tree_number')} AND {is_blank('status')})
"""

FILL_DOWN_HEADERS_SQL = f"""
WITH u AS ({UNIQUE_ROWS}),
k AS (SELECT source_file, source_row,
        {blank_null('stand')} AS stand, {blank_null('plot')} AS plot, {blank_null('plot_coordinate')} AS pc,
        {blank_null('permanent_plot')} AS pp, {blank_null('short_note')} AS note, {blank_null('status')} AS status,
        {blank_null('contract_code')} AS contract_code, {blank_null('farmer_name')} AS farmer_name,
        {blank_null('cruise_date')} AS cruise_date
      FROM u WHERE NOT ({is_blank('stand')} AND {is_blank('plot')} AND {is_blank('plot_coordinate')}
        AND {is_blank('permanent_plot')} AND {is_blank('contract_code')} AND {is_blank('farmer_name')}
        AND {is_blank('cruise_date')}))
SELECT source_file, source_row, {fill('contract_code')} AS contract_code, {fill('farmer_name')} AS farmer_name,
  {fill('cruise_date')} AS cruise_date, {fill('stand')} AS stand, {fill('plot')} AS plot, {fill('status')} AS status
FROM k
"""

STANDARDIZE_UNITS_SQL = f"""
SELECT source_file, source_row,
  CASE WHEN source_unit = 'metric' THEN {measure('dbh')} * 0.393701 ELSE {measure('dbh')} END AS dbh_in,
  CASE WHEN source_unit = 'metric' THEN {measure('tht')} * 3.28084 ELSE {measure('tht')} END AS tht_ft,
  CASE WHEN source_unit = 'metric' THEN {measure('merch_ht')} * 3.28084 ELSE {measure('merch_ht')} END AS merch_ht_ft,
  CASE WHEN source_unit = 'metric' THEN {measure('defect_ht')} * 3.28084 ELSE {measure('defect_ht')} END AS defect_ht_ft
FROM ({UNIQUE_ROWS})
"""

_SL = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
_ISO = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?)?$'"


def _ymd(y: str, m: str, d: str) -> str:
    return f"CAST(try_strptime({y} || '-' || {m} || '-' || {d}, '%Y-%m-%d') AS DATE)"


def parse_date(s: str) -> str:
    sl = [f"regexp_extract({s}, {_SL}, {i})" for i in (1, 2, 3)]
    iso = [f"regexp_extract({s}, {_ISO}, {i})" for i in (1, 2, 3)]
    return (f"CASE WHEN regexp_matches({s}, {_SL}) THEN coalesce({_ymd(sl[2], sl[0], sl[1])}, {_ymd(sl[2], sl[1], sl[0])}) "
            f"WHEN regexp_matches({s}, {_ISO}) THEN {_ymd(iso[0], iso[1], iso[2])} END")


NORMALIZE_DATES_SQL = f"""
SELECT cruise_date, {parse_date('cruise_date')} AS parsed
FROM (SELECT DISTINCT {trim('cruise_date')} AS cruise_date FROM tree_records) WHERE cruise_date <> ''
"""

FLAG_DEAD_ALIVE_SQL = f"""
SELECT u.source_file, u.source_row, u.status, CAST(coalesce(sw.dead, 0) AS INTEGER) AS dead_tree,
  CAST(coalesce(sw.alive, 0) AS INTEGER) AS alive_tree
FROM ({UNIQUE_ROWS}) u LEFT JOIN ({STATUS_WEIGHTS}) sw ON sw.k = {label('u.status')}
"""

LOOKUP_BY_LANGUAGE = f"""
SELECT catalog, 'es' AS lang, {label('name_es')} AS k, min(id) AS id FROM catalog_entries GROUP BY 1, 2, 3
UNION ALL
SELECT catalog, 'en' AS lang, {label('name_en')} AS k, min(id) AS id FROM catalog_entries GROUP BY 1, 2, 3
"""

_LABELS = ("status", "species", "defect", "pest", "disease", "coppiced", "permanent_plot")

ENCODE_CATALOGS_SQL = f"""
WITH u AS (SELECT *, CASE WHEN {country()} = 'US' THEN 'en' WHEN {country()} IN ('CR', 'GT', 'MX') THEN 'es' END AS lang
           FROM ({UNIQUE_ROWS})),
lk AS ({LOOKUP_BY_LANGUAGE})
SELECT u.source_file, u.source_row,
  {", ".join(f"(SELECT CAST(min(id) AS INTEGER) FROM lk WHERE lk.catalog = '{c}' AND lk.lang = u.lang AND lk.k = {label('u.' + c)}) AS {c}_id" for c in _LABELS)}
FROM u
"""

EXTEND_CATALOGS_SQL = f"""
WITH s AS (
  {" UNION ALL ".join(f"SELECT source_file, source_row, '{c}' AS catalog, {trim(c)} AS label FROM tree_records" for c in _LABELS)}
), l AS (SELECT *, lower(label) AS label_key FROM s WHERE label <> '' AND lower(label) <> 'nan'),
known AS (SELECT catalog, {label('name_es')} AS k FROM catalog_entries UNION SELECT catalog, {label('name_en')} FROM catalog_entries),
n AS (SELECT catalog, label_key, arg_min(label, (source_file, source_row)) AS label
      FROM l WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.catalog = l.catalog AND known.k = l.label_key)
      GROUP BY 1, 2),
top AS (SELECT catalog, max(id) AS top FROM catalog_entries GROUP BY 1)
SELECT n.catalog, n.label_key, n.label,
  CAST(coalesce(top.top, 0) + row_number() OVER (PARTITION BY n.catalog ORDER BY n.label_key) AS INTEGER) AS id
FROM n LEFT JOIN top USING (catalog)
"""

DOYLE_VOLUME_SQL = f"""
WITH m AS (SELECT source_file, source_row,
  CASE WHEN source_unit = 'metric' THEN {measure('dbh')} / 2.54 ELSE {measure('dbh')} END AS dbh_in,
  CASE WHEN source_unit = 'metric' THEN {measure('tht')} * 3.28084 ELSE {measure('tht')} END AS tht_ft
  FROM ({UNIQUE_ROWS}))
SELECT *, CASE WHEN dbh_in >= 8 AND tht_ft IS NOT NULL THEN (dbh_in - 4) * (dbh_in - 4) * tht_ft / 16 END AS doyle_bf FROM m
"""

ASSIGN_TREE_IDS_SQL = f"""
WITH u AS ({UNIQUE_ROWS}),
f AS (SELECT source_file, source_row, tree_number,
        {fill(blank_null('contract_code'))} AS c, {fill(blank_null('stand'))} AS st, {fill(blank_null('plot'))} AS p
      FROM u),
g AS (SELECT *, {code('c')} AS cc, {clean('p')} AS pl, {clean('st')} AS sd, {trim('tree_number')} AS tn FROM f),
r AS (SELECT *, CASE WHEN cc IS NULL THEN 'no contract' WHEN pl IS NULL THEN 'no plot'
                     WHEN NOT {plain_number('tn')} THEN 'tree not numeric' END AS reject_reason FROM g)
SELECT source_file, source_row,
  CASE WHEN reject_reason IS NULL THEN cc
    || CASE WHEN sd IS NULL THEN '' WHEN {plain_number('sd')} THEN {pad(f"CAST({int_part('sd')} AS VARCHAR)", 2)} ELSE sd END
    || {pad("regexp_replace(pl, '[^0-9]', '', 'g')", 3)} || regexp_replace(pl, '[^A-Za-z]', '', 'g')
    || {pad(f"CAST({int_part('tn')} AS VARCHAR)", 3)} END AS id,
  reject_reason
FROM r
"""

IMPUTE_DEAD_TREES_SQL = f"""
WITH u AS ({UNIQUE_ROWS}),
f AS (SELECT source_file, source_row, tree_number, status,
        {fill(code('contract_code'))} AS contract_code, {fill(clean('plot'))} AS plot FROM u),
w AS (SELECT f.*, coalesce(sw.dead, 0) AS dead FROM f LEFT JOIN ({STATUS_WEIGHTS}) sw ON sw.k = {label('f.status')}),
p AS (SELECT contract_code, plot, count(DISTINCT {clean('tree_number')}) AS trees, sum(dead) AS dead FROM w
      WHERE contract_code IS NOT NULL AND plot IS NOT NULL GROUP BY 1, 2),
s AS (SELECT contract_code, avg(trees) AS m FROM p WHERE trees > 1 GROUP BY 1)
SELECT p.contract_code, p.plot, s.m AS mean_plot_size, CAST(coalesce(floor(s.m) - 1, 0) AS BIGINT) AS copies_added
FROM p LEFT JOIN s USING (contract_code) WHERE p.trees = 1 AND p.dead = 1
"""

DERIVE_REGIONS_SQL = f"""
WITH c AS (SELECT DISTINCT code_text FROM (
  SELECT {trim('contract_code')} AS code_text FROM contract_loads UNION ALL
  SELECT {trim('contract_code')} FROM tree_records) WHERE code_text <> ''),
l AS (SELECT code_text, regexp_extract(upper(code_text), '^([A-Z]{{2,3}})', 1) AS letters FROM c)
SELECT code_text,
  CASE WHEN (CASE WHEN letters = 'USA' THEN 'US' ELSE letters END) IN ('US', 'MX', 'CR', 'GT')
       THEN CASE WHEN letters = 'USA' THEN 'US' ELSE letters END END AS region,
  CASE WHEN regexp_full_match(upper(code_text), '[A-Z]{{2,3}}[0-9]{{4,}}') THEN upper(code_text) END AS canonical
FROM l
"""

BASAL_AREA_VOLUME_SQL = f"""
WITH m AS (SELECT source_file, source_row,
  CASE WHEN source_unit = 'metric' THEN {measure('dbh')} WHEN source_unit = 'imperial' THEN {measure('dbh')} * 2.54 END AS d,
  CASE WHEN source_unit = 'metric' THEN {measure('tht')} WHEN source_unit = 'imperial' THEN {measure('tht')} / 3.28084 END AS h
  FROM ({UNIQUE_ROWS}))
SELECT source_file, source_row, pi() * pow(d / 200, 2) AS basal_area, pi() * pow(d / 200, 2) * h * 0.5 AS volume FROM m
"""

_MIXED = ("defect_ht", "dbh", "tht", "merch_ht", "tree_number", "stand", "plot")

COERCE_MIXED_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT {is_blank(c)}) AS non_blank,
  count(*) FILTER (WHERE {plain_number(c)}) AS numeric,
  count(*) FILTER (WHERE NOT {is_blank(c)}) - count(*) FILTER (WHERE {plain_number(c)}) AS lost,
  count(*) FILTER (WHERE {plain_number(c)}) > 0 AS convertible FROM tree_records""" for c in _MIXED)

IMPORT_SUMMARY_SQL = f"""
WITH f AS (SELECT source_file, tree_number, {fill(code('contract_code'), backfill=False)} AS contract_code FROM tree_records),
p AS (SELECT contract_code, count(*) FILTER (WHERE NOT {is_blank('tree_number')}) AS trees,
        count(DISTINCT source_file) AS files FROM f WHERE contract_code IS NOT NULL GROUP BY 1),
files AS (SELECT DISTINCT source_file FROM tree_records)
SELECT p.contract_code, p.trees, p.files,
  coalesce((SELECT min(source_file) FROM files WHERE contains(files.source_file, p.contract_code)), '—') AS first_file
FROM p
"""

SELECT_PENDING_FILES_SQL = f"""
WITH f AS (SELECT DISTINCT source_file FROM tree_records),
k AS (SELECT source_file, upper(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^([^_]*)', 1)) AS contract_code,
        {file_year()} AS inventory_year FROM f),
d AS (SELECT DISTINCT {code('contract_code')} AS contract_code, inventory_year FROM metric_history
      WHERE tht_mean IS NOT NULL AND dbh_mean IS NOT NULL AND doyle_bf_mean IS NOT NULL)
SELECT * FROM k WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.contract_code = k.contract_code AND d.inventory_year = k.inventory_year)
"""

CRUISE_CATALOG_SQL = f"""
WITH u AS ({UNIQUE_ROWS}),
f AS (SELECT source_file, tree_number, status, {fill(code('contract_code'), backfill=False)} AS contract_code,
        {fill(clean('cruise_date'), backfill=False)} AS cruise_date FROM u)
SELECT contract_code, cruise_date, count(*) FILTER (WHERE NOT {is_blank('tree_number')}) AS trees,
  count(DISTINCT source_file) AS files
FROM f WHERE (NOT {is_blank('tree_number')} OR NOT {is_blank('status')})
  AND contract_code IS NOT NULL AND cruise_date IS NOT NULL
GROUP BY 1, 2
"""
