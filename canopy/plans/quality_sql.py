"""SQL statements of what the quality checks return, for tests on small data."""

from canopy.plans.sql_parts import CURRENT_CONTRACTS, CURRENT_SURVIVAL, NEWEST_METRICS, code, file_year, measure, r2, trim

AS_OF_YEAR = "(SELECT year(max(loaded_at)) FROM contract_loads)"

QUALITY_SCORE_SQL = f"""
WITH m AS (SELECT source_file, source_row,
  NULLIF(upper(substr(regexp_extract(source_file, '(^|/)[0-9]{{4}}/([^/]+)/', 2), 1, 2)), '') AS country,
  CASE WHEN source_unit = 'metric' THEN {measure('dbh')} / 2.54 ELSE {measure('dbh')} END AS d,
  CASE WHEN source_unit = 'metric' THEN {measure('tht')} * 3.28084 ELSE {measure('tht')} END AS h
  FROM tree_records),
g AS (SELECT country, count(*) AS n, count(*) FILTER (WHERE d IS NULL) AS null_dbh,
        count(*) FILTER (WHERE h IS NOT NULL AND (h < 0 OR h > 50)) AS tht_out_of_range,
        count(*) FILTER (WHERE d IS NOT NULL AND h IS NOT NULL AND d * h = 0) AS zero_volume,
        count(*) - count(DISTINCT (source_file, source_row)) AS repeated_rows
      FROM m GROUP BY 1)
SELECT country, n, null_dbh, tht_out_of_range, zero_volume, repeated_rows,
  {r2('(1 - (null_dbh + tht_out_of_range + zero_volume + repeated_rows) / (4 * n)) * 100')} AS score
FROM g
"""

SUSPICIOUS_PRECISION_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS values,
  count(*) FILTER (WHERE {c} IS NOT NULL AND abs({c} - round({c}, 2)) > 1e-5) AS suspicious,
  coalesce((SELECT list(v ORDER BY s) FROM (SELECT {c} AS v, load_seq AS s FROM metric_history
            WHERE {c} IS NOT NULL AND abs({c} - round({c}, 2)) > 1e-5 ORDER BY load_seq LIMIT 5)), []::DOUBLE[]) AS examples
FROM metric_history""" for c in ("dbh_mean", "tht_mean", "mht_mean", "doyle_bf_mean", "survival"))

STATE = f"""
SELECT c.contract_code, c.status, {trim('c.status')} AS st, c.planting_year,
  CAST({AS_OF_YEAR} - c.planting_year AS INTEGER) AS age, s.contract_code IS NOT NULL AS has_survival
FROM ({CURRENT_CONTRACTS}) c LEFT JOIN ({CURRENT_SURVIVAL}) s USING (contract_code)
"""

SURVIVAL_RULE_CHECK_SQL = f"""
SELECT contract_code, st AS status, age, has_survival,
  CASE WHEN age IS NULL THEN 'UNKNOWN' WHEN st = 'Active' AND NOT has_survival THEN 'ERROR'
       WHEN st = 'Rescinded' AND has_survival THEN 'WARNING'
       WHEN starts_with(st, 'Pending') AND age < 3 AND has_survival THEN 'WARNING'
       WHEN st = 'RFT' AND age >= 3 AND NOT has_survival THEN 'WARNING' ELSE 'OK' END AS grade
FROM ({STATE}) WHERE st IS NOT NULL AND st <> 'Out of Program'
"""

MISSING_SURVIVAL_CASES_SQL = f"""
SELECT contract_code, status, age,
  CASE WHEN st = 'Out of Program' THEN 'oop' WHEN age < 3 THEN 'young' WHEN starts_with(st, 'Pending') THEN 'pending'
       ELSE 'other' END AS case
FROM ({STATE}) WHERE NOT has_survival
"""

GHOST_METRICS_SQL = f"""
WITH g AS (SELECT contract_code FROM ({STATE}) WHERE coalesce(st <> 'Out of Program', true) AND NOT has_survival),
h AS (SELECT * REPLACE ({code('contract_code')} AS contract_code) FROM metric_history WHERE {code('contract_code')} IS NOT NULL),
codes AS (SELECT DISTINCT contract_code AS other FROM h)
SELECT g.contract_code,
  (SELECT count(*) FROM h WHERE h.contract_code = g.contract_code) AS history_rows,
  (SELECT count(*) FROM h WHERE h.contract_code = g.contract_code AND (survival IS NOT NULL OR total_trees IS NOT NULL)) AS rows_with_data,
  (SELECT max(inventory_year) FROM h WHERE h.contract_code = g.contract_code) AS latest_year,
  coalesce((SELECT list_sort(list(other)) FROM codes WHERE substr(other, 1, 6) = substr(g.contract_code, 1, 6)
            AND other <> g.contract_code), []::VARCHAR[]) AS near_codes
FROM g
"""

STALE_METRICS_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}),
f AS (SELECT DISTINCT replace(upper(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^([^_]*)', 1)), '_', '') AS k,
        {file_year()} AS y FROM tree_records),
s AS (SELECT c.contract_code, max(f.y) AS latest_survey_year FROM c JOIN f ON f.k = c.contract_code
      WHERE f.y >= c.planting_year GROUP BY 1),
m AS (SELECT contract_code, inventory_year AS metrics_year FROM (
        SELECT {code('contract_code')} AS contract_code, inventory_year, row_number() OVER (
          PARTITION BY {code('contract_code')} ORDER BY inventory_year DESC NULLS LAST, inventory_date DESC NULLS LAST) AS rn
        FROM metric_history WHERE {code('contract_code')} IS NOT NULL) WHERE rn = 1)
SELECT c.contract_code, s.latest_survey_year, m.metrics_year,
  CASE WHEN s.latest_survey_year IS NULL THEN 'never surveyed' WHEN m.metrics_year IS NULL THEN 'missing'
       WHEN m.metrics_year < s.latest_survey_year THEN 'outdated' ELSE 'current' END AS state
FROM c LEFT JOIN s USING (contract_code) LEFT JOIN m USING (contract_code)
"""

ARCHIVE = f"""
WITH s AS (SELECT {code('contract_code')} AS contract_code, source_year, trees_value,
             {trim('survival_value')} AS v FROM survival_archive),
p AS (SELECT *, ends_with(v, '%') AS pct, replace(rtrim(regexp_replace(v, '%$', ''), (' ' || chr(9))), ',', '.') AS body FROM s),
n AS (SELECT *, CASE WHEN regexp_full_match(body, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(body AS DOUBLE) END AS x FROM p),
f AS (SELECT *, CASE WHEN x IS NOT NULL THEN least(greatest(CASE WHEN pct THEN x / 100 WHEN x > 1 THEN x / 100 ELSE x END,
  0.0), 1.0) END AS archived FROM n)
SELECT * FROM f WHERE contract_code IS NOT NULL
"""

LATEST_ARCHIVE = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contract_code
  ORDER BY source_year DESC NULLS LAST, archived ASC NULLS LAST) AS rn FROM ({ARCHIVE})) WHERE rn = 1
"""

RECONCILE_SURVIVAL_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}),
s AS (SELECT contract_code, CASE WHEN survival > 1 THEN survival / 100 ELSE survival END AS cur, inventory_year AS y
      FROM ({CURRENT_SURVIVAL})),
a AS ({LATEST_ARCHIVE})
SELECT c.contract_code, s.cur AS current, a.archived, s.cur - a.archived AS difference,
  CASE WHEN {trim('c.status')} = 'Out of Program' THEN 'oop' WHEN s.y = {AS_OF_YEAR} THEN 'inventory this year'
       WHEN a.contract_code IS NULL THEN 'never imported' WHEN abs(s.cur - a.archived) < 0.001 THEN 'match'
       WHEN abs(s.cur - a.archived) < 0.01 THEN 'minor' WHEN abs(s.cur - a.archived) < 0.05 THEN 'moderate'
       ELSE 'significant' END AS case
FROM c LEFT JOIN s USING (contract_code) LEFT JOIN a USING (contract_code)
"""

TOP_DISCREPANCIES_SQL = f"""
WITH s AS (SELECT contract_code, CASE WHEN survival > 1 THEN survival / 100 ELSE survival END AS cur FROM ({CURRENT_SURVIVAL})),
d AS (SELECT s.contract_code, s.cur - a.archived AS difference FROM s JOIN ({LATEST_ARCHIVE}) a USING (contract_code)
      WHERE s.cur - a.archived IS NOT NULL AND abs(s.cur - a.archived) > 1e-5)
SELECT CAST(row_number() OVER (ORDER BY abs(difference) DESC, contract_code) AS INTEGER) AS rank, contract_code, difference
FROM d ORDER BY abs(difference) DESC, contract_code LIMIT 5
"""

KEY_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT {code('contract_code')} AS k FROM tree_records WHERE {code('contract_code')} IS NOT NULL),
m AS (SELECT DISTINCT {code('contract_code')} AS k FROM metric_history WHERE {code('contract_code')} IS NOT NULL)
SELECT coalesce(s.k, m.k) AS contract_code,
  CASE WHEN s.k IS NOT NULL AND m.k IS NOT NULL THEN 'both' WHEN s.k IS NOT NULL THEN 'survey only' ELSE 'metrics only' END AS side
FROM s FULL JOIN m ON s.k = m.k
"""

DEFAULT_YOUNG_SURVIVAL_SQL = f"""
SELECT contract_code, planting_year, 1.0 AS survival, 0.0 AS mortality
FROM ({STATE}) WHERE lower(st) = 'active' AND age < 3 AND NOT has_survival
"""

PATCH_FROM_TABLE_SQL = f"""
WITH t AS ({NEWEST_METRICS}),
p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contract_code
        ORDER BY source_year DESC NULLS LAST, trees_value ASC NULLS LAST) AS rn FROM ({ARCHIVE})) WHERE rn = 1)
SELECT t.contract_code,
  CASE WHEN p.contract_code IS NOT NULL AND t.survival IS NULL THEN p.archived ELSE t.survival END AS survival,
  CASE WHEN p.contract_code IS NOT NULL AND t.survival IS NULL THEN CAST(p.trees_value AS BIGINT) ELSE t.total_trees END AS total_trees,
  p.contract_code IS NOT NULL AND t.survival IS NULL AS patched
FROM t LEFT JOIN p USING (contract_code)
"""
