"""SQL statements of what the per-contract report jobs return, for tests on small data."""

from canopy.plans.sql_parts import CURRENT_CONTRACTS, SURVEY_TREES, label, r2

TREES = f"SELECT * REPLACE (code AS contract_code, plot_f AS plot) FROM ({SURVEY_TREES})"

MORTALITY_ESTIMATES_SQL = f"""
WITH t AS ({TREES}),
g AS (SELECT contract_code, inventory_year, sum(dead_tree) AS dead, sum(alive_tree) AS alive FROM t GROUP BY 1, 2),
j AS (SELECT g.*, c.trees_contract, CASE WHEN dead + alive = 0 THEN 1 ELSE dead + alive END AS n
      FROM g LEFT JOIN ({CURRENT_CONTRACTS}) c USING (contract_code))
SELECT contract_code, inventory_year, CAST(dead AS BIGINT) AS dead, CAST(alive AS BIGINT) AS alive,
  dead / n * 100 AS rate, CAST(round_even(dead / n * 100, 0) AS BIGINT) AS dead_per_100,
  CAST(floor(alive / n * trees_contract) AS BIGINT) AS survivors, dead + alive > 0 AND alive > 0 AS reportable
FROM j
"""

PLOT_HEIGHTS_SQL = f"""
WITH t AS ({TREES}),
j AS (SELECT t.*, t.inventory_year - c.planting_year AS age FROM t JOIN ({CURRENT_CONTRACTS}) c USING (contract_code)
      WHERE tht_ft BETWEEN 1 AND 100 AND merch_ht_ft BETWEEN 1 AND 100 AND c.planting_year IS NOT NULL),
g AS (SELECT contract_code, inventory_year, plot, age, avg(tht_ft) AS tht_mean, avg(merch_ht_ft) AS mht_mean
      FROM j GROUP BY 1, 2, 3, 4),
b AS (SELECT year AS age, low_value, high_value FROM plan_targets WHERE measure = 'height_m')
SELECT contract_code, inventory_year, plot, tht_mean, mht_mean, b.low_value * 3.28084 AS band_low_ft,
  b.high_value * 3.28084 AS band_high_ft
FROM g LEFT JOIN b USING (age)
"""

PLOT_GROWTH_SQL = f"""
WITH t AS ({TREES}),
j AS (SELECT t.*, t.inventory_year - c.planting_year AS age FROM t JOIN ({CURRENT_CONTRACTS}) c USING (contract_code)
      WHERE dbh_in BETWEEN 1 AND 50),
g AS (SELECT contract_code, inventory_year, plot, age, avg(dbh_in) AS dbh_mean FROM j GROUP BY 1, 2, 3, 4),
b AS (SELECT year AS age, low_value, target_value, high_value FROM plan_targets WHERE measure = 'dbh_cm')
SELECT contract_code, inventory_year, plot, dbh_mean, b.low_value / 2.54 AS band_low_in,
  b.target_value / 2.54 AS band_target_in, b.high_value / 2.54 AS band_high_in
FROM g JOIN b USING (age)
"""

DBH_DISTRIBUTION_SQL = f"""
WITH t AS (SELECT contract_code, inventory_year, dbh_in FROM ({TREES}) WHERE alive_tree > 0 AND dbh_in IS NOT NULL),
q AS (SELECT contract_code, inventory_year, count(*) AS n, quantile_cont(dbh_in, 0.25) AS q1,
        quantile_cont(dbh_in, 0.5) AS median, quantile_cont(dbh_in, 0.75) AS q3 FROM t GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.contract_code, f.inventory_year, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
  min(t.dbh_in) FILTER (WHERE t.dbh_in >= f.lo) AS whisker_low, max(t.dbh_in) FILTER (WHERE t.dbh_in <= f.hi) AS whisker_high,
  CAST(count(*) FILTER (WHERE t.dbh_in < f.lo OR t.dbh_in > f.hi) AS BIGINT) AS outliers
FROM f JOIN t USING (contract_code, inventory_year)
GROUP BY f.contract_code, f.inventory_year, f.n, f.q1, f.median, f.q3
"""

_LOOK = f"""
SELECT catalog AS kind, k, min(id) AS label_id FROM (
  SELECT catalog, {label('name_es')} AS k, id FROM catalog_entries UNION ALL
  SELECT catalog, {label('name_en')} AS k, id FROM catalog_entries) WHERE k IS NOT NULL GROUP BY 1, 2
"""

HEALTH_INCIDENCE_SQL = f"""
WITH t AS ({TREES}),
n AS (SELECT contract_code, inventory_year, count(*) AS n FROM t GROUP BY 1, 2),
l AS (SELECT contract_code, inventory_year, 'disease' AS kind, {label('disease')} AS k FROM t UNION ALL
      SELECT contract_code, inventory_year, 'defect', {label('defect')} FROM t UNION ALL
      SELECT contract_code, inventory_year, 'pest', {label('pest')} FROM t),
h AS (SELECT contract_code, inventory_year, l.kind, label_id, count(*) AS count
      FROM l JOIN ({_LOOK}) lk ON lk.kind = l.kind AND lk.k = l.k GROUP BY 1, 2, 3, 4),
nm AS (SELECT catalog AS kind, id AS label_id, min(name_en) AS name FROM catalog_entries GROUP BY 1, 2)
SELECT h.contract_code, h.inventory_year, h.kind, CAST(h.label_id AS INTEGER) AS label_id, nm.name, h.count,
  {r2('h.count / n.n * 100')} AS pct, CAST(floor(h.count / n.n * c.trees_contract) AS BIGINT) AS affected
FROM h JOIN n USING (contract_code, inventory_year)
LEFT JOIN ({CURRENT_CONTRACTS}) c ON c.contract_code = h.contract_code
LEFT JOIN nm ON nm.kind = h.kind AND nm.label_id = h.label_id
"""

CONTRACT_INDICATORS_SQL = f"""
WITH t AS ({TREES}),
d AS (SELECT k, label_id FROM ({_LOOK}) WHERE kind = 'defect'),
j AS (SELECT t.*, d.label_id AS defect_id FROM t LEFT JOIN d ON d.k = {label('t.defect')})
SELECT contract_code, inventory_year,
  {r2('avg(tht_ft) FILTER (WHERE alive_tree > 0 AND dbh_in BETWEEN 1 AND 50)')} AS tht_mean,
  {r2('avg(dbh_in) FILTER (WHERE alive_tree > 0 AND dbh_in BETWEEN 1 AND 50)')} AS dbh_mean,
  count(*) FILTER (WHERE merch_ht_ft BETWEEN 6 AND 100) AS merch_count,
  count(*) FILTER (WHERE defect_id IS NOT NULL AND defect_id <> 1) AS defect_count,
  bool_or(dbh_in IS NOT NULL OR tht_ft IS NOT NULL) AS has_field_data
FROM j GROUP BY 1, 2
"""

RANKED_TREE_SIZES_SQL = f"""
SELECT contract_code, inventory_year,
  CAST(row_number() OVER (PARTITION BY contract_code, inventory_year ORDER BY dbh_in, source_file, source_row) AS INTEGER) AS rank,
  source_file, source_row, dbh_in, tht_ft, doyle_bf
FROM ({TREES}) WHERE dbh_in IS NOT NULL
"""
