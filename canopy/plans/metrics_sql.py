"""SQL statements of what the metrics jobs return, for tests on small data."""

from canopy.plans.sql_parts import CURRENT_CONTRACTS, CURRENT_SURVIVAL, SURVEY_TREES, code, label, r1, r2, trim

CONTRACT_METRICS_SQL = f"""
WITH t AS ({SURVEY_TREES}),
g AS (
  SELECT code AS contract_code, inventory_year,
    sum(alive_tree) AS a, sum(dead_tree) AS d,
    avg(dbh_in) AS dbh_mean, stddev_samp(dbh_in) AS dbh_std,
    avg(tht_ft) AS tht_mean, stddev_samp(tht_ft) AS tht_std,
    avg(merch_ht_ft) AS mht_mean, stddev_samp(merch_ht_ft) AS mht_std,
    avg(doyle_bf) AS doyle_bf_mean, stddev_samp(doyle_bf) AS doyle_bf_std,
    coalesce(sum(doyle_bf), 0) AS doyle_bf_total, count(*) FILTER (WHERE dbh_in < 8) AS small_dbh
  FROM t GROUP BY ALL)
SELECT contract_code, inventory_year, CAST(a + d AS BIGINT) AS total_trees,
  CASE WHEN a + d > 0 THEN {r2('a / (a + d) * 100')} END AS survival,
  CASE WHEN a + d > 0 THEN {r2('d / (a + d) * 100')} END AS mortality,
  {r2('dbh_mean')} AS dbh_mean, {r2('dbh_std')} AS dbh_std, {r2('tht_mean')} AS tht_mean, {r2('tht_std')} AS tht_std,
  {r2('mht_mean')} AS mht_mean, {r2('mht_std')} AS mht_std, {r2('doyle_bf_mean')} AS doyle_bf_mean,
  {r2('doyle_bf_std')} AS doyle_bf_std, {r2('doyle_bf_total')} AS doyle_bf_total, CAST(small_dbh AS BIGINT) AS small_dbh
FROM g
"""

SAMPLING_AUDIT_SQL = f"""
WITH t AS ({SURVEY_TREES}),
p AS (SELECT code AS contract_code, sum(dead_tree) AS dead, sum(alive_tree) AS alive,
        count(*) FILTER (WHERE trim(tree_number, (' ' || chr(9) || chr(160))) <> '') AS sampled
      FROM t GROUP BY 1),
c AS ({CURRENT_CONTRACTS})
SELECT p.contract_code, CAST(dead AS BIGINT) AS dead, CAST(alive AS BIGINT) AS alive, CAST(sampled AS BIGINT) AS sampled,
  {r1('sampled / (CASE WHEN coalesce(trees_contract, 0) = 0 THEN 1 ELSE trees_contract END) * 100')} AS pct_sampled,
  {r1('dead / (CASE WHEN coalesce(sampled, 0) = 0 THEN 1 ELSE sampled END) * 100')} AS pct_dead,
  {r1('alive / (CASE WHEN coalesce(sampled, 0) = 0 THEN 1 ELSE sampled END) * 100')} AS pct_alive,
  CAST(trees_contract - alive AS BIGINT) AS remaining
FROM p JOIN c ON c.contract_code = p.contract_code
"""

CONTRACT_VOLUME_SUMMARY_SQL = f"""
WITH t AS ({SURVEY_TREES})
SELECT code AS contract_code, count(*) AS trees, {r2('avg(dbh_in)')} AS dbh_mean,
  {r2('coalesce(sum(doyle_bf), 0)')} AS volume_total
FROM t GROUP BY 1
"""

CURRENT_SURVIVAL_SQL = f"""
SELECT contract_code, survival AS current_survival_pct, total_trees AS current_surviving_trees,
  CASE WHEN {label('type_of_metric')} = 'placeholder' THEN 'Placeholder (IMC)'
       WHEN inventory_year IS NOT NULL THEN 'Inventory ' || inventory_year
       ELSE 'IMC (unspecified)' END AS survival_metric_source,
  inventory_year, inventory_date, mortality
FROM ({CURRENT_SURVIVAL})
"""

LATEST_PER_KEY_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}),
n AS (SELECT contract_code, count(*) AS loads FROM (
        SELECT DISTINCT * REPLACE ({code('contract_code')} AS contract_code) FROM contract_loads
        WHERE {code('contract_code')} IS NOT NULL) GROUP BY 1)
SELECT c.*, n.loads FROM c JOIN n ON n.contract_code = c.contract_code
"""

DUPLICATE_KEYS_SQL = f"""
SELECT {code('contract_code')} AS contract_code, count(*) AS rows,
  list_sort(list_distinct(list(inventory_year) FILTER (WHERE inventory_year IS NOT NULL))) AS years
FROM metric_history GROUP BY 1 HAVING count(*) > 1
"""

HISTORY_VS_CURRENT_SQL = f"""
WITH h AS (SELECT * REPLACE ({code('contract_code')} AS contract_code) FROM metric_history
           WHERE {code('contract_code')} IS NOT NULL)
SELECT contract_code, count(*) AS history_rows,
  count(DISTINCT coalesce(CAST(inventory_year AS VARCHAR), '<null>')) AS current_rows,
  min(inventory_year) AS min_year, max(inventory_year) AS max_year,
  count(*) - count(DISTINCT coalesce(CAST(inventory_year AS VARCHAR), '<null>')) AS extra_rows
FROM h GROUP BY 1
"""

TREE_AGE_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}),
j AS (SELECT m.load_seq, c.contract_code,
        (year(m.inventory_date) - year(c.planting_date)) * 12 + (month(m.inventory_date) - month(c.planting_date))
        + (day(m.inventory_date) - day(c.planting_date)) / 30.44 AS mo
      FROM metric_history m JOIN c ON c.contract_code = {code('m.contract_code')}
      WHERE m.inventory_date IS NOT NULL AND c.planting_date IS NOT NULL),
l AS (SELECT *, floor(mo / 12) AS y, round_even(mo - 12 * floor(mo / 12), 0) AS tw FROM j)
SELECT load_seq, contract_code, {r1('mo')} AS months,
  CAST(CAST(CASE WHEN tw >= 12 THEN y + 1 ELSE y END AS BIGINT) AS VARCHAR) || ' '
  || CAST(CAST(CASE WHEN tw >= 12 THEN tw - 12 ELSE tw END AS BIGINT) AS VARCHAR) || '/12' AS label
FROM l
"""

NORMALIZE_SURVIVAL_SQL = """
WITH s AS (SELECT *, trim(survival_value, (' ' || chr(9) || chr(160))) AS v FROM survival_archive),
p AS (SELECT *, ends_with(v, '%') AS pct,
        replace(rtrim(regexp_replace(v, '%$', ''), (' ' || chr(9))), ',', '.') AS body FROM s),
n AS (SELECT *, CASE WHEN regexp_full_match(body, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(body AS DOUBLE) END AS x FROM p)
SELECT contract_code, survival_value, trees_value, source_label, source_year, notes,
  CASE WHEN x IS NOT NULL THEN least(greatest(CASE WHEN pct THEN x / 100 WHEN x > 1 THEN x / 100 ELSE x END, 0.0), 1.0) END
    AS survival_fraction
FROM n
"""

# Value columns of the metrics history, with the text ones (first usable value must be non-blank).
METRIC_VALUE_COLUMNS = ("planting_year", "planting_date", "tree_age", "total_trees", "survival", "mortality", "dbh_mean",
                        "dbh_std", "noncom_dbh_count", "tht_mean", "tht_std", "mht_mean", "mht_std", "doyle_bf_mean",
                        "doyle_bf_std", "doyle_bf_total", "mht_pct_of_target", "dbh_pct_of_target", "projected_dbh",
                        "projected_doyle_bf", "rel_path", "pkid", "progress", "type_of_metric")
METRIC_TEXT_COLUMNS = ("tree_age", "rel_path", "pkid", "progress", "type_of_metric")


def _first_usable(c: str) -> str:
    cond = f"coalesce({trim(c)}, '') <> ''" if c in METRIC_TEXT_COLUMNS else f"{c} IS NOT NULL"
    return f"arg_min({c}, load_seq) FILTER (WHERE {cond}) AS {c}"


FUSE_DUPLICATE_ROWS_SQL = f"""
WITH f AS (
  SELECT {code('contract_code')} AS contract_code, inventory_year, inventory_date,
    {", ".join(_first_usable(c) for c in METRIC_VALUE_COLUMNS if c not in ("pkid", "progress"))},
    min(load_seq) AS load_seq
  FROM metric_history GROUP BY 1, 2, 3)
SELECT *, contract_code || ' ' || coalesce(CAST(inventory_year AS VARCHAR), '') AS pkid,
  CASE WHEN total_trees IS NOT NULL AND survival IS NOT NULL THEN 'OK' ELSE 'error' END AS progress
FROM f
"""

CURRENT_METRICS_SQL = f"""
WITH m AS (SELECT * REPLACE ({code('contract_code')} AS contract_code) FROM metric_history
           WHERE {code('contract_code')} IS NOT NULL),
c AS ({CURRENT_CONTRACTS}),
r AS (SELECT m.*, CAST(row_number() OVER (PARTITION BY contract_code ORDER BY inventory_year DESC NULLS LAST,
        inventory_date DESC NULLS LAST, load_seq DESC) AS INTEGER) AS rn FROM m)
SELECT r.*, c.status FROM r LEFT JOIN c USING (contract_code)
UNION ALL BY NAME
SELECT c.contract_code, CAST(1 AS INTEGER) AS rn, c.status FROM c WHERE contract_code NOT IN (SELECT contract_code FROM m)
"""

ENRICH_METRICS_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}),
j AS (SELECT m.* EXCLUDE (planting_year, planting_date, tree_age, type_of_metric)
        REPLACE ({code('m.contract_code')} AS contract_code), c.planting_year, c.planting_date
      FROM metric_history m LEFT JOIN c ON c.contract_code = {code('m.contract_code')}),
a AS (SELECT *, (year(inventory_date) - year(planting_date)) * 12 + (month(inventory_date) - month(planting_date))
        + (day(inventory_date) - day(planting_date)) / 30.44 AS mo FROM j),
l AS (SELECT *, floor(mo / 12) AS y, round_even(mo - 12 * floor(mo / 12), 0) AS tw FROM a)
SELECT * EXCLUDE (mo, y, tw),
  coalesce(CAST(CAST(CASE WHEN tw >= 12 THEN y + 1 ELSE y END AS BIGINT) AS VARCHAR) || ' '
    || CAST(CAST(CASE WHEN tw >= 12 THEN tw - 12 ELSE tw END AS BIGINT) AS VARCHAR) || '/12', 'pending') AS tree_age,
  'inventory' AS type_of_metric
FROM l
"""

CURRENT_METRICS_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}),
m AS (SELECT * REPLACE ({code('contract_code')} AS contract_code) FROM metric_history
      WHERE {code('contract_code')} IS NOT NULL),
r AS (SELECT contract_code, CAST(row_number() OVER (PARTITION BY contract_code ORDER BY inventory_year DESC NULLS LAST,
        inventory_date DESC NULLS LAST, load_seq DESC) AS INTEGER) AS rn,
        inventory_year, inventory_date, survival, total_trees, load_seq FROM m)
SELECT r.contract_code, r.rn, r.inventory_year, r.inventory_date, r.survival, r.total_trees, c.status, r.load_seq
FROM r LEFT JOIN c USING (contract_code)
UNION ALL
SELECT c.contract_code, 1, NULL, NULL, NULL, NULL, c.status, NULL FROM c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.contract_code = c.contract_code)
"""

ENRICH_METRICS_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}),
j AS (SELECT m.load_seq, c.planting_year, c.planting_date,
        (year(m.inventory_date) - year(c.planting_date)) * 12 + (month(m.inventory_date) - month(c.planting_date))
        + (day(m.inventory_date) - day(c.planting_date)) / 30.44 AS mo
      FROM metric_history m LEFT JOIN c ON c.contract_code = {code('m.contract_code')}),
l AS (SELECT *, floor(mo / 12) AS y, round_even(mo - 12 * floor(mo / 12), 0) AS tw FROM j)
SELECT load_seq, planting_year, planting_date,
  CASE WHEN mo IS NULL THEN 'pending' ELSE
    CAST(CAST(CASE WHEN tw >= 12 THEN y + 1 ELSE y END AS BIGINT) AS VARCHAR) || ' '
    || CAST(CAST(CASE WHEN tw >= 12 THEN tw - 12 ELSE tw END AS BIGINT) AS VARCHAR) || '/12' END AS tree_age,
  'inventory' AS type_of_metric
FROM l
"""

FUSE_DUPLICATE_ROWS_SQL = f"""
WITH m AS (SELECT * REPLACE ({code('contract_code')} AS contract_code) FROM metric_history),
f AS (SELECT contract_code, inventory_year, inventory_date,
        arg_min(total_trees, load_seq) FILTER (WHERE total_trees IS NOT NULL) AS total_trees,
        arg_min(survival, load_seq) FILTER (WHERE survival IS NOT NULL) AS survival,
        arg_min(dbh_mean, load_seq) FILTER (WHERE dbh_mean IS NOT NULL) AS dbh_mean,
        arg_min(tht_mean, load_seq) FILTER (WHERE tht_mean IS NOT NULL) AS tht_mean,
        arg_min(doyle_bf_mean, load_seq) FILTER (WHERE doyle_bf_mean IS NOT NULL) AS doyle_bf_mean
      FROM m GROUP BY contract_code, inventory_year, inventory_date)
SELECT *, contract_code || ' ' || coalesce(CAST(inventory_year AS VARCHAR), '') AS pkid,
  CASE WHEN total_trees IS NOT NULL AND survival IS NOT NULL THEN 'OK' ELSE 'error' END AS progress
FROM f
"""
