"""SQL statements of what the portfolio jobs return, for tests on small data."""

from canopy.plans.sql_parts import (CURRENT_ALLOCATIONS, CURRENT_CONTRACTS, CURRENT_SURVIVAL, NEWEST_METRICS, clean,
                                    label, r1, trim)


def region_name(x: str) -> str:
    k = f"lower({trim(x)})"
    return (f"CASE WHEN {k} IN ('cr', 'costa rica') THEN 'CR' WHEN {k} IN ('gt', 'guatemala') THEN 'GT' "
            f"WHEN {k} IN ('mx', 'mexico', 'méxico') THEN 'MX' WHEN {k} IN ('us', 'usa') THEN 'US' END")


MONTHLY_BASE_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}), a AS ({CURRENT_ALLOCATIONS}), m AS ({NEWEST_METRICS}),
j AS (SELECT c.*, CASE WHEN m.survival IS NOT NULL THEN m.total_trees END AS alive,
        NULLIF(NULLIF({clean('a.etp_type')}, 'None'), '') AS stored_type, a.canada_2017_trees AS c17,
        a.contracted_etp AS ce, a.contracted_cop AS cc
      FROM c LEFT JOIN a USING (contract_code) LEFT JOIN m USING (contract_code))
SELECT contract_code, region, status, etp_year, trees_contract, coalesce(planted, 0) AS planted, alive,
  CAST(CASE WHEN trees_contract IS NOT NULL AND alive IS NOT NULL THEN greatest(trees_contract - alive, 0) END AS BIGINT) AS dead,
  CASE WHEN trees_contract > 0 THEN round_even(alive / trees_contract * 10000, 0) / 10000 END AS survival,
  coalesce(stored_type, CASE WHEN etp_year IN (2015, 2017) THEN 'COP' WHEN etp_year IN (2016, 2018) THEN 'ETP/COP'
                             WHEN etp_year >= 2019 THEN 'ETP' END) AS etp_type,
  coalesce(c17 > 0, false) AS etp_2017, coalesce(ce, 0) AS contracted_etp, coalesce(cc, 0) AS contracted_cop
FROM j
"""

REPORT_POPULATIONS_SQL = f"""
SELECT contract_code,
  coalesce({trim('report_filter')} <> 'Omit', true) AS in_contracted,
  coalesce({trim('report_filter')} <> 'Omit', true) AND coalesce({trim('report_filter')} <> 'Pending Planting', true) AS in_planted,
  coalesce({trim('status')} <> 'Out of Program', true) AND coalesce({trim('report_filter')}, '') = '' AS in_survival
FROM ({CURRENT_CONTRACTS})
"""

TREES_BY_REGION_SQL = f"""
SELECT {region_name('c.region')} AS region,
  CAST(sum(coalesce(a.total_can_allocation, 0) + coalesce(a.usa_trees_planted, 0)) AS BIGINT) AS trees
FROM ({CURRENT_CONTRACTS}) c JOIN ({CURRENT_ALLOCATIONS}) a USING (contract_code)
WHERE c.etp_year = 2016 GROUP BY 1
"""

SURVIVAL_BY_SOURCE_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}), s AS ({CURRENT_SURVIVAL}),
j AS (SELECT c.contract_code, c.etp_year, {region_name('c.region')} AS region,
        CASE WHEN s.survival > 1 THEN s.survival / 100 ELSE s.survival END AS sv, s.total_trees AS tt,
        CASE WHEN s.contract_code IS NOT NULL AND s.inventory_year IS NOT NULL THEN 'Inventory ' || s.inventory_year
             WHEN s.contract_code IS NOT NULL AND {label('s.type_of_metric')} = 'placeholder' THEN 'Placeholder'
             ELSE 'Unknown Source' END AS src
      FROM c LEFT JOIN s USING (contract_code)),
x AS (SELECT *, src AS source FROM j UNION ALL SELECT *, 'all' AS source FROM j)
SELECT etp_year, region, source, count(DISTINCT contract_code) AS contracts,
  CAST(coalesce(sum(tt) FILTER (WHERE sv IS NOT NULL), 0) AS BIGINT) AS surviving, avg(sv) AS mean_survival
FROM x GROUP BY 1, 2, 3
"""

REGION_CROSSTAB_SQL = f"""
SELECT {region_name('region')} AS region, {trim('status')} AS status, etp_year, count(*) AS contracts,
  CAST(sum(coalesce(trees_contract, 0)) AS BIGINT) AS trees, string_agg(contract_code, ', ' ORDER BY contract_code) AS codes
FROM ({CURRENT_CONTRACTS}) GROUP BY 1, 2, 3
"""

PERCENT_LABELS_SQL = f"""
SELECT contract_code,
  CASE WHEN planted IS NOT NULL AND trees_contract > 0
       THEN printf('%.1f', {r1('planted / trees_contract * 100')}) || '%' ELSE '' END AS label
FROM ({CURRENT_CONTRACTS})
"""

SURVIVAL_STATS_SQL = f"""
WITH s AS (SELECT contract_code, CASE WHEN survival > 1 THEN survival / 100 ELSE survival END AS s FROM ({CURRENT_SURVIVAL})),
j AS (SELECT s.s, c.etp_year FROM s LEFT JOIN ({CURRENT_CONTRACTS}) c USING (contract_code)),
md AS (SELECT etp_year, arg_min(s, (-n, s)) AS mode FROM (SELECT etp_year, s, count(*) AS n FROM j GROUP BY 1, 2) GROUP BY 1),
g AS (SELECT etp_year, count(*) AS n, avg(s) AS mean, quantile_cont(s, 0.5) AS median, max(s) AS max, min(s) AS min
      FROM j GROUP BY 1)
SELECT g.etp_year, n, mean, median, md.mode, max, min, max - min AS range,
  'mean: ' || printf('%.1f', {r1('round(mean * 100, 9)')}) || '%, median: ' || printf('%.1f', {r1('round(median * 100, 9)')}) || '%' AS text
FROM g LEFT JOIN md ON md.etp_year IS NOT DISTINCT FROM g.etp_year
"""

WEIGHTED_MEAN_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_CONTRACTS}) WHERE trees_contract > 0),
s AS (SELECT contract_code, CASE WHEN survival > 1 THEN survival / 100 ELSE survival END AS sv FROM ({CURRENT_SURVIVAL}))
SELECT substr(c.contract_code, 1, 2) AS region,
  CASE WHEN sum(c.trees_contract) > 0 THEN coalesce(sum(s.sv * c.trees_contract), 0) / sum(c.trees_contract) END AS weighted_survival
FROM c LEFT JOIN s USING (contract_code) GROUP BY 1
"""
