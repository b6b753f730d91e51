"""SQL statements of what the master-data jobs return, for tests on small data."""

from canopy.plans.sql_parts import (CURRENT_ALLOCATIONS, CURRENT_CONTRACTS, CURRENT_SURVIVAL, NEWEST_METRICS, clean,
                                    code, trim)

FARMER_LINKS = f"""
SELECT DISTINCT farmer_number, {code('c')} AS contract_code
FROM (SELECT farmer_number, unnest(contract_codes) AS c FROM farmer_records)
WHERE {code('c')} IS NOT NULL
"""


def ready(col: str = "change_in_db", state: str = "ready") -> str:
    return f"coalesce(lower({trim(col)}) = '{state}', false)"


EXPAND_FARMER_CONTRACTS_SQL = f"""
SELECT farmer_number, contract_code,
  CASE WHEN substr(contract_code, 1, 2) IN ('CR', 'GT', 'MX', 'US') THEN substr(contract_code, 1, 2) END AS region
FROM ({FARMER_LINKS})
"""

CONTRACT_FARMER_LINK_SQL = f"""
SELECT c.contract_code, l.farmer_number, f.representative, a.etp_type
FROM ({CURRENT_CONTRACTS}) c
LEFT JOIN ({FARMER_LINKS}) l ON l.contract_code = c.contract_code
LEFT JOIN farmer_records f ON f.farmer_number = l.farmer_number
LEFT JOIN ({CURRENT_ALLOCATIONS}) a ON a.contract_code = c.contract_code
"""

MASTER_JOIN_SQL = f"""
WITH l AS ({FARMER_LINKS}),
c AS ({CURRENT_CONTRACTS}),
a AS ({CURRENT_ALLOCATIONS}),
s AS ({CURRENT_SURVIVAL}),
k AS (SELECT contract_code FROM l UNION SELECT contract_code FROM c UNION SELECT contract_code FROM a
      UNION SELECT contract_code FROM s)
SELECT k.contract_code, CASE WHEN {trim('l.farmer_number')} <> '' THEN l.farmer_number ELSE 'NO_FARMER' END AS farmer_number,
  c.status, c.trees_contract, a.etp_type, s.survival AS current_survival_pct
FROM k LEFT JOIN l ON l.contract_code = k.contract_code
LEFT JOIN c ON c.contract_code = k.contract_code
LEFT JOIN a ON a.contract_code = k.contract_code
LEFT JOIN s ON s.contract_code = k.contract_code
"""

FARMER_PROFILE_SQL = f"""
WITH l AS ({FARMER_LINKS}),
named AS (SELECT farmer_number AS other, {clean('contract_name')} AS name FROM farmer_records
          WHERE {clean('contract_name')} IS NOT NULL),
by_code AS (SELECT l.contract_code, arg_min(named.name, named.other) AS name
            FROM l JOIN named ON named.other = l.farmer_number GROUP BY 1),
fb AS (SELECT l.farmer_number, arg_max(by_code.name, l.contract_code) AS name
       FROM l JOIN by_code ON by_code.contract_code = l.contract_code GROUP BY 1)
SELECT f.farmer_number, f.representative, f.email, f.phone, coalesce({clean('f.contract_name')}, fb.name) AS contract_name
FROM farmer_records f LEFT JOIN fb ON fb.farmer_number = f.farmer_number
"""

FARMER_LINK_AUDIT_SQL = f"""
WITH l AS ({FARMER_LINKS}),
c AS ({CURRENT_CONTRACTS}),
p AS (SELECT contract_code, list_sort(list(DISTINCT farmer_number)) AS farmers FROM l GROUP BY 1),
j AS (SELECT c.contract_code, coalesce(p.farmers, []::VARCHAR[]) AS farmers FROM c LEFT JOIN p USING (contract_code))
SELECT j.contract_code, j.farmers,
  CASE WHEN len(j.farmers) = 0 THEN 'unlinked' WHEN len(j.farmers) > 1 THEN 'shared' ELSE 'linked' END AS state,
  CASE WHEN len(j.farmers) = 1 THEN coalesce({trim('f.phone')}, '') = '' AND coalesce({trim('f.email')}, '') = '' END
    AS missing_contact
FROM j LEFT JOIN farmer_records f ON len(j.farmers) = 1 AND f.farmer_number = j.farmers[1]
"""

APPLY_CHANGELOG_SQL = f"""
WITH r AS (SELECT seq, {code('contract_code')} AS contract_code, {trim('target_field')} AS target_field
           FROM change_requests WHERE {ready()}),
c AS ({CURRENT_CONTRACTS}),
k AS (SELECT r.*, c.contract_code IS NOT NULL AS known FROM r LEFT JOIN c ON c.contract_code = r.contract_code),
f AS (SELECT *, target_field IN ('status', 'planted', 'trees_contract', 'planting_year', 'etp_year', 'report_filter',
                                 'species', 'strain', 'land_location') AS field_ok FROM k),
w AS (SELECT contract_code, target_field, max(seq) AS last FROM f WHERE field_ok AND known GROUP BY 1, 2)
SELECT f.seq, f.contract_code, f.target_field,
  CASE WHEN NOT coalesce(f.field_ok, false) THEN 'skipped_field'
       WHEN NOT f.known THEN 'skipped_contract'
       WHEN f.seq = w.last THEN 'applied' ELSE 'superseded' END AS outcome
FROM f LEFT JOIN w ON w.contract_code = f.contract_code AND w.target_field = f.target_field
"""

REPLAY_DONE_REQUESTS_SQL = f"""
WITH d AS (SELECT *, {code('contract_code')} AS k FROM onboarding_requests
           WHERE {ready(state='done')} AND {code('contract_code')} IS NOT NULL),
m AS (SELECT * FROM d WHERE k NOT IN (SELECT {code('contract_code')} FROM contract_loads
                                      WHERE {code('contract_code')} IS NOT NULL)),
f AS (SELECT k, arg_min(seq, seq) AS seq, arg_min(region, seq) AS region, arg_min(planting_year, seq) AS py,
             arg_min(trees_contract, seq) AS tc FROM m GROUP BY k)
SELECT k AS contract_code, seq, region,
  CASE WHEN regexp_full_match({trim('py')}, '[+-]?[0-9]+(\\.0*)?')
       THEN TRY_CAST(regexp_extract({trim('py')}, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS planting_year,
  CASE WHEN regexp_full_match({trim('tc')}, '[+-]?[0-9]+(\\.0*)?')
       THEN TRY_CAST(regexp_extract({trim('tc')}, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS trees_contract
FROM f
"""

CHANGE_AUDIT_TRAIL_SQL = f"""
SELECT seq, {code('contract_code')} AS contract_code, strftime(current_date, '%d/%m/%Y') AS logged_on,
  'Done' AS state, target_field || ': ' || coalesce(change, '') AS note
FROM change_requests WHERE {ready()} AND {code('contract_code')} IS NOT NULL
"""


def _int_part(x: str) -> str:
    s = trim(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN "
            f"TRY_CAST(CASE WHEN regexp_extract({s}, '^([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN '0' "
            f"ELSE regexp_extract({s}, '^([+-]?[0-9]*)', 1) END AS BIGINT) END)")


CLEAN_TEXT_AND_NUMBERS_SQL = f"""
WITH c AS (SELECT seq, reason_id, {clean('change')} AS change_clean FROM change_requests)
SELECT seq, change_clean, {_int_part('change_clean')} AS change_int, CAST({_int_part('reason_id')} AS INTEGER) AS reason_int,
  regexp_replace(change_clean, '^[0-9]+\\) ?', '') AS label
FROM c
"""

CONFORM_TO_SCHEMA_SQL = f"""
SELECT seq, {clean('contract_code')} AS contract_code, {clean('region')} AS region,
  CAST({_int_part('planting_year')} AS INTEGER) AS planting_year,
  CAST({_int_part('trees_contract')} AS INTEGER) AS trees_contract,
  CAST({_int_part('planted')} AS INTEGER) AS planted,
  CASE WHEN regexp_full_match({trim('planting_date')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN TRY_CAST(try_strptime({trim('planting_date')}, '%d/%m/%Y') AS DATE) END AS planting_date,
  {clean('species')} AS species, {clean('strain')} AS strain, {clean('status')} AS status,
  {clean('land_location')} AS land_location, CAST(NULL AS INTEGER) AS harvest_year
FROM onboarding_requests
"""

SYNC_ALLOCATIONS_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}), a AS ({CURRENT_ALLOCATIONS}),
j AS (SELECT a.contract_code, c.etp_year AS y, c.trees_contract AS t, a.contracted_etp AS e, a.contracted_cop AS p,
        coalesce(a.contracted_etp, 0) + coalesce(a.contracted_cop, 0) AS old FROM a JOIN c USING (contract_code)),
k AS (SELECT *, y IN (2016, 2018) AND coalesce(old = t, false) AS keep FROM j)
SELECT contract_code,
  CAST(CASE WHEN y IN (2015, 2017) THEN 0 WHEN keep THEN e ELSE t END AS INTEGER) AS contracted_etp,
  CAST(CASE WHEN y IN (2015, 2017) THEN t WHEN keep THEN p ELSE 0 END AS INTEGER) AS contracted_cop,
  CAST(CASE WHEN y = 2017 THEN t ELSE 0 END AS INTEGER) AS canada_2017_trees,
  coalesce(old <> 0 AND old <> t, false) AS changed
FROM k
"""

BACKFILL_ALLOCATIONS_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_CONTRACTS}) WHERE {ready('status', 'active')} AND etp_year > 2018),
a AS ({CURRENT_ALLOCATIONS}),
j AS (SELECT c.contract_code, c.trees_contract, c.planted, a.contracted_etp, a.planted_etp,
        CASE WHEN a.contract_code IS NULL THEN 'insert'
             WHEN coalesce(a.contracted_etp, 0) = 0 AND coalesce(a.planted_etp, 0) = 0 THEN 'fill' ELSE 'keep' END AS action
      FROM c LEFT JOIN a USING (contract_code)),
o AS (SELECT contract_code, action,
        CAST(CASE WHEN action IN ('insert', 'fill') THEN trees_contract ELSE contracted_etp END AS INTEGER) AS contracted_etp,
        CAST(CASE WHEN action IN ('insert', 'fill') THEN planted ELSE planted_etp END AS INTEGER) AS planted_etp FROM j)
SELECT *, coalesce(contracted_etp, 0) = 0 OR coalesce(planted_etp, 0) = 0 AS still_missing FROM o
"""

REPAIR_MODERN_ALLOCATIONS_SQL = f"""
SELECT a.contract_code, 'ETP' AS etp_type, 0 AS contracted_cop, 0 AS planted_cop, a.contracted_etp
FROM ({CURRENT_ALLOCATIONS}) a JOIN ({CURRENT_CONTRACTS}) c USING (contract_code)
WHERE c.etp_year >= 2024 AND (coalesce(a.contracted_cop <> 0, false) OR coalesce({trim('a.etp_type')} <> 'ETP', true))
"""

CLASSIFY_ALLOCATION_SQL = f"""
WITH c AS ({CURRENT_CONTRACTS}), a AS ({CURRENT_ALLOCATIONS}),
j AS (SELECT c.contract_code, c.etp_year AS y, a.usa_allocation_pct AS s,
        coalesce(a.canada_trees_contracted, 0) + coalesce(a.total_can_allocation, 0)
        + CASE WHEN c.etp_year = 2017 THEN coalesce(a.canada_2017_trees, 0) ELSE 0 END AS can
      FROM c LEFT JOIN a USING (contract_code))
SELECT contract_code, y AS etp_year,
  CASE WHEN y IS NULL THEN []::VARCHAR[] WHEN y IN (2015, 2017) THEN ['COP'] WHEN y IN (2016, 2018) THEN ['COP', 'ETP']
       ELSE ['ETP'] END AS cohort_pools,
  CASE WHEN y IN (2015, 2017) THEN CASE WHEN can > 0 THEN 'COP' ELSE '' END
       WHEN y IN (2016, 2018) THEN CASE WHEN s = 1 THEN 'ETP' WHEN s = 0 THEN 'COP' WHEN s > 0 AND s < 1 THEN 'COP/ETP'
                                        ELSE '' END
       ELSE 'ETP' END AS contract_label
FROM j
"""

SPLIT_SURVIVORS_SQL = f"""
WITH a AS ({CURRENT_ALLOCATIONS}),
n AS (SELECT * EXCLUDE (_rn) FROM (
        SELECT {code('contract_code')} AS contract_code, total_trees,
          row_number() OVER (PARTITION BY {code('contract_code')}
            ORDER BY inventory_year DESC NULLS LAST, inventory_date DESC NULLS LAST, load_seq DESC) AS _rn
        FROM metric_history WHERE survival IS NOT NULL AND {code('contract_code')} IS NOT NULL) WHERE _rn = 1),
j AS (SELECT a.*, n.total_trees AS n, {trim('a.etp_type')} AS kind,
        CAST(ceil(CAST(n.total_trees AS DECIMAL(20, 0)) * coalesce(a.usa_allocation_pct, 0)) AS BIGINT) AS me
      FROM a LEFT JOIN n USING (contract_code))
SELECT contract_code,
  CAST(CASE WHEN n IS NULL THEN surviving_etp WHEN kind = 'ETP' THEN n WHEN kind = 'COP' THEN 0
            WHEN kind = 'ETP/COP' THEN me ELSE 0 END AS INTEGER) AS surviving_etp,
  CAST(CASE WHEN n IS NULL THEN surviving_cop WHEN kind = 'ETP' THEN 0 WHEN kind = 'COP' THEN n
            WHEN kind = 'ETP/COP' THEN n - me ELSE 0 END AS INTEGER) AS surviving_cop
FROM j
"""

REPLACEMENT_RATES_SQL = f"""
WITH r AS (SELECT * REPLACE ({code('contract_code')} AS contract_code) FROM replacement_log WHERE {ready()}),
t AS (SELECT contract_code, year, CAST(sum(trees_replaced) AS BIGINT) AS replaced FROM r GROUP BY 1, 2),
f AS (SELECT contract_code, year, species_strain, min(seq) AS first FROM r WHERE species_strain IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT contract_code, year, string_agg(species_strain, ' | ' ORDER BY first) AS strains FROM f GROUP BY 1, 2),
c AS ({CURRENT_CONTRACTS})
SELECT t.contract_code, t.year, t.replaced, coalesce(s.strains, '') AS strains,
  CASE WHEN c.trees_contract > 0 THEN t.replaced / c.trees_contract END AS pct
FROM t LEFT JOIN s ON s.contract_code = t.contract_code AND s.year IS NOT DISTINCT FROM t.year
LEFT JOIN c ON c.contract_code = t.contract_code
"""

KEEP_NEWEST_N_SQL = f"""
WITH d AS (SELECT DISTINCT * REPLACE ({code('contract_code')} AS contract_code) FROM contract_loads
           WHERE {code('contract_code')} IS NOT NULL),
r AS (SELECT contract_code, loaded_at,
        CAST(row_number() OVER (PARTITION BY contract_code ORDER BY loaded_at DESC) AS INTEGER) AS rank FROM d)
SELECT contract_code, loaded_at, rank, CASE WHEN rank <= 2 THEN 'keep' ELSE 'expire' END AS action FROM r
"""

PURGE_CONTRACTS_SQL = f"""
WITH p AS (SELECT contract_code AS k FROM ({CURRENT_CONTRACTS}) WHERE {trim('status')} = 'Rescinded'),
e AS (SELECT farmer_number, c, {code('c')} IN (SELECT k FROM p) AS hit
      FROM (SELECT farmer_number, unnest(contract_codes) AS c FROM farmer_records)),
pf AS (SELECT f.farmer_number, count(e.c) AS n, count(*) FILTER (WHERE coalesce(e.hit, false)) AS removed
       FROM farmer_records f LEFT JOIN e ON e.farmer_number = f.farmer_number GROUP BY 1)
SELECT 'contract_loads' AS table_name, count(*) FILTER (WHERE {code('contract_code')} IN (SELECT k FROM p)) AS rows_removed,
  CAST(0 AS BIGINT) AS codes_unlinked FROM contract_loads
UNION ALL
SELECT 'fund_allocations', count(*) FILTER (WHERE {code('contract_code')} IN (SELECT k FROM p)), 0 FROM fund_allocations
UNION ALL
SELECT 'farmer_records', count(*) FILTER (WHERE n > 0 AND removed = n),
  coalesce(sum(removed) FILTER (WHERE NOT (n > 0 AND removed = n)), 0) FROM pf
"""

ONBOARD_CONTRACTS_SQL = f"""
WITH r AS (
  SELECT seq, {trim('farmer_number')} AS given,
    CASE lower({trim('region')}) WHEN 'costa rica' THEN 'CR' WHEN 'cr' THEN 'CR' WHEN 'guatemala' THEN 'GT'
      WHEN 'gt' THEN 'GT' WHEN 'mexico' THEN 'MX' WHEN 'méxico' THEN 'MX' WHEN 'mx' THEN 'MX'
      WHEN 'usa' THEN 'US' WHEN 'us' THEN 'US' END AS region,
    CASE WHEN regexp_full_match({trim('planting_year')}, '[+-]?[0-9]+(\\.0*)?')
         THEN TRY_CAST(regexp_extract({trim('planting_year')}, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS py,
    regexp_full_match({trim('trees_contract')}, '[+-]?[0-9]+(\\.0*)?') AS tc_ok,
    {clean('status')} AS st
  FROM onboarding_requests WHERE {ready()}),
v AS (SELECT *, region IS NOT NULL AND py IS NOT NULL AND coalesce(tc_ok, false) AS valid FROM r),
codes AS (SELECT {code('contract_code')} AS c FROM contract_loads
          UNION ALL SELECT contract_code FROM ({FARMER_LINKS})),
top AS (SELECT regexp_extract(c, '^([A-Z]+)[0-9]+$', 1) AS region,
          max(TRY_CAST(regexp_extract(c, '^[A-Z]+([0-9]+)$', 1) AS BIGINT)) AS top
        FROM codes WHERE regexp_extract(c, '^([A-Z]+)[0-9]+$', 1) IN ('CR', 'GT', 'MX', 'US') GROUP BY 1),
pos AS (SELECT seq, row_number() OVER (PARTITION BY region ORDER BY seq) AS pos FROM v WHERE valid),
known AS (SELECT DISTINCT {trim('farmer_number')} AS given FROM farmer_records),
nf AS (SELECT v.seq, CASE v.region WHEN 'US' THEN 1 WHEN 'CR' THEN 2 WHEN 'GT' THEN 3 WHEN 'MX' THEN 4 END AS band
       FROM v WHERE valid AND given NOT IN (SELECT given FROM known WHERE given IS NOT NULL) OR (valid AND given IS NULL)),
nfp AS (SELECT seq, band, row_number() OVER (PARTITION BY band ORDER BY seq) AS fpos FROM nf),
bt AS (SELECT CAST(substr(CAST(n AS VARCHAR), 1, 1) AS INTEGER) AS band, max(n) AS top
       FROM (SELECT TRY_CAST({trim('farmer_number')} AS BIGINT) AS n FROM farmer_records) WHERE n IS NOT NULL GROUP BY 1),
newf AS (SELECT nfp.seq, CAST(coalesce(bt.top, nfp.band * 10000) + nfp.fpos AS VARCHAR) AS nf
         FROM nfp LEFT JOIN bt USING (band))
SELECT v.seq,
  CASE WHEN v.valid THEN v.region || lpad(CAST(coalesce(top.top, 0) + pos.pos AS VARCHAR), CAST(
       greatest(length(CAST(coalesce(top.top, 0) + pos.pos AS VARCHAR)), 4) AS INTEGER), '0') END AS contract_code,
  v.region,
  CASE WHEN v.valid THEN coalesce(newf.nf, v.given) END AS farmer_number,
  v.py AS etp_year, v.py + 10 AS harvest_year, coalesce(v.st, 'Pending') AS status
FROM v LEFT JOIN pos USING (seq) LEFT JOIN top ON top.region = v.region LEFT JOIN newf USING (seq)
"""

ATTACH_FARMER_CONTRACTS_SQL = f"""
WITH r AS (SELECT seq, {trim('farmer_number')} AS farmer_number, {code('contract_code')} AS contract_code,
             representative, phone, email, address, shipping_address, contract_name
           FROM onboarding_requests WHERE {ready()}),
l AS (SELECT * FROM r WHERE coalesce(farmer_number, '') <> '' AND contract_code IS NOT NULL),
present AS ({FARMER_LINKS}),
n AS (SELECT farmer_number, contract_code, min(seq) AS first FROM l
      WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.farmer_number = l.farmer_number AND p.contract_code = l.contract_code)
      GROUP BY 1, 2),
added AS (SELECT farmer_number, list(contract_code ORDER BY first) AS codes FROM n GROUP BY 1),
existing AS (SELECT f.farmer_number, f.representative, f.phone, f.email, f.address, f.shipping_address, f.contract_name,
               list_concat(coalesce(f.contract_codes, []::VARCHAR[]), coalesce(a.codes, []::VARCHAR[])) AS contract_codes
             FROM farmer_records f LEFT JOIN added a ON a.farmer_number = {trim('f.farmer_number')}),
newf AS (SELECT l.farmer_number, arg_min(representative, seq) AS representative, arg_min(phone, seq) AS phone,
           arg_min(email, seq) AS email, arg_min(address, seq) AS address, arg_min(shipping_address, seq) AS shipping_address,
           arg_min(contract_name, seq) AS contract_name
         FROM l WHERE l.farmer_number NOT IN (SELECT {trim('farmer_number')} FROM farmer_records) GROUP BY 1)
SELECT * FROM existing
UNION ALL
SELECT newf.*, added.codes AS contract_codes FROM newf JOIN added USING (farmer_number)
"""

ATTACH_FARMER_CONTRACTS_SQL = f"""
WITH req AS (SELECT seq, {trim('farmer_number')} AS farmer_number, {code('contract_code')} AS contract_code,
               representative FROM onboarding_requests
             WHERE lower({trim('change_in_db')}) = 'ready' AND {trim('farmer_number')} <> ''
               AND {code('contract_code')} IS NOT NULL),
f AS (SELECT farmer_number, {trim('farmer_number')} AS k, representative,
        coalesce(contract_codes, CAST([] AS VARCHAR[])) AS codes FROM farmer_records),
present AS (SELECT DISTINCT k, {code('c')} AS c FROM (SELECT k, unnest(codes) AS c FROM f)),
links AS (SELECT farmer_number, contract_code, min(seq) AS first FROM req r
          WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.k = r.farmer_number AND p.c = r.contract_code)
          GROUP BY 1, 2),
added AS (SELECT farmer_number, list(contract_code ORDER BY first, contract_code) AS codes FROM links GROUP BY 1),
fresh AS (SELECT farmer_number, arg_min({{'r': representative}}, seq).r AS representative FROM req
          WHERE farmer_number NOT IN (SELECT k FROM f) GROUP BY 1)
SELECT f.farmer_number, f.representative, list_concat(f.codes, coalesce(a.codes, CAST([] AS VARCHAR[]))) AS contract_codes
FROM f LEFT JOIN added a ON a.farmer_number = f.k
UNION ALL
SELECT n.farmer_number, n.representative, a.codes FROM fresh n JOIN added a USING (farmer_number)
"""
