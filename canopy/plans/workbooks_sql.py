"""SQL statements of what the workbook-cell jobs return, for tests on small data."""

from canopy.plans.sql_parts import trim
from canopy.plans.workbooks import HEADER_ALIASES, MEASURE_KEYS, header_key_text

READABLE = """
SELECT * FROM sheet_cells
WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '~$') AND NOT contains(lower(regexp_extract(path, '[^/]*$')), 'combined')
"""

SCAN_WORKBOOKS_SQL = f"""
SELECT path, count(DISTINCT sheet_idx) AS sheets, count(*) AS cells, arg_min(sheet, sheet_idx) AS first_sheet
FROM ({READABLE}) GROUP BY 1
"""

CHOSEN = f"""
SELECT path, arg_min(sheet, (CASE lower({trim('sheet')}) WHEN 'input (2)' THEN 1 WHEN 'input' THEN 2
                                   WHEN 'datainput' THEN 3 ELSE 4 END, sheet_idx)) AS sheet,
  arg_min(sheet_idx, (CASE lower({trim('sheet')}) WHEN 'input (2)' THEN 1 WHEN 'input' THEN 2
                               WHEN 'datainput' THEN 3 ELSE 4 END, sheet_idx)) AS sheet_idx
FROM (SELECT DISTINCT path, sheet, sheet_idx FROM ({READABLE})) GROUP BY 1
"""

SELECT_INPUT_SHEET_SQL = f"""
WITH c AS ({CHOSEN}),
g AS (SELECT s.path,
        coalesce(bool_or(s.row = 1 AND lower({trim('s.value')}) IN ('tree #', '# árbol')), false) AS t,
        coalesce(bool_or(s.row = 1 AND lower({trim('s.value')}) IN ('status', 'condición', 'estado')), false) AS st,
        count(DISTINCT s.row) FILTER (WHERE s.row > 1) AS data_rows
      FROM sheet_cells s JOIN c ON c.path = s.path AND c.sheet_idx = s.sheet_idx GROUP BY 1)
SELECT c.path, c.sheet, c.sheet_idx, coalesce(g.t AND g.st, false) AS accepted, coalesce(g.data_rows, 0) AS data_rows
FROM c LEFT JOIN g USING (path)
"""

EXTRACT_SHEET_METADATA_SQL = f"""
WITH r AS ({READABLE}),
sm AS (SELECT path, arg_min(sheet_idx, (lower({trim('sheet')}) <> 'summary', sheet_idx)) AS sheet_idx
       FROM (SELECT DISTINCT path, sheet, sheet_idx FROM r) GROUP BY 1),
sc AS (SELECT r.* FROM r JOIN sm USING (path, sheet_idx)),
lab AS (SELECT path, sheet_idx, row, col,
          CASE WHEN regexp_replace(lower({trim('value')}), ':$', '') IN ('contract code', 'código de contrato') THEN 'contract_code'
               WHEN regexp_replace(lower({trim('value')}), ':$', '') IN ('farmer name', 'nombre del productor') THEN 'farmer_name'
               WHEN regexp_replace(lower({trim('value')}), ':$', '') IN ('start date', 'fecha de inicio') THEN 'start_date' END AS field
        FROM sc),
first_lab AS (SELECT path, sheet_idx, field, arg_min(row, (row, col)) AS row, arg_min(col, (row, col)) AS lcol
              FROM lab WHERE field IS NOT NULL GROUP BY 1, 2, 3),
v AS (SELECT f.path, f.field, arg_min(sc.value, sc.col) AS value
      FROM first_lab f JOIN sc ON sc.path = f.path AND sc.sheet_idx = f.sheet_idx AND sc.row = f.row
      WHERE sc.col > f.lcol AND sc.col <= f.lcol + 5 AND {trim('sc.value')} <> '' GROUP BY 1, 2)
SELECT sm.path,
  coalesce((SELECT value FROM v WHERE v.path = sm.path AND field = 'contract_code'), 'DESCONOCIDO') AS contract_code,
  coalesce((SELECT value FROM v WHERE v.path = sm.path AND field = 'farmer_name'), 'SIN_NOMBRE') AS farmer_name,
  (SELECT value FROM v WHERE v.path = sm.path AND field = 'start_date') AS start_date
FROM sm
"""

_ALIAS_ROWS = ", ".join(
    f"('{header_key_text(a)}', '{k}', {repr(('imperial' if i == 0 else 'metric')) if k in MEASURE_KEYS else 'NULL'})"
    for k, aliases in HEADER_ALIASES.items() for i, a in enumerate(aliases))


def _hkey(x: str) -> str:
    s = f"regexp_replace({x}, '[# ]+', '_', 'g')"
    s = f"strip_accents({s})"
    s = f"regexp_replace({s}, '[^0-9A-Za-z_]', '', 'g')"
    s = f"regexp_replace({s}, '_+', '_', 'g')"
    s = f"regexp_replace({s}, '^_|_$', '', 'g')"
    return f"lower({s})"


CANONICALIZE_COLUMNS_SQL = f"""
WITH a(hkey, canonical, unit) AS (VALUES {_ALIAS_ROWS})
SELECT h.path, h.sheet_idx, h.col, h.value AS header, a.canonical, a.unit
FROM sheet_cells h LEFT JOIN a ON a.hkey = {_hkey('h.value')}
WHERE h.row = 1
"""

MIXED_TYPE_CELLS_SQL = """
WITH d AS (SELECT * FROM sheet_cells WHERE row > 1),
m AS (SELECT path, sheet_idx, col FROM d GROUP BY 1, 2, 3 HAVING count(DISTINCT cell_type) >= 2),
x AS (SELECT d.* FROM d JOIN m USING (path, sheet_idx, col))
SELECT path, sheet_idx, col, cell_type, count(*) AS cells,
  list(value ORDER BY row, value)[1:3] AS examples
FROM x GROUP BY 1, 2, 3, 4
"""
