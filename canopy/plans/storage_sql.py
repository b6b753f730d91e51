"""SQL statements of what the keyed-write and export jobs return, for tests on small data."""

from canopy.plans.sql_parts import CURRENT_ALLOCATIONS, CURRENT_CONTRACTS, code

LOAD_WITH_HISTORY_SQL = f"""
SELECT contract_code, status, trees_contract, loaded_at FROM ({CURRENT_CONTRACTS})
"""

SNAPSHOT_TABLES_SQL = """
SELECT 'contract_loads' AS source_table, 'contract_loads__snapshot' AS backup_table, count(*) AS row_count, true AS ok
FROM contract_loads
UNION ALL SELECT 'fund_allocations', 'fund_allocations__snapshot', count(*), true FROM fund_allocations
UNION ALL SELECT 'farmer_records', 'farmer_records__snapshot', count(*), true FROM farmer_records
"""

EXPORT_TABLES_SQL = f"""
SELECT *, NULLIF(substr({code('contract_code')}, 1, 2), '') AS region FROM metric_history
"""
