"""canopy: forest-inventory and planting-contract analytics on Spark.

The package turns raw field-survey rows and contract master data into clean
tree tables, per-contract metrics, portfolio reports and data-quality checks.
Every job is a DataFrame transformation; see ``canopy.plans`` for the jobs and
``canopy.operators`` / ``canopy.functions`` for the reusable pieces.
"""

__all__ = ["session", "config"]
