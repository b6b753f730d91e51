"""Reading the project's Parquet tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables a data folder holds.
TABLE_NAMES = (
    "tree_records", "sheet_cells", "catalog_entries", "plan_targets",
    "contract_loads", "farmer_records", "fund_allocations", "metric_history",
    "change_requests", "onboarding_requests", "survival_archive", "replacement_log",
)


# Tables that jobs read beside them: stored reports and tags of photo files.
SIDE_TABLES = ("report_snapshots", "photo_tags")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).tree_records``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES + SIDE_TABLES:
            return self.get(name)
        raise AttributeError(name)
