"""Rows dealt over as many tasks as they need."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 250_000         # rows that one task of a large table sorts
MOST_TASK_ROWS = 2_000_000  # the same for a very large table
# A shuffle to more tasks than this holds and sorts all rows of each task that writes it
# (Spark's default for spark.shuffle.sort.bypassMergeThreshold).
DIRECT_TASKS = 200


def tasks_for(rows: int) -> int:
    """Tasks for so many rows: more than ``DIRECT_TASKS`` only if each would get over ``MOST_TASK_ROWS`` otherwise."""
    return max(min(rows // TASK_ROWS + 1, DIRECT_TASKS), rows // MOST_TASK_ROWS + 1)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of a large table dealt by ``keys``, some ``TASK_ROWS`` to a task, or ``MOST_TASK_ROWS`` at most.

    What one task holds then stays bounded however much the table grows, both where
    rows are read and where they are sorted. The rows are counted first, so they should
    be cheap to read. Small tables are left to adaptive execution.
    """
    tasks = tasks_for(rows.count())
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def brought_together(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """``rows``, cut from a table of ``size`` rows, with all rows of a key in one task.

    Groupings and windows by ``keys``, or by these and more columns, then need no shuffle
    of their own. Tasks are bounded as in ``dealt``, so no key should hold a large share of the rows.
    """
    tasks = tasks_for(size)
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(*keys)
