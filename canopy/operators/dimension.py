"""Small dimensions as constants of a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is taken into the plan and sent to every executor; beyond it the join shuffles.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as constant rows marked for broadcast, when it has at most ``max_rows`` rows.

    It is computed once, here, however many joins use it. No more than
    ``max_rows`` + 1 rows are fetched. A dimension that grows past the bound stays as
    it is, and its joins are left to adaptive execution.
    """
    rows = df.limit(max_rows + 1).toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)) if rows.num_rows <= max_rows else df
