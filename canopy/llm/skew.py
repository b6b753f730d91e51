"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 1000


def join_skewed(rows: DataFrame, values: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined with ``values``, which holds each key once and how many rows it has (column ``size``).

    The most frequent keys, a fixed number, are joined where their rows lie, by
    broadcast. Any other key holds less than one row in ``HEAVY_KEYS``, so no task
    of the shuffled join for the rest gets much more than its share.
    """
    heavy = F.broadcast(values.orderBy(F.desc(size), key).limit(HEAVY_KEYS))
    keys = F.broadcast(values.orderBy(F.desc(size), key).limit(HEAVY_KEYS).select(key))
    return rows.join(heavy, key).unionByName(rows.join(keys, key, "left_anti").join(values, key))
