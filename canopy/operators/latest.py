"""Newest row per key, as a skew-safe aggregate.

The newest row of a key is taken with ``max_by(struct(row), ordering)``, an
aggregate Spark combines map-side, so a key holding a large share of the rows
never lands whole in one task (a ``row_number`` window would sort the whole
key in one partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.text import norm_code


def latest_rows(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``struct(*ordering)``.

    The ordering should be a total order on the rows of a key (add a unique
    tie-breaker), or rows that tie must be copies of each other.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*ordering)).alias("_newest"))
    return picked.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in payload])


def desc_nulls_last(c: str | Column) -> list[Column]:
    """Ordering terms that make a larger value win and a null lose."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNotNull(), col]


def with_code(df: DataFrame, column: str = "contract_code") -> DataFrame:
    """Replace the code column by its normalised key (trimmed, NBSP removed, upper-cased)."""
    return df.withColumn(column, norm_code(column))


def current_contracts(contract_loads: DataFrame) -> DataFrame:
    """The current master row per contract: its newest load by ``loaded_at``.

    Rows without a code are ignored. Loads that share the newest ``loaded_at``
    are repeats, so the remaining columns only break ties deterministically.
    """
    df = with_code(contract_loads).filter(F.col("contract_code").isNotNull())
    others = [F.col(c) for c in df.columns if c not in ("contract_code", "loaded_at")]
    return latest_rows(df, ["contract_code"], [F.col("loaded_at"), F.struct(*others).cast("string")])


def current_allocations(fund_allocations: DataFrame) -> DataFrame:
    """The current allocation per contract: its newest load by ``loaded_at``."""
    df = with_code(fund_allocations).filter(F.col("contract_code").isNotNull())
    others = [F.col(c) for c in df.columns if c not in ("contract_code", "loaded_at")]
    return latest_rows(df, ["contract_code"], [F.col("loaded_at"), F.struct(*others).cast("string")])


def metric_ordering() -> list[Column]:
    """Newest metrics first: inventory year, then date (nulls last), then load order."""
    return [*desc_nulls_last("inventory_year"), *desc_nulls_last("inventory_date"), F.col("load_seq")]


def newest_metrics(metric_history: DataFrame) -> DataFrame:
    """The newest metrics row per contract, whatever its survival."""
    df = with_code(metric_history).filter(F.col("contract_code").isNotNull())
    return latest_rows(df, ["contract_code"], metric_ordering())


def current_survival_rows(metric_history: DataFrame) -> DataFrame:
    """The newest metrics row per contract, kept only when its survival is known."""
    return newest_metrics(metric_history).filter(F.col("survival").isNotNull())


def newest_measured_metrics(metric_history: DataFrame) -> DataFrame:
    """The newest metrics row per contract among rows that carry a survival."""
    df = with_code(metric_history).filter(F.col("contract_code").isNotNull() & F.col("survival").isNotNull())
    return latest_rows(df, ["contract_code"], metric_ordering())


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on key columns where null keys match each other (a null cohort is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], F.col(f"_rk_{k}")))
    return out.drop(*[f"_rk_{k}" for k in keys])
