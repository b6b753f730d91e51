"""Row numbers and exact quantiles within groups, without a hot partition.

``row_number() over (partition by g order by o)`` sorts each group in a single
task. When one group holds a large share of the rows (one contract can hold a
tenth of all trees) that task becomes the job. The operators here spread a
group over many tasks:

* ``numbered_within_groups`` range-partitions on (group, order), so a large
  group spans several partitions, numbers rows inside each partition and adds
  the counts of the group's rows in earlier partitions (a small window over one
  row per partition and group).
* ``grouped_quantiles`` reduces the values to (group, value, count) with a
  map-side combined aggregate and runs the cumulative count over distinct
  values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import stored


def numbered_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                           name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... per group following ``order`` (which must be a total order)."""
    groups = list(groups)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    keys = [F.col(g).asc_nulls_first() for g in groups] + order_cols
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Range boundaries are sampled anew each time the rows are partitioned, so the
    # tagged rows are written once, and both the counts and the result read that copy.
    tagged = stored(ranged.withColumn("__rk_part", F.spark_partition_id())
                    .withColumn("__rk_pos", F.monotonically_increasing_id()))
    chunks = tagged.groupBy("__rk_part", *groups).agg(F.count(F.lit(1)).alias("__rk_n"), F.min("__rk_pos").alias("__rk_first"))
    earlier = Window.partitionBy(*groups).orderBy("__rk_part").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("__rk_before", F.coalesce(F.sum("__rk_n").over(earlier), F.lit(0)))
    joined = tagged.join(chunks, [tagged["__rk_part"] == chunks["__rk_part"]]
                         + [tagged[g].eqNullSafe(chunks[g]) for g in groups], "inner")
    out = joined.select(tagged["*"], (chunks["__rk_before"] + tagged["__rk_pos"] - chunks["__rk_first"] + 1).cast("int").alias(name))
    return out.drop("__rk_part", "__rk_pos")


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """(groups, value, n): how often each non-null value occurs per group."""
    return df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_cnt"))


def grouped_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                      probs: dict[str, float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position p x (n - 1) over sorted values.

    Returns one row per group with ``n`` and a column per entry of ``probs``.
    """
    return quantiles_of_counts(value_counts(df, groups, value), groups, value, probs)


def quantiles_of_counts(counts: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """``grouped_quantiles`` from the result of ``value_counts``."""
    groups = list(groups)
    w = Window.partitionBy(*groups).orderBy(value)
    cum = (counts.withColumn("_hi", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)
           .withColumn("_lo", F.col("_hi") - F.col("_cnt") + 1)
           .withColumn("n", F.sum("_cnt").over(Window.partitionBy(*groups))))
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_lo") <= lo_i) & (lo_i <= F.col("_hi"))
        at_hi = (F.col("_lo") <= hi_i) & (hi_i <= F.col("_hi"))
        aggs.append(F.max(F.when(at_lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(at_hi, F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo_i).alias(f"_{name}_frac"))
    out = cum.groupBy(*groups).agg(*aggs)
    for name in probs:
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, lo + (hi - lo) * fr).drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_frac")
    return out


def grouped_mode(df: DataFrame, groups: Sequence[str], value: str, name: str = "mode") -> DataFrame:
    """Most frequent non-null value per group; the smallest value wins ties."""
    counts = value_counts(df, groups, value)
    return counts.groupBy(*groups).agg(
        F.max_by(F.col(value), F.struct(F.col("_cnt"), -F.col(value))).alias(name))
