"""Fill-down of blank cells within an ordered group, without a hot partition.

Survey sheets give plot-level fields only on a plot's first row. Filling them
needs "last non-null value above" within a file. A window over the whole file
would sort the file in one task; a very large file (or a file loaded many
times) would then dominate the job. Instead the rows are cut into fixed-size
buckets of the order column:

1. within a bucket, a running window gives the last value up to the row, and
   a whole-bucket frame gives the bucket's first value (for back-fill);
2. groups that lie in one bucket are done. Only for the others, the cells to fill
   are read again and reduced to one summary row per bucket, and a window over
   those small summaries carries values across buckets, forwards and backwards;
3. the summaries are joined back on (group, bucket).

The rows are shuffled once, with only the columns that are read later, and a task
sorts a bounded number of them. The same shuffle can drop rows loaded
twice. Every frame is a running or whole-partition frame, so the cost is linear
in the rows of a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.config import FILL_BUCKET_ROWS
from canopy.operators.dealing import dealt
from canopy.operators.dimension import bounded_broadcast

PLACE = ["_fill_hash", "_fill_group", "_fill_bucket"]       # the bucket of a row


def _in_buckets(df: DataFrame, group: str, order: str, bucket_rows: int) -> DataFrame:
    """Rows with the columns of ``PLACE`` instead of ``group``."""
    # A struct is never null, so rows without a group are a group of their own in joins.
    rows = df.withColumns({"_fill_group": F.struct(F.col(group).alias("k")), "_fill_bucket": F.floor(F.col(order) / F.lit(bucket_rows))})
    # Numbers are sorted much faster than names that all begin alike.
    return rows.withColumn("_fill_hash", F.xxhash64("_fill_group", "_fill_bucket")).drop(group)


def _first_copies(order: str) -> Column:
    return F.col("_above").isNull() | (F.col("_above") != F.col(order))


def without_copies(df: DataFrame, group: str, order: str, bucket_rows: int = FILL_BUCKET_ROWS) -> DataFrame:
    """One row per (``group``, ``order``); rows that share both must be copies of each other.

    Copies lie side by side once a bucket is sorted. Unlike a ``distinct``, this holds no
    table of rows in memory and reads no column that the caller leaves out later.
    """
    above = F.lag(order).over(Window.partitionBy(*PLACE).orderBy(order))
    rows = dealt(_in_buckets(df, group, order, bucket_rows), *PLACE).withColumn("_above", above).where(_first_copies(order))
    return rows.select(*_with_group(df.columns, group))


def _with_group(columns: Sequence[str], group: str) -> list[Column]:
    """``columns``, with ``group`` read back from its place."""
    return [F.col("_fill_group.k").alias(group) if c == group else F.col(c) for c in columns]


def fill_down(df: DataFrame, group: str, order: str, columns: Sequence[str], backfill: bool = False,
              bucket_rows: int = FILL_BUCKET_ROWS, drop_copies: bool = False) -> DataFrame:
    """Null cells of ``columns`` take the last non-null value above them in ``group``.

    With ``backfill``, cells with nothing above take the first non-null value
    below. ``order`` must be unique within a group, but for copies of whole rows,
    of which ``drop_copies`` keeps one.
    """
    columns = list(columns)
    rows = _in_buckets(df, group, order, bucket_rows)

    in_bucket = Window.partitionBy(*PLACE).orderBy(order)
    up = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    exprs = [F.last(c, ignorenulls=True).over(up).alias(f"_up_{c}") for c in columns]
    if backfill:
        exprs += [F.first(c, ignorenulls=True).over(whole).alias(f"_head_{c}") for c in columns]
    if drop_copies:
        exprs.append(F.lag(order).over(in_bucket).alias("_above"))
    filled = dealt(rows, *PLACE).select("*", *exprs)
    if drop_copies:
        filled = filled.where(_first_copies(order))

    long_groups = bounded_broadcast(rows.where((F.col(order) < 0) | (F.col(order) >= bucket_rows)).select("_fill_group").distinct())
    carried = not long_groups.isEmpty()
    if carried:
        filled = filled.join(_carried(rows.join(long_groups, "_fill_group", "left_semi"), order, columns, backfill), PLACE, "left")
    helpers = [["_up_"], ["_carry_"] * carried, ["_head_"] * backfill, ["_ahead_"] * (backfill and carried)]
    values = {c: F.coalesce(c, *(f"{p}{c}" for part in helpers for p in part)).alias(c) for c in columns}
    return filled.select(*(values.get(c, v) for c, v in zip(df.columns, _with_group(df.columns, group), strict=True)))


def _carried(rows: DataFrame, order: str, columns: list[str], backfill: bool) -> DataFrame:
    """Per bucket: the last value of the buckets before it and the first of those after it."""
    def place(c):
        return F.when(F.col(c).isNotNull(), F.col(order))

    summary = rows.groupBy(*PLACE).agg(*[F.max_by(c, place(c)).alias(f"_last_{c}") for c in columns],
                                     *[F.min_by(c, place(c)).alias(f"_first_{c}") for c in columns if backfill])
    before = Window.partitionBy("_fill_group").orderBy("_fill_bucket").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("_fill_group").orderBy(F.col("_fill_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(*PLACE, *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
                          *[F.last(f"_first_{c}", ignorenulls=True).over(after).alias(f"_ahead_{c}") for c in columns if backfill])
