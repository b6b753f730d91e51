"""Keyed writes, snapshots and exports over Parquet folders.

Plain Parquet has no MERGE or UPDATE, so every keyed write is a pure
``(target, batch) -> new target`` transformation followed by a write to a new
folder; a folder being read is never overwritten. Jobs that need a location
use a fresh folder under the session's shared work area (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canopy.functions.text import norm_code
from canopy.operators.latest import current_allocations, current_contracts, latest_rows, with_code
from canopy.session import run_folder
from canopy.sources.published import PublishedTables
from canopy.sources.tables import Tables


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def first_per_key(batch: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Within a batch the row with the smallest ``order`` wins per key (null keys equal)."""
    return latest_rows(batch, keys, [-F.col(order)])


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Target rows plus the first batch row of every key the target lacks; existing rows win."""
    winners = first_per_key(batch, keys, order)
    fresh = winners.join(target.select(*keys), _null_safe(winners, target.select(*keys), keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Insert or wholly overwrite rows on ``keys``; the row with the greatest ``order`` wins."""
    return latest_rows(target.unionByName(batch.select(*target.columns)), keys, [F.col(order)])


def append_new_rows(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch rows not yet in the history (all columns compared, nulls equal)."""
    rows = batch.distinct()
    return rows.join(history, _null_safe(rows, history, rows.columns), "left_anti")


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or no rows where there is none yet; a failing read is an error."""
    if path_exists(spark, path):
        return spark.read.schema(like.schema).parquet(path)
    return spark.createDataFrame([], like.schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that it names, shared or local."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


# ---------------------------------------------------------------- jobs with a written target

def metric_key(df: DataFrame) -> DataFrame:
    return df.select(norm_code("contract_code").alias("contract_code"), "inventory_year", "inventory_date", "load_seq")


def append_with_evolution(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Append to a Parquet table, creating it if absent; columns the table lacks are added as text."""
    if path_exists(spark, path):
        current = spark.read.option("mergeSchema", "true").parquet(path)
        known = set(current.columns)
        df = df.select(*[F.col(c) if c in known else F.col(c).cast("string").alias(c) for c in df.columns])
    df.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def load_with_history(spark: SparkSession, loads: DataFrame, history_path: str, current_path: str) -> DataFrame:
    """Append each new distinct load row to the history, then rebuild the current table from it."""
    loads = loads.filter(F.col("contract_code").isNotNull())
    history = read_or_empty(spark, history_path, loads)
    append_new_rows(history, loads).write.mode("append").parquet(history_path)
    history = spark.read.parquet(history_path)
    current_contracts(history).write.mode("overwrite").parquet(current_path)
    return spark.read.parquet(current_path)


def load_with_history_job(spark: SparkSession, folder: str) -> DataFrame:
    base = run_folder(spark, "master")
    cur = load_with_history(spark, Tables(spark, folder).contract_loads, f"{base}/history", f"{base}/current")
    return cur.select("contract_code", "status", "trees_contract", "loaded_at")


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str, tag: str) -> DataFrame:
    """Copy each table to ``<table>__<tag>`` under ``folder`` and append one log row per copy.

    A copy under an existing tag is replaced; a failed copy is logged with
    ok false and a null count while the others still run. The log is kept
    in ``folder/_snapshot_log`` and outlives the copies.
    """
    log = []
    for name, df in tables.items():
        rows = Observation()
        try:
            df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(os.path.join(folder, f"{name}__{tag}"))
            log.append((name, f"{name}__{tag}", rows.get["n"], True))
        except Exception:
            log.append((name, f"{name}__{tag}", None, False))
    entries = spark.createDataFrame(log, "source_table string, backup_table string, row_count bigint, ok boolean")
    entries.withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(os.path.join(folder, "_snapshot_log"))
    return entries


def snapshot_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    names = ("contract_loads", "fund_allocations", "farmer_records")
    return snapshot_tables(spark, {n: t.get(n) for n in names}, run_folder(spark, "snapshots"), "snapshot")


def snapshot_of(tables: PublishedTables, name: str, snapshot_dir: str, tag: str) -> DataFrame:
    """Snapshot a published table and return the log row; a failed snapshot is an error."""
    log = snapshot_tables(tables.spark, {name: tables.read(name)}, snapshot_dir, tag)
    if not log.first()["ok"]:
        raise RuntimeError(f"snapshot of {name} failed; table left unchanged")
    return log


def replace_with_snapshot(tables: PublishedTables, name: str, rows: DataFrame, snapshot_dir: str, tag: str) -> DataFrame:
    """Replace a published table by ``rows`` once it has been snapshotted, and return the log row.

    The new rows are written beside the old ones, which stay readable until the new
    version is complete and also if it never is.
    """
    version, log = tables.version(), snapshot_of(tables, name, snapshot_dir, tag)
    tables.publish({name: tables.written(name, rows)}, after=version)
    return log


def create_table_as(tables: PublishedTables, name: str, rows: DataFrame) -> None:
    """Publish a new table; a name in use is refused."""
    version = tables.version()
    if name in tables.commit()["tables"]:
        raise FileExistsError(name)
    tables.publish({name: tables.written(name, rows)}, after=version)


def drop_table(tables: PublishedTables, name: str, snapshot_dir: str, tag: str) -> DataFrame:
    """Take a table out of the published ones once it has been snapshotted, and return the log row."""
    version, log = tables.version(), snapshot_of(tables, name, snapshot_dir, tag)
    tables.publish({}, dropped=(name,), after=version)
    return log


def replace_with_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics history copied to a table, then replaced by its fused rows behind a snapshot."""
    from canopy.plans.metrics import fuse_duplicate_rows
    history, base = Tables(spark, folder).metric_history, run_folder(spark, "replace")
    tables = PublishedTables(spark, f"{base}/tables")
    create_table_as(tables, "metric_history", history)
    replace_with_snapshot(tables, "metric_history", fuse_duplicate_rows(history), f"{base}/snapshots", "before_fuse")
    return tables.read("metric_history")


def export_tables(spark: SparkSession, metric_history: DataFrame, out_path: str) -> DataFrame:
    """Write metrics partitioned by region and year, sorted by code within files, with a count per partition."""
    rows = metric_history.withColumn("region", F.substring(norm_code("contract_code"), 1, 2))
    rows = rows.withColumn("region", F.when(F.col("region") != "", F.col("region")))
    for c, t in rows.dtypes:
        if t == "timestamp":
            rows = rows.withColumn(c, F.col(c).cast("timestamp_ntz"))
    (rows.repartitionByRange("region", "inventory_year", "contract_code").sortWithinPartitions("region", "inventory_year", "contract_code")
     .write.mode("overwrite").partitionBy("region", "inventory_year").parquet(out_path))
    back = spark.read.schema(rows.schema).parquet(out_path)
    back.groupBy("region", "inventory_year").count().coalesce(1).write.mode("overwrite").json(out_path + "_summary")
    return back


def export_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_tables(spark, Tables(spark, folder).metric_history, os.path.join(run_folder(spark, "export"), "metrics"))


def scan_sql_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
                   partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table or a parenthesised query in ``partitions`` parallel ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def scan_batch_manifest(spark: SparkSession, path: str, load_log: DataFrame | None = None,
                        multi_line: bool = True) -> DataFrame:
    """Expand JSON batches (target, country, year, files, status) into one row per file.

    ``multi_line`` reads one JSON document per file (hand-written manifests);
    otherwise one batch per line. A batch is completed when its status says
    so or when the load log (``target`` column) records it.
    """
    batches = spark.read.option("multiLine", str(multi_line).lower()).json(path)
    rows = batches.select("target", "country", "year", "status", F.posexplode("files").alias("file_pos", "file"))
    done = F.lower(F.col("status")) == "completed"
    if load_log is not None:
        logged = load_log.select("target").distinct().withColumn("_logged", F.lit(True))
        rows = rows.join(logged, "target", "left")
        done = done | F.coalesce(F.col("_logged"), F.lit(False))
    return rows.withColumn("completed", done).drop("_logged")
