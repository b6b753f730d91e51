"""Spark session settings and the shared work area for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "canopy",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes (so small sides are
    broadcast only when measured small) and splits skewed shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_area(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, as in tests.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="canopy-work-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work area for one run of one job."""
    base = work_area(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where several aggregates read the same expensive rows: the rows are
    computed once, the lineage is cut (a lost executor re-reads the files
    instead of recomputing the plan), and no executor memory is held.
    """
    work_area(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but for many wide rows: written in columns, which take
    a fraction of the space, and of which later steps read only those they use.
    """
    place = run_folder(df.sparkSession, "rows")
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
