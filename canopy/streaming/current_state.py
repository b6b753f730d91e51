"""Structured Streaming jobs that keep current tables up to date.

``current_metrics_stream`` keeps one metrics row per contract from a stream
of loaded metrics rows: the held row is replaced only by a strictly newer
(year, date) — a late or equal row is ignored. This is exactly a streaming
``max_by`` over the ordering ``(year known, year, date or 1900-01-01,
-load_seq)``: the aggregation state holds one buffer per contract for ever (no
watermark, so it never expires), and the checkpoint makes a restart resume
without counting a file twice. Each micro-batch's changed rows are written
under ``batch_id=<n>``, overwriting that folder if the batch is replayed, so
the writes are idempotent; the current table is the newest write per code.

``contract_loads_stream`` appends each batch's new distinct load rows to a
history table (a replayed batch finds them present and adds nothing) and
rewrites the current table from the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.text import norm_code
from canopy.operators.latest import current_contracts, latest_rows

METRIC_COLUMNS = ["contract_code", "inventory_year", "inventory_date", "survival", "total_trees", "load_seq"]


def metric_ordering_for_stream():
    """A row wins when its (year, date) is strictly greater; on equal keys the earlier load stays."""
    return F.struct(F.col("inventory_year").isNotNull(), F.coalesce("inventory_year", F.lit(0)),
                    F.coalesce("inventory_date", F.lit("1900-01-01").cast("date")), -F.col("load_seq"))


def current_metrics_updates(rows: DataFrame) -> DataFrame:
    """Streaming or batch: per code the winning metrics row."""
    df = rows.select(norm_code("contract_code").alias("contract_code"),
                     *[c for c in METRIC_COLUMNS if c != "contract_code"]).filter(F.col("contract_code").isNotNull())
    payload = F.struct(*[c for c in METRIC_COLUMNS if c != "contract_code"])
    agg = df.groupBy("contract_code").agg(F.max_by(payload, metric_ordering_for_stream()).alias("r"))
    return agg.select("contract_code", "r.*")


def current_metrics_stream(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int = 1):
    """Start the stream over Parquet files arriving in ``source_dir`` (processed oldest first)."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = (current_metrics_updates(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table: for each code the row written by the newest micro-batch."""
    updates = spark.read.parquet(out_dir)
    return latest_rows(updates, ["contract_code"], [F.col("batch_id")]).drop("batch_id")


def contract_loads_batch(spark: SparkSession, batch: DataFrame, history_dir: str, current_dir: str) -> None:
    """Append the batch's new distinct rows to the history and rewrite the current table."""
    from canopy.plans.storage import append_new_rows, read_or_empty
    rows = batch.filter(F.col("contract_code").isNotNull())
    history = read_or_empty(spark, history_dir, rows)
    append_new_rows(history, rows).write.mode("append").parquet(history_dir)
    current_contracts(spark.read.parquet(history_dir)).write.mode("overwrite").parquet(current_dir)


def contract_loads_stream(spark: SparkSession, source_dir: str, schema, history_dir: str, current_dir: str,
                          checkpoint_dir: str, available_now: bool = True):
    """Start the stream of master-sheet loads; each micro-batch runs ``contract_loads_batch``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        contract_loads_batch(spark, batch, history_dir, current_dir)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
