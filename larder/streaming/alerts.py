"""Alerts for shipments whose expected delivery passes without a delivery.

Tracking events are a stream of their own: `shipped` says when a shipment is due, `delivered` when it arrived. The time
of the newest event of any shipment is the stream's time. Once it passes a due time, the alert comes, whether or not
that shipment is ever heard of again.

Each batch joins its events to the shipments that are still open and writes those that stay open, so its cost depends
on goods under way and not on the past. A batch that is repeated after a stop writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources import snapshots
from larder.sources.lake import new_run_id
from larder.streaming.jobs import newest_stream, run_stream, stream_id

DETAILS = ["shipment_id", "supplier", "origin_warehouse", "dest_warehouse"]
#: `due_at` and the texts are only read from `shipped` events.
EVENTS = f"ingest_seq long, {', '.join(f'{c} string' for c in DETAILS)}, event string, at timestamp_ntz, due_at timestamp_ntz"


def _state_after(events: DataFrame, waiting: DataFrame | None) -> DataFrame:
    """What is known of every shipment that is open or in `events`; `clock` is the newest time that it has seen."""
    shipped = F.col("event") == "shipped"
    rows = events.select(
        "ingest_seq", F.when(shipped, F.struct(*DETAILS)).alias("details"), F.when(shipped, F.col("due_at")).alias("due_at"),
        F.when(~shipped, F.col("at")).alias("delivered_at"), F.col("at").alias("clock"),
    )
    return (rows if waiting is None else rows.unionByName(waiting)).groupBy("ingest_seq").agg(
        F.max("details").alias("details"), F.max("due_at").alias("due_at"), F.min("delivered_at").alias("delivered_at"), F.max("clock").alias("clock")
    )


def raise_overdue_alerts(spark: SparkSession, events_dir: str, alerts_dir: str, checkpoint: str, max_files_per_trigger: int = 1000) -> None:
    """Take the tracking events that landed since the last call, and add an alert for each shipment that became overdue.

    Events have the columns `EVENTS`, one `shipped` and at most one `delivered` for a shipment, and land in the order
    of their time; within a batch the order is free. A `delivered` may come before its `shipped`. A delivery at the due
    time is in time, and a later one does not take the alert back.
    """

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = f"{alerts_dir}/{stream_id(batch)}"
        if batch_id == 0:
            snapshots.mark_complete(session, f"{alerts_dir}/_streams", new_run_id(), {stream_id(batch): 0})
        waiting = session.read.parquet(f"{own}/open/batch={batch_id - 1}") if batch_id else None
        known = _state_after(batch, waiting).persist()
        try:
            now = F.lit(known.agg(F.max("clock")).first()[0]).cast("timestamp_ntz")
            in_time = F.coalesce(F.col("delivered_at") <= F.col("due_at"), F.lit(False))
            overdue = F.coalesce(F.col("due_at") < now, F.lit(False)) & ~in_time
            known.where(overdue).select("ingest_seq", "details.*", F.col("due_at").alias("alert_at")).write.mode("overwrite").parquet(f"{own}/alerts/batch={batch_id}")
            still_open = known.where(~overdue & ~in_time)
            if batch_id:
                # a delivery without a shipment is either early, or one that its alert did not wait for
                alerted = session.read.parquet(f"{own}/alerts").where(F.col("batch") < batch_id).select("ingest_seq")
                unmatched = still_open.where("due_at IS NULL").join(alerted, "ingest_seq", "left_anti")
                still_open = still_open.where("due_at IS NOT NULL").unionByName(unmatched)
            still_open.withColumn("clock", now).write.mode("overwrite").parquet(f"{own}/open/batch={batch_id}")
        finally:
            known.unpersist()

    events = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(events_dir)
    run_stream(events.writeStream.foreachBatch(follow), checkpoint)


def overdue_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts so far, one for each shipment; `alert_at` is its due time."""
    return spark.read.parquet(f"{newest_stream(spark, alerts_dir)}/alerts").drop("batch")
