"""Streaming jobs over the Bronze landing zone.

* shipment ingest: clean each micro-batch exactly as the Silver job does and append it through
  Spark's exactly-once Parquet file sink.
* supplier scorecard: a streaming aggregation of mergeable per-supplier sums (complete mode; the
  state is one row per supplier), with the graded scorecard written as a new snapshot per batch.
* daily lanes: late rows go to a side table; on-time rows are reduced per (lane, ship day) in each
  batch. Once no on-time row can reach a day, its sums are added up for good.
* current stock: each batch is merged into a keyed table with an order-free rule (newest snapshot, then
  earliest arrival), so any batching gives the same final table.

A stream whose progress folder is lost starts again from the first landed run. It has a new id then, under which
its batches are told from those of the stream before.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import run_stamp_time
from larder.functions.numbers import cents_to_amount, to_cents
from larder.plans.marts import scorecard_aggregates, scorecard_from_aggregates
from larder.plans.silver import clean_shipments, type_inventory
from larder.sources import bronze, keyed, snapshots
from larder.sources.lake import new_run_id, now_iso

LATE_AFTER_DAYS = 35


def run_stream(writer, checkpoint: str) -> None:
    """Take everything that has landed by now, then stop; the next run goes on from there."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_id(batch: DataFrame) -> str:
    """Id of the stream that a batch belongs to; it lasts as long as the progress folder."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def ingest_shipments(spark: SparkSession, bronze_dir: str, silver_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Append cleaned shipments of every newly landed file to the Silver shipments folder."""
    stream = bronze.stream_dataset(spark, f"{bronze_dir}/shipments", "shipment_records", max_files_per_trigger)
    cleaned = clean_shipments(stream, now_iso())
    run_stream(cleaned.writeStream.format("parquet").option("path", silver_dir), checkpoint)


def read_ingested(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Rows committed by the file sink (its log hides files of unfinished batches)."""
    return spark.read.parquet(silver_dir)


def update_scorecard(spark: SparkSession, bronze_dir: str, table_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Keep the graded supplier scorecard current as shipment records land."""
    stream = bronze.stream_dataset(spark, f"{bronze_dir}/shipments", "shipment_records", max_files_per_trigger)
    aggregates = scorecard_aggregates(clean_shipments(stream, now_iso()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        run_id = new_run_id()
        rows = snapshots.write_table(scorecard_from_aggregates(batch), table_dir, run_id, "scorecard")
        snapshots.mark_complete(spark, table_dir, run_id, {"scorecard": rows})

    run_stream(aggregates.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def current_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """The scorecard after the last finished batch."""
    return snapshots.read_latest(spark, table_dir, "scorecard")


def _late_flag(run_stamp_col: str = "run_stamp"):
    run_time = run_stamp_time(F.col(run_stamp_col))
    return F.col("ship_date") < run_time - F.make_interval(days=F.lit(LATE_AFTER_DAYS))


LANE_DAY = ["origin_warehouse", "dest_warehouse", "ship_day"]
_NO_DAY = _dt.date(1000, 1, 1)


def _closed_before(sums: DataFrame) -> _dt.date:
    """No on-time row of a later run can have a ship day before this one."""
    newest = sums.agg(F.max("newest_run")).first()[0]
    return newest.date() - _dt.timedelta(days=LATE_AFTER_DAYS + 1) if newest else _NO_DAY


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*LANE_DAY).agg(*[F.sum(c).alias(c) for c in ("shipments", "delayed", "units", "cents")], F.max("newest_run").alias("newest_run"))


def update_lane_days(spark: SparkSession, bronze_dir: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Daily lane totals of on-time rows, and late rows set aside.

    Below `<out>/<stream>`, `late` holds late rows, `sums` what each batch adds to each lane and day, and `final` the
    totals of days that closed with a batch. A batch that is repeated writes the same folders again.
    """
    stream = bronze.stream_dataset(spark, f"{bronze_dir}/shipments", "shipment_records", max_files_per_trigger)
    cleaned = clean_shipments(stream, now_iso(), keep_audit=True).where(F.col("ship_date").isNotNull())

    def add(batch: DataFrame, batch_id: int) -> None:
        own = f"{out_dir}/{stream_id(batch)}"
        if batch_id == 0:
            snapshots.mark_complete(spark, f"{out_dir}/_streams", new_run_id(), {stream_id(batch): 0})
        before = spark.read.parquet(f"{own}/sums").where(F.col("batch") < batch_id) if batch_id else None
        closed = _closed_before(before) if batch_id else _NO_DAY
        flagged = batch.withColumn("_late", _late_flag()).persist()
        try:
            flagged.where("_late").drop("_late").write.mode("overwrite").parquet(f"{own}/late/batch={batch_id}")
            sums = flagged.where(~F.col("_late")).groupBy(
                "origin_warehouse", "dest_warehouse", F.col("ship_date").cast("date").alias("ship_day")
            ).agg(
                F.count(F.lit(1)).alias("shipments"),
                F.count_if(F.col("status") == "Delayed").alias("delayed"),
                F.sum("quantity_units").alias("units"),
                F.coalesce(F.sum(to_cents(F.col("freight_cost_usd"))), F.lit(0)).alias("cents"),
                F.max(run_stamp_time(F.col("run_stamp"))).alias("newest_run"),
            )
            # runs that arrive out of order can still bring rows of a closed day; these are added when read
            sums.withColumn("open", F.col("ship_day") >= closed).write.mode("overwrite").parquet(f"{own}/sums/batch={batch_id}")
        finally:
            flagged.unpersist()
        upto = spark.read.parquet(f"{own}/sums").where(F.col("batch") <= batch_id)
        closing = upto.where(F.col("open") & (F.col("ship_day") >= closed) & (F.col("ship_day") < _closed_before(upto)))
        _added_up(closing).write.mode("overwrite").parquet(f"{own}/final/batch={batch_id}")

    run_stream(cleaned.writeStream.foreachBatch(add), checkpoint)


def newest_stream(spark: SparkSession, out_dir: str) -> str:
    """Folder of the stream that was started last below `out_dir`."""
    run_id = snapshots.latest_complete_run(spark, f"{out_dir}/_streams")
    return f"{out_dir}/{snapshots.run_rows(spark, f'{out_dir}/_streams', run_id).first()['table']}"


def late_shipments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that came too late for their day's totals."""
    return spark.read.parquet(f"{newest_stream(spark, out_dir)}/late").drop("batch")


def lane_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per (lane, ship day); `final` once no on-time row of a later run can reach the day."""
    own = newest_stream(spark, out_dir)
    sums, final = spark.read.parquet(f"{own}/sums"), spark.read.parquet(f"{own}/final")
    closed = F.lit(_closed_before(sums))
    rest = sums.where((F.col("ship_day") >= closed) | ~F.col("open"))
    totals = _added_up(final.drop("batch").unionByName(rest.drop("batch", "open")))
    return totals.select(*LANE_DAY, "shipments", "delayed", "units", cents_to_amount(F.col("cents")).alias("freight"), (F.col("ship_day") < closed).alias("final"))


STOCK_STATE = [
    "warehouse", "product_code", "snapshot_date", "ingest_seq", "stock_units", "reorder_point",
    "unit_cost_usd", "total_inventory_value", "needs_reorder", "supplier", "category",
]


def _best_stock(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Per (warehouse, product): latest snapshot date, then earliest arrival (an order-free merge)."""
    payload = [c for c in STOCK_STATE if c not in ("warehouse", "product_code")]
    rank = F.struct(F.col("snapshot_date"), -F.col("ingest_seq"))
    best = (lines if stored is None else stored.unionByName(lines)).groupBy("warehouse", "product_code").agg(F.max_by(F.struct(*payload), rank).alias("_r"))
    return best.select("warehouse", "product_code", *[F.col(f"_r.{c}").alias(c) for c in payload])


def update_stock(spark: SparkSession, bronze_dir: str, table_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Upsert each batch of stock lines into the current-stock table keyed by (warehouse, product)."""
    stream = bronze.stream_dataset(spark, f"{bronze_dir}/inventory", "inventory_records", max_files_per_trigger)
    typed = type_inventory(stream).where(F.col("snapshot_date").isNotNull() & F.col("product_code").isNotNull())
    candidates = typed.select(*STOCK_STATE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.merge(table_dir, f"{stream_id(batch)} {batch_id}", batch, ["warehouse", "product_code"], _best_stock)

    run_stream(candidates.writeStream.foreachBatch(merge), checkpoint)


def current_stock(spark: SparkSession, table_dir: str) -> DataFrame:
    return keyed.read(spark, table_dir).select(
        "warehouse", "product_code", F.col("snapshot_date").cast("date").alias("snapshot_date"),
        "stock_units", "reorder_point", "unit_cost_usd", "total_inventory_value", "needs_reorder",
        "supplier", "category",
    )
