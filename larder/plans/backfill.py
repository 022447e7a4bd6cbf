"""Silver and Gold for every landed run, as if each had been refreshed on its day.

All missing runs are built together: the plans keep runs apart by one more grouping column, so every record
is read once however many runs there are. Each run then gets snapshot folders of its own, under a run id that
begins with its run stamp, and counts as complete once its Gold manifest is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import gold
from larder.plans.pipeline import SILVER_TABLES, SOURCE_TABLE
from larder.plans.silver import clean_inventory, clean_products, clean_shipments
from larder.sources import records, snapshots
from larder.sources.lake import lake_root, new_run_id, now_iso

#: Between the run stamp and the rest of a backfilled run's id.
MARK = "-"
RUN = ["run_stamp"]


def backfilled(spark: SparkSession, lake: str) -> DataFrame:
    """(run_stamp, table_name, rows) of the seven tables of every backfilled run."""
    own = F.col("run_id").contains(MARK)
    kpis = snapshots.manifests(spark, f"{lake}/gold").where(own).withColumnRenamed("table", "table_name")
    cleaned = snapshots.manifests(spark, f"{lake}/silver").where(own).join(kpis.select("run_id").distinct(), "run_id", "left_semi")
    named = cleaned.select("run_id", F.concat("table", F.lit("_silver")).alias("table_name"), "rows")
    return kpis.unionByName(named).select(F.substring_index("run_id", MARK, 1).alias("run_stamp"), "table_name", "rows")


def backfill(spark: SparkSession, landed: dict[str, DataFrame], lake: str) -> None:
    """Write the snapshots of all runs in `landed` (raw records by Silver table) that are not complete yet."""
    done = backfilled(spark, lake).select("run_stamp")
    stamps = reduce(DataFrame.union, [rows.select("run_stamp") for rows in landed.values()]).distinct().join(done, "run_stamp", "left_anti")
    attempt, loaded_at = new_run_id(), now_iso()
    run_ids = {r[0]: f"{r[0]}{MARK}{attempt}" for r in stamps.collect()}
    if not run_ids:
        return
    staged = f"{lake}/_backfill/{attempt}"
    new = {name: rows.where(F.col("run_stamp").isin(list(run_ids))) for name, rows in landed.items()}
    silver = {
        "products": clean_products(new["products"], loaded_at, RUN),
        "shipments": clean_shipments(new["shipments"], loaded_at, keep_audit=True).drop("ingest_seq"),
        "inventory": clean_inventory(new["inventory"], loaded_at, per=RUN),
    }
    rows = {name: snapshots.write_runs(silver[name], staged, f"{lake}/silver", name, run_ids) for name in SILVER_TABLES}
    stored = {name: _stored(spark, lake, name, attempt, silver[name]) for name in ("shipments", "inventory")}
    kpis = gold.build_gold(stored["shipments"], stored["inventory"], loaded_at, RUN)
    kpi_rows = {name: snapshots.write_runs(table, staged, f"{lake}/gold", name, run_ids) for name, table in kpis.items()}
    snapshots.mark_runs_complete(spark, f"{staged}/silver", f"{lake}/silver", rows)
    snapshots.mark_runs_complete(spark, f"{staged}/gold", f"{lake}/gold", kpi_rows)


def _stored(spark: SparkSession, lake: str, name: str, attempt: str, like: DataFrame) -> DataFrame:
    """One Silver table of all runs of this attempt, with the run stamp that its folders name."""
    rows = spark.read.schema(like.drop("run_stamp").schema).parquet(f"{lake}/silver/*{MARK}{attempt}/{name}")
    return rows.withColumn("run_stamp", F.regexp_extract(F.col("_metadata.file_path"), f"/([^/]*){MARK}{attempt}/", 1))


def run_backfill(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    """Backfill every run of the landed records; a row for each run and table."""
    lake = lake_root(spark, lake)
    backfill(spark, {name: records.read_table(spark, sf_dir, source) for name, source in SOURCE_TABLE.items()}, lake)
    return backfilled(spark, lake)
