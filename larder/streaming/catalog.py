"""The current product catalog, kept up to date while API pages land.

Two keyed tables make the state. `sightings` has a row for each product and page, so a page that is delivered again
replaces its own rows. `catalog` has a row for each product: the values of its newest sighting, and totals over all.
Neither depends on the order of pages, and both can be written again without harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import flatten_tags
from larder.operators.dedup import keep_last
from larder.plans.silver import clean_product_attributes
from larder.sources import keyed, pages, snapshots
from larder.sources.lake import new_run_id
from larder.streaming.jobs import run_stream, stream_id

KEY = ["code"]
TOTALS = ["first_fetched_at", "last_fetched_at", "sightings"]
VALUES = [*pages.PRODUCT_TEXT_FIELDS, *pages.TAG_FIELDS]


def _once_per_page(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    return changes if stored is None else stored.unionByName(changes).distinct()


def _newest(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    rows = changes if stored is None else stored.unionByName(changes)
    totals = [F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"), F.max("sightings").alias("sightings")]
    newest = rows.groupBy(*KEY).agg(F.max_by(F.struct("seen", *VALUES), "seen").alias("row"), *totals)
    return newest.select(*KEY, "row.*", *TOTALS)


def update_catalog(spark: SparkSession, table_dir: str, checkpoint: str, max_files_per_trigger: int = 1000) -> None:
    """Take the pages that landed since the last run into the catalog below `table_dir`.

    `<table_dir>/unusable` gets a count of unusable pages for each batch.
    """
    stream = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)).table(pages.FEED)

    def merge(batch: DataFrame, batch_id: int) -> None:
        name, run_id = f"{stream_id(batch)} {batch_id}", new_run_id()
        status = pages.page_status(batch)
        found = pages.product_rows(pages.product_elements(status, ["fetched_at"]), ["fetched_at"])
        seen = F.struct("fetched_at", "page_id", "position").alias("seen")
        found = found.select(*KEY, *VALUES, seen).persist()
        try:
            per_page = found.groupBy(*KEY, "seen.page_id", "seen.fetched_at").count()
            keyed.merge(f"{table_dir}/sightings", name, per_page, KEY, _once_per_page)
            held = keyed.stored_beside(f"{table_dir}/sightings", found, KEY)
            if held is not None:
                totals = held.groupBy(*KEY).agg(F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"), F.sum("count").alias("sightings"))
                changes = keep_last(found, KEY, "seen").join(totals, KEY)
                keyed.merge(f"{table_dir}/catalog", name, changes, KEY, _newest)
        finally:
            found.unpersist()
        unusable = status.agg(F.count("page_problem").alias("pages"))
        snapshots.mark_complete(spark, f"{table_dir}/unusable", run_id, {name: unusable.first()[0]})

    run_stream(stream.writeStream.foreachBatch(merge), checkpoint)


def current_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """One cleaned row for each product, with its newest values and how often it was seen."""
    rows = keyed.read(spark, f"{table_dir}/catalog")
    tags = [flatten_tags(F.to_json(c)).alias(c) for c in pages.TAG_FIELDS]
    return rows.select(F.col("code").alias("product_code"), *clean_product_attributes(rows), *tags, *TOTALS)
