"""Reports over time: shifts of suppliers, repeated assortments, and demand of the next run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.silver import clean_shipments
from larder.sources import keyed, lookups, records
from larder.sources.lake import lake_root, new_run_id, now_iso, settled

#: Rows that each side of a shift needs.
LEAST_ROWS = 20
#: Splits whose explained shares differ by no more than this count as equal.
TIE = 1e-9


def shifts(shipments: DataFrame) -> DataFrame:
    """The day that splits each supplier's delayed share and freight cost into the most different two parts.

    `explained` is the share of the squared deviations from the overall mean that vanishes when each part has its own
    mean. Rows are reduced to sums per day first, so a supplier's windows hold days, not shipments.
    """
    delayed = F.struct(F.lit("delayed").alias("measure"), (F.col("status") == "Delayed").cast("double").alias("value"))
    freight = F.struct(F.lit("freight_cost_usd").alias("measure"), F.col("freight_cost_usd").alias("value"))
    values = shipments.where("ship_date IS NOT NULL").select("supplier", F.col("ship_date").cast("date").alias("day"), F.inline(F.array(delayed, freight)))
    daily = values.where("value IS NOT NULL").groupBy("supplier", "measure", "day").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"), F.var_pop("value").alias("spread"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    group = Window.partitionBy("supplier", "measure")
    before = group.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = group.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    split = daily.withColumns({
        "rows_before": F.sum("n").over(before), "rows_after": F.sum("n").over(after),
        "mean_before": F.sum("total").over(before) / F.sum("n").over(before), "mean_after": F.sum("total").over(after) / F.sum("n").over(after),
        "mean": F.sum("total").over(group) / F.sum("n").over(group), "varies": F.min("low").over(group) < F.max("high").over(group),
    })
    deviations = F.sum(F.col("n") * (F.col("spread") + F.pow(F.col("total") / F.col("n") - F.col("mean"), 2))).over(group)
    between = F.expr("rows_before * rows_after / (rows_before + rows_after) * pow(mean_before - mean_after, 2)")
    scored = split.withColumn("deviations", deviations).where("varies").where(F.least("rows_before", "rows_after") >= LEAST_ROWS).where("rows_before IS NOT NULL")
    scored = scored.withColumn("explained", F.least(between / F.col("deviations"), F.lit(1.0)))
    best = scored.withColumn("top", F.max("explained").over(group)).where(F.col("explained") >= F.col("top") - TIE)
    row = F.struct(F.col("day").alias("shift_date"), "rows_before", "rows_after", "mean_before", "mean_after", "explained")
    return best.groupBy("supplier", "measure").agg(F.min_by(row, "day").alias("row")).select("supplier", "measure", "row.*")


#: Binary logarithm of the hashes in a summary: estimates are within 2% of a union in all but one of a million cases.
SUMMARY_SIZE = 16


def summarize_runs(shipments: DataFrame, table_dir: str) -> None:
    """Add a theta sketch of the shipped products of every run that has none yet; `shipments` has `run_stamp`."""
    spark = shipments.sparkSession
    known = keyed.read(spark, table_dir, spark.createDataFrame([], "run_stamp string, products binary")).select("run_stamp")
    new = shipments.where("product_code IS NOT NULL").join(F.broadcast(known), "run_stamp", "left_anti")
    sketches = new.groupBy("run_stamp").agg(F.theta_sketch_agg("product_code", SUMMARY_SIZE).alias("products"))
    keyed.merge(table_dir, new_run_id(), sketches, ["run_stamp"], lambda stored, rows: rows if stored is None else stored.unionByName(rows))


def assortment_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated distinct products of every two runs, of both and of either; reads one summary a run."""

    def runs(side: str) -> DataFrame:
        return summaries.select(F.col("run_stamp").alias(f"{side}_run"), F.col("products").alias(side))

    def size(sketch: Column | str, name: str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double").alias(name)

    pairs = runs("earlier").join(runs("later"), F.col("earlier_run") < F.col("later_run"))
    return pairs.select(
        "earlier_run", "later_run", size("earlier", "products_earlier"), size("later", "products_later"),
        size(F.theta_intersection("earlier", "later"), "products_both"), size(F.theta_union("earlier", "later", SUMMARY_SIZE), "products_either"),
    )


#: Most units that a shipment plausibly has; others count as none.
MOST_UNITS = 10_000
#: How many runs a forecast may look back, and how many of the last runs it is tried on.
LOOK_BACKS = (1, 2, 3, 4, 6, 9, 13, 26)
TRIALS = 4


def _middle(units: Column) -> Column:
    """Median of an array of numbers."""
    ordered, half = F.array_sort(units), F.floor((F.size(units) - 1) / 2).cast("int")
    return (F.get(ordered, half) + F.get(ordered, F.size(units) - 1 - half)) / 2


def _mean(units: Column) -> Column:
    return F.aggregate(units, F.lit(0.0), lambda a, b: a + b) / F.size(units)


def forecast(shipments: DataFrame) -> DataFrame:
    """Units that each site will ship per category in the newest run, from the runs before it.

    A forecast is the mean or median of a pair's last runs, counting runs without the pair as 0. Which of the two, and how many
    runs, is what would have been best for the runs before the newest. `shipments` has `run_stamp`.
    """
    runs = sorted(r[0] for r in shipments.select("run_stamp").distinct().collect())
    past = len(runs) - 1
    units = F.when(F.col("quantity_units").between(0, MOST_UNITS), F.col("quantity_units")).otherwise(0)
    rows = shipments.where(F.col("run_stamp") < (runs[-1] if runs else ""))
    sums = rows.groupBy("origin_warehouse", "category", "run_stamp").agg(F.sum(units).alias("units"))
    by_run = sums.groupBy("origin_warehouse", "category").agg(F.map_from_entries(F.collect_list(F.struct("run_stamp", "units"))).alias("units"))
    series = F.transform(F.array(*[F.lit(r) for r in runs[:-1]]), lambda run: F.coalesce(F.get(F.array(F.try_element_at("units", run)), F.lit(0)), F.lit(0)).cast("double"))
    pairs = by_run.select("origin_warehouse", "category", series.alias("units")) if past > 0 else by_run.selectExpr("origin_warehouse", "category", "array(0D) AS units")
    pairs = settled(pairs)

    ways = {(how, back): (lambda upto, how=how, back=back: how(F.slice("units", max(upto - back, 0) + 1, min(back, upto)))) for how in (_mean, _middle) for back in LOOK_BACKS}
    trials = range(max(past - TRIALS, 1), past)
    chosen = next(iter(ways.values()))
    if trials:
        errors = pairs.agg(*[F.sum(sum((F.abs(way(t) - F.get("units", F.lit(t))) for t in trials), F.lit(0.0))) for way in ways.values()]).first()
        chosen = min(zip(errors, range(len(ways)), ways.values()), key=lambda e: e[:2])[2]
    return pairs.select("origin_warehouse", "category", F.get("units", F.lit(max(past - 1, 0))).cast("long").alias("previous_units"), chosen(max(past, 1)).alias("forecast_units"))


# --- jobs over a landed table folder -------------------------------------------------------------

def _shipments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_shipments(records.shipment_records(spark, sf_dir), now_iso(), keep_audit=True)


def supplier_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shifts(_shipments(spark, sf_dir))


def approx_assortment_overlap(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    table = f"{lake_root(spark, lake)}/run_products"
    summarize_runs(_shipments(spark, sf_dir), table)
    return assortment_overlap(keyed.read(spark, table))


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    return forecast(_shipments(spark, sf_dir))


def shipment_lookups(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    """Store clean shipments for look-ups by product and by origin, and report what each look-up costs."""
    table = f"{lake_root(spark, lake)}/shipment_lookups"
    lookups.store(clean_shipments(records.shipment_records(spark, sf_dir), now_iso()), ["origin_warehouse", "product_code"], table)
    return lookups.costs(spark, table)
