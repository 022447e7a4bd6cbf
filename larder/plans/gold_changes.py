"""Gold kept up to date from changed records, without rebuilding it.

A change set lists landed records with a `change`: 1 for a record that was added, -1 for one that was removed.
A correction removes the record as it was and adds it as it is. Every KPI follows from sums, so a removed record
is subtracted where an added one counts:

* shipments change the sums of their supplier, lane and category;
* stock lines are stored by warehouse, product and snapshot date, since only the first arrival of each counts: if it
  is removed, the next one takes its place, and the sums change by the difference;
* products are stored with their number of lines in each warehouse and category, so that the number of distinct
  products changes with the first line and the last.

All of this is worked out from the state before the change set and written down before anything is merged. A job
that stops part-way goes on from there, and a change set that was applied before changes nothing. Merges read and
rewrite only the buckets that hold changed keys; groups without a change keep their rows, load time included.

The tables lie below a folder: `lines` (live stock lines), `products` (lines of each product in each group), `groups`
(the sums of every group) and `changes` (what each change set does to the other three).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import MOST_CENTS, WHOLE, round_half_even
from larder.plans.gold import tables_from_sums
from larder.plans.silver import INVENTORY_KEY, not_self_shipment, type_inventory, type_shipments
from larder.sources import keyed, snapshots
from larder.sources.lake import new_run_id, now_iso

GROUP = ["grouping", "group_1", "group_2"]
PRODUCT = [*GROUP, "product_code"]
TABLES = {"lines": INVENTORY_KEY, "products": PRODUCT, "groups": GROUP}

#: Groupings of shipments and of stock lines, by the columns of their groups.
SHIPPED_BY = {"supplier": ["supplier"], "lane": ["origin_warehouse", "dest_warehouse"], "category": ["category"]}
STOCKED_BY = {"warehouse": ["warehouse"], "category": ["category"]}


def _cents(c: str) -> str:
    return f"try_cast(rint({c} * 100.0D) AS {WHOLE})"


#: What one shipment and one stock line add to the sums of their groups. Amounts too large for exact cents are counted.
SHIPMENT = {
    "ship_rows": "1", "ship_ids": "int(shipment_id IS NOT NULL)", "ship_delivered": "int(status = 'Delivered')", "ship_delayed": "int(status = 'Delayed')",
    "ship_days": "transit_days", "ship_timed": "int(transit_days IS NOT NULL)", "ship_units": "quantity_units",
    "ship_cents": _cents("freight_cost_usd"), "ship_priced": "int(freight_cost_usd IS NOT NULL)",
    "ship_beyond": f"int(freight_cost_usd IS NOT NULL AND {_cents('freight_cost_usd')} IS NULL)",
}
LINE = {
    "line_rows": "1", "line_units": "stock_units", "line_due": "int(needs_reorder)", "line_value": _cents("total_inventory_value"),
    "line_value_beyond": f"int(total_inventory_value IS NOT NULL AND {_cents('total_inventory_value')} IS NULL)",
    "line_cents": _cents("unit_cost_usd"), "line_priced": "int(unit_cost_usd IS NOT NULL)",
    "line_beyond": f"int(unit_cost_usd IS NOT NULL AND {_cents('unit_cost_usd')} IS NULL)",
}
SUMS = [*SHIPMENT, *LINE, "line_products"]
LINE_COLUMNS = [*INVENTORY_KEY, "ingest_seq", "category", "stock_units", "needs_reorder", "total_inventory_value", "unit_cost_usd"]


def _by_group(rows: DataFrame, groupings: Mapping[str, Sequence[str]]) -> DataFrame:
    """Each row once for every grouping, with the columns that name its group."""
    groups = [F.struct(F.lit(name).alias("grouping"), F.col(c[0]).alias("group_1"), (F.col(c[1]) if len(c) > 1 else F.lit("")).alias("group_2")) for name, c in groupings.items()]
    return rows.withColumn("_group", F.explode(F.array(*groups))).select("*", "_group.*").drop("_group")


def _summed(rows: DataFrame, groupings: Mapping[str, Sequence[str]], amounts: Mapping[str, str]) -> DataFrame:
    sums = [F.sum((F.col("change") * F.expr(amount)).cast(WHOLE)).alias(name) for name, amount in amounts.items()]
    return _by_group(rows, groupings).groupBy(*GROUP).agg(*sums)


def counted_line_changes(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Stock lines that stop (-1) or start (1) to count when `lines` change; equal ones are left out.

    Of each warehouse, product and snapshot date (nulls equal), the live line that arrived first counts.
    """
    row = F.struct(*LINE_COLUMNS)
    events = lines.select(*LINE_COLUMNS, "change")
    events = events if stored is None else events.unionByName(stored.withColumn("change", F.lit(0)))
    pick = lambda change: F.any_value(F.when(F.col("change") == change, row), ignoreNulls=True)
    records = events.groupBy(*INVENTORY_KEY, "ingest_seq").agg(pick(0).alias("was"), pick(1).alias("added"), F.bool_or(F.col("change") == -1).alias("gone"))
    live = records.withColumn("now", F.coalesce("added", F.when(~F.col("gone"), F.col("was"))))
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("ingest_seq")))
    counted = live.groupBy(*INVENTORY_KEY).agg(first("was").alias("was"), first("now").alias("now")).where(~F.col("was").eqNullSafe(F.col("now")))
    both = F.array(F.struct(F.lit(-1).alias("change"), F.col("was").alias("line")), F.struct(F.lit(1).alias("change"), F.col("now").alias("line")))
    return counted.select(F.inline(both)).where("line IS NOT NULL").select("change", "line.*")


def _product_changes(counted: DataFrame) -> DataFrame:
    """How the number of lines of each product changes in each group."""
    known = _by_group(counted.where("product_code IS NOT NULL"), STOCKED_BY)
    return known.groupBy(*PRODUCT).agg(F.sum("change").alias("n")).where("n != 0")


def _distinct_changes(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """How the number of distinct products changes in each group."""
    had = F.lit(0) if stored is None else F.coalesce("had", F.lit(0))
    rows = changes if stored is None else changes.join(stored.withColumnRenamed("n", "had"), PRODUCT, "left")
    step = ((had + F.col("n")) > 0).cast("int") - (had > 0).cast("int")
    return rows.groupBy(*GROUP).agg(F.sum(step).cast(WHOLE).alias("line_products"))


def _work_out(folder: str, name: str, shipments: DataFrame, inventory: DataFrame) -> str:
    """Write down what a change set does to every table; returns the id under which that is stored."""
    spark, run_id = shipments.sparkSession, f"{name}-{new_run_id()}"

    def store(table: str, rows: DataFrame) -> DataFrame:
        counts[table] = snapshots.write_table(rows, f"{folder}/changes", run_id, table)
        return snapshots.read_table(spark, f"{folder}/changes", run_id, table)

    counts: dict[str, int] = {}
    lines = store("lines", type_inventory(inventory, keep=["change"]).select(*LINE_COLUMNS, "change"))
    counted = store("counted", counted_line_changes(keyed.stored_beside(f"{folder}/lines", lines, INVENTORY_KEY), lines))
    products = store("products", _product_changes(counted))
    parts = [
        _summed(type_shipments(shipments, keep=["change"]).where(not_self_shipment()), SHIPPED_BY, SHIPMENT),
        _summed(counted, STOCKED_BY, LINE),
        _distinct_changes(keyed.stored_beside(f"{folder}/products", products, PRODUCT), products),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    groups = together.groupBy(*GROUP).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(WHOLE).alias(c) for c in SUMS])
    changed = reduce(Column.__or__, [F.col(c) != 0 for c in SUMS])
    store("groups", groups.where(changed).withColumn("loaded_at", F.lit(now_iso())))
    snapshots.mark_complete(spark, f"{folder}/changes", run_id, counts)
    return run_id


def _merge_lines(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    added = changes.where("change = 1").drop("change")
    if stored is None:
        return added
    return stored.join(changes.where("change = -1").select("ingest_seq"), "ingest_seq", "left_anti").unionByName(added)


def _merge_products(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    rows = changes if stored is None else stored.unionByName(changes)
    return rows.groupBy(*PRODUCT).agg(F.sum("n").alias("n")).where("n != 0")


def _merge_groups(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    rows = changes if stored is None else stored.unionByName(changes)
    sums = rows.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in SUMS], F.max("loaded_at").alias("loaded_at"))
    return sums.where("ship_rows != 0 OR line_rows != 0")


MERGES = {"lines": _merge_lines, "products": _merge_products, "groups": _merge_groups}


def apply_changes(folder: str, name: str, shipments: DataFrame, inventory: DataFrame) -> None:
    """Bring the tables below `folder` up to date with one change set.

    Both tables hold landed records with a column `change` (1 added, -1 removed); `ingest_seq` tells which record is
    meant, and a removed record has the values that it was added with. `name` is a name of the change set's own, fit
    for a folder. One job at a time may apply changes.
    """
    spark = shipments.sparkSession
    done = snapshots.manifests(spark, f"{folder}/changes").where(F.regexp_replace("run_id", "-[^-]*$", "") == name)
    row = done.agg(F.min("run_id")).first()
    run_id = row[0] or _work_out(folder, name, shipments, inventory)
    for table, key in TABLES.items():
        keyed.merge(f"{folder}/{table}", name, snapshots.read_table(spark, f"{folder}/changes", run_id, table), key, MERGES[table])


def _exact(total: str, n: str, beyond: str) -> Column:
    """A total in cents; null without amounts, or if it is too large for exact sums."""
    fits = (F.col(beyond) == 0) & (F.abs(F.col(total)) < MOST_CENTS)
    return F.when((F.col(n) > 0) & fits, F.col(total))


def current_gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four Gold tables as of the last change set; `gold_loaded_at` tells when a row last changed."""
    groups = keyed.read(spark, f"{folder}/groups")
    named = lambda grouping, column="group_1": F.when(F.col("grouping") == grouping, F.col(column))
    count = lambda c: F.col(c).try_cast("long")
    mean = lambda total, n: round_half_even(F.try_divide(F.col(total).cast("double"), F.col(n).cast("double")), 1)
    ships = groups.where("ship_rows != 0").select(
        "loaded_at", named("supplier").alias("supplier"), named("lane").alias("origin_warehouse"), named("lane", "group_2").alias("dest_warehouse"),
        named("category").alias("category"), count("ship_ids").alias("_shipments"), count("ship_delivered").alias("_delivered"),
        count("ship_delayed").alias("_delayed"), mean("ship_days", "ship_timed").alias("_days"),
        _exact("ship_cents", "ship_priced", "ship_beyond").alias("_cents"), count("ship_priced").alias("_priced"), count("ship_units").alias("_units"),
    )
    stock = groups.where("line_rows != 0").select(
        "loaded_at", named("warehouse").alias("warehouse"), named("category").alias("category"), count("line_products").alias("_skus"),
        count("line_units").alias("_stock"), _exact("line_value", "line_rows", "line_value_beyond").alias("_value"), count("line_due").alias("_due"),
        mean("line_units", "line_rows").alias("_per_line"), _exact("line_cents", "line_priced", "line_beyond").alias("_cents"), count("line_priced").alias("_priced"),
    )
    return {name: table.drop("loaded_at") for name, table in tables_from_sums(ships, stock, F.col("loaded_at"), per=["loaded_at"]).items()}
