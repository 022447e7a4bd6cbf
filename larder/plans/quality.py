"""Source-quality reports over landed records: quarantine, invalid values, name variants, runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import is_bad_datetime
from larder.functions.numbers import is_number_text, round_half_even
from larder.functions.text import strip_casefold
from larder.plans.silver import VALID_STATUSES
from larder.sources import records, snapshots
from larder.sources.lake import lake_root, new_run_id

QUARANTINE_REASONS = (
    "null_id", "unknown_status", "bad_ship_date", "bad_expected_delivery", "bad_quantity",
    "bad_weight", "bad_freight", "non_positive_freight", "negative_transit", "self_shipment",
)


def _bad_number(c: Column) -> Column:
    return c.isNotNull() & ~F.coalesce(is_number_text(c), F.lit(False))


def quarantine(shipment_records: DataFrame) -> DataFrame:
    """Every landed shipment row with at least one data problem: raw values plus sorted reasons."""
    raw = shipment_records
    freight, transit, self_ship = _typed_exprs()
    with_typed = raw.select("*", freight.alias("_freight"), transit.alias("_transit"), self_ship.alias("_self"))
    checks = {
        "null_id": F.col("shipment_id").isNull(),
        "unknown_status": ~F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False)),
        "bad_ship_date": is_bad_datetime(F.col("ship_date")),
        "bad_expected_delivery": is_bad_datetime(F.col("expected_delivery")),
        "bad_quantity": _bad_number(F.col("quantity_units")),
        "bad_weight": _bad_number(F.col("unit_weight_kg")),
        "bad_freight": _bad_number(F.col("freight_cost_usd")),
        "non_positive_freight": F.coalesce(F.col("_freight") <= 0, F.lit(False)),
        "negative_transit": F.coalesce(F.col("_transit") < 0, F.lit(False)),
        "self_shipment": F.col("_self"),
    }
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])))
    flagged = with_typed.select(*raw.columns, reasons.alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def _typed_exprs() -> list[Column]:
    from larder.functions.dates import floor_days_between, parse_local_datetime
    from larder.functions.numbers import parse_money

    ship = parse_local_datetime(F.col("ship_date"))
    expected = parse_local_datetime(F.col("expected_delivery"))
    origin = F.coalesce(F.col("origin_warehouse"), F.lit("Unknown"))
    dest = F.coalesce(F.col("dest_warehouse"), F.lit("Unknown"))
    return [parse_money(F.col("freight_cost_usd")), floor_days_between(ship, expected), origin == dest]


# Columns checked per landed table: (table, column, rule).
CHECKED_COLUMNS = (
    ("shipment_records", "quantity_units", "number"),
    ("shipment_records", "unit_weight_kg", "number"),
    ("shipment_records", "freight_cost_usd", "number"),
    ("shipment_records", "ship_date", "datetime"),
    ("shipment_records", "expected_delivery", "datetime"),
    ("shipment_records", "status", "status"),
    ("inventory_records", "stock_units", "number"),
    ("inventory_records", "reorder_point", "number"),
    ("inventory_records", "unit_cost_usd", "number"),
    ("inventory_records", "snapshot_date", "datetime"),
)


def _invalid(col: str, rule: str) -> Column:
    c = F.col(col)
    if rule == "number":
        return _bad_number(c)
    if rule == "datetime":
        return is_bad_datetime(c)
    return c.isNotNull() & ~c.isin(*VALID_STATUSES)


def invalid_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and unparsable values per checked column: one aggregation pass per table, then unpivoted."""
    parts = []
    for table, df in tables.items():
        checked = [(col, rule) for t, col, rule in CHECKED_COLUMNS if t == table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for col, rule in checked:
            aggs.append(F.count_if(F.col(col).isNull()).alias(f"{col}__null"))
            aggs.append(F.count_if(_invalid(col, rule)).alias(f"{col}__bad"))
        totals = df.agg(*aggs)
        parts.append(totals.select(F.inline(F.array(*[
            F.struct(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col("rows").alias("rows"),
                F.col(f"{col}__null").alias("null_values"), F.col(f"{col}__bad").alias("invalid_values"),
            )
            for col, _ in checked
        ]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("invalid_share", round_half_even(F.try_divide(F.col("invalid_values"), F.col("rows")), 4))


def name_variants(shipment_records: DataFrame, inventory_records: DataFrame) -> DataFrame:
    """Supplier names that differ only by case or surrounding space.

    Raw names are counted first, so case folding runs once per distinct raw name.
    """
    raw = shipment_records.select("supplier").unionAll(inventory_records.select("supplier"))
    per_raw = raw.where(F.col("supplier").isNotNull()).groupBy("supplier").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_raw.withColumn("supplier_key", strip_casefold(F.col("supplier")))
    groups = keyed.groupBy("supplier_key").agg(
        F.array_sort(F.collect_list("supplier")).alias("variants"),
        F.sum("n").alias("rows"),
    )
    return groups.where(F.size("variants") >= 2).select("supplier_key", "variants", "rows")


def latest_runs(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest run stamp per landed dataset, its record count and the number of earlier runs."""
    parts = []
    for dataset, df in tables.items():
        per_run = df.groupBy("run_stamp").agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_run.agg(
            F.lit(dataset).alias("dataset"),
            F.max("run_stamp").alias("latest_run_stamp"),
            F.max_by("n", "run_stamp").alias("records"),
            (F.count_distinct("run_stamp") - 1).alias("earlier_runs"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs over a landed table folder -------------------------------------------------------------

def shipment_quarantine(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    """Write quarantined rows with their raw values and reasons; return (ingest_seq, run_stamp, reasons)."""
    lake = lake_root(spark, lake)
    run_id = new_run_id()
    rows = snapshots.write_table(quarantine(records.shipment_records(spark, sf_dir)), f"{lake}/quarantine", run_id, "shipments")
    snapshots.mark_complete(spark, f"{lake}/quarantine", run_id, {"shipments": rows})
    table = snapshots.read_table(spark, f"{lake}/quarantine", run_id, "shipments")
    return table.select("ingest_seq", "run_stamp", "reasons")


def invalid_value_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return invalid_values({
        "shipment_records": records.shipment_records(spark, sf_dir),
        "inventory_records": records.inventory_records(spark, sf_dir),
    })


def supplier_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    return name_variants(records.shipment_records(spark, sf_dir), records.inventory_records(spark, sf_dir))


def latest_run_per_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_runs({
        "products": records.product_records(spark, sf_dir),
        "shipments": records.shipment_records(spark, sf_dir),
        "inventory": records.inventory_records(spark, sf_dir),
    })


# --- reference SQL (DuckDB) used by the tests to cross-check the plans above -------------------
LATEST_RUN_PER_DATASET_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, max(run_stamp) AS latest_run_stamp,
       CAST(count(*) FILTER (WHERE run_stamp = (SELECT max(run_stamp) FROM {table})) AS BIGINT) AS records,
       CAST(count(DISTINCT run_stamp) - 1 AS BIGINT) AS earlier_runs
FROM {table}"""
    for dataset, table in (("products", "product_records"), ("shipments", "shipment_records"), ("inventory", "inventory_records"))
)
