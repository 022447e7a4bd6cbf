"""The landed records behind every Gold row, stored with the Gold snapshot that they explain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.gold import build_gold
from larder.plans.pipeline import KPI_COLUMNS
from larder.plans.silver import clean_inventory, clean_shipments
from larder.sources import records, snapshots
from larder.sources.lake import lake_root, new_run_id, now_iso

SOURCE_ROWS = "source_rows"
#: Key columns of the Gold tables that each kind of landed record adds to.
SHIPMENT_GROUPS = {"supplier_performance": ["supplier"], "route_analysis": ["origin_warehouse", "dest_warehouse"], "category_summary": ["category"]}
INVENTORY_GROUPS = {"warehouse_inventory_health": ["warehouse"], "category_summary": ["category"]}
_ORDER = ["gold_table", "group_1", "group_2", "source_table", "ingest_seq"]


def source_links(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row for each Gold table and cleaned row that one of its rows counts; both inputs have `ingest_seq`."""

    def links(rows: DataFrame, table: str, groups: dict[str, list[str]]) -> DataFrame:
        keys = [F.struct(F.lit(name).alias("gold_table"), F.col(by[0]).alias("group_1"), (F.col(by[1]) if by[1:] else F.lit("")).alias("group_2")) for name, by in groups.items()]
        return rows.select(F.inline(F.array(*keys)), F.lit(table).alias("source_table"), "ingest_seq")

    return links(shipments, "shipment_records", SHIPMENT_GROUPS).union(links(inventory, "inventory_records", INVENTORY_GROUPS))


def gold_with_sources(spark: SparkSession, sf_dir: str, gold_dir: str) -> str:
    """Write a Gold run with the table `source_rows` beside its four tables; returns the run id.

    Links are stored in the order of their groups, so that those of one Gold row lie in few files.
    """
    run_id, loaded_at = new_run_id(), now_iso()
    shipments = clean_shipments(records.shipment_records(spark, sf_dir), loaded_at, keep_audit=True)
    inventory = clean_inventory(records.inventory_records(spark, sf_dir), loaded_at, [*KPI_COLUMNS, "ingest_seq"])
    tables = build_gold(shipments, inventory, loaded_at)
    tables[SOURCE_ROWS] = source_links(shipments, inventory).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    snapshots.mark_complete(spark, gold_dir, run_id, {name: snapshots.write_table(df, gold_dir, run_id, name) for name, df in tables.items()})
    return run_id


def records_behind(spark: SparkSession, gold_dir: str, gold_table: str, group_1: str, group_2: str = "") -> DataFrame:
    """`source_table` and `ingest_seq` of the records behind one row of the newest Gold run that has links."""
    run_id = snapshots.latest_complete_run(spark, gold_dir, [SOURCE_ROWS])
    wanted = {"gold_table": gold_table, "group_1": group_1, "group_2": group_2}
    same = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in wanted.items()])
    return snapshots.read_table(spark, gold_dir, run_id, SOURCE_ROWS).where(same).select("source_table", "ingest_seq")


def gold_source_rows(spark: SparkSession, sf_dir: str, lake: str | None = None) -> DataFrame:
    """Build Gold with its links and return all links."""
    gold_dir = f"{lake_root(spark, lake)}/gold"
    return snapshots.read_table(spark, gold_dir, gold_with_sources(spark, sf_dir, gold_dir), SOURCE_ROWS)
