"""Gold kept from changes against Gold built anew from the records that exist."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.plans import gold, gold_changes
from larder.plans.gold_changes import apply_changes, current_gold
from larder.plans.silver import clean_inventory, clean_shipments
from larder.sources import records


def rows(tables, loaded=False):
    return {name: sorted(map(repr, (table if loaded else table.drop("gold_loaded_at")).collect())) for name, table in tables.items()}


def rebuilt(shipments, inventory):
    return rows(gold.build_gold(clean_shipments(shipments, ""), clean_inventory(inventory, ""), ""))


def signed(df, change):
    return df.withColumn("change", F.lit(change))


def test_changes_equal_a_rebuild(spark, tmp_path, odd_dir, monkeypatch):
    state = str(tmp_path / "state")
    ships, lines = (records.read_table(spark, odd_dir, t) for t in ("shipment_records", "inventory_records"))
    late = F.col("ingest_seq") % 5 == 3
    apply_changes(state, "first", signed(ships.where(~late), 1), signed(lines.where(~late), 1))
    assert rows(current_gold(spark, state)) == rebuilt(ships.where(~late), lines.where(~late))

    # late records, corrections that also move a record to another group, and deletions of counted lines
    hit, gone = F.col("ingest_seq") % 7 == 1, F.col("ingest_seq") % 4 == 2
    fix = lambda df, column: df.where(~late & hit & ~gone).withColumn(column, F.lit("Elsewhere")).withColumn("category", F.lit("Moved"))
    change = lambda df, column: signed(df.where(late), 1).union(signed(df.where(~late & hit & ~gone), -1)).union(signed(fix(df, column), 1)).union(signed(df.where(~late & gone), -1))
    args = "second", change(ships, "supplier"), change(lines, "warehouse")
    merge, calls = gold_changes.keyed.merge, []

    def stopping(*a):
        calls.append(a)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge(*a)

    monkeypatch.setattr(gold_changes.keyed, "merge", stopping)
    with pytest.raises(RuntimeError):
        apply_changes(state, *args)
    apply_changes(state, *args)
    now = lambda df, column: df.where(late | (~hit & ~gone)).union(fix(df, column))
    after = rows(current_gold(spark, state), loaded=True)
    assert rows(current_gold(spark, state)) == rebuilt(now(ships, "supplier"), now(lines, "warehouse"))
    apply_changes(state, *args)
    assert rows(current_gold(spark, state), loaded=True) == after


def test_only_changed_groups_are_loaded_again(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    ships, lines = (records.read_table(spark, sf0001, t) for t in ("shipment_records", "inventory_records"))
    apply_changes(state, "all", signed(ships, 1), signed(lines, 1))
    before = {r.supplier: r.gold_loaded_at for r in current_gold(spark, state)["supplier_performance"].collect()}
    one = clean_shipments(ships, "", keep_audit=True).orderBy("ingest_seq").first()
    apply_changes(state, "one", signed(ships.where(F.col("ingest_seq") == one.ingest_seq), -1), signed(lines.limit(0), 1))
    after = {r.supplier: r.gold_loaded_at for r in current_gold(spark, state)["supplier_performance"].collect()}
    assert {s for s in before if before[s] != after.get(s)} == {one.supplier}


def test_absurd_amounts_cost_only_their_own_totals(spark, sf0001, tmp_path):
    ships, lines = (records.read_table(spark, sf0001, t) for t in ("shipment_records", "inventory_records"))
    names = [r[0] for r in ships.where("supplier IS NOT NULL").select("supplier").distinct().orderBy("supplier").limit(3).collect()]
    plain = {r.supplier: r for r in gold.supplier_performance_table(clean_shipments(ships, ""), "").collect()}
    huge = ships.where("origin_warehouse != dest_warehouse").limit(3).withColumn("supplier", F.lit(names[0])).withColumn("quantity_units", F.lit("5e18"))
    dear = ships.where("origin_warehouse != dest_warehouse").limit(1).withColumn("supplier", F.lit(names[1])).withColumn("freight_cost_usd", F.lit("1e40"))
    odd = ships.union(huge).union(dear)
    apply_changes(str(tmp_path), "all", signed(odd, 1), signed(lines, 1))
    for table in (gold.build_gold(clean_shipments(odd, ""), clean_inventory(lines, ""), "")["supplier_performance"], current_gold(spark, str(tmp_path))["supplier_performance"]):
        found = {r.supplier: r for r in table.collect()}
        assert found[names[0]].total_units_shipped is None and found[names[1]].total_freight_cost is None
        assert found[names[1]].avg_freight_cost_usd is None and found[names[1]].total_units_shipped is not None
        assert all(found[s][:-1] == plain[s][:-1] for s in plain if s not in names[:2])
