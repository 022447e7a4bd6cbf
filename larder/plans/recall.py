"""Where goods of a product may have gone from a site, through any number of onward shipments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.silver import UNKNOWN, clean_shipments
from larder.sources import records
from larder.sources.lake import now_iso, settled

PAIR = ["product_code", "source_warehouse", "reached_warehouse"]
#: Shipments from which a product is followed in rounds over all machines.
BUSY = 20_000
#: Shipments, of many products, that are followed together in one task.
BLOCK = 50_000
#: Source sites that are followed at once.
SOURCES = 256
#: Before and after all times.
EARLY, LATE = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _arrivals(a: np.ndarray, b: np.ndarray, left: np.ndarray, arrived: np.ndarray, sources: np.ndarray, sites: int) -> np.ndarray:
    """Earliest arrival at each site from each source, by shipments a to b of one product in order of leaving."""
    at = np.full((sites, len(sources)), LATE)
    at[sources, np.arange(len(sources))] = EARLY
    first = np.flatnonzero(np.append(True, left[1:] != left[:-1]))
    instant = np.logical_or.reduceat(arrived == left, first)
    legs = list(zip(a.tolist(), b.tolist(), left.tolist(), arrived.tolist(), strict=True))
    for start, end, again in zip(first.tolist(), [*first[1:].tolist(), len(legs)], instant.tolist(), strict=True):
        # goods that arrive as they leave can go on with any shipment of the same moment
        again = again and end - start > 1
        while True:
            changed = False
            for x, y, leaves, arrives in legs[start:end]:
                time = np.where(at[x] <= leaves, arrives, LATE)
                changed = changed or again and bool((time < at[y]).any())
                np.minimum(at[y], time, out=at[y])
            if not changed:
                break
    return at


def _followed(legs: pa.Table) -> pa.Table:
    """Pairs of sites that the products of one block reach."""
    n = legs.num_rows
    product = legs.column("product_code").combine_chunks().dictionary_encode()
    site = pa.concat_arrays([*legs.column("from").chunks, *legs.column("to").chunks]).dictionary_encode()
    left, arrived = (legs.column(c).cast(pa.int64()).to_numpy() for c in ("left_at", "arrived_at"))
    code, ends = product.indices.to_numpy(), site.indices.to_numpy().reshape(2, n)
    order = np.lexsort((left, code))
    code, ends, left, arrived = code[order], ends[:, order], left[order], arrived[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    found = []
    for start, end in zip(first, [*first[1:], n], strict=True):
        own, local = np.unique(ends[:, start:end], return_inverse=True)
        a, b = local.reshape(2, -1)
        senders, straight = np.unique(a), np.unique(a * len(own) + b)
        for k in range(0, len(senders), SOURCES):
            sources = senders[k : k + SOURCES]
            at = _arrivals(a, b, left[start:end], arrived[start:end], sources, len(own))
            reached, source = np.nonzero((at != LATE) & (at != EARLY))
            source_site = sources[source]
            found.append((np.full(len(reached), code[start]), own[source_site], own[reached], at[reached, source], np.isin(source_site * len(own) + reached, straight)))
    codes, sources, sites, times, direct = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({
        "product_code": product.dictionary.take(pa.array(codes)), "source_warehouse": site.dictionary.take(pa.array(sources)),
        "reached_warehouse": site.dictionary.take(pa.array(sites)), "first_arrival": pa.array(times).cast(legs.schema.field("left_at").type), "direct": pa.array(direct),
    })


def trace(shipments: DataFrame, busy: int = BUSY) -> DataFrame:
    """Every site that a product can have reached from another one, and the earliest time of it.

    Goods go on with any shipment of the same product that leaves a site at or after their arrival there. Products
    don't depend on each other, so shipments are dealt out by product once, and each task follows those of many
    products in order of leaving. Products with more than `busy` shipments are followed in rounds instead, which
    spread over all tasks.
    """
    usable = shipments.where("product_code IS NOT NULL AND ship_date IS NOT NULL").where((F.col("origin_warehouse") != UNKNOWN) & (F.col("dest_warehouse") != UNKNOWN))
    legs = usable.select(
        "product_code", F.col("origin_warehouse").alias("from"), F.col("dest_warehouse").alias("to"), F.col("ship_date").alias("left_at"),
        F.greatest("ship_date", "expected_delivery").alias("arrived_at"),
    )
    sizes = settled(legs.groupBy("product_code").agg(F.count("*").alias("n")))
    parts = -(-(sizes.agg(F.sum("n")).first()[0] or 1) // BLOCK)
    # at most one product in `busy` shipments, so this table is small however many there are
    many = F.broadcast(sizes.where(F.col("n") > busy).select("product_code"))
    blocks = legs.join(many, "product_code", "left_anti").groupBy(F.pmod(F.xxhash64("product_code"), F.lit(parts)))
    time = dict(legs.dtypes)["left_at"]
    reached = blocks.applyInArrow(_followed, f"product_code string, source_warehouse string, reached_warehouse string, first_arrival {time}, direct boolean")
    return reached if many.isEmpty() else reached.union(_in_rounds(legs.join(many, "product_code", "left_semi")))


def _in_rounds(shipped: DataFrame) -> DataFrame:
    """The same for products with any number of shipments.

    Each round adds one shipment to those chains that were new or became faster in the round before, and keeps the
    earliest arrival for each pair of sites, so a round holds a row per product and pair of sites and not one per
    chain. It ends when no arrival becomes earlier; that takes as many rounds as the longest chain that is worth going.
    """
    # of shipments that leave together, only the first to arrive matters
    legs = settled(shipped.groupBy("product_code", "from", "to", "left_at").agg(F.min("arrived_at").alias("arrived_at")))
    direct = legs.groupBy("product_code", F.col("from").alias("source_warehouse"), F.col("to").alias("reached_warehouse")).agg(F.min("arrived_at").alias("first_arrival"))
    reached = settled(direct.withColumns({"direct": F.lit(True), "changed": F.lit(True)}))
    while not reached.where("changed").isEmpty():
        waiting = reached.where("changed").select("product_code", "source_warehouse", F.col("reached_warehouse").alias("from"), "first_arrival")
        onward = waiting.join(legs, ["product_code", "from"]).where("left_at >= first_arrival AND to != source_warehouse")
        found = onward.groupBy("product_code", "source_warehouse", F.col("to").alias("reached_warehouse")).agg(F.min("arrived_at").alias("found_at"))
        faster = F.col("found_at").isNotNull() & (F.col("first_arrival").isNull() | (F.col("found_at") < F.col("first_arrival")))
        reached = settled(reached.drop("changed").join(found, PAIR, "full").select(
            *PAIR, F.least("first_arrival", "found_at").alias("first_arrival"), F.coalesce("direct", F.lit(False)).alias("direct"), faster.alias("changed")
        ))
    return reached.drop("changed").select(*PAIR, "first_arrival", "direct")


def recall_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trace(clean_shipments(records.shipment_records(spark, sf_dir), now_iso()))
