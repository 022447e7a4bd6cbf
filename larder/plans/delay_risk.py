"""Which open shipments are likely to end up delayed, learned from the outcomes of earlier runs.

Every supplier, site and category has a share of delayed shipments. Shares of few shipments are drawn toward
the overall one, as far as the differences within that attribute are chance (empirical Bayes: the strength
follows from the spread of all groups). A shipment's odds are the overall odds times the factor of each of
its groups; a group without earlier outcomes has factor 1. The earlier rows are only summed up per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.silver import UNKNOWN, clean_shipments
from larder.sources import records
from larder.sources.lake import now_iso

ATTRIBUTES = ("supplier", "origin_warehouse", "dest_warehouse", "category")
#: Standard deviations by which the spread of an attribute's groups must pass chance.
SIGNIFICANT = 2.0


def _log_odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def _pull(groups: DataFrame, share: float) -> float | None:
    """Outcomes at the overall share that a group is mixed with; None if the groups differ by chance only."""
    n = groups.agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("rows"),
        F.sum(F.col("n").cast("double") ** 2).alias("squares"),
        F.sum((F.col("late") - F.col("n") * share) ** 2 / F.col("n")).alias("spread"),
    ).first()
    chance = share * (1 - share)
    excess = n["spread"] - (n["groups"] - 1) * chance
    if n["groups"] < 2 or excess <= SIGNIFICANT * chance * math.sqrt(2 * (n["groups"] - 1)):
        return None
    return max(chance * (n["rows"] - n["squares"] / n["rows"]) / excess - 1, 1.0)


def delay_risks(shipments: DataFrame) -> DataFrame:
    """Probability that each shipment of the newest run ends up delayed, not delivered on time.

    `shipments` are clean ones with run_stamp and ingest_seq. Statuses of the newest run only decide which rows
    are listed: those with a known one. Without any earlier outcome the probability is null.
    """
    newest = shipments.agg(F.max("run_stamp")).first()[0]
    past = shipments.where((F.col("run_stamp") < F.lit(newest)) & F.col("status").isin("Delivered", "Delayed"))
    sums = [F.count("*").alias("n"), F.count_if(F.col("status") == "Delayed").alias("late")]
    total = past.agg(*sums).first()
    rows = shipments.where((F.col("run_stamp") == F.lit(newest)) & (F.col("status") != UNKNOWN)).select("ingest_seq", "status", *ATTRIBUTES)
    if not total["n"]:
        return rows.select("ingest_seq", "supplier", "status", F.lit(None).cast("double").alias("delay_probability"))
    share = (total["late"] + 0.5) / (total["n"] + 1)
    odds = _log_odds(F.lit(share))
    for name in ATTRIBUTES:
        groups = past.groupBy(name).agg(*sums)
        pull = _pull(groups, share)
        if pull is not None:
            factor = _log_odds((F.col("late") + pull * share) / (F.col("n") + pull)) - _log_odds(F.lit(share))
            rows = rows.join(groups.select(name, factor.alias(f"_{name}")), name, "left")
            odds = odds + F.coalesce(f"_{name}", F.lit(0.0))
    return rows.select("ingest_seq", "supplier", "status", (1 / (1 + F.exp(-odds))).alias("delay_probability"))


def delay_risk_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delay risks of the newest landed run."""
    return delay_risks(clean_shipments(records.shipment_records(spark, sf_dir), now_iso(), keep_audit=True))
