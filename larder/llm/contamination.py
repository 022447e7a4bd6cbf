"""Benchmark passages in training documents, with DataFrame functions only.

A window is `length` consecutive words of a benchmark item; an item of fewer words is one window. Windows of
the benchmark form a hash table that every task gets, and the words of each document are scanned once. A
code that is found counts only if the words are the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.shared import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that end a word once A-Z are in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows that are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    """Words of digits, letters a-z (A-Z count as these) and all characters beyond ASCII."""
    plain = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(plain, F.lit("")), BETWEEN_WORDS), lambda w: w != "")


def _windows(words_: Column, length: Column | int) -> Column:
    """Codes of all runs of `length` words; none if there are fewer."""
    n = F.size(words_) - length + 1
    return F.transform(F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words_, i, length)))


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """How much of each document stands in benchmark items.

    Reads doc_id and text of `docs`, item_id and text of `benchmark`; other columns do not matter. A document
    word is hit if it lies in a run of words equal to a window. Returns one row for each doc_id: doc_id,
    n_words, n_hit, items (sorted ids of items with such windows, as text), contaminated (a hit, and at least
    one word in twenty). A null text has no words. Rows that share a doc_id, or have none, are taken for
    copies of one document. Items without item_id hit words but are not listed; repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(length))
    windows = (
        items.select("item", size.alias("size"), "w", F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)).alias("i"))
        .select("size", F.slice("w", F.col("i"), F.col("size")).alias("window"), "item")
        .groupBy("size", "window")
        .agg(F.sort_array(F.collect_set("item")).alias("found"))
        .withColumn("code", F.xxhash64("window"))
    )
    counts = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}  # `length` rows at most
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("w"))

    def scan(size: int) -> DataFrame:
        """Hits of windows of one size; the first position of a document stays, hit or not."""
        table_ = windows.where(F.col("size") == size).select("code", "window", "found")
        table_ = F.broadcast(table_) if counts.get(size, 0) <= MAX_BROADCAST_WINDOWS else table_
        places = texts.select("doc_id", "w", F.posexplode_outer(_windows(F.col("w"), size)).alias("at", "code"))
        same = (places["code"] == table_["code"]) & (F.slice("w", F.col("at") + 1, size) == F.col("window"))
        hit = F.col("found").isNotNull()
        return (
            places.join(table_, same, "left")
            .where(hit | F.coalesce(F.col("at") == 0, F.lit(True)))
            .select("doc_id", F.size("w").alias("n"), F.when(hit, F.struct("at", (F.col("at") + size).alias("end"))).alias("span"), "found")
        )

    hits = reduce(DataFrame.union, [scan(s) for s in sorted({length, *counts})])
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        F.sort_array("spans"),
        start,
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["at"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"].cast("long"),
    )
    gathered = hits.groupBy("doc_id").agg(F.max("n").cast("long").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("found").alias("found"))
    return gathered.select("doc_id", "n_words", covered.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("found"))).alias("items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Rows of `docs` that are not contaminated."""
    found = contamination(docs, benchmark, length).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the `benchmark` table in the `documents` table, with the items as a digest."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")
