"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.contamination import without_contaminated
from larder.llm.near_copies import without_near_copies
from larder.llm.packing import packed_sequences
from larder.llm.repeated_lines import without_repeated_lines
from larder.llm.shared import table
from larder.llm.toxicity import train, without_toxic
from larder.sources.lake import lake_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    return without_toxic(docs, train(docs, table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those of which nothing is left go."""
    cut = without_repeated_lines(docs)
    return cut.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; each is written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), lake_root(spark)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/corpus/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
