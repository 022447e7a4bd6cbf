"""Streaming jobs run end to end over a landed table folder.

Each call lands the needed record table into Bronze, then drains what is new there with the streaming job
and returns the final table. What is landed is taken in a few batches, so that memory does not have to hold all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources import  records
from larder.sources.lake import lake_root
from larder.streaming import catalog, jobs

#: Batches in which everything that is landed is taken.
BATCHES = 3
