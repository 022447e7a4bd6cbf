"""Where jobs write: a lake folder under the cluster's shared checkpoint directory, and run ids.

The shared folder comes from the session (`spark.checkpoint.dir`, or the SparkContext checkpoint
directory). Only a local session, whose executors share the machine, falls back to a temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_FOLDER = "larder-lake"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder as named by the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
        return shared_dir(spark)
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
        "every executor can reach."
    )


def settled(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder, so that several uses of it compute it once."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def lake_root(spark: SparkSession, lake: str | None = None) -> str:
    """Explicit lake folder, else a fresh one under the shared checkpoint folder."""
    if lake:
        return lake.rstrip("/")
    return f"{shared_dir(spark)}/{LAKE_FOLDER}/{new_run_id()}"


def new_run_id(now: _dt.datetime | None = None) -> str:
    """Sortable run id: UTC time to the microsecond, then a random suffix against collisions."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


def now_iso() -> str:
    """Current UTC time as naive ISO text, used for audit columns."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat()
