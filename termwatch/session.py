"""Session settings and shared storage for the jobs.

The jobs are declarative DataFrame plans; the settings below only let
Catalyst and adaptive execution do their work: runtime re-planning,
coalescing of small shuffle partitions, splitting of skewed join partitions
(one subscriber may own a large share of all objects and subscriptions),
and size-checked broadcasts of small sides.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, app_name: str = "termwatch", shuffle_partitions: int | None = None, **conf
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private folder, so that a laptop run works;
    on a cluster the setting is required, because executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="termwatch-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/termwatch/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a (small, already reduced) intermediate once and read it back.

    Used where one reduced set feeds several branches of a plan (the due rows
    of a report feed both the tag lookup and the output): without it every
    branch would rescan and rejoin the large source tables.  The copy goes to
    the shared checkpoint folder, so a lost executor costs a re-read, not a
    recomputation, and the lineage stops here.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
