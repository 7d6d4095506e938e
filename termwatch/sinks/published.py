"""Tables that are replaced or extended in one step.

A run writes its rows to a folder of its own, where no reader looks yet.  One
small file then names the run under a number.  A run that stops before that
file is in place changes nothing.  Numbers are versions of a whole table, or
batches that add up to one; a number that is published again is replaced.
Runs that were replaced stay on disk until they are cleared away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED_SCHEMA = "number bigint, run string, at timestamp"


def _published(spark: SparkSession, path: str) -> DataFrame:
    spark.createDataFrame([], PUBLISHED_SCHEMA).write.mode("ignore").parquet(f"{path}/published")
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{path}/published")


def last_number(spark: SparkSession, path: str) -> int | None:
    """The largest number published under ``path``; None if there is nothing yet."""
    return _published(spark, path.rstrip("/")).agg(F.max("number")).first()[0]


def publish(df: DataFrame, path: str, number: int | None = None) -> None:
    """Write ``df`` and publish it under ``number``, by default as the next version."""
    spark, path, run = df.sparkSession, path.rstrip("/"), f"run-{uuid.uuid4().hex}"
    if number is None:
        number = (last_number(spark, path) or 0) + 1
    df.write.parquet(f"{path}/data/run={run}")
    row = spark.range(1).select(
        F.lit(number).cast("long").alias("number"), F.lit(run).alias("run"), F.current_timestamp().alias("at")
    )
    row.coalesce(1).write.mode("append").parquet(f"{path}/published")


def read_version(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The last version of the table; None before the first."""
    path = path.rstrip("/")
    last = _published(spark, path).agg(F.max(F.struct("number", "at", "run"))["run"]).first()[0]
    return None if last is None else spark.read.schema(schema).parquet(f"{path}/data/run={last}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all published batches, each with its ``number``."""
    path = path.rstrip("/")
    runs = _published(spark, path).groupBy("number").agg(F.max(F.struct("at", "run"))["run"].alias("run"))
    if last_number(spark, path) is None:
        return spark.createDataFrame([], f"{schema}, number bigint")
    rows = spark.read.schema(f"{schema}, run string").option("basePath", f"{path}/data").parquet(f"{path}/data/run=*")
    return rows.join(runs, "run").drop("run")
