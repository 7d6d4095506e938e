"""Reading inputs and keeping intermediates for the corpus jobs."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.session import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The copy is a committed table that every executor can read, so work
    already done survives a lost executor, and the lineage ends here.  Spark
    drops shuffle files once the JVM has collected what refers to them; that
    is asked for here, so that a job of many steps does not keep them all.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    release_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark's cleaner find the shuffle files that no plan needs any more."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def as_record(df: DataFrame) -> Column:
    """All columns of a row as one struct, so that working columns cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def record_columns(df: DataFrame, record: str, without: tuple[str, ...] = ()) -> list[Column]:
    """The columns of a struct made by :func:`as_record`, less those named in ``without``."""
    taken = {name.lower() for name in without}
    fields = df.schema[record].dataType.names
    return [F.col(record).getField(name).alias(name) for name in fields if name.lower() not in taken]
