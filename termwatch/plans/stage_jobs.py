"""Staging jobs: one raw extract in, the same rows in their fixed schema out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.sources.staging import read_extract


def stage_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_extract(spark, f"{tables_dir.rstrip('/')}/{table}.parquet", table)


def stage_contract_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document extract bound by name to its schema, '' read as NULL."""
    return stage_table(spark, tables_dir, "contract_docs")


def stage_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subscription extract bound by name to its schema, '' read as NULL."""
    return stage_table(spark, tables_dir, "subscriptions")
