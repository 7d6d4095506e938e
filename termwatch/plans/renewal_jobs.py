"""Jobs for account managers who prepare renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.operators import renewals
from termwatch.operators.hierarchy import ROOT, resolve_chains
from termwatch.params import DEFAULT_DAYS, make_params
from termwatch.sources.staging import load_tables


def renewal_likelihood(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """How likely each subscription that ends soon is to be prolonged, so that the doubtful ones are called first."""
    tables = load_tables(spark, tables_dir)
    return renewals.prolongation_likelihood(tables.subscription_changes, make_params(as_of, days))


def renewal_packages(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Everything under a contract that ends in the coming days, in one row, so that one offer renews it all."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days, "within")
    chains = resolve_chains(tables.contract_docs.select("doc_id", "parent_doc_id"), "doc_id", "parent_doc_id")
    contract_of = chains.where(F.col("status") == ROOT).select(F.col("id").alias("doc_id"), F.col("root_id").alias("contract_id"))
    return renewals.packages(tables, params, contract_of)
