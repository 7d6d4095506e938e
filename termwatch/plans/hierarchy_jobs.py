"""Jobs that follow parent links to any depth.

The reports themselves follow only one level (a contract's direct addenda,
top-level subscriptions).  These jobs resolve whole chains: every document
under its top-level contract, every subscription under its top-level
subscription, and the reports that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.dates import is_due, not_expired, ts_lit
from termwatch.functions.text import or_absent
from termwatch.operators import contracts
from termwatch.operators.groups import all_subscriber_tags, attach_tags
from termwatch.operators.hierarchy import ROOT, resolve_chains
from termwatch.operators.subscriptions import customers, documents
from termwatch.params import DEFAULT_DAYS, ReportParams, make_params
from termwatch.schemas import CONTRACT_REPORT_COLUMNS
from termwatch.sources.staging import Tables, load_tables


def document_descendants(tables: Tables) -> DataFrame:
    """(root_doc_id, doc_id, depth) for every document below a top-level one."""
    chains = resolve_chains(tables.contract_docs.select("doc_id", "parent_doc_id"), "doc_id", "parent_doc_id")
    below = chains.where((F.col("status") == ROOT) & (F.col("depth") >= 1))
    return below.select(F.col("root_id").alias("root_doc_id"), F.col("id").alias("doc_id"), "depth")


def subscription_chains(tables: Tables) -> DataFrame:
    """(subscription_id, root_subscription_id, depth, broken) for every subscription."""
    nodes = tables.subscriptions.select("subscription_id", "parent_subscription_id")
    chains = resolve_chains(nodes, "subscription_id", "parent_subscription_id")
    return chains.select(
        F.col("id").alias("subscription_id"),
        F.col("root_id").alias("root_subscription_id"),
        "depth",
        (F.col("status") != ROOT).alias("broken"),
    )


def addenda_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every top-level document, all documents below it and their depth."""
    return document_descendants(load_tables(spark, tables_dir))


def subscription_root_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every subscription, its top-level ancestor and depth, or broken."""
    return subscription_chains(load_tables(spark, tables_dir))


def all_addenda_candidates(tables: Tables, params: ReportParams) -> DataFrame:
    """Due contracts plus due active addenda at any depth below an active contract."""
    end = F.col("end_ts")
    keep = not_expired(end, params) & is_due(end, params)
    contracts_due = contracts.active_contracts(tables, params).where(keep)
    direct = contracts.contract_parties(tables, params, contracts_due)
    addenda = tables.contract_docs.where((F.col("state_id") == params.active_state_id) & keep).select(
        "doc_id", "code", "remark", "end_ts"
    )
    under = addenda.join(document_descendants(tables).select("doc_id", "root_doc_id"), "doc_id")
    roots = contracts.active_contracts(tables, params).join(
        under.select(F.col("root_doc_id").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    base = contracts.contract_parties(tables, params, roots).select(
        F.col("doc_id").alias("root_doc_id"),
        "subject_id",
        "legal_name",
        F.col("code").alias("root_code"),
    )
    attached = under.join(base, "root_doc_id").select(
        "subject_id",
        "legal_name",
        F.col("root_code").alias("subscriber_code"),
        "doc_id",
        "code",
        "remark",
        "end_ts",
    )
    return direct.unionByName(attached).distinct()


def contract_expiry_all_addenda(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Contract report counting active addenda at any depth under a contract."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    rows = attach_tags(all_addenda_candidates(tables, params), tables, params)
    return rows.select(
        "legal_name",
        "subscriber_code",
        F.col("code").alias("contract_code"),
        or_absent(F.col("remark"), params.absent_text).alias("legal_contract"),
        "end_ts",
        "group_names",
        "emails",
    ).select(*CONTRACT_REPORT_COLUMNS)


def child_subscription_expiry(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Due child subscriptions with the customer and document of their top-level one."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    subs = tables.subscriptions
    end = F.col("end_ts")
    children = subs.where(
        F.col("parent_subscription_id").isNotNull() & not_expired(end, params) & is_due(end, params)
    ).select("subscription_id", F.col("object_label").alias("equipment"), "service", "end_ts")
    chains = subscription_chains(tables).where(~F.col("broken")).select("subscription_id", "root_subscription_id")
    roots = subs.select(F.col("subscription_id").alias("root_subscription_id"), "customer_id", "doc_id")
    rows = (
        children.join(chains, "subscription_id")
        .join(roots, "root_subscription_id")
        .join(customers(tables), "customer_id")
        .join(documents(tables), "doc_id")
    )
    rows = attach_tags(rows.withColumnRenamed("customer_id", "subject_id"), tables, params)
    return rows.select(
        "subscription_id",
        "root_subscription_id",
        "legal_name",
        "subscriber_code",
        "contract_code",
        "legal_contract",
        "equipment",
        "service",
        "end_ts",
        "group_names",
        "emails",
    )


def services_without_contract(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Subscriptions that still run although no contract covers them any more, and why.

    A contract covers its services while it or one of its active addenda, at
    any depth, has not ended.  Each contract is summed up in one row before
    the subscriptions meet it.
    """
    tables, params = load_tables(spark, tables_dir), make_params(as_of, DEFAULT_DAYS)
    now, end, active = ts_lit(params.as_of), F.col("end_ts"), F.col("state_id").eqNullSafe(params.active_state_id)
    chains = resolve_chains(tables.contract_docs.select("doc_id", "parent_doc_id"), "doc_id", "parent_doc_id")
    contract_of = chains.where(F.col("status") == ROOT).select(F.col("id").alias("doc_id"), F.col("root_id").alias("contract_id"))
    is_contract = F.col("doc_id") == F.col("contract_id")
    states = tables.contract_docs.select("doc_id", "state_id", "end_ts").join(contract_of, "doc_id").groupBy("contract_id").agg(
        F.bool_or(is_contract & active).alias("is_active"),
        F.bool_or((is_contract | active) & end.isNull()).alias("is_open"),
        F.max(F.when(is_contract | active, end)).alias("last_end"),
    )
    ended = ~F.col("is_open") & (F.col("last_end") <= now)
    reason = F.when(~F.col("is_active"), "not_active").when(ended, "ended")
    uncovered = states.select("contract_id", reason.alias("reason"), F.when(reason == "ended", F.col("last_end")).alias("covered_until"))
    running = tables.subscriptions.where(end.isNull() | (end > now)).select("subscription_id", "customer_id", "doc_id")
    placed = running.join(contract_of.join(uncovered, "contract_id"), "doc_id", "left")
    rows = placed.withColumn("reason", F.when(F.col("contract_id").isNull(), "no_contract").otherwise(F.col("reason")))
    tags = all_subscriber_tags(tables, params).select(F.col("subject_id").alias("customer_id"), "emails")
    return rows.where("reason is not null").join(tags, "customer_id", "left").select(
        "subscription_id", "customer_id", "contract_id", "reason", "covered_until", "emails"
    )
