"""Data-quality jobs: what the reports drop, repeat or print as absent.

Reference checks pre-aggregate the referring side by value before the
anti-join, so a value that a third of all rows share is one row in the
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.dates import is_due, not_expired, ts_lit
from termwatch.functions.text import split_addresses
from termwatch.operators import contracts, equipment
from termwatch.operators.groups import matching_groups, subscriber_tags
from termwatch.operators.subscriptions import root_subscriptions
from termwatch.params import DEFAULT_DAYS, make_params
from termwatch.plans.union import expiry_reports_union
from termwatch.schemas import TABLE_NAMES
from termwatch.sources.staging import Tables, load_tables

# (check name, referring table, referring column, target table, target column)
REFERENCE_CHECKS = (
    ("doc_parties.subject_id", "doc_parties", "subject_id", "subscribers", "subject_id"),
    ("subscriptions.customer_id", "subscriptions", "customer_id", "subscribers", "subject_id"),
    ("object_owners.subject_id", "object_owners", "subject_id", "subscribers", "subject_id"),
    ("contract_docs.parent_doc_id", "contract_docs", "parent_doc_id", "contract_docs", "doc_id"),
    ("subscriptions.doc_id", "subscriptions", "doc_id", "contract_docs", "doc_id"),
    ("subscriptions.parent_subscription_id", "subscriptions", "parent_subscription_id", "subscriptions", "subscription_id"),
    ("object_owners.object_id", "object_owners", "object_id", "object_directory", "object_id"),
    ("group_members.group_id", "group_members", "group_id", "subject_groups", "group_id"),
    ("subject_groups.group_id", "subject_groups", "group_id", "subject_directory", "subject_id"),
)


def duplicate_counts(tables: Tables) -> DataFrame:
    parts = []
    for name in TABLE_NAMES:
        df = tables.raw(name)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct")
        )
    rows = reduce(DataFrame.unionByName, parts)
    return rows.withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def duplicate_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract: rows, distinct whole rows and exact repeats, text compared as stored."""
    return duplicate_counts(load_tables(spark, tables_dir))


def unresolved_counts(tables: Tables) -> DataFrame:
    parts = []
    for check, table, column, target, target_column in REFERENCE_CHECKS:
        values = (
            tables.table(table)
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("c"))
        )
        keys = tables.table(target).select(F.col(target_column).alias("value")).where(F.col("value").isNotNull())
        dangling = values.join(keys.distinct(), "value", "left_anti")
        parts.append(
            dangling.agg(
                F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
                F.count(F.lit(1)).alias("n_ids"),
            ).select(F.lit(check).alias("check_name"), "n_rows", "n_ids")
        )
    return reduce(DataFrame.unionByName, parts)


def unresolved_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference between extracts: rows and distinct ids pointing at nothing."""
    return unresolved_counts(load_tables(spark, tables_dir))


def subscriptions_missing_documents(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Due top-level subscriptions the report drops: no customer or no document."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    due = root_subscriptions(tables, params, due_only=True).select("subscription_id", "customer_id", "doc_id", "end_ts")
    known_customers = tables.subscribers.select(F.col("subject_id").alias("customer_id"), F.lit(True).alias("_c"))
    known_docs = tables.contract_docs.select("doc_id", F.lit(True).alias("_d"))
    rows = due.join(known_customers, "customer_id", "left").join(known_docs, "doc_id", "left")
    reason = F.when(F.col("_c").isNull(), F.lit("no_subscriber")).otherwise(F.lit("no_document"))
    return rows.where(F.col("_c").isNull() | F.col("_d").isNull()).select(
        "subscription_id", "customer_id", "doc_id", "end_ts", reason.alias("reason")
    )


def expired_parent_addenda(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Due addenda listed in the contract report although their contract has ended."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    end = F.col("end_ts")
    addenda = contracts.active_addenda(tables, params).where(not_expired(end, params) & is_due(end, params))
    rows = contracts.addenda_own_date(tables, params, addenda)
    parents = tables.contract_docs.select(F.col("doc_id").alias("parent_doc_id"), F.col("end_ts").alias("parent_end_ts"))
    ended = rows.join(parents, "parent_doc_id").where(
        F.col("parent_end_ts").isNotNull() & (F.col("parent_end_ts") <= ts_lit(params.as_of))
    )
    return ended.select("subject_id", "doc_id", "parent_doc_id", "end_ts", "parent_end_ts").distinct()


def contract_attr_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active contracts with more than one distinct contractual end date."""
    tables, params = load_tables(spark, tables_dir), make_params(None, DEFAULT_DAYS)
    values = contracts.end_date_attributes(tables, params).where(F.col("end").isNotNull()).distinct()
    active = contracts.active_contracts(tables, params).select("doc_id")
    per_doc = values.join(active, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_values"), F.min("end").alias("first_end"), F.max("end").alias("last_end")
    )
    return per_doc.where(F.col("n_values") >= 2)


def inactive_document_subscriptions(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Subscription report rows whose document is not in the active state."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    due = root_subscriptions(tables, params, due_only=True).select("subscription_id", "customer_id", "doc_id", "end_ts")
    due = due.join(tables.subscribers.select(F.col("subject_id").alias("customer_id")), "customer_id", "left_semi")
    docs = tables.contract_docs.select("doc_id", "state_id", F.col("parent_doc_id").isNotNull().alias("is_addendum"))
    rows = due.join(docs, "doc_id")
    inactive = F.col("state_id").isNull() | (F.col("state_id") != params.active_state_id)
    return rows.where(inactive).select("subscription_id", "doc_id", "state_id", "is_addendum", "end_ts")


def equipment_row_multiplicity(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Why address-based equipment rows repeat: live rows and subscriptions per pair."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    ends = equipment.main_address_ends(tables, params)
    # Pairs without a due row are dropped, so only objects with a due end are
    # joined and counted; all ends of those objects are kept for live_rows.
    due_objects = ends.where(is_due(F.col("end_ts"), params)).select("object_id").distinct()
    live = equipment.live_rows(tables, ends.join(due_objects, "object_id", "left_semi"), with_names=False)
    due = is_due(F.col("end_ts"), params)
    counts = live.groupBy(*equipment.PAIR).agg(
        F.count(F.lit(1)).alias("live_rows"), F.count(F.when(due, F.lit(1))).alias("due_rows")
    ).where(F.col("due_rows") > 0)
    subs = equipment.pair_subscriptions(tables, counts.select(*equipment.PAIR))
    stats = subs.groupBy(*equipment.PAIR).agg(
        F.count(F.when(F.col("end_ts").isNull(), F.lit(1))).alias("open_subscriptions"),
        F.lit(True).alias("any_subscription"),
    )
    rows = counts.join(stats, equipment.PAIR, "left")
    open_subs = F.coalesce(F.col("open_subscriptions"), F.lit(0).cast("long"))
    any_sub = F.coalesce(F.col("any_subscription"), F.lit(False))
    report_rows = (
        F.when(open_subs > 0, F.col("due_rows") * F.col("live_rows") * open_subs)
        .when(~any_sub, F.col("due_rows") * F.col("live_rows"))
        .otherwise(F.col("due_rows"))
    )
    return rows.select(
        *equipment.PAIR,
        "live_rows",
        "due_rows",
        open_subs.alias("open_subscriptions"),
        any_sub.alias("any_subscription"),
        report_rows.alias("report_rows"),
    )


def subscriptions_outliving_contracts(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Contracts due on the target day that still carry open-ended subscriptions.

    Those services would go on without a contract; account managers review
    them before the contract ends.  Open subscriptions are counted per
    (document, customer) first, so a contract with a huge number of services
    is combined map-side before it meets the due contracts.
    """
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    end = F.col("end_ts")
    due = contracts.active_contracts(tables, params).where(not_expired(end, params) & is_due(end, params)).select(
        "doc_id", F.col("code").alias("contract_code"), F.col("remark").alias("legal_contract"), "end_ts"
    )
    open_subs = (
        tables.subscriptions.where(F.col("end_ts").isNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_doc = open_subs.join(due.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.sum("n").alias("n_open_subscriptions"), F.count(F.lit(1)).alias("n_customers")
    )
    return due.join(per_doc, "doc_id").select(
        "doc_id", "contract_code", "legal_contract", "end_ts", "n_open_subscriptions", "n_customers"
    )


def shared_subscriber_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account codes held by more than one subscriber (ambiguous in the reports)."""
    subscribers = load_tables(spark, tables_dir).subscribers.where(F.col("code").isNotNull())
    per_code = subscribers.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_subscribers"),
        F.min("subject_id").alias("first_subject_id"),
        F.max("subject_id").alias("last_subject_id"),
    )
    return per_code.where(F.col("n_subscribers") >= 2)


def subscribers_without_recipient(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Subscribers with items ending soon whose alerts reach no group address, and why."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days, "within")
    due = expiry_reports_union(tables, params).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("end_ts").alias("first_end")
    )
    reached = subscriber_tags(tables, params).where(F.size(split_addresses(F.col("emails"))) > 0)
    unreached = due.join(reached, "subject_id", "left_anti")
    groups = matching_groups(tables, params).select("group_id", F.lit(True).alias("matches"))
    members = tables.group_members.join(groups, "group_id", "left").groupBy("subject_id").agg(
        F.coalesce(F.bool_or("matches"), F.lit(False)).alias("in_matching_group")
    )
    reason = (
        F.when(F.col("in_matching_group").isNull(), "no_group")
        .when(~F.col("in_matching_group"), "no_matching_group")
        .otherwise("no_address")
    )
    names = tables.subscribers.select("subject_id", "legal_name", F.col("code").alias("subscriber_code"))
    rows = unreached.join(names, "subject_id").join(members, "subject_id", "left")
    return rows.select("subject_id", "legal_name", "subscriber_code", reason.alias("reason"), "n_rows", "first_end")
