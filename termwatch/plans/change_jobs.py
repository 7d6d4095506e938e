"""Jobs on the change log of subscriptions: refresh, history, and what became of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.dates import due_date, ts_lit
from termwatch.operators import subscriptions, versions
from termwatch.operators.groups import attach_tags
from termwatch.params import DEFAULT_DAYS, make_params
from termwatch.schemas import SCHEMAS, SUBSCRIPTION_REPORT_COLUMNS
from termwatch.session import scratch_folder
from termwatch.sinks.published import publish, read_version
from termwatch.sources.staging import load_tables

SUBSCRIPTIONS_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["subscriptions"].fields)


def subscriptions_refresh(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Bring the subscriptions up to date from the change log, so that reports need no full read of the source.

    The result is published at ``table_path`` in one step.  If a refreshed
    table is there already, the log is applied to that one instead of the
    extract; a log that was applied before changes nothing.
    """
    tables, path = load_tables(spark, tables_dir), table_path or scratch_folder(spark, "subscriptions")
    known = read_version(spark, path, SUBSCRIPTIONS_SCHEMA)
    base = tables.subscriptions if known is None else known
    publish(versions.refreshed(base, tables.subscription_changes), path)
    return read_version(spark, path, SUBSCRIPTIONS_SCHEMA)


def subscription_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of each subscription with the time in which it held, to rerun reports as of any past day.

    The history is published at ``table_path`` in one step.  One that is there
    already is extended by the change log instead of built anew.
    """
    tables, path = load_tables(spark, tables_dir), table_path or scratch_folder(spark, "subscription-history")
    known = read_version(spark, path, versions.HISTORY_SCHEMA)
    if known is None:
        publish(versions.history(tables.subscriptions, tables.subscription_changes), path)
    else:
        publish(versions.extended_history(known, tables.subscription_changes), path)
    return read_version(spark, path, versions.HISTORY_SCHEMA).select(*versions.HISTORY_COLUMNS)


def subscription_extract_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed from the subscriptions extract to the state that the change log ends with."""
    tables = load_tables(spark, tables_dir)
    return versions.difference(tables.subscriptions, versions.latest_versions(tables.subscription_changes))


def subscription_alert_corrections(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Ends that no daily run announced although they are near, and announced ends that no longer hold.

    A missed end was set or moved when its run had passed.  Both kinds come
    from one pass over the versions, whatever the number of past runs.
    """
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    known = versions.versions_until(tables.subscription_changes, params.as_of)
    listed = known.select(
        "*", versions.was_announced(params).alias("announced"), versions.is_current(params).alias("current")
    ).where("announced or current")
    rows = subscriptions.with_details(listed, tables, ("announced", "current"))
    rows = rows.withColumn("due_date", due_date(F.col("end_ts")))
    # A run lists a subscription once, so at most one row of each kind meets here.
    per_end = rows.groupBy("subscription_id", "due_date").agg(
        F.bool_or("announced").alias("announced"),
        F.bool_or("current").alias("current"),
        F.max(F.struct("end_ts", *[c for c in subscriptions.DETAIL_COLUMNS if c not in ("subscription_id", "end_ts")])).alias("row"),
    )
    wrong = per_end.where((F.col("announced") != F.col("current")) & (F.col("row.end_ts") > ts_lit(params.as_of)))
    found = wrong.select(
        "subscription_id", "due_date", F.when(F.col("current"), "missed").otherwise("withdrawn").alias("change"), "row.*"
    )
    tagged = attach_tags(found, tables, params, "customer_id")
    return tagged.select("subscription_id", "due_date", "change", *SUBSCRIPTION_REPORT_COLUMNS)


def subscription_alert_outcomes(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """What became of announced subscription ends, per month: prolonged, shortened or ended as announced."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    known = versions.versions_until(tables.subscription_changes, params.as_of)
    final = known.where("valid_to is null").select("subscription_id", F.col("end_ts").alias("final_end"))
    past = known.where(versions.was_announced(params) & (F.col("end_ts") <= ts_lit(params.as_of)))
    alerts = (
        past.select("subscription_id", "customer_id", "doc_id", "end_ts")
        .join(tables.subscribers.select(F.col("subject_id").alias("customer_id")), "customer_id", "left_semi")
        .join(tables.contract_docs.select("doc_id"), "doc_id", "left_semi")
        .join(final, "subscription_id")
    )
    end, last = F.col("end_ts"), F.col("final_end")
    outcomes = {"prolonged": last.isNull() | (last > end), "shortened": last < end, "ended": last == end}
    return alerts.groupBy(F.trunc(F.to_date("end_ts"), "month").alias("end_month")).agg(
        F.count(F.lit(1)).alias("n_alerts"), *[F.count_if(test).alias(f"n_{name}") for name, test in outcomes.items()]
    )
