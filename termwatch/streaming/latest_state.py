"""Alerts on the latest version of each subscription, from the change log as a stream.

The stream keeps one small state for each subscription: the version that is
latest by ``changed_ts`` and ``change_id``, and what an alert on it would say.
Every micro-batch gives the subscriptions that it touched.  Those that are due
are announced; those that were announced before and are not due any more are
withdrawn.  Older versions that arrive late leave the state as it is.

Micro-batches are published under their number.  One that runs again after a
restart replaces itself, so alerts are neither lost nor repeated.  The state
holds every subscription; let a cluster keep it on disk with
``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwatch.functions.dates import is_due, not_expired
from termwatch.operators import subscriptions
from termwatch.operators.groups import subscriber_tags
from termwatch.params import DEFAULT_DAYS, ReportParams, make_params
from termwatch.session import materialize, scratch_folder
from termwatch.sinks.published import publish, read_batches
from termwatch.sources.staging import load_tables
from termwatch.streaming.alerts import STREAM_COLUMNS, read_changes

ALERTS_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'subscription_id' else 'timestamp_ntz' if name.endswith('_ts') else 'string'}"
    for name in STREAM_COLUMNS
) + ", listed boolean"


def latest_due(changes: DataFrame, params: ReportParams) -> DataFrame:
    """``subscription_id, changed_ts, due`` of the latest versions; ``due`` is NULL unless the version is due."""
    end = F.col("end_ts")
    is_listed = F.col("parent_subscription_id").isNull() & not_expired(end, params) & is_due(end, params)
    due = F.when(is_listed, F.struct("customer_id", "doc_id", "object_label", "service", "end_ts"))
    version = F.struct("changed_ts", due.alias("due"))
    latest = changes.groupBy("subscription_id").agg(F.max_by(version, F.struct("changed_ts", "change_id")).alias("latest"))
    return latest.select("subscription_id", "latest.*")


def current_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """The alerts that stand after all published micro-batches."""
    newest = Window.partitionBy("subscription_id").orderBy(F.desc("number"))
    rows = read_batches(spark, output_path, ALERTS_SCHEMA).withColumn("age", F.row_number().over(newest))
    return rows.where("age = 1 and listed").select(*STREAM_COLUMNS)


def latest_subscription_alerts(
    spark: SparkSession,
    tables_dir: str,
    params: ReportParams,
    changes_dir: str | None = None,
    output_path: str | None = None,
    checkpoint_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every change file not yet seen and return the alerts that stand now."""
    root = scratch_folder(spark, "latest-alerts") if output_path is None else None
    output_path = output_path or f"{root}/alerts"
    checkpoint_path = checkpoint_path or (f"{root}/_checkpoint" if root else output_path.rstrip("/") + "_checkpoint")
    tables = load_tables(spark, tables_dir)
    tags = materialize(subscriber_tags(tables, params)).withColumnRenamed("subject_id", "customer_id")

    def write(batch: DataFrame, number: int) -> None:
        touched = materialize(batch)
        due = touched.where("due is not null").select("subscription_id", "changed_ts", "due.*")
        rows = subscriptions.with_details(due, tables, ("changed_ts",)).join(tags, "customer_id", "left")
        alerts = materialize(rows.select(*STREAM_COLUMNS, F.lit(True).alias("listed")))
        before = read_batches(batch.sparkSession, output_path, ALERTS_SCHEMA).where(F.col("number") < number)
        over = touched.join(alerts, "subscription_id", "left_anti").join(before, "subscription_id", "left_semi")
        withdrawn = over.select("subscription_id", "changed_ts", F.lit(False).alias("listed"))
        publish(alerts.unionByName(withdrawn, allowMissingColumns=True), output_path, number)

    changes = read_changes(spark, changes_dir or tables_dir, "subscription_changes", max_files_per_trigger)
    query = (
        latest_due(changes, params)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_alerts(spark, output_path)


def subscription_latest_state_stream(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Alerts for due subscriptions by their latest versions, with the change log read as a stream."""
    return latest_subscription_alerts(spark, tables_dir, make_params(as_of, days))
