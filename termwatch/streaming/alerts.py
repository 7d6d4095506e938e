"""Expiry alerts from change streams.

``subscription_alerts``: subscription rows arrive as a stream of files; each
qualifying row is joined with the static subscriber, document and tag
tables (the tag aggregate is materialized once when the stream starts) and
appended to a Parquet sink.  The filter and the stream-static
joins are stateless, so a row's alert does not depend on arrival order or
lateness, and no watermark ever drops a late row.  The file sink and the
checkpoint give exactly-once output across a stop and restart.

``equipment_attribute_alerts``: the equipment report repeats a due row once
per link of every live row of its (owner, object) pair, so a row that
arrives later can add repeats to an earlier alert.  The stream therefore
maintains the durable set of live attribute rows (appended exactly once),
and the alerts are the report over that set, recomputed after each catch-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.dates import is_due, not_expired
from termwatch.operators import subscriptions
from termwatch.operators.groups import subscriber_tags
from termwatch.params import DEFAULT_DAYS, ReportParams, make_params
from termwatch.plans import reports
from termwatch.schemas import ALL_SCHEMAS, SUBSCRIPTION_REPORT_COLUMNS
from termwatch.session import materialize, scratch_folder
from termwatch.sources.staging import Tables, load_tables, stage

STREAM_COLUMNS = ("subscription_id",) + SUBSCRIPTION_REPORT_COLUMNS + ("changed_ts",)


def read_changes(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the extract files of ``table`` in ``folder``, staged.

    The table is ``<table>.parquet``, a file or a folder of part files, with
    any later ``<table>-*.parquet``.  Files are picked up in the order they
    appear; each micro-batch reads the new ones.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stage(reader.parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet"), ALL_SCHEMAS[table], table)


def subscription_alert_rows(changes: DataFrame, tables: Tables, params: ReportParams) -> DataFrame:
    end = F.col("end_ts")
    due = changes.where(
        F.col("parent_subscription_id").isNull() & not_expired(end, params) & is_due(end, params)
    ).select("subscription_id", "customer_id", "doc_id", "object_label", "service", "end_ts", "changed_ts")
    rows = due.join(subscriptions.customers(tables), "customer_id").join(subscriptions.documents(tables), "doc_id")
    # The static tables do not change while the stream runs, so the tag
    # aggregate is written once at start instead of recomputed every batch.
    tags = materialize(subscriber_tags(tables, params)).withColumnRenamed("subject_id", "customer_id")
    rows = rows.join(tags, "customer_id", "left").withColumnRenamed("object_label", "equipment")
    return rows.select(*STREAM_COLUMNS)


def _run_to_end(df: DataFrame, output_path: str, checkpoint_path: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def subscription_alerts(
    spark: SparkSession,
    tables_dir: str,
    params: ReportParams,
    changes_dir: str | None = None,
    output_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Process every change file not yet seen and return all alerts so far."""
    root = scratch_folder(spark, "subscription-alerts") if output_path is None else None
    output_path = output_path or f"{root}/alerts"
    checkpoint_path = checkpoint_path or (f"{root}/_checkpoint" if root else output_path.rstrip("/") + "_checkpoint")
    tables = load_tables(spark, tables_dir)
    changes = read_changes(spark, changes_dir or tables_dir, "subscriptions")
    _run_to_end(subscription_alert_rows(changes, tables, params), output_path, checkpoint_path)
    return spark.read.parquet(output_path).select(*STREAM_COLUMNS)


def subscription_expiry_stream(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Alerts for due top-level subscriptions, read as a stream of changes."""
    return subscription_alerts(spark, tables_dir, make_params(as_of, days))


def live_attribute_rows(changes: DataFrame, params: ReportParams) -> DataFrame:
    end = F.col("date_value")
    keep = (
        F.col("value_type_id").isin(list(params.end_attribute_types))
        & not_expired(end, params, inclusive=True)
        & F.col("visual_value").isNotNull()
    )
    return changes.where(keep).select("object_id", F.col("date_value").alias("end_ts"))


def equipment_attribute_alerts(
    spark: SparkSession,
    tables_dir: str,
    params: ReportParams,
    changes_dir: str | None = None,
    store_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Append new live attribute rows to the store; return the report over it."""
    root = scratch_folder(spark, "equipment-alerts") if store_path is None else None
    store_path = store_path or f"{root}/live_rows"
    checkpoint_path = checkpoint_path or (f"{root}/_checkpoint" if root else store_path.rstrip("/") + "_checkpoint")
    changes = read_changes(spark, changes_dir or tables_dir, "object_values")
    _run_to_end(live_attribute_rows(changes, params), store_path, checkpoint_path)
    ends = spark.read.parquet(store_path).select("object_id", "end_ts")
    tables = load_tables(spark, tables_dir)
    return reports.equipment_report_from_ends(tables, params, ends, keep_keys=False, collapse=False)


def equipment_attr_expiry_stream(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Equipment end-date alerts, with object_values read as a stream of changes."""
    return equipment_attribute_alerts(spark, tables_dir, make_params(as_of, days))
