"""Planning and workload jobs built on the reports.

The forecast jobs answer "how many rows would each report hold on each
coming day" without running a report per day: the due test is the only part
of a report that depends on the look-ahead, and every candidate row is due
on exactly one day (``days_ahead``), so one aggregation by that day covers
the whole horizon.  Equipment rows carry the weight of their pair (how many
report rows each live row becomes), computed with partial aggregates.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.dates import ONE_SECOND, date_lit, day_start, days_ahead, ts_lit
from termwatch.operators import contracts, equipment, subscriptions
from termwatch.operators.digest import route_by_address
from termwatch.operators.groups import matching_groups, subscriber_tags
from termwatch.params import DEFAULT_DAYS, DEFAULT_HORIZON, ReportParams, make_params
from termwatch.plans.union import expiry_reports_union
from termwatch.sources.staging import Tables, load_tables

# Relative standard deviation asked of the distinct-count sketch; estimates
# stay well within 5% of the exact count.
APPROX_RSD = 0.01


def forecast_rows(tables: Tables, params: ReportParams, horizon: int) -> DataFrame:
    """(section, subject_id, days_ahead, n_rows) over the horizon, pre-aggregated."""
    last = day_start(params.run_date + dt.timedelta(days=horizon + 1)) - ONE_SECOND

    def within_horizon(end):
        return end < ts_lit(last)

    def counted(rows: DataFrame, section: int, end: str = "end_ts") -> DataFrame:
        return (
            rows.select("subject_id", days_ahead(F.col(end), params).alias("days_ahead"))
            .groupBy("subject_id", "days_ahead")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(section).alias("section"), "subject_id", "days_ahead", "n_rows")
        )

    def weighted(ends: DataFrame, section: int) -> DataFrame:
        # Only objects with an end inside the horizon can add rows; all their
        # ends are kept, so each pair's weight still counts every live row.
        in_horizon = ends.where(within_horizon(F.col("end_ts"))).select("object_id").distinct()
        live = equipment.live_rows(tables, ends.join(in_horizon, "object_id", "left_semi"), with_names=False)
        weights = equipment.pair_weights(tables, live)
        per_day = (
            live.where(within_horizon(F.col("end_ts")))
            .select(*equipment.PAIR, days_ahead(F.col("end_ts"), params).alias("days_ahead"))
            .groupBy(*equipment.PAIR, "days_ahead")
            .agg(F.count(F.lit(1)).alias("c"))
        )
        rows = per_day.join(weights, equipment.PAIR)
        return (
            rows.groupBy("subject_id", "days_ahead")
            .agg(F.sum(F.col("c") * F.col("weight")).alias("n_rows"))
            .select(F.lit(section).alias("section"), "subject_id", "days_ahead", "n_rows")
        )

    parts = [
        weighted(equipment.main_address_ends(tables, params), 1),
        counted(contracts.contract_candidates(tables, params, date_test=within_horizon), 2),
        counted(contracts.contract_attr_candidates(tables, params, date_test=within_horizon), 3),
        counted(
            subscriptions.root_subscription_details(tables, params, date_test=within_horizon).withColumnRenamed(
                "customer_id", "subject_id"
            ),
            4,
        ),
        weighted(equipment.attribute_ends(tables, params), 5),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("days_ahead").between(0, horizon))


def expiry_forecast_by_day(
    spark: SparkSession, tables_dir: str, as_of=None, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Rows per report section and coming day, for notification capacity planning."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, DEFAULT_DAYS)
    rows = forecast_rows(tables, params, horizon)
    out = rows.groupBy("section", "days_ahead").agg(F.sum("n_rows").alias("n_rows"))
    return out.select(
        "section",
        "days_ahead",
        F.date_add(date_lit(params.run_date), F.col("days_ahead")).alias("due_date"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def approx_distinct_due_subscribers(
    spark: SparkSession, tables_dir: str, as_of=None, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Estimated distinct subscribers with due rows per section and coming day."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, DEFAULT_DAYS)
    rows = forecast_rows(tables, params, horizon)
    out = rows.groupBy("section", "days_ahead").agg(
        F.approx_count_distinct("subject_id", APPROX_RSD).alias("approx_subscribers")
    )
    return out.select("section", "days_ahead", F.col("approx_subscribers").cast("double"))


def subscriber_expiry_summary(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per subscriber: due rows in each report, with its groups and addresses."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    union = expiry_reports_union(tables, params)
    names = ["n_equipment_address", "n_contract", "n_contract_attr", "n_subscription", "n_equipment_attr"]
    counts = union.groupBy("subject_id").agg(
        *[F.count(F.when(F.col("section") == i + 1, F.lit(1))).alias(n) for i, n in enumerate(names)]
    )
    total = reduce(lambda a, b: a + b, [F.col(n) for n in names])
    subjects = counts.select("subject_id")
    rows = (
        counts.join(tables.subscribers.select("subject_id", "legal_name"), "subject_id", "left")
        .join(subscriber_tags(tables, params, subjects), "subject_id", "left")
    )
    return rows.select("subject_id", "legal_name", *names, total.alias("n_total"), "group_names", "emails")


def group_expiry_workload(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per notification group and section: due rows and subscribers of its members."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    per_subject = expiry_reports_union(tables, params).groupBy("section", "subject_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    groups = matching_groups(tables, params).select("group_id", "email")
    memberships = tables.group_members.select("subject_id", "group_id").distinct().join(groups, "group_id")
    rows = per_subject.join(memberships, "subject_id")
    return rows.groupBy("group_id", "section").agg(
        F.first("email").alias("email"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_subscribers"),
    ).select("group_id", "section", "email", "n_rows", "n_subscribers")


def group_expiry_calendar(
    spark: SparkSession, tables_dir: str, as_of=None, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Per notification group, section and coming day: due rows and subscribers.

    One schedule for the account managers behind each group address.  The
    forecast rows are already reduced to one row per section, subscriber and
    day, so each membership meets a handful of pre-counted rows, and a group
    with many members is summed with map-side partial aggregation.
    """
    tables, params = load_tables(spark, tables_dir), make_params(as_of, DEFAULT_DAYS)
    rows = forecast_rows(tables, params, horizon)
    groups = matching_groups(tables, params).select("group_id", "email")
    memberships = tables.group_members.select("subject_id", "group_id").distinct().join(groups, "group_id")
    per_group = rows.join(memberships, "subject_id").groupBy("group_id", "email", "section", "days_ahead").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_subscribers"),
    )
    return per_group.select(
        "group_id",
        "email",
        "section",
        "days_ahead",
        F.date_add(date_lit(params.run_date), F.col("days_ahead")).alias("due_date"),
        "n_rows",
        "n_subscribers",
    )


def recipient_workload(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per single address and section: rows it would receive under per-address routing."""
    tables, params = load_tables(spark, tables_dir), make_params(as_of, days)
    per_subject = expiry_reports_union(tables, params).groupBy("section", "subject_id", "emails").agg(
        F.count(F.lit(1)).alias("n")
    )
    routed = route_by_address(per_subject, None)
    return routed.groupBy("section", "recipient").agg(
        F.sum("n").alias("n_rows"),
        F.countDistinct("subject_id").alias("n_subscribers"),
    )
