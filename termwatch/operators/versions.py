"""Versions of subscriptions: the extract and the change log brought together.

A row of the change log is one whole version of a subscription.  Versions are
ordered by ``changed_ts`` and, where that is equal, by ``change_id``; the
extract's own version comes before the log's.  The order of arrival and
repeated delivery therefore never matter.

A version holds from its ``changed_ts`` until that of the next one.  With these
intervals the daily reports of all past days follow from one pass: the report
that can list an end is the one that ran ``days`` before it, so each version
needs only be compared with that single run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions.dates import date_lit, due_date, ts_lit
from termwatch.params import ReportParams
from termwatch.schemas import SCHEMAS

SUBSCRIPTION_COLUMNS = tuple(SCHEMAS["subscriptions"].names)
CONTENT_COLUMNS = SUBSCRIPTION_COLUMNS[:-1]
#: A stored history also keeps each version's place in the log; the extract's own versions have none.
HISTORY_COLUMNS = (*CONTENT_COLUMNS, "valid_from", "valid_to")
HISTORY_SCHEMA = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["subscriptions"].fields[:-1]]
    + ["valid_from timestamp_ntz", "valid_to timestamp_ntz", "change_id bigint"]
)


def latest_versions(changes: DataFrame) -> DataFrame:
    """The last version of each subscription in the change log, with the columns of the extract."""
    version = F.struct(*SUBSCRIPTION_COLUMNS)
    last = changes.groupBy("subscription_id").agg(F.max_by(version, F.struct("changed_ts", "change_id")).alias("last"))
    return last.select("last.*")


def refreshed(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """The extract with every subscription at its last version.

    The log is reduced to one row for each subscription before the join, so a
    short log is sent to the extract and the extract itself is not shuffled.
    """
    latest = latest_versions(changes)
    newer = latest.select("subscription_id", F.struct(*SUBSCRIPTION_COLUMNS).alias("newer"))
    overtaken = F.coalesce(F.col("newer.changed_ts") >= F.col("changed_ts"), F.lit(False))
    current = extract.join(newer, "subscription_id", "left").select(
        *[F.when(overtaken, F.col(f"newer.{c}")).otherwise(F.col(c)).alias(c) for c in SUBSCRIPTION_COLUMNS]
    )
    return current.unionByName(latest.join(extract.select("subscription_id"), "subscription_id", "left_anti"))


def with_intervals(versions: DataFrame) -> DataFrame:
    """``versions`` (``changed_ts``, ``change_id``) that count, with ``valid_from`` and ``valid_to``.

    Of several versions at one moment only the last counts.  ``valid_to`` is
    not part of the interval; it is NULL for the version that holds now.
    """
    order = Window.partitionBy("subscription_id").orderBy("changed_ts", F.col("change_id").asc_nulls_first())
    following = versions.withColumn("valid_to", F.lead("changed_ts").over(order))
    counts = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_ts"))
    return following.where(counts).withColumnRenamed("changed_ts", "valid_from")


def history(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """All versions of all subscriptions with their intervals (columns of ``HISTORY_SCHEMA``)."""
    own = extract.withColumn("change_id", F.lit(None).cast("long"))
    return with_intervals(own.unionByName(changes)).select(*HISTORY_COLUMNS, "change_id")


def extended_history(known: DataFrame, changes: DataFrame) -> DataFrame:
    """A history with newly arrived log rows; only their subscriptions are worked out anew."""
    touched = changes.select("subscription_id").distinct()
    before = known.join(touched, "subscription_id", "left_semi").drop("valid_to").withColumnRenamed("valid_from", "changed_ts")
    untouched = known.join(touched, "subscription_id", "left_anti")
    renewed = with_intervals(before.unionByName(changes)).select(*HISTORY_COLUMNS, "change_id")
    return untouched.select(*HISTORY_COLUMNS, "change_id").unionByName(renewed)


def versions_until(changes: DataFrame, moment: dt.datetime) -> DataFrame:
    """The log's versions known at ``moment``, with intervals; those in force then have no ``valid_to``."""
    return with_intervals(changes.where(F.col("changed_ts") <= ts_lit(moment)))


def was_announced(params: ReportParams) -> Column:
    """Whether a daily run, up to and including that at ``as_of``, listed this version."""
    time_of_day = params.as_of - dt.datetime.combine(params.run_date, dt.time())
    run = F.date_sub(due_date(F.col("end_ts")), params.days).cast("timestamp_ntz") + F.lit(time_of_day)
    in_force = (F.col("valid_from") <= run) & (F.col("valid_to").isNull() | (run < F.col("valid_to")))
    listed = F.col("parent_subscription_id").isNull() & (F.col("end_ts") > run)
    return F.coalesce(listed & in_force & (run <= ts_lit(params.as_of)), F.lit(False))


def is_current(params: ReportParams) -> Column:
    """Whether the reports at ``as_of`` list this version for some look-ahead up to ``days``."""
    day = due_date(F.col("end_ts"))
    soon = (day >= date_lit(params.run_date)) & (day <= date_lit(params.target_day))
    listed = F.col("parent_subscription_id").isNull() & (F.col("end_ts") > ts_lit(params.as_of))
    return F.coalesce(F.col("valid_to").isNull() & listed & soon, F.lit(False))


def difference(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """What changed from one full extract to the next, one row for each subscription that differs."""
    compared = [c for c in CONTENT_COLUMNS if c != "subscription_id"]

    def side(extract: DataFrame, name: str) -> DataFrame:
        return extract.select("subscription_id", F.struct(*compared).alias(name))

    both = side(earlier, "old").join(side(later, "new"), "subscription_id", "full")
    unlike = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]
    names = F.array_join(F.array_compact(F.array(*unlike)), ", ")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(names != "", "changed")
    values = [F.coalesce("new", "old").getField(c).alias(c) for c in compared]
    rows = both.select("subscription_id", change.alias("change"), F.when(change == "changed", names).alias("changed_columns"), *values)
    return rows.where("change is not null")
