"""Notification groups and the group tags attached to report rows.

A subscriber is told through the groups it belongs to whose names match
one of the LIKE patterns.  A group is itself a subject: its directory code
is its e-mail address and its directory name is what the reports show.
Tags are two lists per subscriber, sorted separately in descending code
point order and joined with ", ", with repeated memberships repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.params import ReportParams
from termwatch.sources.staging import Tables

TAG_COLUMNS = ("group_names", "emails")
#: Copies of a subscriber's tags among which its report rows are dealt.
TAG_COPIES = 8


def name_matches(name: F.Column, patterns: tuple[str, ...]) -> F.Column:
    """LIKE on the stored text: case, spaces and Unicode form all matter."""
    return reduce(lambda a, b: a | b, [name.like(p) for p in patterns])


def matching_groups(tables: Tables, params: ReportParams) -> DataFrame:
    """(group_id, group_name, email, directory_name) of the notification groups.

    The group dimension is small and fixed in size, so the directory join is
    left to Spark's size-checked broadcast.
    """
    groups = tables.subject_groups.where(name_matches(F.col("name"), params.group_patterns)).select(
        "group_id", F.col("name").alias("group_name")
    )
    directory = tables.subject_directory.select(
        F.col("subject_id").alias("group_id"),
        F.col("code").alias("email"),
        F.col("name").alias("directory_name"),
    )
    return groups.join(directory, "group_id", "left")


def subscriber_tags(tables: Tables, params: ReportParams, subjects: DataFrame | None = None) -> DataFrame:
    """(subject_id, group_names, emails) for subscribers with matching groups.

    ``subjects`` (a frame with a ``subject_id`` column) restricts the work to
    the subscribers a report actually lists; memberships are reduced by a
    semi-join before the aggregate, so only those rows are shuffled.
    """
    members = tables.group_members.select("subject_id", "group_id")
    if subjects is not None:
        members = members.join(subjects.select("subject_id"), "subject_id", "left_semi")
    groups = matching_groups(tables, params).select("group_id", "email", "directory_name")
    tagged = members.join(groups, "group_id")
    return tagged.groupBy("subject_id").agg(
        F.expr("listagg(directory_name, ', ') WITHIN GROUP (ORDER BY directory_name DESC)").alias("group_names"),
        F.expr("listagg(email, ', ') WITHIN GROUP (ORDER BY email DESC)").alias("emails"),
    )


def attach_tags(
    rows: DataFrame, tables: Tables, params: ReportParams, key: str = "subject_id", tags: DataFrame | None = None
) -> DataFrame:
    """Left-join the tags of each row's subscriber; untagged rows keep NULLs.

    All reports of one run join the same per-subscriber tag table, so a job
    that builds several reports aggregates the memberships once (Spark reuses
    the identical exchange) and each report's rows are computed once.

    One subscriber may hold a large share of the rows.  Each tag row is
    therefore joined in several copies, and a subscriber's rows are dealt to
    them by a hash of their contents.  ``tags`` replaces the table of all
    subscribers by one of those in ``rows``, where the caller has it.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(TAG_COPIES - 1)))
    tags = shared_tags(tables, params) if tags is None else tags
    tags = tags.withColumnRenamed("subject_id", key).withColumn("_copy", copies)
    dealt = rows.withColumn("_copy", F.pmod(F.hash(*rows.columns), F.lit(TAG_COPIES)))
    return dealt.join(tags, [key, "_copy"], "left").drop("_copy")


def shared_tags(tables: Tables, params: ReportParams) -> DataFrame:
    """The tag table of all subscribers with matching groups, one per table set."""
    cache_key = ("subscriber_tags", params.group_patterns)
    if cache_key not in tables.derived:
        tables.derived[cache_key] = subscriber_tags(tables, params)
    return tables.derived[cache_key]


def all_subscriber_tags(tables: Tables, params: ReportParams) -> DataFrame:
    """One row per subscriber with its tags (NULL when it has none)."""
    subscribers = tables.subscribers.select("subject_id")
    return subscribers.join(subscriber_tags(tables, params), "subject_id", "left")
