"""What to renew next: everything that ends under one contract, and how likely subscriptions are to be prolonged.

The likelihood is learned from the change log alone.  At moments in the past,
subscriptions that were about to end are sorted into cells by their number of
versions, the time from the last change to the end and the time left; the
share prolonged in a cell is the estimate for those that end soon now.  Shares
of small cells lean towards that of all, so that a few cases decide little.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions.dates import due_within, ts_lit
from termwatch.functions.text import split_addresses
from termwatch.operators import contracts, equipment
from termwatch.operators.groups import subscriber_tags
from termwatch.operators.versions import versions_until
from termwatch.params import ReportParams
from termwatch.session import materialize
from termwatch.sources.staging import Tables

#: Past moments from which shares are learned, a month apart: three years.
PAST_MOMENTS = 36
MONTH_DAYS = 30
#: Cells end here; more versions or a longer time since the last change share the last one.
MOST_VERSIONS = 5
MOST_MONTHS = 13
#: Cases of the overall share that are added to each cell.
OVERALL_CASES = 20
#: Share prolonged where the log holds no earlier end at all.
UNKNOWN_SHARE = 0.5

CELL = ["versions", "months_unchanged", "months_left"]


def ending_soon(known: DataFrame, moments: list[dt.datetime], days: int) -> DataFrame:
    """(subscription_id, end_ts, cell) of top-level subscriptions that were to end within ``days`` at each moment."""
    end, valid_to = F.col("end_ts"), F.col("valid_to")

    def about_to_end(moment):
        in_force = (F.col("valid_from") <= moment) & (valid_to.isNull() | (moment < valid_to))
        return in_force & (moment < end) & (end <= F.date_add(F.to_date(moment), days).cast("timestamp_ntz"))

    seen = F.explode(F.filter(F.array(*[ts_lit(m) for m in moments]), about_to_end))
    rows = known.where(F.col("parent_subscription_id").isNull() & end.isNotNull()).select("*", seen.alias("moment"))
    months = lambda since: F.floor(F.datediff(end, since) / MONTH_DAYS)
    return rows.select(
        "subscription_id",
        "end_ts",
        F.least("n_version", F.lit(MOST_VERSIONS)).alias("versions"),
        F.least(months(F.col("valid_from")), F.lit(MOST_MONTHS)).alias("months_unchanged"),
        months(F.col("moment")).alias("months_left"),
    )


def with_outcome(ended: DataFrame, known: DataFrame) -> DataFrame:
    """``ended`` with ``prolonged``: the version in force at ``end_ts`` has a later end or none.

    Ends are put in order among the versions of their subscription, so that
    one pass finds the version before each of them.
    """
    ends = ended.select("subscription_id", F.col("end_ts").alias("at"), F.struct("end_ts", *CELL).alias("asked"))
    versions = known.select("subscription_id", F.col("valid_from").alias("at"), F.struct("end_ts").alias("version"))
    order = Window.partitionBy("subscription_id").orderBy("at", F.col("asked").isNotNull())
    in_force = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    both = versions.unionByName(ends, allowMissingColumns=True).withColumn("then", in_force).where("asked is not null")
    last_end = F.col("then.end_ts")
    return both.select("asked.*", (last_end.isNull() | (last_end > F.col("asked.end_ts"))).alias("prolonged"))


def prolongation_likelihood(changes: DataFrame, params: ReportParams) -> DataFrame:
    """(subscription_id, end_ts, p_prolonged) for top-level subscriptions that end within ``params.days``.

    Only versions known at ``params.as_of`` are used.
    """
    number = F.row_number().over(Window.partitionBy("subscription_id").orderBy("valid_from"))
    known = versions_until(changes, params.as_of).withColumn("n_version", number)
    # The ends of all past cases have passed, so that their outcome is known.
    past = [params.as_of - dt.timedelta(days=params.days + MONTH_DAYS * back) for back in range(PAST_MOMENTS)]
    cases = with_outcome(ending_soon(known, past, params.days), known)
    cells = materialize(cases.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), F.count_if("prolonged").alias("n_prolonged")))
    overall = cells.agg((F.sum("n_prolonged") / F.sum("n")).alias("share")).first()["share"]
    overall = UNKNOWN_SHARE if overall is None else overall
    n, n_prolonged = F.coalesce("n", F.lit(0)), F.coalesce("n_prolonged", F.lit(0))
    share = (n_prolonged + OVERALL_CASES * overall) / (n + OVERALL_CASES)
    now = ending_soon(known, [params.as_of], params.days)
    return now.join(cells, CELL, "left").select("subscription_id", "end_ts", share.alias("p_prolonged"))


def ending_objects(tables: Tables, params: ReportParams) -> DataFrame:
    """(object_id, object_end): the next end of each object that a subscriber owns, by address or attribute."""
    ends = equipment.main_address_ends(tables, params).unionByName(equipment.attribute_ends(tables, params))
    first = ends.where(due_within(F.col("end_ts"), params)).groupBy("object_id").agg(F.min("end_ts").alias("object_end"))
    owned = tables.object_owners.join(tables.subscribers.select("subject_id"), "subject_id", "left_semi")
    return first.join(owned.select("object_id"), "object_id", "left_semi")


def ending_items(tables: Tables, params: ReportParams, contract_of: DataFrame) -> DataFrame:
    """(contract_id, kind, id, end_ts): the next end of each item under an active contract.

    ``contract_of`` has the top-level ``contract_id`` of each ``doc_id``.
    """
    active = tables.contract_docs.where(F.col("state_id") == params.active_state_id).select("doc_id", "end_ts")
    tops = contracts.active_contracts(tables, params).select(F.col("doc_id").alias("contract_id"))
    docs = active.join(contract_of, "doc_id").join(tops, "contract_id", "left_semi")
    kind = F.when(F.col("doc_id") == F.col("contract_id"), "contract").otherwise("addendum")
    of_docs = docs.select("contract_id", kind.alias("kind"), F.col("doc_id").alias("id"), "end_ts")

    values = contracts.end_date_attributes(tables, params).withColumnsRenamed({"doc_id": "contract_id", "end": "end_ts"})
    of_values = values.join(tops, "contract_id", "left_semi").select(
        "contract_id", F.lit("contract").alias("kind"), F.col("contract_id").alias("id"), "end_ts"
    )

    end = F.col("end_ts")
    running = tables.subscriptions.where(
        F.col("parent_subscription_id").isNull() & (end.isNull() | (end > ts_lit(params.as_of)))
    ).select("subscription_id", "object_id", "doc_id", "end_ts")
    service = F.struct(F.lit("subscription").alias("kind"), F.col("subscription_id").alias("id"), "end_ts")
    device = F.struct(F.lit("equipment").alias("kind"), F.col("object_id").alias("id"), F.col("object_end").alias("end_ts"))
    # Most subscriptions have nothing that ends soon; they go before the documents are joined.
    of_services = (
        running.join(ending_objects(tables, params), "object_id", "left")
        .select("doc_id", F.explode(F.array(service, device)).alias("item"))
        .where(due_within(F.col("item.end_ts"), params))
        .join(docs.select("doc_id", "contract_id"), "doc_id")
        .select("contract_id", "item.*")
    )
    soon = of_docs.unionByName(of_values).where(due_within(end, params)).unionByName(of_services)
    return soon.groupBy("contract_id", "kind", "id").agg(F.min("end_ts").alias("end_ts"))


def party_addresses(tables: Tables, params: ReportParams, listed: DataFrame) -> DataFrame:
    """(contract_id, emails): the group addresses of all parties of the listed contracts, each once."""
    parties = (
        tables.doc_parties.select(F.col("doc_id").alias("contract_id"), "subject_id")
        .join(listed, "contract_id", "left_semi")
        .join(tables.subscribers.select("subject_id"), "subject_id", "left_semi")
    )
    tags = subscriber_tags(tables, params, parties.select("subject_id"))
    pieces = parties.join(tags, "subject_id").select("contract_id", F.explode(split_addresses(F.col("emails"))).alias("email"))
    return pieces.groupBy("contract_id").agg(F.array_join(F.array_sort(F.collect_set("email")), ", ").alias("emails"))


def packages(tables: Tables, params: ReportParams, contract_of: DataFrame) -> DataFrame:
    """(contract_id, items, emails): one row for each contract under which anything ends soon."""
    items = materialize(ending_items(tables, params, contract_of))
    in_order = F.array_sort(F.collect_list(F.struct("end_ts", "kind", "id")))
    shown = F.transform(in_order, lambda item: F.struct(item["kind"].alias("kind"), item["id"].alias("id"), item["end_ts"].alias("end_ts")))
    listed = items.groupBy("contract_id").agg(shown.alias("items"))
    addresses = party_addresses(tables, params, items.select("contract_id").distinct())
    return listed.join(addresses, "contract_id", "left").select("contract_id", "items", "emails")
