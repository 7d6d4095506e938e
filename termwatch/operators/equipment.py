"""Row builders of the equipment reports.

Live rows pair each owner of an object with each of the object's unexpired
end dates (the main physical address, or the displayed end-date attribute)
and the owner's subscribers row; repeats are kept.

The report then links each live row to the documents of the owner's
open-ended subscriptions on the object.  Because the links are built from
*all* live rows of the (owner, object) pair, a due row appears once per link
of every live row of its pair:

* ``k x m`` times per document when the pair has ``k`` live rows and ``m``
  open-ended subscriptions with that document,
* ``k`` times (with no document) when the pair has no subscription at all,
* once (with no document) when all its subscriptions are dated.

Rather than joining live rows with live rows, this module counts ``k`` and
``m`` per pair with map-side partial aggregation and replicates each due row
by its multiplicity.  Only the pairs that have a due row are aggregated.
``collapse=True`` counts each pair once (``k = 1``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions.dates import is_due, not_expired, run_of
from termwatch.params import ReportParams
from termwatch.session import materialize
from termwatch.sources.staging import Tables

PAIR = ["subject_id", "object_id"]
LIVE_COLUMNS = ("subject_id", "object_id", "equipment", "end_ts", "legal_name", "subscriber_code")


def main_address_ends(tables: Tables, params: ReportParams) -> DataFrame:
    addresses = tables.where_text_equals("object_addresses", "is_main", ["Y"])
    keep = (F.col("addr_type_id") == params.fact_address_type_id) & not_expired(
        F.col("end_ts"), params, inclusive=True
    )
    return addresses.where(keep).select("object_id", "end_ts")


def attribute_ends(tables: Tables, params: ReportParams) -> DataFrame:
    values = tables.object_values
    keep = (
        F.col("value_type_id").isin(list(params.end_attribute_types))
        & not_expired(F.col("date_value"), params, inclusive=True)
        & F.col("visual_value").isNotNull()
    )
    return values.where(keep).select("object_id", F.col("date_value").alias("end_ts"))


def live_rows(tables: Tables, ends: DataFrame, with_names: bool = True) -> DataFrame:
    """Owners x unexpired end rows of the object x the owner's subscribers row."""
    owners = tables.object_owners.select("subject_id", "object_id")
    subscribers = tables.subscribers.select("subject_id", "legal_name", F.col("code").alias("subscriber_code"))
    rows = owners.join(ends, "object_id").join(subscribers, "subject_id")
    if not with_names:
        return rows
    names = tables.object_directory.select("object_id", F.col("name").alias("equipment"))
    return rows.join(names, "object_id", "left").select(*LIVE_COLUMNS)


def equipment_main_address_rows(tables: Tables, params: ReportParams) -> DataFrame:
    return live_rows(tables, main_address_ends(tables, params))


def equipment_attr_rows(tables: Tables, params: ReportParams) -> DataFrame:
    return live_rows(tables, attribute_ends(tables, params))


def pair_subscriptions(tables: Tables, pairs: DataFrame) -> DataFrame:
    subs = tables.subscriptions.select(
        F.col("customer_id").alias("subject_id"), "object_id", "doc_id", "end_ts"
    )
    return subs.join(pairs, PAIR, "left_semi")


def pair_links(tables: Tables, subs: DataFrame) -> DataFrame:
    """(pair, is_open, contract_code, legal_contract, n): what each pair's rows are linked to.

    One row for each document of open-ended subscriptions, with their number;
    if all subscriptions of the pair are dated, one row without a document.
    Subscriptions are read once.
    """
    docs = tables.contract_docs.select(
        "doc_id", F.col("code").alias("contract_code"), F.col("remark").alias("legal_contract")
    )
    is_open = F.col("end_ts").isNull()
    kept = subs.select(*PAIR, is_open.alias("is_open"), F.when(is_open, F.col("doc_id")).alias("doc_id"))
    # Counted before the documents are joined, so that a pair with very many subscriptions is one row for each of them.
    counted = kept.groupBy(*PAIR, "is_open", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    links = counted.join(docs, "doc_id", "left").drop("doc_id")
    any_open = F.max("is_open").over(Window.partitionBy(*PAIR))
    return links.withColumn("any_open", any_open).where(F.col("is_open") | ~F.col("any_open")).drop("any_open")


def equipment_report_rows(
    tables: Tables, params: ReportParams, ends: DataFrame, collapse: bool = False
) -> DataFrame:
    """Due live rows with their link documents, repeated as the report lists them.

    Only objects with a due end matter, so the end rows are reduced to those
    objects before they meet the owners and subscribers; the multiplicity
    still counts every row of each due pair that was live at the run which
    lists it.  The reduced live rows are materialized once, as they feed the
    due rows, the pair counts and the pair set.  Rows are repeated last.
    """
    end = F.col("end_ts")
    due_objects = ends.where(is_due(end, params, inclusive=True)).select("object_id").distinct()
    live = materialize(live_rows(tables, ends.join(due_objects, "object_id", "left_semi"), with_names=False))
    due = live.where(is_due(end, params, inclusive=True)).withColumn("run", run_of(end, params))
    listed = due.select(*PAIR, "run").distinct()
    if collapse:
        counts = listed.withColumn("live_rows", F.lit(1).cast("long"))
    else:
        alive = live.select(*PAIR, "end_ts").join(listed, PAIR).where(F.col("end_ts") >= F.col("run"))
        counts = alive.groupBy(*PAIR, "run").agg(F.count(F.lit(1)).alias("live_rows"))
    links = pair_links(tables, pair_subscriptions(tables, due.select(*PAIR).distinct()))
    repeat = (
        F.when(F.col("is_open"), F.col("live_rows") * F.col("n"))
        .when(F.col("is_open").isNull(), F.col("live_rows"))
        .otherwise(F.lit(1).cast("long"))
    )
    names = tables.object_directory.select("object_id", F.col("name").alias("equipment"))
    rows = due.join(counts, [*PAIR, "run"]).join(links, PAIR, "left").join(names, "object_id", "left")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), repeat))
    return rows.select(*LIVE_COLUMNS, "contract_code", "legal_contract", copies.alias("_copy")).drop("_copy")


def open_contracts_per_live_row(tables: Tables, params: ReportParams) -> DataFrame:
    """(subject_id, object_id, contract_code, legal_contract) per live address row.

    Each live row yields one row per open-ended subscription of its pair (with
    that subscription's document, if any), one empty row when the pair has no
    subscription at all, and nothing when all its subscriptions are dated.
    """
    live = live_rows(tables, main_address_ends(tables, params), with_names=False)
    counts = live.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("live_rows"))
    links = pair_links(tables, pair_subscriptions(tables, counts.select(*PAIR)))
    joined = counts.join(links, PAIR, "left").where(F.coalesce("is_open", F.lit(True)))
    repeat = F.col("live_rows") * F.coalesce(F.col("n"), F.lit(1).cast("long"))
    rows = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), repeat)))
    return rows.select(*PAIR, "contract_code", "legal_contract")


def pair_weights(tables: Tables, live: DataFrame) -> DataFrame:
    """(subject_id, object_id, weight): report rows per live row of each pair.

    The total over the pair's links: ``k x m`` with ``m`` open-ended
    subscriptions, ``k`` with no subscription at all, else 1.
    """
    counts = live.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("live_rows"))
    subs = pair_subscriptions(tables, counts.select(*PAIR))
    stats = subs.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_subs"),
        F.count(F.when(F.col("end_ts").isNull(), F.lit(1))).alias("n_open"),
    )
    joined = counts.join(stats, PAIR, "left")
    weight = (
        F.when(F.col("n_open") > 0, F.col("live_rows") * F.col("n_open"))
        .when(F.col("n_subs").isNull(), F.col("live_rows"))
        .otherwise(F.lit(1).cast("long"))
    )
    return joined.select(*PAIR, weight.alias("weight"))
