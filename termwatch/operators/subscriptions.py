"""Row builders of the subscription reports.

Only top-level subscriptions (no parent) are reported.  A subscription needs
its customer among the subscribers and its document among the documents; the
document's state is not checked, and it may be a contract or an addendum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.dates import is_due, not_expired
from termwatch.params import ReportParams
from termwatch.sources.staging import Tables

DETAIL_COLUMNS = (
    "subscription_id", "customer_id", "legal_name", "subscriber_code", "contract_code", "legal_contract",
    "equipment", "service", "end_ts",
)


def customers(tables: Tables) -> DataFrame:
    return tables.subscribers.select(
        F.col("subject_id").alias("customer_id"), "legal_name", F.col("code").alias("subscriber_code")
    )


def documents(tables: Tables) -> DataFrame:
    return tables.contract_docs.select(
        "doc_id", F.col("code").alias("contract_code"), F.col("remark").alias("legal_contract")
    )


def root_subscriptions(
    tables: Tables, params: ReportParams, due_only: bool = False, date_test: Callable[[Column], Column] | None = None
) -> DataFrame:
    subs = tables.subscriptions
    end = F.col("end_ts")
    keep = F.col("parent_subscription_id").isNull() & not_expired(end, params)
    if due_only:
        keep = keep & is_due(end, params)
    if date_test is not None:
        keep = keep & date_test(end)
    return subs.where(keep)


def with_details(subs: DataFrame, tables: Tables, also: tuple[str, ...] = ()) -> DataFrame:
    """Inner joins to the customer and the document, as the report needs; further columns of ``subs`` in ``also`` stay."""
    rows = (
        subs.select("subscription_id", "customer_id", "doc_id", "object_label", "service", "end_ts", *also)
        .join(customers(tables), "customer_id")
        .join(documents(tables), "doc_id")
    )
    return rows.select(*DETAIL_COLUMNS[:6], F.col("object_label").alias("equipment"), "service", "end_ts", *also)


def root_subscription_details(
    tables: Tables, params: ReportParams, due_only: bool = False, date_test: Callable[[Column], Column] | None = None
) -> DataFrame:
    return with_details(root_subscriptions(tables, params, due_only, date_test), tables)
