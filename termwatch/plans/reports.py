"""The five expiry reports.

Each report is ``(tables, params) -> DataFrame``.  With ``keep_keys=True`` the
subscriber id (``subject_id``) stays in the result, which the ordered
variants, the digests and the union need; otherwise only the display
columns remain.  With ``tagged=False`` the columns of the notification groups
are left out, for a caller that attaches them to several reports at once.
``params.mode`` picks the exact-day or the window test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions.text import or_absent
from termwatch.operators import contracts, equipment, subscriptions
from termwatch.operators.groups import TAG_COLUMNS, attach_tags
from termwatch.params import COLUMN_LABELS, ReportParams
from termwatch.schemas import (
    CONTRACT_REPORT_COLUMNS,
    EQUIPMENT_REPORT_COLUMNS,
    SUBSCRIPTION_REPORT_COLUMNS,
)
from termwatch.sources.staging import Tables


def _finish(
    rows: DataFrame, tables: Tables, params: ReportParams, columns: tuple[str, ...], keep_keys: bool, tagged: bool
) -> DataFrame:
    if tagged:
        rows = attach_tags(rows, tables, params)
    cols = (["subject_id"] if keep_keys else []) + [c for c in columns if tagged or c not in TAG_COLUMNS]
    return rows.select(*cols)


def contract_report(
    tables: Tables,
    params: ReportParams,
    keep_keys: bool = False,
    addendum_code: str = "contract",
    tagged: bool = True,
) -> DataFrame:
    """Active contracts and their active addenda due by their own end date."""
    rows = contracts.contract_candidates(tables, params, addendum_code=addendum_code)
    rows = rows.select(
        "subject_id",
        "legal_name",
        "subscriber_code",
        F.col("code").alias("contract_code"),
        or_absent(F.col("remark"), params.absent_text).alias("legal_contract"),
        "end_ts",
    )
    return _finish(rows, tables, params, CONTRACT_REPORT_COLUMNS, keep_keys, tagged)


def contract_attr_report(
    tables: Tables, params: ReportParams, keep_keys: bool = False, tagged: bool = True
) -> DataFrame:
    """Active contracts due by their end-date attribute; addenda inherit it."""
    rows = contracts.contract_attr_candidates(tables, params)
    rows = rows.select(
        "subject_id",
        "legal_name",
        "subscriber_code",
        F.col("code").alias("contract_code"),
        or_absent(F.col("remark"), params.absent_text).alias("legal_contract"),
        "end_ts",
    )
    return _finish(rows, tables, params, CONTRACT_REPORT_COLUMNS, keep_keys, tagged)


def subscription_report(
    tables: Tables, params: ReportParams, keep_keys: bool = False, tagged: bool = True
) -> DataFrame:
    """Top-level subscriptions that are due, with customer and document."""
    rows = subscriptions.root_subscription_details(tables, params, due_only=True)
    rows = rows.withColumnRenamed("customer_id", "subject_id")
    return _finish(rows, tables, params, SUBSCRIPTION_REPORT_COLUMNS, keep_keys, tagged)


def equipment_report_from_ends(
    tables: Tables, params: ReportParams, ends: DataFrame, keep_keys: bool, collapse: bool, tagged: bool = True
) -> DataFrame:
    rows = equipment.equipment_report_rows(tables, params, ends, collapse=collapse)
    rows = rows.select(
        "subject_id",
        "legal_name",
        "subscriber_code",
        or_absent(F.col("contract_code"), params.absent_text).alias("contract_code"),
        or_absent(F.col("legal_contract"), params.absent_text).alias("legal_contract"),
        "equipment",
        "end_ts",
    )
    return _finish(rows, tables, params, EQUIPMENT_REPORT_COLUMNS, keep_keys, tagged)


def equipment_address_report(
    tables: Tables, params: ReportParams, keep_keys: bool = False, collapse: bool = False, tagged: bool = True
) -> DataFrame:
    """Equipment whose main physical address is due."""
    ends = equipment.main_address_ends(tables, params)
    return equipment_report_from_ends(tables, params, ends, keep_keys, collapse, tagged)


def equipment_attr_report(
    tables: Tables, params: ReportParams, keep_keys: bool = False, collapse: bool = False, tagged: bool = True
) -> DataFrame:
    """Equipment whose displayed end-date attribute is due."""
    ends = equipment.attribute_ends(tables, params)
    return equipment_report_from_ends(tables, params, ends, keep_keys, collapse, tagged)


REPORTS = {
    "equipment_address": equipment_address_report,
    "contract": contract_report,
    "contract_attr": contract_attr_report,
    "subscription": subscription_report,
    "equipment_attr": equipment_attr_report,
}


def with_display_labels(report: DataFrame) -> DataFrame:
    """The report with its columns renamed to their display labels, in order.

    Labels such as ``Юр.лицо`` contain a dot, so later references need
    backticks.  Columns without a label (ids, positions) are dropped.
    """
    return report.select(*[F.col(c).alias(COLUMN_LABELS[c]) for c in report.columns if c in COLUMN_LABELS])
