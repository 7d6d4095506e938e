"""Row builders of the contract reports.

Contracts are documents with no parent in the active state.  The base rows
pair each contract with every subscriber that is party to it (repeated
party rows repeat).  Addenda are active documents whose parent is such a
contract; they are reported under the parent's subscriber rows.

On addendum rows the subscriber column shows the parent contract's code (the
established layout of these reports); ``addendum_code="subscriber"`` shows
the subscriber's own account code instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.dates import is_due, not_expired
from termwatch.params import ReportParams
from termwatch.sources.staging import Tables

DateTest = Callable[[Column], Column]

CANDIDATE_COLUMNS = ("subject_id", "legal_name", "subscriber_code", "doc_id", "code", "remark", "end_ts")


def _test(date_test: DateTest | None, params: ReportParams) -> DateTest:
    return date_test if date_test is not None else (lambda end: is_due(end, params))


def active_contracts(tables: Tables, params: ReportParams) -> DataFrame:
    docs = tables.contract_docs
    return docs.where(F.col("parent_doc_id").isNull() & (F.col("state_id") == params.active_state_id))


def subscribers_as_parties(tables: Tables) -> DataFrame:
    return tables.subscribers.select("subject_id", "legal_name", F.col("code").alias("subscriber_code"))


def contract_parties(tables: Tables, params: ReportParams, contracts: DataFrame | None = None) -> DataFrame:
    """Active contracts x their parties x the subscribers row of each party."""
    contracts = active_contracts(tables, params) if contracts is None else contracts
    parties = tables.doc_parties.select("doc_id", "subject_id")
    rows = (
        contracts.select("doc_id", "code", "remark", "end_ts")
        .join(parties, "doc_id")
        .join(subscribers_as_parties(tables), "subject_id")
    )
    return rows.select(*CANDIDATE_COLUMNS)


def end_date_attributes(tables: Tables, params: ReportParams) -> DataFrame:
    """(doc_id, end) from the contractual end-date attribute; code as stored."""
    values = tables.where_text_equals("doc_values", "type_code", [params.end_date_code])
    return values.select("doc_id", F.col("date_value").alias("end"))


def contract_end_attributes(tables: Tables, params: ReportParams) -> DataFrame:
    """Contract parties x each end-date attribute value of the contract."""
    base = contract_parties(tables, params).drop("end_ts")
    return base.join(end_date_attributes(tables, params), "doc_id").select(
        "subject_id", "legal_name", "subscriber_code", "doc_id", "code", "remark", "end"
    )


def active_addenda(tables: Tables, params: ReportParams) -> DataFrame:
    docs = tables.contract_docs
    return docs.where(F.col("parent_doc_id").isNotNull() & (F.col("state_id") == params.active_state_id))


def _parent_columns(base: DataFrame, addendum_code: str, end_col: str | None = None) -> DataFrame:
    code = F.col("code") if addendum_code == "contract" else F.col("subscriber_code")
    cols = [
        F.col("doc_id").alias("parent_doc_id"),
        "subject_id",
        "legal_name",
        code.alias("parent_subscriber_code"),
    ]
    if end_col is not None:
        cols.append(F.col(end_col).alias("parent_end"))
    return base.select(*cols)


def addenda_own_date(
    tables: Tables, params: ReportParams, addenda: DataFrame, addendum_code: str = "contract"
) -> DataFrame:
    """Attach addenda to the subscriber rows of their parent; own end date kept.

    The parent rows are not filtered by date: an addendum may outlive its
    contract.  They are reduced to the parents of the given addenda first, so
    only the contracts that matter are joined with their parties.
    """
    parents = active_contracts(tables, params).join(
        addenda.select(F.col("parent_doc_id").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    base = contract_parties(tables, params, parents)
    joined = addenda.select("doc_id", "parent_doc_id", "code", "remark", "end_ts").join(
        _parent_columns(base, addendum_code), "parent_doc_id"
    )
    return joined.select(
        "subject_id",
        "legal_name",
        F.col("parent_subscriber_code").alias("subscriber_code"),
        "doc_id",
        "code",
        "remark",
        "end_ts",
        "parent_doc_id",
    )


def active_addenda_own_date(tables: Tables, params: ReportParams) -> DataFrame:
    """Unexpired active addenda under their active parent's subscriber rows."""
    addenda = active_addenda(tables, params).where(not_expired(F.col("end_ts"), params))
    return addenda_own_date(tables, params, addenda)


def contract_candidates(
    tables: Tables, params: ReportParams, addendum_code: str = "contract", date_test: DateTest | None = None
) -> DataFrame:
    """Distinct unexpired contracts and addenda, by their own end date.

    ``date_test`` (the due test by default) is applied before the distinct:
    it only reads ``end_ts``, one of the distinct fields, so the order does
    not change the result and the shuffle carries only the rows kept.
    """
    end = F.col("end_ts")
    keep = not_expired(end, params) & _test(date_test, params)(end)
    contracts = active_contracts(tables, params).where(keep)
    direct = contract_parties(tables, params, contracts)
    addenda = active_addenda(tables, params).where(keep)
    attached = addenda_own_date(tables, params, addenda, addendum_code).select(*CANDIDATE_COLUMNS)
    return direct.unionByName(attached).distinct()


def addenda_inherited_date(
    tables: Tables, params: ReportParams, base: DataFrame, addendum_code: str = "contract"
) -> DataFrame:
    """Active addenda of the given attribute rows, taking the parent's date."""
    addenda = active_addenda(tables, params).select("doc_id", "parent_doc_id", "code", "remark")
    parents = _parent_columns(base, addendum_code, end_col="end")
    joined = addenda.join(parents, "parent_doc_id")
    return joined.select(
        "subject_id",
        "legal_name",
        F.col("parent_subscriber_code").alias("subscriber_code"),
        "doc_id",
        "code",
        "remark",
        F.col("parent_end").alias("end"),
        "parent_doc_id",
    )


def addenda_inherited_attr_date(tables: Tables, params: ReportParams) -> DataFrame:
    base = contract_end_attributes(tables, params).where(not_expired(F.col("end"), params))
    return addenda_inherited_date(tables, params, base)


def contract_attr_candidates(
    tables: Tables, params: ReportParams, date_test: DateTest | None = None
) -> DataFrame:
    """Distinct unexpired contracts by attribute date, plus inheriting addenda."""
    end = F.col("end")
    keep = not_expired(end, params) & _test(date_test, params)(end)
    base = contract_end_attributes(tables, params).where(keep)
    attached = addenda_inherited_date(tables, params, base).drop("parent_doc_id")
    rows = base.unionByName(attached).distinct()
    return rows.withColumnRenamed("end", "end_ts")
