"""Report jobs: each takes a session and the folder of extracts.

Every job reads the staged tables from ``tables_dir`` and returns a lazy
DataFrame.  ``as_of`` defaults to the catalog's fixed reporting instant and
``days`` to the daily look-ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.operators import contracts, equipment, subscriptions
from termwatch.operators.groups import all_subscriber_tags, matching_groups as matching_groups_of
from termwatch.operators.ordering import order_columns, with_position
from termwatch.params import DEFAULT_DAYS, make_params
from termwatch.plans import reports
from termwatch.plans.union import expiry_reports_union as union_of_reports
from termwatch.sources.staging import load_tables


def _setup(spark: SparkSession, tables_dir: str, as_of, days: int, mode: str = "exact"):
    return load_tables(spark, tables_dir), make_params(as_of, days, mode)


# Exact-day reports.


def contract_expiry_report(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Active contracts and active addenda ending exactly ``days`` after as_of."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return reports.contract_report(tables, params)


def contract_attr_expiry_report(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Active contracts due by their end-date attribute, addenda inheriting it."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return reports.contract_attr_report(tables, params)


def subscription_expiry_report(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Top-level subscriptions ending exactly ``days`` after as_of."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return reports.subscription_report(tables, params)


def equipment_address_expiry_report(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Equipment whose main physical address ends exactly ``days`` after as_of."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return reports.equipment_address_report(tables, params)


def equipment_attr_expiry_report(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Equipment whose end-date attribute falls exactly ``days`` after as_of."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return reports.equipment_attr_report(tables, params)


# Window mode: everything ending after as_of and no later than the start of T.


def contract_expiry_within(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    tables, params = _setup(spark, tables_dir, as_of, days, "within")
    return reports.contract_report(tables, params)


def contract_attr_expiry_within(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    tables, params = _setup(spark, tables_dir, as_of, days, "within")
    return reports.contract_attr_report(tables, params)


def subscription_expiry_within(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    tables, params = _setup(spark, tables_dir, as_of, days, "within")
    return reports.subscription_report(tables, params)


def equipment_address_expiry_within(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    tables, params = _setup(spark, tables_dir, as_of, days, "within")
    return reports.equipment_address_report(tables, params)


def equipment_attr_expiry_within(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    tables, params = _setup(spark, tables_dir, as_of, days, "within")
    return reports.equipment_attr_report(tables, params)


# Corrected variants.


def contract_expiry_subscriber_codes(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Contract report whose addendum rows show the subscriber's own code."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return reports.contract_report(tables, params, addendum_code="subscriber")


def equipment_address_expiry_collapsed(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Address-based equipment report with links built once per owner and object."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return reports.equipment_address_report(tables, params, collapse=True)


def equipment_attr_expiry_collapsed(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Attribute-based equipment report with links built once per owner and object."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return reports.equipment_attr_report(tables, params, collapse=True)


# Ordered variants, with an explicit position.


def _ordered(report: DataFrame, first: str, keep_subject: bool) -> DataFrame:
    columns = report.columns if keep_subject else [c for c in report.columns if c != "subject_id"]
    return with_position(report.select(*columns), order_columns(first, columns))


def contract_expiry_ordered(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Contract report numbered by end date (ties broken by the other columns)."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return _ordered(reports.contract_report(tables, params), "end_ts", False)


def subscription_expiry_ordered(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Subscription report numbered by end date, as the digest shows it."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return _ordered(reports.subscription_report(tables, params), "end_ts", False)


def contract_attr_expiry_ordered(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Attribute-based contract report numbered by subscriber id."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return _ordered(reports.contract_attr_report(tables, params, keep_keys=True), "subject_id", True)


def equipment_address_expiry_ordered(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Address-based equipment report numbered by owner id."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return _ordered(reports.equipment_address_report(tables, params, keep_keys=True), "subject_id", True)


def equipment_attr_expiry_ordered(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Attribute-based equipment report numbered by owner id."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return _ordered(reports.equipment_attr_report(tables, params, keep_keys=True), "subject_id", True)


# Building blocks, exposed as jobs of their own.


def subscriber_group_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber with the names and addresses of its notification groups."""
    tables, params = _setup(spark, tables_dir, None, DEFAULT_DAYS)
    return all_subscriber_tags(tables, params)


def matching_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups selected for notification, with their directory name and e-mail."""
    tables, params = _setup(spark, tables_dir, None, DEFAULT_DAYS)
    return matching_groups_of(tables, params)


def contract_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active contract with each subscriber party to it."""
    tables, params = _setup(spark, tables_dir, None, DEFAULT_DAYS)
    return contracts.contract_parties(tables, params)


def contract_end_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active contract parties with each contractual end-date attribute value."""
    tables, params = _setup(spark, tables_dir, None, DEFAULT_DAYS)
    return contracts.contract_end_attributes(tables, params)


def active_addenda_own_date(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unexpired active addenda under their active parent's subscriber rows."""
    tables, params = _setup(spark, tables_dir, as_of, DEFAULT_DAYS)
    return contracts.active_addenda_own_date(tables, params)


def addenda_inherited_attr_date(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active addenda of contracts with an unexpired attribute date, taking it."""
    tables, params = _setup(spark, tables_dir, as_of, DEFAULT_DAYS)
    return contracts.addenda_inherited_attr_date(tables, params)


def root_subscription_details(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unexpired top-level subscriptions with customer and document."""
    tables, params = _setup(spark, tables_dir, as_of, DEFAULT_DAYS)
    return subscriptions.root_subscription_details(tables, params)


def equipment_main_address_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Owned equipment with an unexpired main physical address."""
    tables, params = _setup(spark, tables_dir, as_of, DEFAULT_DAYS)
    return equipment.equipment_main_address_rows(tables, params)


def equipment_attr_rows(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Owned equipment with an unexpired displayed end-date attribute."""
    tables, params = _setup(spark, tables_dir, as_of, DEFAULT_DAYS)
    return equipment.equipment_attr_rows(tables, params)


def equipment_open_contracts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per live equipment row, the documents of the open-ended subscriptions."""
    tables, params = _setup(spark, tables_dir, as_of, DEFAULT_DAYS)
    return equipment.open_contracts_per_live_row(tables, params)


def expiry_reports_union(spark: SparkSession, tables_dir: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """The five exact reports in one table, tagged by section."""
    tables, params = _setup(spark, tables_dir, as_of, days)
    return union_of_reports(tables, params)

