from __future__ import annotations

import pytest

from termwatch.plans import reports
from termwatch.schemas import (
    CONTRACT_REPORT_COLUMNS,
    EQUIPMENT_REPORT_COLUMNS,
    SUBSCRIPTION_REPORT_COLUMNS,
)

from golden import PARAMS, expected_rows, golden_tables

COLUMNS = {
    "contract": CONTRACT_REPORT_COLUMNS,
    "contract_attr": CONTRACT_REPORT_COLUMNS,
    "subscription": SUBSCRIPTION_REPORT_COLUMNS,
    "equipment_address": EQUIPMENT_REPORT_COLUMNS,
    "equipment_attr": EQUIPMENT_REPORT_COLUMNS,
}


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.mark.parametrize("name", list(COLUMNS))
def test_report_rows_match_golden(spark, tables, name):
    df = reports.REPORTS[name](tables, PARAMS)
    assert tuple(df.columns) == COLUMNS[name]
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == expected_rows(name)


def test_day_zero_keeps_only_equipment_ending_at_as_of(spark, tables):
    params = PARAMS.with_(days=0)
    assert reports.subscription_report(tables, params).count() == 0
    rows = reports.equipment_address_report(tables, params).collect()
    assert len(rows) == 1 and rows[0]["subscriber_code"] == "U1"


def test_sixty_days_gives_empty_reports(spark, tables):
    params = PARAMS.with_(days=60)
    for build in reports.REPORTS.values():
        assert build(tables, params).count() == 0


def test_collapsed_equipment_counts_pairs_once(spark, tables):
    rows = reports.equipment_address_report(tables, PARAMS, collapse=True).collect()
    by_code = sorted((r["subscriber_code"], r["contract_code"]) for r in rows)
    assert by_code == [("U1", "C10"), ("U1", "C12"), ("U2", "Отсутствует"), ("U3", "Отсутствует")]


def test_addendum_rows_can_show_the_subscriber_code(spark, tables):
    rows = reports.contract_report(tables, PARAMS, addendum_code="subscriber").collect()
    codes = sorted(r["subscriber_code"] for r in rows)
    assert codes == ["U1", "U1", "U2", "U2", "U3"]


def test_display_labels_rename_in_order_and_drop_ids(spark, tables):
    labelled = reports.with_display_labels(reports.equipment_address_report(tables, PARAMS, keep_keys=True))
    assert labelled.columns == [
        "Юр.лицо", "Абонент", "Договр", "Юр.договор", "Оборудование", "Дата окончания", "Группа", "E-mail",
    ]
    assert labelled.select("`Юр.лицо`").count() == 7
