"""Digests, routing, order and checks against rows and texts written out from the small hand-made data set."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from pyspark.sql import functions as F
from termwatch.operators.groups import attach_tags
from termwatch.plans import analytics_jobs, hierarchy_jobs, quality_jobs, report_jobs
from termwatch.schemas import SCHEMAS
from termwatch.sources.staging import stage

from golden import AS_OF, EXPECTED, PARAMS, TAGS, golden_tables, ts, write_golden_folder

SECTIONS = [
    ("По Оборудованию", "equipment_address", False),
    ("По Договорам", "contract", True),
    ("По Договорам. Доп параметр", "contract_attr", False),
    ("По Подпискам", "subscription", True),
    ("По Дате окончания БЗ", "equipment_attr", False),
]
LABELS = {
    "contract": ["Юр.лицо", "Абонент", "Договр", "Юр.договор", "Дата окончания", "Группа", "E-mail"],
    "subscription": ["Юр.лицо", "Абонент", "Договр", "Юр.договор", "Оборудование", "Подписка", "Дата окончания", "Группа", "E-mail"],
    "equipment": ["Юр.лицо", "Абонент", "Договр", "Юр.договор", "Оборудование", "Дата окончания", "Группа", "E-mail"],
}


@pytest.fixture(scope="module")
def folder(spark):
    return write_golden_folder(spark, tempfile.mkdtemp(prefix="run-"))


def ordered(report: str, by_date: bool) -> list[tuple]:
    """Rows as a digest shows them; subscriber ids rise with the names here."""
    known = [row + TAGS[row[0]] for row in EXPECTED[report]]
    end = next(i for i, v in enumerate(known[0]) if isinstance(v, dt.datetime))
    nulls_first = lambda row: [(v is not None, str(v)) for v in row]
    return sorted(known, key=lambda row: ([row[end] if by_date else row[0]], nulls_first(row)))


def mailing_list(rows: list[tuple]) -> str:
    return ", ".join(sorted({row[-1] for row in rows if row[-1] is not None}))


def cell(value) -> str:
    text = "" if value is None else str(value)
    return "<td>" + text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") + "</td>"


def html_table(report: str, rows: list[tuple]) -> str:
    labels = LABELS[report.split("_")[0]]
    lines = ["".join(f"<th>{x}</th>" for x in labels)] + ["".join(map(cell, row)) for row in rows]
    return '<table class="blue_light" style="font-size:x-small">' + "".join(f"<tr>{x}</tr>" for x in lines) + "</table>"


def digest(rows_of: dict[str, list[tuple]], days: int = 120) -> str:
    body = f"<br><br>Информация за {days} дней до наступления даты окончания по следующим позициям:<br>"
    for title, report, _ in SECTIONS:
        rows = rows_of.get(report, [])
        table = html_table(report, rows) if rows else "Нет данных"
        body += f"<h3>{title}</h3>Список рассылки:<br>{mailing_list(rows)}<br>{table}"
    return body


def test_ordered_reports_number_every_row(spark, folder):
    for job, report, by_date in (
        (report_jobs.contract_expiry_ordered, "contract", True),
        (report_jobs.equipment_address_expiry_ordered, "equipment_address", False),
    ):
        rows = sorted(job(spark, folder, AS_OF).drop("subject_id").collect())
        assert [tuple(r) for r in rows] == [(at, *row) for at, row in enumerate(ordered(report, by_date), 1)]


def test_window_mode_ends_with_the_start_of_the_target_day(spark, scratch):
    ends = ["2024-01-15 12:00:00", "2024-01-15 12:00:01", "2024-05-13 23:59:59", "2024-05-14 00:00:00", "2024-05-14 00:00:01"]
    subs = [(i, 1, 501, 10, None, ts(end), "Router", "x", AS_OF) for i, end in enumerate(ends)] + [(9, 1, 501, 10, None, None, "", "", AS_OF)]
    found = report_jobs.subscription_expiry_within(spark, write_golden_folder(spark, scratch, subscriptions=subs), AS_OF).collect()
    assert sorted(str(r.end_ts) for r in found) == ends[1:4]


def test_workloads_count_rows_for_groups_and_addresses(spark, folder):
    rows = [(number, row) for number, (_, report, by_date) in enumerate(SECTIONS, 1) for row in ordered(report, by_date)]
    groups = {101: ["Alpha LLC"], 102: ["Alpha LLC", "Beta LLC"], 103: ["Beta LLC"]}
    expected = {}
    for group, names in groups.items():
        for number in range(1, 6):
            if mine := [row[0] for n, row in rows if n == number and row[0] in names]:
                expected[group, number] = (len(mine), len(set(mine)))
    found = analytics_jobs.group_expiry_workload(spark, folder, AS_OF).collect()
    assert {(r.group_id, r.section): (r.n_rows, r.n_subscribers) for r in found} == expected
    totals = {r.legal_name: r.n_total for r in analytics_jobs.subscriber_expiry_summary(spark, folder, AS_OF).collect()}
    assert totals == {name: sum(row[0] == name for _, row in rows) for name in TAGS}


def test_subscribers_whom_no_alert_reaches(spark, scratch):
    people = [(i, f"Name {i}", "") for i in range(1, 7)]
    subs = [(i, i, 501, 10, None, ts("2024-03-01 00:00:00") + dt.timedelta(days=i), "", "", AS_OF) for i in range(1, 7)]
    directory = [(101, "z@example.org", "АО_North"), (102, ", ", "КМ_South"), (103, "x@example.org", "other")]
    members = [(1, 101), (2, 102), (3, 103), (4, 103), (4, 102), (5, 999)]
    write_golden_folder(
        spark, scratch, subscribers=people, subscriptions=[*subs, (9, 2, 1, 10, None, ts("2024-02-01 00:00:00"), "", "", AS_OF)], group_members=members,
        subject_directory=directory, subject_groups=[(i, name) for i, _, name in directory], doc_parties=[], object_owners=[],
    )
    found = {r.subject_id: tuple(r)[1:] for r in quality_jobs.subscribers_without_recipient(spark, scratch, AS_OF).collect()}
    reasons = {2: "no_address", 3: "no_matching_group", 4: "no_address", 5: "no_matching_group", 6: "no_group"}
    assert {i: r[2] for i, r in found.items()} == reasons
    assert found[2] == ("Name 2", None, "no_address", 2, ts("2024-02-01 00:00:00"))


def test_services_that_no_contract_covers(spark, scratch):
    past, early, future = ts("2024-01-15 12:00:00"), ts("2023-01-01 00:00:00"), ts("2024-01-15 12:00:01")
    docs = [
        (1, None, "", "", early, 1), (2, 1, "", "", past, 1), (3, 2, "", "", future, 2),  # ended; the later addendum is closed
        (4, None, "", "", early, 1), (5, 4, "", "", early, 3), (6, 5, "", "", None, 1),  # an open addendum two levels down
        (7, None, "", "", None, None), (8, 9, "", "", None, 1), (9, 8, "", "", None, 1), (10, 77, "", "", None, 1), (11, None, "", "", future, 1),
    ]
    subs = [(100 + doc[0], doc[0] % 3 + 1, 1, doc[0], 5, None, "", "", AS_OF) for doc in docs]
    subs += [(200, 99, 1, None, None, future, "", "", AS_OF), (201, 1, 1, 1, None, past, "", "", AS_OF), (202, 1, 1, 555, None, None, "", "", AS_OF)]
    found = hierarchy_jobs.services_without_contract(spark, write_golden_folder(spark, scratch, contract_docs=docs, subscriptions=subs), AS_OF).collect()
    assert {r.subscription_id: (r.contract_id, r.reason, r.covered_until) for r in found} == {
        **{100 + i: (1, "ended", past) for i in (1, 2, 3)}, 107: (7, "not_active", None),
        **{i: (None, "no_contract", None) for i in (108, 109, 110, 200, 202)},
    }
    emails = {r.customer_id: r.emails for r in found}
    assert emails[99] is None and emails[1] == TAGS["Gamma LLC"][1] or emails[1] == TAGS["Alpha LLC"][1]


def test_equipment_reports_read_subscriptions_once(spark, folder):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        report_jobs.equipment_address_expiry_report(spark, folder, AS_OF).explain()
    assert out.getvalue().count("subscriptions.parquet") == 1


def test_tags_of_a_large_subscriber_are_joined_in_many_tasks(spark):
    tables = golden_tables(spark)
    rows = spark.range(8000).select(F.lit(1).cast("long").alias("subject_id"), "id")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for key, value in zip(before, ("-1", "false")):
            spark.conf.set(key, value)
        tagged = attach_tags(rows, tables, PARAMS)
        shares = [r["count"] for r in tagged.groupBy(F.spark_partition_id()).count().collect()]
        assert tagged.where(F.col("emails") == TAGS["Alpha LLC"][1]).count() == 8000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(shares) > 2 and max(shares) < 5000


def test_a_bad_value_fails_in_lenient_sessions_too(spark):
    raw = spark.createDataFrame([("7", "x"), ("seven", "y")], "subject_id string, object_id string").withColumn("object_id", F.lit(1))
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert stage(raw.limit(1), SCHEMAS["object_owners"]).first().subject_id == 7
        with pytest.raises(Exception, match="subject_id is no bigint: seven"):
            stage(raw, SCHEMAS["object_owners"]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_memberships_are_read_once_for_all_reports(spark, folder):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        report_jobs.expiry_reports_union(spark, folder, AS_OF).explain()
    assert plan.getvalue().count("ReadSchema: struct<subject_id:bigint,group_id:bigint>") == 1
