"""Jobs on the change log against plain replays, on small logs with late, repeated and clashing versions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from termwatch.params import make_params
from termwatch.plans import change_jobs
from termwatch.schemas import ALL_SCHEMAS, SCHEMAS
from termwatch.sinks.published import last_number, publish, read_batches, read_version
from termwatch.streaming import latest_state

from golden import ROWS, write_golden_folder

AS_OF = dt.datetime(2024, 1, 15, 12, 0)
DAYS = 4
COLUMNS = SCHEMAS["subscriptions"].names


def made_up_log(seed: int) -> list[tuple]:
    """Versions of 150 invented subscriptions over two months, some at the same moment, some delivered twice."""
    rng = random.Random(seed)
    moment = lambda first, last: dt.datetime(2023, 12, 1) + dt.timedelta(hours=rng.randint(24 * first, 24 * last))
    rows = []
    for subscription in range(150):
        for _ in range(rng.randint(1, 6)):
            end = rng.choice([None, moment(20, 60), moment(30, 60), moment(40, 52) - dt.timedelta(seconds=rng.choice([1, 2]))])
            customer, doc = rng.choice([1, 2, 2, 3, 99]), rng.choice([10, 11, 12, 14, None, 999])
            rows.append((subscription, customer, 501, doc, rng.choice([None] * 5 + [7]), end, rng.choice(["", "Router", None]), "TV", moment(0, 50)))
            if rng.random() < 0.2:
                rows.append((*rows[-1][:6], "same moment", "VPN", rows[-1][-1]))
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return [(at, *row) for at, row in enumerate(rows)]


@pytest.fixture(scope="module")
def log():
    return made_up_log(5)


@pytest.fixture(scope="module")
def extract(log):
    """The extract holds one version of two thirds of the subscriptions, at times one that the log lacks."""
    rng, rows = random.Random(6), {}
    for _, *row in log:
        if row[0] % 3:
            rows[row[0]] = tuple(row[:7]) + ("of the extract", row[8] + dt.timedelta(hours=rng.choice([0, 0, 5, -700])))
    return [*rows.values(), (1000, 1, 2, 3, None, None, "only here", "", AS_OF)]


@pytest.fixture(scope="module")
def folder(spark, log, extract):
    return write_golden_folder(spark, tempfile.mkdtemp(prefix="run-"), subscription_changes=log, subscriptions=extract)


def in_force(log, moment=dt.datetime.max) -> dict[int, tuple]:
    latest = {}
    for change, *row in log:
        if row[-1] <= moment:
            latest[row[0]] = max(latest.get(row[0], (dt.datetime.min,)), (row[-1], change, tuple(row)))
    return {s: v[2] for s, v in latest.items()}


def listed(rows: dict[int, tuple], as_of: dt.datetime, days: int) -> dict[tuple, tuple]:
    """(subscription, due date) to its row in the report of one run."""
    customers, docs, found = {r[0]: r for r in ROWS["subscribers"]}, {r[0]: r for r in ROWS["contract_docs"]}, {}
    for sub, customer, _, doc, parent, end, label, service, _ in rows.values():
        if parent is None and end and end > as_of and customer in customers and doc in docs:
            due = (end + dt.timedelta(seconds=1)).date()
            if due == as_of.date() + dt.timedelta(days=days):
                found[sub, due] = (*customers[customer][1:], docs[doc][2], docs[doc][3], label or None, service, end)
    return found


def all_runs(log) -> list[tuple[dt.datetime, dict[tuple, tuple]]]:
    runs = [AS_OF - dt.timedelta(days=n) for n in range(80)]
    return [(run, listed(in_force(log, run), run, DAYS)) for run in runs]


def without_empty(row) -> tuple:
    return tuple(None if v == "" else v for v in row)


def test_refresh_takes_the_last_version_whole_and_only_once(spark, folder, log, extract, scratch):
    expected = {r[0]: r for r in extract}
    for sub, row in in_force(log).items():
        if sub not in expected or row[-1] >= expected[sub][-1]:
            expected[sub] = row
    for _ in range(2):
        found = change_jobs.subscriptions_refresh(spark, folder, f"{scratch}/table")
        assert found.columns == COLUMNS
        assert Counter(map(tuple, found.collect())) == Counter(map(without_empty, expected.values()))
    assert last_number(spark, f"{scratch}/table") == 2


def plain_history(log, extract) -> set[tuple]:
    counted = {(r[0], r[-1]): r for r in extract} | {(r[0], r[-1]): tuple(r) for _, *r in sorted(log)}
    result = set()
    for (sub, start), row in counted.items():
        later = [s for other, s in counted if other == sub and s > start]
        result.add((*without_empty(row[:-1]), start, min(later, default=None)))
    return result


def test_history_has_no_gaps_and_can_be_extended(spark, folder, log, extract, scratch):
    whole = change_jobs.subscription_history(spark, folder, f"{scratch}/whole").collect()
    assert len(whole) == len(set(whole)) and {tuple(r) for r in whole} == plain_history(log, extract)
    # The log arrives in two parts; both hold versions older than the other's.
    for part in (log[:300], log[300:], log[200:400]):
        write_golden_folder(spark, f"{scratch}/in", subscription_changes=part, subscriptions=extract)
        found = change_jobs.subscription_history(spark, f"{scratch}/in", f"{scratch}/parts").collect()
    assert Counter(found) == Counter(whole)


def test_extract_changes_lead_from_one_extract_to_the_next(spark, folder, log, extract):
    rows = change_jobs.subscription_extract_changes(spark, folder).collect()
    state = {r[0]: without_empty(r[:-1]) for r in extract}
    later = {s: without_empty(r[:-1]) for s, r in in_force(log).items()}
    assert {r.change for r in rows} == {"added", "removed", "changed"}
    for row in rows:
        before = state.pop(row.subscription_id, None)
        after = (row.subscription_id, *row[3:])
        if row.change == "changed":
            unlike = [c for c, a, b in zip(COLUMNS, before, after) if a != b]
            assert unlike and row.changed_columns == ", ".join(unlike)
        else:
            assert row.changed_columns is None and (before is None) == (row.change == "added")
        if row.change != "removed":
            state[row.subscription_id] = after
    assert state == later


def test_corrections_equal_a_replay_of_every_run(spark, folder, log):
    announced = {key: row for _, report in all_runs(log) for key, row in report.items()}
    now = in_force(log, AS_OF)
    current = {key: row for days in range(DAYS + 1) for key, row in listed(now, AS_OF, days).items()}
    expected = {(*key, "missed", *row) for key, row in current.items() if key not in announced}
    expected |= {(*key, "withdrawn", *row) for key, row in announced.items() if row[-1] > AS_OF and key not in current}
    found = change_jobs.subscription_alert_corrections(spark, folder, AS_OF, DAYS).collect()
    assert {tuple(r)[:-2] for r in found} == expected and len(found) == len(expected)
    assert {r[2] for r in expected} == {"missed", "withdrawn"}
    assert all(r.emails == "z@example.org, a@example.org" for r in found if r.legal_name == "Alpha LLC")


def test_outcomes_equal_a_replay_of_every_run(spark, folder, log):
    now, months = in_force(log, AS_OF), {}
    for _, report in all_runs(log):
        for (sub, _), row in report.items():
            if (end := row[-1]) <= AS_OF:
                last = now[sub][5]
                kind = 1 if last is None or last > end else 2 if last < end else 3
                counts = months.setdefault(end.date().replace(day=1), [0, 0, 0, 0])
                counts[0] += 1
                counts[kind] += 1
    found = change_jobs.subscription_alert_outcomes(spark, folder, AS_OF, DAYS).collect()
    assert {r[0]: list(r)[1:] for r in found} == months and len(months) > 1 and len(found) == len(months)


def test_latest_state_stream_withdraws_overtaken_alerts(spark, folder, log, extract, scratch):
    """In any order of arrival, over several micro-batches and a restart, the alerts equal the report over latest versions."""
    days = 20
    params = make_params(AS_OF, days, "within")
    now = in_force(log)
    expected = {}
    for ahead in range(days + 1):
        for (sub, _), row in listed(now, AS_OF, ahead).items():
            if row[-1] <= dt.datetime(2024, 2, 4):
                expected[sub] = row
    kwargs = dict(changes_dir=f"{scratch}/in", output_path=f"{scratch}/out", checkpoint_path=f"{scratch}/state", max_files_per_trigger=1)
    seen = []
    for first, last in ((0, 300), (300, len(log))):
        for at in range(first, last, 150):
            rows = spark.createDataFrame(log[at : min(at + 150, last)], ALL_SCHEMAS["subscription_changes"])
            rows.coalesce(1).write.parquet(f"{scratch}/in/subscription_changes-{at:04}.parquet")
        found = latest_state.latest_subscription_alerts(spark, folder, params, **kwargs).collect()
        seen.append({r.subscription_id for r in found})
    assert {r.subscription_id: tuple(r)[1:8] for r in found} == expected and len(found) == len(expected)
    assert {r.subscription_id: r.changed_ts for r in found} == {s: now[s][-1] for s in expected}
    assert seen[0] - seen[1], "no alert was withdrawn"


def test_a_published_batch_replaces_itself(spark, scratch):
    path, schema = f"{scratch}/t", "id bigint"
    assert read_version(spark, path, schema) is None and read_batches(spark, path, schema).count() == 0
    for number, n in ((0, 3), (1, 2), (0, 4)):
        publish(spark.range(n), path, number)
    assert Counter(r.number for r in read_batches(spark, path, schema).collect()) == {0: 4, 1: 2}
    # A run that stopped before it was published is not seen.
    spark.range(9).write.parquet(f"{path}/data/run=stopped")
    assert read_version(spark, path, schema).count() == 2
