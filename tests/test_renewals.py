"""Renewal packages against rows written out by hand, and likelihoods against a plain replay of a small log."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from termwatch.plans import renewal_jobs
from termwatch.schemas import ALL_SCHEMAS

from golden import AS_OF, ROWS, ts, write_golden_folder
from test_versions import in_force, made_up_log

LAST_DAY = ts("2024-05-14 00:00:00")
ALPHA, BETA = "a@example.org, z@example.org", "a@example.org, m@example.org"
PACKAGES = {
    10: ([("contract", 10, ts("2024-05-13 23:59:59")), ("equipment", 501, LAST_DAY)], ALPHA),
    11: ([("equipment", 502, LAST_DAY), ("subscription", 1003, LAST_DAY)], BETA),
    12: ([("contract", 12, LAST_DAY)], ALPHA),
    13: ([("contract", 13, ts("2024-05-13 23:59:58"))], ALPHA),
    15: ([("addendum", 20, LAST_DAY), ("addendum", 22, LAST_DAY)], BETA),
    16: ([("contract", 16, ts("2024-05-13 23:59:59"))], ALPHA),
}


def found_packages(spark, folder) -> dict[int, tuple]:
    rows = renewal_jobs.renewal_packages(spark, folder, AS_OF, 120).collect()
    assert len({r.contract_id for r in rows}) == len(rows)
    return {r.contract_id: ([tuple(item) for item in r["items"]], r.emails) for r in rows}


def test_a_package_holds_all_that_ends_under_a_contract(spark, scratch):
    assert found_packages(spark, write_golden_folder(spark, scratch)) == PACKAGES


def test_repeated_rows_and_parties_without_groups_change_no_items(spark, scratch):
    twice = {name: ROWS[name] * 2 for name in ("doc_values", "object_addresses", "object_owners", "subscribers")}
    parties = [row for row in ROWS["doc_parties"] if row[0] != 13] + [(13, 3), (13, None), (None, 1), (13, 777)]
    folder = write_golden_folder(spark, scratch, **twice | {"doc_parties": parties})
    assert found_packages(spark, folder) == PACKAGES | {13: (PACKAGES[13][0], None)}


def test_no_packages_from_empty_tables(spark, scratch):
    empty = {name: [] for name in ALL_SCHEMAS}
    assert found_packages(spark, write_golden_folder(spark, scratch, **empty)) == {}


NOW, DAYS = dt.datetime(2024, 1, 25, 12, 0), 10


def cases(log, moment) -> list[tuple]:
    """(subscription, end, cell) of what is about to end at the moment."""
    last, found = dt.datetime.combine(moment.date() + dt.timedelta(days=DAYS), dt.time()), []
    for sub, row in in_force(log, moment).items():
        parent, end, since = row[4], row[5], row[-1]
        if parent is None and end and moment < end <= last:
            versions = len({r[-1] for _, *r in log if r[0] == sub and r[-1] <= moment})
            months = [(end.date() - day.date()).days // 30 for day in (since, moment)]
            found.append((sub, end, (min(versions, 5), min(months[0], 13), months[1])))
    return found


def likelihoods(log) -> Counter:
    total, prolonged = Counter(), Counter()
    for back in range(36):
        for sub, end, cell in cases(log, NOW - dt.timedelta(days=DAYS + 30 * back)):
            final = in_force(log, end)[sub][5]
            total[cell] += 1
            prolonged[cell] += final is None or final > end
    overall = sum(prolonged.values()) / sum(total.values()) if total else 0.5
    share = lambda cell: (prolonged[cell] + 20 * overall) / (total[cell] + 20)
    return Counter((sub, end, round(share(cell), 9)) for sub, end, cell in cases(log, NOW))


@pytest.mark.parametrize("seed", [5, 8])
def test_likelihood_follows_how_earlier_ends_went(spark, scratch, seed):
    log = made_up_log(seed)
    expected = likelihoods(log)
    assert len({p for _, _, p in expected}) > 1
    for name, rows in {"all": log, "known": [r for r in log if r[-1] <= NOW]}.items():
        folder = write_golden_folder(spark, f"{scratch}/{name}", subscription_changes=rows)
        found = renewal_jobs.renewal_likelihood(spark, folder, NOW, DAYS).collect()
        assert Counter((r.subscription_id, r.end_ts, round(r.p_prolonged, 9)) for r in found) == expected


def test_without_earlier_ends_the_likelihood_is_one_half(spark, scratch):
    row = (1, 7, 1, 501, 10, None, NOW + dt.timedelta(days=3), "Router", "TV", NOW - dt.timedelta(days=1))
    folder = write_golden_folder(spark, scratch, subscription_changes=[row])
    assert [r.p_prolonged for r in renewal_jobs.renewal_likelihood(spark, folder, NOW, DAYS).collect()] == [0.5]
