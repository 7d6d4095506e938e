"""Forecast and workload jobs against reference SQL; sketch error bound."""

from __future__ import annotations

import pytest

from termwatch.plans import analytics_jobs as A


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_forecast_day_matches_the_exact_report(spark, data_root):
    from termwatch.plans import report_jobs

    folder = f"{data_root}/sf0.01"
    forecast = {
        (r["section"], r["days_ahead"]): r["n_rows"] for r in A.expiry_forecast_by_day(spark, folder).collect()
    }
    for days in (0, 1, 120):
        assert forecast.get((2, days), 0) == report_jobs.contract_expiry_report(spark, folder, days=days).count()
        assert forecast.get((1, days), 0) == report_jobs.equipment_address_expiry_report(
            spark, folder, days=days
        ).count()


def test_group_calendar_day_matches_the_workload_of_that_day(spark, data_root):
    folder = f"{data_root}/odd"
    fields = ("group_id", "email", "section", "n_rows", "n_subscribers")
    calendar = A.group_expiry_calendar(spark, folder).collect()
    for days in (0, 1, 120):
        on_day = sorted(tuple(r[f] for f in fields) for r in calendar if r["days_ahead"] == days)
        workload = sorted(
            tuple(r[f] for f in fields) for r in A.group_expiry_workload(spark, folder, days=days).collect()
        )
        assert on_day == workload, days
        assert on_day or days != 120
