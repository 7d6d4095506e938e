from __future__ import annotations

import datetime as dt

import pytest

from termwatch import catalog, cli


def test_jobs_run_for_now_and_get_the_look_ahead_under_their_own_name():
    before = dt.datetime.now().replace(microsecond=0)
    given = cli.job_arguments(catalog.JOBS["contract_expiry_report"], None, 30)
    assert given["days"] == 30 and given["as_of"] >= before
    assert cli.job_arguments(catalog.JOBS["expiry_forecast_by_day"], "2025-09-03", 7) == {"as_of": dt.datetime(2025, 9, 3), "horizon": 7}
    with pytest.raises(SystemExit):
        cli.job_arguments(catalog.JOBS["matching_groups"], None, 1)


def test_digest_times_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from termwatch.functions.text import html_cell_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")
    try:
        row = spark.sql("select timestamp_ntz'2026-04-24 00:00:00' at")
        assert row.select(html_cell_text(F.col("at"), is_timestamp=True)).first()[0] == "2026-04-24 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
