"""Streams (restart, late rows), staging and the SQL-text report."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termwatch.params import make_params
from termwatch.plans import report_jobs, sql_jobs, stage_jobs
from termwatch.sources.staging import SchemaMismatch, stage
from termwatch.schemas import SCHEMAS
from termwatch.streaming import alerts

from multisets import multiset


def _split_extract(source: str, table: str, parts: int, folder: str) -> list[str]:
    """Write the extract as several change files, the last ones holding late rows."""
    data = pq.read_table(source)
    n = data.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = data.slice(i * step, step)
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _move_in(paths: list[str], landing: str) -> None:
    for path in paths:
        os.replace(path, os.path.join(landing, os.path.basename(path)))


def test_subscription_stream_matches_batch_report_across_a_restart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    staging_area = tempfile.mkdtemp(prefix="run-")
    landing = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    files = _split_extract(f"{folder}/subscriptions.parquet", "subscriptions", 4, staging_area)
    # Late rows first: the last file (newest changes) lands before the others.
    files = [files[-1]] + files[:-1]
    params = make_params()
    _move_in(files[:2], landing)
    kwargs = dict(changes_dir=landing, output_path=f"{out}/alerts", checkpoint_path=f"{out}/checkpoint")
    first = alerts.subscription_alerts(spark, folder, params, **kwargs).count()
    _move_in(files[2:], landing)
    got = alerts.subscription_alerts(spark, folder, params, **kwargs)
    again = alerts.subscription_alerts(spark, folder, params, **kwargs)
    expected = report_jobs.subscription_expiry_report(spark, folder)
    assert first <= got.count()
    assert multiset(got.drop("subscription_id", "changed_ts").collect()) == multiset(expected.collect())
    assert got.select("subscription_id").distinct().count() == got.count() == again.count()


def test_equipment_stream_matches_batch_report_across_a_restart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    staging_area = tempfile.mkdtemp(prefix="run-")
    landing = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    files = _split_extract(f"{folder}/object_values.parquet", "object_values", 3, staging_area)
    params = make_params()
    kwargs = dict(changes_dir=landing, store_path=f"{out}/store", checkpoint_path=f"{out}/checkpoint")
    _move_in(files[:1], landing)
    alerts.equipment_attribute_alerts(spark, folder, params, **kwargs).count()
    _move_in(files[1:], landing)
    got = alerts.equipment_attribute_alerts(spark, folder, params, **kwargs)
    again = alerts.equipment_attribute_alerts(spark, folder, params, **kwargs)
    expected = report_jobs.equipment_attr_expiry_report(spark, folder)
    assert multiset(got.collect()) == multiset(expected.collect()) == multiset(again.collect())


def test_sql_text_report_equals_dataframe_report(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for days in (0, 1, 120, 365):
        got = sql_jobs.sql_subscription_report_day_shift(spark, folder, day_shift=days)
        want = report_jobs.subscription_expiry_report(spark, folder, days=days)
        assert multiset(got.collect()) == multiset(want.collect())


def test_sql_text_report_rejects_a_non_integer_shift(spark, data_root):
    with pytest.raises(TypeError):
        sql_jobs.sql_subscription_report_day_shift(spark, f"{data_root}/sf0.001", day_shift=1.5)
    with pytest.raises(TypeError):
        sql_jobs.sql_subscription_report_day_shift(spark, f"{data_root}/sf0.001", day_shift="120")


def test_staging_binds_by_name_and_reads_empty_text_as_null(spark):
    raw = spark.createDataFrame(
        [("2024-05-14 23:59:59", 1, "", "  x ", 7, None)],
        "end_ts string, state_id int, code string, remark string, doc_id long, parent_doc_id long",
    )
    row = stage(raw, SCHEMAS["contract_docs"], "contract_docs").collect()[0]
    assert row["code"] is None and row["remark"] == "  x " and row["doc_id"] == 7
    assert str(row["end_ts"]) == "2024-05-14 23:59:59"
    assert stage(raw, SCHEMAS["contract_docs"]).columns == [f.name for f in SCHEMAS["contract_docs"].fields]


def test_staging_fails_on_a_missing_or_uncastable_column(spark):
    raw = spark.createDataFrame([(1, "x")], "doc_id long, code string")
    with pytest.raises(SchemaMismatch):
        stage(raw, SCHEMAS["contract_docs"], "contract_docs")
    bad = spark.createDataFrame([("not a number", None, None, None, None, None)],
                                "doc_id string, parent_doc_id long, code string, remark string, end_ts string, state_id long")
    with pytest.raises(Exception):
        stage(bad, SCHEMAS["contract_docs"]).collect()


@pytest.mark.parametrize("job,table", [(stage_jobs.stage_contract_docs, "contract_docs"),
                                       (stage_jobs.stage_subscriptions, "subscriptions")])
def test_stage_jobs_keep_every_row(spark, data_root, job, table):
    folder = f"{data_root}/odd"
    df = job(spark, folder)
    raw = spark.read.parquet(f"{folder}/{table}.parquet")
    assert df.count() == raw.count()
    text = [f.name for f in SCHEMAS[table].fields if f.dataType.simpleString() == "string"]
    assert df.where(F.greatest(*[F.col(c) == "" for c in text])).count() == 0


def test_tables_stored_as_folders_are_read_whole_and_afresh(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in SCHEMAS:
        if name != "subscriptions":
            os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = spark.read.parquet(f"{source}/subscriptions.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "subscriptions.parquet"))
    once = report_jobs.subscription_expiry_report(spark, str(tmp_path)).collect()
    streamed = alerts.subscription_expiry_stream(spark, str(tmp_path)).drop("subscription_id", "changed_ts")
    assert once and multiset(streamed.collect()) == multiset(once)
    rows.write.mode("append").parquet(str(tmp_path / "subscriptions.parquet"))
    assert multiset(report_jobs.subscription_expiry_report(spark, str(tmp_path)).collect()) == multiset(once * 2)
