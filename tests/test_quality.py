"""Data-quality jobs against their reference SQL."""

from __future__ import annotations

import pytest

from termwatch.plans import quality_jobs as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_every_reference_check_is_reported_even_when_clean(spark, folder):
    rows = Q.unresolved_references(spark, folder).collect()
    assert len(rows) == len(Q.REFERENCE_CHECKS)


def test_duplicates_tell_empty_text_from_null(spark, tmp_path):
    from termwatch.schemas import SCHEMAS

    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [(1, "x", ""), (1, "x", None), (1, "x", None)]
    spark.createDataFrame(rows, SCHEMAS["subscribers"]).write.mode("overwrite").parquet(f"{tmp_path}/subscribers.parquet")
    found = {r.table_name: tuple(r)[1:] for r in Q.duplicate_row_counts(spark, str(tmp_path)).collect()}
    assert found["subscribers"] == (3, 2, 1) and found["contract_docs"] == (0, 0, 0)
