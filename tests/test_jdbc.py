"""The JDBC extract's queries, checked without a database connection."""

from __future__ import annotations

from termwatch.schemas import SCHEMAS
from termwatch.sources import jdbc


def test_every_table_has_a_source_query_with_all_columns():
    for table, schema in SCHEMAS.items():
        query = jdbc.source_query(table)
        for field in schema.fields:
            assert f" AS {field.name}" in query, (table, field.name)


def test_ranges_split_on_the_first_id_column():
    assert jdbc.range_column("subscriptions") == "subscription_id"
    assert jdbc.range_column("contract_docs") == "doc_id"
    assert jdbc.range_column("group_members") == "subject_id"


def test_directories_come_from_the_lookup_functions():
    assert "GET_VC_CODE" in jdbc.source_query("subject_directory")
    assert "GET_NAME_BY_ID" in jdbc.source_query("object_directory")
