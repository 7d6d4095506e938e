"""Fixed schemas of the twelve source extracts and of the subscriptions' change log.

Columns are bound by name; every column is nullable.  Ids are 64-bit,
timestamps carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "subscribers": _schema(("subject_id", L), ("legal_name", S), ("code", S)),
    "contract_docs": _schema(
        ("doc_id", L), ("parent_doc_id", L), ("code", S), ("remark", S), ("end_ts", TS), ("state_id", L)
    ),
    "doc_parties": _schema(("doc_id", L), ("subject_id", L)),
    "doc_values": _schema(("doc_id", L), ("type_code", S), ("date_value", TS)),
    "subscriptions": _schema(
        ("subscription_id", L),
        ("customer_id", L),
        ("object_id", L),
        ("doc_id", L),
        ("parent_subscription_id", L),
        ("end_ts", TS),
        ("object_label", S),
        ("service", S),
        ("changed_ts", TS),
    ),
    "object_owners": _schema(("subject_id", L), ("object_id", L)),
    "object_addresses": _schema(("object_id", L), ("addr_type_id", L), ("is_main", S), ("end_ts", TS)),
    "object_values": _schema(("object_id", L), ("value_type_id", L), ("date_value", TS), ("visual_value", S)),
    "object_directory": _schema(("object_id", L), ("name", S)),
    "subject_groups": _schema(("group_id", L), ("name", S)),
    "subject_directory": _schema(("subject_id", L), ("code", S), ("name", S)),
    "group_members": _schema(("subject_id", L), ("group_id", L)),
}

TABLE_NAMES = tuple(SCHEMAS)

# The change log holds whole versions of subscriptions; change_id numbers them in order of arrival.
LOG_SCHEMAS = {"subscription_changes": T.StructType([T.StructField("change_id", L, True), *SCHEMAS["subscriptions"].fields])}
ALL_SCHEMAS = SCHEMAS | LOG_SCHEMAS

# Columns of the report rows, in display order, per report family.
CONTRACT_REPORT_COLUMNS = (
    "legal_name", "subscriber_code", "contract_code", "legal_contract", "end_ts", "group_names", "emails",
)
SUBSCRIPTION_REPORT_COLUMNS = (
    "legal_name", "subscriber_code", "contract_code", "legal_contract", "equipment", "service", "end_ts",
    "group_names", "emails",
)
EQUIPMENT_REPORT_COLUMNS = (
    "legal_name", "subscriber_code", "contract_code", "legal_contract", "equipment", "end_ts",
    "group_names", "emails",
)
UNION_REPORT_COLUMNS = (
    "legal_name", "subscriber_code", "contract_code", "legal_contract", "equipment", "service", "end_ts",
    "group_names", "emails",
)
