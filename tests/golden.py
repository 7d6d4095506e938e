"""A small hand-made data set with known report rows.

All names, codes and addresses are made up for the tests.  The run is
as_of = 2024-01-15 12:00:00 with days = 120, so the target day is 2024-05-14.
"""

from __future__ import annotations

import datetime as dt

from termwatch.params import ReportParams
from termwatch.schemas import ALL_SCHEMAS, SCHEMAS
from termwatch.sources.staging import Tables

AS_OF = dt.datetime(2024, 1, 15, 12, 0, 0)
PARAMS = ReportParams(as_of=AS_OF, days=120)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


ROWS = {
    "subscribers": [(1, "Alpha LLC", "U1"), (2, "Beta LLC", "U2"), (3, "Gamma LLC", "U3")],
    "subject_directory": [
        (101, "z@example.org", "АО_North"),
        (102, "a@example.org", "КМ_South"),
        (103, "m@example.org", "УРПx"),
        (104, "n@example.org", "АО"),
        (105, "o@example.org", "AO_Latin"),
    ],
    "group_members": [(1, 101), (1, 102), (2, 102), (2, 103), (2, 103), (3, 104), (3, 105)],
    "contract_docs": [
        (10, None, "C10", "L-10", ts("2024-05-13 23:59:59"), 1),
        (11, None, "C11", None, ts("2024-05-14 23:59:58"), 1),
        (12, None, "C12", "L-12", ts("2024-05-14 23:59:59"), 1),
        (13, None, "C13", "L-13", ts("2024-05-13 23:59:58"), 1),
        (14, None, "C14", "L-14", ts("2024-05-14 00:00:00"), 2),
        (15, None, "C15", "L-15", ts("2023-12-31 23:59:59"), 1),
        (16, None, "C10", "L-10", ts("2024-05-13 23:59:59"), 1),
        (20, 15, "A20", "", ts("2024-05-14 00:00:00"), 1),
        (21, 14, "A21", None, ts("2024-05-14 00:00:00"), 1),
        (22, 20, "A22", None, ts("2024-05-14 00:00:00"), 1),
        (23, 12, "A23", "L-23", None, 1),
        (24, 12, "A24", None, ts("2024-05-14 00:00:00"), 2),
    ],
    "doc_parties": [(10, 1), (10, 1), (11, 2), (11, 3), (12, 1), (13, 1), (14, 1), (15, 2), (16, 1)],
    "doc_values": [
        (12, "END_DATE_OF_CONTRACT", ts("2024-05-14 00:00:00")),
        (13, "OTHER", ts("2024-05-14 00:00:00")),
        (10, "END_DATE_OF_CONTRACT", None),
    ],
    "subscriptions": [
        (1001, 1, 501, 10, None, None, "Router", "Internet", ts("2021-01-01 00:00:00")),
        (1002, 1, 501, 12, 900, None, "Router", "TV", ts("2021-01-02 00:00:00")),
        (1003, 2, 502, 11, None, ts("2024-05-14 00:00:00"), "Switch", "VPN", ts("2021-01-03 00:00:00")),
        (1004, 2, 502, 11, 901, ts("2024-05-14 00:00:00"), "Switch", "Addon", ts("2021-01-04 00:00:00")),
        (1005, 2, 502, None, None, ts("2024-05-14 00:00:00"), "Switch", "Orphan", ts("2021-01-05 00:00:00")),
        (1006, 2, 502, 14, None, ts("2024-05-13 23:59:59"), "Switch", "Voice", ts("2021-01-06 00:00:00")),
        (1007, 2, 502, 11, None, ts("2024-01-15 12:00:00"), "Switch", "Edge", ts("2021-01-07 00:00:00")),
    ],
    "object_owners": [(1, 501), (2, 502), (3, 503), (1, 504)],
    "object_directory": [(501, "Router"), (502, "Switch"), (503, "Modem")],
    "object_addresses": [
        (501, 1, "Y", ts("2024-05-14 00:00:00")),
        (501, 1, "Y", ts("2025-01-01 00:00:00")),
        (502, 1, "Y", ts("2024-05-14 00:00:00")),
        (502, 1, "Y", ts("2025-01-01 00:00:00")),
        (503, 1, "Y", ts("2024-05-14 00:00:00")),
        (503, 1, "Y", ts("2025-01-01 00:00:00")),
        (504, 1, "N", ts("2024-05-14 00:00:00")),
        (504, 2, "Y", ts("2024-05-14 00:00:00")),
        (504, 1, "Y", ts("2024-01-15 12:00:00")),
    ],
    "object_values": [
        (501, 4849932501, ts("2024-05-14 00:00:00"), "x"),
        (504, 4849932601, ts("2024-05-14 00:00:00"), "x"),
        (502, 4849932501, ts("2024-05-14 00:00:00"), None),
        (503, 7, ts("2024-05-14 00:00:00"), "x"),
    ],
}
ROWS["subject_groups"] = [(sid, name) for sid, _, name in ROWS["subject_directory"]]


def golden_tables(spark) -> Tables:
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}
    return Tables.from_frames(spark, frames)


def write_golden_folder(spark, folder: str, **other_rows: list[tuple]) -> str:
    """The tables as files; ``other_rows`` replace those of the tables they name."""
    rows = ROWS | {"subscription_changes": []} | other_rows
    for name, schema in ALL_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


TAGS = {
    "Alpha LLC": ("КМ_South, АО_North", "z@example.org, a@example.org"),
    "Beta LLC": ("УРПx, УРПx, КМ_South", "m@example.org, m@example.org, a@example.org"),
    "Gamma LLC": (None, None),
}

A = "Отсутствует"
EXPECTED = {
    "contract": [
        ("Alpha LLC", "U1", "C10", "L-10", ts("2024-05-13 23:59:59")),
        ("Alpha LLC", "U1", "C10", "L-10", ts("2024-05-13 23:59:59")),
        ("Beta LLC", "C15", "A20", A, ts("2024-05-14 00:00:00")),
        ("Beta LLC", "U2", "C11", A, ts("2024-05-14 23:59:58")),
        ("Gamma LLC", "U3", "C11", A, ts("2024-05-14 23:59:58")),
    ],
    "contract_attr": [
        ("Alpha LLC", "U1", "C12", "L-12", ts("2024-05-14 00:00:00")),
        ("Alpha LLC", "C12", "A23", "L-23", ts("2024-05-14 00:00:00")),
    ],
    "subscription": [
        ("Beta LLC", "U2", "C14", "L-14", "Switch", "Voice", ts("2024-05-13 23:59:59")),
        ("Beta LLC", "U2", "C11", None, "Switch", "VPN", ts("2024-05-14 00:00:00")),
    ],
    "equipment_address": [
        ("Alpha LLC", "U1", "C10", "L-10", "Router", ts("2024-05-14 00:00:00")),
        ("Alpha LLC", "U1", "C10", "L-10", "Router", ts("2024-05-14 00:00:00")),
        ("Alpha LLC", "U1", "C12", "L-12", "Router", ts("2024-05-14 00:00:00")),
        ("Alpha LLC", "U1", "C12", "L-12", "Router", ts("2024-05-14 00:00:00")),
        ("Beta LLC", "U2", A, A, "Switch", ts("2024-05-14 00:00:00")),
        ("Gamma LLC", "U3", A, A, "Modem", ts("2024-05-14 00:00:00")),
        ("Gamma LLC", "U3", A, A, "Modem", ts("2024-05-14 00:00:00")),
    ],
    "equipment_attr": [
        ("Alpha LLC", "U1", "C10", "L-10", "Router", ts("2024-05-14 00:00:00")),
        ("Alpha LLC", "U1", "C12", "L-12", "Router", ts("2024-05-14 00:00:00")),
        ("Alpha LLC", "U1", A, A, None, ts("2024-05-14 00:00:00")),
    ],
}


def expected_rows(report: str) -> list[tuple]:
    return sorted((row + TAGS[row[0]] for row in EXPECTED[report]), key=repr)
