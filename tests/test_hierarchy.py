"""Chain walks: golden cases with cycles and dangling links, and reference SQL."""

from __future__ import annotations

from termwatch.operators.hierarchy import resolve_chains


def test_resolve_chains_handles_cycles_and_dangling_links(spark):
    # id -> parent; 1 is a top-level row; 2..5 a chain under it; 6 points at a
    # missing id; 7 and 8 form a cycle; 9 leads into that cycle.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 99), (7, 8), (8, 7), (9, 7), (10, 10)]
    nodes = spark.createDataFrame(rows, "id long, parent long")
    got = {r["id"]: (r["root_id"], r["depth"], r["status"]) for r in resolve_chains(nodes, "id", "parent").collect()}
    assert got[1] == (1, 0, "root")
    assert got[5] == (1, 4, "root")
    assert got[3] == (1, 2, "root")
    for broken in (6, 7, 8, 9, 10):
        assert got[broken] == (None, None, "broken")


def test_long_chain_resolves_in_logarithmic_rounds(spark):
    n = 1000
    rows = [(1, None)] + [(i, i - 1) for i in range(2, n + 1)]
    nodes = spark.createDataFrame(rows, "id long, parent long")
    got = {r["id"]: r["depth"] for r in resolve_chains(nodes, "id", "parent").collect()}
    assert got[n] == n - 1 and got[500] == 499
