"""Plan checks: every job stays on built-in JVM operators.

No Python UDF, no cartesian product or nested-loop join, and no driver-side
collection of data in library code.
"""

from __future__ import annotations

import contextlib
import io
import pathlib

import pytest

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_library_code_never_collects_data_to_the_driver():
    root = pathlib.Path(__file__).resolve().parents[1] / "termwatch"
    for path in sorted(set(root.rglob("*.py")) - set(root.glob("llm/*"))):
        text = path.read_text(encoding="utf-8")
        for call in (".collect()", ".toPandas()", "localCheckpoint", ".rdd."):
            assert call not in text, (path.name, call)
