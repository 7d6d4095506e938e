"""Date tests of the expiry reports, as JVM-side column expressions.

All bounds are computed once from the run parameters and enter the plan as
TIMESTAMP_NTZ literals, so each test is a plain range comparison on the raw
column.  In particular the "exact day" test (the end, shifted forward by one
second, falls on the target day T) is written as the half-open range
``[T - 1 s, T + 1 d - 1 s)``, which keeps the column bare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwatch.params import ReportParams

ONE_SECOND = dt.timedelta(seconds=1)
ONE_DAY = dt.timedelta(days=1)


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def not_expired(end: Column, params: ReportParams, inclusive: bool = False) -> Column:
    """The item has not ended at as_of: ``end > as_of`` (``>=`` if inclusive).

    NULL (open-ended) is not kept, as in the source reports.
    """
    bound = ts_lit(params.as_of)
    return end >= bound if inclusive else end > bound


def due_date(end: Column) -> Column:
    """The day on which an end counts: 23:59:59 belongs to the next day."""
    return F.to_date(end + F.lit(ONE_SECOND))


def run_of(end: Column, params: ReportParams) -> Column:
    """The moment of the daily run that lists ``end`` in exact mode; ``as_of`` if there is one run only."""
    if params.runs == 1:
        return ts_lit(params.as_of)
    return F.date_sub(due_date(end), params.days).cast("timestamp_ntz") + F.lit(params.as_of - day_start(params.run_date))


def due_exact(end: Column, params: ReportParams) -> Column:
    """``date(end + 1 second) == T``, or the T of a later run, as a range on the bare column."""
    start = day_start(params.target_day)
    return (end >= ts_lit(start - ONE_SECOND)) & (end < ts_lit(start + params.runs * ONE_DAY - ONE_SECOND))


def due_within(end: Column, params: ReportParams) -> Column:
    """``as_of < end <= T 00:00:00``, with no one-second shift."""
    return (end > ts_lit(params.as_of)) & (end <= ts_lit(day_start(params.target_day)))


def is_due(end: Column, params: ReportParams, inclusive: bool = False) -> Column:
    """The due test of the mode.  With several runs an end must also not have passed at its own run."""
    if params.mode == "within":
        return due_within(end, params)
    if params.runs == 1:
        return due_exact(end, params)
    run = run_of(end, params)
    return due_exact(end, params) & (end >= run if inclusive else end > run)


def days_ahead(end: Column, params: ReportParams) -> Column:
    """The look-ahead N for which ``end`` is due in exact mode."""
    return F.datediff(due_date(end), date_lit(params.run_date))
