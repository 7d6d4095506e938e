"""Reports run as Spark SQL text with bound parameters.

The tables are registered as temporary views under their own names, with the
notification groups of each subscriber as ``subscriber_tags``, and the
parameters are bound by name (never spliced into the text), so the same
text serves every run.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from termwatch.operators.groups import subscriber_tags
from termwatch.params import DEFAULT_DAYS, make_params
from termwatch.schemas import TABLE_NAMES
from termwatch.sources.staging import load_tables


def report_text(name: str) -> str:
    return resources.files("termwatch.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def register_tables(spark: SparkSession, tables_dir: str) -> None:
    tables = load_tables(spark, tables_dir)
    for name in TABLE_NAMES:
        tables.table(name).createOrReplaceTempView(name)
    subscriber_tags(tables, make_params()).createOrReplaceTempView("subscriber_tags")


def run_subscription_report_sql(spark: SparkSession, as_of, day_shift: int) -> DataFrame:
    """The subscription report from its SQL text over the registered tables."""
    if isinstance(day_shift, bool) or not isinstance(day_shift, int):
        raise TypeError(f"day_shift must be an integer, got {day_shift!r}")
    params = make_params(as_of, day_shift)
    args = {"as_of": params.as_of.isoformat(sep=" "), "day_shift": day_shift}
    return spark.sql(report_text("subscription_expiry_report"), args=args)


def sql_subscription_report_day_shift(
    spark: SparkSession, tables_dir: str, as_of=None, day_shift: int = DEFAULT_DAYS
) -> DataFrame:
    """Register the tables of ``tables_dir`` and run the subscription report text."""
    register_tables(spark, tables_dir)
    return run_subscription_report_sql(spark, as_of, day_shift)
