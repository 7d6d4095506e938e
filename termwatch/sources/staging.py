"""Load raw extracts into their fixed schemas.

Staging binds columns by name (a reordered extract reads the same), casts
each to its declared type (a value that cannot be cast fails the job in every
session instead of turning into NULL), and reads text that is exactly ``''`` as
NULL, because the source system does not tell the two apart.  Nothing else
is touched: no trimming, case folding or Unicode normalisation, and
TIMESTAMP_NTZ values are never shifted by a time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwatch.schemas import ALL_SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """The extract lacks a column of the fixed schema."""


def empty_as_null(column: F.Column) -> F.Column:
    """'' becomes NULL; every other value is kept byte for byte."""
    return F.nullif(column, F.lit(""))


def _strictly(source: F.Column, found: T.DataType, field_: T.StructField) -> F.Column:
    """``source`` in the field's type; a value that has no such form fails the job, also where casts are lenient."""
    if found == field_.dataType:
        return source
    value = source.try_cast(field_.dataType)
    failure = F.raise_error(F.concat(F.lit(f"{field_.name} is no {field_.dataType.simpleString()}: "), source.cast("string")))
    return F.when(source.isNotNull() & value.isNull(), failure.cast(field_.dataType)).otherwise(value)


def stage(raw: DataFrame, schema: T.StructType, table: str = "extract") -> DataFrame:
    """Project ``raw`` onto ``schema`` by column name."""
    present = {name.lower(): name for name in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}; found {', '.join(raw.columns)}")
    columns = []
    for f in schema.fields:
        source = raw[present[f.name.lower()]]
        if isinstance(f.dataType, T.StringType):
            value = empty_as_null(source.cast(T.StringType()))
        else:
            value = _strictly(source, raw.schema[present[f.name.lower()]].dataType, f)
        columns.append(value.alias(f.name))
    return raw.select(*columns)


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet extract and stage it."""
    return stage(spark.read.parquet(path), ALL_SCHEMAS[table], table)


@dataclass
class Tables:
    """The staged source tables of one run, read lazily from a folder.

    ``Tables.from_folder(spark, path)`` expects ``<path>/<table>.parquet`` for
    each table; ``Tables.from_frames`` wraps DataFrames already in memory or
    read from another source (for example ``termwatch.sources.jdbc``).
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    derived: dict = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark=spark, root=root.rstrip("/"))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        staged = {name: stage(df, ALL_SCHEMAS[name], name) for name, df in frames.items()}
        return cls(spark=spark, frames=staged)

    def path(self, table: str) -> str:
        if self.root is None:
            raise KeyError(f"table {table} was not given and there is no folder to read it from")
        return f"{self.root}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in ALL_SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self.frames:
            self.frames[name] = read_extract(self.spark, self.path(name), name)
        return self.frames[name]

    def raw(self, name: str) -> DataFrame:
        """The extract before staging, where '' and NULL still differ, or the staged table if there is no folder."""
        if self.root is None:
            return self.table(name)
        key = ("raw", name)
        if key not in self.derived:
            self.derived[key] = self.spark.read.parquet(self.path(name))
        return self.derived[key]

    def where_text_equals(self, name: str, column: str, values: list[str]) -> DataFrame:
        """Rows of ``name`` whose text ``column`` is one of ``values``.

        For non-empty values the test reads the same on the raw extract, so it
        is applied before staging, where Parquet can use it to skip data.
        """
        if any(v == "" for v in values):
            raise ValueError("empty text reads as NULL; test it with isNull()")
        if self.root is None:
            return self.table(name).where(F.col(column).isin(values))
        raw = self.raw(name)
        return stage(raw.where(raw[column].isin(values)), ALL_SCHEMAS[name], name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The staged tables of ``tables_dir``, listed afresh, so that each job sees all files there are."""
    return Tables.from_folder(spark, tables_dir)
