"""Exact copies by sorting the corpus by content.

Spark samples splitters and deals the normalised texts into ranges, and sorts
every range on disk where memory does not suffice.  Equal texts are then
neighbours, so each text is compared in full with the one before it.  The
identifier is the last sort key: a text with very many copies spreads over as
many ranges as it fills, and the ranges' ends are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.llm.tables import stored

#: Characters of a text that splitters compare before they turn to a hash, so that long texts never reach the driver.
_SPLITTER_CHARS = 16


def single_spaced(text: Column) -> Column:
    """A text with every run of ASCII white space written as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a sorted range with the size and smallest id of their run of equal texts.

    Runs at either end of the range may go on in the next one; they are marked ``open``.
    """
    text, ids, first, part, id_type = None, [], True, 0, None

    def run(last: bool) -> pa.RecordBatch:
        known = [i for i in ids if i is not None]
        n = len(ids)
        columns = {
            "doc_id": pa.array(ids, id_type),
            "keep_id": pa.array([min(known, default=None)] * n, id_type),
            "group_size": pa.array([n] * n, pa.int64()),
            "leads": pa.array([True] + [False] * (n - 1)),
            "open": pa.array([first or last] * n),
            "part": pa.array([part] * n, pa.int32()),
            "text_sha256": pa.array([hashlib.sha256(text).hexdigest()] * n),
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        ready, id_type = [], batch.column("doc_id").type
        columns = batch.column("doc_id"), batch.column("text").cast(pa.binary()), batch.column("part")
        for doc, found, at in zip(*(c.to_pylist() for c in columns)):
            if found != text:
                if ids:
                    ready.append(run(False))
                    first = False
                text, ids, part = found, [], at
            ids.append(doc)
        if ready:
            yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
    if ids:
        yield run(True)


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are equal if they are so byte for byte once every run of white space
    is one space; a NULL text equals an empty one.  Of equal texts the row with
    the smallest ``doc_id`` is kept, a single one if that id is repeated; rows
    without an id come last.  Other columns are ignored.  Where a group crosses
    from one range to the next, SHA-256 digests are compared, not texts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    content = docs.select("doc_id", single_spaced(F.col("text")).alias("text"))
    keys = ["beginning", "digest"]
    ranged = content.select(
        "*", F.substring("text", 1, _SPLITTER_CHARS).alias("beginning"), F.xxhash64("text").alias("digest")
    ).repartitionByRange(*keys, F.asc_nulls_last("doc_id"))
    ordered = ranged.sortWithinPartitions(*keys, "text", F.asc_nulls_last("doc_id"))
    schema = (
        f"doc_id {id_type}, keep_id {id_type}, group_size bigint, leads boolean, open boolean, part int, text_sha256 string"
    )
    found = stored(ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(_runs, schema), "runs-of-copies")
    # Two runs of each range at most are open, so this table has a fixed bound.
    joined = found.where("open and leads").groupBy("text_sha256").agg(
        F.min("keep_id").alias("least"), F.sum("group_size").alias("size"), F.min("part").alias("begins")
    )
    rows = found.join(F.broadcast(joined), "text_sha256", "left")
    return rows.select(
        "doc_id",
        F.when(F.col("open"), F.col("least")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(F.col("open"), F.col("size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("leads") & (~F.col("open") | (F.col("part") == F.col("begins")))).alias("kept"),
        "text_sha256",
    )
