"""Globally shuffled shards by a two-pass external shuffle.

Pass one scatters the records into buckets that each fit in a task's memory.
Pass two shuffles every bucket on its own (Spark's ``shuffle`` is a
Fisher-Yates permutation) and writes it.  The buckets one after another are
then a random order of the whole table, which is cut into equal ranges: the
shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwatch.llm.tables import as_record, record_columns, stored


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; none for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shuffle_into_shards(
    df: DataFrame, shards: int, record_bytes: Column, seed: int = 17, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Every row of ``df`` with its ``shard`` (from 0) and ``slot`` in it (gapless from 0).

    Shard sizes differ by one row at most.  The scatter hashes the position of
    a row in the input, not its values: repeated rows, NULLs and a hot key
    spread like any other.  The input must therefore come in the same order
    when a task runs again, as scans of files do; write other inputs first.
    Columns of ``df`` named ``shard`` or ``slot`` are replaced.  An empty
    table gives no rows, and shards beyond the row count stay empty.
    """
    total, rows = df.agg(F.sum(record_bytes), F.count("*")).first()
    buckets = max(1, math.ceil((total or 0) / bucket_bytes))
    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = (
        df.select(place.alias("place"), as_record(df).alias("record"))
        .withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int"))
        .repartition(buckets, "bucket")
    )
    # Sorting first makes the permutation independent of the order in which map outputs arrive.
    members = F.array_sort(F.collect_list(F.struct("place", "record")))
    shuffled = stored(
        scattered.groupBy("bucket")
        .agg(F.shuffle(members, seed).alias("members"))
        .select("bucket", F.posexplode("members").alias("at", "member"))
        .select("bucket", "at", "member.record"),
        "shuffled-buckets",
    )
    # One row per bucket, so this running sum stays small.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shuffled.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    position = F.col("start") + F.col("at")
    # With one row for each bucket to broadcast, the records need not be shuffled a second time.
    cut = shuffled.join(F.broadcast(starts), "bucket").select("record", position.alias("position"))
    shard = F.expr(f"cast(position * {shards} div {max(rows, 1)} as int)")
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return (
        cut.withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first)
        .select(*record_columns(cut, "record", ("shard", "slot")), "shard", "slot")
    )
