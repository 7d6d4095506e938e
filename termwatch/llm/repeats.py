"""Exact removal of long strings that occur more than once in a corpus.

Prefix-free parsing after a rolling hash: in every window of a text the
smallest hash is a trigger, and the positions that share a trigger form a
phrase.  Triggers depend only on the bytes around them, so equal strings are
parsed alike wherever they stand.  Each phrase has two contexts: its core,
which every long string that starts in it holds, and its whole reach, which
holds all of them.  The corpus order of suffixes is needed only down to the
length of a repeat, so contexts are put in the order of their hashes:

* a first pass tells which cores occur more than once; phrases of all others
  are never looked at again;
* a phrase whose whole reach occurs again is a repeat from end to end;
* of the rest, one phrase for each reach is spelled out position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from termwatch.llm.filters import filter_of, may_hold
from termwatch.llm.tables import as_record, stored

#: Bytes of a repeat, if no other length is asked for.
LENGTH = 400
#: Bytes that a hash covers; the smallest hash of a window is a trigger.
_HASHED = 8
_RUNS = "array<struct<start:int,last:int,covered:boolean,asks:boolean>>"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _window(length: int) -> int:
    """Bytes of a window; the rest of a repeat's length is a phrase's core."""
    return length * 2 // 5


def phrases(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of a ``length``-byte string in each phrase, and the phrase's trigger."""
    starts = len(data) - length + 1
    if starts < 1:
        return (np.zeros(0, dtype=np.int64),) * 3
    size = len(data) - _HASHED + 1
    windows = np.ndarray((size,), dtype="<u8", buffer=data, strides=(1,))
    # The hash in the upper half and the position in the lower one: the minimum also says where it is.
    ranked = ((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) << np.uint64(32)) | np.arange(size, dtype=np.uint64)
    width = _window(length) - _HASHED + 1
    blocks = np.concatenate([ranked, np.full(-size % width, np.iinfo(np.uint64).max, dtype=np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    trigger = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    return first, np.append(first[1:], starts) - 1, trigger[first]


def _cores(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The core of every phrase and how often each part of the input has it."""
    core = length - _window(length)
    for frame in frames:
        found = []
        for text in frame["text"]:
            data = text.encode("utf-8", "surrogatepass")
            found += [xxh3_64_intdigest(data[t : t + core]) for t in phrases(data, length)[2].tolist()]
        cores, times = np.unique(np.array(found, dtype=np.uint64), return_counts=True)
        yield pd.DataFrame({"core": cores.view(np.int64), "times": times})


def _contexts(frames: Iterator[pd.DataFrame], length: int, repeated: np.ndarray) -> Iterator[pd.DataFrame]:
    """The phrases with a repeated core, with both contexts."""
    core = length - _window(length)
    for frame in frames:
        for part_start in range(0, len(frame), 1000):
            part = frame.iloc[part_start : part_start + 1000]
            rows, firsts, lasts, cores, wholes = [], [], [], [], []
            for row, text in zip(part["row"], part["text"]):
                data = text.encode("utf-8", "surrogatepass")
                first, last, trigger = phrases(data, length)
                found = np.array([xxh3_64_intdigest(data[t : t + core]) for t in trigger.tolist()], dtype=np.uint64)
                known = may_hold(repeated, found)
                first, last = first[known], last[known]
                rows.append(np.full(len(first), row))
                firsts.append(first)
                lasts.append(last)
                cores.append(found[known])
                wholes += [xxh3_64_intdigest(data[f : l + length]) for f, l in zip(first.tolist(), last.tolist())]
            if rows:
                yield pd.DataFrame(
                    {
                        "row": np.concatenate(rows).astype(np.int64),
                        "start": np.concatenate(firsts).astype(np.int32),
                        "last": np.concatenate(lasts).astype(np.int32),
                        "core": np.concatenate(cores).view(np.int64),
                        "whole": np.array(wholes, dtype=np.uint64).view(np.int64),
                    }
                )


def _spelled_out(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows, at, found, wanted = [], [], [], []
        for row, record, runs in zip(frame["row"], frame["record"], frame["runs"]):
            data = record["text"].encode("utf-8", "surrogatepass")
            for run in runs:
                if run["asks"]:
                    places = range(run["start"], run["last"] + 1)
                    rows += [row] * len(places)
                    at += places
                    found += [xxh3_64_intdigest(data[p : p + length]) for p in places]
                    wanted += [not run["covered"]] * len(places)
        yield pd.DataFrame({"row": rows, "at": at, "string": np.array(found, dtype=np.uint64).view(np.int64), "wanted": wanted})


def removed_spans(runs, places, length: int = LENGTH) -> list[tuple[int, int]]:
    """Maximal spans (start, end) covered by repeats that start in covered runs or at single places."""
    starts = [(r["start"], r["last"] + length) for r in (() if runs is None else runs) if r["covered"]]
    starts += [(p, p + length) for p in (() if places is None else places)]
    spans: list[tuple[int, int]] = []
    for start, end in sorted(starts):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that no repeat covers, and ``removed``, the spans of the others.

    ``kept_text`` has the kept bytes as text; a character that a cut went through is dropped.

    A repeat is a string of ``length`` UTF-8 bytes (20 at least) that also starts
    anywhere else in the corpus, the same text included; every copy goes.  A NULL text reads as
    empty.  Spans have ``start`` and ``end`` in bytes of the whole text.
    Columns of ``docs`` with the new names are replaced.  The table is read
    several times and must come in the same order, as scans of files do.
    """
    if length < 20:
        raise ValueError("a repeat must have 20 bytes or more")
    placed = docs.select(F.monotonically_increasing_id().alias("row"), as_record(docs).alias("record"))
    long_texts = placed.select("row", F.col("record.text").alias("text")).where(F.octet_length("text") >= length)
    cores = long_texts.select("text").mapInPandas(lambda frames: _cores(frames, length), "core bigint, times bigint")
    repeated = filter_of(cores.groupBy("core").agg(F.sum("times").alias("times")).where("times > 1"), "core")
    contexts = long_texts.mapInPandas(lambda frames: _contexts(frames, length, repeated), "row bigint, start int, last int, core bigint, whole bigint")
    by_core, by_whole = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    counted = (
        contexts.withColumn("alike", F.count("*").over(by_whole))
        .withColumn("first", F.row_number().over(by_whole.orderBy("row", "start")) == 1)
        .withColumn("near", F.count("*").over(by_core))
        .withColumn("least", F.min("alike").over(by_core))
        .where("near > 1")
        .select("row", F.struct("start", "last", (F.col("alike") > 1).alias("covered"), (F.col("first") & (F.col("least") == 1)).alias("asks")).alias("run"))
        .where("run.covered or run.asks")
    )
    runs = stored(counted.groupBy("row").agg(F.collect_list("run").alias("runs")), "repeated-phrases")
    marked_rows = filter_of(runs.select(F.xxhash64("row").alias("hash")), "hash")

    @F.pandas_udf("boolean")
    def may_be_marked(row_hash: pd.Series) -> pd.Series:
        return pd.Series(may_hold(marked_rows, row_hash.to_numpy(dtype=np.int64).view(np.uint64)))

    # Texts without a repeated phrase stay where they are; only the others are dealt by row to meet their runs.
    told = placed.withColumn("marked", may_be_marked(F.xxhash64("row")))
    dealt = told.where("marked").drop("marked").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row")
    asking = runs.where(F.exists("runs", lambda r: r["asks"]))
    strings = dealt.join(asking, "row").select("row", "record", "runs").mapInPandas(
        lambda frames: _spelled_out(frames, length), "row bigint, at int, string bigint, wanted boolean"
    )
    again = strings.withColumn("times", F.count("*").over(Window.partitionBy("string"))).where("times > 1 and wanted")
    places = again.groupBy("row").agg(F.collect_list("at").alias("places"))

    spans_type = "array<struct<start:int,end:int>>"

    @F.pandas_udf(f"kept binary, removed {spans_type}, kept_text string")
    def cut(text: pd.Series, runs: pd.Series, places: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for t, r, p in zip(text, runs, places):
            data, spans, at, parts = (t or "").encode("utf-8", "surrogatepass"), removed_spans(r, p, length), 0, []
            for start, end in spans:
                parts.append(data[at:start])
                at = end
            kept.append(b"".join([*parts, data[at:]]))
            removed.append([{"start": s, "end": e} for s, e in spans])
        return pd.DataFrame({"kept": kept, "removed": removed, "kept_text": [k.decode("utf-8", "ignore") for k in kept]})

    marked = dealt.join(runs, "row", "left").join(places, "row", "left")
    text = F.coalesce("record.text", F.lit(""))
    whole = F.struct(text.cast("binary").alias("kept"), F.array().cast(spans_type).alias("removed"), text.alias("kept_text"))
    done = marked.select("record", cut("record.text", "runs", "places").alias("cut")).union(
        told.where("not marked").select("record", whole.alias("cut"))
    )
    columns = [F.col("record").getField(c).alias(c) for c in docs.columns if c.lower() not in ("kept", "removed", "kept_text")]
    return done.select(*columns, "cut.*")
