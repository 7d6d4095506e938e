"""Phrases whose words stand together more often than chance would have it.

SON partitioning: the corpus falls into shards.  A phrase that is frequent in
the whole corpus is frequent in at least one shard, if the support asked there
is lowered in proportion.  So every shard is mined completely at its own
support, and the phrases found in any of them are the candidates.

A shard is a fixed share of the corpus, however large that is, and is mined by
many tasks: its support stays well above one at every size, and no task has to
hold a shard.  Phrases are mined by length.  A longer one is counted only where
both phrases of one word less inside it are candidates, but then in every shard,
so a candidate's counts add up to its exact number of uses in all texts.

Phrases are counted by 64-bit hashes.  With its counts each keeps one place
where it is used, and only there its words are read: one row for each phrase,
not one from every task that meets it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.llm.filters import filter_of, may_hold
from termwatch.llm.shingles import mixed
from termwatch.llm.tables import stored

#: Few: more shards would lower the support in each, and let more phrases pass that are not frequent after all.
SHARDS = 4
UNDETERMINED = "und"
#: Documents are dealt to so many places, and these in turn to the shards.
PLACES = 1 << 16
#: Spreads a place over both parts of a hash that the filter looks at.
_SPREAD = (1 << 27) + 1
_BASE = 0x9E3779B97F4A7C15
#: What a task holds at once: documents of a batch, bytes of text taken apart, and phrases before they are counted.
_DOCS = 1000
_PART_BYTES = 1 << 18
_HELD = 3_000_000
_SPACE, _BREAK = 0x20, 0x0A
#: A-Z become a-z, a tab a space, and every byte that ends a piece of text a line feed.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else _SPACE if b == 9 else _BREAK if b in b".,;:!?\n\v\f\r" else b for b in range(256)
)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    result = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        result.append(np.multiply.accumulate(powers))
    return result[0], result[1]


class Words(NamedTuple):
    """The words of a part of the corpus: where they are, their hashes, the piece of text and the document they are in."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    piece: np.ndarray
    doc: np.ndarray

    def text(self, at: int, length: int) -> str:
        """The phrase of ``length`` words from word ``at`` on, joined by single spaces."""
        return b" ".join(self.data[self.start[at] : self.end[at + length - 1]].split()).decode("utf-8", "replace")


def split_words(texts: list[bytes]) -> Iterator[Words]:
    """The words of ``texts`` in parts of about a megabyte, cut between pieces."""
    data = b"\n".join(texts).translate(_FOLD) + b"\n"
    docs = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]) if texts else np.zeros(1, dtype=np.int64)
    at = 0
    while at < len(data):
        cut = data.find(b"\n", at + _PART_BYTES) + 1 or len(data)
        part = data[at:cut]
        codes = np.frombuffer(part, dtype=np.uint8)
        up, down = _powers(1 << max(20, len(codes).bit_length()))
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = (codes != _SPACE) & (codes != _BREAK)
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
        hashes = mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
        piece = np.searchsorted(np.flatnonzero(codes == _BREAK), start)
        yield Words(part, start, end, hashes, piece, np.searchsorted(docs, start + at, side="right") - 1)
        at = cut


def phrase_hashes(words: Words, salt: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the hashes of the phrases from every word on, and which of them lie inside one piece.

    ``salt`` is a number for each document that goes into its hashes.
    """
    found = mixed(words.hash + salt[words.doc])
    for length in range(1, longest + 1):
        if length > 1:
            found = mixed(found[:-1] * np.uint64(_BASE) + words.hash[length - 1 :])
        yield length, found, words.piece[: len(found)] == words.piece[length - 1 :]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _DOCS):
            yield batch.slice(first, _DOCS)


def _columns(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
    return texts, batch.column("salt").to_numpy().view(np.uint64)


def _mine(rows: DataFrame, length: int, marks: np.ndarray | None, support: int) -> DataFrame:
    """``phrase`` (its hash), ``place`` and exact ``uses`` of the candidates of one length, whose parts are all marked."""

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            together, places = map(np.concatenate, zip(*held))
            held.clear()
            for shard in range(SHARDS):
                inside = places % SHARDS == shard
                phrases, first, uses = np.unique(together[inside], return_index=True, return_counts=True)
                columns = [pa.array(phrases.view(np.int64)), pa.array(places[inside][first]), pa.array(uses)]
                yield pa.RecordBatch.from_arrays(columns, names=["phrase", "place", "uses"])

        for batch in _slices(batches):
            texts, salt = _columns(batch)
            place = batch.column("place").to_numpy()
            for words in split_words(texts):
                known = None
                for size, hashes, whole in phrase_hashes(words, salt, length):
                    if size == length - 1:
                        known = may_hold(marks, hashes)
                if known is not None:
                    whole = whole & known[:-1] & known[1:]
                held.append((hashes[whole], place[words.doc[: len(hashes)][whole]]))
                if sum(len(h) for h, _ in held) >= _HELD:
                    yield from counted()
        if held:
            yield from counted()

    in_shards = [F.sum(F.when(F.col("place") % SHARDS == shard, F.col("uses")).otherwise(0)).alias(f"in_{shard}") for shard in range(SHARDS)]
    counts = rows.mapInArrow(mined, "phrase bigint, place int, uses bigint").groupBy("phrase").agg(F.max("place").alias("place"), *in_shards)
    shards = [F.col(f"in_{shard}") for shard in range(SHARDS)]
    frequent = F.greatest(*shards) >= -(-support // SHARDS)
    return counts.where(frequent).select("phrase", "place", sum(shards[1:], shards[0]).alias("uses"))


def _candidates(rows: DataFrame, support: int, longest: int) -> DataFrame:
    """``phrase, place, uses`` of all phrases that are frequent in some shard at its share of ``support``."""
    marks, found = None, []
    for length in range(1, longest + 1):
        found.append(stored(_mine(rows, length, marks, support), "phrases-of-shards"))
        marks = filter_of(found[-1], "phrase") if length < longest else None
    return reduce(DataFrame.union, found)


def spelled(rows: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """``id, lang, phrase, words``: the words of each phrase in ``counts``, read at its place.

    Rows with a NULL id hold the number of words that a task has met in a language.
    """
    at_home = filter_of(counts.select(F.col("phrase").bitwiseXOR(F.col("place").cast("long") * _SPREAD).alias("home")), "home")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}

        def result(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found) if found else ([], [], [], [])
            types = (pa.int64(), pa.string(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "lang", "phrase", "words"])

        for batch in _slices(batches):
            texts, salt = _columns(batch)
            langs = batch.column("lang").to_pylist()
            place = batch.column("place").to_numpy().astype(np.uint64) * np.uint64(_SPREAD)
            for words in split_words(texts):
                for doc, n in zip(*(a.tolist() for a in np.unique(words.doc, return_counts=True))):
                    totals[langs[doc]] = totals.get(langs[doc], 0) + n
                found, here = [], place[words.doc]
                for length, hashes, whole in phrase_hashes(words, salt, longest):
                    at = np.flatnonzero(whole & may_hold(at_home, hashes ^ here[: len(hashes)]))
                    keys, first = np.unique(hashes[at], return_index=True)
                    for key, start in zip(keys.view(np.int64).tolist(), at[first].tolist()):
                        found.append((key, langs[words.doc[start]], words.text(start, length), None))
                yield result(found)
        yield result([(None, lang, None, n) for lang, n in totals.items()])

    return rows.mapInArrow(read, "id bigint, lang string, phrase string, words bigint")


def frequent_phrases(docs: DataFrame, support: int, longest: int = 5) -> DataFrame:
    """``lang, phrase, uses`` of every word and phrase with ``support`` uses or more in a language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    The id only deals documents to places and shards, so that copies of a text
    do not make its phrases look frequent in one of them.  Texts are
    split at ``. , ; : ! ?`` and line ends, then into words at spaces and tabs,
    A-Z in lower case; no phrase crosses a split.  A NULL text is empty, a NULL
    language ``und``; repeated rows count each.  The row with a NULL phrase
    holds the number of all words of its language.
    """
    lang = F.coalesce("lang", F.lit(UNDETERMINED))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)).cast("int")
    rows = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("salt"), place.alias("place")).where(F.octet_length("text") > 0)
    counts = _candidates(rows, support, longest).where(F.col("uses") >= support)
    read = stored(spelled(rows, counts, longest), "spelled-phrases")
    words = read.where("id is null").groupBy("lang").agg(F.sum("words").alias("uses"))
    names = read.where("id is not null").groupBy("id").agg(F.min(F.struct("lang", "phrase")).alias("name"))
    phrases = names.join(counts.select(F.col("phrase").alias("id"), "uses"), "id").select("name.lang", "name.phrase", "uses")
    return stored(phrases.union(words.select("lang", F.lit(None).cast("string"), "uses")), "frequent-phrases")


def collocations(docs: DataFrame, support: int = 100, top: int = 2000, longest: int = 5) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` uses, cut in two parts with ``l`` and ``r`` uses among
    ``n`` words, scores ``1000 * a * n / (l * r)`` rounded down; its weakest cut
    counts, the first of equals.  A phrase that is never used outside a longer
    one is left out.  Ties go to more uses, then to the phrase in byte order.
    For odd rows see :func:`frequent_phrases`; without frequent phrases the
    result is empty.
    """
    counts = frequent_phrases(docs, support, longest)
    known = counts.where("phrase is not null")
    phrases = known.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")

    def part(first: str, size: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {first}, {size}), ' ')")

    inner = phrases.where("size > 2").select(
        "lang", "words", "size", "uses", F.explode(F.expr("sequence(2, size - 1)")).alias("inside")
    )
    inner = inner.select("lang", "words", "inside", "uses", F.explode(F.expr("sequence(1, size - inside + 1)")).alias("from"))
    longer = inner.select("lang", part("from", "inside").alias("phrase"), "uses").groupBy("lang", "phrase").agg(F.max("uses").alias("around"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where("around is null or around < uses")

    cuts = alone.select("lang", "phrase", F.col("uses").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "size - k").alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("uses").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("uses").alias("r"))
    words = counts.where("phrase is null").select("lang", F.col("uses").alias("n"))
    score = F.expr("(cast(1000 * a as decimal(18)) * cast(n as decimal(18))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
