"""Ranked lexical search without an index of the documents.

The terms of all items go into one Aho-Corasick automaton.  Each term is
guarded by a space on both sides and every character between terms is read as
a space, so only whole terms match.  Tasks run the automaton over the texts:
its outputs are the terms' counts, and a table maps them to items.  The first
pass collects the statistics of the collection, the second scores each
document and keeps the best of every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items and terms of one automaton; more are searched in several rounds, so that what tasks receive has a bound.
TERMS_AT_ONCE = 200_000
ITEMS_AT_ONCE = 1000
_HELD = 200_000
#: Bytes of terms are digits, letters and all beyond ASCII; A-Z become a-z, the rest spaces.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def folded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD)


def terms(text: str | None) -> list[bytes]:
    return folded(text or "").split()


class TermCounter:
    """Counts the terms of a vocabulary in texts."""

    def __init__(self, vocabulary: list[bytes]):
        # Bytes are handed over as Latin-1 text, which has one character for each.
        self.automaton = ahocorasick.Automaton()
        self.automaton.add_word("\0", -1)  # an automaton needs a word; this one is in no folded text
        for at, term in enumerate(vocabulary):
            self.automaton.add_word(f" {term.decode('latin-1')} ", at)
        self.automaton.make_automaton()

    def count(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """The number of all terms of a text, the known ones among them by number, and their counts."""
        data = folded(text or "")
        # Neighbouring terms share the space between them, as the automaton finds matches that overlap.
        hits = map(itemgetter(1), self.automaton.iter(f" {data.decode('latin-1')} "))
        known, uses = np.unique(np.fromiter(hits, dtype=np.int64), return_counts=True)
        return len(data.split()), known, uses


def _statistics(texts: DataFrame, vocabulary: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each known term the documents that hold it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, holders, documents, length = TermCounter(vocabulary), np.zeros(len(vocabulary), dtype=np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                n, known, _ = counter.count(text)
                documents, length = documents + (n > 0), length + n
                holders[known] += 1
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *at.tolist()], pa.int64()), pa.array([documents, length, *holders[at].tolist()], pa.int64())], names=["term", "n"])

    # One number for each term of the automaton comes back.
    rows = texts.select("text").mapInArrow(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    sums = {r["term"]: r["n"] for r in rows}
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(at, 0) for at in range(len(vocabulary))], dtype=np.int64)


class _Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, top: int):
        self.top, self.least, self.held = top, np.ones(items), 0
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        at = np.flatnonzero(scores >= self.least)
        self.parts.append((at, np.full(len(at), doc_id, dtype=np.int64), scores[at]))
        self.held += len(at)
        if self.held > _HELD:
            self.cut()

    def cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        item, doc, score = (np.concatenate(c) for c in zip(*self.parts)) if self.parts else (np.zeros(0, dtype=np.int64),) * 3
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.top - 1
        self.least[item[last]] = score[last]
        kept = rank < self.top
        self.parts, self.held = [(item[kept], doc[kept], score[kept])], 0
        return self.parts[0]


def _search(docs: DataFrame, items: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """``item_id, doc_id, score`` of the best documents that each task found for ``items``."""
    vocabulary = sorted({term for _, found in items for term in found})
    number = {term: at for at, term in enumerate(vocabulary)}
    documents, length, holders = _statistics(docs, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], dtype=np.int64)
    of_item = [np.array([number[t] for t in found], dtype=np.int64) for _, found in items]
    ids = np.array([item for item, _ in items], dtype=np.int64)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, best = TermCounter(vocabulary), _Best(len(items), top)
        # The items of each term, one after another.
        term = np.concatenate(of_item)
        item = np.repeat(np.arange(len(items)), [len(t) for t in of_item])
        order = np.argsort(term, kind="stable")
        item, first = item[order], np.searchsorted(term[order], np.arange(len(vocabulary) + 1))
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                n, known, uses = counter.count(text)
                if not len(known):
                    continue
                m = 50 + 50 * n * documents // length
                worth = weight[known] * (1_000_000_000 * uses // (1000 * uses + 20 * m))
                many = first[known + 1] - first[known]
                at = np.repeat(first[known] - np.cumsum(many) + many, many) + np.arange(many.sum())
                # Sums stay far below 2^53, so doubles hold them exactly.
                best.add(doc_id, np.bincount(item[at], np.repeat(worth, many), len(items)))
        item_at, doc, score = best.cut()
        yield pa.RecordBatch.from_arrays([pa.array(ids[item_at]), pa.array(doc), pa.array(score.astype(np.int64))], names=["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(scored, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` documents for each item, by BM25 in whole numbers.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Terms are runs of digits, ASCII
    letters (A-Z in lower case) and all characters beyond ASCII.  A term of an
    item counts once, however often the item repeats it.  Documents without a
    score above 0 are left out, ties go to smaller ids.  NULL and empty texts
    have no terms; documents without an id count in the statistics only, and
    items without an id are not searched.  Repeated documents rank each on
    their own; rows of one ``item_id`` are one item.
    """
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    size = asked.agg(F.countDistinct("item_id"), F.sum(F.octet_length("text"))).first()
    rounds = max(1, -(-size[0] // ITEMS_AT_ONCE), -(-(size[1] or 0) // (8 * TERMS_AT_ONCE)))
    found = None
    for at in range(rounds):
        texts: dict[int, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == at).toLocalIterator():
            texts.setdefault(row["item_id"], set()).update(terms(row["text"]))
        part = _search(docs, [(item, sorted(t)) for item, t in sorted(texts.items())] or [(0, [])], top)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
