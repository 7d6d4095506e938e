"""N-best encoding and decoding with a SentencePiece vocabulary.

The vocabulary's own numbers may be merge ranks, which say nothing about how
likely a piece is.  So the pieces' probabilities are learned from the texts:
the expected uses of each piece over all segmentations.

A forward Viterbi pass gives the best score of every prefix.  Those scores
are exact heuristics for a backward A* search over the piece lattice, which
therefore finds the best segmentations in order.  No piece joins characters
across a word's start, so the lattice of a text is a chain of word lattices:
the N best segmentations of a text differ from its best one only in the N - 1
words whose second-best segmentation costs least.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.llm.language import expected_counts
from termwatch.llm.lattice import SPACE, Pieces

_REMEMBERED_WORDS = 400_000
_TEXTS_AT_ONCE = 500
#: How much worse than the worst piece it is to write a character as bytes.
_BYTES_COST = 10.0
#: Longer words are learned from in parts of this length.
_LONGEST_WORD = 40
_SMOOTHING = 0.1
#: Scores closer than this are equal but for rounding.
_TIE = 1e-9


def split_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, which of them stands at each place, and where each text's places start.

    Words are as the vocabulary writes them, each with the spaces before it; an empty text is one empty word.
    """
    together = "".join(texts)
    mark = next(c for c in map(chr, range(0xD800)) if c not in together and c != " ")
    marked = [(" " + t).replace(SPACE, " ").replace(" ", mark + " ").replace(" " + mark, " ")[1:] if t else "" for t in texts]
    lists = pc.split_pattern(pa.array(marked, pa.large_string()), mark)
    words = lists.flatten().dictionary_encode()
    return pc.replace_substring(words.dictionary, " ", SPACE).to_pylist(), words.indices.to_numpy(), lists.offsets.to_numpy()


class Vocabulary:
    """Pieces, scores and byte ids of a SentencePiece model.

    ``scores`` holds the logarithm of each id's probability; without it all
    pieces are equally likely, so that the fewest pieces are best.
    """

    def __init__(self, model_bytes: bytes, scores: np.ndarray | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=model_bytes)
        ids = range(model.get_piece_size())
        if scores is None:
            scores = np.full(len(ids), -np.log(len(ids)))
        self.score = {}
        self.id = {}
        self.text: list[bytes] = []
        byte_ids = {}
        for at in ids:
            piece = model.id_to_piece(at)
            if model.is_byte(at):
                byte_ids[int(piece[3:5], 16)] = at
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(at) or model.is_unknown(at) or model.is_unused(at):
                self.text.append(b"")
            else:
                self.id[piece], self.score[piece] = at, float(scores[at])
                self.text.append(piece.replace(SPACE, " ").encode())
        self.bytes = [byte_ids[b] for b in range(256)]
        self.longest = max(map(len, self.id))
        self.unknown = min(self.score.values()) - _BYTES_COST
        self.spelled = pa.array(self.text, pa.large_binary())

    def edges_to(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Start, score and ids of every piece that ends at ``end``; a character without a piece is its bytes."""
        for start in range(max(0, end - self.longest), end):
            if (at := self.id.get(word[start:end])) is not None:
                yield start, self.score[word[start:end]], (at,)
        if word[end - 1 : end] not in self.id:
            yield end - 1, self.unknown, tuple(self.bytes[b] for b in word[end - 1 : end].encode("utf-8", "replace"))

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first; equal scores in a fixed order."""
        ahead = [0.0]
        for end in range(1, len(word) + 1):
            ahead.append(max(ahead[start] + score for start, score, _ in self.edges_to(word, end)))
        found: list[tuple[float, tuple[int, ...]]] = []
        queue = [(-ahead[-1], len(word), 0.0, ())]
        while queue and len(found) < n:
            _, end, behind, ids = heapq.heappop(queue)
            if end == 0:
                found.append((behind, ids))
                continue
            for start, score, piece in self.edges_to(word, end):
                heapq.heappush(queue, (-(ahead[start] + score + behind), start, score + behind, piece + ids))
        return found

    def spells(self, ids: bytes, text: str) -> bool:
        """Whether little-endian 32-bit ids give back the text."""
        pieces = self.spelled.take(pa.array(np.frombuffer(ids, dtype="<u4")))
        whole = (" " + text).encode("utf-8", "surrogatepass") if text else b""
        if not (ids and whole):
            return not ids and not whole
        _, ends, data = pieces.buffers()
        size = int(np.frombuffer(ends, dtype=np.int64)[len(pieces)])
        return data.slice(0, size).equals(pa.py_buffer(whole))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


class Encoder:
    """N-best segmentations of whole texts."""

    def __init__(self, model_bytes: bytes, n: int, scores: np.ndarray | None = None):
        self.vocabulary, self.n = Vocabulary(model_bytes, scores), n
        self.names = list(self.vocabulary.id)
        self.pieces = Pieces({piece: at for at, piece in enumerate(self.names)})
        # Behind the pieces stand a character written as bytes and, last, no piece at all.
        self.scores = np.array([self.vocabulary.score[p] for p in self.names] + [self.vocabulary.unknown, -np.inf])
        self.ids = np.array([self.vocabulary.id[p] for p in self.names] + [0, 0], dtype="<u4")
        self.n_best = lru_cache(maxsize=100_000)(self.vocabulary.n_best)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        #: The ids of all known words one after another, and for each word where they start and how many they are.
        self.pool = np.zeros(0, dtype="<u4")
        self.places = np.zeros((0, 2), dtype=np.int64)
        self.costs = np.zeros((0, 2))

    def _with_bytes(self, word: str, path: list[int]) -> np.ndarray:
        """The ids of a word's pieces, where characters without a piece are their bytes."""
        ids, at = [], 0
        for piece in path:
            if piece < len(self.names):
                ids.append(int(self.ids[piece]))
                at += len(self.names[piece])
            else:
                ids += [self.vocabulary.bytes[b] for b in word[at].encode("utf-8", "replace")]
                at += 1
        return np.array(ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        """The best segmentation of each word, its score, and what the second best costs more."""
        costs, places = np.zeros((len(words), 2)), np.zeros((len(words), 2), dtype=np.int64)
        pool, filled = [self.pool], len(self.pool)
        for members, edges in self.pieces.edges(words):
            rows, length = np.arange(len(members)), edges[0].shape[1]
            edges[0][edges[0] < 0] = len(self.names)
            ahead, taken, second = [np.zeros(len(members))], [None], [None]
            for end in range(1, length + 1):
                top = ahead[end - 1] + self.scores[edges[0][:, end - 1]]
                size, other = np.ones(len(members), dtype=np.int64), np.full(len(members), -np.inf)
                for s in range(2, min(len(edges), end) + 1):
                    piece = edges[s - 1][:, end - s]
                    if (hit := np.flatnonzero(piece >= 0)).size:
                        score, before = ahead[end - s][hit] + self.scores[piece[hit]], top[hit]
                        size[hit[score > before]] = s
                        top[hit] = np.maximum(score, before)
                        other[hit] = np.maximum(other[hit], np.minimum(score, before))
                ahead.append(top)
                taken.append(size)
                second.append(top - other)
            sizes, seconds, at = np.array([rows * 0, *taken[1:]]), np.array([rows * 0.0, *second[1:]]), np.full(len(members), length)
            least, steps = np.full(len(members), np.inf), []
            table = np.full((len(edges), len(members), length), -1, dtype=np.int32)
            for s, found in enumerate(edges):
                table[s, :, : found.shape[1]] = found
            while (at > 0).any():
                size, least = sizes[at, rows], np.where(at > 0, np.fmin(least, seconds[at, rows]), least)
                steps.append(np.where(at > 0, table[np.maximum(size, 1) - 1, rows, at - size], -2))
                at = at - size
            path = np.array(steps[::-1]).T
            used = path != -2
            costs[members, 0], costs[members, 1] = ahead[-1], least
            sizes = used.sum(axis=1)
            places[members] = np.array([filled + np.cumsum(sizes) - sizes, sizes]).T
            pool.append(self.ids[path[used]])
            filled += len(pool[-1])
            for row in np.flatnonzero((path == len(self.names)).any(axis=1)):
                word = words[members[row]]
                if least[row] < _TIE:  # the search says which of equals comes first
                    pool.append(np.array(self.n_best(word, 2)[0][1], dtype="<u4"))
                else:
                    pool.append(self._with_bytes(word, path[row][used[row]].tolist()))
                places[members[row]] = filled, len(pool[-1])
                filled += len(pool[-1])
        self.known.update(zip(words, range(len(self.costs), len(self.costs) + len(words))))
        self.pool, self.places, self.costs = np.concatenate(pool), np.vstack([self.places, places]), np.vstack([self.costs, costs])

    def encode(self, texts: list[str]) -> list[list[tuple[float, bytes]]]:
        """For each text its best segmentations as score and little-endian 32-bit ids."""
        words, which, starts = split_words(texts)
        if len(self.known) > _REMEMBERED_WORDS:
            self._forget()
        self._learn([w for w in words if w not in self.known])
        at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))[which]
        places, sizes = self.places[at].T
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids, costs = self.pool[np.arange(ends[-1]) + np.repeat(places - ends[:-1], sizes)], self.costs[at]
        return [
            self._combine(costs[a:b], ids, ends[a : b + 1], lambda word, a=a: words[which[a + word]])
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())
        ]

    def _combine(self, costs: np.ndarray, ids: np.ndarray, ends: np.ndarray, word_at: Callable[[int], str]) -> list[tuple[float, bytes]]:
        """The best segmentations of a text from the costs of its words; the ids of word i are ``ids[ends[i] : ends[i + 1]]``."""
        score, count = costs[:, 0].sum(), len(costs)
        open_words = np.argsort(costs[:, 1], kind="stable")[: self.n - 1].tolist() if count >= self.n else range(count)
        choices: list[tuple[float, tuple[tuple[int, tuple[int, ...]], ...]]] = [(0.0, ())]
        for word in open_words:
            found = self.n_best(word_at(word), self.n)
            choices = heapq.nsmallest(
                self.n, [(cost + found[0][0] - s, (*chosen, (word, piece_ids))) for cost, chosen in choices for s, piece_ids in found]
            )
        result = []
        for cost, chosen in choices:
            parts, at = [], ends[0]
            for word, piece_ids in sorted(chosen):
                parts += [ids[at : ends[word]].tobytes(), np.array(piece_ids, dtype="<u4").tobytes()]
                at = ends[word + 1]
            result.append((float(score - cost), b"".join([*parts, ids[at : ends[-1]].tobytes()])))
        return result


def learn_scores(docs: DataFrame, model_bytes: bytes) -> np.ndarray:
    """The logarithm of each piece's probability, from all texts of ``docs``; NULL texts are ignored.

    What comes back to the driver is one number for each piece.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(model_bytes)
        pieces, size = Pieces(vocabulary.id), len(vocabulary.text)
        uses = np.zeros(size)
        words: Counter[str] = Counter()

        def learned() -> np.ndarray:
            for word in [w for w in words if len(w) > _LONGEST_WORD]:
                n = words.pop(word)
                for at in range(0, len(word), _LONGEST_WORD):
                    words[word[at : at + _LONGEST_WORD]] += n
            counts = np.fromiter(words.values(), dtype=float, count=len(words))[:, None]
            found = expected_counts(pieces, list(words), counts, 1 / size, size)[:, 0]
            words.clear()
            return found

        for frame in frames:
            for first in range(0, len(frame), _TEXTS_AT_ONCE):
                distinct, which, _ = split_words(frame["text"].iloc[first : first + _TEXTS_AT_ONCE].tolist())
                words.update(dict(zip(distinct, np.bincount(which, minlength=len(distinct)).tolist())))
                if len(words) > _REMEMBERED_WORDS:
                    uses += learned()
        uses += learned()
        at = np.flatnonzero(uses)
        yield pd.DataFrame({"piece": at, "uses": uses[at]})

    texts = docs.select("text").where("text is not null")
    found = texts.mapInPandas(counted, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.full(len(Vocabulary(model_bytes).text), _SMOOTHING)
    uses[found["piece"].to_numpy(dtype=int)] += found["uses"].to_numpy(dtype=float)
    return np.log(uses / uses.sum())


def segment_documents(docs: DataFrame, model_bytes: bytes, n: int, scores: np.ndarray | None = None) -> DataFrame:
    """The ``n`` best segmentations of each text: ``doc_id, rank, score, n_pieces, ids, ids_crc32, decodes``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``scores`` come from :func:`learn_scores`; without them the fewest pieces
    are best.  ``decodes`` says whether the ids give back the text.  An empty
    or NULL text has one segmentation without pieces; a text with fewer than
    ``n`` segmentations gives all it has.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def segmented(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model_bytes, n, scores)
        for frame in frames:
            for first in range(0, len(frame), _TEXTS_AT_ONCE):
                part = frame.iloc[first : first + _TEXTS_AT_ONCE]
                texts, rows = [t or "" for t in part["text"]], []
                for doc, text, found in zip(part["doc_id"], texts, encoder.encode(texts)):
                    for rank, (score, ids) in enumerate(found, 1):
                        rows.append((doc, rank, score, len(ids) // 4, ids, zlib.crc32(ids), encoder.vocabulary.spells(ids, text)))
                yield pd.DataFrame(rows, columns=["doc_id", "rank", "score", "n_pieces", "ids", "ids_crc32", "decodes"])

    return docs.select("doc_id", "text").mapInPandas(
        segmented,
        f"doc_id {id_type}, rank int, score double, n_pieces bigint, ids binary, ids_crc32 bigint, decodes boolean",
    )
