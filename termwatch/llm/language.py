"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public
vocabulary.  The likelihood of a word is the sum over all its segmentations
into pieces (the forward algorithm), that of a text the product over its
words.  The pieces' probabilities are expected counts over all segmentations
of the labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.llm.lattice import SPACE, Pieces
from termwatch.llm.tables import record_columns

UNDETERMINED = "und"
#: Letters, and signs such as fractions that count as parts of a word; what is no letter among them is taken out after.
_WORD_SIGNS = re.compile(r"[^\W\d_]+")
_LETTERS = regex.compile(r"\p{L}+")
#: Runs of more letters are scored in parts of this length.
_LONGEST_RUN = 40
_SMOOTHING = 0.1
#: Probability of a letter that no piece explains.
_UNKNOWN = 1e-8
#: Keeps products over a word within the range of doubles.
_SCALE = 16.0
_REMEMBERED_WORDS = 200_000


def letter_runs(chunk: str) -> list[str]:
    """The words of a text without white space, each with the mark of a word start."""
    return [
        (SPACE if at == 0 else "") + run[at : at + _LONGEST_RUN]
        for signs in _WORD_SIGNS.findall(chunk)
        for run in ([signs] if signs.isalpha() else _LETTERS.findall(signs))
        for at in range(0, len(run), _LONGEST_RUN)
    ]


def forward(edges: list[np.ndarray], weight: np.ndarray) -> list[np.ndarray]:
    """Sums over all segmentations of each prefix; ``weight[id]`` is a row of piece probabilities, the last is for none."""
    words, length = edges[0].shape
    sums = [np.ones((words, weight.shape[1]))]
    for end in range(1, length + 1):
        total = sums[end - 1] * (_UNKNOWN * _SCALE)
        for size in range(1, min(len(edges), end) + 1):
            total += sums[end - size] * (weight[edges[size - 1][:, end - size]] * _SCALE**size)
        sums.append(total)
    return sums


def expected_counts(pieces: Pieces, words: list[str], counts: np.ndarray, uniform: float, size_of_vocabulary: int) -> np.ndarray:
    """Expected uses of each piece over all segmentations of ``words``, for each column of ``counts``."""
    result = np.zeros((size_of_vocabulary, counts.shape[1]))
    for members, edges in pieces.edges(words):
        length = edges[0].shape[1]
        # Few substrings are pieces, so sums run over those words only that have one at a place.
        places = [(size, start, found[:, start]) for size, found in enumerate(edges, 1) for start in range(found.shape[1])]
        hits = {(size, start): hit for size, start, ids in places if (hit := np.flatnonzero(ids >= 0)).size}
        weight = [uniform * _SCALE**size for size in range(len(edges) + 1)]
        ahead = [np.ones(len(members))]
        for end in range(1, length + 1):
            total = ahead[end - 1] * (_UNKNOWN * _SCALE)
            for size in range(1, min(len(edges), end) + 1):
                if (hit := hits.get((size, end - size))) is not None:
                    total[hit] += ahead[end - size][hit] * weight[size]
            ahead.append(total)
        back = [np.ones(len(members))] * (length + 1)
        for start in range(length - 1, -1, -1):
            total = back[start + 1] * (_UNKNOWN * _SCALE)
            for size in range(1, min(len(edges), length - start) + 1):
                if (hit := hits.get((size, start))) is not None:
                    total[hit] += back[start + size][hit] * weight[size]
            back[start] = total
        if not hits:
            continue
        ids = np.concatenate([edges[size - 1][hit, start] for (size, start), hit in hits.items()])
        share = np.concatenate(
            [ahead[start][hit] * weight[size] * back[start + size][hit] / ahead[length][hit] for (size, start), hit in hits.items()]
        )
        at = members[np.concatenate(list(hits.values()))]
        for column in range(counts.shape[1]):
            result[:, column] += np.bincount(ids, share * counts[at, column], size_of_vocabulary)
    return result


@lru_cache(maxsize=4)
def _pieces(vocabulary: tuple[str, ...]) -> Pieces:
    return Pieces({piece: at for at, piece in enumerate(vocabulary)})


def word_pieces(sentencepiece_model: str) -> tuple[str, ...]:
    """The pieces of a SentencePiece model file that are made of letters only, lower case."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=sentencepiece_model)
    found = {model.id_to_piece(at).lower() for at in range(model.get_piece_size())}
    return tuple(sorted(p for p in found if _LETTERS.fullmatch(p.removeprefix(SPACE))))


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, a column for each language; the last row is for no piece."""

    vocabulary: tuple[str, ...]
    languages: tuple[str, ...]
    probabilities: np.ndarray


def learn_languages(labelled: DataFrame, vocabulary: tuple[str, ...]) -> LanguageModel:
    """Fit the model to all rows of ``labelled`` (``text``, ``lang``); rows with a NULL in either are ignored.

    What comes back to the driver is one number for each piece and language.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, totals = _pieces(vocabulary), {}
        for frame in frames:
            langs = sorted(set(frame["lang"]))
            words: dict[str, int] = {}
            uses = []
            for text, lang in zip(frame["text"], frame["lang"]):
                at = np.array([words.setdefault(w, len(words)) for w in text.lower().split()], dtype=np.int64)
                uses.append(at * len(langs) + langs.index(lang))
            counts = np.bincount(np.concatenate(uses), minlength=len(words) * len(langs)).reshape(-1, len(langs))
            runs: dict[str, int] = {}
            origin, target = [], []
            for at, word in enumerate(words):
                for run in letter_runs(word):
                    origin.append(at)
                    target.append(runs.setdefault(run, len(runs)))
            of_runs = np.zeros((len(runs), len(langs)))
            np.add.at(of_runs, target, counts[origin])
            found = expected_counts(pieces, list(runs), of_runs, 1 / max(1, len(vocabulary)), len(vocabulary))
            for column, lang in enumerate(langs):
                totals[lang] = totals.get(lang, 0) + found[:, column]
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "piece": at, "uses": found[at]})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    learned = rows.mapInPandas(counted, "lang string, piece int, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses"))
    found = learned.toPandas()
    languages = tuple(sorted(set(found["lang"])))
    uses = np.full((len(vocabulary), len(languages)), _SMOOTHING)
    column = found["lang"].map({lang: at for at, lang in enumerate(languages)}).to_numpy(dtype=int)
    np.add.at(uses, (found["piece"].to_numpy(dtype=int), column), found["uses"].to_numpy(dtype=float))
    probabilities = uses / uses.sum(axis=0, keepdims=True) if languages else uses
    return LanguageModel(vocabulary, languages, np.vstack([probabilities, np.zeros((1, len(languages)))]))


class Scorer:
    """Log-likelihoods of texts, a column for each language and one for the number of letters."""

    def __init__(self, model: LanguageModel):
        self.model, self.pieces = model, _pieces(model.vocabulary)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(self.model.languages) + 1))

    def _learn(self, words: list[str]) -> None:
        runs: dict[str, int] = {}
        origin, target = [], []
        for at, word in enumerate(words, len(self.known)):
            for run in letter_runs(word):
                origin.append(at - len(self.known))
                target.append(runs.setdefault(run, len(runs)))
        scores = np.zeros((len(runs), self.table.shape[1]))
        for members, edges in self.pieces.edges(list(runs)):
            length = edges[0].shape[1]
            scores[members, :-1] = np.log(forward(edges, self.model.probabilities)[-1]) - length * np.log(_SCALE)
        scores[:, -1] = [len(run.removeprefix(SPACE)) for run in runs]
        rows = np.zeros((len(words), self.table.shape[1]))
        np.add.at(rows, origin, scores[target])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.table = np.vstack([self.table, rows])

    def score(self, texts: list[str]) -> np.ndarray:
        words = [text.lower().split() for text in texts]
        if len(self.known) > _REMEMBERED_WORDS:
            self._forget()
        self._learn(list({w for ws in words for w in ws if w not in self.known}))
        known = self.known.__getitem__
        return np.array([self.table[np.fromiter(map(known, ws), dtype=np.int64, count=len(ws))].sum(axis=0) for ws in words])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score``, and ``letter_score``.

    The last is the mean log-likelihood of a letter in that language.  A text
    that is NULL or has no letter is ``und`` with score 0, as is every text if
    no language was learned; a tie goes to the first language by name.
    Columns of ``docs`` with the new names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, letter_score double")
    def predicted(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer, names = Scorer(model), np.array([*model.languages, UNDETERMINED], dtype=object)
        for part in parts:
            found = []
            for first in range(0, len(part), 500):
                rows = scorer.score([t or "" for t in part.iloc[first : first + 500]])
                likely, letters = rows[:, :-1], rows[:, -1]
                if model.languages:
                    best = likely.argmax(axis=1)
                    top = likely[np.arange(len(best)), best]
                    score = 1 / np.exp(likely - top[:, None]).sum(axis=1)
                else:
                    best, top, score = np.zeros(len(rows), dtype=int), np.zeros(len(rows)), np.zeros(len(rows))
                sure = (letters > 0) & (len(model.languages) > 0)
                found.append(pd.DataFrame({"lang_pred": names[np.where(sure, best, -1)], "score": np.where(sure, score, 0.0), "letter_score": np.where(sure, top / np.maximum(letters, 1), 0.0)}))
            yield pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang_pred": [], "score": [], "letter_score": []})

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "letter_score")]
    guess = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("record"), predicted(docs[text]).alias("guess"))
    return guess.select(*record_columns(guess, "record"), "guess.*")
