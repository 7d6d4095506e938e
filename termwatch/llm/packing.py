"""Packing documents into training sequences without crossing documents.

A document's token count is written as a sum of powers of two, and the
document is cut into pieces of those lengths.  Each piece is a sequence of its
own, and pieces of equal length share a bucket: they batch together without
padding.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_TOKENS = 4096
#: Token ids of that many words are kept by a worker; beyond it the memory is cleared, not the result.
_REMEMBERED_WORDS = 400_000
_WORDS_AT_ONCE = 20_000
_WORDS_IN_TEXT = 200
_MARKS = tuple(".,;:!?")
#: Sequence ids carry the bucket of equal lengths above this bit.
_BUCKET_BIT = 59


def binary_lengths(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two, descending, that add up to ``tokens``; ``longest`` may repeat."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(longest.bit_length() - 2, -1, -1) if rest >> k & 1]


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers, with a memory of words.

    The tokenizer must never join characters across a space or a line feed,
    as is so for those that drop white space before merging.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a NULL text has none."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known])
        found = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        places = np.repeat(starts[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), dtype="<u4")[places]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])].tolist()
        return [ids[first:last].tobytes() for first, last in zip(bounds, bounds[1:])]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        Plain words are encoded many in one text, which costs less, and told
        apart by the tokens that end a word: one for letters, and one more for
        a mark behind them.  Where these do not add up, and for all other
        words, each is encoded on its own.
        """
        single, letters, marked = [], [], []
        for word in words:
            (letters if word.isalpha() else marked if word[-1:] in _MARKS and word[:-1].isalpha() else single).append(word)
        for ends, plain in ((1, letters), (2, marked)):
            groups = [plain[first : first + _WORDS_IN_TEXT] for first in range(0, len(plain), _WORDS_IN_TEXT)]
            for group, encoded in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
                ids = np.array(encoded.ids, dtype="<u4")
                last = np.flatnonzero(self.ends_word[ids])
                if len(last) == ends * len(group):
                    edges = [0, *(4 * (last[ends - 1 :: ends] + 1)).tolist()]
                    data = ids.tobytes()
                    self.known.update(zip(group, [data[a:b] for a, b in zip(edges, edges[1:])]))
                else:
                    single += group
        for first in range(0, len(single), _WORDS_AT_ONCE):
            some = single[first : first + _WORDS_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, [array("I", e.ids).tobytes() for e in encoded]))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker, which have most words in common."""
    return WordEncoder(tokenizer_json)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int = MAX_TOKENS) -> DataFrame:
    """One row for each piece of each document: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset, bucket``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_json`` is the content of a tokenizer file.  Every document
    ends with ``end_id``, so an empty or NULL text is one piece of one token;
    repeated documents are packed each on their own.  ``ids`` holds
    little-endian unsigned 32-bit numbers.

    ``bucket`` is the exponent of the length.  The sequence ids of a bucket
    form one range, so a range of ids is a batch of equal lengths, and every
    task gives its pieces bucket by bucket.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                at, starts, lengths, ids, totals = [], [], [], [], []
                for row, tokens in enumerate(encoder.encode(part.column("text"))):
                    tokens += end
                    start = 0
                    for length in binary_lengths(len(tokens) // 4, longest):
                        at.append(row)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(tokens[4 * start : 4 * (start + length)])
                        totals.append(len(tokens) // 4)
                        start += length
                columns = [part.column("doc_id").take(pa.array(at, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())]
                found = pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens"])
                yield found.take(pa.array(np.argsort(lengths, kind="stable")))

    cut = docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint"
    )
    bucket = F.bit_count(F.col("length") - 1)
    sequence = F.shiftleft(bucket.cast("long"), _BUCKET_BIT).bitwiseOR(F.monotonically_increasing_id())
    return cut.select("*", sequence.alias("sequence_id"), F.lit(0).cast("long").alias("offset"), bucket.alias("bucket"))
