"""The stages of the corpus pipeline on small invented texts."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

DOCS = "doc_id bigint, text string, n_chars bigint"


def test_packed_sequences_hold_the_tokens(spark):
    texts = ["one two three four five", "", "six"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], DOCS)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = corpus_pipeline.packed(spark, docs, "").orderBy("doc_id", "start").collect()
    for doc, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces if p.doc_id == doc), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, corpus_pipeline.jobs.END_OF_DOCUMENT]


def test_passages_of_over_50_words_are_cut(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 5))) for _ in range(n))
    passage, around = words(51), [words(80) for _ in range(4)]
    assert len(passage) < 300
    texts = [f"{around[0]}. {passage}; {around[1]}", f"{around[2]}! {passage}? {around[3]}"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert found == {0: f"{around[0]}.; {around[1]}", 1: f"{around[2]}!? {around[3]}"}
