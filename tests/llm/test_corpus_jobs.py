"""The corpus jobs over small invented tables."""

from __future__ import annotations

import os

import numpy as np

from termwatch.llm import jobs, segmentation


def test_segmentations_come_with_their_pieces(spark, scratch):
    texts = ["the cat sat", "", "naïve 😀"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    vocabulary = segmentation.Vocabulary(open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read())
    rows = jobs.document_segmentations(spark, scratch).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2}
    for row in rows:
        ids = np.frombuffer(bytes(row.ids), "<u4").tolist()
        assert len(ids) == row.n_pieces and vocabulary.decode(ids) == texts[row.doc_id]


def test_vectors_that_are_not_finite_have_no_neighbours(spark, scratch):
    vectors = [[1.0, 0.5], [2.0, 0.0], [float("inf"), 1.0], [float("nan"), 9.0], [None, 9.0], [-1.0, 0.25]]
    rows = [*enumerate(vectors), (50, [float("nan"), 1.0]), (100, [float("-inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = {tuple(r) for r in jobs.nearest_vectors(spark, scratch).collect()}
    assert found == {(0, 1, 1, 2 * 256**2), (0, 2, 5, -(256**2) + 128 * 64)}
