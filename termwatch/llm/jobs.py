"""Corpus jobs over a folder of tables; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.llm import (
    exact_copies,
    language,
    lexical_search,
    packing,
    pages,
    phrases,
    repeats,
    segmentation,
    sharding,
    similar,
    vector_search,
)
from termwatch.llm.tables import read_table

SHARDS = 40
#: What a record costs besides its text.
RECORD_BYTES = 16
END_OF_DOCUMENT = 2
#: Every 50th vector id asks for its neighbours.
QUERY_STEP = 50
NEIGHBOURS = 5
SEGMENTATIONS = 3


def tokenizer_file(name: str) -> str:
    """The path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in globally shuffled shards of equal row counts, with size and checksum of each text."""
    docs = read_table(spark, folder, "documents")
    sharded = sharding.shuffle_into_shards(docs, SHARDS, sharding.text_bytes(docs["text"]) + RECORD_BYTES)
    return sharded.select(
        "doc_id",
        (sharding.text_bytes(F.col("text")) + RECORD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The rest, chosen by a checksum of the id, is held out to measure the accuracy.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    vocabulary = language.word_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = language.learn_languages(docs.where(~held_out), vocabulary)
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of power-of-two lengths, with a checksum of each piece."""
    return pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def pack(docs: DataFrame) -> DataFrame:
    """The documents as token sequences of power-of-two lengths, with the ``ids`` of each piece."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return packing.pack_documents(docs, tokenizer, END_OF_DOCUMENT)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of highest inner product for each query vector, components in 256ths rounded down.

    Vectors with NULL or non-finite components take no part; rounding would turn those into numbers.
    """
    vectors = read_table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    whole = F.when(vector_search.is_finite(F.col("embedding")), whole)
    found = vector_search.top_inner_products(vectors, "vec_id", whole, F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)
    return found.withColumn("score", F.col("score").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = pages.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest segmentations of every document into vocabulary pieces, with a check that they decode."""
    model = Path(tokenizer_file("piece_bpe_32k.model")).read_bytes()
    docs = read_table(spark, folder, "documents")
    found = segmentation.segment_documents(docs, model, SEGMENTATIONS, segmentation.learn_scores(docs, model))
    return found.select("doc_id", "rank", "score", "n_pieces", "ids", "ids_crc32", "decodes")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.similar_documents(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated passages are cut out: counts, a checksum and the text."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"))
    n_bytes = sharding.text_bytes(F.col("text"))
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.col("kept_text").alias("text"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best by its words, to find texts that quote it."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
