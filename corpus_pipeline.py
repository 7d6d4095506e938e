"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns packed sequences.  Every stage is
written to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.llm import jobs, language, repeats, similar
from termwatch.llm.tables import read_table, stored

#: Mean log-likelihood of a letter below which no learned language explains a text: a draw from some 150 letters.
LEAST_LETTER_SCORE = -5.0
#: Bytes of a repeated passage: 51 words have more, unless they are little but one or two very short words over and over.
PASSAGE_BYTES = 225
#: Rows that a Python worker holds at once; many long documents among them still take little memory.
ROWS_AT_ONCE = 2000


def with_small_batches(spark: SparkSession) -> None:
    """Let Python workers of this session take few rows at a time."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, min(int(spark.conf.get(key)), ROWS_AT_ONCE))


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents teach.

    NULL and empty texts and those without a letter are in no language and go.
    """
    with_small_batches(spark)
    vocabulary = language.word_pieces(jobs.tokenizer_file("piece_bpe_32k.model"))
    known = language.with_language(docs, language.learn_languages(docs, vocabulary))
    sure = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("letter_score") >= LEAST_LETTER_SCORE)
    return known.where(sure).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without near copies of a smaller id.  Ids must be unique: rows that share one stay or go together."""
    with_small_batches(spark)
    copies = similar.similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with every passage of over 50 words cut out that the corpus holds more than once.

    A document of which nothing is left stays, with an empty text.
    """
    with_small_batches(spark)
    cut = repeats.without_repeats(docs, PASSAGE_BYTES).withColumn("text", F.col("kept_text"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token sequences of power-of-two lengths; an empty text is a single end token."""
    with_small_batches(spark)
    return jobs.pack(docs)


STAGES = [
    ("language", in_a_known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
