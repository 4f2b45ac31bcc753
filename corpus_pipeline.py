"""From raw documents to packed training sequences.

Five stages, each working on all that the one before it kept:

1. language identification: documents in no language (no text, or no letters) go
2. near-duplicates: one document of each group stays
3. repeated passages: later copies of a shared passage are cut out
4. benchmark decontamination: documents that contain a benchmark item go
5. packing: the documents are tokenised and packed into sequences, mixed by source

The result of each stage is written as Parquet in the shared folder and read again by the next, so a
lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.decontaminate import drop_contaminated
from tickframe.llm.languages import UNDETERMINED, identify_languages
from tickframe.llm.packing import pack_sequences
from tickframe.llm.simhash import drop_near_duplicates
from tickframe.llm.storage import read_corpus_table, stored
from tickframe.llm.substrings import remove_repeats


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters in their text; a missing ``lang`` is filled in where it can be told.

    Without any labelled text to learn from no language can be told, and these documents stay as they are.
    """
    told = F.col("lang_pred") != UNDETERMINED
    judged = identify_languages(docs).where(told | F.col("text").rlike(r"\p{L}"))
    return judged.withColumn("lang", F.coalesce("lang", F.when(told, F.col("lang_pred")))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that a document with a smaller id has; those left empty go."""
    cut = remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in the training sequences."""
    return pack_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
