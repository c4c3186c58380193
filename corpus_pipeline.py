"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` are the documents that the stage before
it kept, and returns a DataFrame. All but the last return the columns of ``documents``.
``folder`` holds the tables, of which the first stage reads the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import near_dedup, packing, quality_rules, substring_dedup, toxicity
from claimlens.llm.queries import TOXIC_FROM, TRAINING_ROWS, table
from claimlens.llm.stored import stored
from claimlens.llm.training import training_sample


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the insult and threat grammar scores as toxic."""
    sample = training_sample(docs, table(spark, folder, "labels"), "toxic", 4, 2, TRAINING_ROWS)
    return docs.filter(toxicity.toxicity(F.col("text"), toxicity.learn_stems(sample)) < TOXIC_FROM)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines and reject documents of low quality."""
    checked = quality_rules.clean_lines(docs).filter("quality.kept")
    text = F.when(F.col("quality.lost_chars") > 0, F.col("quality.clean_text")).otherwise(F.col("text"))
    return checked.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs, size=5, similar=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words and more that occur more than once."""
    return substring_dedup.remove_repeats(docs, length=35).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 4096 tokens."""
    return packing.pack_documents(docs, length=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
