"""Corpus jobs: each takes (spark, folder) and applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import decontamination, language_id, markov_lm, near_dedup, nearest, packing, pieces, quality_net, quality_rules, substring_dedup, toxicity
from claimlens.llm.alignment import Alignment
from claimlens.llm.training import fold, training_sample

#: Labelled rows that a classifier learns from at most.
TRAINING_ROWS = 20_000
#: The same for the models that are fitted on the driver.
LOCAL_TRAINING_ROWS = 3_000
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere too."""
    return substring_dedup.count_repeats(table(spark, folder, "documents"), length=35)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), size=5, similar=85).drop("mark")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of line-first cleaning for every document."""
    found = quality_rules.clean_lines(table(spark, folder, "documents"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars"]
    return found.select("doc_id", *[f"quality.{c}" for c in columns])


def toxic_stems(spark: SparkSession, folder: str) -> dict[str, float]:
    """The insult lexicon learned from the labelled documents outside the held-out fold."""
    sample = training_sample(table(spark, folder, "documents"), table(spark, folder, "labels"), "toxic", 4, 2, TRAINING_ROWS)
    return toxicity.learn_stems(sample)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by the clauses that the insult and threat grammar matches."""
    score = toxicity.toxicity(F.col("text"), toxic_stems(spark, folder))
    return table(spark, folder, "documents").select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), length=4096)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth vector, among all vectors."""
    return nearest.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by a convolutional network over its bytes."""
    documents = table(spark, folder, "documents")
    net = quality_net.train_quality_net(training_sample(documents, table(spark, folder, "labels"), "quality", 4, 2, LOCAL_TRAINING_ROWS))
    scored = documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), quality_net.quality(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from its character n-grams."""
    documents = table(spark, folder, "documents")
    model = language_id.train_language_model(training_sample(documents, documents, "lang", 3, 1, LOCAL_TRAINING_ROWS))
    found = language_id.language(F.col("text"), model)
    return documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a hidden Markov model and under plain word counts."""
    found = markov_lm.score_texts(table(spark, folder, "documents"), fold("doc_id", 7) != 2)
    return found.withColumn("held_out", fold("doc_id", 7) == 2)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to it again."""
    return pieces.encode_texts(table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that lie in ten-word passages of benchmark items."""
    return decontamination.count_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), length=10)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model match in each document."""
    return Alignment(table(spark, folder, "documents")).measures()
