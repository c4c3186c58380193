"""Held-out folds and bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, parts: int) -> Column:
    """The row's fold: the CRC-32 of its id as text, modulo ``parts``; null for a null id."""
    return (F.crc32(F.col(id_column).cast("string").cast("binary")) % parts).cast("int")


def low_hashes(rows: DataFrame, key: Column, count: int) -> DataFrame:
    """The rows whose 64-bit hash ``key`` lies below a bound that leaves about twice ``count``.

    The ``count`` rows of lowest hash are among them. An ordered limit over all rows finds the
    same ones, but takes ``count`` rows from every partition to one task.
    """
    share = (2 * count + 100) / max(rows.count(), 1)
    return rows if share >= 1 else rows.filter(key < int((share - 0.5) * 2**64))


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int, rows: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(text, label) of at most ``rows`` labelled rows outside the held-out fold.

    The rows are those whose ids hash lowest, so the sample is the same in every run. Their ids
    are few enough to broadcast. Rows with a null id, label or text are left out.
    """
    known = (
        labels.select(F.col(id_column).alias("_id"), F.col(label).alias("label"))
        .filter(F.col("_id").isNotNull() & F.col("label").isNotNull())
        .filter(fold("_id", parts) != held_out)
    )
    key = F.xxhash64("_id")
    chosen = low_hashes(known, key, rows).orderBy(key, "_id", "label").limit(rows).dropDuplicates(["_id"])
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).filter("text is not null")
    return texts.join(F.broadcast(chosen), "_id").select("text", "label")
