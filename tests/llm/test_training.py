"""Training samples, and that scores of the text classifiers owe nothing to held-out labels."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from claimlens.llm import queries
from claimlens.llm.training import low_hashes, training_sample


def test_the_bound_keeps_the_lowest_hashes(spark):
    rows, key = spark.range(50_000), F.xxhash64("id")
    for count in (1, 20, 3000, 60_000):
        kept = low_hashes(rows, key, count)
        assert kept.count() <= 3 * count + 200
        assert kept.orderBy(key).limit(count).collect() == rows.orderBy(key).limit(count).collect()
    assert low_hashes(rows.limit(0), key, 5).count() == 0


def test_sample_leaves_out_the_held_out_fold(spark):
    texts = spark.createDataFrame([(i, str(i) if i % 7 else None) for i in range(400)] + [(None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None) for i in range(400)] * 2 + [(None, 1)], "doc_id long, good int")
    wanted = {(str(i), i % 2) for i in range(400) if i % 7 and i % 5 and zlib.crc32(str(i).encode()) % 4 != 2}
    got = [tuple(r) for r in training_sample(texts, labels, "good", 4, 2, 1000).collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    few = training_sample(texts, labels, "good", 4, 2, 50).collect()
    assert few and len(few) <= 50 and {tuple(r) for r in few} <= wanted


@pytest.mark.parametrize(
    "query, label, parts, held_out, least",
    [("quality_scores", "quality", 4, 2, 0.95), ("toxicity_scores", "toxic", 4, 2, 0.9), ("document_languages", "lang", 3, 1, 0.95)],
)
def test_held_out_documents(spark, data_root, tmp_path, query, label, parts, held_out, least):
    """Wrong labels, made up for held-out documents, change no score; the right ones are met."""
    source = f"{data_root}/sf0.01"
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out
    documents, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    wrong = F.lit("xx") if label == "lang" else 1 - F.col(label)
    table = documents if label == "lang" else labels
    truth = {r[0]: r[1] for r in table.select("doc_id", label).collect()}
    changed = table.withColumn(label, F.when(apart, wrong).otherwise(F.col(label)).cast(table.schema[label].dataType))
    (changed if label == "lang" else documents).write.parquet(f"{tmp_path}/documents.parquet")
    (labels if label == "lang" else changed).write.parquet(f"{tmp_path}/labels.parquet")
    run = getattr(queries, query)
    found = {r.doc_id: r for r in run(spark, source).collect()}
    again = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert len(found) == documents.count()
    assert {i: r.score for i, r in found.items()} == pytest.approx({i: r.score for i, r in again.items()})
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % parts == held_out) for i, r in found.items())
    if label != "lang":
        start = 0.7 if label == "quality" else 0.3
        assert all(r.predicted == int(r.score >= start) for r in found.values())
    answer = {i: r.lang_pred if label == "lang" else r.predicted for i, r in found.items() if r.held_out}
    right = [int(answer[i] == truth[i]) for i in answer if truth.get(i) is not None]
    assert sum(right) >= least * len(right) > 0
