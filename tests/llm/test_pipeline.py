"""The corpus pipeline on made-up documents: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages(spark, tmp_path):
    # Made-up documents, one of them with made-up insults.
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["stone", "river", "light", "house"]) + str(rng.randint(0, 5000)) for _ in range(n)) + "."
    passage = prose(50)
    rows = [(i, prose(120), "en", "s", 0) for i in range(30)]
    rows += [(30, prose(60) + " you are a pathetic idiot. " + prose(60), "en", "s", 0), (31, "Home | About | Contact\n" * 20 + prose(20), "en", "s", 0)]
    rows += [(32, rows[0][1] + " end.", "en", "s", 0), (33, prose(80) + "\n" + passage, None, None, None), (34, prose(90) + "\n" + passage, "en", "s", 0)]
    rows += [(35, None, None, None, None), (36, "", "en", "s", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept.append({r.doc_id for r in docs.collect()})
    everything = set(range(37))
    assert kept[0] == everything - {30}
    assert kept[1] == everything - {30, 31, 35, 36}
    assert kept[2] == kept[3] == everything - {30, 31, 32, 35, 36}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[33] == rows[33][1].split("\n")[0] and texts[1] == rows[1][1]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == kept[3]
