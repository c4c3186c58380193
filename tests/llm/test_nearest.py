"""Exact top-k inner products against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from claimlens.llm import nearest
from claimlens.llm.nearest import top_products


def test_matches_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, [float(np.float32(v)) for v in centres[i % 6] * (1 + i % 3) + rng.normal(size=12) * 0.2]) for i in range(900)]
    rows += [(i, rows[3][1]) for i in range(900, 1300)]  # one very common vector
    rows += [(1300, [0.0] * 12), (1350, [1e3] * 12), (1400, None), (1450, [None] * 12), (1500, [math.nan] * 12), (1550, [math.inf] * 12), (1600, [2.0, -1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, id int")
    whole = {i: np.pad([math.floor(256 * np.float32(x)) for x in v], (0, 12 - len(v))).astype(int) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    names = np.array(list(whole))
    matrix = np.array(list(whole.values()))
    want = []
    for i in names[names % 50 == 0]:
        scores = matrix @ whole[i]
        order = [k for k in np.lexsort((names, -scores)) if names[k] != i][:5]
        want += [(int(i), rank + 1, int(names[k]), int(scores[k])) for rank, k in enumerate(order)]
    for size in (4096, 8):
        monkeypatch.setattr(nearest, "GROUP", size)
        monkeypatch.setattr(nearest, "SLICE", 50_000 if size > 8 else 300)
        assert sorted(map(tuple, top_products(frame, F.col("vec_id") % 50 == 0).collect())) == sorted(want)


def test_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_products(spark.createDataFrame([], schema), F.col("vec_id") % 50 == 0).collect() == []
    two = spark.createDataFrame([(0, [1.0]), (1, [-1.5])], schema)
    assert [tuple(r) for r in top_products(two, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 1, 256 * -384)]
