"""Piece ids against the sentencepiece library, for whole and for cut texts."""

from __future__ import annotations

import os
import random

import sentencepiece

from claimlens.llm.pieces import encode_texts


def test_ids_equal_the_librarys_and_decode_to_the_text(spark):
    rng = random.Random(2)
    letters = "aabcdeeeghiilmnnoorrsstttuuvy"
    texts = [None, "", " ", "a", "  two  blanks ", "line\n\n next\tcolumn ", "日本語のテキスト😀é", " \n "]
    texts += ["".join(rng.choice(letters + " " * 5 * (i % 2)) for _ in range(900)) for i in range(12)]  # every other one without blanks
    texts += ["aaaaaaaa" * 60, " " * 300, "the theory there " * 40, "x" + " " * 130 + "y", "漢字かな交じり文" * 40]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(10, texts[10], 0), (None, texts[11], 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    want = sorted(((i, model.encode(t or "")) for i, t, _ in rows), key=repr)
    for giant in (100, 100_000):
        got = encode_texts(frame, giant=giant, chunk=64).collect()
        found = sorted(((r.doc_id, list(r.ids)) for r in got), key=repr)
        assert [f for f, w in zip(found, want, strict=True) if f != w] == []
        assert all(r.restored and r.n_ids == len(r.ids) for r in got)


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
