"""Packing: exact ids, gapless sequences, and few of them."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from claimlens.llm.packing import pack_documents, pack_pieces


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    # Made-up texts with odd blanks, special-token strings, accents, contractions and digits.
    texts = [None, "", " \n", "It's 12,5 cafés!! été", "a<|endoftext|>b <|x", "no break 　 wide", "İstanbul ǅ ß", "</w> a</w>b"]
    texts += [f"word{i} they're gone... {'lore ' * (i % 700)}" for i in range(300)] + ["long " * 9000]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "x", 5), (3, texts[3], 5)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), length=1000).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 1000)):
            part = np.array(ids[start : start + 1000], "<u4")
            want.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted([tuple(r)[:5] for r in got], key=repr) == sorted(want, key=repr)
    placed = {}
    for r in got:
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in placed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1000
    assert len(placed) <= -(-sum(w[3] for w in want) // 1000) * 1.03 + 1


def test_empty_table(spark):
    assert pack_pieces(spark.createDataFrame([], "doc_id long, length long"), 10).collect() == []
