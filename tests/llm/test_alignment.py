"""Aligned tokens of two tokenizers against a direct byte-by-byte comparison."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from claimlens.llm.alignment import Alignment, _byte_letters


def tokens(texts):
    """(id, begin, end) of every token of both tokenizers, encoding each text as a whole."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = _byte_letters()

    def placed(ids, raw):
        at, out = 0, []
        for i, r in zip(ids, raw, strict=True):
            out.append((i, at, at + len(r)))
            at += len(r)
        return out

    for text in texts:
        if not text:
            yield [], []
            continue
        one = a.encode(" " + text, add_special_tokens=False)
        two = b.encode(text)
        raw_a = [bytes(letters[c] for c in t) for t in one.tokens]
        raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in two]
        if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            yield [], []
        else:
            yield placed(one.ids, raw_a), placed(two, raw_b)


def direct(rows):
    found, counts = [], Counter()
    for a, b in tokens([t for _, t in rows]):
        links = [(x, y) for x, p, q in a for y, r, s in b if p < s and r < q]
        cuts = sorted({q for _, _, q in a} & {s for _, _, s in b})
        groups, begin = [], 0
        for cut in cuts:
            inside = lambda ts: ",".join(str(i) for i, p, q in ts if begin <= p and q <= cut)
            groups.append(f"{inside(a)}|{inside(b)}")
            begin = cut
        found.append((len(a), len(b), len(cuts), links, ";".join(groups)))
        counts.update(set(links))
    top = {}
    for (x, _), n in counts.items():
        top[x] = max(n, top.get(x, 0))
    return sorted(
        (
            (i, n_a, n_b, n_groups, len(links), sum(counts[p] == top[p[0]] for p in links), sum(counts[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
            for (i, _), (n_a, n_b, n_groups, links, g) in zip(rows, found, strict=True)
        ),
        key=repr,
    ), counts


def made_up_rows():
    """Made-up texts: mixed scripts, odd blanks, markup of special tokens, copies, odd ids."""
    rng = random.Random(3)
    parts = ["the", "tokenizer", "río", "naïve", "光る石", "don't", "1234567", "x" * 40, "\n", "\n\n", "  ", "   a", "\t", "\r\n", " ", "　", "…", "<|endoftext|>", "</s>", "🙂", "semi-conductor", "A.B.C", " ", "\x00"]
    rows = [(i, "".join(rng.choice([" ", "", " "]) + rng.choice(parts) for _ in range(rng.choice([1, 5, 60])))) for i in range(120)]
    rows += [(i, "one text with many copies") for i in range(500, 560)]
    return rows + [(None, None), (None, "no id"), (3, rows[5][1]), (3, rows[5][1]), (700, ""), (701, " "), (702, "▁ is no blank"), (703, "end "), (704, "a" * 5000), (705, "word " * 3000)]


def test_measures_and_linked_tokens(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(i, t, "x", b"y") for i, t in rows], "doc_id long, text string, block string, text_key binary").repartition(4)
    found = Alignment(frame)
    want, counts = direct(rows)
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found.measures().collect()]
    assert sorted(got, key=repr) == want
    assert {(r.a_id, r.b_id): r.documents for r in found.linked_tokens().collect()} == dict(counts)


def test_empty_table(spark):
    assert Alignment(spark.createDataFrame([], "doc_id long, text string")).measures().collect() == []
