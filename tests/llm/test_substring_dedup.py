"""Repeated passages against a direct count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from claimlens.llm.substring_dedup import count_repeats, remove_repeats


def direct(rows, length):
    seen = Counter()
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for _, words in split:
        seen.update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - length + 1):
            if seen[tuple(words[at : at + length])] > 1:
                gone.update(range(at, at + length))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def made_up_rows():
    """Made-up texts: shared passages at odd offsets, copies, periodic words, odd blanks."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "of", "the", "Tree", "río", "x" * rng.randint(1, 9)]) + str(rng.randint(0, 400))
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 90)]
    rows = []
    for i in range(150):
        words = [word() for _ in range(rng.choice([0, 3, 40, 200]))]
        for p in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = p
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(7, rows[7][1]), (7, "another text under a used id"), (None, rows[9][1]), (None, None), (200, None), (201, ""), (202, " \n ")]
    rows += [(203, "la " * 70), (204, "a b c " * 30), (205, "to " * 35), (206, "da " * 36), (207, "one word " * 20), (208, " ".join(map(str, range(30000))))]
    return rows


@pytest.mark.parametrize("crowded", [400, 3])
def test_every_repeated_window_is_removed_and_nothing_else(spark, crowded):
    rows = made_up_rows()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, owner string, _mark int").repartition(5)
    got = count_repeats(frame, crowded=crowded).collect()
    want = direct(rows, 35)
    assert sorted(map(tuple, got), key=repr) == want
    cut = remove_repeats(frame, crowded=crowded)
    assert cut.columns == frame.columns and {(r.owner, r["_mark"]) for r in cut.collect()} == {("x", 1)}
    digest = lambda text: hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()
    assert sorted(((r.doc_id, digest(r.text)) for r in cut.collect()), key=repr) == sorted(((w[0], w[3]) for w in want), key=repr)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert count_repeats(nothing).collect() == remove_repeats(nothing).collect() == []
