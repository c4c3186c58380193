"""Benchmark passages against a direct comparison of every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from claimlens.llm import decontamination
from claimlens.llm.decontamination import count_contamination, remove_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(rows, items, length):
    out = []
    windows = []
    for name, text in items:
        w = words(text)
        windows += [(name, tuple(w[i : i + length])) for i in range(max(1, len(w) - length + 1)) if w]
    for i, text in rows:
        w = words(text)
        hit, found = set(), set()
        for name, window in windows:
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(name)} if name is not None else set()
        out.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def made_up_tables():
    """Made-up items and texts over few words, so that matches break off and overlap."""
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "b", "c", "d", "río", "Ünit", "x1"])
    text = lambda n, sep=" ": sep.join(word() for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 4, 5, 6, 9, 12, 30, 30, 2, 40])]
    items += [(20, items[6][1] + " tail " + text(4)), (20, items[6][1]), (21, "Only, here: ONE"), (22, "solo"), (23, None), (24, " .- "), (None, text(7)), (25, items[7][1])]
    rows = []
    for i in range(80):
        parts = [text(rng.choice([0, 2, 12, 50]), rng.choice([" ", ", ", "\n"]))]
        if i % 3 == 0:
            parts.insert(rng.randint(0, 1), rng.choice(items)[1] or "")
        rows.append((i, " ".join(parts)))
    rows += [(5, rows[9][1]), (5, rows[9][1]), (None, items[6][1]), (None, None), (90, ""), (91, "It was ONLY here, one solo."), (92, text(4000)), (93, "a " * 900)]
    return rows, items


@pytest.mark.parametrize(("shard", "length"), [(200_000, 5), (60, 5), (200_000, 10)])
def test_every_window_is_found_and_nothing_else(spark, monkeypatch, shard, length):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    monkeypatch.setattr(decontamination, "ITEM_WORDS", 17)
    rows, items = made_up_tables()
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, owner int, spans string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = direct(rows, items, length)
    assert sorted(map(tuple, count_contamination(documents, benchmark, length).collect()), key=repr) == want


def test_passages_are_removed(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before, {passage.upper()}; after that come many more words than the passage has itself."), (2, passage), (3, "Clean."), (None, None)]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, kept int, spans string")
    left = remove_contamination(documents, spark.createDataFrame([(7, passage)], "item_id long, text string"))
    assert left.columns == documents.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [(1, "Before, ; after that come many more words than the passage has itself.", 1, "x"), (3, "Clean.", 1, "x"), (None, None, 1, "x")], key=repr
    )


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert count_contamination(nothing, items).collect() == []
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [r.n_hit for r in count_contamination(some, items.limit(0)).collect()] == [0]
