"""Runs of repeated words against a direct check of every stretch and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from claimlens.llm.periodic_runs import collapse_runs, find_runs, summarize_runs


def direct(words, least=12):
    """(start, length, period) by extending every lag from every word."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            first = i
            while i < n and words[i] == words[i - q]:
                i += 1
            if i - first + q >= max(least, 2 * q):
                found.setdefault((first - q, i), q)  # lags come in order: the smallest stays
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_words():
    """Made-up word lists: few words, loops inside other text, and lists known for many repeats."""
    rng = random.Random(2)
    lists = [[rng.choice("ab") for _ in range(n)] for n in (0, 1, 12, 40, 150, 400)]
    lists += [[rng.choice("abcd") for _ in range(300)] for _ in range(20)]
    fib, other = ["a"], ["a", "b"]
    while len(other) < 900:
        fib, other = other, other + fib
    doubling = [0]
    while len(doubling) < 1024:
        doubling += [1 - x for x in doubling]
    lists += [other, doubling, ["to"] * 700, ["to"] * 100 + ["b"] + ["to"] * 100 + ["c"] + ["to"] * 100]
    for period in (1, 5, 11, 31, 32, 33, 63, 64, 65, 127, 200):
        loop = [str(rng.randint(0, 30)) for _ in range(period)]
        for size in (2 * period - 1, 2 * period, 3 * period + 2):
            lists.append([*[f"x{i}" for i in range(rng.randint(0, 40))], *(loop * 4)[:size], *[f"y{i}" for i in range(rng.randint(0, 9))]])
    return [list(map(str, x)) for x in lists]


@pytest.mark.parametrize("shift", [0, 7])
def test_runs_equal_a_direct_search(shift):
    lists = made_up_words()[shift:]
    known = {w: i for i, w in enumerate({w for x in lists for w in x})}
    hashes = np.array([known[w] * 0x9E3779B97F4A7C15 % (1 << 64) for x in lists for w in x], np.uint64)
    runs = find_runs(hashes, np.cumsum([0, *map(len, lists)]))
    got = list(zip(runs.text.tolist(), runs.start.tolist(), runs.length.tolist(), runs.period.tolist(), strict=True))
    assert got == [(i, *run) for i, x in enumerate(lists) for run in direct(x)]


def test_summary_and_collapsed_text(spark):
    lists = made_up_words()
    rows = [(i, "\n \t"[i % 3].join(x)) for i, x in enumerate(lists)] + [(None, None), (None, " "), (4, "again " * 40), (4, "again " * 40)]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, period string").repartition(3)
    want, texts = [], []
    for i, text in rows:
        words = (text or "").split()
        runs = direct(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        kept = hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()
        listed = hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        want.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None, listed, kept))
        texts.append((i, kept))
    assert sorted(map(tuple, summarize_runs(frame).collect()), key=repr) == sorted(want, key=repr)
    left = collapse_runs(frame)
    assert left.columns == frame.columns
    digest = lambda t: hashlib.sha256(" ".join((t or "").split()).encode()).hexdigest()
    assert sorted(((r.doc_id, digest(r.text)) for r in left.collect()), key=repr) == sorted(texts, key=repr)


def test_long_loops_and_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert summarize_runs(nothing).collect() == collapse_runs(nothing).collect() == []
    loop = " ".join(map(str, range(70_000)))
    frame = spark.createDataFrame([(1, f"{loop} {loop}"), (2, "to " * 300_000)], "doc_id long, text string")
    assert [tuple(r)[:6] for r in summarize_runs(frame).orderBy("doc_id").collect()] == [(1, 1, 0, 140_000, 70_000, 2000), (2, 1, 0, 300_000, 1, 300_000_000)]
