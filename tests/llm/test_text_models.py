"""Held-out accuracy of the trained text models on made-up texts, and their odd inputs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.llm import language_id, markov_lm, quality_net

SOUNDS = {"aa": ["sto", "ver", "gen"], "bb": ["lio", "ria", "nza"], "cc": ["shu", "ken", "ryo"]}


def made_up_text(rng, kind, words=60):
    return " ".join("".join(rng.choice(SOUNDS[kind]) for _ in range(rng.randint(1, 3))) for _ in range(words)) + "."


def test_language_of_unseen_texts(spark):
    rng = random.Random(7)
    rows = [(made_up_text(rng, k), k) for k in SOUNDS for _ in range(60)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "text string, label string"))
    tests = [(made_up_text(rng, k, 9), k) for k in SOUNDS for _ in range(20)] + [(None, "und"), ("", "und"), ("12 :-) 3", "und")]
    got = spark.createDataFrame(tests, "text string, wanted string").select("wanted", language_id.language(F.col("text"), model).alias("x")).select("wanted", "x.*").collect()
    assert all(r.wanted == r.lang_pred and 0 <= r.score <= 1 for r in got)
    nothing = language_id.train_language_model(spark.createDataFrame([], "text string, label string"))
    assert nothing.predict("some text") == ("und", 0.0)


def test_long_texts_count_the_same_in_parts(monkeypatch):
    text = made_up_text(random.Random(1), "bb", 400)
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "PART", 97)
    assert (language_id.gram_counts(text) == whole).all()


def test_quality_of_unseen_texts(spark):
    rng = random.Random(3)

    def row(label):
        text = made_up_text(rng, rng.choice(list(SOUNDS)), rng.randint(20, 300))
        poor = [lambda t: t.upper() + "!!!", lambda t: t.replace(" ", " | "), lambda t: " ".join(w for w in t.split() for _ in range(12)), lambda t: t.replace(" ", "$$$ ")]
        return text if label else rng.choice(poor)(text), label

    net = quality_net.train_quality_net(spark.createDataFrame([row(i % 4 != 0) for i in range(500)], "text string, label boolean"))
    tests = [row(i % 2 == 0) for i in range(100)]
    got = spark.createDataFrame(tests, "text string, label boolean").select("label", quality_net.quality(F.col("text"), net).alias("score")).collect()
    assert sum((r.score >= 0.7) == r.label for r in got) >= 96
    odd = spark.createDataFrame([(None,), ("",), ("x",)], "text string").select(quality_net.quality(F.col("text"), net)).collect()
    assert all(0 <= r[0] <= 1 for r in odd)
    assert quality_net.train_quality_net(spark.createDataFrame([], "text string, label int")).score(b"x") == pytest.approx(0.5)


def test_likelihood_matches_direct_counts_and_beats_them(spark):
    rng = random.Random(9)
    texts = [made_up_text(rng, rng.choice(list(SOUNDS)), rng.randint(1, 400)).title() for _ in range(400)] + [None, "", "unseen words here"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5, texts[5], 1), (None, texts[6], 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, word int")
    got = markov_lm.score_texts(frame, F.col("doc_id") % 4 != 0).collect()
    seen = Counter()
    for i, t, _ in rows:
        if i is not None and i % 4:
            seen.update([*(t or "").lower().encode().split(), None])
    total, distinct = sum(seen.values()), len(seen)
    want = []
    for i, t, _ in rows:
        words = [*(t or "").lower().encode().split(), None]
        base = sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words)
        want.append((i, len(words), sum(seen[w] > 0 for w in words), total, round(base, 5)))
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got), key=repr) == sorted(want, key=repr)
    held = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert markov_lm.score_texts(frame.limit(0), F.lit(True)).collect() == []


def test_states_learn_from_all_texts_until_the_likelihood_settles(spark, monkeypatch):
    """A sample of a few texts must not decide: one more round over all texts adds next to nothing."""
    import numpy as np

    monkeypatch.setattr(markov_lm, "SAMPLE", 5)
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, rng.choice(list(SOUNDS)), rng.randint(5, 60))) for i in range(300)]
    learned = {}
    train = markov_lm.train_states
    monkeypatch.setattr(markov_lm, "train_states", lambda texts, vocabulary: learned.setdefault("states", train(texts, learned.setdefault("vocabulary", vocabulary))))
    markov_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True))
    states, vocabulary = learned["states"], learned["vocabulary"]
    words = markov_lm.split_words(*markov_lm.text_bytes(markov_lm.pa.array([t for _, t in rows])), lower=True)
    symbols, first = markov_lm._symbols(vocabulary, words, markov_lm._find(vocabulary, markov_lm.word_hashes(words)))
    logs, *counts = markov_lm.forward(states, symbols, first, expect=True)
    more = markov_lm.forward(markov_lm.improve(*counts), symbols, first)
    assert np.sum(more) - np.sum(logs) < 2e-4 * len(symbols)


def test_probabilities_of_all_words_sum_to_one():
    """One-word texts over a closed vocabulary: seen words, and one unseen word for each class."""
    import numpy as np

    states = markov_lm.improve(np.ones(8), np.ones((8, 8)), np.random.default_rng(0).random((markov_lm.SYMBOLS, 8)))
    symbols = np.arange(markov_lm.SYMBOLS)
    assert np.exp(markov_lm.forward(states, symbols, np.arange(markov_lm.SYMBOLS + 1))).sum() == pytest.approx(1)
