"""The clause grammar and the lexicon learned for it. All insults are made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from claimlens.llm.toxicity import Scorer, _scores, learn_stems, toxicity


def test_grammar_weighs_clauses():
    score = Scorer({"idiot": 0.9}).score
    assert score("You are an idiot.") > score("An idiot.") > score("He said you are an idiot.") > score("You are not an idiot.") > 0
    assert score("I will kill you") > 0.7 > score("I will never kill you") > score("You kill time. I kill time.") > 0
    assert score("The not so new boat left. You idiot!") > 0.8
    assert score(None) == score("") == score("A quiet day.") == 0


def test_learned_stems_catch_inflections_and_ignore_copies(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioumnr") for _ in range(6))
    text = lambda *extra: " ".join(rng.sample([*(word() for _ in range(40)), *extra], 40 + len(extra)))
    rows = [(text("zopf" + word()), 1) for _ in range(60)] + [(text(), 0) for _ in range(300)]
    rows += [("grexo belongs to one text with zopfel only " + word(), 1)] * 12
    stems = learn_stems(spark.createDataFrame(rows, "text string, label int"))
    assert "zopf" in stems and not any(s.startswith("grex") for s in stems)
    frame = spark.createDataFrame([(text("Zopfling!"),), (text(),), (None,), ("",)], "text string")
    assert [r[0] > 0.3 for r in frame.select(toxicity(F.col("text"), stems)).collect()] == [True, False, False, False]


def test_without_labels_the_listed_words_remain(spark):
    assert learn_stems(spark.createDataFrame([], "text string, label int"))["idiot"] > 0.3


def test_a_batch_of_texts_is_not_copied_whole():
    texts = pa.array([None, "You idiot!", *["a quiet day " * 2000] * 800])
    scorer = Scorer({"idiot": 0.9})
    tracemalloc.start()
    scores = _scores(scorer, texts).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores[0] == 0 and scores[1] > 0.8 and set(scores[2:]) == {0}
    assert peak < texts.nbytes / 4
