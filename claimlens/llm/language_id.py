"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams over the whole text. The weights are
trained online with follow-the-regularised-leader, whose elastic-net penalty keeps most at zero;
then one temperature, fitted on texts set aside, turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of the n-gram hash, and characters of a text hashed at once.
BUCKETS, PART = 1 << 14, 1 << 20
#: Follow-the-regularised-leader: learning rate, smoothing, lasso and ridge penalties, passes.
ALPHA, BETA, LASSO, RIDGE, PASSES = 0.5, 1.0, 1e-3, 1e-3, 3
#: Every n-th training text is set aside for the temperature.
ASIDE = 5
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's character 1- to 3-grams occur in the lower-cased text."""
    out = np.zeros(BUCKETS, np.int64)
    text = text.lower()
    for at in range(0, len(text), PART):
        codes = np.frombuffer(text[max(0, at - 2) : at + PART].encode("utf-32-le", "surrogatepass"), np.uint32)
        fresh = min(2, at)  # characters of the part before, for n-grams across the border
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> 15)) * np.uint32(0x85EBCA77) + one[1:]
        three = (two[:-1] ^ (two[:-1] >> 13)) * np.uint32(0xC2B2AE3D) + one[2:]
        for size, grams in ((1, one), (2, two), (3, three)):
            out += np.bincount((grams[max(0, fresh - size + 1) :] if at else grams) >> 18, minlength=BUCKETS)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf
        return values / max(float(np.linalg.norm(values)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not self.languages or not text or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        scores = self.features(gram_counts(text)) @ self.weights / self.temperature
        odds = np.exp(scores - scores.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _train(counts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit on sparse (bucket, count) rows."""
    seen = np.bincount(np.concatenate([c[0] for c in counts]), minlength=BUCKETS)
    model = LanguageModel(languages, np.log((1 + len(counts)) / (1 + seen)) + 0.1, np.zeros((BUCKETS, len(languages)), np.float64))
    rows = []
    for where, times in counts:
        values = np.log1p(times) * model.idf[where]
        rows.append((where, values / np.linalg.norm(values)))
    pull, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    rng = np.random.default_rng(0)
    taught = np.array([i for i in range(len(rows)) if i % ASIDE or len(rows) < 2 * ASIDE])
    for _ in range(PASSES):
        for i in rng.permutation(taught):
            where, values = rows[i]
            z, n = pull[where], square[where]
            w = np.where(np.abs(z) <= LASSO, 0.0, -(z - np.sign(z) * LASSO) / ((BETA + np.sqrt(n)) / ALPHA + RIDGE))
            scores = values @ w
            odds = np.exp(scores - scores.max())
            slope = odds / odds.sum()
            slope[labels[i]] -= 1
            step = values[:, None] * slope[None, :]
            grown = n + step**2
            pull[where] = z + step - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * w
            square[where] = grown
    model.weights = np.where(np.abs(pull) <= LASSO, 0.0, -(pull - np.sign(pull) * LASSO) / ((BETA + np.sqrt(square)) / ALPHA + RIDGE))
    aside = [i for i in range(0, len(rows), ASIDE)]
    scores = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in aside])

    def loss(temperature: float) -> float:
        s = scores / temperature
        top = s.max(1)
        return float((top + np.log(np.exp(s - top[:, None]).sum(1)) - s[np.arange(len(aside)), labels[aside]]).mean())

    model.temperature = min(np.geomspace(0.02, 5, 60), key=loss)
    return model


def train_language_model(sample: DataFrame) -> LanguageModel:
    """Fit on (text, label) rows; texts become n-gram counts on the executors. The caller bounds
    the number of rows. Without rows, every text is ``und``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where, times = [], []
            for text in batch.column(0).to_pylist():
                counts = gram_counts(text)
                found = np.flatnonzero(counts)
                where.append(found.astype(np.int32).tobytes())
                times.append(counts[found].astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(where, pa.binary()), pa.array(times, pa.binary())], names=["label", "buckets", "times"])

    rows = sample.select("text", F.col("label").cast("string")).mapInArrow(count, "label string, buckets binary, times binary").collect()
    rows = sorted((r for r in rows if r["buckets"]), key=lambda r: (bytes(r["buckets"]), r["label"]))
    languages = sorted({r["label"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    counts = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["times"], np.int32)) for r in rows]
    return _train(counts, np.array([languages.index(r["label"]) for r in rows]), languages)


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for a text column."""

    def run(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["lang_pred", "score"]
        )

    return F.arrow_udf(run, "lang_pred string, score double")(text)
