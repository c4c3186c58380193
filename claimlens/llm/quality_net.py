"""A byte-level convolutional network in NumPy that tells good texts from poor ones.

Each byte is read as a few signals: its kind, and whether the last eight bytes just stood there
a moment ago. Learned filters run over all bytes; each filter's mean activation is taken in
overlapping chunks that cover the whole text, the strongest chunk counts, and a logistic unit
combines the filters into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes under a filter, bytes between two positions, filters.
WIDTH, STRIDE, FILTERS = 8, 4, 16
#: Positions of a chunk and between two chunks: 1024 bytes, a quarter of them shared.
CHUNK, HOP = 256, 192
#: Distances at which a repeated run of bytes counts.
ECHO = range(2, 33)
#: Bytes of a text handled at once, and shared by two parts so that no chunk falls between them.
PART, SHARED = 1 << 18, 1024
EPOCHS, BATCH, RATE = 6, 32, 0.02


def _kinds() -> np.ndarray:
    """Signals of each byte value: lower, upper, digit, blank, line end, stop, mark, symbol, other."""
    out = np.zeros((256, 10), np.float32)
    for value in range(256):
        c = chr(value)
        kind = (
            0 if "a" <= c <= "z" else 1 if "A" <= c <= "Z" else 2 if c.isdecimal() and value < 128 else 3 if c in " \t" else
            4 if c in "\r\n" else 5 if c in ".,;:" else 6 if c in "!?\"'()-" else 7 if value < 128 else 8
        )
        out[value, kind] = 1
    return out


KINDS = _kinds()
SIGNALS = KINDS.shape[1]


def positions(data: np.ndarray) -> np.ndarray:
    """One row of signals for each filter position of a text."""
    data = np.pad(data, (0, max(0, WIDTH - len(data)) + (-len(data)) % STRIDE), constant_values=32)
    signals = KINDS[data]
    wide = data.astype(np.uint32)
    runs = np.zeros(len(data) - WIDTH + 1, np.uint32)
    for k in range(WIDTH):
        runs = runs * np.uint32(0x01000193) + wide[k : k + len(runs)]
    echo = np.zeros(len(runs), bool)
    for gap in ECHO:
        if gap < len(runs):
            echo[gap:] |= runs[gap:] == runs[:-gap]
    signals[WIDTH - 1 :, -1] = echo
    rows = (len(data) - WIDTH) // STRIDE + 1
    step = signals.strides[0]
    return np.lib.stride_tricks.as_strided(signals, (rows, WIDTH * SIGNALS), (STRIDE * step, signals.strides[1]))


def parts(text: bytes) -> list[bytes]:
    """A text in overlapping parts of bounded size; an empty text is one empty part."""
    return [text[at : at + PART] for at in range(0, max(1, len(text) - SHARED), PART - SHARED)]


def chunk_bounds(rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each overlapping chunk; the last chunk ends with the text."""
    starts = np.arange(0, max(1, rows - CHUNK + HOP), HOP)
    return starts, np.minimum(starts + CHUNK, rows)


@dataclass
class QualityNet:
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, text: bytes) -> float:
        """Probability that the text is good."""
        best = np.zeros(FILTERS)
        for part in parts(text):
            active = np.maximum(positions(np.frombuffer(part, np.uint8)) @ self.filters + self.bias, 0)
            sums = np.zeros((len(active) + 1, FILTERS))
            np.cumsum(active, axis=0, out=sums[1:])
            starts, ends = chunk_bounds(len(active))
            best = np.maximum(best, ((sums[ends] - sums[starts]) / (ends - starts)[:, None]).max(0))
        return float(1 / (1 + np.exp(-np.clip(best @ self.weights + self.offset, -30, 30))))


def _train(texts: list[bytes], labels: np.ndarray) -> QualityNet:
    """Adam on the logistic loss, both classes weighing the same."""
    rng = np.random.default_rng(0)
    params = [
        rng.normal(0, 0.15, (WIDTH * SIGNALS, FILTERS)).astype(np.float32), np.full(FILTERS, 0.05, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32),
    ]
    share = np.clip(labels.mean(), 0.01, 0.99)
    moment, square, step = [0.0] * 4, [0.0] * 4, 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            grads = [np.zeros_like(p) for p in params]
            for i in order[at : at + BATCH]:
                filters, bias, weights, offset = params
                seen = positions(np.frombuffer(texts[i], np.uint8))
                active = np.maximum(seen @ filters + bias, 0)
                starts, ends = chunk_bounds(len(active))
                means = np.array([active[a:b].mean(0) for a, b in zip(starts, ends, strict=True)])
                top = means.argmax(0)
                best = means[top, np.arange(FILTERS)]
                chance = 1 / (1 + np.exp(-np.clip(best @ weights + offset[0], -30, 30)))
                slope = np.float32((chance - labels[i]) * 0.5 / (share if labels[i] else 1 - share) / BATCH)
                grads[2] += slope * best
                grads[3] += slope
                for chunk in np.unique(top):
                    a, b = starts[chunk], ends[chunk]
                    back = (active[a:b] > 0) * (slope * weights * (top == chunk) / (b - a)).astype(np.float32)
                    grads[0] += seen[a:b].T @ back
                    grads[1] += back.sum(0)
            step += 1
            for k, grad in enumerate(grads):
                moment[k] = 0.9 * moment[k] + 0.1 * grad
                square[k] = 0.999 * square[k] + 0.001 * grad**2
                rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                params[k] = (params[k] - rate * moment[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return QualityNet(params[0], params[1], params[2].astype(float), float(params[3][0]))


def train_quality_net(sample: DataFrame) -> QualityNet:
    """Fit on (text, label) rows, label 1 for good texts. The caller bounds the number of rows.
    Without rows of both labels, every text gets the same score."""
    rows = sorted((part, int(r["label"])) for r in sample.collect() for part in parts(r["text"].encode()))
    labels = np.array([r[1] for r in rows], np.float32)
    if len(set(labels.tolist())) < 2:
        return QualityNet(np.zeros((WIDTH * SIGNALS, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.zeros(FILTERS), 3.0 * (2 * labels.mean() - 1) if len(rows) else 0.0)
    return _train([r[0] for r in rows], labels)


def quality(text: Column, net: QualityNet) -> Column:
    """The probability for a text column; null counts as an empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([net.score((t.as_py() or "").encode()) for t in batch], pa.float64())

    return score(text)
