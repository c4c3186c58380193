"""Find stretches of text that repeat themselves word by word, such as looping output.

A run is a stretch of words with a smallest period: words one period apart are identical. It is
at least ``least`` words and two periods long and ends where the period breaks.

Seen as a table of word pairs, a run of period q is a diagonal: q words back stands the same
word, again and again. Going through the words in order, earlier occurrences lengthen the match
of their lag, and a lag whose match ends with sufficient length emits a run. The table is kept
sparse: a lag of q needs q matches in a row, so long lags go through the text in blocks of words
that must match as a whole, and only lags between one and two times the last class are open at a
time. A text of n words thus costs n log n steps at most, also if it is a single repeated word.

Words are runs of characters other than ASCII white space. Null texts have none. Sequences of
words are compared by 62-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.textwords import mix, row_slices, split_words, text_bytes, word_hashes

LEAST = 12
#: Lags below this are compared word by word.
SHORT_LAGS = 32
#: (prime, base) of the hashes of word sequences.
_RINGS = ((2147483647, 1103515245), (2147483629, 1664525))


@dataclass
class Runs:
    """Runs of several texts, ordered by text, start and period; positions count from 0."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _powers(prime: int, base: int, size: int) -> np.ndarray:
    out = np.ones(1, np.int64)
    while len(out) < size:
        out = np.concatenate([out, out * pow(base, len(out), prime) % prime])
    return out[:size]


class _Sequence:
    """Hashes of any stretch of a list of words."""

    def __init__(self, words: np.ndarray):
        self.rings = []
        for prime, base in _RINGS:
            power = _powers(prime, base, len(words) + 1)
            terms = (words % np.uint64(prime)).astype(np.int64) * power[:-1] % prime
            self.rings.append((prime, power, np.concatenate([[0], np.cumsum(terms)])))

    def grams(self, size: int) -> np.ndarray:
        """One number for each stretch of ``size`` words, the same for the same words."""
        out = None
        for prime, power, sums in self.rings:
            value = (sums[size:] - sums[: len(sums) - size]) % prime * power[::-1][: len(sums) - size] % prime
            out = value if out is None else (out << 31) | value
        return out.astype(np.uint64)

    def same(self, late: np.ndarray, early: np.ndarray, size: int) -> np.ndarray:
        ok = np.ones(len(late), bool)
        for prime, power, sums in self.rings:
            ok &= (sums[late + size] - sums[late]) % prime == (sums[early + size] - sums[early]) % prime * power[late - early] % prime
        return ok


def _short_lags(words: np.ndarray, begin: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, end, period) of matches on lags below ``SHORT_LAGS``."""
    for lag in range(1, min(SHORT_LAGS, len(words))):
        at = np.flatnonzero(words[lag:] == words[:-lag]) + lag
        at = at[at - lag >= begin[at]]
        if not len(at):
            continue
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (begin[at[1:]] != begin[at[:-1]])]))
        first, end = at[new], at[np.append(new[1:], len(at)) - 1] + 1
        long = end - first >= max(lag, least - lag)
        yield first[long] - lag, end[long], np.full(int(long.sum()), lag)


def _long_lags(words: np.ndarray, begin: np.ndarray, stop: np.ndarray, lag: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The same for lags from ``lag`` to twice that, and which words' texts may have longer ones.

    ``begin`` and ``stop`` are where each word's text begins and ends.
    """
    size = lag // 2
    sequence = _Sequence(words)
    at = np.flatnonzero(np.arange(len(words)) + size <= stop)
    grams = sequence.grams(size)[at] ^ mix(begin[at].astype(np.uint64))  # other texts don't count
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    again = ~(new & np.append(new[1:], True))
    group, at = np.cumsum(new)[again], at[order][again]  # sorted by group, then position
    hopeful = np.zeros(len(words) + 1, bool)
    hopeful[begin[at]] = True
    # A match as long as the lag holds a whole block that starts at a multiple of its size.
    block = np.flatnonzero(at % size == 0)
    span = len(words) + 1
    keys, head = group * span + at, group[block] * span
    low = np.searchsorted(keys, head + np.maximum(at[block] - 2 * lag + 1, begin[at[block]]))
    count = np.maximum(np.searchsorted(keys, head + np.maximum(at[block] - lag, -1), "right") - low, 0)
    early = at[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    late = np.repeat(at[block], count)
    gap = late - early
    order = np.lexsort((late, gap))
    late, gap = late[order], gap[order]
    # Blocks in a row on one lag lengthen its match; what is left are less than a block's words.
    new = np.flatnonzero(np.concatenate([[True], (gap[1:] != gap[:-1]) | (late[1:] != late[:-1] + size) | (begin[late[1:]] != begin[late[:-1]])])) if len(late) else late
    gap, first, end = gap[new], late[new].copy(), late[np.append(new[1:], len(late)) - 1] + size if len(late) else late
    low, high = begin[first], stop[first]
    step = size // 2
    while step and len(first):
        ok = np.flatnonzero(first - gap - step >= low)
        ok = ok[sequence.same(first[ok] - step, first[ok] - gap[ok] - step, step)]
        first[ok] -= step
        ok = np.flatnonzero(end + step <= high)
        ok = ok[sequence.same(end[ok], end[ok] - gap[ok], step)]
        end[ok] += step
        step //= 2
    long = end - first >= gap
    return (first[long] - gap[long], end[long], gap[long]), hopeful[begin]


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST) -> Runs:
    """All runs in texts given as word hashes; text ``i`` owns ``words[first[i]:first[i + 1]]``."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = []

    def keep(texts: np.ndarray, begin: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        found.append(np.stack([texts[start], start - begin[start], end - begin[start], period], 1))

    begin, stop = first[text], first[text + 1]
    for start, end, period in _short_lags(words, begin, least):
        keep(text, begin, start, end, period)
    lag = SHORT_LAGS
    while True:
        open_ = stop - begin >= 2 * lag
        if not open_.all():  # go on with the longer texts only
            words, text = words[open_], text[open_]
            edge = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else text
            sizes = np.diff(np.append(edge, len(text)))
            begin, stop = np.repeat(edge, sizes), np.repeat(edge + sizes, sizes)
        if not len(words):
            break
        runs, hopeful = _long_lags(words, begin, stop, lag)
        keep(text, begin, *runs)
        stop = np.where(hopeful, stop, begin)  # without a repeated block there is no longer one
        lag *= 2
    rows = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    rows = rows[(rows[:, 2] - rows[:, 1] >= least)]
    # A multiple of a period matches on the same stretch: the smallest stays.
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.concatenate([[True], (rows[1:, :3] != rows[:-1, :3]).any(1)])] if len(rows) else rows
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    return Runs(rows[:, 0], rows[:, 1], rows[:, 2] - rows[:, 1], rows[:, 3])


def _texts_with_runs(column: pa.Array, least: int) -> Iterator[tuple[bytes, np.ndarray]]:
    """Each text with its runs as rows (start, length, period)."""
    data, offsets = text_bytes(column)
    for a, b in row_slices(offsets):
        part = data[offsets[a] : offsets[b]]
        words = split_words(part, offsets[a : b + 1])
        runs = find_runs(word_hashes(words), words.first, least)
        table = np.stack([runs.start, runs.length, runs.period], 1)
        at = np.searchsorted(runs.text, np.arange(b - a + 1))
        raw = part.tobytes()
        edges = (offsets[a : b + 1] - offsets[a]).tolist()
        for i in range(b - a):
            yield raw[edges[i] : edges[i + 1]], table[at[i] : at[i + 1]]


def _kept(size: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay if each run keeps its first period only."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def summarize_runs(documents: DataFrame, least: int = LEAST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, n_runs, the longest run's start, length, period and exponent_milli (null without
    runs), and two digests: runs_sha256 of all runs as lines ``start,length,period`` and
    collapsed_sha256 of the words that stay if every run keeps its first period only. Of equally
    long runs the first counts, then the one with the smaller period."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_runs, longest, listed, collapsed = [], [], [], []
            for raw, runs in _texts_with_runs(batch.column(1), least):
                words = raw.split()
                n_runs.append(len(runs))
                if len(runs):
                    longest.append(runs[np.argmax(runs[:, 1])].tolist())
                    words = [words[i] for i in np.flatnonzero(_kept(len(words), runs)).tolist()]
                else:
                    longest.append([None] * 3)
                listed.append(hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist()).encode()).hexdigest())
                collapsed.append(hashlib.sha256(b" ".join(words)).hexdigest())
            start, length, period = ([x[i] for x in longest] for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_runs, pa.int64()), *[pa.array(x, pa.int64()) for x in (start, length, period)], pa.array(listed, pa.string()), pa.array(collapsed, pa.string())],
                names=["id", "n_runs", "start", "length", "period", "runs_sha256", "collapsed_sha256"],
            )

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {kind}, n_runs long, start long, length long, period long, runs_sha256 string, collapsed_sha256 string")
    return found.select(
        F.col("id").alias(id_column), "n_runs", "start", "length", "period", F.expr("1000 * length div period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )


def collapse_runs(documents: DataFrame, least: int = LEAST, text_column: str = "text") -> DataFrame:
    """``documents`` with every run cut to its first period; the layout between kept words stays."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array) -> pa.Array:
        out = []
        for known, (raw, runs) in zip(texts.is_valid().to_pylist(), _texts_with_runs(texts, least), strict=True):
            if len(runs):
                words = split_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], _kept(len(words.starts), runs), [False]]).astype(np.int8))).reshape(-1, 2)
                raw = b" ".join(raw[words.starts[x] : words.ends[y - 1]] for x, y in edges)
            out.append(raw.decode() if known else None)
        return pa.array(out, pa.string())

    return documents.withColumn(text_column, collapse(text_column))
