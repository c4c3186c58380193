"""A hidden Markov language model over whole documents.

Latent states emit symbols: the most frequent words have one each, other words share classes by
their ending, and every text closes with an end symbol. A word of a class then has a share of it
by its count in the training texts, so the probability covers every word, seen or not.

Baum-Welch runs over all training texts until their likelihood settles: tasks compute expected
counts and Spark adds them up. Only its starting values come from a sample. The scaled forward
recursion gives the exact likelihood of a text.

Word counts cover all training texts. The counts of the most frequent words are few enough to send
to every task; the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.stored import stored
from claimlens.llm.textwords import Words, mix, row_slices, split_words, text_bytes, word_hashes
from claimlens.llm.training import low_hashes

STATES = 8
#: Words with a symbol of their own, classes of the others, words whose counts all tasks know.
OWN, CLASSES, COMMON = 2000, 512, 100_000
#: Stretches of text that the starting values come from, and Baum-Welch rounds over them.
SAMPLE, SAMPLE_ROUNDS = 2000, 8
#: The likelihood has settled when a round adds less than this to the mean logarithm of a symbol.
SETTLED = 1e-4
#: Longer texts are trained on in stretches of this many symbols. Scores always run through.
STRETCH = 1024
#: Bytes of text handled at once.
BYTES = 1 << 22
#: Weight of the overall frequencies in each state's emissions.
PRIOR = 5.0
END = OWN + CLASSES
SYMBOLS = END + 1
NO_ID = -(1 << 63)


@dataclass
class Vocabulary:
    """What all tasks know of the training counts. ``words`` are sorted hashes."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # the own symbol of each, or -1
    class_logs: np.ndarray  # log10 of each symbol's total, 0 for own symbols
    texts: int
    tokens: int
    distinct: int


@dataclass
class States:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbols x states


def word_classes(words: Words) -> np.ndarray:
    """The class of each word by its last bytes."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.int64)
    return (last * 131 + before * 7) % CLASSES


def _find(vocabulary: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    """Rows of the common words, or -1."""
    if not len(vocabulary.words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
    return np.where(vocabulary.words[at] == hashes, at, -1)


def _symbols(vocabulary: Vocabulary, words: Words, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's symbols with the end symbol after them, and where each text begins."""
    own = np.where(row >= 0, vocabulary.symbols[row] if len(vocabulary.symbols) else -1, -1)
    symbols = np.where(own >= 0, own, OWN + word_classes(words))
    return np.insert(symbols, words.first[1:], END), words.first + np.arange(len(words.first))


def forward(states: States, symbols: np.ndarray, first: np.ndarray, expect: bool = False):
    """Log-likelihood (base e) of each sequence; with ``expect`` also the expected counts.

    Sequences run side by side, longest first, and drop out when they end. Symbols are laid out
    by their place in the sequence, and states are rows, so each step works on whole stretches
    of memory.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, sizes = first[:-1][order], lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, steps + 1), "right")
    edges = np.append(0, np.cumsum(active))
    emits, onward = np.ascontiguousarray(states.emits.T), np.ascontiguousarray(states.moves.T)
    logs = np.zeros(len(sizes))
    if expect:
        kept, scales, laid = np.empty((STATES, len(symbols))), np.empty(len(symbols)), np.empty(len(symbols), np.int64)
    now = np.repeat(states.start[:, None], len(sizes), axis=1)
    for step in range(steps):
        n = active[step]
        at = symbols[begin[:n] + step]
        now = (onward @ now[:, :n] if step else now[:, :n]) * emits.take(at, axis=1)
        scale = now.sum(0)
        now /= scale
        logs[:n] += np.log(scale)
        if expect:
            a, b = edges[step], edges[step + 1]
            kept[:, a:b], scales[a:b], laid[a:b] = now, scale, at
    out = np.zeros(len(sizes))
    out[order] = logs
    if not expect:
        return out
    moves = np.zeros((STATES, STATES))
    back = np.ones((STATES, len(sizes)))
    for step in range(steps - 1, 0, -1):
        a, b = edges[step], edges[step + 1]
        ahead = emits.take(laid[a:b], axis=1)
        ahead *= back[:, : b - a]
        ahead /= scales[a:b]
        kept[:, a:b] *= back[:, : b - a]
        before = edges[step - 1]
        moves += kept[:, before : before + b - a] @ ahead.T
        back[:, : b - a] = states.moves @ ahead
    begun = edges[1] if steps else 0
    kept[:, :begun] *= back[:, :begun]
    counts = np.stack([np.bincount(laid, kept[s], SYMBOLS) for s in range(STATES)], 1)
    return out, kept[:, :begun].sum(1), moves * states.moves, counts


def improve(start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> States:
    """New parameters from expected counts."""
    overall = emits.sum(1) + 1e-3
    emits = emits + PRIOR * (overall / overall.sum())[:, None]
    return States((start + 0.1) / (start + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True), emits / emits.sum(0))


def _stretches(first: np.ndarray) -> np.ndarray:
    """Sequence borders with long sequences cut for training."""
    cuts = [np.arange(a, b, STRETCH) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
    return np.append(np.concatenate(cuts), first[-1]) if cuts else first


def _slices(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    data, offsets = text_bytes(column)
    for a, b in row_slices(offsets, BYTES):
        yield a, b, split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1], lower=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their class and count."""
    for batch in batches:
        for _, _, words in _slices(batch.column(0)):
            found, where, times = np.unique(word_hashes(words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(word_classes(words)[where].astype(np.int32)), pa.array(times)], names=["word", "class", "times"]
            )


def _learn_vocabulary(counted: DataFrame, texts: int) -> Vocabulary:
    top = counted.orderBy(F.desc("times"), "word").limit(COMMON).toPandas()
    words, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64)
    own = np.where(np.arange(len(words)) < OWN, np.arange(len(words)), -1)
    totals = np.zeros(SYMBOLS)
    tokens = distinct = 0
    for row in counted.groupBy("class").agg(F.sum("times").alias("times"), F.count("*").alias("words")).collect():
        totals[OWN + row["class"]] = row["times"] + row["words"] + 1
        tokens, distinct = tokens + row["times"], distinct + row["words"]
    classes = top["class"].to_numpy(np.int64)[:OWN]
    np.subtract.at(totals, OWN + classes, counts[:OWN] + 1)
    order = np.argsort(words)
    logs = np.where(totals > 0, np.log10(np.maximum(totals, 1)), 0.0)
    return Vocabulary(words[order], counts[order], own[order], logs, texts, tokens + texts, distinct + (texts > 0))


def _encode(vocabulary: Vocabulary):
    """Texts (text, mark) to the symbols of their stretches, two bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in _slices(batch.column(0)):
                symbols, first = _symbols(vocabulary, words, _find(vocabulary, word_hashes(words)))
                cuts = _stretches(first)
                text = np.searchsorted(first, cuts[:-1], "right") - 1
                buffers = [None, pa.py_buffer((2 * cuts).astype(np.int64)), pa.py_buffer(symbols.astype(np.uint16))]
                stretches = pa.Array.from_buffers(pa.large_binary(), len(text), buffers).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(1)[a:b].take(pa.array(text)), stretches], names=["mark", "symbols"])

    return run


def _expected_counts(states: States, stretches: pa.Array) -> np.ndarray:
    """Expected counts of start, moves and emissions in one row, and the log-likelihood."""
    total = np.zeros(STATES + STATES**2 + SYMBOLS * STATES + 1)
    data, offsets = text_bytes(stretches)
    for a, b in row_slices(offsets):
        symbols = np.frombuffer(data[offsets[a] : offsets[b]].tobytes(), np.uint16)
        logs, start, moves, emits = forward(states, symbols, (offsets[a : b + 1] - offsets[a]) // 2, expect=True)
        total += np.concatenate([start, moves.ravel(), emits.ravel(), [logs.sum()]])
    return total


def _expected(states: States):
    """Expected counts of a task's stretches, one row for each parameter that gets any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_expected_counts(states, batch.column(0)) for batch in batches), np.zeros(1))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], names=["parameter", "value"])

    return run


def _improved(total: np.ndarray) -> States:
    a, b = STATES, STATES + STATES**2
    return improve(total[:a], total[a:b].reshape(STATES, STATES), total[b:-1].reshape(SYMBOLS, STATES))


def train_states(texts: DataFrame, vocabulary: Vocabulary) -> States:
    """Baum-Welch over all texts (text, mark) until their likelihood settles.

    A sample gives the starting values. It is drawn by ``mark``, so that copies of a text take no
    larger part in it than in the whole.
    """
    rng = np.random.default_rng(0)
    states = improve(np.ones(STATES), np.ones((STATES, STATES)) + 20 * np.eye(STATES), rng.random((SYMBOLS, STATES)) + 0.1)
    stretches = stored(texts.select("text", "mark").mapInArrow(_encode(vocabulary), "mark long, symbols binary"), "symbols")
    key = F.xxhash64("mark", "symbols")
    sample = pa.array([bytes(r[0]) for r in low_hashes(stretches, key, SAMPLE).orderBy(key).limit(SAMPLE).select("symbols").collect()], pa.binary())
    if not len(sample):
        return states
    for _ in range(SAMPLE_ROUNDS):
        states = _improved(_expected_counts(states, sample))
    likelihood, gain = -np.inf, np.inf
    while gain >= SETTLED * vocabulary.tokens:
        total = np.zeros(STATES + STATES**2 + SYMBOLS * STATES + 1)
        counted = stretches.select("symbols").mapInArrow(_expected(states), "parameter int, value double")
        for row in counted.groupBy("parameter").agg(F.sum("value")).collect():
            total[row[0]] = row[1]
        likelihood, gain = total[-1], total[-1] - likelihood
        states = _improved(total)
    return states


def _score(vocabulary: Vocabulary, states: States):
    """A row of sums for each text, and one for each of its words that not all tasks know."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, mark = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, b, words in _slices(batch.column(2)):
                hashes = word_hashes(words)
                row = _find(vocabulary, hashes)
                symbols, first = _symbols(vocabulary, words, row)
                text = np.repeat(np.arange(b - a), words.counts)
                known = row >= 0
                logs = np.where(known, np.log10((vocabulary.counts[row] if len(vocabulary.counts) else 0) + 1.0), 0.0)
                own = np.delete(symbols, first[1:] - 1) < OWN
                end = np.log10(vocabulary.texts + 1)
                base = np.bincount(text, logs, b - a) + end
                shares = np.bincount(text, np.where(own, 0.0, logs) - vocabulary.class_logs[np.delete(symbols, first[1:] - 1)], b - a)
                likely = forward(states, symbols, first) / np.log(10) + shares
                rare = np.flatnonzero(~known)
                rows = np.concatenate([np.arange(b - a), text[rare]]) + a
                fill = np.zeros(len(rare))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([mix(mark[a:b].view(np.uint64)), hashes[rare]]).view(np.int64)),
                        pa.array(owner[rows]),
                        pa.array(mark[rows]),
                        pa.array(np.repeat([1, 0], [b - a, len(rare)]).astype(np.int32)),
                        pa.array(np.concatenate([words.counts + 1, fill]).astype(np.int64)),
                        pa.array(np.concatenate([np.bincount(text, known, b - a) + (vocabulary.texts > 0), fill]).astype(np.int64)),
                        pa.array(np.concatenate([base, fill])),
                        pa.array(np.concatenate([likely, fill])),
                    ],
                    names=["word", "owner", "mark", "whole", "n_tokens", "n_known", "base", "likely"],
                )

    return run


def score_texts(documents: DataFrame, learns: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, n_tokens, n_known, train_tokens, base_score and score.

    ``learns`` marks the rows to learn from. A token is a word with A-Z in lower case, or the end
    of the text. ``base_score`` sums the add-one unigram log10 probabilities, ``score`` is the
    model's log10 probability of the text. A null text is an empty one: it has only its end.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    mark = F.xxhash64(id_column, text_column).alias("mark")
    taught = documents.filter(F.coalesce(learns, F.lit(False))).select(text, mark)
    counted = stored(taught.mapInArrow(_count, "word long, class int, times long").groupBy("word").agg(F.min("class").alias("class"), F.sum("times").alias("times")), "vocabulary")
    vocabulary = _learn_vocabulary(counted, taught.count())
    states = train_states(taught, vocabulary)
    keyed = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("owner"), mark, text)
    scored = keyed.mapInArrow(
        _score(replace(vocabulary), states), "word long, owner long, mark long, whole int, n_tokens long, n_known long, base double, likely double"
    )
    # Words that all tasks know are settled; the others find their counts here.
    joined = scored.join(counted.select("word", "times"), "word", "left")
    times = F.when(F.col("whole") == 0, F.coalesce("times", F.lit(0))).otherwise(0)
    sums = joined.groupBy("owner", "mark").agg(
        F.sum("whole").alias("copies"), F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.sum((times > 0).cast("long"))).alias("n_known"),
        F.sum("base").alias("base"), F.sum("likely").alias("likely"), F.sum(F.log10(times + 1)).alias("rare"),
    )
    # Rows that repeat an id with its text were added up together.
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    n_tokens = (F.col("n_tokens") / F.col("copies")).cast("long")
    total = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return each.select(
        F.when(F.col("owner") != NO_ID, F.col("owner")).alias(id_column),
        n_tokens.alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + F.col("rare")) / F.col("copies") - n_tokens * total).alias("base_score"),
        ((F.col("likely") + F.col("rare")) / F.col("copies")).alias("score"),
    )
