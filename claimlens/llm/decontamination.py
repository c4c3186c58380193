"""Find and remove passages of benchmark items in a corpus with a generalised suffix automaton.

The automaton accepts every run of words of the normalised items. Training texts stream through
it: each word moves a state and the length of the longest match that ends there. A match of
``length`` words is a window of some item and marks its words. An item with fewer words is one
window as a whole.

Many stretches of text are matched side by side, one array operation per word position. Only
stretches whose neighbouring word pairs all occur in items can hold a window; the others leave
the automaton in its first states. A benchmark of any size is dealt into shards of bounded size,
each with an automaton of its own, which is all that tasks and driver hold at a time.

Words are runs of letters and digits of any script, A-Z in lower case; ASCII punctuation
separates. Null texts have no words, and items without words no windows. Items are known by
their ids: one without an id marks words but is not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.textwords import Words, row_slices, split_words, text_bytes, word_hashes

#: Words of benchmark items in one automaton, about: some 20 MB.
SHARD_WORDS = 200_000
#: Longer items are cut into overlapping parts, so that one item fits a shard.
ITEM_WORDS = 20_000
#: Words of a stretch that is matched in one go.
STRETCH = 256
NO_ID = -(1 << 63)

#: Letters and digits in lower case, and anything outside ASCII; the rest separates words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[48:58], _LETTERS[97:123], _LETTERS[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
_LETTERS[65:91] = np.arange(97, 123)


def item_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(_LETTERS[data], offsets)


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` have the wanted values, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ItemAutomaton:
    """Suffix automaton over the words of benchmark items, given as arrays of word hashes."""

    def __init__(self, items: list[np.ndarray], names: list[str | None], length: int):
        self.length = length
        self.vocabulary, words = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]), return_inverse=True)
        bounds = np.cumsum([0, *map(len, items)])
        self.base = max(1, len(self.vocabulary))
        inner = np.ones(max(0, len(words) - 1), bool)
        inner[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(words))] - 1] = False
        self.pairs = np.unique((words[:-1] * self.base + words[1:])[inner]) if len(words) else words
        self.least = min([length, *map(len, items)])
        whole = self._build([words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        self._name_windows(items, names, whole)

    def _build(self, items: list[list[int]]) -> list[int]:
        """Add the items one after another; returns the state that each ends in."""
        moves: list[dict[int, int]] = [{}]
        link, size = [-1], [0]

        def state(length: int, after: dict[int, int], parent: int) -> int:
            moves.append(after)
            link.append(parent)
            size.append(length)
            return len(size) - 1

        def split(start: int, word: int, old: int) -> int:
            """Give the part of ``old`` that ends here a state of its own."""
            new = state(size[start] + 1, dict(moves[old]), link[old])
            link[old] = new
            while start >= 0 and moves[start].get(word) == old:
                moves[start][word] = new
                start = link[start]
            return new

        ends = []
        for item in items:
            last = 0
            for word in item:
                known = moves[last].get(word)
                if known is not None:
                    last = known if size[known] == size[last] + 1 else split(last, word, known)
                    continue
                new, at = state(size[last] + 1, {}, 0), last
                while at >= 0 and word not in moves[at]:
                    moves[at][word] = new
                    at = link[at]
                if at >= 0:
                    known = moves[at][word]
                    link[new] = known if size[known] == size[at] + 1 else split(at, word, known)
                last = new
            ends.append(last)
        keys = np.array([s * self.base + w for s, after in enumerate(moves) for w in after], np.int64)
        targets = np.array([t for after in moves for t in after.values()], np.int64)
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], targets[order]
        self.link, self.size = np.array(link, np.int64), np.array(size, np.int64)
        # Matches are followed up to ``length`` words: longer ones fall back to that suffix's state.
        self.home = np.arange(len(size))
        while (far := self.size[np.maximum(self.link[self.home], 0)] >= self.length).any():
            self.home[far] = self.link[self.home[far]]
        return ends

    def _name_windows(self, items: list[np.ndarray], names: list[str | None], ends: list[int]) -> None:
        """Which items have each window: short items by their end, others by streaming them."""
        short = np.array([len(i) < self.length for i in items], bool)
        marked = np.zeros(len(self.size), bool)
        marked[np.array(ends, np.int64)[short]] = True
        # The longest short item that is a proper or whole suffix of a state's longest run.
        self.suffix = np.where(marked, np.arange(len(self.size)), 0)
        for at in np.argsort(self.size, kind="stable").tolist():
            if at and not self.suffix[at]:
                self.suffix[at] = self.suffix[self.link[at]]
        named = np.array([n is not None for n in names], bool)
        own = np.flatnonzero(short & named)
        owner, state = [own], [np.array(ends, np.int64)[own]]
        long = np.flatnonzero(~short & named)
        if len(long):
            words = np.searchsorted(self.vocabulary, np.concatenate([items[i] for i in long]))
            sizes = np.array([len(items[i]) for i in long])
            row, _, _, found = self.match(words, np.cumsum(sizes) - sizes, sizes, shorts=False)
            owner.append(long[row])
            state.append(found)
        pairs = np.unique(np.stack([np.concatenate(state), np.concatenate(owner)], 1), axis=0)
        self.window_states, self.window_items, self.names = pairs[:, 0], pairs[:, 1], names

    def match(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shorts: bool = True) -> tuple[np.ndarray, ...]:
        """Stream stretches of known words; (stretch, first word, words, state) of each window."""
        overlap = self.length - 1
        parts = np.maximum(1, -(-(sizes - overlap) // STRETCH))
        row = np.repeat(np.arange(len(starts)), parts)
        skipped = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
        begin, size = starts[row] + skipped, np.minimum(sizes[row] - skipped, STRETCH + overlap)
        order = np.argsort(-size, kind="stable")
        row, begin, size = row[order], begin[order], size[order]
        state, matched = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        rows, firsts, lengths, states = [], [], [], []

        def emit(which: np.ndarray, last: int, found: np.ndarray, length: np.ndarray | int) -> None:
            rows.append(row[which])
            firsts.append(begin[which] + last + 1 - length)
            lengths.append(np.broadcast_to(length, len(which)))
            states.append(found)

        for step in range(int(size[0]) if len(size) else 0):
            active = int(np.searchsorted(-size, -step, "left"))
            word = words[begin[:active] + step]
            todo = np.arange(active)
            while len(todo):
                at, ok = _place(self.keys, state[todo] * self.base + word[todo])
                hit = todo[ok]
                state[hit] = self.targets[at[ok]]
                matched[hit] += 1
                todo = todo[~ok]  # no item goes on like this: try the next shorter match
                state[todo] = self.link[state[todo]]
                matched[todo] = self.size[state[todo]]
            full = np.flatnonzero(matched[:active] >= self.length)
            if len(full):
                state[full], matched[full] = self.home[state[full]], self.length
                emit(full, step, state[full], self.length)
            if shorts and self.least < self.length:
                now = state[:active]
                found = np.where(matched[:active] == self.size[now], self.suffix[now], self.suffix[self.link[now]])
                which = np.flatnonzero(found)
                while len(which):
                    emit(which, step, found[which], self.size[found[which]])
                    found[which] = self.suffix[self.link[found[which]]]
                    which = which[found[which] > 0]
        if not rows:
            return (np.zeros(0, np.int64),) * 4
        return tuple(np.concatenate(x) for x in (rows, firsts, lengths, states))

    def windows(self, words: Words) -> tuple[np.ndarray, ...]:
        """(text, first word, words, state) of every window in the texts of ``words``."""
        place, known = _place(self.vocabulary, word_hashes(words))
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        joined = known[1:] & known[:-1] & (text[1:] == text[:-1])
        at = np.flatnonzero(joined)
        joined[at] = _place(self.pairs, place[at] * self.base + place[at + 1])[1]
        new = np.flatnonzero(known & ~np.concatenate([[False], joined]))
        last = np.flatnonzero(known & ~np.concatenate([joined, [False]]))
        sizes = last - new + 1
        long = sizes >= self.least
        row, first, length, state = self.match(place, new[long], sizes[long])
        return text[new[long]][row], first - words.first[text[new[long]][row]], length, state


def _covered(first: np.ndarray, length: np.ndarray) -> tuple[list[int], list[int]]:
    """Windows as separate spans (first word, word after the last)."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate((first + length)[order])
    new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
    return first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()


def _find(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = shared.value
    for batch in batches:
        data, offsets = text_bytes(batch.column(2))
        for a, b in row_slices(offsets):
            text, first, length, state = automaton.windows(item_words(data[offsets[a] : offsets[b]], offsets[a : b + 1]))
            if not len(text):
                continue
            order = np.argsort(text, kind="stable")
            text, first, length, state = text[order], first[order], length[order], state[order]
            rows, at = np.unique(text, return_index=True)
            spans, items = [], []
            for x, y in zip(at, [*at[1:], len(text)], strict=True):
                spans.append([{"start": s, "stop": e} for s, e in zip(*_covered(first[x:y], length[x:y]), strict=True)])
                found = np.unique(state[x:y])
                low, high = (np.searchsorted(automaton.window_states, found, side) for side in ("left", "right"))
                owners = {i for p, q in zip(low, high, strict=True) for i in automaton.window_items[p:q].tolist()}
                items.append(sorted({automaton.names[i] for i in owners}))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            taken = pa.array(rows + a)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))],
                names=["owner", "mark", "spans", "items"],
            )


def _item_parts(length: int):
    """(id, text) to (id, word hashes); items longer than a part's bound come in overlapping parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            words = item_words(data, offsets)
            hashes = word_hashes(words).view(np.int64)
            names = batch.column(0).to_pylist()
            for row, name in enumerate(names):
                item = hashes[words.first[row] : words.first[row + 1]]
                for at in range(0, max(1, len(item) - length + 1), ITEM_WORDS) if len(item) else ():
                    part = item[at : at + ITEM_WORDS + length - 1]
                    yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([part], pa.list_(pa.int64()))], names=["name", "words"])

    return run


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(owner, mark, spans, items) of the texts that hold windows of ``length`` item words.

    ``owner`` and ``mark`` are the hashes of ``text_keys``. ``spans`` are separate (start, stop)
    word positions and ``items`` the ids, as text, of the items that have a window there.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("text"))
    parts = items.mapInArrow(_item_parts(length), "name string, words array<long>").distinct()
    total = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = math.ceil(total / SHARD_WORDS)
    parts = parts.withColumn("shard", F.pmod(F.xxhash64("name", "words"), F.lit(max(1, shards))))
    texts = documents.select(*text_keys(id_column, text_column), F.col(text_column).alias("text"))
    found = None
    for shard in range(shards):
        rows = parts.filter(F.col("shard") == shard).select("name", "words").collect()
        if not rows:
            continue
        shared = spark.sparkContext.broadcast(ItemAutomaton([np.array(r.words, np.int64).view(np.uint64) for r in rows], [r.name for r in rows], length))
        hits = texts.mapInArrow(lambda batches, shared=shared: _find(shared, batches), "owner long, mark long, spans array<struct<start:int,stop:int>>, items array<string>")
        found = hits if found is None else found.union(hits)
    if found is None:
        return spark.createDataFrame([], "owner long, mark long, spans array<struct<start:int,stop:int>>, items array<string>")
    merged = found.groupBy("owner", "mark").agg(F.flatten(F.collect_set("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return merged.withColumn("spans", F.arrow_udf(_merge, "array<struct<start:int,stop:int>>")("spans")) if shards > 1 else merged


def _merge(spans: pa.Array) -> pa.Array:
    """Spans found by several automata as separate ones."""
    out = []
    for row in spans.to_pylist():
        first, stop = np.array([s["start"] for s in row]), np.array([s["stop"] for s in row])
        out.append([{"start": s, "stop": e} for s, e in zip(*_covered(first, stop - first), strict=True)])
    return pa.array(out, spans.type)


def text_keys(id_column: str, text_column: str) -> list:
    """Columns ``owner`` and ``mark`` that name a row by its id and text."""
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("owner"), F.xxhash64(id_column, text_column).alias("mark")]


def count_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of the documents: id, n_words, n_hit (words inside windows of items), n_items,
    items_sha256 (over the sorted item ids, joined by commas) and contaminated."""

    @F.arrow_udf("long")
    def n_words(text: pa.Array) -> pa.Array:
        return pa.array(item_words(*text_bytes(text)).counts.astype(np.int64))

    found = benchmark_passages(documents, benchmark, length, id_column, text_column)
    counted = documents.select(*text_keys(id_column, text_column), n_words(text_column).alias("n_words"))
    hit = F.aggregate(F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)), F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    items = F.sort_array(F.coalesce("items", F.array().cast("array<string>")))
    return counted.join(found, ["owner", "mark"], "left").select(
        F.when(F.col("owner") != NO_ID, F.col("owner")).alias(id_column),
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, max_share: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``documents`` without the passages of benchmark items. A text that would lose more than
    ``max_share`` of its words goes as a whole; the layout between kept words stays."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if not found:
                out.append(text)
                continue
            raw = text.encode()
            words = item_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
            lost = sum(s["stop"] - s["start"] for s in found)
            edges = [0, *[e for s in found for e in (words.starts[s["start"]], words.ends[s["stop"] - 1])], len(raw)]
            kept = b"".join(raw[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)).decode()
            out.append(kept if lost <= max_share * len(words.starts) else None)
        return pa.array(out, pa.string())

    found = benchmark_passages(documents, benchmark, length, id_column, text_column)
    names = [f"_{i}" for i in range(len(documents.columns))]  # own names: the table may have any
    plain = documents.toDF(*names)
    id_at, text_at = (names[documents.columns.index(c)] for c in (id_column, text_column))
    joined = plain.select("*", *text_keys(id_at, text_at)).join(found.select("owner", "mark", "spans"), ["owner", "mark"], "left")
    kept = joined.withColumn("kept", cut(text_at, "spans")).filter("kept is not null or spans is null")
    return kept.select(*[F.col("kept" if n == text_at else n).alias(c) for n, c in zip(names, documents.columns, strict=True)])
