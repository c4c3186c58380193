"""Remove passages that occur more than once in a corpus, exactly, by super-k-mers.

A window is ``length`` consecutive words of one text. Its minimiser is the smallest hash among
its short word groups, so equal windows have equal minimisers, and consecutive windows mostly
share one: such a run, a super-k-mer, travels as one packed string.

1. Every text lists its super-k-mers as (minimiser, position) without their words. A window can
   only repeat if its minimiser does, so most of the corpus ends here.
2. Runs with a repeated minimiser are cut from the texts as packed strings and dealt to the
   minimiser's bucket, where sorting the windows counts them.
3. Each text gets its repeated windows back and loses the words that they cover.

Minimisers of very common passages would gather in one bucket. Their windows travel one by one
as digests dealt by their own content, after equal ones of a task have been settled there.

Windows are compared by 128-bit digests. Texts that are null or have fewer words than a window
lose nothing. Rows count separately: two rows with the same id and text repeat each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.stored import unused_names
from claimlens.llm.textwords import mix, row_slices, sequence_hashes, split_words, text_bytes, word_hashes

#: Words whose hash orders the windows' minimisers.
GROUP_WORDS = 8
#: A minimiser of more runs than this has its windows dealt by their own content.
CROWDED = 400
#: Packed bytes that a bucket task sorts at once, whole buckets only.
SORT_BYTES = 1 << 23
#: Stands for a null id inside this module.
NO_ID = -(1 << 63)

_PACKED, _DIGEST, _SETTLED = 0, 1, 2


def _least(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of every ``width`` consecutive values and how often it occurs there."""
    value, times = hashes, np.ones(len(hashes), np.uint16)
    out_value = out_times = None
    reach, span = 0, 1

    def join(a, b, a_times, b_times):
        low = np.minimum(a, b)
        return low, a_times * (a == low) + b_times * (b == low)

    while width:
        if width & 1:
            if out_value is None:
                out_value, out_times = value, times
            else:
                size = min(len(out_value), len(value) - reach)
                if size <= 0:
                    return hashes[:0], times[:0]
                out_value, out_times = join(out_value[:size], value[reach : reach + size], out_times[:size], times[reach : reach + size])
            reach += span
        width >>= 1
        if width:
            size = len(value) - span
            if size <= 0:
                return hashes[:0], times[:0]
            value, times = join(value[:size], value[span:], times[:size], times[span:])
            span *= 2
    return out_value, out_times


def _list_runs(length: int):
    """Arrow batches of (owner, mark, text) to the super-k-mers of each text."""
    width = length - GROUP_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, mark = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column(2))
            for a, b in row_slices(offsets):
                words = split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1])
                low, times = _least(sequence_hashes(word_hashes(words), GROUP_WORDS), width)
                row = np.repeat(np.arange(b - a), words.counts)[: len(low)]
                at = np.arange(len(low))
                ok = words.first[row + 1] - at >= length
                low, times, row, at = low[ok], times[ok], row[ok], at[ok]
                if not len(low):
                    continue
                new = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (row[1:] != row[:-1])])
                windows = np.diff(np.r_[new, len(low)])
                inner = (np.maximum.reduceat(times, new) > 1) | (windows > width)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(low[new].view(np.int64)),
                        pa.array(owner[a:b][row[new]]),
                        pa.array(mark[a:b][row[new]]),
                        pa.array((at[new] - words.first[row[new]]).astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(1 + inner.astype(np.int32)),
                    ],
                    names=["minimiser", "owner", "mark", "start", "windows", "times"],
                )

    return run


def _digests(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    return sequence_hashes(hashes, length), sequence_hashes(mix(hashes), length, 0xA24BAED4963EE407)


def _repeated(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which digests occur more than once."""
    order = np.argsort(one)
    one, two = one[order], two[order]
    same = (one[1:] == one[:-1]) & (two[1:] == two[:-1])
    out = np.zeros(len(one), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _cut_runs(length: int):
    """Texts with their repeated minimisers' runs to rows dealt to buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, mark = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column(2))
            lists = batch.column(3)
            list_at = lists.offsets.to_numpy()
            runs = lists.values
            start, windows, low, crowded = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            for a, b in row_slices(offsets):
                words = split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1])
                part = slice(list_at[a], list_at[b])
                row = np.repeat(np.arange(a, b), np.diff(list_at[a : b + 1]))
                begin = words.first[row - a] + start[part]
                many = crowded[part].astype(bool)
                raw = words.data.tobytes()
                rows = np.flatnonzero(~many)
                if len(rows):
                    heads = words.starts[begin[rows]]
                    tails = words.ends[begin[rows] + windows[part][rows] + length - 2]
                    packed = [raw[x:y] for x, y in zip(heads.tolist(), tails.tolist(), strict=True)]
                    yield _dealt(low[part][rows], owner[row[rows]], mark[row[rows]], start[part][rows], windows[part][rows], _PACKED, packed)
                rows = np.flatnonzero(many)
                if len(rows):
                    one, two = _digests(word_hashes(words), length)
                    size = windows[part][rows]
                    rows = np.repeat(rows, size)
                    step = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
                    at = begin[rows] + step
                    one, two, where = one[at], two[at], (start[part][rows] + step).astype(np.int32)
                    known = _repeated(one, two)
                    yield from _settled(owner[row[rows]][known], mark[row[rows]][known], where[known])
                    lead = np.unique(one, return_index=True)[1]  # one of each goes on, for other tasks
                    pairs = np.stack([one[lead], two[lead]], 1).tobytes()
                    packed = [pairs[i : i + 16] for i in range(0, len(pairs), 16)]
                    rows = row[rows[lead]]
                    yield _dealt(one[lead].view(np.int64), owner[rows], mark[rows], where[lead], np.ones(len(lead), np.int32), _DIGEST, packed)

    return run


def _dealt(bucket, owner, mark, start, windows, kind, packed) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket), pa.array(owner), pa.array(mark), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(np.full(len(owner), kind, np.int32)), pa.array(packed, pa.binary())],
        names=["bucket", "owner", "mark", "start", "windows", "kind", "packed"],
    )


def _settled(owner: np.ndarray, mark: np.ndarray, start: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows known to repeat, as runs; dealt by their text."""
    if len(owner):
        order = np.lexsort((start, mark, owner))
        owner, mark, start = owner[order], mark[order], start[order]
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] > start[:-1] + 1)])
        last = np.r_[new[1:], len(start)] - 1
        yield _dealt(mark[new], owner[new], mark[new], start[new], start[last] - start[new] + 1, _SETTLED, [b""] * len(new))


def _count_windows(length: int):
    """Rows sorted by bucket to the runs of repeated windows: owner, mark, start, words covered."""

    def spans(owner, mark, start, windows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(owner), pa.array(mark), pa.array(start.astype(np.int32)), pa.array((start + windows + length - 1).astype(np.int32))], names=["owner", "mark", "start", "stop"])

    def count(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        kind = rows.column("kind").to_numpy()
        for wanted in (_PACKED, _DIGEST, _SETTLED):
            part = rows.filter(pa.array(kind == wanted)) if (kind != wanted).any() else rows
            if not len(part):
                continue
            owner, mark, start, windows = (part.column(c).to_numpy() for c in ("owner", "mark", "start", "windows"))
            if wanted == _SETTLED:
                yield spans(owner, mark, start, windows)
                continue
            data, offsets = text_bytes(part.column("packed"))
            if wanted == _DIGEST:
                pairs = np.frombuffer(data.tobytes(), np.uint64).reshape(-1, 2)
                hit = _repeated(pairs[:, 0], pairs[:, 1])
                yield spans(owner[hit], mark[hit], start[hit], windows[hit])
                continue
            words = split_words(data, offsets)
            one, two = _digests(word_hashes(words), length)
            row = np.repeat(np.arange(len(part)), windows)
            step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            hit = _repeated(one[at := words.first[row] + step], two[at])
            row, step = row[hit], step[hit]
            if len(row):
                new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1)])
                size = np.diff(np.r_[new, len(row)])
                yield spans(owner[row[new]], mark[row[new]], start[row[new]] + step[new], size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            if size > SORT_BYTES:  # what came before the newest bucket is complete
                bucket = batch.column(0).to_numpy()
                table = pa.Table.from_batches(held)
                last = table.column(0)[-1].as_py()
                own = table.column(0).to_numpy()
                cut = int(np.searchsorted(own, last)) if bucket[0] == last else len(own)
                if cut:
                    yield from count(table[:cut])
                    held = table[cut:].combine_chunks().to_batches() if cut < len(own) else []
                    size = sum(x.nbytes for x in held)
            held.append(batch)
            size += batch.nbytes
        if held:
            yield from count(pa.Table.from_batches(held))

    return run


def _kept_runs(raw: bytes, words: int, spans: list[dict]) -> np.ndarray:
    """(first, end) word positions of what the spans leave."""
    keep = np.ones(words, bool)
    for span in spans:
        keep[span["start"] : span["stop"]] = False
    return np.flatnonzero(np.diff(np.r_[False, keep, False].astype(np.int8))).reshape(-1, 2)


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their repeated spans to word counts and the digest of the kept words."""
    for batch in batches:
        n_words, n_removed, digest = [], [], []
        for text, found in zip(batch.column(1), batch.column(2), strict=True):
            raw = (text.as_py() or "").encode()
            words = raw.split()
            n_words.append(len(words))
            if found.is_valid:
                words = [word for x, y in _kept_runs(raw, len(words), found.as_py()) for word in words[x:y]]
            n_removed.append(n_words[-1] - len(words))
            digest.append(hashlib.sha256(b" ".join(words)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digest, pa.string())],
            names=["owner", "n_words", "n_removed", "kept_sha256"],
        )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans; the layout between kept words stays."""
    out = []
    for text, found in zip(texts, spans, strict=True):
        if not found.is_valid or not text.is_valid:
            out.append(text.as_py())
            continue
        raw = text.as_py().encode()
        at = split_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        runs = _kept_runs(raw, len(at.starts), found.as_py())
        out.append(b" ".join(raw[at.starts[x] : at.ends[y - 1]] for x, y in runs).decode())
    return pa.array(out, pa.string())


def repeated_spans(keyed: DataFrame, length: int = 35, crowded: int = CROWDED) -> DataFrame:
    """Word spans covered by repeated windows, for rows of (owner, mark, text).

    ``owner`` and ``mark`` together name a text. Returns owner, mark and ``spans``, a list of
    (start, stop) word positions; texts without a repeated window have no row.
    """
    if length < 2 * GROUP_WORDS:
        raise ValueError(f"windows need at least {2 * GROUP_WORDS} words")
    runs = keyed.mapInArrow(_list_runs(length), "minimiser long, owner long, mark long, start int, windows int, times int")
    common = runs.groupBy("minimiser").agg(F.sum("times").alias("total")).filter("total > 1")
    wanted = (
        runs.join(common, "minimiser")
        .groupBy("owner", "mark")
        .agg(F.collect_list(F.struct("start", "windows", "minimiser", (F.col("total") > crowded).cast("int").alias("crowded"))).alias("runs"))
    )
    dealt = (
        keyed.join(wanted, ["owner", "mark"])
        .select("owner", "mark", "text", "runs")
        .mapInArrow(_cut_runs(length), "bucket long, owner long, mark long, start int, windows int, kind int, packed binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return (
        dealt.mapInArrow(_count_windows(length), "owner long, mark long, start int, stop int")
        .groupBy("owner", "mark")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("owner"),
        F.xxhash64(id_column, text_column).alias("mark"),
        F.col(text_column).alias("text"),
    )


def count_repeats(
    documents: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """Per row: id, n_words, n_removed and kept_sha256, the digest of the kept words joined by one
    blank. One row comes back for each row that goes in, repeated ids included."""
    keyed = _keyed(documents, id_column, text_column)
    out = (
        keyed.join(repeated_spans(keyed, length, crowded), ["owner", "mark"], "left")
        .select("owner", "text", "spans")
        .mapInArrow(_summarize, "owner long, n_words long, n_removed long, kept_sha256 string")
    )
    return out.select(F.when(F.col("owner") != NO_ID, F.col("owner")).alias(id_column), "n_words", "n_removed", "kept_sha256")


def remove_repeats(
    documents: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """``documents`` with repeated passages cut from their texts; rows and other columns stay."""
    spans = repeated_spans(_keyed(documents, id_column, text_column), length, crowded)
    names = unused_names(documents, "owner", "mark", "spans")
    marked = documents.withColumns({names[0]: F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)), names[1]: F.xxhash64(id_column, text_column)})
    found = marked.join(spans.toDF(*names), names[:2], "left")
    cut = F.arrow_udf(_cut, "string")(F.col(text_column), F.col(names[2]))
    return found.withColumn(text_column, cut).select(*documents.columns)
