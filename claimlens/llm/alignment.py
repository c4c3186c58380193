"""Align the tokens of two tokenizers over a corpus, working on each distinct text once.

A is a byte-level BPE, B a SentencePiece model with byte fallback. Both encode a blank and the
text. Where a token of A and one of B share bytes, the two are linked; where tokens of both end
at the same byte, the text is cut into groups. How many documents link an id pair tells which
tokens of the two vocabularies stand for the same thing.

1. Documents are shuffled by their full text, so copies meet and count once, with their number.
2. Tasks align blocks of texts. Neither tokenizer joins a blank to what stands before it, so a
   text is aligned unit by unit (a blank and what follows), and most units are known already.
3. Each block sends its distinct id pairs with the documents that hold them. Summed over the
   corpus they are the pair counts, which return to the block to be added up per text.
4. The measures of each distinct text are joined to the ids of the documents that have it.

A text that is null, empty or not restored byte for byte by both tokenizers has no tokens: its
numbers are 0 and its digest is empty. Repeated ids are rows of their own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.stored import stored
from claimlens.llm.textwords import Words, row_slices, text_bytes, word_hashes

#: Bytes of text whose pairs are counted together before they are shuffled.
BLOCK_BYTES = 1 << 21
#: Units remembered at most, which bounds a worker's memory.
KNOWN = 200_000
#: New units encoded at once.
LEARNED = 10_000
#: Parts over which the documents of one text are spread when its measures are joined.
SPREAD = 64
#: White space outside ASCII as UTF-8: a blank after one of these starts no unit.
_TWO = np.zeros(1 << 16, bool)
_TWO[[0xC285, 0xC2A0]] = True
_THREE = np.zeros(1 << 16, bool)
_THREE[[0xE19A, 0xE280, 0xE281, 0xE380]] = True

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
TEXT_ROWS = "block long, text_key binary, " + ", ".join(f"{m} long" for m in MEASURES) + ", groups_sha256 string, pairs array<int>, times array<int>, codes array<long>, holders array<long>"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 byte values in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def split_units(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut texts that start with a blank before each blank that follows no white space."""
    before = np.concatenate([[32], data[:-1]]) if len(data) else data
    cut = (data == 32) & (before > 32)
    at = np.flatnonzero(cut)
    pair = data[np.maximum(at - 2, 0)].astype(np.int64) << 8
    three = (data[np.maximum(at - 3, 0)].astype(np.int64) << 8) | (pair >> 8)
    cut[at] = ~(_TWO[pair | data[at - 1]] | _THREE[three])
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))


class Aligner:
    """Aligned units of the tokenizer files at ``byte_path`` (A) and ``piece_path`` (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = _byte_letters()
        entries = self.a.get_vocab()
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(letters[c] for c in entry if c in letters)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces
        ]
        self.blank = self.b.piece_to_id("▁")
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in names]) for names in (self.a_bytes, self.b_bytes))
        # A group lists its tokens of A, then those of B: each id with what stands before it.
        self.printed = [f"{mark}{i}".encode() for names, marks in ((self.a_bytes, ",;"), (self.b_bytes, ",|")) for mark in marks for i in range(len(names))]
        self.rows: dict[bytes, int] = {}
        self.names: list[bytes] = []
        self.measures = np.zeros((0, len(MEASURES)), np.int64)
        self.codes, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.used = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep only units that came back, at most half of what may be remembered."""
        kept = np.argsort(-self.used, kind="stable")[: KNOWN // 2]
        kept = kept[self.used[kept] > 1]
        units, n = list(self.rows), np.diff(self.starts)[kept]
        self.codes = self.codes[np.repeat(self.starts[kept] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        self.starts = np.concatenate([[0], np.cumsum(n)])
        self.measures, self.used = self.measures[kept], self.used[kept] // 2
        self.names = [self.names[i] for i in kept.tolist()]
        self.rows = {units[i]: row for row, i in enumerate(kept.tolist())}

    @staticmethod
    def restored(units: list[bytes], ids: list[list[int]], entries: list[bytes]) -> np.ndarray:
        """Whether the tokens of each unit have its very bytes."""
        found = [b"".join([entries[i] for i in x]) for x in ids]
        return np.fromiter(map(bytes.__eq__, found, units), bool, len(units))

    def learn(self, units: list[bytes]) -> None:
        """Align new units and remember them. One that is not restored has no groups."""
        texts = [u.decode() for u in units]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = [ids or [self.blank] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        for i in np.flatnonzero(~(self.restored(units, a, self.a_bytes) & self.restored(units, b, self.b_bytes))).tolist():
            a[i] = b[i] = []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a, b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a, n_a), (b, n_b)))
        ends_a, ends_b = np.cumsum(self.a_sizes[flat_a]), np.cumsum(self.b_sizes[flat_b])
        # Between two neighbouring token ends lies what exactly one token of each side shares.
        edges = np.union1d(ends_a, ends_b)
        of_a, of_b = np.searchsorted(ends_a, edges), np.searchsorted(ends_b, edges)
        unit = np.repeat(np.arange(len(units)), n_a)[of_a]
        shared = np.flatnonzero((ends_a[of_a] == edges) & (ends_b[of_b] == edges))
        n_links, n_groups = np.bincount(unit, minlength=len(units)), np.bincount(unit[shared], minlength=len(units))

        # The tokens of both sides in the order in which groups list them.
        last_a, last_b = np.append(-1, of_a[shared]), np.append(-1, of_b[shared])
        place_a = np.arange(len(flat_a)) + np.repeat(last_b[:-1] + 1, np.diff(last_a))
        place_b = np.arange(len(flat_b)) + np.repeat(last_a[1:] + 1, np.diff(last_b))
        printed = np.zeros(len(flat_a) + len(flat_b), np.int64)
        printed[place_a], printed[place_b] = flat_a, flat_b + 2 * len(self.a_bytes)
        printed[place_a[last_a[:-1] + 1]] += len(self.a_bytes)
        printed[place_b[last_b[:-1] + 1]] += len(self.b_bytes)
        groups = [self.printed[i] for i in printed.tolist()]
        at = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        self.rows.update(zip(units, range(len(self.names), len(self.names) + len(units)), strict=True))
        self.names.extend([b"".join(groups[x:y])[1:] for x, y in zip(at[:-1], at[1:], strict=True)])
        self.used = np.append(self.used, np.zeros(len(units), np.int64))
        self.measures = np.concatenate([self.measures, np.stack([n_a, n_b, n_groups, n_links], 1)])
        self.codes = np.concatenate([self.codes, (flat_a[of_a] << 32) | flat_b[of_b]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(n_links)])

    def find(self, words: Words) -> np.ndarray:
        """The row of each unit."""
        _, first, back = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        raw = words.data.tobytes()
        distinct = [raw[x:y] for x, y in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        if len(self.names) > KNOWN:
            self.forget()
        new = [u for u in distinct if u not in self.rows]
        for at in range(0, len(new), LEARNED):
            self.learn(new[at : at + LEARNED])
        rows = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))
        self.used[rows] += 1
        return rows[back]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per worker process, with what it has learned from earlier tasks."""
    return Aligner(byte_path, piece_path)


def _lists(values: np.ndarray, offsets: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    kind = pa.int64() if values.dtype == np.int64 else pa.int32()
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32), mask=missing), pa.array(values, kind))


def _align_blocks(byte_path: str, piece_path: str):
    """(key, number of documents, blank and text) to a row per text and one of pairs per block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(byte_path, piece_path)
        for batch in batches:
            keys, copies = batch.column(0), batch.column(1).to_numpy()
            data, offsets = text_bytes(batch.column(2))
            for a, b in row_slices(offsets, BLOCK_BYTES):
                words = split_units(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                rows = model.find(words)
                size = b - a
                text = np.repeat(np.arange(size), words.counts)
                restored = np.bincount(text, model.measures[rows, 2] == 0, minlength=size) == 0
                measures = np.stack([np.bincount(text, model.measures[rows, i], minlength=size) for i in range(len(MEASURES))], 1).astype(np.int64)
                measures[~restored] = 0
                digests = [
                    hashlib.sha256(b";".join(map(model.names.__getitem__, rows[x:y].tolist()))).hexdigest() if ok else ""
                    for x, y, ok in zip(words.first[:-1].tolist(), words.first[1:].tolist(), restored.tolist(), strict=True)
                ]
                # Each text's distinct units, their links, and from these its distinct pairs.
                known = len(model.names)
                unit, times = np.unique((text * known + rows)[restored[text]], return_counts=True)
                text, unit = unit // known, unit % known
                n = model.starts[unit + 1] - model.starts[unit]
                link = np.repeat(model.starts[unit] - np.cumsum(n) + n, n) + np.arange(n.sum())
                codes, pair = np.unique(model.codes[link], return_inverse=True)
                held, back = np.unique(np.repeat(text, n) * max(1, len(codes)) + pair, return_inverse=True)
                times = np.bincount(back, np.repeat(times, n), minlength=len(held)).astype(np.int32)
                text, pair = held // max(1, len(codes)), (held % max(1, len(codes))).astype(np.int32)
                holders = np.bincount(pair, copies[a:b][text], minlength=len(codes)).astype(np.int64)
                # One more row, without a text, carries the block's pairs.
                per_text = np.append(np.searchsorted(text, np.arange(size + 1)), len(pair))
                block = int.from_bytes(keys[a].as_py()[:8], "little", signed=True)
                ends = np.zeros(size + 2, np.int64)
                ends[-1] = len(codes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(size + 1, block)),
                        pa.concat_arrays([keys.slice(a, size), pa.array([None], keys.type)]),
                        *[pa.array(np.append(measures[:, i], 0)) for i in range(len(MEASURES))],
                        pa.array([*digests, ""]),
                        _lists(pair, per_text),
                        _lists(times, per_text),
                        _lists(codes, ends),
                        _lists(holders, ends),
                    ],
                    names=["block", "text_key", *MEASURES, "groups_sha256", "pairs", "times", "codes", "holders"],
                )

    return run


def _add_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """A block's texts with the counts of their pairs added up."""
    count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
    at = counts.column("at").to_numpy()
    count[at], best[at] = counts.column("documents").to_numpy(), counts.column("best").to_numpy()
    pairs, times = texts.column("pairs").combine_chunks(), texts.column("times").combine_chunks()
    row = np.repeat(np.arange(len(texts)), np.diff(pairs.offsets.to_numpy()))
    pair, times = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    n_best, count_sum = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    np.add.at(n_best, row, times * best[pair])
    np.add.at(count_sum, row, times * count[pair])
    return texts.select(["text_key", *MEASURES, "groups_sha256"]).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


class Alignment:
    """The aligned texts of ``documents``: linked tokens of the corpus and measures per document.

    ``byte_path`` is a byte-level BPE file of the tokenizers library and ``piece_path`` a model of
    the sentencepiece library; by default byte_bpe_50k.json and piece_bpe_32k.model in the folder
    that TOKENIZER_DIR names. The texts are aligned once, when the object is made.
    """

    def __init__(self, documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"):
        byte_path = byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        piece_path = piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        self.documents, self.id_column = documents, id_column
        source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        self._keyed = source.select("id", F.unhex(F.sha2("text", 256)).alias("text_key"), F.pmod(F.xxhash64("id"), F.lit(SPREAD)).alias("part"))
        texts = source.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
        texts = texts.select(F.unhex(F.sha2("text", 256)), "copies", F.concat(F.lit(" "), "text"))
        self._blocks = stored(texts.mapInArrow(_align_blocks(byte_path, piece_path), TEXT_ROWS), "aligned")
        pairs = F.posexplode(F.arrays_zip("codes", "holders")).alias("at", "pair")
        self._held = self._blocks.filter("text_key is null").select("block", pairs).select("block", "at", "pair.*")
        counts = self._held.groupBy("codes").agg(F.sum("holders").alias("documents"))
        counts = counts.select("codes", F.shiftright("codes", 32).cast("int").alias("a_id"), F.col("codes").bitwiseAND((1 << 32) - 1).cast("int").alias("b_id"), "documents")
        top = counts.groupBy("a_id").agg(F.max("documents").alias("top"))
        self._counts = counts.join(top, "a_id").select("codes", "a_id", "b_id", "documents", (F.col("documents") == F.col("top")).alias("best"))

    def linked_tokens(self) -> DataFrame:
        """Each linked id pair with its number of documents, and whether its A id has none higher."""
        return self._counts.drop("codes")

    def measures(self) -> DataFrame:
        """Per row of the documents: id, n_a, n_b, n_groups, n_links, n_best (links whose pair is
        the A id's most frequent), count_sum (the pairs' documents over all links) and
        groups_sha256, the digest of the groups as ``a1,a2|b1;a3|b2,b3``."""
        counts = self._held.join(self._counts, "codes").select("block", "at", "documents", "best")
        texts = self._blocks.filter("text_key is not null").select(F.col("block").alias("home"), "text_key", *MEASURES, "groups_sha256", "pairs", "times")
        schema = "text_key binary, " + ", ".join(f"{m} long" for m in MEASURES) + ", groups_sha256 string, n_best long, count_sum long"
        found = texts.groupBy("home").cogroup(counts.groupBy("block")).applyInArrow(_add_counts, schema)
        # A text with very many copies is joined part by part, so that no task gets all of them.
        parts = self._keyed.filter("text_key is not null").select("text_key", "part").distinct()
        joined = self._keyed.join(parts.join(found, "text_key"), ["text_key", "part"], "left")
        numbers = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*MEASURES, "n_best", "count_sum")]
        return joined.select(F.col("id").alias(self.id_column), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
