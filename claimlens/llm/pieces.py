"""SentencePiece encoding and decoding of whole texts, giant ones in parallel.

A sequence of pieces is the model's encoding of a text exactly if each two neighbours are the
encoding of their own text. That turns encoding into a best-path search in the max-plus algebra,
where a step weighs 0 if the two pieces may follow each other and minus infinity if not.

Giant texts are cut into chunks anywhere, also inside words. Each chunk yields a transfer matrix
between boundary states, the pieces that may lie across its borders; only its finite entries are
kept. The matrices of a text are combined in order, which settles every border, and then each
chunk finds its own pieces. Other texts are one chunk without open borders.

No piece continues past the start of a word, so what lies between the first and the last word
start of a chunk is looked up word by word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.wordtokens import KNOWN, _Table

#: Characters from which a text counts as giant, and characters of a chunk.
GIANT, CHUNK = 1 << 16, 1 << 13
SPACE = "▁"
NO_ID = -(1 << 63)
WORD = re.compile(r" +[^ ]*")

Token = tuple[int, int]


class PieceModel:
    """The pieces of a model file and which of them may follow each other."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        plain = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.longest = max(map(len, self.ids))
        self.raw = [b""] * size
        for piece, i in self.ids.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in range(size) if self.model.is_byte(i)}
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        self.words, self.pairs = _Table(), {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that start where a word starts, one after another, and where each begins."""
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        words = list(chain.from_iterable(split))
        if len(self.words.index) > KNOWN:
            self.words = _Table()
        new = [w for w in dict.fromkeys(words) if w not in self.words.index]
        if new:
            found = self.model.encode([w[1:] for w in new], num_threads=1)  # the model adds the first blank itself
            found = [ids or [self.ids[SPACE]] for ids in found]
            self.words.add(new, np.fromiter(chain.from_iterable(found), np.int32), np.array([len(ids) for ids in found]))
        ids, lengths = self.words.ids(np.fromiter(map(self.words.index.__getitem__, words), np.int64, len(words)))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.concatenate([[0], np.cumsum([len(w) for w in split])]).astype(np.int64)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids, without the blank that encoding puts in front."""
        return b"".join(map(self.raw.__getitem__, ids.tolist()))[1:]

    def token_ids(self, token: str) -> list[int]:
        return [self.ids[token]] if token in self.ids else [self.bytes[b] for b in token.encode()]

    def follows(self, one: str, two: str) -> bool:
        """Whether two pieces next to each other stay as they are."""
        known = self.pairs.get((one, two))
        if known is None:
            if len(self.pairs) > KNOWN:
                self.pairs.clear()
            # A line feed is in no piece, so what follows it is encoded as if inside a word.
            found = self.model.encode("\n" + (one + two).replace(SPACE, " "))[2:]
            known = self.pairs[one, two] = found == self.token_ids(one) + self.token_ids(two)
        return known

    def starting(self, text: str, at: int) -> list[Token]:
        reach = min(len(text), at + self.longest)
        return [(at, end) for end in range(at + 1, reach + 1) if end == at + 1 or text[at:end] in self.ids]

    def search(self, text: str, begin: int, stop: int) -> dict[Token, dict[Token, Token | None]]:
        """For every token from ``begin`` on: the tokens reaching ``stop`` that end a path from
        it, each with the next token on that path."""
        found: dict[Token, dict[Token, Token | None]] = {}
        for at in range(stop - 1, begin - 1, -1):
            for token in self.starting(text, at):
                found[token] = ends = {}
                if token[1] >= stop:
                    ends[token] = None
                    continue
                for after in self.starting(text, token[1]):
                    if found[after] and self.follows(text[at : token[1]], text[after[0] : after[1]]):
                        ends.update(dict.fromkeys(found[after], after))
        return found


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """One model per worker process, with what it has learned from earlier tasks."""
    return PieceModel(path)


class Chunk:
    """A stretch ``begin:end`` of a text, given with some characters around it."""

    def __init__(self, model: PieceModel, text: str, begin: int, end: int):
        self.model, self.text, self.begin, self.end = model, text, begin, end
        starts = [m.start() + 1 for m in re.finditer(f"[^{SPACE}]{SPACE}", text[max(0, begin - 1) : end])]
        starts = [max(0, begin - 1) + s for s in starts]
        self.resets = [0, *starts] if begin == 0 else starts

    def entries(self) -> list[Token]:
        """Tokens that may lie on or end at the left border."""
        text, at = self.text, self.begin
        return [t for i in range(max(0, at - self.model.longest), at) for t in self.model.starting(text, i) if t[1] >= at]

    def _from(self, entry: Token, stop: int, found: dict) -> dict[Token, Token | None]:
        """Like a row of ``search``, for a token that started before the chunk."""
        if entry[1] >= stop:
            return {entry: None}
        out: dict[Token, Token | None] = {}
        for after in self.model.starting(self.text, entry[1]):
            if found.get(after) and self.model.follows(self.text[slice(*entry)], self.text[slice(*after)]):
                out.update(dict.fromkeys(found[after], after))
        return out

    def matrix(self) -> list[tuple[int, int, int, int]]:
        """Finite entries of the transfer matrix: borders' tokens, relative to the borders."""
        start: Token = (self.begin, self.begin)
        if self.resets:
            first, last = self.resets[0], self.resets[-1]
            found = self.model.search(self.text, self.begin, first)
            entries = [start] if self.begin == 0 else [e for e in self.entries() if e[1] <= first and self._from(e, first, found)]
            tails = self.model.search(self.text, last, self.end)
            exits = {x for t in self.model.starting(self.text, last) for x in tails[t]}
            pairs = [(e, x) for e in entries for x in exits]
        else:
            found = self.model.search(self.text, self.begin, self.end)
            pairs = [(e, x) for e in self.entries() for x in self._from(e, self.end, found)]
        return [(e[0] - self.begin, e[1] - self.begin, x[0] - self.end, x[1] - self.end) for e, x in pairs]

    def trace(self, entry: Token, exit_: Token) -> np.ndarray:
        """Ids of the tokens that start in the chunk, given those across its borders."""
        entry = (entry[0] + self.begin, entry[1] + self.begin)
        exit_ = (exit_[0] + self.end, exit_[1] + self.end)
        out: list[int] = []

        def walk(token: Token | None, goal: Token, found: dict) -> None:
            while token is not None:
                out.extend(self.model.token_ids(self.text[slice(*token)]))
                token = found[token][goal]

        if not self.resets:
            found = self.model.search(self.text, self.begin, self.end)
            walk(self._from(entry, self.end, found)[exit_], exit_, found)
            return np.array(out, np.int32)
        first, last = self.resets[0], self.resets[-1]
        if self.begin and entry[1] < first:
            found = self.model.search(self.text, self.begin, first)
            goal, after = next(iter(self._from(entry, first, found).items()))
            walk(after, goal, found)
        middle = self.model.encode([self.text[first + 1 : last].replace(SPACE, " ")])[0] if last > first else np.zeros(0, np.int32)
        head, out = out, []
        found = self.model.search(self.text, last, self.end)
        walk(next(t for t in self.model.starting(self.text, last) if exit_ in found[t]), exit_, found)
        return np.concatenate([np.array(head, np.int32), middle, np.array(out, np.int32)])


def combine(matrices: list[list[tuple[int, int, int, int]]]) -> list[tuple[Token, Token]]:
    """The tokens across both borders of every chunk, from all transfer matrices in order."""
    reached: list[set[Token]] = [{(0, 0)}]
    for matrix in matrices:
        reached.append({(c, d) for a, b, c, d in matrix if (a, b) in reached[-1]})
    wanted = {x for x in reached[-1] if x[1] == 0}
    out = []
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1]), strict=True):
        a, b, c, d = next(m for m in matrix if m[:2] in before and m[2:] in wanted)
        out.append(((a, b), (c, d)))
        wanted = {(a, b)}
    return out[::-1]


def encode_texts(documents: DataFrame, path: str | None = None, giant: int = GIANT, chunk: int = CHUNK, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, n_ids, ids and restored, whether decoding the ids gives the text again.

    ``path`` is a BPE model file of the sentencepiece library; by default piece_bpe_32k.model in
    the folder that TOKENIZER_DIR names. Null and empty texts have no ids.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    keyed = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("owner"), F.xxhash64(id_column, text_column).alias("mark"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at : at + 256]
                texts = part.column(1).to_pylist()
                flat, at_ids = model.encode(texts)
                same = [model.decode(flat[x:y]) == t.encode() for t, x, y in zip(texts, at_ids[:-1], at_ids[1:], strict=True)]
                ids = pa.ListArray.from_arrays(pa.array(at_ids.astype(np.int32)), pa.array(flat))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(same)], names=["owner", "ids", "restored"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = piece_model(path).longest + 1
        for batch in batches:
            for row in batch.to_pylist():
                text = (" " + row["text"]).replace(" ", SPACE)
                for number, at in enumerate(range(0, len(text), chunk)):
                    begin, end = max(0, at - around), min(len(text), at + chunk)
                    yield pa.RecordBatch.from_pylist(
                        [{"owner": row["owner"], "mark": row["mark"], "number": number, "text": text[begin : end + around], "begin": at - begin, "end": end - begin}],
                        schema=chunk_schema,
                    )

    chunk_schema = pa.schema([("owner", pa.int64()), ("mark", pa.int64()), ("number", pa.int32()), ("text", pa.string()), ("begin", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("array<array<int>>")
    def transfer(text: pa.Array, begin: pa.Array, end: pa.Array) -> pa.Array:
        model = piece_model(path)
        rows = zip(text.to_pylist(), begin.to_pylist(), end.to_pylist(), strict=True)
        return pa.array([[list(m) for m in Chunk(model, *row).matrix()] for row in rows], pa.list_(pa.list_(pa.int32())))

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number")
        found = combine([[tuple(int(v) for v in m) for m in matrix] for matrix in group["matrix"]])
        return pd.DataFrame({"owner": group["owner"], "mark": group["mark"], "number": group["number"], "borders": [[*a, *b] for a, b in found]})

    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def trace(text: pa.Array, begin: pa.Array, end: pa.Array, borders: pa.Array) -> pa.Array:
        model, ids, same = piece_model(path), [], []
        for t, b, e, (a0, a1, x0, x1) in zip(text.to_pylist(), begin.to_pylist(), end.to_pylist(), borders.to_pylist(), strict=True):
            found = Chunk(model, t, b, e).trace((a0, a1), (x0, x1))
            ids.append(found)
            same.append(b"".join(model.raw[i] for i in found.tolist()) == t[b + a1 : e + x1].replace(SPACE, " ").encode())
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(same)], names=["ids", "restored"])

    small = keyed.filter(F.length("text") <= giant).select("owner", "text").mapInArrow(whole, "owner long, ids array<int>, restored boolean")
    large = keyed.filter(F.length("text") > giant)
    copies = large.groupBy("owner", "mark").agg(F.count("*").cast("int").alias("copies"))
    chunks = (
        large.mapInArrow(cut, "owner long, mark long, number int, text string, begin int, end int")
        .dropDuplicates(["owner", "mark", "number"])
        .repartition("owner", "mark", "number")
    )
    borders = (
        chunks.select("owner", "mark", "number", transfer("text", "begin", "end").alias("matrix"))
        .groupBy("owner", "mark")
        .applyInPandas(settle, "owner long, mark long, number int, borders array<int>")
    )
    traced = chunks.join(borders, ["owner", "mark", "number"]).select("owner", "mark", "number", trace("text", "begin", "end", "borders").alias("found"))
    joined = (
        traced.groupBy("owner", "mark")
        .agg(F.sort_array(F.collect_list(F.struct("number", "found.ids"))).alias("parts"), F.every("found.restored").alias("restored"))
        .join(copies, ["owner", "mark"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("owner", F.flatten("parts.ids").alias("ids"), "restored")
    )
    return small.union(joined).select(F.when(F.col("owner") != NO_ID, F.col("owner")).alias(id_column), F.size("ids").cast("long").alias("n_ids"), "ids", "restored")
