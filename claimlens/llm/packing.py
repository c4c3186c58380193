"""Pack tokenized documents into few fixed-length training sequences.

A grouping genetic algorithm searches over whole bins, here sequences: a child takes a share of
the fullest sequences of one parent, loses the sequences of the other that hold the same pieces,
and the displaced pieces go where they fit best. Pieces are dealt to shards of bounded size.
Each shard evolves on several islands, which are tasks of their own; between epochs the best
packings of an island move on to the next. Sequences that end up with room to spare are packed
once more across shards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.stored import stored
from claimlens.llm.textwords import row_slices, text_bytes
from claimlens.llm.wordtokens import word_tokenizer

#: Bytes of text tokenized at once.
TEXT_BYTES = 1 << 20
#: Pieces of a shard, about.
SHARD = 4096
ISLANDS, EPOCHS, POPULATION, CHILDREN = 2, 2, 4, 8
#: Share of a parent's fullest sequences that a child inherits.
INHERITED = 0.5
#: Sequences filled less than this are packed again across shards.
FULL = 0.995


def cut_pieces(documents: DataFrame, tokenizer: str, length: int, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts, add ``end_id`` and cut those longer than ``length``.

    Returns id, piece, start, length and ids_crc32 (over little-endian 32-bit ids). A null or
    empty text is one piece that holds ``end_id`` only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in row_slices(offsets, TEXT_BYTES):
                flat, at = encoder.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1])
                rows, pieces, starts, sizes, sums = [], [], [], [], []
                for row in range(b - a):
                    ids = np.append(flat[at[row] : at[row + 1]], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), length)):
                        part = ids[start : start + length]
                        rows.append(a + row)
                        pieces.append(piece)
                        starts.append(start)
                        sizes.append(len(part))
                        sums.append(zlib.crc32(part.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_column)


class Packing:
    """An assignment of pieces to sequences."""

    def __init__(self, where: np.ndarray, filled: np.ndarray):
        self.where, self.filled = where, filled

    def rank(self) -> tuple[int, float]:
        """Fewer sequences first, then the more unevenly filled: their rest is easier to use."""
        return len(self.filled), -float(np.square(self.filled.astype(float)).sum())


def best_fit(sizes: np.ndarray, order: np.ndarray, length: int, where: np.ndarray, filled: list[int]) -> Packing:
    """Put the pieces in ``order`` where the least room is left over, opening sequences at need."""
    open_at: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a sequence with room r exists
    for i, used in enumerate(filled):
        open_at.setdefault(length - used, []).append(i)
        rooms |= 1 << (length - used)
    for piece, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            target = open_at[room].pop()
            if not open_at[room]:
                rooms ^= 1 << room
        else:
            room, target = length, len(filled)
            filled.append(0)
        where[piece] = target
        filled[target] += size
        open_at.setdefault(room - size, []).append(target)
        rooms |= 1 << (room - size)
    return Packing(where, np.array(filled, np.int64))


def cross(giver: Packing, taker: Packing, sizes: np.ndarray, length: int, rng: np.random.Generator) -> Packing:
    """A child with well-filled sequences of ``giver`` and what they leave whole of ``taker``."""
    ranked = np.argsort(-giver.filled + rng.random(len(giver.filled)) * length * 0.02)
    given = np.zeros(len(giver.filled), bool)
    given[ranked[: max(1, int(INHERITED * len(ranked)))]] = True
    moved = given[giver.where]
    broken = np.zeros(len(taker.filled), bool)
    broken[taker.where[moved]] = True
    stays = ~broken[taker.where]
    name = np.cumsum(given) - 1
    rest = np.cumsum(~broken) - 1 + given.sum()
    where = np.where(moved, name[giver.where], np.where(stays, rest[taker.where], -1))
    filled = np.concatenate([giver.filled[given], taker.filled[~broken]]).tolist()
    free = np.flatnonzero(where < 0)
    return best_fit(sizes, free[np.argsort(-sizes[free], kind="stable")], length, where, filled)


def evolve(sizes: np.ndarray, length: int, guests: list[np.ndarray], seed: int) -> list[Packing]:
    """One epoch of one island; ``guests`` are packings from elsewhere. The best come first."""
    rng = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // length)
    people = [Packing(g.copy(), np.bincount(g, sizes).astype(np.int64)) for g in guests]
    while len(people) < POPULATION:
        blur = 0 if not people else 0.1
        order = np.argsort(-sizes * (1 + blur * rng.random(len(sizes))), kind="stable")
        people.append(best_fit(sizes, order, length, np.full(len(sizes), -1), []))
        if len(people[-1].filled) == least:
            break
    for _ in range(CHILDREN):
        people.sort(key=Packing.rank)
        if len(people[0].filled) == least or len(people) < 2:
            break
        giver, taker = rng.choice(len(people), 2, replace=False)
        people = [*people[: POPULATION - 1], cross(people[giver], people[taker], sizes, length, rng)]
    return sorted(people, key=Packing.rank)


def _epoch(length: int, epoch: int):
    """Rows (shard, island, sizes, guests) to the same with the island's two best packings."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = []
            for row in batch.itertuples():
                guests = [np.frombuffer(g, np.int32).astype(np.int64) for g in (row.guests if row.guests is not None else [])]
                found = evolve(np.asarray(row.sizes, np.int64), length, guests, hash((row.shard, row.island, epoch)) & 0xFFFFFFFF)
                best.append([p.where.astype(np.int32).tobytes() for p in found[:2]])
            yield batch.assign(guests=best)

    return run


def _pack(pieces: DataFrame, shards: int, length: int) -> DataFrame:
    """(row, sequence) with sequences named by (shard, number) for rows of (row, length)."""
    dealt = pieces.groupBy(F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("row", "length"))).alias("pieces")
    )
    people = dealt.select("shard", F.col("pieces.length").alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    people = people.select("shard", "island", "sizes", F.lit(None).cast("array<binary>").alias("guests"))
    for epoch in range(EPOCHS):
        people = people.repartition("shard", "island").mapInPandas(_epoch(length, epoch), "shard int, island int, sizes array<long>, guests array<binary>")
        people = stored(people, "islands")
        if epoch < EPOCHS - 1:
            moved = people.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("guests").alias("moved"))
            people = people.join(moved, ["shard", "island"]).select(
                "shard", "island", "sizes", F.array(F.get("guests", F.lit(0)), F.get("moved", F.lit(0))).alias("guests")
            )

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes = np.asarray([p["length"] for p in row.pieces], np.int64)
                packed = [Packing(w := np.frombuffer(g, np.int32), np.bincount(w, sizes)) for g in row.best]
                where = min(packed, key=Packing.rank).where
                yield pd.DataFrame({"row": [p["row"] for p in row.pieces], "shard": row.shard, "number": where})

    best = people.groupBy("shard").agg(F.collect_list(F.get("guests", F.lit(0))).alias("best"))
    return dealt.join(best, "shard").mapInPandas(finish, "row long, shard int, number int")


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """All columns of ``pieces`` plus sequence_id and offset; ``length`` is a piece's size.

    Every piece lies in one sequence of at most ``length`` tokens, without gaps. An empty table
    gives an empty result.
    """
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")

    def shards(rows: int) -> int:
        return max(1, round(rows / SHARD))

    rows = pieces.count()
    first = stored(_pack(pieces.select("row", "length"), shards(rows), length).join(pieces.select("row", "length"), "row"), "packed")
    loose = first.groupBy("shard", "number").agg(F.sum("length").alias("filled")).filter(F.col("filled") < FULL * length).drop("filled")
    again = stored(first.join(loose, ["shard", "number"]).select("row", "length"), "loose")
    kept = first.join(loose, ["shard", "number"], "left_anti").select("row", F.lit(0).alias("round"), "shard", "number")
    second = _pack(again, shards(again.count()), length).select("row", F.lit(1).alias("round"), "shard", "number")
    placed = pieces.join(kept.union(second), "row").withColumn(
        "sequence_id", F.shiftleft(F.shiftleft(F.col("round").cast("long"), 31) + F.col("shard"), 31) + F.col("number")
    )
    # A sequence holds at most ``length`` pieces, so these windows are small.
    offset = F.expr("sum(length) over (partition by sequence_id order by row rows between unbounded preceding and current row)") - F.col("length")
    return placed.withColumn("offset", offset).drop("row", "round", "shard", "number")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize, cut and pack whole documents; ``tokenizer`` is a file of the tokenizers library.

    By default that is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(cut_pieces(documents, tokenizer, length, id_column=id_column, text_column=text_column), length)
