"""Near-duplicate texts by bottom-k sketches from one hash function.

Two texts are linked when their sets of word shingles have a Jaccard similarity of at least
``similar`` percent; groups are the connected components of all links.

1. Texts with equal shingle sets become one class, however many copies there are.
2. A class keeps the smallest hashes of its set, its sketch. Each retained value has an
   inverted list. Its members are sorted by the values that follow in their sketches, so texts
   with much in common stand side by side however long the list is, and only neighbours are
   compared: the smallest values of both sketches together estimate their similarity. Similar
   ones come into one neighbourhood.
3. Texts that never stood side by side are found by prefixes, without estimates: of two linked
   sets, the first values in any common order overlap. Values that many texts have come last in
   that order, so prefixes hold rare ones and their lists stay short. Where a list spans several
   neighbourhoods, the pairs across them that could still be linked join their neighbourhoods.
4. Inside each neighbourhood, full shingle sets decide exactly. Large neighbourhoods are split
   into blocks and every two blocks meet in a task of their own, which returns only links that
   join its texts, at most one per text.

The second step spares the third all pairs inside crowds of similar texts; the third makes sure
that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.stored import stored, unused_names
from claimlens.llm.textwords import mix, row_slices, sequence_hashes, split_words, text_bytes, word_hashes
from claimlens.llm.training import low_hashes

#: Hashes that a sketch retains.
SKETCH = 48
#: Of these, the smallest ones that get an inverted list.
LISTED = 16
#: Following values that order a list, and next members that each member is compared with.
FOLLOWING, NEXT = 8, 2
#: How far the estimate of a linked pair may lie below the bound: over four standard deviations.
SLACK = 0.25
#: Fills up short sketches.
NO_VALUE = (1 << 32) - 1
#: Texts, about, in which common shingles are looked for, and in how many of them such a one is.
#: They only settle the order of values, on which the links do not depend.
SAMPLED, COMMON = 8_000, 4
#: Bits of a set's parity map, which bounds from below how many shingles two sets do not share.
PARITY = 512
#: Classes in a block of a large neighbourhood.
BLOCK = 256
SKETCH_ROWS = "owner long, mark long, n_shingles long, class long, sketch binary, prefix array<long>, parity array<long>"
#: Stands for a null id inside this module.
NO_ID = (1 << 63) - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle."""
    words = split_words(data, offsets, lower=True)
    hashes = word_hashes(words)
    shingles = sequence_hashes(hashes, size)
    for begin, count in zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True):
        if count >= size:
            yield np.unique(shingles[begin : begin + count - size + 1])
        elif count:
            yield mix(sequence_hashes(hashes[begin : begin + count], count) + np.uint64(count))
        else:
            yield shingles[:0]


def _shingles(size: int):
    """Every distinct shingle of each text, a row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in row_slices(offsets):
                found = np.concatenate(list(shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1], size)))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["value"])

    return run


def common_shingles(keyed: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of shingles that many texts have, from a sample of the different texts.

    A shingle has to be in a fixed share of the sample, which bounds how many there are.
    """
    sample = low_hashes(keyed.select("text"), F.xxhash64("text"), SAMPLED).distinct()
    counts = sample.mapInArrow(_shingles(size), "value long").groupBy("value").count().filter(F.col("count") >= COMMON)
    return np.sort(counts.select("value").toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))


def prefix(found: np.ndarray, common: np.ndarray, similar: int) -> np.ndarray:
    """The first values of a set, common ones last: as many as it takes to meet each linked set."""
    if len(common):
        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
        late = common[at] == found
        found = np.concatenate([found[~late] >> np.uint64(2), (found[late] >> np.uint64(2)) | np.uint64(1 << 62)])
    else:
        found = found >> np.uint64(2)
    return found[: len(found) + 1 + (-similar * len(found)) // 100].view(np.int64)


def _sketches(size: int, similar: int, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for a, b in row_slices(offsets):
                counts, classes, sketches, prefixes, parities = [], [], [], [], []
                for found in shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1], size):
                    counts.append(len(found))
                    classes.append(int(mix(found + np.uint64(len(found))).sum(dtype=np.uint64).view(np.int64)) if len(found) else None)
                    sketches.append(found[:SKETCH].tobytes())
                    prefixes.append(prefix(found, common, similar) if len(found) else found.view(np.int64))
                    parities.append(np.packbits(np.bincount((found % np.uint64(PARITY)).astype(np.int64), minlength=PARITY) & 1).view(np.int64))
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b], batch.column(1)[a:b], pa.array(counts, pa.int64()), pa.array(classes, pa.int64()), pa.array(sketches, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes))),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, (b - a + 1) * PARITY // 64, PARITY // 64, np.int32)), pa.array(np.concatenate(parities))),
                    ],
                    names=["owner", "mark", "n_shingles", "class", "sketch", "prefix", "parity"],
                )

    return run


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each retained value that gets an inverted list.

    Sketches travel as the upper halves of their hashes, in an order that Spark can sort.
    """
    for batch in batches:
        rows, values, following, sketches = [], [], [], []
        for row, sketch in enumerate(batch.column(1).to_pylist()):
            hashes = np.frombuffer(sketch, np.uint64)
            short = (hashes >> np.uint64(32)).astype(">u4").tobytes()
            sketches.append(short)
            values.append(hashes[:LISTED].view(np.int64))
            rows += [row] * len(values[-1])
            following += [short[4 * at : 4 * (at + FOLLOWING)] for at in range(1, len(values[-1]) + 1)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(values)), pa.array(following, pa.binary()), batch.column(0).take(at := pa.array(rows)), pa.array(sketches, pa.binary()).take(at)],
                names=["value", "following", "class", "sketch"],
            )


def _padded(sketches: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(sketches)
    out = np.full((len(sketches), SKETCH), NO_VALUE, np.uint32)
    out[np.arange(SKETCH) < np.diff(offsets)[:, None] // 4] = np.frombuffer(data[offsets[0] : offsets[-1]].tobytes(), ">u4")
    return out


def estimated_similarity(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Row by row, the similarity of two sets from the smallest values of their sketches together."""
    reach = np.maximum((one != NO_VALUE).sum(1), (two != NO_VALUE).sum(1))
    both = np.sort(np.concatenate([one, two], axis=1), axis=1)
    same = both[:, 1:] == both[:, :-1]
    place = np.cumsum(~same, axis=1) + 1
    return (same & (both[:, 1:] != NO_VALUE) & (place <= reach[:, None])).sum(1) / np.maximum(reach, 1)


def _similar_neighbours(least: float):
    """Sorted members of inverted lists to links (a, b) that join similar neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(name: int) -> int:
            while (up := above.get(name, name)) != name:
                above[name] = above.get(up, up)
                name = up
            return name

        last = None
        for batch in batches:
            part = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
            last = part[max(0, len(part) - NEXT) :]
            value, names = part.column(0).to_numpy(), part.column(1).to_numpy()
            for step in range(1, NEXT + 1):
                one = np.flatnonzero(value[step:] == value[:-step])
                alike = one[estimated_similarity(_padded(part.column(2).take(pa.array(one))), _padded(part.column(2).take(pa.array(one + step)))) >= least]
                for a, b in zip(names[alike].tolist(), names[alike + step].tolist(), strict=True):
                    a, b = root(a), root(b)
                    above[max(a, b)] = min(a, b)
        joined = [name for name in above if root(name) != name]
        yield pa.RecordBatch.from_arrays([pa.array(joined, pa.int64()), pa.array(map(root, joined), pa.int64())], names=["a", "b"])

    return run


def _neighbourhoods(classes: DataFrame, similar: int) -> DataFrame:
    """(node, component) of classes that may be linked; ``classes`` has class and sketch.

    A range partitioning spreads the longest lists over many tasks. Where it cuts a list, two
    neighbours miss each other; they meet in their other lists or by their prefixes.
    """
    order = ["value", "following", "class"]
    lists = classes.select("class", "sketch").mapInArrow(_listed, "value long, following binary, class long, sketch binary")
    lists = lists.repartitionByRange(*order).sortWithinPartitions(*order).select("value", "class", "sketch")
    return connected_components(lists.mapInArrow(_similar_neighbours(similar / 100 - SLACK), "a long, b long"))


def _across(classes: DataFrame, near: DataFrame, similar: int) -> DataFrame:
    """``near`` with neighbourhoods joined wherever a text of each may be linked.

    Let two sets of n and m shingles be linked. They share at least o = similar * (n + m) /
    (100 + similar), so each lacks at most n - o and m - o of its own. That holds for their values
    up to any point of the common order too: up to the last one that both prefixes have, and up to
    the end of the prefix that ends first, which the other one covers.
    """
    named = classes.join(near.withColumnRenamed("node", "class"), "class", "left").withColumn("home", F.coalesce("component", "class"))
    lists = named.select("class", "home", F.posexplode("prefix").alias("at", "value"))
    whole = Window.partitionBy("value")
    mixed = lists.withColumns({"low": F.min("home").over(whole), "high": F.max("home").over(whole)}).filter("low < high").drop("low", "high")
    of_set = classes.select("class", F.struct(F.col("n_shingles").alias("size"), F.size("prefix").alias("length"), F.element_at("prefix", -1).alias("last"), "parity").alias("set"))
    lists = stored(mixed.join(of_set, "class"), "prefixes")
    size_a, size_b = F.col("set_a.size"), F.col("set_b.size")
    least = F.ceil(F.lit(similar) * (size_a + size_b) / F.lit(100 + similar) - F.lit(1e-6))
    apart = sum((F.bit_count(F.col("set_a.parity")[i].bitwiseXOR(F.col("set_b.parity")[i])) for i in range(PARITY // 64)), F.lit(0))
    alike = F.greatest(F.abs(size_a - size_b), apart) <= size_a + size_b - 2 * least
    # Most neighbourhoods are a single text in a list, which can be judged before its rows meet.
    homes = lists.groupBy("value", F.col("home").alias("home_b")).agg(F.count("*").alias("members"), F.min("set").alias("set_b"))
    one = lists.select("value", F.col("home").alias("home_a"), F.col("class").alias("a"), F.col("at").alias("at_a"), F.col("set").alias("set_a"))
    two = lists.select("value", F.col("home").alias("home_b"), F.col("class").alias("b"), F.col("at").alias("at_b"), F.col("set").alias("set_b"))
    one = one.join(homes, (one["value"] == homes["value"]) & (F.col("home_a") < F.col("home_b")) & ((F.col("members") > 1) | alike)).select(one["value"], "home_a", "home_b", "a", "at_a", "set_a")
    met = one.join(two, (one["value"] == two["value"]) & (one["home_b"] == two["home_b"]) & alike).select(one["home_a"], two["home_b"], "a", "b", "at_a", "at_b", "set_a", "set_b")
    met = met.groupBy("a", "b", "home_a", "home_b", "set_a", "set_b").agg(F.count("*").alias("shared"), (F.max("at_a") + 1).alias("seen_a"), (F.max("at_b") + 1).alias("seen_b"))
    seen_a = F.when(F.col("set_a.last") <= F.col("set_b.last"), F.col("set_a.length")).otherwise(F.col("seen_a"))
    seen_b = F.when(F.col("set_b.last") <= F.col("set_a.last"), F.col("set_b.length")).otherwise(F.col("seen_b"))
    possible = (seen_a - F.col("shared") <= size_a - least) & (seen_b - F.col("shared") <= size_b - least)
    joined = connected_components(met.filter(possible).select(F.col("home_a").alias("a"), F.col("home_b").alias("b")))
    joined = joined.select(F.col("node").alias("home"), F.col("component").alias("whole"))
    return named.select("class", "component", "home").join(joined, "home", "left").filter("component is not null or whole is not null").select(
        F.col("class").alias("node"), F.coalesce("whole", "home").alias("component")
    )


def _link_blocks(size: int, similar: int):
    """One task's texts (class, block, text) to links that join those above the bound."""

    def run(table: pa.Table) -> pa.Table:
        names = table.column("class").to_numpy()
        block = table.column("block").to_numpy()
        data, offsets = text_bytes(table.column("text"))
        sets = [found for a, b in row_slices(offsets) for found in shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1], size)]
        counts = np.array([len(x) for x in sets])
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), counts)
        shared = np.bincount(column, minlength=len(values)) > 1
        column = (np.cumsum(shared) - 1)[column[keep := shared[column]]]
        row = row[keep]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for at in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(column, [at, at + width])
            part = np.zeros((len(sets), width), np.float32)
            part[row[a:b], column[a:b] - at] = 1
            overlap += part @ part.T
        overlap = overlap.astype(np.int64)
        linked = 100 * overlap >= similar * (counts[:, None] + counts[None, :] - overlap)
        if block.min() != block.max():  # pairs inside a block meet in a task of their own
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, True)
        label = np.arange(len(sets))
        while True:
            low = np.where(linked, label[None, :], len(sets)).min(axis=1)
            low = low[low]
            if (low == label).all():
                break
            label = low
        joined = np.flatnonzero(label != np.arange(len(sets)))
        return pa.table({"a": names[joined], "b": names[label[joined]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _groups(documents: DataFrame, size: int, similar: int, id_column: str, text_column: str) -> DataFrame:
    """Per row: owner, mark, n_shingles, component and component_id, with NO_ID for null ids.

    ``component`` tells groups apart whatever ids their rows have; it is null without words.
    """
    keyed = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("owner"),
        F.xxhash64(id_column, text_column).alias("mark"),
        F.col(text_column).alias("text"),
    )
    sketched = stored(keyed.mapInArrow(_sketches(size, similar, common_shingles(keyed, size)), SKETCH_ROWS), "sketches")
    classes = stored(
        sketched.filter("class is not null")
        .groupBy("class")
        .agg(F.min(F.struct("owner", "mark")).alias("first"), *[F.min(c).alias(c) for c in ("n_shingles", "sketch", "prefix", "parity")]),
        "classes",
    )
    near = stored(_across(classes, stored(_neighbourhoods(classes, similar), "neighbours"), similar), "neighbourhoods")
    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        near.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .join(classes.select(F.col("class").alias("node"), "first.owner", "first.mark"), "node")
    )
    met = (
        keyed.join(members, ["owner", "mark"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            F.col("node").alias("class"), "block", "text",
        )
    )
    links = met.groupBy("component", "low", "high").applyInArrow(_link_blocks(size, similar), "a long, b long")
    groups = connected_components(links)
    grouped = sketched.drop("sketch", "prefix", "parity").join(groups.withColumnRenamed("node", "class"), "class", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "class"))
    least = grouped.filter("component is not null").groupBy("component").agg(F.min("owner").alias("least"))
    return grouped.join(least, "component", "left").select("owner", "mark", "n_shingles", "component", F.coalesce("least", "owner").alias("component_id"))


def near_duplicates(
    documents: DataFrame, size: int = 5, similar: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: id, mark, n_shingles, component_id and kept.

    Words are compared with A-Z in lower case; shingles are ``size`` words, and a shorter text
    is one shingle. ``component_id`` is the smallest id in the row's group and ``kept`` says
    whether the row has it. A text without words has no shingles, is linked with nothing and
    kept. Rows with a null id take part; their group's id comes from the others, and a group of
    null ids only has a null component and is kept. ``mark`` is a hash of id and text that tells
    rows with the same id apart.
    """
    named = lambda column: F.when(F.col(column) != NO_ID, F.col(column))
    return _groups(documents, size, similar, id_column, text_column).select(
        named("owner").alias(id_column), "mark", "n_shingles", named("component_id").alias("component_id"), (F.col("owner") == F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, size: int = 5, similar: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` with one row of each near-duplicate group, columns unchanged.

    The row with the smallest id stays; among rows of the group that share that id, one of them
    does. Groups are told apart by their texts, so unrelated texts with one id or none all stay.
    Texts without words all stay, but for repeated rows.
    """
    found = _groups(documents, size, similar, id_column, text_column).filter("owner = component_id")
    alone = F.when(F.col("component").isNull(), F.col("mark"))
    owner, mark, row = unused_names(documents, "owner", "mark", "row")
    chosen = found.groupBy("component", "owner", alone.alias("alone")).agg(F.min("mark").alias(mark)).select(F.col("owner").alias(owner), mark)
    marked = documents.withColumns({owner: F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)), mark: F.xxhash64(id_column, text_column)})
    one = Window.partitionBy(owner, mark).orderBy(owner)
    return (
        marked.join(chosen, [owner, mark], "left_semi")
        .withColumn(row, F.row_number().over(one))
        .filter(F.col(row) == 1)
        .select(*documents.columns)
    )
