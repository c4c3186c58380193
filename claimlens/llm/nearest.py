"""Exact top-k inner products by a Voronoi join.

Vectors fall into the cell of their nearest pivot. Small summaries of the cells (pivot, and the
distances of the members nearest to it) bound from below the score that a query's k-th partner
has at least, for all queries of a group at once. Only vectors that can reach that bound travel
to the group, where block matrix products find the winners.

Equal vectors are solved once: of a vector's rows only the smallest ids can be among the k best.
Vectors that are null or hold null, NaN or infinite components take part neither as queries nor
as partners. Shorter vectors count as filled up with zeros. Rows with the query's id are its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.stored import stored
from claimlens.llm.training import low_hashes

#: Pivots, a fixed-size sample by hash.
PIVOTS = 64
#: Distinct query vectors in a group, and vectors of a slice that meet it in one task.
GROUP, SLICE = 4096, 50_000
#: Scores below this are exact in double precision.
EXACT = 2.0**53


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width)[None, :] < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also beyond double precision."""
    if np.abs(one).max(initial=0) * np.abs(two).max(initial=0) * one.shape[1] < EXACT:
        return (one @ two.T).astype(np.int64)
    return one.astype(np.int64) @ two.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` best scores, ties to smaller ids."""
    if len(scores) > keep:
        among = np.flatnonzero(scores >= -np.partition(-scores, keep - 1)[keep - 1])
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))][:keep]


def _solve(width: int, keep: int):
    """Queries and the vectors that reached them to each query's best partners."""
    schema = pa.schema([("number", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        if not len(queries) or not len(data):
            return schema.empty_table()
        wanted, given = _matrix(queries["vector"], width), _matrix(data["vector"], width)
        number, ids = queries["number"].to_numpy(), data["id"].to_numpy()
        out: list[tuple[np.ndarray, ...]] = []
        for at in range(0, len(wanted), 64):
            for row, scores in enumerate(_products(wanted[at : at + 64], given)):
                best = _best(scores, ids, keep)
                out.append((np.full(len(best), number[at + row]), ids[best], scores[best]))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], schema=schema)

    return run


def _reaching(width: int, pivots: np.ndarray, radius: np.ndarray, bound: np.ndarray):
    """The query groups whose bound a vector can reach."""

    def run(vectors: pa.Array) -> pa.Array:
        given = _matrix(vectors, width)
        upper = given @ pivots.T + np.linalg.norm(given, axis=1)[:, None] * radius[None, :]
        slack = 1e-9 * (1 + np.abs(upper))  # rounding must not lose a partner
        return pa.array([np.flatnonzero(row).astype(np.int32) for row in upper + slack >= bound[None, :]], pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")


def _nearest_pivot(width: int, pivots: np.ndarray):
    def run(vectors: pa.Array) -> pa.Array:
        given = _matrix(vectors, width)
        gap = np.square(given).sum(1)[:, None] - 2 * given @ pivots.T + np.square(pivots).sum(1)[None, :]
        cell = gap.argmin(1)
        apart = np.linalg.norm(given - pivots[cell], axis=1)
        return pa.StructArray.from_arrays([pa.array(cell.astype(np.int32)), pa.array(apart)], names=["cell", "apart"])

    return F.arrow_udf(run, "cell int, apart double")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query row's ``k`` partners with the highest scores.

    Components are turned into floor(``scale`` * x) first. Ties go to smaller ids.
    """
    spark = vectors.sparkSession
    names = f"query_id long, rank int, {id_column} long, score long"
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = stored(
        vectors.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
        .filter(finite)
        .select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks"))
        .distinct(),
        "vectors",
    )
    # Of equal vectors, k + 1 rows are enough: one of them may be the query itself.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    data = rows.select("id", "vector").withColumn("copy", first).filter(F.col("copy") <= k + 1).drop("copy")
    asked = stored(rows.filter("asks").select("vector").distinct().withColumn("number", F.monotonically_increasing_id()), "queries")
    size, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    queries = asked.count()
    if not queries or not width:
        return spark.createDataFrame([], names)

    key = F.xxhash64("id")
    sample = low_hashes(rows.select("vector", "id"), key, PIVOTS).orderBy(key, "id").limit(PIVOTS).collect()
    pivots = np.unique([np.pad(r["vector"], (0, width - len(r["vector"]))) for r in sample], axis=0)
    near = _nearest_pivot(width, pivots)
    # Summaries: the members nearest to each pivot, and how far queries lie from theirs.
    by_gap = F.row_number().over(Window.partitionBy("at.cell").orderBy("at.apart"))
    known = data.select(near("vector").alias("at")).withColumn("place", by_gap).filter(F.col("place") <= k + 1).select("at.*").collect()
    groups = max(1, min(len(pivots), -(-queries // GROUP)))
    centres = pivots[np.linspace(0, len(pivots) - 1, groups).astype(int)]
    dealt = asked.withColumn("at", _nearest_pivot(width, centres)("vector")).select("number", "vector", F.col("at.cell").alias("group"), "at.apart")
    radius = np.zeros(groups)
    for row in dealt.groupBy("group").agg(F.max("apart").alias("radius")).collect():
        radius[row["group"]] = row["radius"]
    cells, apart = np.array([r["cell"] for r in known]), np.array([r["apart"] for r in known])
    reach = np.linalg.norm(pivots[cells], axis=1) + apart
    lower = centres @ pivots[cells].T - np.linalg.norm(centres, axis=1)[:, None] * apart[None, :] - radius[:, None] * reach[None, :]
    bound = -np.sort(-lower, axis=1)[:, k] if lower.shape[1] > k else np.full(groups, -np.inf)
    bound = bound - 1e-9 * (1 + np.abs(np.where(np.isfinite(bound), bound, 0)))

    slices = max(1, -(-size // SLICE))
    given = data.withColumn("group", F.explode(_reaching(width, centres, radius, bound)("vector"))).withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")
    )
    blocks = max(1, -(-queries // (groups * GROUP)))  # a crowded group is split
    given = given.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = dealt.withColumn("block", F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    )
    keys = ["group", "block", "slice"]
    found = (
        sent.select(*keys, "number", "vector")
        .groupBy(*keys)
        .cogroup(given.select(*keys, "id", "vector").groupBy(*keys))
        .applyInArrow(_solve(width, k + 1), "number long, vec_id long, score long")
    )
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("number").orderBy(*order))).filter(F.col("place") <= k + 1)
    own = rows.filter("asks").select(F.col("id").alias("query_id"), "vector").join(asked, "vector").select("query_id", "number")
    ranked = own.join(best.drop("place"), "number").filter("query_id <> vec_id")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias(id_column), "score")
