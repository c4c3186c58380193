"""Technically close patents, found through the prior art that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.session import fresh_folder
from claimlens.sources.sinks import write_table

#: Prior art cited by more publications than this is compared by kinds of publications.
COMMON = 1000


def prior_art(citations: DataFrame) -> DataFrame:
    """Distinct (pat_publn_id, art): the patent publications that each publication cites."""
    return citations.filter(F.col("cited_pat_publn_id") != 0).select("pat_publn_id", F.col("cited_pat_publn_id").alias("art")).distinct()


def _closest(rows: DataFrame, group: list[str], keep: int) -> DataFrame:
    """The ``keep`` most similar publications of each group; the smaller id wins a tie."""
    order = Window.partitionBy(*group).orderBy(F.desc("similarity"), "pat_publn_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def _similarity(shared: Column, one: str, two: str) -> Column:
    return shared / (F.col(one) + F.col(two) - shared)


def _closest_by_common_art(sets: DataFrame, own: DataFrame, keep: int) -> DataFrame:
    """(patent, pat_publn_id, shared, similarity) as far as common prior art alone goes.

    Publications with the same common art and the same number of citations are of one kind: they
    are equally similar to any patent in this respect. So kinds are compared, not publications,
    and a kind of any size offers only its smallest ids. Twice ``keep`` ids, at most ``keep`` of
    them from one application, are enough to leave out the patent's own application.
    """
    kind = ["common", "size"]
    known = sets.filter(F.size("common") > 0)
    members = _closest(known.withColumn("similarity", F.lit(0)), [*kind, "appln_id"], keep)
    members = _closest(members, kind, 2 * keep).select(*kind, "pat_publn_id", "appln_id")
    listed = members.select(*kind).distinct()
    asked = own.filter(F.size("common") > 0).select(F.col("common").alias("own_common"), F.col("size").alias("own_size")).distinct()
    asking = ["own_common", "own_size"]
    met = (
        asked.withColumn("art", F.explode("own_common"))
        .join(listed.withColumn("art", F.explode("common")), "art")
        .groupBy(*asking, *kind)
        .agg(F.count("*").alias("shared"))
        .withColumn("similarity", _similarity(F.col("shared"), "own_size", "size"))
    )
    found = _closest(_closest(met.join(members, kind), [*asking, "appln_id"], keep), asking, 2 * keep)
    patents = own.select(F.col("pat_publn_id").alias("patent"), F.col("appln_id").alias("own_appln"), F.col("common").alias("own_common"), F.col("size").alias("own_size"))
    return found.join(patents, asking).filter("appln_id <> own_appln").select("patent", "pat_publn_id", "shared", "similarity")


def similar_patents(cohort: DataFrame, publications: DataFrame, citations: DataFrame, keep: int = 10, common: int = COMMON) -> DataFrame:
    """The ``keep`` publications of other applications closest to each cohort patent.

    Similarity is the prior art cited by both over that cited by either. Patents that share none
    with any other publication have no row. Less common prior art leads to the publications that
    cite it, and their full overlap is counted. Art cited by more than ``common`` publications
    would yield a pair for each of them; it is compared by kinds of publications instead. The
    result is the same for every ``common``.
    """
    folder = fresh_folder(cohort.sparkSession, "prior-art")
    cited = prior_art(citations)
    often = cited.groupBy("art").agg(F.count("*").alias("uses")).filter(F.col("uses") > common).select("art", F.lit(True).alias("often"))
    art = write_table(cited.join(publications.select("pat_publn_id", "appln_id"), "pat_publn_id").join(often, "art", "left"), f"{folder}/cited")
    per_publication = art.groupBy("pat_publn_id", "appln_id").agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list(F.when(F.col("often"), F.col("art")))).alias("common")
    )
    sets = write_table(per_publication, f"{folder}/sets")
    patents = cohort.select("pat_publn_id")
    own = sets.join(patents, "pat_publn_id", "left_semi")

    rare = art.filter("often is null").select("pat_publn_id", "art")
    asked = rare.join(patents, "pat_publn_id", "left_semi").withColumnRenamed("pat_publn_id", "patent")
    met = asked.join(rare, "art").groupBy("patent", "pat_publn_id").agg(F.count("*").alias("rare"))
    asking = own.select(F.col("pat_publn_id").alias("patent"), F.col("appln_id").alias("own_appln"), F.col("common").alias("own_common"), F.col("size").alias("own_size"))
    shared = F.col("rare") + F.size(F.array_intersect("own_common", "common"))
    by_rare_art = (
        met.join(asking, "patent")
        .join(sets, "pat_publn_id")
        .filter("appln_id <> own_appln")
        .select("patent", "pat_publn_id", shared.alias("shared"), _similarity(shared, "own_size", "size").alias("similarity"))
    )
    # A publication may be found both ways. Then the count over all of its prior art is the higher one.
    found = by_rare_art.union(_closest_by_common_art(sets, own, keep)).groupBy("patent", "pat_publn_id").agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    return _closest(found, ["patent"], keep).select(F.col("patent").alias("pat_publn_id"), "rank", F.col("pat_publn_id").alias("neighbour_id"), "shared", "similarity")
