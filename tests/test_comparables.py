"""Similar patents against a comparison of all pairs of publications."""

from __future__ import annotations

import random

import pytest

from claimlens.operators.comparables import similar_patents


@pytest.mark.parametrize("common", [0, 3, 12, 10_000])
def test_every_bound_for_common_art_gives_the_same_neighbours(spark, common):
    """Made-up publications: some prior art is cited by most, and applications have several."""
    rng = random.Random(5)
    appln = {i: rng.choice([1, 1, 1, rng.randrange(2, 70)]) for i in range(1, 151)}
    cites = {i: set(rng.sample(range(900, 906), rng.randrange(0, 4))) | set(rng.sample(range(1000, 1060), rng.randrange(0, 3))) for i in appln}
    cohort = [i for i in appln if i % 4 == 0]
    want = []
    for i in cohort:
        near = [(-len(cites[i] & cites[j]) / len(cites[i] | cites[j]), j) for j in appln if appln[j] != appln[i] and cites[i] & cites[j]]
        want += [(i, rank, j, len(cites[i] & cites[j]), -s) for rank, (s, j) in enumerate(sorted(near)[:3], 1)]
    rows = [(i, c) for i, cited in cites.items() for c in (*cited, *cited, 0)] + [(999_999, 900)]
    publications = spark.createDataFrame(list(appln.items()), "pat_publn_id long, appln_id long")
    citations = spark.createDataFrame(rows, "pat_publn_id long, cited_pat_publn_id long")
    got = similar_patents(publications.filter("pat_publn_id % 4 = 0"), publications, citations, keep=3, common=common)
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows(spark):
    publications = spark.createDataFrame([], "pat_publn_id long, appln_id long")
    citations = spark.createDataFrame([], "pat_publn_id long, cited_pat_publn_id long")
    assert similar_patents(publications, publications, citations).count() == 0
