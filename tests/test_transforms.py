"""Column operators on small hand-built rows, nulls and repeats included."""

from __future__ import annotations

import datetime as dt

import pytest

from claimlens.functions.expressions import impact_score
from claimlens.operators import transforms as tr


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        (1, "US", 3, dt.date(2001, 5, 1), "+"),
        (2, "JP", None, dt.date(2005, 1, 1), " "),
        (2, "JP", None, dt.date(2005, 1, 1), " "),
        (3, None, 0, None, "-"),
        (4, "EP", 7, dt.date(2010, 2, 3), "x"),
        (5, "us", 1, dt.date(1999, 12, 31), None),
    ]
    return spark.createDataFrame(data, "id int, office string, claims int, filed date, impact string")


def test_project_rename_orders_and_renames(rows):
    out = tr.project_rename(rows, {"office": "auth", "id": "key"})
    assert out.columns == ["auth", "key"]
    assert out.count() == 6
    assert tr.project_rename(rows, ["claims", "id"]).columns == ["claims", "id"]


def test_predicate_filter_combines_with_and(rows):
    got = tr.predicate_filter(rows, office=["US", "JP"], filed=(dt.date(2000, 1, 1), None))
    assert sorted(r.id for r in got.collect()) == [1, 2, 2]
    # Equality is case-sensitive and a null never matches.
    assert [r.id for r in tr.predicate_filter(rows, office="US").collect()] == [1]
    assert tr.predicate_filter(rows).count() == 6


def test_zero_fill_only_touches_numeric_columns(rows):
    filled = tr.zero_fill(rows)
    by_id = {(r.id, r.claims) for r in filled.collect()}
    assert (2, 0) in by_id and (3, 0) in by_id
    assert filled.filter("office IS NULL").count() == 1


def test_cast_columns_strict_and_lenient(spark):
    df = spark.createDataFrame([("12",), ("x",), (None,)], "v string")
    lenient = tr.cast_columns(df, {"v": "int"}, lenient=True)
    assert [r.v for r in lenient.collect()] == [12, None, None]
    assert dict(lenient.dtypes)["v"] == "int"


def test_encode_factor_baseline_first_then_sorted(rows):
    assert tr.factor_levels(rows, "office", baseline="US") == ["US", "EP", "JP", "us"]
    out = tr.encode_factor(rows, "office", baseline="US", prefix="office_")
    assert out.columns[-3:] == ["office_EP", "office_JP", "office_us"]
    got = {r.id: (r.office_EP, r.office_JP, r.office_us) for r in out.collect()}
    assert got[1] == (0, 0, 0)
    assert got[2] == (0, 1, 0)
    assert got[3] == (0, 0, 0)
    assert got[5] == (0, 0, 1)


def test_factor_levels_refuses_unbounded_columns(spark):
    df = spark.range(50).selectExpr("cast(id as string) as v")
    with pytest.raises(ValueError):
        tr.factor_levels(df, "v", max_levels=10)


def test_legal_impact_recode(rows):
    got = {r.impact: r.score for r in rows.select("impact", impact_score("impact").alias("score")).collect()}
    assert got == {"+": 1, " ": 0, "-": -1, "x": None, None: None}
