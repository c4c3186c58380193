"""Near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

import random

from claimlens.llm import near_dedup
from claimlens.llm.components import connected_components
from claimlens.llm.near_dedup import drop_near_duplicates, near_duplicates


def direct(rows, similar):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = []
    for _, text in rows:
        words = (text or "").encode().translate(lower).split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = [i for i, _ in rows]
    changed = True
    links = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != least[b]
            least[a] = least[b] = low
    return sorted((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, least, strict=True))


def made_up_rows():
    """Made-up texts: chains of edited copies, exact copies, shared passages, tiny texts."""
    rng = random.Random(11)
    word = lambda: rng.choice(["Tree", "of", "io", "la"]) + str(rng.randint(0, 900))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(60):
        texts.append([word() for _ in range(rng.choice([3, 8, 12, 60, 200]))] + passage * rng.randint(0, 1))
    for _ in range(340):
        source = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4, 8])):
            source[rng.randrange(len(source))] = word()
        texts.append(source)
    base = [word() for _ in range(150)]
    for _ in range(300):  # one large group with near and far members
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    rng.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    return [*rows, (9001, None), (9002, ""), (9003, " \n"), (9004, "one"), (9005, "ONE"), (9006, rows[3][1].upper())]


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, class int, owner string").repartition(4)
    for similar in (80, 85):
        got = near_duplicates(frame, similar=similar).drop("mark").collect()
        assert sorted(map(tuple, got)) == direct(rows, similar)
    want = sorted(i for i, _, _, kept in direct(rows, 80) if kept)
    assert sorted(r.doc_id for r in drop_near_duplicates(frame).collect()) == want


def test_rare_links_in_a_crowd(spark):
    """Made-up versions of one text: all look alike, but few pairs are similar enough."""
    rng = random.Random(2)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    rows = []
    for i in range(400):
        version = list(base)
        for at in rng.sample(range(300), rng.choice([3, 4])):
            version[at] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(version)))
    want = direct(rows, 85)
    assert 50 < sum(kept for *_, kept in want) < 390
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), similar=85).drop("mark").collect()
    assert sorted(map(tuple, got)) == want


def test_links_between_texts_that_never_stand_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SLACK", -1.0)  # no estimate is ever high enough
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for similar in (80, 85):
        assert sorted(map(tuple, near_duplicates(frame, similar=similar).drop("mark").collect())) == direct(rows, similar)


def test_repeated_and_null_ids(spark):
    text = "a text that two rows have in common word for word"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, "some other text stands here alone today"), (3, None), (3, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(frame).collect()), key=repr)
    assert got == sorted([(1, 1, True), (1, 1, True), (2, 1, False), (None, 1, False), (None, None, True), (3, 3, True), (3, 3, True)], key=repr)
    assert sorted(((r.doc_id, r.text) for r in drop_near_duplicates(frame).collect()), key=repr) == sorted([rows[0], rows[4], rows[5]], key=repr)


def test_unrelated_texts_with_one_id_or_none_all_stay(spark):
    first, second = "one text about trees and the birds that live in them", "another text on ships that cross the northern sea"
    rows = [(None, first), (None, second), (None, second), (4, "a third text tells of bread and of salt"), (4, "the fourth text is about a long road home")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in drop_near_duplicates(frame).collect()]
    assert sorted(got, key=repr) == sorted([rows[0], rows[1], rows[3], rows[4]], key=repr)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 164)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 165)} | {i: 7 for i in range(7, 40)}
