"""Line-first cleaning: exact counts and the verdict."""

from __future__ import annotations

import re
from collections import Counter

from claimlens.llm.quality_rules import clean_lines


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_counts_and_verdict(spark):
    prose = "\n".join(" ".join(f"word{(i * 17 + k) ** 2}" for k in range(12)) + "." for i in range(9))
    menu = "\n".join(["Home | News | Sport | Weather | Contact | About us and more of this kind"] * 3 + [f"Item {i} | Price {i} | Buy {i}" for i in range(20)])
    texts = [None, "", "\n \n", "a b", "a b c", "a b c a b c", "to " * 60, prose, prose + "\n" + prose, menu, prose + "\nAll rights reserved.", "é　x\x0bü " * 30, " lead and trail " * 20]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, prose, None, None)]
    found = clean_lines(spark.createDataFrame(rows, "doc_id long, text string, _x string, n_words int")).collect()
    assert len(found) == len(rows)
    for row in found:
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == direct(row.text)
    kept = {r.doc_id for r in found if r.quality.kept}
    assert kept == {7, 10, None}
    assert next(r for r in found if r.doc_id == 10).quality.clean_text == prose


def test_phrases_fail_short_lines_of_their_own_only(spark):
    prose = [" ".join(f"word{(i * 13 + k) ** 2}" for k in range(14)) + "." for i in range(8)]
    stay = ["They made a design update in May.", "A catalog in every blog in town.", "She baked a cookie.", "A copyright is a right.", " ".join(f"other{k ** 3}" for k in range(40)) + " Click here for cookie settings."]
    fail = ["All rights reserved.", "Tous droits réservés.", "Alle Rechte vorbehalten.", "Todos los derechos reservados.", "This site uses cookies.", "Please log in."]
    rows = [(i, "\n".join([*prose, line])) for i, line in enumerate(stay + fail)] + [(100, " ".join(prose) + " A design update for our cookie policy.")]
    found = {r.doc_id: r.quality for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].lost_chars > 0 for i in range(len(stay + fail))] == [False] * len(stay) + [True] * len(fail)
    assert all(q.kept for q in found.values())


def test_columns_with_the_same_names_as_the_operators_own(spark):
    frame = spark.createDataFrame([(1, "a b.", 5, 6, 7)], "doc_id long, text string, quality int, words int, _lines int")
    row = clean_lines(frame).first()
    assert (row.words, row["_lines"], row.quality.n_words) == (6, 7, 2)


def test_empty_table(spark):
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
