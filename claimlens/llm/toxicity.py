"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon maps each word to a symbol: insult, threat, target, negation, reported speech or
other. Three small transducers read the symbols of a clause: one marks what a negation covers,
one what is only reported, one finds insults and threats and whether they have a target. They
are composed once into a single machine, and each matched clause gets a weight from the word
that matched and from the path taken. A text's score combines its clauses.

Insulting words and stems are learned from labelled texts, with a short list to start from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.stored import stored
from claimlens.llm.textwords import row_slices, text_bytes

#: Symbols of the grammar. ``CLEAR`` follows the last word of a clause.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, CLEAR = range(7)

#: Words that start the lexicon, whatever the labels say about others.
INSULTS = "idiot moron stupid scum trash loser pathetic worthless disgusting clown imbecile vermin filth"
THREATS = "kill murder shoot stab strangle slaughter hurt destroy"
TARGETS = "you your yours u ur he she they them him her this these those du ihr sie dich tu vous toi usted ustedes"
NEGATIONS = "not no never nor without isn't aren't don't won't nicht kein keine nie ne pas jamais nunca jamás ni"
REPORTS = "said says wrote writes called quoted alleged allegedly reportedly sagte schrieb dit écrit dijo escribió"

#: A listed insult that no label speaks about.
UNSEEN_WEIGHT = 0.6
#: Share of a head's weight that stays under a negation, in reported speech, without a target.
NEGATED, REPORTED, UNTARGETED = 0.3, 0.6, 0.9
#: Weight of a threat that names nobody, and of the target that follows one.
IDLE_THREAT, AIMED_THREAT = 0.02, 0.8
#: Symbols whose weight a negation or a report lowers.
MATCHING = (INSULT, THREAT, TARGET)
#: Words after a negation that it still covers.
SCOPE = 3
EDGES = ".,;:!?\"'()[]{}«»“”‘’…-*#"
CLAUSE_ENDS = ".;:!?"

#: Learned stems: shortest length, labelled toxic texts with the stem, share of them among all.
STEM, SUPPORT, PURITY, MAX_STEMS = 4, 3, 0.9, 5000
#: Different words before a learned stem, per toxic text that has it.
VARIED = 0.5

Machine = dict[tuple[object, int], tuple[object, int, float]]


def negation_machine() -> Machine:
    """Lower the weight of matches within ``SCOPE`` words after a negation."""
    out: Machine = {}
    for left in range(SCOPE + 1):
        for symbol in range(7):
            after = SCOPE if symbol == NEGATION else 0 if symbol == CLEAR else max(0, left - 1)
            out[left, symbol] = (after, symbol, NEGATED if left and symbol in MATCHING else 1.0)
    return out


def report_machine() -> Machine:
    """Lower the weight of matches that a clause only reports."""
    return {
        (seen, symbol): (symbol != CLEAR and (seen or symbol == REPORT), symbol, REPORTED if seen and symbol in MATCHING else 1.0)
        for seen in (False, True)
        for symbol in range(7)
    }


def match_machine() -> Machine:
    """Weigh insults by whether the clause has named a target, threats by whether one follows."""
    out: Machine = {}
    for state in ("", "aimed", "threatened"):
        for symbol in range(7):
            after, weight = state, 0.0
            if symbol == CLEAR:
                after = ""
            elif symbol == INSULT:
                weight = UNTARGETED if state == "" else 1.0
            elif symbol == THREAT:
                after, weight = "threatened", IDLE_THREAT
            elif symbol == TARGET:
                after, weight = "aimed", AIMED_THREAT if state == "threatened" else 0.0
            out[state, symbol] = (after, symbol, weight)
    return out


def compose(first: Machine, second: Machine) -> Machine:
    """Feed what ``first`` writes to ``second``; weights multiply."""
    out: Machine = {}
    for (state, symbol), (after, written, weight) in first.items():
        for (inner, read), (inner_after, final, inner_weight) in second.items():
            if read == written:
                out[(state, inner), symbol] = ((after, inner_after), final, weight * inner_weight)
    return out


GRAMMAR = compose(compose(negation_machine(), report_machine()), match_machine())
START = ((0, False), "")


def _plain(word: str) -> str:
    return word.strip(EDGES)


class Scorer:
    """Scores texts with a lexicon of weighted stems."""

    KNOWN = 150_000  # words remembered at most

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.lengths = sorted({len(s) for s in stems})
        self.words = {w: s for s, ws in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS)) for w in ws.split()}
        self.threats = set(THREATS.split())
        self.seen: set[str] = set()
        self.heads: dict[str, tuple[int, float]] = {}

    def head(self, word: str) -> tuple[int, float] | None:
        """Symbol and weight of an insult or a threat."""
        plain = _plain(word)
        if plain in self.threats:
            return THREAT, 1.0
        weights = [self.stems[plain[:n]] for n in self.lengths if n <= len(plain) and plain[:n] in self.stems]
        return (INSULT, max(weights)) if weights else None

    def clauses(self, text: str | None) -> list[float]:
        """Weights of the clauses that match the grammar."""
        words = (text or "").lower().split()
        distinct = set(words)
        fresh = distinct - self.seen
        if len(self.seen) > self.KNOWN:
            self.seen, fresh = set(), distinct
        for word in fresh:
            if found := self.head(word):
                self.heads[word] = found
        self.seen |= fresh
        if not self.heads.keys() & distinct:
            return []
        out, state, clear = [], START, 1.0
        for word in words:
            symbol, weight = self.heads.get(word) or (self.words.get(_plain(word), OTHER), 1.0)
            state, _, path = GRAMMAR[state, symbol]
            clear *= 1 - weight * path
            if word[-1] in CLAUSE_ENDS:
                state = GRAMMAR[state, CLEAR][0]
                if clear < 1:
                    out.append(1 - clear)
                clear = 1.0
        return [*out, 1 - clear] if clear < 1 else out

    def score(self, text: str | None) -> float:
        """Between 0 and 1; 0 for a text in which nothing matches."""
        return float(1 - np.prod([1 - w for w in self.clauses(text)]))


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts each word beginning occurs."""
    bad, all_texts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = {_plain(w) for w in text.lower().split()}
            stems = {w[:n] for w in words for n in range(STEM, min(len(w), 12) + 1)}
            all_texts.update(stems)
            if label:
                bad.update(stems)
    stems = [s for s in all_texts if bad[s] or all_texts[s] > 1]
    yield pd.DataFrame({"stem": pd.Series(stems, dtype=object), "toxic": [bad[s] for s in stems], "texts": [all_texts[s] for s in stems]})


def _contexts(stems: list[str]):
    """Each stem with the words that stand before it in toxic texts."""
    wanted, lengths = set(stems), sorted({len(s) for s in stems})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = set()
        for batch in batches:
            for text in batch["text"]:
                before = ""
                for word in map(_plain, text.lower().split()):
                    found |= {(word[:n], before) for n in lengths if word[:n] in wanted}
                    before = word
        yield pd.DataFrame(sorted(found), columns=["stem", "before"], dtype=object)

    return run


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Weighted stems from (text, label) rows; label 1 marks toxic texts.

    A stem is learned if enough toxic texts and hardly any others have it, and if it stands in
    varied company: a word that only copies of one toxic text share does not. Of stems that say
    the same, the longest counts. At most ``MAX_STEMS`` are considered.
    """
    sample = stored(sample, "toxicity-sample")
    counted = sample.mapInPandas(_count_stems, "stem string, toxic long, texts long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    listed = INSULTS.split()
    clean = (F.col("toxic") >= SUPPORT) & (F.col("toxic") >= PURITY * F.col("texts"))
    rows = {
        r["stem"]: r
        for r in counted.filter(clean | F.col("stem").isin(listed)).orderBy((~F.col("stem").isin(listed)), F.desc("toxic"), "stem").limit(MAX_STEMS).collect()
    }
    pairs = sample.filter("label = 1").mapInPandas(_contexts(list(rows)), "stem string, before string").distinct()
    varied = {r["stem"]: r["count"] for r in pairs.groupBy("stem").count().collect()}
    longer = Counter()
    for stem, row in rows.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], row["texts"])
    start = dict.fromkeys(listed, UNSEEN_WEIGHT) | {s: (rows[s]["toxic"] + 1) / (rows[s]["texts"] + 2) for s in listed if s in rows}
    return start | {
        s: (r["toxic"] + 0.5) / (r["texts"] + 1)
        for s, r in rows.items()
        if r["toxic"] >= PURITY * r["texts"] and longer[s] < 0.95 * r["texts"] and varied.get(s, 0) >= max(SUPPORT, VARIED * r["toxic"])
    }


def _scores(scorer: Scorer, texts: pa.Array) -> pa.Array:
    """The score of each text. Only a slice of the texts is held as Python strings at a time."""
    _, offsets = text_bytes(texts)
    found = [scorer.score(text) for a, b in row_slices(offsets) for text in texts.slice(a, b - a).to_pylist()]
    return pa.array(found, pa.float64())


def toxicity(text: Column, stems: dict[str, float]) -> Column:
    """The score of a text column; null and empty texts get 0."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(stems)
        for batch in batches:
            yield _scores(scorer, batch)

    return score(text)
