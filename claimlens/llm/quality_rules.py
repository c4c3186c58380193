"""Line-first cleaning with DataFrame functions only.

Rules look at one line at a time: does it end like a sentence, is it a row of menu entries, is
it boilerplate, is it mostly symbols or shouting? Failing lines go. A document that loses too
much of its text that way, or that fails the plain document bounds, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.stored import unused_names

BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: A short line fails if it has one of these, as whole words: phrases of legal notes, banners and
#: page furniture in English, French, German and Spanish.
BOILERPLATE = (
    r"(?iu)(?<![\p{L}\p{N}])(?:"
    r"all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|(?:uses?|accept(?: all)?) cookies|"
    r"enable javascript|click here|sign up|log in|subscribe (?:to|now)|our newsletter|licensed under|copyright (?:©|\(c\)|\d{4})|"
    r"lorem ipsum|read more|share this|"
    r"tous droits réservés|politique de confidentialité|conditions d['’]utilisation|cliquez ici|inscrivez-vous|se connecter|lire la suite|"
    r"alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|hier klicken|jetzt anmelden|weiterlesen|"
    r"todos los derechos reservados|política de privacidad|términos de uso|haga clic aquí|iniciar sesión|leer más"
    r")(?![\p{L}\p{N}])"
)
#: A longer line is prose that mentions such a phrase.
BOILERPLATE_CHARS = 120
#: Separators of menu entries, with blanks around them.
NAVIGATION = r"(^|\s)[|>»•·](\s[^|>»•·]*\s[|>»•·])(\s|$)"
#: A mark that can end a sentence or a clause, with quotes or brackets after it.
SENTENCE_END = r"[.!?…。！？:;,][\"'”’»)\]]*\s*$"
#: Repeated exclamation marks or symbols at the end of several words.
NOISE = r"([!?#*$%&]{2,}\s+\S*){3}"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document that loses more than this share of its characters to line rules is rejected.
MAX_LOST_PERCENT = 50
#: An unfinished line this long still counts as prose.
PROSE_WORDS = 12


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` loops over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that the text has twice or more.

    Each window becomes one long, hash above position, so that sorting brings equal windows
    together without moving their words.
    """
    bits = F.length(F.bin(F.size(words)))

    def shift(name: str, value: Column) -> Column:
        return F.call_function(name, value, bits)

    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: shift("shiftleft", F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))).bitwiseOR(i.cast("long")),
    )

    def covered(ordered: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return shift("shiftright", x.bitwiseXOR(other)).eqNullSafe(F.lit(0).cast("long"))

        twice = F.filter(ordered, lambda x, j: same(x, F.get(ordered, j - 1)) | same(x, F.get(ordered, j + 1)))
        mask = shift("shiftleft", F.lit(1).cast("long")) - 1
        starts = F.transform(twice, lambda x: x.bitwiseAND(mask))
        return _with(starts, lambda s: F.size(F.array_union(F.array_union(s, F.transform(s, lambda x: x + 1)), F.transform(s, lambda x: x + 2))))

    return _with(F.sort_array(windows), covered).cast("long")


def failed_line(line: Column) -> Column:
    """Whether a line with words fails one of the line rules."""
    unfinished = ~line.rlike(SENTENCE_END) & (F.size(F.split(line, BLANKS + "+", PROSE_WORDS)) < PROSE_WORDS)
    return ((F.length(line) < BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)) | line.rlike(NAVIGATION) | line.rlike(NOISE) | unfinished


def clean_lines(
    documents: DataFrame, text_column: str = "text", max_lost_percent: int = MAX_LOST_PERCENT, min_words: int = MIN_WORDS
) -> DataFrame:
    """All columns of ``documents`` plus a struct ``quality``.

    A column of that name in ``documents`` gives way to it. Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_chars,
    base_failed, kept, and clean_text, the text without its failed lines. A null text counts as
    empty, has a null clean_text and fails. A line that says the same as an earlier one counts
    in n_dup_lines but stays.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def by_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        )

    def by_lines(x: Column) -> Column:
        return F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join(x, "")).cast("long").alias("line_chars"),
            F.array_join(F.filter(x, lambda line: ~failed_line(line)), "\n").alias("clean_text"),
        )

    w, x = unused_names(documents, "words", "lines")
    measured = documents.withColumns({w: _with(words, by_words), x: _with(lines, by_lines)})
    base_failed = (F.col(f"{w}.n_words") < min_words) | (
        100 * F.col(f"{w}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{w}.n_words")
    )
    lost = F.col(f"{x}.line_chars") - F.length(F.regexp_replace(f"{x}.clean_text", "\n", ""))
    quality = F.struct(
        f"{w}.n_words",
        f"{w}.word_chars",
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        f"{x}.n_dup_lines",
        f"{w}.n_repeat_words",
        lost.cast("long").alias("lost_chars"),
        base_failed.alias("base_failed"),
        (~base_failed & (100 * lost <= max_lost_percent * F.col(f"{x}.line_chars"))).alias("kept"),
        F.when(F.col(text_column).isNotNull(), F.col(f"{x}.clean_text")).alias("clean_text"),
    )
    return measured.select(*[F.col(f"`{c}`") for c in documents.columns if c.lower() != "quality"], quality.alias("quality"))
