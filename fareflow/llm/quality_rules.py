"""Quality rules: a table of thresholds compiled into one projection.

Measures are column expressions over the whole text; a :class:`Rule` bounds
the ratio of two measures. ``apply_rules`` turns the table into plain Spark
expressions, so a document is judged in one pass without user functions and
without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import WORD_CLASS, words_of

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]+"
UPPER_CASE = r"\p{Lu}+"
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_upper_chars",
    "n_latin_words",
]

# Frequent function words of English, German, French and Spanish, then of further languages in Latin letters.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "by",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "nicht", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "pour", "dans", "qui",
    "el", "los", "las", "y", "a", "una", "por", "con", "para", "del", "se", "no",
    "di", "che", "e", "il", "è", "per", "non", "sono", "della", "gli",
    "o", "os", "as", "do", "da", "em", "um", "uma", "não", "com",
    "het", "een", "van", "dat", "niet", "op", "te", "zijn",
    "i", "w", "na", "się", "nie", "z", "jest", "że", "je", "v", "si", "sa",
    "och", "att", "det", "som", "på", "är", "og", "at", "er", "til", "ja", "ei", "että",
    "az", "és", "hogy", "nem", "și", "în", "cu", "este", "ve", "bir", "bu", "için",
    "yang", "dan", "untuk", "và", "là", "của", "có",
]


@dataclass(frozen=True)
class Rule:
    """Bounds for ``measure / per``; a rule does not apply where ``per`` is 0."""

    name: str
    measure: str
    per: str
    at_least: float | None = None
    at_most: float | None = None

    def passes(self) -> Column:
        value = F.col(self.measure) / F.nullif(F.col(self.per), F.lit(0))
        ok = F.lit(True)
        if self.at_least is not None:
            ok = ok & (value >= self.at_least)
        if self.at_most is not None:
            ok = ok & (value <= self.at_most)
        return F.coalesce(ok, F.lit(True))


RULES = [
    Rule("word_length", "word_chars", "n_words", at_least=2.0, at_most=12.0),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", "n_latin_words", at_least=0.02),
    Rule("upper_case", "n_upper_chars", "word_chars", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures the rules use to every row of ``docs``.

    Adds n_words, word_chars, n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier one), n_repeat_words (words inside
    8-word windows that occur twice or more), n_stop_words (in any case),
    n_upper_chars and n_latin_words (n_words if most characters of the words are
    A to Z in any case, else 0: other scripts have no stop words here).
    Null and empty texts measure 0 throughout. Windows are compared by 64-bit
    hashes of their words' hashes.
    """
    # The input row travels as one column, so its names can't clash with those used here.
    df = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    t = F.coalesce(F.col("_text"), F.lit(""))
    df = df.withColumn("_words", words_of(F.col("_text")))
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    df = df.withColumn("_w1", F.transform("_words", lambda w: F.xxhash64(w)))
    # Hashes of 2, 4 and then 8 neighbouring words, each from two of the step before.
    df = df.withColumn("_w2", _paired("_w1", 1)).withColumn("_w4", _paired("_w2", 2))
    df = df.withColumn(
        "_windows", F.slice(_paired("_w4", 4), F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))
    )
    # Only texts with a repeated window pay for sorting their windows.
    placed = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
    )
    df = df.withColumn("_placed", placed)

    def repeats(x: Column, k: Column) -> Column:
        before = F.coalesce(F.get("_placed", k - 1)["w"] == x["w"], F.lit(False))
        return before | F.coalesce(F.get("_placed", k + 1)["w"] == x["w"], F.lit(False))

    starts = F.array_sort(F.transform(F.filter("_placed", repeats), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total")),
        lambda a: a["total"],
    )
    df = df.withColumn("_lines", F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD_CLASS)))
    measures = F.struct(
        "n_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        (F.length(t) - F.length(F.regexp_replace(t, UPPER_CASE, ""))).cast("long").alias("n_upper_chars"),
        F.when(2 * F.length(F.regexp_replace(t, "[^A-Za-z]+", "")) > F.length(F.array_join("_words", "")), F.col("n_words"))
        .otherwise(F.lit(0)).cast("long").alias("n_latin_words"),
    )
    # inline() keeps later filters on the measures above this point; pushed
    # below it, they would compute every measure again.
    return df.select("_row.*", F.inline(F.array(measures)))


def _paired(column: str, step: int) -> Column:
    """Hashes of each element with the one ``step`` places on (null past the end)."""
    shifted = F.slice(column, step + 1, F.greatest(F.size(column) - step, F.lit(0)))
    return F.zip_with(column, shifted, lambda a, b: F.xxhash64(a, b))


def judge(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Measure every text and add base_failed and kept.

    ``base_failed`` marks texts of under 20 words or with over 30 percent of
    their words in repeated windows; ``kept`` marks the rest where every rule
    passes. Null and empty texts fail. Rows are neither added nor dropped, so
    repeated rows are judged alike. Input columns named like a result are
    replaced by it.
    """
    measured = measure(docs.drop(*MEASURES, "base_failed", "kept"), text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    passes = F.lit(True)
    for rule in rules:
        passes = passes & rule.passes()
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passes)
