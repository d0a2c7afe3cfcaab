"""Quality rules for documents: measures and a threshold table in one projection.

All measures are built-in Spark expressions over the whole text, so a plan
holds no user function and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent short words of prose in these languages; texts in others are not judged by them.
STOP_WORD_LANGUAGES = ["en", "de", "fr", "es"]
STOP_WORDS = [
    "the", "and", "of", "to", "in", "is", "that", "with", "for", "on",
    "der", "die", "das", "und", "ist", "nicht", "von", "mit", "zu", "den",
    "le", "la", "les", "et", "des", "une", "est", "que", "pour", "dans",
    "el", "los", "las", "y", "de", "en", "por", "con", "para", "no",
]

# (measure, least, most): a document is kept if every measure lies within its bounds.
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("n_words", 50, None),
    ("mean_word_chars", 2, 12),
    ("symbols_per_word", None, 0.1),
    ("n_stop_words", 2, None),
    ("duplicate_line_share", None, 0.3),
    ("bullet_line_share", None, 0.9),
    ("ellipsis_line_share", None, 0.3),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text has twice or more.

    Runs are compared by a 64-bit hash of their words.
    """
    def later(starts: Column, by: int) -> Column:
        return F.transform(starts, lambda at: at + by)

    def covered(starts: Column) -> Column:
        return F.size(F.array_union(F.array_union(starts, later(starts, 1)), later(starts, 2)))

    def repeats(runs: Column) -> Column:  # sorted by hash, so equal ones are neighbours
        again = F.filter(runs, lambda run, i: (run["hash"] == F.get(runs, i + 1)["hash"])
                         | (run["hash"] == F.get(runs, i - 1)["hash"]))
        return _let(again["at"], covered)

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.sort_array(F.transform(starts, lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))))

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(_let(_let(words, hashed), repeats))


def measures(text: Column) -> Column:
    """All measures of a text as a struct; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        stop_words = F.array(*map(F.lit, STOP_WORDS))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeated_words(words).cast("long").alias("n_repeat_words"),
                        F.size(F.array_intersect(words, stop_words)).cast("long").alias("n_stop_words"))

    def of_lines(lines: Column) -> Column:
        count = lambda pattern: F.size(F.filter(lines, lambda x: x.rlike(pattern)))
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
                        .alias("n_dup_lines"),
                        count(r"^[\x20\x09-\x0D]*[-*•]").alias("bullets"),
                        count(r"(\.\.\.|…)[\x20\x09-\x0D]*$").alias("ellipses"))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD))
    return F.struct(
        _let(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"))


def judge_quality(documents: DataFrame, thresholds: list[tuple[str, float | None, float | None]]
                  = THRESHOLDS) -> DataFrame:
    """Measure every document (doc_id, text, lang) and hold it against the threshold table.

    Words end at white space; lines without a word count nowhere. Returns one
    row per row: doc_id, n_words, word_chars (characters in words), n_symbols
    (any of SYMBOLS), n_dup_lines (equal to an earlier line), n_repeat_words
    (in a run of three words that returns), the measures that the table names,
    base_failed (under 50 words, or more than half of them repeated) and kept.
    A null or empty text has no words and fails. Bounds on n_stop_words hold only where
    ``lang`` (such as en or en-GB) is one of STOP_WORD_LANGUAGES; the column may be missing.
    """
    lang = F.lower(F.regexp_extract("lang", "^[A-Za-z]+", 0)) if "lang" in documents.columns else F.lit(None)
    has_stop_words = F.coalesce(lang.isin(STOP_WORD_LANGUAGES), F.lit(False))
    # the measures are read many times below, so Spark keeps them in a projection of their own
    found = documents.select("doc_id", has_stop_words.alias("has_stop_words"),
                             measures(F.col("text")).alias("m"))
    flat = found.select("doc_id", "has_stop_words", "m.words.*", "m.lines.*", "m.n_symbols")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    rated = flat.select(
        "doc_id", "has_stop_words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words",
        share(F.col("word_chars"), F.col("n_words")).alias("mean_word_chars"),
        share(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
        share(F.col("n_dup_lines"), F.col("n_lines")).alias("duplicate_line_share"),
        share(F.col("bullets"), F.col("n_lines")).alias("bullet_line_share"),
        share(F.col("ellipses"), F.col("n_lines")).alias("ellipsis_line_share"),
        ((F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50))
        .alias("base_failed"))
    within = ~F.col("base_failed")
    for name, least, most in thresholds:
        exempt = ~F.col("has_stop_words") if name == "n_stop_words" else F.lit(False)
        if least is not None:
            within &= exempt | (F.col(name) >= least)
        if most is not None:
            within &= exempt | (F.col(name) <= most)
    return rated.withColumn("kept", within).drop("has_stop_words")
