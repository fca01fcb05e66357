"""Rule-based document quality: measures of a text, compared with a table of thresholds.

Every measure is a built-in column expression and the threshold table compiles into one projection,
so a corpus is judged in a single scan without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "be", "have", "are", "this", "from",
    "der", "die", "das", "und", "von", "den", "mit", "ist", "für", "im", "ein", "eine", "auf",
    "le", "la", "les", "de", "des", "et", "du", "un", "une", "pour", "que", "qui", "dans",
    "el", "los", "las", "del", "y", "en", "por", "con", "para", "se", "su", "al",
)


class Rule(NamedTuple):
    """A document breaks the rule when the measure lies outside [least, most]; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_chars", 2.0, 14.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.3),
    Rule("bullet_line_share", None, 0.9),
    Rule("ellipsis_line_share", None, 0.3),
    Rule("shouted_word_share", None, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` reads it."""
    return F.transform(F.array(value), body).getItem(0)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    places = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(r: Column) -> Column:
            same = F.filter(r, lambda x, k: (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"]))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            # A window covers three words, or as many as lie before the next repeated window.
            part = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
            return F.aggregate(part, F.lit(0), lambda a, x: a + x)

        many = let(let(ranked, repeated), total)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(many)

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, covered))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measure(docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """doc_id with the counts and ratios that rules may name; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*stop_words))).alias("stop_words"),
            F.size(F.filter(w, lambda x: (x == F.upper(x)) & (x != F.lower(x)) & (F.length(x) > 1))).alias("shouted"),
        )

    def line_counts(x: Column) -> Column:
        return F.struct(
            F.size(x).alias("lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(x, lambda y: y.rlike(r"^\s*[-*•]\s"))).alias("bullets"),
            F.size(F.filter(x, lambda y: y.rlike(r"(\.\.\.|…)\s*$"))).alias("ellipses"),
        )

    counted = docs.select(
        "doc_id",
        let(words, counts).alias("w"),
        let(lines, line_counts).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    return counted.select(
        "doc_id",
        "w.n_words",
        "w.word_chars",
        "n_symbols",
        "l.n_dup_lines",
        "w.n_repeat_words",
        _share(F.col("w.word_chars"), F.col("w.n_words")).alias("mean_word_chars"),
        _share(F.col("n_symbols"), F.col("w.n_words")).alias("symbols_per_word"),
        _share(F.col("w.stop_words"), F.col("w.n_words")).alias("stop_word_share"),
        _share(F.col("w.shouted"), F.col("w.n_words")).alias("shouted_word_share"),
        _share(F.col("l.n_dup_lines"), F.col("l.lines")).alias("duplicate_line_share"),
        _share(F.col("l.bullets"), F.col("l.lines")).alias("bullet_line_share"),
        _share(F.col("l.ellipses"), F.col("l.lines")).alias("ellipsis_line_share"),
    )


def _broken(rule: Rule) -> Column:
    value = F.col(rule.measure)
    low = F.lit(False) if rule.least is None else value < rule.least
    high = F.lit(False) if rule.most is None else value > rule.most
    return F.when(low | high, F.lit(rule.measure))


def quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` marks texts of under 50 words, or with more than half of the words in repeated
    three-word windows; they are never kept. Other documents are kept unless they break a rule. Null
    and empty texts have zero counts and fail. Repeated rows are judged one by one, an empty table
    gives an empty result, and columns other than doc_id and text are not read. Windows are compared
    by 64-bit hash within one text.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measure(docs)
        .withColumn("base_failed", failed)
        .withColumn("broken_rules", F.array_compact(F.array(*[_broken(r) for r in rules])))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
