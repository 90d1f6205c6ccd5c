"""Keep or reject texts by quality rules, cheapest useful rule first.

``measures`` counts what most rules need, once per text. ``cascade`` estimates
on a sample how long each rule takes and how many texts it rejects, and orders
the rules by rejections per second. A text then meets one rule after another
until one rejects it, so costly rules see few texts. The order changes the
time only: a text is kept if no rule rejects it.

Everything is a DataFrame expression; texts never leave the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
PHRASE_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SAMPLE_ROWS = 2_000


def measures(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and the counts of every row; a null text counts as empty.

    n_words: runs of characters other than white space. word_chars: code
    points in them. n_symbols: characters of ``SYMBOLS``. n_lines: lines with
    a word. n_dup_lines: those equal to an earlier one. n_repeat_words: words
    in phrases of five words that the text has twice or more.
    """
    # Each step is its own projection, so that Spark computes each array once.
    counted = (
        documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(f"([^{SPACE}]+)"), F.lit(1)))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
        .withColumn("phrases", _phrases(F.col("words")))
    )
    return counted.select(
        F.col("id").alias(key),
        F.col("text").alias(text),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("phrases")) == F.size("phrases"), F.lit(0))
        .otherwise(_words_in_repeats(F.col("phrases")))
        .cast("long")
        .alias("n_repeat_words"),
    )


def _phrases(words: Column) -> Column:
    """A 64-bit hash of the phrase that starts at each word."""
    starts = F.sequence(F.lit(1), F.size(words) - (PHRASE_WORDS - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, PHRASE_WORDS)))
    return F.when(F.size(words) >= PHRASE_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))


def _words_in_repeats(phrases: Column) -> Column:
    """How many words lie in phrases that occur more than once."""
    placed = F.sort_array(F.transform(phrases, lambda phrase, at: F.struct(phrase.alias("phrase"), at.alias("at"))))

    def repeated(placed: Column) -> Column:
        # Equal phrases are neighbours now.
        same = lambda a, b: F.get(placed, a)["phrase"].eqNullSafe(F.get(placed, b)["phrase"])
        found = F.filter(placed, lambda _, i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-PHRASE_WORDS).alias("last"), F.lit(0).alias("words"))
        add = lambda so_far, at: F.struct(
            at.alias("last"), (so_far["words"] + F.least(F.lit(PHRASE_WORDS), at - so_far["last"])).alias("words")
        )
        return F.aggregate(starts, first, add, lambda so_far: so_far["words"])

    # A one-element array holds the sorted phrases, so that they are sorted once.
    return F.get(F.transform(F.array(placed), lambda x: covered(repeated(x))), F.lit(0))


def base_fails() -> Column:
    """Texts of too few words, or of phrases said again and again."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def usual_rules(text: str = "text") -> dict[str, Column]:
    """What makes a text that has the columns of ``measures`` unfit for training."""
    words = F.col("n_words")
    return {
        "word length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words),
        "symbols": F.col("n_symbols") > 0.2 * words,
        "repeated lines": F.col("n_dup_lines") > 0.5 * F.col("n_lines"),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.4 * F.col("word_chars"),
        "exclamations": F.regexp_count(text, F.lit("[!?]")) > 0.3 * words,
        "few letters": F.regexp_count(text, F.lit(r"\p{L}")) < 0.4 * F.col("word_chars"),
        "ellipses": F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)[\x20\x09\r]*$")) > 0.5 * F.col("n_lines"),
    }


def cascade(
    documents: DataFrame, rules: Mapping[str, Column], key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[str]:
    """The names of ``rules``, those that reject most texts per second first.

    Times and rejections come from about ``sample_rows`` of the documents.
    """
    share = min(1.0, sample_rows / max(documents.count(), 1))
    sample = measures(documents.sample(share, seed=17), key, text).persist()
    try:
        sample.count()
        gains = {}
        for name, fails in rules.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(fails)).first()[0]
            gains[name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gains[name])


def judge(measured: DataFrame, rules: Mapping[str, Column], order: Sequence[str]) -> DataFrame:
    """Add ``base_failed`` and ``kept``; each rule sees only what those before it let pass.

    A rule that gives null, as for a text without lines, doesn't reject.
    """
    base = base_fails()
    verdict = F.when(base, False)
    for name in order:
        verdict = verdict.when(rules[name], False)
    return measured.withColumns({"base_failed": base, "kept": verdict.otherwise(True)})
