"""Clean texts line by line, then reject those that lose too much.

Each line is judged by itself.  It is removed if it lacks closing punctuation,
consists largely of signs, is a row of navigation links, or holds a boilerplate
phrase.  A text that is short, repeats itself, or loses more than
a given share of its words is rejected.  All rules are SQL expressions over one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.words import SPACE_CLASS

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]"
#: A line of prose ends with one of these.
_CLOSING = (".", "!", "?", "…", ":", ";", ",", ")", "]", '"', "'", "”", "’", "»", "。", "！", "？", "）")
#: Signs that separate the entries of menus and breadcrumbs.
_SEPARATORS = r"[|•·»›]"
#: Signs that are rare in prose, apart from single closing marks.
_NOISE = r"[#*$%&|<>{}\[\]\\^~=_+@!?•·»›]"
#: Phrases of page furniture, in lower case.
_BOILERPLATE = (
    "all rights reserved", "back to top", "click here", "cookie", "javascript", "log in to", "lorem ipsum",
    "powered by", "privacy policy", "read more", "share this", "sign up for", "skip to content", "subscribe to",
    "terms of service", "terms of use",
)


def _given(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE_CLASS + "+"), "")


def _words_in_repeats(words: Column, hashes: Column, ordered: Column) -> Column:
    """Number of words inside three-word windows that occur more than once.

    ``ordered`` has the window hashes with their positions in the low bits, sorted,
    so equal windows are neighbours; neighbours are compared word by word.
    """
    bits = F.length(F.bin(F.size(hashes)))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1

    def position(entry):
        return entry.bitwiseAND(mask).cast("int")

    def same(entry, other):
        equal = F.call_function("shiftright", entry.bitwiseXOR(other), bits) == 0
        return F.when(equal, F.slice(words, position(entry) + 1, 3) == F.slice(words, position(other) + 1, 3)) \
            .otherwise(False)

    found = F.filter(ordered, lambda entry, k: same(entry, F.get(ordered, k - 1)) | same(entry, F.get(ordered, k + 1)))
    return F.size(F.array_distinct(F.flatten(F.transform(found, lambda entry: _given(
        position(entry), lambda i: F.array(i, i + 1, i + 2))))))


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests)


def _has_boilerplate(text: Column) -> Column:
    return _given(F.lower(text), lambda low: _any([low.contains(phrase) for phrase in _BOILERPLATE]))


def _is_prose(line: Column) -> Column:
    """Closing punctuation, few signs, and no row of links."""
    closed = _given(F.rtrim(line, F.lit(" \t\r")), lambda trimmed: _any([trimmed.endswith(mark) for mark in _CLOSING]))
    few_signs = _given(F.regexp_count(line, F.lit(_NOISE)), lambda signs: (signs < 3) | (
        (signs <= 3 + F.length(line) / 20) & (F.regexp_count(line, F.lit(_SEPARATORS)) < 3)))
    return closed & few_signs


def judge_texts(docs: DataFrame, text_col: str = "text", min_words: int = 50,
                max_repeated_percent: int = 50, max_removed_percent: int = 50, result_col: str = "quality") -> DataFrame:
    """Add a struct ``result_col`` to every row.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text``, ``clean_words`` and ``kept``.
    ``clean_text`` has the lines that pass, blank lines included.  ``base_failed``
    marks texts with fewer than ``min_words`` words or too many repeated ones; these,
    and texts that lose more than ``max_removed_percent`` of their words, aren't kept.
    A null text counts as empty and isn't kept.  Repeated rows are judged alike.  An
    existing column of the struct's name is replaced, and an empty table gives an empty result.
    """
    def filled(line):
        return line.rlike(_WORD_CHARACTER)

    def clean(line):
        return ~filled(line) | (_is_prose(line) & ~(F.col("_furnished") & _has_boilerplate(line)))

    words, hashes, lines = F.col("_words"), F.col("_hashes"), F.col("_lines")
    no_hashes = F.array().cast("array<bigint>")
    # Each step is a projection of its own, so that its columns are computed once and
    # the array functions run as generated code.
    steps = docs.drop(result_col).withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).withColumns({
        "_words": _words(F.col("_text")),
        "_lines": F.split("_text", "\n"),
        # Few texts hold a boilerplate phrase; only theirs are searched line by line.
        "_furnished": _has_boilerplate(F.col("_text")),
    }).withColumns({
        "_hashes": F.when(F.size(words) > 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).otherwise(no_hashes),
        "_filled": F.filter(lines, filled),
        "_clean": F.array_join(F.filter(lines, clean), "\n"),
    }).withColumn(
        "_ordered", F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), no_hashes).otherwise(
            F.sort_array(F.transform(hashes, lambda h, i: F.call_function(
                "shiftleft", h, F.length(F.bin(F.size(hashes)))).bitwiseOR(i.cast("bigint")))))
    ).withColumns({
        "_n": F.size(words).cast("bigint"),
        "_repeated": F.when(F.size("_ordered") == 0, 0).otherwise(
            _words_in_repeats(words, hashes, F.col("_ordered"))).cast("bigint"),
        "_left": F.when(F.col("_clean") == F.col("_text"), F.size(words)).otherwise(
            F.size(_words(F.col("_clean")))).cast("bigint"),
    })
    n_words, left = F.col("_n"), F.col("_left")
    failed = (n_words < min_words) | (100 * F.col("_repeated") > max_repeated_percent * n_words)
    return steps.select(*[c for c in docs.columns if c != result_col], F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(_SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("bigint").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"), failed.alias("base_failed"),
        F.col("_clean").alias("clean_text"), left.alias("clean_words"),
        (~failed & (100 * (n_words - left) <= max_removed_percent * n_words)).alias("kept")).alias(result_col))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = judge_texts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_words")
    return judged.select("doc_id", *[f"quality.{f}" for f in fields])


def keep_clean_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rejected rows and reduce the others' texts to their clean lines.

    Null and empty texts are dropped, repeated rows are judged alike, all other columns
    stay as they are, and an empty table gives an empty result.
    """
    # A numbered projection keeps the optimizer from moving the test below it, which would
    # copy the nested rule expressions over and over.
    judged = judge_texts(docs, text_col, result_col="_verdict").withColumn("_row", F.monotonically_increasing_id())
    kept = judged.where(F.col("_verdict.kept") & (F.col("_row") >= 0))
    return kept.withColumn(text_col, F.col("_verdict.clean_text")).select(*docs.columns)
