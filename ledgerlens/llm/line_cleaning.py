"""Cleaning documents line by line, and rejecting those that lose too much.

Every line is judged on its own by three rules: *punctuation* (symbols and repeated
marks nearly as frequent as words), *navigation* (short items between separators)
and *boilerplate* (a short line with a licence, copyright or site notice).  Failing
lines are removed; a document that loses more than a set share of its words is
rejected.  Everything is one projection over the scan: no shuffle, no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import read_table

BLANKS = "\t\n\x0b\f\r "
SYMBOLS = r"[#*$%&|<>]"

# Symbols and doubled marks that prose uses rarely.
NOISE = r"[#*$%&<>=_~^{}\\]|[!?]{2,}"

# What separates the items of menus, breadcrumbs and link lists.
SEPARATORS = r"[|»«›‹•·→]"

# Notices that sites add to a text, as they appear in a line of their own.
NOTICES = (
    "all rights reserved",
    "licensed under",
    "released under",
    "copyright",
    "©",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie",
    "subscribe to",
    "sign up for",
    "click here",
    "powered by",
)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Array of the words between blanks."""
    for blank in BLANKS[:-1]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(words: Column) -> Column:
    """Words inside a run of three words that the array holds more than once.

    Runs are compared by 64-bit hashes within one text.  Only runs whose hash occurs
    again are placed, so a text without repetition costs one look at each word.
    """

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(ordered: Column) -> Column:
            same = lambda x, at: F.coalesce(F.get(ordered, at)["h"] == x["h"], F.lit(False))
            return F.filter(ordered, lambda x, at: same(x, at - 1) | same(x, at + 1))

        inside = F.transform(_bind(placed, twins), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
            F.size(F.array_distinct(F.flatten(inside)))
        )

    def runs(w: Column) -> Column:
        every = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(every, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))

    return _bind(words, lambda w: _bind(runs(w), covered)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return _bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def line_fails(line: Column, noise: float, separators: float, notice_words: int) -> Column:
    """Whether a line breaks the punctuation, the navigation or the boilerplate rule."""
    words = F.size(words_of(line))
    marked = line.rlike(f"{NOISE}|{SEPARATORS}") & (
        (F.regexp_count(line, F.lit(NOISE)) > words * noise)
        | (F.regexp_count(line, F.lit(SEPARATORS)) > words * separators)
    )
    notice = _bind(F.lower(line), lambda low: reduce(or_, [low.contains(n) for n in NOTICES]))
    return marked | (notice & (words <= notice_words))


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    noise: float = 0.5,
    separators: float = 0.25,
    notice_words: int = 30,
    most_lost: float = 0.5,
) -> DataFrame:
    """Add ``clean_text``, the lines that pass, ``lost_words`` and the verdict ``kept``.

    A line fails with more than ``noise`` symbols or more than ``separators``
    separators per word, or as a notice of up to ``notice_words`` words.  A document
    is kept if it loses no more than the share ``most_lost`` of its words.  A null text
    stays null and, like an empty one, loses nothing.  Every row is judged by
    itself, repeated ones too.  Existing columns with these names are replaced.
    """
    judged = F.transform(
        F.split(F.col(text), "\n"),
        lambda line: F.struct(line.alias("line"), line_fails(line, noise, separators, notice_words).alias("fails")),
    )

    def verdict(lines: Column) -> Column:
        left, lost = (
            F.array_join(F.transform(F.filter(lines, rule), lambda x: x["line"]), "\n")
            for rule in (lambda x: ~x["fails"], lambda x: x["fails"])
        )
        return F.struct(left.alias("left"), F.size(words_of(lost)).cast("long").alias("lost"))

    result = _bind(judged, verdict)
    lost = F.coalesce(F.col("clean_text.lost"), F.lit(0))
    return (
        docs.withColumn("clean_text", result)
        .withColumns({"lost_words": lost, "kept": lost <= F.coalesce(F.size(words_of(F.col(text))), F.lit(0)) * most_lost})
        .withColumn("clean_text", F.col("clean_text.left"))
    )


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    ``base_failed`` documents have fewer than 50 words or repeat more than half of
    them; they are not kept whatever their lines look like.  Also returned: the
    ``lost_words`` and a digest of the text that is left.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    counted = clean_lines(docs).select(
        "doc_id",
        _bind(
            words_of(text),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                repeated_words(words).alias("n_repeat_words"),
            ),
        ).alias("n"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        "kept",
        "lost_words",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )
    failed = (F.col("n.n_words") < 50) | (F.col("n.n_repeat_words") * 100 > F.col("n.n_words") * 50)
    return counted.select(
        "doc_id",
        "n.n_words",
        "n.word_chars",
        "n_symbols",
        "n_dup_lines",
        "n.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
        "lost_words",
        "clean_sha256",
    )
