"""Learning a readable tagging rule for every tagged merchant.

A merchant's rule is a short list of words, any of which names it.  Words that other
merchants' rows hold too are left out; of the rest, the one that covers most rows is
taken first, then the one that adds most, until little is left to add.  Rows are
reduced to counts of word sets per merchant before that choice, so its work follows
the number of ways a merchant is written, not the number of its rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import merchant_key
from ledgerlens.operators.partitioning import spread
from ledgerlens.plans.tagging import held_out
from ledgerlens.sources.storage import cut_lineage


def letter_words(text: str = "description") -> Column:
    """Distinct runs of letters in the upper-cased text."""
    return F.array_distinct(F.regexp_extract_all(F.upper(F.col(text)), F.lit(r"\p{L}+"), F.lit(0)))


def word_rule(words: Column) -> Column:
    """Rule text that is true where the description holds one of the words on its own."""
    return F.concat(F.lit(r"description RLIKE '(^|\\P{L})("), F.array_join(words, "|"), F.lit(r")(\\P{L}|$)'"))


def naming_words(rows: DataFrame, precision: float, least_rows: int, most_words: int) -> DataFrame:
    """Per merchant, up to ``most_words`` frequent words of which it has at least ``precision`` of all rows."""
    counts = rows.select("merchant", F.explode("words").alias("word")).groupBy("word", "merchant").agg(
        F.count(F.lit(1)).alias("n")
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("word"))
    order = Window.partitionBy("merchant").orderBy(F.desc("n"), "word")
    return (
        counts.withColumn("share", share)
        .where((F.col("share") >= precision) & (F.col("n") >= least_rows))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= most_words)
        .groupBy("merchant")
        .agg(F.collect_list("word").alias("naming"))
    )


def _choose(sets: pd.DataFrame, least_gain: float) -> list[str]:
    """Words that cover the most rows, each adding at least ``least_gain`` of the merchant's."""
    chosen: list[str] = []
    every, left = sets["n"].sum(), sets[sets["found"].str.len() > 0]
    while len(left):
        gains = left.explode("found").groupby("found")["n"].sum()
        best = min(gains.index, key=lambda w: (-gains[w], w))
        if chosen and gains[best] < least_gain * every:
            break
        chosen.append(best)
        left = left[[best not in words for words in left["found"]]]
    return chosen


def learn_rules(
    rows: DataFrame, precision: float = 0.95, least_rows: int = 2, most_words: int = 50, least_gain: float = 0.002
) -> DataFrame:
    """One row per ``merchant`` of the training rows with the ``words`` of its rule, empty if none names it."""
    naming = naming_words(rows, precision, least_rows, most_words)
    found = F.coalesce(F.array_intersect("words", "naming"), F.array().cast("array<string>"))
    sets = (
        rows.join(naming, "merchant", "left")
        .groupBy("merchant", F.sort_array(found).alias("found"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"merchant": group["merchant"].iloc[:1], "words": [_choose(group, least_gain)]})

    return sets.groupBy("merchant").applyInPandas(choose, "merchant string, words array<string>")


def learn_tag_rules(card: DataFrame) -> DataFrame:
    """A rule for every tagged merchant, tested on rows kept out of learning.

    ``predicate`` is null if no word names the merchant.  Over the held-out rows,
    ``tagged`` counts the merchant's, ``matched`` those of any merchant that the rule
    matches, and ``correct`` those in both.
    """
    tagged = card.where(F.col("primary_merchant").isNotNull())
    rows = cut_lineage(
        spread(tagged.select("txn_id", "description", "primary_merchant")).select(
            merchant_key("primary_merchant").alias("merchant"), letter_words().alias("words"), held_out().alias("held_out")
        )
    )
    rules = cut_lineage(learn_rules(rows.where("NOT held_out")))
    held = rows.where("held_out").withColumn("row", F.monotonically_increasing_id())
    hits = (
        held.select("row", "merchant", F.explode("words").alias("word"))
        .join(rules.select(F.col("merchant").alias("rule"), F.explode("words").alias("word")), "word")
        .select("row", "merchant", "rule")
        .distinct()
        .groupBy(F.col("rule").alias("merchant"))
        .agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col("merchant") == F.col("rule")).alias("correct"))
    )
    sizes = held.groupBy("merchant").agg(F.count(F.lit(1)).alias("tagged"))
    return (
        rules.join(sizes, "merchant", "left")
        .join(hits, "merchant", "left")
        .select(
            "merchant",
            F.when(F.size("words") > 0, word_rule(F.col("words"))).alias("predicate"),
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("tagged", "matched", "correct")],
        )
    )
