"""Phrases whose words occur together more often than apart.

The count of a phrase is the number of suffixes of the texts that begin with it, so a
tree of all suffixes, cut off at the length of the longest phrase, holds every count.
The tree is never built in one place:

* Words are counted first.  Their counts divide the tree: a word and everything
  below it belongs to one group, and there are as many groups as fit the memory
  budget of one.  A word with more suffixes than a group may hold is divided further,
  by the whole suffix.
* A second pass over the texts sends each suffix, with its count in a block of text,
  to its group.  There the leaves are added up, and the nodes above them from the
  leaves, each group by itself.  Only nodes of divided words are added up again.

Suffixes end before a word that is rare as a whole, since no frequent phrase holds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import settle
from ledgerlens.sources import read_table

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.array([BREAK if b in b"\n\x0b\f\r.,;:!?" else BLANK if b in b" \t" else WORD for b in range(256)], np.uint8)

BLOCK_BYTES = 8 << 20  # text that a task looks at together
SIEVE_BITS = 24  # of the table that tells rare words apart


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined by line ends into blocks."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            held.setdefault(lang, []).append(text.as_py())
            sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
            if sum(sizes.values()) >= BLOCK_BYTES:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield largest, b"\n".join(held.pop(largest))
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def split_words(block: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a block, and for each whether the next one follows in the same piece."""
    data = np.frombuffer(block.translate(LOWER), np.uint8)
    kinds = KINDS[data]
    inside = np.concatenate(([False], kinds == WORD, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    letters = data[inside[1:-1]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    breaks = np.cumsum(kinds == BREAK, dtype=np.int32)[starts]
    return words.dictionary_encode(), np.append(breaks[1:] == breaks[:-1], False)[: len(starts)]


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``word`` and its count ``n`` in each block."""
    for lang, block in text_blocks(batches):
        words, _ = split_words(block)
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(counts)), words.dictionary.cast(pa.string()), pa.array(counts, pa.int64())],
            ["lang", "word", "n"],
        )


def count_suffixes(sieve: np.ndarray, divided: dict[str, list[str]], groups: int):
    """A function that gives each block's suffixes of two or three words with their counts.

    A row holds all ``tails`` that follow the word ``first`` in a block, one a line: the
    second word, the third or nothing, and the count.  ``sieve`` marks the hashes of
    frequent words.  ``divided`` lists, by language, the words whose tails are dealt to
    ``groups`` parts by their own hash; the ``part`` of other words is -1.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in text_blocks(batches):
            words, follows = split_words(block)
            codes, known = words.indices.to_numpy(), words.dictionary
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in known.to_pylist()), np.uint64, len(known))
            bits = (hashes % (1 << SIEVE_BITS)).astype(np.int64)
            frequent = ((sieve[bits >> 6] >> (bits & 63)) & 1).astype(bool)[codes]
            pair = follows & frequent & np.append(frequent[1:], False)
            at = np.flatnonzero(pair)
            longer = np.append(pair[1:], False)[at]
            third = np.where(longer, codes[np.minimum(at + 2, len(codes) - 1)], len(known))
            found = (
                pa.table({"first": codes[at], "second": codes[at + 1], "third": third})
                .group_by(["first", "second", "third"], use_threads=False)
                .aggregate([([], "count_all")])
            )
            first, second, third = (found[c].to_numpy() for c in ("first", "second", "third"))
            known = pa.concat_arrays([known.cast(pa.string()), pa.array([""])])
            spread = pc.is_in(known, pa.array(divided.get(lang, []), pa.string())).to_numpy(zero_copy_only=False)
            tail_hash = hashes[second] * np.uint64(31) + np.append(hashes, np.uint64(0))[third]
            part = np.where(spread[first], (tail_hash % np.uint64(groups)).astype(np.int32), np.int32(-1))
            order = np.lexsort((third, second, part, first))
            first, part = first[order], part[order]
            counts = found["count_all"].combine_chunks().take(pa.array(order)).cast(pa.string())
            tails = pc.binary_join_element_wise(known.take(second[order]), known.take(third[order]), counts, " ")
            new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (part[1:] != part[:-1]))[: len(first)])
            lines = pa.ListArray.from_arrays(np.append(new, len(first)).astype(np.int32), tails)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(new)), known.take(first[new]), pa.array(part[new]), pc.binary_join(lines, "\n")],
                ["lang", "first", "part", "tails"],
            )

    return count


def sieve_of(words: DataFrame) -> np.ndarray:
    """Bits at the hashes of all ``words``, gathered as at most 2 ** 18 numbers of 64 bits."""
    bit = F.pmod(F.xxhash64("word"), F.lit(1 << SIEVE_BITS))
    held = words.select(bit.alias("bit")).selectExpr("bit >> 6 AS at", "shiftleft(1L, CAST(bit & 63 AS INT)) AS mask")
    rows = held.groupBy("at").agg(F.bit_or("mask").alias("mask")).toPandas()
    sieve = np.zeros(1 << SIEVE_BITS - 6, np.int64)
    sieve[rows["at"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64)
    return sieve


def phrase_counts(texts: DataFrame, least: int, group_size: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of phrases of two and three words found ``least`` times.

    ``texts`` has ``lang`` and ``text`` without nulls.  A phrase is its words joined by
    blanks; ``words`` is their number.
    """
    spark = texts.sparkSession
    counted = texts.mapInArrow(count_words, "lang string, word string, n long")
    words = settle(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    groups = int((words.agg(F.sum("n")).first()[0] or 0) // group_size) + 1
    divided: dict[str, list[str]] = {}
    for row in words.where(F.col("n") > group_size).collect():  # fewer than there are groups
        divided.setdefault(row.lang, []).append(row.word)
    sieve = sieve_of(words.where(F.col("n") >= least))

    tails = texts.mapInArrow(
        count_suffixes(sieve, divided, groups), "lang string, first string, part int, tails string"
    )
    branch = ["lang", "first", "part"]
    suffix = F.split("tail", " ")
    leaves = (
        tails.repartition(groups, *branch)
        .select(*branch, F.explode(F.split("tails", "\n")).alias("tail"))
        .select(*branch, suffix[0].alias("second"), suffix[1].alias("third"), suffix[2].cast("long").alias("n"))
        .groupBy(*branch, "second", "third")
        .agg(F.sum("n").alias("n"))
    )
    # A leaf of three words also counts for the node above it, whose third word is empty.
    path = F.when(F.col("third") == "", F.array("third")).otherwise(F.array("third", F.lit("")))
    nodes = (
        leaves.select(*branch, "second", F.explode(path).alias("third"), "n")
        .groupBy(*branch, "second", "third")
        .agg(F.sum("n").alias("n"))
    )
    in_parts = (F.col("part") >= 0) & (F.col("third") == "")
    kept = settle(nodes.where((F.col("n") >= least) | in_parts).drop("part"), "phrase-parts")
    phrases = kept.groupBy("lang", "first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, settle(
        phrases.select(
            "lang",
            F.when(F.col("third") == "", 2).otherwise(3).alias("words"),
            F.concat_ws(" ", "first", "second", F.nullif("third", F.lit(""))).alias("phrase"),
            "n",
        ),
        "phrases",
    )


def score_phrases(words: DataFrame, phrases: DataFrame, least: int) -> DataFrame:
    """Add to each phrase the cut with the lowest ``score``, and the counts ``l`` and ``r`` of its parts.

    The score compares how often the phrase occurs, ``a``, with its parts: a * a in
    millionths of l * r, rounded down, in exact decimals.  Parts are at least as
    frequent as the phrase, so their counts are all at hand.
    """
    counts = words.where(F.col("n") >= least).select("lang", F.col("word").alias("part"), "n").unionByName(
        phrases.select("lang", F.col("phrase").alias("part"), "n")
    )
    left, right = (counts.withColumnsRenamed({"part": side, "n": n}) for side, n in (("left", "l"), ("right", "r")))
    cuts = phrases.withColumnRenamed("n", "a").selectExpr(
        "lang",
        "phrase",
        "words",
        "a",
        """inline(transform(sequence(1, words - 1), k -> struct(
            k AS k, substring_index(phrase, ' ', k) AS left, substring_index(phrase, ' ', k - words) AS right)))""",
    )
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")}
    share = F.expr("top DIV bottom").alias("score")
    scored = (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .withColumns({"top": exact["a"] * exact["a"] * 1_000_000, "bottom": exact["l"] * exact["r"]})
        .select("lang", "phrase", "words", "a", F.struct(share, "k", "l", "r").alias("cut"))
    )
    lowest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min("cut").alias("cut"))
    return lowest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def drop_fragments(scored: DataFrame, phrases: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases that are mostly seen inside one longer phrase."""
    inside = (
        phrases.where("words = 3")
        .selectExpr(
            "lang", "n", "explode(array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))) AS phrase"
        )
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    return (
        scored.join(inside, ["lang", "phrase"], "left")
        .where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * percent)
        .drop("longer")
    )


def mine_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = 10,
    top: int = 2000,
    percent: int = 50,
    group_size: int = 2_000_000,
) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, best first.

    Returned are ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its parts, ``n``, all words of the language, and ``score``.  A phrase
    occurs ``least`` times or more and has less than ``percent`` of its occurrences
    inside one longer phrase.  Case of A to Z is ignored and no phrase crosses a
    punctuation mark or line end.  A null language is ``und``; null and empty texts
    have no words; repeated rows count each time.  Ties go to the more frequent
    phrase, then by its bytes.  ``group_size`` is the number of suffixes that one task
    counts.
    """
    texts = docs.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")
    )
    words, phrases = phrase_counts(texts, least, group_size)
    best = drop_fragments(score_phrases(words, phrases, least), phrases, percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
