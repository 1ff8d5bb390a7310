"""Removing benchmark passages from a training corpus.

Each batch of training documents is a shard with a suffix array over its words.
Every suffix of every benchmark item is looked up in it by binary search; the rows
whose first words agree give all places of a verbatim match, and walking on from
the first agreeing word gives its full length.  Only stretches of words that occur
in the benchmark at all can match, so only they enter the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import settle
from ledgerlens.sources import read_table

#: Lower-cases A-Z; keeps digits, letters and bytes beyond ASCII; blanks the rest.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
RESULT = (
    "n_words long, n_hit long, items array<string>, mask binary, "
    "longest struct<item_id:string,item_word:long,word:long,n_words:long>"
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of letters and digits."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class Benchmark:
    """Items as one row of word numbers, each item closed by a 0."""

    window: int
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    item_ids: list[str] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    starts: list[tuple[int, int, int]] = field(default_factory=list)
    first: list[int] = field(default_factory=list)

    def add(self, item_id: str, words: list[bytes]) -> None:
        at, length = len(self.words), min(self.window, len(words))
        self.starts += [(at + i, length, len(self.item_ids)) for i in range(len(words) - length + 1)]
        self.item_ids.append(item_id)
        self.first.append(at)
        self.words += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
        self.words.append(0)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` numbers at least, by prefix doubling."""
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while width < depth:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        pair = rank * (len(text) + 1) + after
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        width *= 2
        if rank[order[-1]] == len(text) - 1:
            break
    return order


def _bound(text: np.ndarray, order: np.ndarray, wanted: np.ndarray, length: np.ndarray, upper: bool) -> np.ndarray:
    """For each row of ``wanted``: the first suffix not below it, or above it if ``upper``."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    steps, rows = np.arange(wanted.shape[1]), np.arange(len(wanted))
    beyond = steps >= length[:, None]
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        found = text[np.minimum(order[middle][:, None] + steps, len(text) - 1)]
        differs = (found != wanted) & ~beyond
        at = differs.argmax(1)
        less = np.where(differs.any(1), found[rows, at] < wanted[rows, at], upper)
        open_ = low < high
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def find_matches(text: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, ...]:
    """All places where a benchmark window occurs in a shard.

    ``text`` holds word numbers with 0 for words foreign to the benchmark and
    between documents.  Returns, per place, the shard word, the benchmark word, the
    window's length and the item, in arrays of equal length.
    """
    none = (np.zeros(0, np.int64),) * 4
    if not benchmark.starts or not len(text):
        return none
    start, length, item = np.array(benchmark.starts).T
    edges = np.flatnonzero(np.diff(np.r_[0, text != 0, 0]))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= length.min()]
    if not len(runs):
        return none
    sizes = runs[:, 1] - runs[:, 0] + 1
    origin = np.repeat(runs[:, 0] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    known = np.r_[text, 0][origin]
    widest = int(length.max())
    known = np.r_[known, np.zeros(widest, known.dtype)]
    order = suffix_array(known, widest)
    words = np.r_[np.array(benchmark.words), np.zeros(widest, np.int64)]
    wanted = words[start[:, None] + np.arange(widest)]
    low, high = (_bound(known, order, wanted, length, upper) for upper in (False, True))
    count = high - low
    window = np.repeat(np.arange(len(start)), count)
    at = order[np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())]
    return origin[at], start[window], length[window], item[window]


def _match_lengths(text: np.ndarray, at: np.ndarray, start: np.ndarray, benchmark: Benchmark) -> np.ndarray:
    """Length of each match that begins at its place; 0 where a longer one began before."""
    words = np.r_[np.array(benchmark.words), 0]
    text = np.r_[text, 0]
    before = words[start - 1] * (start > 0)
    length = np.where((before != 0) & (text[at - 1] * (at > 0) == before), 0, 1)
    going = np.flatnonzero(length)
    while len(going):
        word = words[start[going] + length[going]]
        going = going[(word != 0) & (text[at[going] + length[going]] == word)]
        length[going] += 1
    return length


def _search(texts: pd.Series, benchmark: Benchmark) -> pd.DataFrame:
    number = benchmark.vocabulary.get
    parts, sizes = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        parts.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        parts.append(np.zeros(1, np.int64))
    text = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    starts = np.r_[0, np.cumsum(np.array(sizes, np.int64) + 1)]
    at, start, length, item = find_matches(text, benchmark)
    ends = len(text) + 1
    change = np.bincount(at, minlength=ends) - np.bincount(at + length, minlength=ends)
    hit = np.cumsum(change) > 0
    rows = [{"n_words": n, "n_hit": 0, "items": [], "mask": b"", "longest": None} for n in sizes]
    lengths = _match_lengths(text, at, start, benchmark)
    doc = np.searchsorted(starts, at, side="right") - 1
    order = np.lexsort((at, -lengths, doc))
    for group in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
        best, d = group[0], doc[group[0]]
        mask = hit[starts[d] : starts[d] + sizes[d]]
        rows[d] |= {
            "n_hit": int(mask.sum()),
            "items": sorted({benchmark.item_ids[i] for i in np.unique(item[group])}),
            "mask": np.packbits(mask).tobytes(),
            "longest": {
                "item_id": benchmark.item_ids[item[best]],
                "item_word": int(start[best] - benchmark.first[item[best]]),
                "word": int(at[best] - starts[d]),
                "n_words": int(lengths[best]),
            },
        }
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "mask", "longest"])


def _matches(text: str, benchmark: Broadcast) -> Column:
    @F.pandas_udf(RESULT)
    def search(texts: pd.Series) -> pd.DataFrame:
        return _search(texts, benchmark.value)

    return search(F.col(text))


def _joined(one: Column, two: Column) -> Column:
    """Matches of two parts of the benchmark together."""

    @F.pandas_udf(RESULT)
    def join(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for x, y in zip(a.to_dict("records"), b.to_dict("records"), strict=True):
            masks = [np.frombuffer(r["mask"], np.uint8) for r in (x, y) if r["n_hit"]]
            mask = np.bitwise_or.reduce(masks) if masks else np.zeros(0, np.uint8)
            longest = max((r["longest"] for r in (x, y) if r["n_hit"]), key=lambda m: m["n_words"], default=None)
            rows.append(
                {
                    "n_words": x["n_words"],
                    "n_hit": int(np.bitwise_count(mask).sum()),
                    "items": sorted({*x["items"], *y["items"]}),
                    "mask": mask.tobytes(),
                    "longest": longest,
                }
            )
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "mask", "longest"])

    return join(one, two)


def _parts(items: DataFrame, item_key: str, text: str, window: int, most_words: int) -> Iterator[Benchmark]:
    part = Benchmark(window)
    for row in items.select(F.col(item_key).cast("string"), text).toLocalIterator():
        words = words_of(row[1])
        if part.words and len(part.words) + len(words) > most_words:
            yield part
            part = Benchmark(window)
        if words:
            part.add(row[0] or "", words)
    yield part


def match_benchmark(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    most_words: int = 5_000_000,
) -> DataFrame:
    """Add ``benchmark``: what of each document occurs verbatim in benchmark items.

    A match is ``window`` consecutive words of an item, or all words of a shorter
    one.  The struct has ``n_words``, ``n_hit`` (words inside any match), ``items``
    (ids of matching items in order), ``mask`` (the words hit, as bits) and
    ``longest``, the longest match with its places.  Null and empty texts match
    nothing, and an empty benchmark nothing at all.

    The benchmark is sent to the executors in parts of at most ``most_words``
    words (a longer item is a part of its own); each further part is a further
    pass over the documents.  A column named ``benchmark`` is replaced.
    """
    found = docs.drop("benchmark")
    for i, part in enumerate(_parts(items, item_key, item_text, window, most_words)):
        matches = _matches(text, docs.sparkSession.sparkContext.broadcast(part))
        if i:
            found = settle(found, "benchmark-matches").withColumn("_more", matches)
            found = found.withColumn("benchmark", _joined(F.col("benchmark"), F.col("_more"))).drop("_more")
        else:
            found = found.withColumn("benchmark", matches)
    return found


def remove_benchmark_documents(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents without any benchmark match; settings as in ``match_benchmark``."""
    return match_benchmark(docs, items, **settings).where("benchmark.n_hit = 0").drop("benchmark")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = match_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        (F.col("benchmark.n_hit") > 0).alias("contaminated"),
        "benchmark.longest",
    )
