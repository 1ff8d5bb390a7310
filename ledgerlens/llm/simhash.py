"""Near-duplicate documents by SimHash fingerprints and a Golay code.

A document's fingerprint takes each bit by majority over the hashes of its
shingles, so near copies differ in few bits.  To find such pairs without comparing
all, the fingerprint is cut into three segments.  When two fingerprints differ in
at most three bits, the two segments with the fewest errors have at most one each.
A segment is decoded with the perfect binary Golay code of 23 bits, which has
exactly one codeword within three bits of any word.  Two segments one bit apart
decode to the same codeword, or both lie exactly three bits from two codewords at
distance seven; so each segment gets a key for its codeword and one for each such
pair of codewords, six at most.  Fingerprints that share the keys of two segments
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import settle
from ledgerlens.sources import read_table

SEED = 42
MOST_BITS = 3
#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_fingerprint(text: str | None, words: int = 3) -> int:
    """Majority bits of the hashes of all word shingles; 0 for a text without words.

    Texts of fewer words than a shingle have one shingle, the whole text.
    """
    parts = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(x) + 1 for x in parts])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[words - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at : at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str, words: int = 3) -> Column:
    """Fingerprint column (long) of a text column."""

    @F.pandas_udf("long")
    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_fingerprint(x, words) for x in texts], dtype="int64")

    return marked(F.col(text))


def _syndrome(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator; 0 for codewords."""
    rest = word.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@cache
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the one error of up to three bits, and the errors of four bits."""
    few = np.array([sum(1 << i for i in c) for n in range(4) for c in combinations(range(23), n)])
    four = np.array([sum(1 << i for i in c) for c in combinations(range(23), 4)])
    nearest = np.zeros(2048, np.int64)
    nearest[_syndrome(few)] = few
    others = np.full((2048, 5), -1)
    by = _syndrome(four)
    order = np.argsort(by, kind="stable")
    by, four = by[order], four[order]
    others[by, np.arange(len(by)) - np.searchsorted(by, by)] = four
    return nearest, others


def segment_keys(segment: np.ndarray) -> np.ndarray:
    """Up to six keys per 23-bit word (-1: none), one shared by any two words one bit apart."""
    nearest, others = _error_patterns()
    by = _syndrome(segment)
    own = (segment ^ nearest[by]) >> 11
    far = (segment[:, None] ^ others[by]) >> 11
    low, high = np.minimum(own[:, None], far), np.maximum(own[:, None], far)
    return np.hstack([own[:, None], np.where(others[by] >= 0, 4096 + low * 4096 + high, -1)])


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of every print under the keys of each two segments.

    Both segments can need their second kind of key only when all three have one
    error each, so the first two segments alone take those combinations.
    """
    for batch in batches:
        for at in range(0, len(batch), 10_000):
            part = batch[at : at + 10_000]
            prints = part["fingerprint"].to_numpy().view(np.uint64)
            keys = [
                segment_keys(((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64))
                for low, width in SEGMENTS
            ]
            for k, (one, two) in enumerate(combinations(keys, 2)):
                both = (one[:, :, None] >= 0) & (two[:, None, :] >= 0)
                if k:
                    both[:, 1:, 1:] = False
                row, i, j = np.nonzero(both)
                yield pd.DataFrame(
                    {
                        "key": (k << 56) | (one[row, i] << 28) | two[row, j],
                        "fingerprint": part["fingerprint"].to_numpy()[row],
                    }
                )


def _spanning_links(prints: np.ndarray, nodes: np.ndarray, bits: int) -> tuple[list, list]:
    """Links that connect whatever is connected through pairs within ``bits``.

    Walks from print to print and looks only among those not yet reached, so a
    dense group costs little more than its size and gives one link per member.
    """
    left, ends = np.arange(len(prints)), ([], [])
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            at = found.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= bits
            if near.any():
                reached = left[near]
                ends[0].append(np.full(len(reached), nodes[at]))
                ends[1].append(nodes[reached])
                found.extend(reached)
                left = left[~near]
    return ends


def _compared(bits: int):
    """Compare the prints of each key; the rows of a partition come sorted by key."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]) if len(rows) else 0
            rest = rows[last:]
            yield _links(rows[:last], bits)
        if rest is not None:
            yield _links(rest, bits)

    return compare


def _links(rows: pd.DataFrame, bits: int) -> pd.DataFrame:
    keys, nodes = rows["key"].to_numpy(), rows["fingerprint"].to_numpy()
    prints = nodes.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    a, b = [], []
    two = starts[sizes == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= bits] if len(two) else two
    a.append(nodes[two])
    b.append(nodes[two + 1] if len(two) else nodes[two])
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        ends = _spanning_links(prints[start : start + size], nodes[start : start + size], bits)
        a.extend(ends[0])
        b.extend(ends[1])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()


def _with_component(rows: DataFrame, bits: int) -> DataFrame:
    """Add ``component``, the smallest fingerprint in reach, to saved rows with a ``fingerprint``.

    Fingerprints differing in at most ``bits`` bits are linked, and links carry on.
    Equal ones enter the search once, so exact copies cost nothing there.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be between 0 and {MOST_BITS}")
    links = (
        rows.select("fingerprint")
        .distinct()
        .mapInPandas(_keyed, "key long, fingerprint long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(_compared(bits), "a long, b long")
    )
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    return rows.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def group_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = MOST_BITS
) -> DataFrame:
    """Add ``fingerprint`` (long) and ``component_id``, the smallest key in reach.

    Documents are linked when their fingerprints differ in at most ``bits`` bits (3
    at most), and links carry on.  Null and empty texts have fingerprint 0 and are
    grouped like any other.  Keys only name the groups: a document with a null key
    takes part, and different texts under one key are not linked by it.  A group
    without any key has a null name.  Existing columns with these names are replaced.
    """
    marked = docs.drop("fingerprint", "component_id").withColumn("fingerprint", fingerprint(text, words))
    prints = settle(
        marked.groupBy("fingerprint").agg(F.min(F.col(key).cast("long")).alias("least")), "fingerprints"
    )
    members = _with_component(prints, bits)
    shared = settle(
        members.groupBy("component")
        .agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("prints"))
        .where("prints > 1")
        .drop("prints"),
        "groups",
    )
    names = members.join(shared, "component", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id")
    )
    return marked.join(names, "fingerprint", "left")


def keep_first_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = MOST_BITS
) -> DataFrame:
    """One row of each group of near copies: the one with the smallest key.

    Null keys come last.  Rows are told apart by key and text, so that different
    texts under one key stay or go on their own, and of rows equal in both one
    stays.  Settings as in ``group_near_copies``.
    """
    digest = F.xxhash64(F.col(text))
    rows = settle(
        docs.select(F.col(key).alias("_key"), digest.alias("_digest"), fingerprint(text, words).alias("fingerprint"))
        .groupBy("_key", "_digest", "fingerprint")
        .agg(F.count(F.lit(1)).alias("times")),
        "rows",
    )
    least = F.min(F.struct(F.col("_key").isNull().alias("last"), "_key", "_digest")).alias("least")
    first = settle(
        _with_component(rows, bits)
        .groupBy("component")
        .agg(least)
        .select(F.col("least._key").alias("first_key"), F.col("least._digest").alias("first_digest")),
        "first-copies",
    )
    is_first = F.col("_key").eqNullSafe(F.col("first_key")) & (F.col("_digest") == F.col("first_digest"))
    others = settle(
        rows.join(first, is_first, "left")
        .withColumn("stays", F.col("first_digest").isNotNull())
        .where("times > 1 OR NOT stays")
        .select("_key", "_digest", "stays"),
        "other-copies",
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & (digest == F.col("_digest"))
    row = F.struct(*docs.columns)
    repeated = (
        docs.join(others.where("stays"), same, "left_semi")
        .groupBy(F.col(key).alias("_key"), digest.alias("_digest"))
        .agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row"))
        .select("row.*")
    )
    return docs.join(others, same, "left_anti").union(repeated)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_near_copies(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
