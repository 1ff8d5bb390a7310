"""Finding passages that documents share, in a corpus of any size.

Shared by the operations that cut repeated passages.  A document is a row of units
(bytes or words), and a window a fixed number of consecutive units.  Each window has
an anchor: the smallest hash among the short runs of units in it.  Equal windows have
equal anchors, and neighbouring windows mostly share one; they form a stretch.  The
search has four steps:

1. each block of documents sends anchor, digest and smallest key of its different
   stretches to buckets by anchor;
2. a bucket answers which of them a document with a smaller key holds whole, and which
   others share their anchor with a different stretch;
3. the blocks send the content of those others to the buckets;
4. a bucket compares its stretches and answers which windows also start in a
   document with a smaller key.

No step holds more than a block or a bucket, whose number follows the number of
shuffle partitions.  Only the first copy of a stretch sends its content, so the data
sent stays in proportion to the corpus however much of it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 16
_SPREAD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9)
#: Stretches are cut to this many windows.
LONGEST = 128


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive units, a power of two."""
    a, b, c = map(np.uint64, _SPREAD)
    value, width = (units.astype(np.uint64) + np.uint64(1)) * a, 1
    while width < length:
        value = (value[:-width] ^ (value[:-width] >> np.uint64(29))) * b + value[width:]
        width *= 2
    value = (value ^ (value >> np.uint64(31))) * c
    return value ^ (value >> np.uint64(30))


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def digests(values: np.ndarray, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
    """Digest of the hashes from each ``first`` up to its ``last`` (exclusive), from sums over growing runs."""
    powers, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(len(values), x, np.uint64)]) for x in (_BASE, _INVERSE))
    sums = np.r_[np.uint64(0), np.cumsum(values * powers[:-1], dtype=np.uint64)]
    return (sums[last] - sums[first]) * inverse[first]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in each stretch of ``width``."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass(frozen=True)
class Stretches:
    """Windows ``first`` to ``last`` (exclusive) of a document that share an anchor.

    Stretches with the same units have the same digest.
    """

    anchor: np.ndarray
    digest: np.ndarray
    first: np.ndarray
    last: np.ndarray


def winnow(units: np.ndarray, window: int) -> Stretches:
    """Cut the windows of a document into stretches with one anchor each."""
    if len(units) < window:
        none = np.zeros(0, np.int64)
        return Stretches(none.astype(np.uint64), none.astype(np.uint64), none, none)
    runs = run_hashes(units, SEED)
    anchor = sliding_minimum(runs, window - SEED + 1)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    size = np.diff(np.r_[first, len(anchor)])
    if size.max() > LONGEST:
        parts = -(-size // LONGEST)
        first = np.repeat(first, parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    last = np.r_[first[1:], len(anchor)]
    return Stretches(anchor[first], digests(runs, first, last + window - SEED), first, last)


@dataclass(frozen=True)
class Search:
    """What a search needs to know about units and windows.

    ``split`` turns a text into units, and ``content`` those into what a bucket
    compares: the first windows of a stretch stand at the same places in it, with
    ``beyond`` more values after the last.  ``compare`` gets the stretches of a bucket
    (see ``Received``) and tells for every window whether it also starts in a document
    with a smaller key.
    """

    split: Callable[[str | None], np.ndarray]
    window: int
    content: Callable[[np.ndarray], np.ndarray]
    beyond: int
    compare: Callable[[Received], np.ndarray]


@dataclass(frozen=True)
class Received:
    """Stretches of a bucket: anchor, key of the document, number of windows and content."""

    anchor: np.ndarray
    key: np.ndarray
    windows: np.ndarray
    content: np.ndarray


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``first``, one after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _starts_of_runs(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)


@dataclass(frozen=True)
class _Block:
    """The documents of a block in a fixed order, and their stretches."""

    units: list[np.ndarray]
    doc: np.ndarray
    stretches: Stretches

    @classmethod
    def of(cls, texts: pd.Series, search: Search) -> _Block:
        units = [search.split(x) for x in texts]
        found = [winnow(x, search.window) for x in units]
        joined = (np.concatenate([getattr(s, c) for s in found]) for c in ("anchor", "digest", "first", "last"))
        return cls(units, np.repeat(np.arange(len(units)), [len(s.first) for s in found]), Stretches(*joined))

    def leaders(self) -> np.ndarray:
        """For each stretch, the first one of the block with the same units."""
        _, first, which = np.unique(self.stretches.digest, return_index=True, return_inverse=True)
        return first[which]


def _by_bucket(anchor: np.ndarray, buckets: int) -> dict[int, np.ndarray]:
    """Places of the anchors in each bucket."""
    bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    first = _starts_of_runs(bucket[order])
    return dict(zip(bucket[order[first]].tolist(), np.split(order, first[1:]), strict=True)) if len(order) else {}


def _planes(keys: np.ndarray) -> bytes:
    """Keys with their first bytes together, then their second ones and so on, which compresses well."""
    return keys.astype("i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("i8").ravel()


def _joined(chosen: np.ndarray, doc: np.ndarray, stretches: Stretches) -> np.ndarray:
    """Document, first and last window (exclusive) of each run of chosen stretches."""
    joins = chosen[1:] & chosen[:-1] & (doc[1:] == doc[:-1])
    begin, end = chosen & ~np.r_[False, joins], chosen & ~np.r_[joins, False]
    return np.stack([doc[begin], stretches.first[begin], stretches.last[end]], axis=1).astype("i4")


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)


LAST_KEY = (1 << 63) - 1  # stands for a null key, as pandas has no null integers


def mark_repeats(
    docs: DataFrame,
    key: str,
    text: str,
    search: Search,
    finish: Callable[[pd.Series, list[np.ndarray]], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """One row per document: its key and what ``finish`` makes of its repeated windows.

    ``finish`` gets texts and for each a row of flags, true for the units covered by a
    window that also starts in a document with a smaller key; it returns columns as in
    ``schema``.  Keys are integers.  A null key counts as larger than all others, and
    documents with equal keys leave each other alone.
    """
    count = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mark = F.xxhash64(F.col(text))
    blocks = docs.select(
        F.pmod(F.xxhash64(F.col(key), mark), F.lit(count)).alias("block"),
        F.coalesce(F.col(key).cast("long"), F.lit(LAST_KEY)).alias("key"),
        F.col(key).isNull().alias("no_key"),
        F.col(text).alias("text"),
        mark.alias("mark"),
    ).groupBy("block")

    def in_order(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["key", "no_key", "mark"], ignore_index=True)

    def send_digests(rows: pd.DataFrame) -> pd.DataFrame:
        rows = in_order(rows)
        block = _Block.of(rows["text"], search)
        leader = block.leaders()
        sent = np.flatnonzero(leader == np.arange(len(leader)))
        anchor, digest = block.stretches.anchor[sent], block.stretches.digest[sent]
        name = (anchor << np.uint64(32)) | (digest & np.uint64(0xFFFFFFFF))
        rest = (digest >> np.uint64(32)).astype("u2")
        key = rows["key"].to_numpy()[block.doc[sent]]
        places = _by_bucket(anchor, count)
        return pd.DataFrame(
            {
                "block": rows["block"].iloc[0],
                "bucket": list(places),
                "names": [name[p].tobytes() for p in places.values()],
                "rests": [rest[p].tobytes() for p in places.values()],
                "keys": [_planes(key[p]) for p in places.values()],
            }
        )

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        name, rest = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("names", "u8"), ("rests", "u2")))
        key = np.concatenate([_from_planes(x) for x in rows["keys"]])
        order = np.argsort(name)
        name, rest, key = name[order], rest[order], key[order]
        # Equal digests that are not side by side count as different, which only sends more.
        new = np.r_[True, (name[1:] != name[:-1]) | (rest[1:] != rest[:-1])]
        same = np.flatnonzero(new)
        repeated = key > np.repeat(np.minimum.reduceat(key, same), np.diff(np.r_[same, len(key)]))
        group = _starts_of_runs(name >> np.uint64(32))
        mixed = (np.add.reduceat(new, group, dtype=np.int64) > 1) & (
            np.minimum.reduceat(key, group) < np.maximum.reduceat(key, group)
        )
        wanted = ~repeated & np.repeat(mixed, np.diff(np.r_[group, len(key)]))
        flags = np.zeros((2, len(key)), bool)
        flags[:, order] = repeated, wanted
        parts = np.split(flags, np.cumsum(rows["rests"].str.len().to_numpy() // 2)[:-1], axis=1)
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "flags": list(map(_bits, parts))})

    def send_stretches(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["block", "bucket", "anchor", "key", "doc", "first", "windows", "content", "known"]
        if rows.empty or answers.empty:
            return pd.DataFrame(columns=columns)
        rows = in_order(rows)
        block = _Block.of(rows["text"], search)
        s, name, leader = block.stretches, rows["key"].to_numpy(), block.leaders()
        sent = np.flatnonzero(leader == np.arange(len(leader)))
        bits, flags = dict(zip(answers["bucket"], answers["flags"], strict=True)), np.zeros((2, len(leader)), bool)
        for bucket, p in _by_bucket(s.anchor[sent], count).items():
            flags[:, sent[p]] = _flags(bits[bucket], 2 * len(p)).reshape(2, -1)
        later = name[block.doc] > name[block.doc[leader]]
        repeated, wanted = flags[0, leader] | later, np.flatnonzero(flags[1, leader] & ~later)
        number = rows["block"].iloc[0]
        known = _joined(repeated, block.doc, s).tobytes()
        out = [(number, number, *[b""] * 6, known)] if known else []
        content = [search.content(u) for u in block.units]
        offset = np.cumsum([0, *map(len, content)])
        content = np.concatenate(content)
        for bucket, p in _by_bucket(s.anchor[wanted], count).items():
            w = wanted[p]
            windows, doc = s.last[w] - s.first[w], block.doc[w]
            body = content[ranges(offset[doc] + s.first[w], windows + search.beyond)]
            arrays = (s.anchor[w], name[doc], doc.astype("i4"), s.first[w].astype("i4"), windows.astype("u1"), body)
            out.append((number, bucket, *(x.tobytes() for x in arrays), b""))
        return pd.DataFrame(out, columns=columns)

    unit = search.content(np.zeros(search.window, search.split("").dtype)).dtype

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        read = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind)
        doc, first, windows = read("doc", "i4"), read("first", "i4"), read("windows", "u1").astype(np.int64)
        got = Received(read("anchor", "u8"), read("key", "i8"), windows, read("content", unit))
        repeats = search.compare(got) if len(windows) else np.zeros(0, bool)
        stretch = np.repeat(np.arange(len(windows)), windows)
        change = np.r_[0, repeats, 0].astype(np.int8)
        new = _starts_of_runs(stretch)
        edge = np.zeros(len(repeats) + 1, bool)
        edge[new], edge[-1] = True, True
        begin = np.flatnonzero(repeats & (edge[:-1] | (change[:-2] == 0)))
        end = np.flatnonzero(repeats & (edge[1:] | (change[2:] == 0))) + 1
        at = stretch[begin]
        place = first[at] + begin - np.cumsum(windows)[at] + windows[at]
        block = np.repeat(np.arange(len(rows)), rows["windows"].str.len())[at]
        found = np.stack([doc[at], place, place + end - begin], axis=1).astype("i4")
        cuts = np.searchsorted(block, np.arange(1, len(rows)))
        parts = zip(np.split(found, cuts), rows["known"], strict=True)
        return pd.DataFrame({"block": rows["block"], "found": [x.tobytes() + known for x, known in parts]})

    def apply(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["key", "no_key", *finish(pd.Series([], dtype=object), []).columns])
        rows = in_order(rows)
        doc, first, last = np.frombuffer(b"".join(found["found"]), "i4").reshape(-1, 3).T
        order = np.argsort(doc, kind="stable")
        cuts = np.searchsorted(doc[order], np.arange(len(rows) + 1))
        covered = []
        for i, body in enumerate(rows["text"]):
            own = order[cuts[i] : cuts[i + 1]]
            size = len(search.split(body)) + 1 if len(own) else 1
            change = np.bincount(first[own], minlength=size)
            change -= np.bincount(last[own] + search.window - 1, minlength=size)
            covered.append(np.cumsum(change)[:-1] > 0)
        out = finish(rows["text"], covered)
        out.insert(0, "key", rows["key"])
        out.insert(1, "no_key", rows["no_key"])
        return out

    answers = (
        blocks.applyInPandas(send_digests, "block long, bucket long, names binary, rests binary, keys binary")
        .groupBy("bucket")
        .applyInPandas(answer, "block long, bucket long, flags binary")
    )
    sent = blocks.cogroup(answers.groupBy("block")).applyInPandas(
        send_stretches,
        "block long, bucket long, anchor binary, key binary, doc binary, first binary, windows binary, content binary, "
        "known binary",
    )
    found = sent.groupBy("bucket").applyInPandas(compare, "block long, found binary")
    marked = blocks.cogroup(found.groupBy("block")).applyInPandas(apply, f"key long, no_key boolean, {schema}")
    return marked.select(
        F.when(~F.col("no_key"), F.col("key")).alias(key), *[c for c in marked.columns if c not in ("key", "no_key")]
    )
