"""Cutting passages of words that an earlier document already holds.

Seeds are winnowed anchors, short runs of words that two documents share.  Around each
shared seed, every full-length window of words is compared by its digest, for all
documents with the seed at once.  Equal windows that follow each other join to maximal
repeats.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.repeats import Received, Search, digests, mark_repeats
from ledgerlens.sources import read_table


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _word_hashes(text: str | None) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(x) for x in _words(text)], np.uint64)


def window_digests(units: np.ndarray, length: int) -> np.ndarray:
    """Digest of each run of ``length`` units."""
    if len(units) < length:
        return np.zeros(0, np.uint64)
    return digests(units, slice(None, -length), slice(length, None))


def compare_windows(got: Received) -> np.ndarray:
    """Whether each window also starts in a document with a smaller key."""
    key, anchor = np.repeat(got.key, got.windows), np.repeat(got.anchor, got.windows)
    order = np.lexsort((key, got.content, anchor))
    anchor, digest, sorted_key = anchor[order], got.content[order], key[order]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])])
    repeats = np.empty(len(key), bool)
    repeats[order] = sorted_key > np.repeat(sorted_key[new], np.diff(np.r_[new, len(key)]))
    return repeats


def _cut(texts: pd.Series, covered: list[np.ndarray]) -> pd.DataFrame:
    rows = []
    for text, removed in zip(texts, covered, strict=True):
        words = _words(text)
        kept = [w for w, gone in zip(words, removed, strict=True) if not gone] if len(removed) else words
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Each document without the passages that start in a document with a smaller key.

    A passage is ``length`` or more consecutive words, compared as they are.  Returns
    the key, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by
    blanks.  Null and empty texts have no words; repeated rows share a key and leave
    each other alone.
    """
    search = Search(_word_hashes, length, partial(window_digests, length=length), 0, compare_windows)
    return mark_repeats(docs, key, text, search, _cut, "n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and digest of the rest of every document."""
    cut = cut_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
