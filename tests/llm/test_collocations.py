"""Phrase counts and scores against a direct count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, first int, n string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, n in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * n >= f[part]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, left, right = min(
                    (1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
                )
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with a few words that follow each other often."""
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "new", "york", "city", "x,", "y.", "a-b", "…", "\t", "\n", "rare1", "rare2"]
    text = lambda n: " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=n))
    langs = ["en", "en", "en", "de", None, "und"]
    made = [(i, text(rng.randint(0, 60)), langs[i % 6], 1, "n") for i in range(300)]
    return made + [(1, None, "en", None, None), (2, "", None, 0, "")] + made[:20] + [(3, "New York City " * 5000, "fr", 1, "")]


@pytest.mark.parametrize(("group_size", "top"), [(2_000_000, 2000), (300, 7)])
def test_phrases_equal_a_direct_count(spark, rows, group_size, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = collocations.mine_collocations(docs, least=10, top=top, group_size=group_size)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 10, top)


def test_small_blocks_give_the_same_counts(rows, monkeypatch):
    batch = pa.RecordBatch.from_pylist([{"lang": r[2] or "und", "text": r[1] or ""} for r in rows])

    def total() -> Counter:
        found = Counter()
        for counts in collocations.count_words([batch]):
            for row in counts.to_pylist():
                found[row["lang"], row["word"]] += row["n"]
        return found

    whole = total()
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 100)
    assert total() == whole and whole["fr", "york"] == 5000


def test_no_texts_give_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.mine_collocations(spark.createDataFrame([(1, None, None, 1, "")], SCHEMA)).count() == 0


def test_documents_of_the_test_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()
    got = collocations.document_collocations(spark, sf0001).collect()
    assert sorted(map(tuple, got)) == expected([tuple(r) for r in docs], 10, 2000)
