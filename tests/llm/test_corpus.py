"""Corpus operations against direct computations on small, invented documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (
    decontaminate,
    mixing,
    neighbours,
    passages,
    pii,
    quality,
    sharding,
    simhash,
    url_filter,
)
from ledgerlens.llm.components import connected_components
from tests.oracle import assert_same_rows, duck

SCHEMA = "doc_id long, text string, source string, shard string, benchmark int, size string"


def invented_texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["tha", "or", "é", "in", "st", "Qu"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: [word() for _ in range(n)]
    shared = prose(70)
    texts: list[str | None] = [" ".join(prose(rng.randint(1, 200))) for _ in range(25)]
    texts += [" ".join(prose(20) + shared[a:b] + prose(20)) for a, b in ((0, 70), (5, 60), (10, 59), (0, 70))]
    texts += [texts[0], texts[1], texts[1], "x", "", None, None, " \n\t", "ab " * 300, "ab " * 120, "a" * 4000, "a" * 60]
    near = prose(150)
    for at in range(6):
        near[at * 7] = word()
        texts.append(" ".join(near))
    return texts


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operations use themselves."""
    rows = [(i * 3, t, None if i % 9 == 8 else f"s{i % 4 % 3}", "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(rows: list, length: int) -> list[list[bool]]:
    """Units inside a window that starts in an earlier row too."""
    seen, out = set(), []
    for units in rows:
        windows = [tuple(units[i : i + length]) for i in range(len(units) - length + 1)]
        hit = [False] * len(units)
        for i, w in enumerate(windows):
            if w in seen:
                hit[i : i + length] = [True] * length
        seen.update(windows)
        out.append(hit)
    return out


def test_repeated_passages_are_cut(docs, texts, empty):
    got = {r.doc_id: r for r in passages.cut_repeated_passages(docs).collect()}
    words = [(t or "").split() for t in texts]
    for i, (body, hit) in enumerate(zip(words, covered(words, 50), strict=True)):
        assert got[i * 3].kept == " ".join(w for w, h in zip(body, hit, strict=True) if not h)
        assert (got[i * 3].n_words, got[i * 3].n_removed) == (len(body), sum(hit))
    assert passages.cut_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("most_words", [5_000_000, 30])
def test_benchmark_matches(spark, docs, texts, empty, most_words):
    taken = " ".join(texts[2].split()[3:30]) if len(texts[2].split()) > 30 else texts[2]
    items = [(1, taken.upper()), (2, texts[25]), (3, "ab ab"), (10, None), (11, "!"), (12, "never seen words")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.match_benchmark(docs, table, most_words=most_words).collect()
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    assert len(found) == len(texts)
    for row in found:
        words, hit, ids, longest = lower(row.text), set(), set(), 0
        for item, text in items:
            w = lower(text)
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == w[i : i + n]:
                        hit.update(range(j, j + n))
                        ids.add(str(item))
                        m = n
                        while i + m < len(w) and j + m < len(words) and w[i + m] == words[j + m]:
                            m += 1
                        longest = max(longest, m)
        assert (row.benchmark.n_words, row.benchmark.n_hit) == (len(words), len(hit))
        assert row.benchmark.items == sorted(ids)
        assert (row.benchmark.longest.n_words if hit else 0) == longest
    assert decontaminate.remove_benchmark_documents(empty, table).count() == 0
    assert decontaminate.remove_benchmark_documents(docs, table.limit(0)).count() == len(texts)


def test_near_copies_are_grouped(docs, texts, empty):
    def direct(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [direct(t) for t in texts]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    for row in simhash.group_near_copies(docs).collect():
        i = row.doc_id // 3
        assert (row.fingerprint % (1 << 64), row.component_id) == (prints[i], group[i] * 3)
    assert simhash.keep_first_copies(docs).count() == len(set(group))
    assert simhash.group_near_copies(empty).count() == 0


def test_one_copy_stays_with_repeated_and_null_keys(spark):
    # Made-up words.
    words = [f"w{i}" for i in range(300)]
    changed = (" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(300))
    first = " ".join(words)
    bits = lambda x: (simhash.shingle_fingerprint(first) ^ simhash.shingle_fingerprint(x)) % (1 << 64)
    near = next(x for x in changed if 1 <= bits(x).bit_count() <= 3)
    clean, loaded_twice, unnamed = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    rows = [(1, first), (5, near), (5, clean), (7, loaded_twice), (7, loaded_twice)]
    rows += [(None, unnamed), (None, unnamed), (None, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_first_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (5, clean), (7, loaded_twice), (None, unnamed)], key=str)
    groups = {(r.doc_id, r.text): r.component_id for r in simhash.group_near_copies(docs).collect()}
    assert groups[5, near] == groups[None, near] == 1 and groups[5, clean] == 5
    without = docs.where("doc_id IS NULL").union(spark.createDataFrame([(None, first)], docs.schema))
    assert simhash.keep_first_copies(without).count() == 2


def test_prints_three_bits_apart_share_two_segment_keys():
    rng = np.random.default_rng(0)
    for _ in range(300):
        bits = rng.choice(64, 3, replace=False)
        one = int(rng.integers(0, 1 << 63))
        two = one ^ sum(1 << int(b) for b in bits)
        shared = 0
        for low, width in simhash.SEGMENTS:
            words = [np.array([(x >> low) & ((1 << width) - 1)]) for x in (one, two)]
            keys = [set(simhash.segment_keys(w)[0].tolist()) - {-1} for w in words]
            shared += bool(keys[0] & keys[1])
        assert shared >= 2


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert all(found[i] == 1 for i in range(2, 41)) and found[95] == found[100] == 90


def test_shards_are_even_gapless_and_repeatable(docs, texts, empty):
    runs = [sorted(sharding.assign_shards(d, 7).select("doc_id", "shard", "slot").collect()) for d in (docs, docs.coalesce(1))]
    assert runs[0] == runs[1]
    for shard in range(7):
        slots = sorted(r.slot for r in runs[0] if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(texts) // 7, len(texts) // 7 + 1)
    assert sorted(sharding.permute(np.arange(1000), 1000)) == list(range(1000))
    assert sharding.assign_shards(empty, 7).count() == 0


def test_sources_fill_to_their_targets(spark, docs, texts, empty):
    rows = mixing.mix_sources(docs).collect()
    sizes, targets = {}, {r.source: r.target for r in rows}
    for r in rows:
        assert r["size"] == len((r.text or "").split()) and r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1, 5), strict=False))
    level = max(targets[s] / weights[s] for s in sizes)
    for s, target in targets.items():
        assert target == pytest.approx(min(2 * sizes[s], level * weights[s]))
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    taken = mixing.mix_sources(many).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")) / F.first("target")).collect()
    assert all(abs(r[1] - 1) < 0.03 for r in taken)
    assert mixing.repeat_documents(mixing.mix_sources(docs)).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_url_rules(spark):
    urls = {
        "https://A.Example.ORG/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://com/DE/": ("com", "/DE/", None, "allow"),
        "http://b.org?q=/es/": ("b.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, None]], "url string, host string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url]
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule IS NULL AND verdict = 'allow'").count() == len(rows)


def test_url_verdicts_match_sql(spark, sf001):
    con = duck(sf001)
    con.sql(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sf001}/pages.parquet')")
    assert assert_same_rows(url_filter.judged_pages(spark, sf001), con, url_filter.JUDGED_PAGES_SQL)


def test_personal_data_patterns_and_repeats(spark, empty):
    # Invented addresses and numbers.
    text = "Ask a.b@mail.example.com or +1 (212) 555-0199 at 10.0.0.1, card 4111 1111 1111 1111; 300.1.1.1 no"
    spans = {(pii.KINDS[k], text[a:b]) for k, a, b in pii.pattern_spans(text)}
    assert spans == {
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0199"),
    }
    patterns = {
        0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        1: r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    }
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@ -b2+") for _ in range(rng.randint(0, 30)))
        for kind, pattern in patterns.items():
            found = [m.span() for m in re.finditer(pattern, text)]
            if kind == 1:
                found = [(a, b) for a, b in found if all(int(x) <= 255 for x in text[a:b].split("."))]
            assert [s[1:] for s in pii.pattern_spans(text) if s[0] == kind] == found
    assert pii.pattern_spans("a" * 200_000 + "1" * 200_000) == []
    rows = [(i, f"call +1 (212) 555-{i:04d} now, or {i:04d}") for i in range(50)] + [(50, None), (51, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(table).collect()
    assert all(len(r.personal_data.base) == (r.doc_id < 50) for r in found) and len(found) == 52
    assert pii.find_personal_data(empty).count() == 0


def test_loosely_written_number_is_found_without_any_pattern(spark):
    # Made-up numbers.
    rows = [(i, f"call +1 (212) 555-{i:04d} now, order {i} of 12 is in room {i % 7}") for i in range(200)]
    rows += [(200, "call (212) 555-0199 now"), (201, "order 7 of 12 is in room 3")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.personal_data for r in pii.find_personal_data(table).where("doc_id >= 200").collect()}
    assert found[200].base == [] and [(s.kind, s.start, s.end) for s in found[200].added] == [("phone", 5, 19)]
    assert found[201].base == found[201].added == []


def test_quality_on_held_out_labels(spark, sf001, docs, empty):
    scored = quality.scored_documents(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    untrained = quality.train_quality_model(docs, labels.limit(0))
    assert quality.score_quality(docs, untrained).where("score = 0.5").count() == docs.count()
    assert quality.score_quality(empty, untrained).count() == 0


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).round(3)
    vectors[5:60] = vectors[0]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), slice_rows=100).collect()
    hits = []
    for q in range(0, 1500, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(distance[v] - s) < 1e-12 for _, v, s in own)
        hits.append(len({v for _, v, _ in own} & set(best)))
        if q == 0:
            assert [v for _, v, _ in own] == best
    assert np.mean(hits) >= 9
    few = table.where("vec_id < 4 OR vec_id >= 2000")
    assert neighbours.nearest_neighbours(few, few).count() == 12
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf001):
    assert [len(x) for x in corpus_pipeline.STAGES] == [2] * 5
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "shard", "slot"]
    counts = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 1
    assert out.groupBy("doc_id").count().where("count > 2").count() == 0
    assert out.groupBy("doc_id").agg(F.countDistinct("text").alias("n")).where("n > 1").count() == 0
    text = hashlib.sha256(b"").hexdigest()
    assert out.where(F.sha2("text", 256) == text).count() <= 2
