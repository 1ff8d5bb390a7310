"""Counts of line cleaning against direct counts, and its verdicts on made-up pages."""

from __future__ import annotations

import re
from collections import Counter

from ledgerlens.llm import line_cleaning

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, lost_words string, lines int"
PROSE = "The old mill by the river was sold last spring, and nobody in the village knows who bought it."
MENU = "Home | News | Sport | Weather | Contact"
NOISE = "win*** cash$$$ now!!! click### here&&&"
NOTICE = "Copyright 2020. All rights reserved."


def counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_failing_lines_go_and_documents_that_lose_most_are_rejected(spark):
    texts = [
        "\n".join([PROSE, MENU, NOTICE, PROSE, NOISE]),
        "\n".join([PROSE, MENU, MENU, MENU, NOISE]),
        PROSE,
        NOTICE + " " + PROSE * 3,
        "",
        None,
        " \n\t",
        MENU,
        "\n".join([PROSE] * 20_000),
    ]
    rows = [(i, t, "a", "b", 1) for i, t in enumerate(texts)]
    rows += rows[:2]
    got = line_cleaning.clean_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [f"{PROSE}\n{PROSE}", PROSE, PROSE, texts[3], "", None, " \n\t", "", texts[8]]
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and [by_id[i].clean_text for i in range(len(texts))] == want
    assert [by_id[i].kept for i in range(len(texts))] == [True, False, True, True, True, True, True, False, True]
    assert by_id[0].lost_words == len(f"{MENU} {NOTICE} {NOISE}".split()) and by_id[0].lines == 1


def test_empty_table(spark):
    assert line_cleaning.clean_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_of_the_test_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").collect()}
    bad = {r.doc_id for r in spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 0").collect()}
    got = line_cleaning.cleaned_documents(spark, sf001).collect()
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        n = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert r.kept == (not r.base_failed and r.doc_id not in bad) or r.doc_id not in good | bad
