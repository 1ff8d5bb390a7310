"""The hash tree against one built step by step in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from ledgerlens.llm import manifest
from ledgerlens.llm.manifest import BLOCK, FANOUT

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, node int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree_of(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, the hashes before and after it at every level."""
    steps: list[list[tuple[str, str]]] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + FANOUT, len(nodes))) for a in range(0, len(nodes), FANOUT)]
        for run in runs:
            for at in run:
                sides = "".join(nodes[run.start : at]), "".join(nodes[at + 1 : run.stop])
                for leaf in below[at]:
                    steps[leaf].append(sides)
        below = [[leaf for at in run for leaf in below[at]] for run in runs]
        nodes = [sha(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], steps


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        parts.append(([(r[0], leaf_of(r)) for r in own], *tree_of([leaf_of(r) for r in own])))
    root, tops = tree_of([p[1] for p in parts])
    return sorted(
        (str(key), leaf, subroot, root, tuple(own + top))
        for (leaves, subroot, steps), top in zip(parts, tops, strict=True)
        for (key, leaf), own in zip(leaves, steps, strict=True)
    )


def found(manifest_rows) -> list[tuple]:
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in manifest_rows.collect())


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (8, 9, 1), (BLOCK + 1, 65, 64)])
def test_manifest_equals_a_tree_built_step_by_step(spark, sizes):
    langs = [None, "en", "é"]
    rows = [(i * 7 % 5003, f"s{i}", langs[k], i, "Text é" * (i % 3), "x", 1) for k, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(manifest.build_manifest(docs)) == expected(rows)


def test_nulls_and_repeated_rows_are_leaves(spark):
    rows = [(None, None, None, None, None, None, None)] * 2 + [(1, "a", "en", 1, "", "t", 2)] * 10
    assert found(manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_empty_dataset_has_no_rows(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changed_documents_fail(spark, sf0001):
    rows = manifest.verified_documents(spark, sf0001).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    changed = {r.doc_id for r in rows if not r.verified}
    assert len(rows) == len(docs) and changed
    assert all(any("A" <= c <= "Z" for c in docs[k].text) for k in changed)
    want = {k: (leaf, root, sha(*[h for step in steps for h in step])) for k, leaf, _, root, steps in expected(
        [(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in docs.values()]
    )}
    assert {str(r.doc_id): (r.leaf, r.root, r.proof_sha256) for r in rows} == want
