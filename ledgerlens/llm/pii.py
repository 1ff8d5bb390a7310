"""Finding personal data: patterns, and a skip-chain random field over what they leave.

Patterns find well-formed e-mail addresses, IP addresses, card and phone numbers.
The same number is often written again in a form no pattern accepts, such as a phone
number without its country code.  So every word with a digit or an at sign becomes a
node of a conditional random field with a label per kind of data.  Neighbouring nodes
are tied, and so are distant ones with equal digits or letters; loopy message
passing then spreads a label to all places where a document repeats the item.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NODE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_HEAD = re.compile(r"^[^\w+(]+")
_TAIL = re.compile(r"(?<![^\w)])[^\w)]+$")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
FEATURES = 1 << 12
#: Characters whose nodes are held in memory together; a longer text is held alone.
BLOCK = 200_000
#: Messages count as settled when none changes by more than this.
SETTLED = 1e-3


def _emails(text: str) -> list[tuple[int, int]]:
    """Every address, found from its at sign, so that long words cost no more than their length."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(end, at + 1))
        end = max(end, start if at < 0 else end)
    return found


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(x) * 2 - 9 * (x > "4") for x in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed items as (kind, start, end), by kind and place."""
    spans = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [x.lstrip("0") or "0" for x in m[0].split(".")]
        if all(len(x) <= 3 and int(x) <= 255 for x in parts):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


@dataclass
class Graph:
    """Nodes of some documents, with their features, pattern labels and ties."""

    places: list[tuple[int, int, int]]
    features: np.ndarray
    labels: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def _item(word: str) -> str:
    digits = _NOT_DIGIT.sub("", word)
    return digits[-7:] if len(digits) >= 6 else word.lower()


def _node_features(word: str, before: str) -> list[int]:
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", word))
    digits = len(_NOT_DIGIT.sub("", word))
    named = (f"s{shape}", f"d{min(digits, 24)}", f"b{before.lower()}", f"l{min(len(word), 48) // 4}")
    return [zlib.crc32(x.encode("utf-8", "replace")) % FEATURES for x in named]


def _word_before(text: str, at: int) -> str:
    end = at
    while end and text[end - 1].isspace():
        end -= 1
    start = end
    while start and not text[start - 1].isspace():
        start -= 1
    return text[start:end]


def build_graph(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Graph:
    """Nodes and ties of whole texts.

    Equal items are all tied to the first of them, so any two are at most two ties apart
    however often a text repeats the item.
    """
    places, features, labels, near, alike = [], [], [], [], []
    for doc, (text, known) in enumerate(zip(texts, spans, strict=True)):
        seen: dict[str, int] = {}
        first, by_start, at = len(places), sorted(known, key=lambda s: s[1]), 0
        for m in _NODE.finditer(text):
            word = _TAIL.sub("", _HEAD.sub("", m[0]))
            if not word:
                continue
            start = m.start() + m[0].index(word)
            end, node = start + len(word), len(places)
            while at < len(by_start) and by_start[at][2] <= start:
                at += 1
            kind = by_start[at][0] + 1 if at < len(by_start) and by_start[at][1] < end else 0
            places.append((doc, start, end))
            features.append(_node_features(word, _word_before(text, m.start())))
            labels.append(kind)
            if node > first:
                near.append((node - 1, node))
            first_alike = seen.setdefault(_item(word), node)
            if first_alike != node:
                alike.append((first_alike, node))
    return Graph(
        places,
        np.array(features, np.int64).reshape(-1, 4),
        np.array(labels, np.int64),
        np.array(near, np.int64).reshape(-1, 2),
        np.array(alike, np.int64).reshape(-1, 2),
    )


@dataclass(frozen=True)
class RandomField:
    """Log potentials: of features, of neighbours and of alike nodes."""

    node: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Label probabilities per node after loopy message passing.

        Nodes that a pattern has settled keep their label and inform the others.
        Messages are passed until they stop changing.  Without loops that takes as many
        turns as the longest chain of ties; messages that then still swing in a loop are
        averaged with the turn before, more and more, until they rest.
        """
        own = self.node[graph.features].sum(1)
        settled = graph.labels > 0
        own[settled] = -30.0
        own[settled, graph.labels[settled]] = 0.0
        pairs = np.concatenate([graph.near, graph.alike])
        ties = np.repeat([0, 1], [len(graph.near), len(graph.alike)])
        tables = np.stack([self.near, self.alike])
        source, target = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        table = np.concatenate([tables[ties], tables[ties].transpose(0, 2, 1)])
        messages, back = np.zeros((len(source), LABELS)), np.roll(np.arange(len(source)), len(pairs))
        belief = own
        change, turn = np.inf, 0
        while len(pairs) and change > SETTLED:
            sent = (belief[source] - messages[back])[:, :, None] + table
            new = np.logaddexp.reduce(sent, axis=1)
            new -= new.max(1, keepdims=True)
            step = (new - messages) * min(1.0, 50 / (turn + 1))
            messages, change, turn = messages + step, np.abs(step).max(), turn + 1
            belief = own + np.stack(
                [np.bincount(target, messages[:, k], len(own)) for k in range(LABELS)], axis=1
            )
        odds = np.exp(belief - belief.max(1, keepdims=True)) if len(belief) else belief
        return odds / odds.sum(1, keepdims=True)


def fit_field(features: np.ndarray, near: np.ndarray, alike: np.ndarray, labels: np.ndarray) -> RandomField:
    """Fit by pseudo-likelihood: each node's label given its features and its ties' labels.

    ``near`` and ``alike`` hold the label of the node before and of the first alike
    node (-1: none).  Without nodes all potentials are 0.
    """
    field = [np.zeros((n, LABELS)) for n in (FEATURES, LABELS + 1, LABELS + 1)]
    squares = [np.full_like(w, 1e-6) for w in field]
    given = (features, near[:, None], alike[:, None])
    for _ in range(120 if len(labels) else 0):
        score = sum(w[x].sum(1) for w, x in zip(field, given, strict=True))
        chance = np.exp(score - score.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = np.eye(LABELS)[labels] - chance
        for w, x, s in zip(field, given, squares, strict=True):
            each = np.repeat(error, x.shape[1], axis=0)
            sums = [np.bincount(x.ravel() % len(w), each[:, k], len(w)) for k in range(LABELS)]
            step = np.stack(sums, 1) / len(labels) - 1e-5 * w
            s += step**2
            w += 0.3 * step / np.sqrt(s)
    return RandomField(field[0], field[1][:LABELS], field[2][:LABELS])


def train_field(
    docs: DataFrame, key: str, text: str, most_documents: int = 4000, most_examples: int = 100_000, most_times: int = 50
) -> RandomField:
    """Fit to the pattern labels of at most ``most_documents`` documents, chosen by a hash of the key.

    Equal nodes are one example.  The ``most_examples`` most frequent are used, and each
    counts at most ``most_times``, so that one common form does not outweigh the others.
    """

    def examples(batches):
        for batch in batches:
            texts = [x or "" for x in batch["_text"]]
            g = build_graph(texts, [pattern_spans(x) for x in texts])
            tied = [np.full(len(g.labels), -1), np.full(len(g.labels), -1)]
            for labels, pairs in zip(tied, (g.near, g.alike), strict=True):
                labels[pairs[:, 1]] = g.labels[pairs[:, 0]]
            yield pd.DataFrame(
                {"features": list(g.features), "near": tied[0], "alike": tied[1], "label": g.labels}
            )

    chosen = docs.select(F.col(key).alias("_key")).orderBy(F.xxhash64("_key"), "_key").limit(most_documents)
    rows = (
        docs.select(key, F.col(text).alias("_text"))
        .join(F.broadcast(chosen.distinct()), F.col(key) == F.col("_key"))
        .select("_text")
        .mapInPandas(examples, "features array<long>, near long, alike long, label long")
        .groupBy("features", "near", "alike", "label")
        .count()
        .orderBy(F.desc("count"), "features", "near", "alike", "label")
        .limit(most_examples)
        .toPandas()
    )
    times = np.minimum(rows["count"].to_numpy(), most_times)
    rows = rows.loc[rows.index.repeat(times)]
    features = np.array(rows["features"].tolist(), np.int64).reshape(-1, 4)
    return fit_field(features, *(rows[c].to_numpy() for c in ("near", "alike", "label")))


def added_spans(
    texts: list[str], spans: list[list[tuple[int, int, int]]], field: RandomField, least: float
) -> list[list[tuple[int, int, int]]]:
    """Items of each text that the field finds besides the pattern ``spans``."""
    graph = build_graph(texts, spans)
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    beliefs = field.beliefs(graph)
    for node in np.flatnonzero((graph.labels == 0) & (beliefs[:, 1:].max(1, initial=0) >= least)):
        doc, start, end = graph.places[node]
        kind, own = int(beliefs[node, 1:].argmax()), added[doc]
        if own and own[-1][0] == kind and texts[doc][own[-1][2] : start] == " ":
            start = own.pop()[1]
        own.append((kind, start, end))
    return added


def personal_data(text: str, field: RandomField, least: float = 0.9) -> Column:
    """Struct column with ``base`` (pattern spans) and ``added`` (found by the field).

    Each is an array of (kind, start, end), ordered by kind and start, counted in
    characters with the end exclusive.  ``least`` is the belief a label needs.
    """

    @F.pandas_udf(
        "base array<struct<kind:string,start:int,end:int>>, added array<struct<kind:string,start:int,end:int>>"
    )
    def found(texts: pd.Series) -> pd.DataFrame:
        whole = [x or "" for x in texts]
        spans = [pattern_spans(x) if "@" in x or _DIGIT.search(x) else [] for x in whole]
        added: list[list[tuple[int, int, int]]] = []
        ends = np.cumsum([len(x) for x in whole]) // BLOCK
        for part in np.split(np.arange(len(whole)), np.flatnonzero(np.diff(ends)) + 1):
            added += added_spans([whole[i] for i in part], [spans[i] for i in part], field, least)
        name = lambda rows: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(rows)]
        return pd.DataFrame({"base": [name(x) for x in spans], "added": [name(x) for x in added]})

    return found(F.col(text))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``personal_data`` to every document; null and empty texts have none.

    The field is fitted to these documents first.  It looks at every document, so an
    item in a loose form is also found where no pattern finds anything.
    """
    field = train_field(docs, key, text)
    return docs.withColumn("personal_data", personal_data(text, field))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    base, added = F.col("personal_data.base"), F.col("personal_data.added")
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in KINDS]
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(
        F.transform(
            F.concat(base, added),
            lambda s: F.struct(
                F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")
            ),
        )
    )
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(ranked).alias("spans")
    )
