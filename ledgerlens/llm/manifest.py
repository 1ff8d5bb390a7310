"""A hash tree over a dataset, with a proof for every row.

A row's leaf is the hash of its values.  Leaves are ordered inside each part of the
dataset; runs of ``FANOUT`` neighbours are hashed into one node, level by level, and
the roots of the parts form a last tree whose root stands for the whole dataset.
Whoever holds that root can check one row with its proof: the hashes of its
neighbours at each level.

A row's rank, written in digits of base ``FANOUT``, is its path through the tree.
Blocks of a fixed number of leaves are rolled up by grouping the last digit away,
then the one before, each time nesting the nodes of a run in their parent.  One
transform over the nested block then writes the proofs of all its leaves and an
explode emits them, without joining rows to nodes.  The roots of the blocks are the
leaves of the next, much smaller tree, which is built the same way; its proofs reach
the blocks below by a join of one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import settle
from ledgerlens.sources import read_table

FANOUT = 8
LEVELS = 3  # in a block, which so has up to FANOUT ** LEVELS leaves
BLOCK = FANOUT**LEVELS
STEP = "struct<before:string,after:string>"


def row_hash(values: Sequence[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, ``-`` for null."""
    text = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the hashes of its neighbours."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_hashes(proof: Column) -> Column:
    """All hashes of a proof in order, as one text."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def rank_leaves(rows: DataFrame, part: str, order: Sequence[str]) -> DataFrame:
    """Add ``tree``, a number for each ``part``, ``rank`` in it from 0 and ``leaves``, its size.

    The rows are sorted over all tasks by part and order; a row's place is its task
    and its line there.  Only the first place and the count of each part in each task
    are needed to turn places into ranks, so no part has to fit in one task.
    """
    placed = settle(
        rows.repartitionByRange(part, *order)
        .sortWithinPartitions(part, *order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("task", F.shiftright("place", 33)),
        "manifest-order",
    )
    counts = placed.groupBy(part, "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    of_part = Window.partitionBy(part)
    before = F.sum("n").over(of_part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        F.col(part).alias("counted"),
        "task",
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.min("first").over(of_part).alias("tree"),
        F.sum("n").over(of_part).alias("leaves"),
    )
    same = placed[part].eqNullSafe(starts["counted"]) & (placed["task"] == starts["task"])
    return placed.join(starts, same).select(
        *rows.columns, "tree", (F.col("place") + F.col("shift")).alias("rank"), "leaves"
    )


def roll_up(nodes: DataFrame, carry: Sequence[str]) -> DataFrame:
    """One row per tree and block: its ``node`` and, nested in ``run``, all its leaves.

    ``leaves`` becomes the number of blocks in the tree.  A tree that ends inside its
    only block has fewer levels; its root is handed up unchanged.
    """
    keys = ["tree", "block"]
    digits = [f"digit{level}" for level in range(LEVELS)]
    held = nodes.select(
        "tree",
        F.floor(F.col("rank") / BLOCK).cast("long").alias("block"),
        "leaves",
        *[(F.floor(F.col("rank") / FANOUT**i) % FANOUT).cast("int").alias(d) for i, d in enumerate(digits)],
        "node",
        F.struct(*carry).alias("run"),
    ).repartition(*keys)
    for level, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(digit, "node", "run")))
        above = F.array_join(F.transform("run", lambda child: child["node"]), "")
        held = (
            held.groupBy(*keys, "leaves", *digits[level + 1 :])
            .agg(run.alias("run"))
            .withColumn(
                "node",
                F.when(F.col("leaves") > FANOUT**level, F.sha2(above, 256)).otherwise(F.col("run")[0]["node"]),
            )
        )
    return held.withColumns(
        {"height": height(F.col("leaves")), "leaves": F.ceil(F.col("leaves") / BLOCK).cast("long")}
    )


def height(leaves: Column) -> Column:
    """Levels that a block adds to its tree."""
    return sum((F.when(leaves > FANOUT**level, 1).otherwise(0) for level in range(LEVELS)), F.lit(0))


def leaf_proofs(run: Column, levels: Column) -> Column:
    """The leaves of a nested block, each with the steps from it to the block's node."""

    def step(siblings: Column, at: Column) -> Column:
        hashes = F.transform(siblings, lambda s: s["node"])
        return F.struct(
            F.array_join(F.slice(hashes, F.lit(1), at), "").alias("before"),
            F.array_join(F.slice(hashes, at + 2, F.lit(FANOUT)), "").alias("after"),
        )

    def descend(siblings: Column, above: list[Column]) -> Column:
        if len(above) == LEVELS - 1:
            return F.transform(
                siblings,
                lambda leaf, at: F.struct(
                    leaf["node"].alias("node"),
                    leaf["run"].alias("run"),
                    F.slice(F.array(step(siblings, at), *above), F.lit(1), levels).alias("steps"),
                ),
            )
        return F.flatten(
            F.transform(siblings, lambda child, at: descend(child["run"], [step(siblings, at), *above]))
        )

    return descend(run, [])


def grow(leaves: DataFrame, carry: Sequence[str]) -> list[DataFrame]:
    """The blocks of every floor, from the ``leaves`` (tree, rank, leaves, node) up to one block a tree."""
    floors, below = [], leaves
    while True:
        floors.append(settle(roll_up(below, carry), "manifest-blocks"))
        if (floors[-1].agg(F.max("leaves")).first()[0] or 0) <= 1:
            return floors
        carry = ["tree", "block"]
        below = floors[-1].select("tree", F.col("block").alias("rank"), "leaves", "node", "block")


def emit_proofs(floors: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The carried columns, ``node`` and ``proof`` of every leaf, and what ``above`` says of its tree.

    ``above`` has the keys of the top blocks, ``known`` and the ``proof`` from there on.
    """
    for blocks in reversed(floors):
        leaf = F.explode(leaf_proofs(F.col("run"), F.col("height"))).alias("leaf")
        above = (
            blocks.join(above, ["tree", "block"])
            .select("known", "proof", leaf)
            .select("leaf.run.*", "leaf.node", "known", F.concat("leaf.steps", "proof").alias("proof"))
        )
    return above


def build_manifest(
    docs: DataFrame,
    values: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    key: str = "doc_id",
    part: str = "lang",
    carry: Sequence[str] = (),
) -> DataFrame:
    """``key``, the ``carry`` columns, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    ``values`` are the columns that the hashes vouch for.  Rows are ordered by ``key``
    in each ``part``, null first, and equal keys by their hash, so equal datasets give
    equal roots however they are stored; repeated rows are leaves of their own.
    Null values, empty texts and a null part are values like others.  ``proof`` is an
    array of steps from the leaf up, with the hashes ``before`` and ``after`` it.  A
    dataset of one row has its leaf as root and no steps.  An empty one gives no rows.
    """
    rows = settle(
        docs.select(
            F.col(part).alias("part"),
            F.col(key).alias("key"),
            row_hash([F.col(v) for v in values]).alias("node"),
            F.struct(key, *carry).alias("row"),
        ),
        "manifest-leaves",
    )
    floors = grow(rank_leaves(rows, "part", ["key", "node"]), ["row"])
    subroots = floors[-1].select(F.lit(0).alias("all"), F.col("tree").alias("of"), "node")
    top = grow(rank_leaves(subroots, "all", ["of"]), ["of"])
    no_steps = F.array().cast(f"array<{STEP}>").alias("proof")
    roots = emit_proofs(top, top[-1].select("tree", "block", F.col("node").alias("known"), no_steps))
    known = F.struct(F.col("node").alias("subroot"), F.col("known").alias("root")).alias("known")
    leaves = emit_proofs(floors, roots.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("block"), known, "proof"))
    return leaves.select("row.*", F.col("node").alias("leaf"), "known.*", "proof")


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document against the manifest, a third of them after a change.

    The text of documents whose id has a checksum divisible by three is put in lower
    case before the check, as a stand-in for damage; ``verified`` tells whether the
    document still leads to the root.  Texts without capitals stay the same and pass.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.translate("text", ascii_uppercase, ascii_lowercase)
    values = ["doc_id", "source", "lang", "n_chars"]
    found = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_hash([*map(F.col, values), changed])
    )
    manifest = build_manifest(docs.withColumn("found", found), [*values, "text"], carry=["found"])
    folded = fold_proof(F.coalesce("found", "leaf"), F.col("proof"))
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(proof_hashes(F.col("proof")), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
