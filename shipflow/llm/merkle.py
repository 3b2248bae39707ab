"""A Merkle manifest of a document table: one root digest that vouches for every record, and a short proof for each.

The documents of a language form a tree of their record digests, and the roots
of these trees form one more. Every level is built by equijoins of the node
table with itself: the first node of each run of siblings looks up the others
at its own index plus 1, 2 and so on, and becomes their parent. Going down
again, each node hands its siblings' digests to its children, so a document ends
up with all it needs to compute the root from its own record.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.llm.tables import kept
from shipflow.operators.common import sequence_within

ARITY = 8
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before:string,after:string>>"


def record_digest(fields: Sequence[str | Column] = RECORD) -> Column:
    """SHA-256 of a record: each value with its length in bytes, or '-' for a null, so that no two records read alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _runs(nodes: DataFrame, arity: int) -> DataFrame:
    """Each run of ``arity`` consecutive nodes of a tree as one row: tree, index of the parent, nodes of the level, run."""
    slot = F.col("index") % arity
    runs = nodes.where((slot == 0) & (F.col("nodes") > 1)).withColumnRenamed("digest", "digest0")
    for offset in range(1, arity):
        shifted = nodes.where(slot == offset).select("tree", (F.col("index") - offset).alias("index"), F.col("digest").alias(f"digest{offset}"))
        runs = runs.join(shifted, ["tree", "index"], "left")
    run = F.array_compact(F.array(*[f"digest{i}" for i in range(arity)]))
    return runs.select("tree", F.floor(F.col("index") / arity).cast("bigint").alias("index"), "nodes", run.alias("run"))


class Trees:
    """The trees over a table of numbered nodes: tree, index (from 0), nodes (how many the tree has) and digest."""

    def __init__(self, leaves: DataFrame, arity: int = ARITY):
        self.arity, self.levels, tops = arity, [], []
        nodes, most = leaves, leaves.agg(F.max("nodes")).first()[0] or 0
        while True:
            tops.append(nodes.where("nodes = 1").select("tree", F.lit(len(self.levels)).alias("level"), F.col("digest").alias("top")))
            if most <= 1:
                break
            self.levels.append(kept(_runs(nodes, arity), "tree-level"))
            parents = F.ceil(F.col("nodes") / arity).cast("bigint").alias("nodes")
            nodes = self.levels[-1].select("tree", "index", parents, _digest(_joined(F.col("run"))).alias("digest"))
            most = -(-most // arity)
        #: One row per tree: its top digest, and how many levels it lies above the leaves.
        self.tops = kept(functools.reduce(DataFrame.unionByName, tops), "tree-tops")

    def first_runs(self, above: DataFrame) -> DataFrame:
        """The runs of leaves, with the way from their parent to what lies above the tree.

        ``above`` has one row per tree with its ``path`` from the top on, and
        any columns to hand down. A tree of one leaf has an empty run.
        """
        placed = above.join(self.tops.select("tree", "level"), "tree").withColumn("index", F.lit(0).cast("bigint"))
        extra = [c for c in above.columns if c not in ("tree", "path")]
        found = None
        for level in range(len(self.levels), 0, -1):
            here = placed.where(F.col("level") == level).select("tree", "index", "path", *extra)
            here = here if found is None else here.unionByName(found)
            runs = self.levels[level - 1].select("tree", "index", "run").join(here, ["tree", "index"])
            if level == 1:
                break
            children = runs.select("*", F.posexplode("run").alias("slot", "digest"))
            index = (F.col("index") * self.arity + F.col("slot")).alias("index")
            found = children.select("tree", index, step(F.col("slot")).alias("path"), *extra)
        alone = placed.where("level = 0").select("tree", "index", F.array().cast("array<string>").alias("run"), "path", *extra)
        return runs.unionByName(alone) if self.levels else alone


def step(slot: Column) -> Column:
    """The path of the node at ``slot`` of ``run``: its siblings before and after it, then the ``path`` of its parent."""
    before = _joined(F.slice("run", F.lit(1), slot)).alias("before")
    after = _joined(F.slice("run", slot + 2, F.greatest(F.size("run") - slot - 1, F.lit(0)))).alias("after")
    return F.concat(F.array(F.struct(before, after)), F.col("path")).cast(_PATH)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its path."""
    return F.aggregate(path, leaf, lambda digest, siblings: _digest(F.concat(siblings["before"], digest, siblings["after"])))


def prove_records(docs: DataFrame, received: Column | None = None, arity: int = ARITY) -> DataFrame:
    """Every document's place in the manifest of the table.

    Returns one row per document: doc_id, leaf (digest of its record), subroot
    (of its language), root, path (the digests of its siblings on each level,
    those before it and those after it) and received, a digest to be checked
    against the manifest, by default the leaf itself. ``fold_path(received,
    path)`` equals the root exactly if the received record is the original.

    Documents are ordered by doc_id within their language, null ids last, and
    by leaf where ids repeat. Documents without a language form a tree of their
    own, before the others. Nulls and empty texts give different leaves. An
    empty table has no rows and no root. Other columns do not matter.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    leaf = record_digest()
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), tree.alias("tree"), leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    leaves = _numbered(rows, ["tree"], ["doc_id", "digest"])
    trees = Trees(leaves.select("tree", "index", "nodes", "digest"), arity)

    tops = _numbered(trees.tops.select(F.lit("all").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("digest")), ["tree"], ["of"])
    forest = Trees(tops.select("tree", "index", "nodes", "digest"), arity)
    start = forest.tops.select("tree", F.col("top").alias("root"), F.array().cast(_PATH).alias("path"))
    above = _at_leaves(tops, forest.first_runs(start), arity).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path")

    placed = _at_leaves(leaves, trees.first_runs(above), arity)
    return placed.select("doc_id", F.col("digest").alias("leaf"), "received", "subroot", "root", "path")


def _at_leaves(leaves: DataFrame, runs: DataFrame, arity: int) -> DataFrame:
    """Leaves with their own paths, from the runs that hold them."""
    slot = (F.col("index") % arity).cast("int")
    at = leaves.select("*", F.floor(F.col("index") / arity).cast("bigint").alias("parent"), slot.alias("slot")).drop("index")
    met = at.join(runs.withColumnRenamed("index", "parent"), ["tree", "parent"])
    return met.withColumn("path", F.when(F.size("run") == 0, F.col("path")).otherwise(step(F.col("slot")))).drop("run", "slot", "parent")


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Rows with their index in the group, from 0, and how many nodes the group has."""
    numbered = sequence_within(rows, group, order, "number", "bigint")
    sizes = numbered.groupBy(*group).agg(F.count("*").alias("nodes"))
    return kept(numbered.join(sizes, group).withColumn("index", F.col("number") - 1).drop("number"), "leaves")

