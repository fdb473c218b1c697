"""A Merkle manifest of a dataset: one root for all rows, and for each row a proof that it belongs to that root.

Leaves form a tree for each source, in ascending order of doc_id; every 16 neighbours are hashed to their parent until one node,
the source's subroot, remains.  The subroots, in order of source, are the leaves of a last tree, whose top is the root.

Only every second level is stored.  A stored node and its up to 256 descendants two levels below are one row while proofs
are made: the level between them is computed again from the stored nodes, gives its siblings and is dropped.  Proofs are
made from the top down, so the siblings near the root are found once for each subtree and not once for each row.

A null source is a source of its own, first in order.  Rows with equal doc_id stand in order of their hash.
A tree with a single leaf has that leaf as its subroot.  An empty table has no root and no proofs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import written

FANOUT = 16
SUBTREE = FANOUT**2  # nodes below a stored node, two levels down
NO_PATH = "array<struct<left:string,right:string>>"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(fields: list[Column]) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its text, or a dash if it is null."""
    texts = [f.cast("string") for f in fields]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _joined(nodes: Column, start: Column, n: Column) -> Column:
    """`n` hashes in a row, the first of them at `start`, counted from 0."""
    return F.array_join(F.slice(nodes, start + 1, n), "")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / FANOUT).cast("int") - 1)
    return F.transform(runs, lambda run: sha256(_joined(nodes, run * FANOUT, F.lit(FANOUT))))


def _siblings(nodes: Column, i: Column) -> Column:
    """The hashes before and after node `i` in its run."""
    run = F.floor(i / FANOUT).cast("int") * FANOUT
    return F.struct(_joined(nodes, run, i - run).alias("left"), _joined(nodes, i + 1, run + FANOUT - 1 - i).alias("right"))


def _subtrees(level: DataFrame) -> DataFrame:
    """(tree, block, size, nodes) from (tree, position, size of the tree, hash, ...): each stored node's descendants in order."""
    rest = [c for c in level.columns if c not in ("tree", "position", "size")]
    block = F.floor(F.col("position") / SUBTREE).alias("block")
    return level.groupBy("tree", block, "size").agg(F.array_sort(F.collect_list(F.struct("position", *rest))).alias("nodes"))


def _hashes(nodes: str = "nodes") -> Column:
    return F.transform(nodes, lambda node: node["hash"])


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves (tree, position, size, hash, ...) to one node a tree."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        below = _subtrees(levels[-1].select("tree", "position", "size", "hash")).select("tree", "block", "size", _hashes().alias("nodes"))
        once = below.withColumn("parents", F.when(F.col("size") > 1, _parents(F.col("nodes"))).otherwise(F.col("nodes")))
        top = F.when(F.col("size") > FANOUT, sha256(F.array_join("parents", ""))).otherwise(F.element_at("parents", 1))
        levels.append(written(once.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / SUBTREE).alias("size"), top.alias("hash")), "merkle-level"))
        most = math.ceil(most / SUBTREE)
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with `path`, the siblings on each level up to the root; `tops` has the paths of the trees' own tops (tree, path)."""
    paths = levels[-1].join(tops, "tree")
    for level in reversed(levels[:-1]):
        above = paths.select("tree", F.col("position").alias("block"), F.col("path").alias("above"))
        found = _subtrees(level).join(above, ["tree", "block"]).withColumn("hashes", _hashes())
        found = found.withColumn("parents", F.when(F.col("size") > FANOUT, _parents(F.col("hashes"))))
        each = found.select("tree", "size", "hashes", "parents", "above", F.posexplode("nodes").alias("i", "node"))
        none = F.array().cast(NO_PATH)
        here = F.when(F.col("size") > 1, F.array(_siblings(F.col("hashes"), F.col("i")))).otherwise(none)
        over = F.when(F.col("size") > FANOUT, F.array(_siblings(F.col("parents"), F.floor(F.col("i") / FANOUT).cast("int")))).otherwise(none)
        paths = each.select("tree", "size", "node.*", F.concat(here, over, "above").alias("path"))
    return paths


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their tree, its size and their position in it; trees are numbered in order of source.

    Rows are sorted over ranges, so a source of any size is spread over tasks; positions are those inside a range plus what lies before it.
    """
    order = ["source", "doc_id", "hash"]
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = written(ranges, "merkle-rows").withColumn("range", F.shiftright("row", 33))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("source", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    offsets = counts.select("source", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    sources = counts.groupBy("source").agg(F.sum("n").alias("size")).withColumn("tree", F.row_number().over(Window.orderBy("source")) - 1)
    places = offsets.alias("o").join(sources.alias("s"), F.col("o.source").eqNullSafe(F.col("s.source"))).select(
        F.col("o.source").alias("own_source"), F.col("o.range").alias("own_range"), "shift", "tree", "size")
    placed = rows.join(places, F.col("source").eqNullSafe(F.col("own_source")) & (F.col("range") == F.col("own_range")))
    rest = [c for c in leaves.columns if c != "source"]
    return placed.select("tree", (F.col("row") + F.col("shift")).alias("position"), "size", *rest)


def proofs(leaves: DataFrame) -> DataFrame:
    """(doc_id, hash, other columns, subroot, root, path) of each row of (source, doc_id, hash, other columns).

    `path` lists, from the leaf up, the joined hashes to the left and to the right of the node on the way to the root.
    """
    levels = _grown(written(_placed(written(leaves, "merkle-leaves")), "merkle-placed"))
    trees = levels[-1].agg(F.count("*").alias("n")).first()["n"]
    subroots = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("position"), F.lit(trees).cast("long").alias("size"), "hash")
    last = _grown(written(subroots, "merkle-subroots"))
    root = (last[-1].first() or {"hash": None})["hash"]
    tops = _with_paths(last, last[-1].select("tree", F.array().cast(NO_PATH).alias("path")))
    tops = written(tops.select(F.col("position").cast("int").alias("tree"), F.col("hash").alias("subroot"), "path"), "merkle-tops")
    found = _with_paths(levels, tops.select("tree", "path")).join(tops.select("tree", "subroot"), "tree")
    return found.select(*[c for c in leaves.columns if c != "source"], "subroot", F.lit(root).cast("string").alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: sha256(F.concat(level["left"], node, level["right"])))


def siblings_hash(path: Column) -> Column:
    return sha256(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def audited(docs: DataFrame, fields: list[str], altered: Column, alteration: dict[str, Column]) -> DataFrame:
    """The manifest of `docs`, checked against rows that `alteration` changes where `altered` holds.

    Returns for each row its leaf, subroot, root, the hash of its proof's siblings, the root folded from the row as found, and
    whether that equals the true one.
    """
    found = F.when(altered, leaf_hash([alteration.get(f, F.col(f)) for f in fields]))
    leaves = docs.select("source", "doc_id", leaf_hash([F.col(f) for f in fields]).alias("hash"), found.alias("found"))
    checked = proofs(leaves).select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", siblings_hash(F.col("path")).alias("proof_sha256"),
                                    folded(F.coalesce("found", "hash"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
