"""Near-duplicate vectors by NN-descent.

Each vector keeps a list of its nearest neighbours among those of its label.  The lists start from groups
that random hyperplanes cut out, and improve by comparing the neighbours of a vector with each other: a
neighbour's neighbour is likely a neighbour.  Vectors found at or above the threshold form a group, and each
task links all members it sees of one.  A list full of links would hide what lies behind them: such a list may
grow to twice its length in each round, until it holds a neighbour below the threshold.  As a large group can
outgrow any list, each list also holds the best neighbour in each of the nearest other groups.  Exact copies take
part as one vector.

An audit compares one vector of some groups, and some vectors without a link, with all others.  While too many
of them have links to other groups, further rounds follow, each with new hyperplanes; every pair at the threshold
has a chance in each round, so the rounds come to an end.  All members of a group are then compared in
blocks and their links counted, never written out as pairs.

Vectors that are null, zero or hold null or non-finite components link with nothing, nor do null labels.
Vectors of different lengths never link.  Rows with equal ids are taken as one vector repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.components import components
from tillcast.llm.impact import finite
from tillcast.llm.tables import mapped, written

LIST = 8
TREES = 4
GROUP = 256
AUDITED = 200
LEAST_RECALL = 0.99
BLOCK = 1024
NEIGHBOURS = "a long, b long, cosine double, linked boolean"


def unit_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector as doubles of length one), without rows that link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, float) for v in batch.column("embedding").to_pylist()]
            # scaled first, so that squares neither overflow nor vanish
            scaled = [v / np.abs(v).max() for v in vectors]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([(v / np.sqrt(v @ v)).tobytes() for v in scaled], pa.binary())], ["vec_id", "label", "vector"])

    usable = rows.where(finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    return mapped(usable.select("vec_id", F.col("label").cast("long").alias("label"), "embedding"), run, "vec_id long, label long, vector binary")


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, components and vectors of each run of equal keys (first column), `most` rows at a time."""
    ids, comps, vectors, key = [], [], [], None
    for batch in batches:
        for k, i, c, v in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (k != key or len(ids) == most or len(v) != len(vectors[-1])):
                yield np.array(ids), np.array(comps), np.frombuffer(b"".join(vectors)).reshape(len(ids), -1)
                ids, comps, vectors = [], [], []
            key = k
            ids.append(i)
            comps.append(c)
            vectors.append(v)
    if ids:
        yield np.array(ids), np.array(comps), np.frombuffer(b"".join(vectors)).reshape(len(ids), -1)


def _smallest_reached(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Position of the smallest id that each vector reaches over links."""
    order = np.argsort(ids, kind="stable")
    rank = np.argsort(order)
    while True:
        least = np.minimum(rank, np.where(linked, rank, len(ids)).min(1))
        if (least == rank).all():
            return order[rank]
        rank = least


def compared(members: DataFrame, threshold: float, longest: int, most: int = GROUP) -> DataFrame:
    """Compare the members (key, vec_id, component, vector) of each key with each other: best neighbours and links.

    A vector whose best neighbours are all links gets up to `longest` of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, comps, vectors in _groups(batches, most):
            if len(ids) < 2:
                continue
            cosines = vectors @ vectors.T
            cosines[ids[:, None] == ids] = -2
            near, every = min(LIST, len(ids) - 1), np.arange(len(ids))
            linked = cosines >= threshold
            to = _smallest_reached(ids, linked)
            has = np.flatnonzero(to != every)
            best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            a, b = [np.repeat(every, near)], [best.ravel()]
            more = min(longest, len(ids) - 1)
            full = np.flatnonzero(np.take_along_axis(linked, best, 1).all(1)) if more > near else every[:0]
            if len(full):
                a.append(np.repeat(full, more - near))
                b.append(np.argpartition(-cosines[full], (near - 1, more - 1), axis=1)[:, near:more].ravel())
            kinds, comps = np.unique(comps, return_inverse=True)
            if len(kinds) < len(ids):
                others = np.where(comps[:, None] == comps, -2, cosines)
                for _ in range(min(LIST, len(kinds) - 1)):
                    b.append(others.argmax(1))
                    a.append(every)
                    others[comps[b[-1]][:, None] == comps] = -2
            a, b = np.concatenate([*a, has]), np.concatenate([*b, to[has]])
            kind = np.arange(len(a)) >= len(a) - len(has)
            use = kind | (cosines[a, b] > -2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a][use]), pa.array(ids[b][use]), pa.array(cosines[a, b][use]), pa.array(kind[use])], ["a", "b", "cosine", "linked"])

    return mapped(members.repartition("key").sortWithinPartitions("key", F.length("vector"), F.xxhash64("vec_id", "key")).select("key", "vec_id", "component", "vector"), run, NEIGHBOURS)


def _cut_out(vectors: DataFrame, n: int, seed: int) -> DataFrame:
    """Put each vector into one group for each tree, by the sides of random hyperplanes it lies on."""
    bits = max(0, int(np.log2(max(n, 1) / (GROUP / 2))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, rows = [], []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector").to_pylist()):
                v = np.frombuffer(vector)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([len(v), seed]).standard_normal((TREES, bits, len(v)))
                sides = (planes[len(v)] @ v > 0) @ (1 << np.arange(bits)) if bits else np.zeros(TREES, int)
                keys.append([f"{label}/{tree}/{side}" for tree, side in enumerate(sides.tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("component"), batch.column("vector"), pa.array(keys, pa.list_(pa.string()))], ["vec_id", "component", "vector", "keys"])

    placed = mapped(vectors, run, "vec_id long, component long, vector binary, keys array<string>").select("vec_id", "component", "vector", F.explode("keys").alias("side"))
    sizes = placed.groupBy("side").agg(F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("vec_id", "side", F.lit(seed)), F.ceil(F.col("size") / GROUP))  # large groups are dealt out anew in each tree
    return placed.join(sizes, "side").select(F.xxhash64("side", part).alias("key"), "vec_id", "component", "vector")


def _best(found: DataFrame, groups: DataFrame, threshold: float, longest: int) -> DataFrame:
    """Each vector's list: its best neighbours so far, and the best one in each of the nearest other groups.

    A list full of links goes on to its first neighbour below the threshold, or to `longest` neighbours.
    """
    pairs = found.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    for end in "a", "b":
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    order = [F.desc("cosine"), F.col("b")]
    nearest = Window.partitionBy("a").orderBy(*order)
    ranked = pairs.withColumn("first", (F.row_number().over(Window.partitionBy("a", "group_b").orderBy(*order)) == 1) & (F.col("group_a") != F.col("group_b")))
    ranked = ranked.withColumn("n", F.row_number().over(nearest)).withColumn("nth", F.sum(F.col("first").cast("int")).over(nearest.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("behind_link", F.lag("cosine").over(nearest) >= threshold)
    listed = (F.col("n") <= LIST) | F.col("behind_link") & (F.col("n") <= longest)
    return ranked.where(listed | F.col("first") & (F.col("nth") <= LIST)).select("a", "b", "cosine")


def _missed(vectors: DataFrame, threshold: float, seed: int) -> tuple[float, list[tuple[int, int]]]:
    """Compare some vectors with all: the share of those with links that have some to other groups, and such links.

    A group sends one vector at most, so the links inside a large group do not outweigh what small ones miss.
    """
    draw = F.xxhash64("vec_id", F.lit(seed))
    each = vectors.groupBy("component").agg(F.min_by("vec_id", draw).alias("vec_id"), F.count("*").alias("size"))
    drawn = [each.where(kind).orderBy(draw, "vec_id").limit(AUDITED).select("vec_id") for kind in ("size > 1", "size = 1")]
    few = [tuple(r) for r in vectors.join(drawn[0].union(drawn[1]), "vec_id").select("vec_id", "label", "vector", "component").collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vs, comps = (c.to_pylist() for c in batch.columns)
            lengths = np.array([len(v) for v in vs])
            for length in set(lengths.tolist()):
                here = np.flatnonzero(lengths == length)
                table = np.frombuffer(b"".join(vs[i] for i in here)).reshape(len(here), -1)
                ids_, labels_, comps_ = (np.array(x)[here] for x in (ids, labels, comps))
                for i, label, vector, comp in few:
                    if len(vector) == length:
                        linked = (table @ np.frombuffer(bytes(vector)) >= threshold) & (labels_ == label) & (ids_ != i)
                        if linked.any():
                            outside = ids_[linked & (comps_ != comp)]
                            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([int(outside.min()) if len(outside) else None], pa.int64())], ["a", "b"])

    found = mapped(vectors.select("vec_id", "label", "vector", "component"), run, "a long, b long").groupBy("a").agg(F.collect_set("b").alias("b")).collect()
    return sum(bool(r["b"]) for r in found) / max(len(found), 1), [(r["a"], b) for r in found for b in r["b"]]


def _counted(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links of each grouped vector, copies included: all members of a group compared in blocks, only counts kept."""
    members = vectors.join(groups, vectors["vec_id"] == groups["node"]).select("component", "copies", "vec_id", "vector")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    # a block meets every block of its group once: its rows go to each meeting
    every = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("x"), F.greatest("block", o).alias("y"))))
    met = dealt.withColumn("m", every).select(F.xxhash64("component", "m.x", "m.y").alias("key"), "vec_id", "vector", "copies", (F.col("block") == F.col("m.x")).alias("left"), (F.col("m.x") == F.col("m.y")).alias("same"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts(rows: list) -> pa.RecordBatch:
            _, ids, vectors, copies, left, same = map(list, zip(*rows))
            ids, copies, table, left = np.array(ids), np.array(copies), np.frombuffer(b"".join(vectors)).reshape(len(ids), -1), np.array(left)
            if same[0]:
                linked = (table @ table.T >= threshold) & (ids[:, None] != ids)
                return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ copies + copies - 1)], ["vec_id", "n"])
            linked = table[left] @ table[~left].T >= threshold
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids[left], ids[~left]])), pa.array(np.concatenate([linked @ copies[~left], copies[left] @ linked]))], ["vec_id", "n"])

        rows: list = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[0] != rows[-1][0]:
                    yield counts(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield counts(rows)

    return mapped(met.repartition("key").sortWithinPartitions("key", "vec_id"), run, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def near_duplicates(rows: DataFrame, threshold: float = 0.93, least_rounds: int = 1) -> DataFrame:
    """One row per vector of (vec_id, embedding, label): its links, its component and whether it is kept."""
    every = written(unit_vectors(rows).dropDuplicates(["vec_id"]), "unit-vectors")
    vectors = written(every.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    n = vectors.count()

    def grouped(groups: DataFrame) -> DataFrame:
        return vectors.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").withColumn("component", F.coalesce("component", "vec_id"))

    found = written(compared(_cut_out(vectors.withColumn("component", F.col("vec_id")), n, 0), threshold, 2 * LIST), "neighbours")
    links = found.where("linked").select("a", "b")
    groups = components(links)
    for turn in count(1):
        lists = written(_best(found.where("not linked"), groups, threshold, LIST << turn), "neighbour-lists")
        pairs = lists.select(F.col("a").alias("key"), F.col("b").alias("vec_id")).union(lists.select("b", "a")).union(lists.select("a", "a")).distinct()
        members = pairs.join(grouped(groups), "vec_id").select("key", "vec_id", "component", "vector")
        if turn > 1:
            members = members.union(_cut_out(grouped(groups), n, turn))
        found = written(compared(members, threshold, LIST << turn + 1).union(lists.withColumn("linked", F.lit(False))), "neighbours")
        links = links.union(found.where("linked").select("a", "b"))
        groups = components(links)
        share, missed = _missed(grouped(groups), threshold, turn)
        if missed:
            links = links.union(rows.sparkSession.createDataFrame(missed, "a long, b long"))
            groups = components(links)
        if turn >= least_rounds and share <= 1 - LEAST_RECALL:
            break
    counts = _counted(vectors, groups, threshold)
    judged = grouped(groups).join(counts, "vec_id", "left").select("label", "vector", "component", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"))
    known = every.join(judged, ["label", "vector"]).select("vec_id", "component", "n_links")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
