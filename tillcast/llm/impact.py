"""Exact top-k inner products from an impact-ordered index, processed score at a time.

Vectors are held as integers, in blocks.  In a block every dimension has its postings ordered by value and
cut into segments of one quantised impact.  A query adds segments to the documents' sums in the order of
what a posting can contribute at most, whatever the dimension.  It stops only when the sums prove that few
documents can still reach the k-th best; those are then rescored exactly.  Blocks of queries meet blocks of
vectors, and the best k of each meeting are merged.

Vectors that are null or hold null or non-finite components take no part; shorter vectors count as padded
with zeros.  Ties go to the smaller id.  Components times the scale must stay below 2**24 in size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import mapped, written

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 1_024
LEVELS = 8
INDEXED = 1 << 24
WIDEST = 1 << 53
LONG_LIMIT = (1 << 63) - 1
PACKED = "block int, ids binary, vectors binary, width int"


def finite(vector: str) -> Column:
    """True for vectors without null or non-finite components."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))


def packed(rows: DataFrame, blocks: int) -> DataFrame:
    """Gather (vec_id, vector of integers) into at least `blocks` blocks, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(ids: list, vectors: list, block: int) -> pa.RecordBatch:
            table = np.zeros((len(ids), max(map(len, vectors))), "<i8")
            for i, v in enumerate(vectors):
                table[i, : len(v)] = v
            return pa.RecordBatch.from_pylist([{"block": block, "ids": np.array(ids, "<i8").tobytes(), "vectors": table.tobytes(), "width": table.shape[1]}],
                                              pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32())]))

        ids, vectors, block = [], [], None
        for batch in batches:
            for i, v, b in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (b != block or len(ids) == BLOCK_ROWS):
                    yield row(ids, vectors, block)
                    ids, vectors = [], []
                block = b
                ids.append(i)
                vectors.append(v)
        if ids:
            yield row(ids, vectors, block)

    spread = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(blocks)).cast("int"))
    return mapped(spread.repartition(blocks, "block").sortWithinPartitions("block", "vec_id"), run, PACKED)


def unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<i8").reshape(-1, width)


def wide_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products as Python integers: halves of 27 bits, whose products fit 64 bits."""
    half = np.int64(27)
    high, low, q_high, q_low = vectors >> half, vectors & ((1 << 27) - 1), query >> half, query & ((1 << 27) - 1)
    cross = (high @ q_low).astype(object) + (low @ q_high).astype(object)
    return ((high @ q_high).astype(object) << 54) + (cross << 27) + (low @ q_low).astype(object)


class Block:
    """The vectors of a block: most in an index, those with large components beside it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.large = (np.abs(vectors) >= INDEXED).any(1)
        self.index = Index(ids[~self.large], vectors[~self.large]) if not self.large.all() else None

    def best(self, query: np.ndarray, k: int, own: int) -> tuple[list[int], list[int]]:
        """Ids and scores of the k best rows other than the query's own."""
        found = []
        alone = np.ones(len(self.ids), bool)
        if self.index and (np.abs(query) < INDEXED).all():
            alone = self.large
            found = list(zip(*(x.tolist() for x in self.index.best(query, k, own))))
        if alone.any():
            scores = wide_scores(self.vectors[alone], query).tolist()
            found += [(i, s) for i, s in zip(self.ids[alone].tolist(), scores) if i != own]
            found = heapq.nsmallest(k, found, key=lambda hit: (-hit[1], hit[0]))
        return [i for i, _ in found], [s for _, s in found]


class Index:
    """Impact-ordered postings of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low, self.high = vectors.min(0), vectors.max(0)
        self.segments = []  # for each dimension (documents, their values), from low to high impact
        step = np.maximum((self.high - self.low + LEVELS) // LEVELS, 1)
        for d in range(vectors.shape[1]):
            order = np.argsort(vectors[:, d], kind="stable")
            values = vectors[order, d]
            cuts = np.flatnonzero(np.diff((values - self.low[d]) // step[d])) + 1
            self.segments.append(list(zip(np.split(order, cuts), np.split(values, cuts))))

    def best(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own."""
        steps, left = [], 0
        for d in np.flatnonzero(query):
            q, segments = int(query[d]), self.segments[d]
            base = self.low[d] if q > 0 else self.high[d]
            # what a posting adds above the dimension's least contribution, from the largest down
            limits = [q * ((s[1][-1] if q > 0 else s[1][0]) - base) for s in segments]
            order = range(len(segments) - 1, -1, -1) if q > 0 else range(len(segments))
            following = [*(limits[i] for i in order), 0]
            left += following[0]
            steps += [(a, d, i, a - b) for i, a, b in zip(order, following, following[1:])]
        steps.sort(key=lambda s: (-s[0], s[1]))
        sums = np.zeros(len(self.ids), np.int64)
        base = np.where(query > 0, self.low, self.high)
        possible = None
        for n, (_, d, i, less) in enumerate(steps, 1):
            rows, values = self.segments[d][i]
            sums[rows] += query[d] * (values - base[d])
            left -= less
            if n % 64 == 0 and len(sums) > k + 1:
                sure = np.partition(sums, -k - 1)[-k - 1]  # one more, as the query's own row may be among them
                possible = np.flatnonzero(sums + left >= sure)
                if len(possible) <= max(len(sums) // 32, 4 * k):
                    break
        else:
            possible = np.arange(len(sums))
        possible = possible[self.ids[possible] != own]
        scores = self.vectors[possible] @ query
        if len(possible) > k:
            near = scores >= np.partition(scores, -k)[-k]
            possible, scores = possible[near], scores[near]
        order = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[order]], scores[order]


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows of (vec_id, embedding) with the highest inner product for each row where `is_query` holds."""
    def whole(x: Column) -> Column:
        wide = F.floor(x.cast("double") * scale)
        return F.when(F.abs(x.cast("double") * scale) < WIDEST, wide).otherwise(F.signum(x.cast("double")) * WIDEST).cast("long")

    rows = vectors.where(finite("embedding")).select("vec_id", F.transform("embedding", whole).alias("vector")).dropDuplicates(["vec_id"])
    rows = written(rows, "integer-vectors")
    n = rows.count()
    # at least a block for each core, if there are rows enough
    blocks = max(n // BLOCK_ROWS + 1, min(vectors.sparkSession.sparkContext.defaultParallelism, n // BLOCK_QUERIES + 1))
    asked = packed(rows.where(is_query), n // (BLOCK_QUERIES * 50) + 1)
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("width").alias("query_width"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    met = written(packed(rows, blocks), "vector-blocks").join(written(asked, "query-blocks"), "block")
    names = ["query_id", "vec_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if held != row["ids"]:
                    held, block = row["ids"], Block(*unpacked(row["ids"], row["vectors"], row["width"]))
                ids, queries = unpacked(row["query_ids"], row["queries"], row["query_width"])
                width = min(row["width"], row["query_width"])
                full = np.zeros((len(ids), row["width"]), np.int64)
                full[:, :width] = queries[:, :width]
                for own, query in zip(ids.tolist(), full):
                    found, scores = block.best(query, k, own)
                    yield pa.RecordBatch.from_arrays([pa.array([own] * len(found), pa.int64()), pa.array(found, pa.int64()), pa.array(map(Decimal, scores), pa.decimal128(38, 0))], names)

    # a range of one block for each task
    pairs = met.repartitionByRange(blocks, "block").sortWithinPartitions("block", "ids")
    best = mapped(pairs, run, "query_id long, vec_id long, score decimal(38,0)")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    score = F.least(F.greatest("score", F.lit(-LONG_LIMIT)), F.lit(LONG_LIMIT)).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", score.alias("score"))
