"""Ranked lexical search of many items at once, as products of dense matrix tiles.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z become lower case.  The items' terms form the
vocabulary.  A first pass over the documents keeps, for each slice of texts, how often each document holds each term of the
vocabulary.  From these come the corpus figures: documents with terms, all terms, and documents a term occurs in.  A second
pass turns the counts into impacts and multiplies tiles: items times terms with the terms' weights, and terms times documents with the
impacts.  All numbers are whole; a tile's terms are cut so that no partial sum reaches 2**53, where float64 would round.  Each task
keeps the k best documents of each item so far, with all that tie for the last place until smaller ids have decided.

Items are taken in groups of about `GROUP_BYTES` of text; a group's vocabulary goes to the tasks, whatever the number of items.
Items with equal ids count as one item with the terms of all.  Null texts have no terms; items without terms have no hits.  Repeated
documents are ranked each; documents with a null id come last among equals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import mapped, slices, written

GROUP_BYTES = 4 << 20
ITEMS_PER_TILE = 256
TILE_CELLS = 1 << 22
EXACT = 1 << 53
MOST_IMPACT = 1_000_000
LAST_ID = np.iinfo(np.int64).max
# Bytes outside terms become spaces, A-Z lower case; all bytes of characters beyond ASCII belong to terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
POSTINGS = "ids array<long>, lengths binary, documents binary, terms binary, times binary"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """A row for each slice of (doc_id, text): ids, numbers of terms, and (document, term, times) for terms of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(vocabulary), 1)
        for batch in slices(batches):
            lengths, keys = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                terms = terms_of(text)
                lengths.append(len(terms))
                found = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
                keys.append(found[found >= 0] + i * size)
            keys, times = np.unique(np.concatenate(keys), return_counts=True)
            columns = np.array(lengths, "<i4"), (keys // size).astype("<i4"), (keys % size).astype("<i4"), times.astype("<i4")
            yield pa.RecordBatch.from_arrays([pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                                             [f.split()[0] for f in POSTINGS.split(", ")])

    return mapped(docs.select(F.col("doc_id").cast("long"), "text"), run, POSTINGS)


def corpus_figures(found: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms with repeats, and for each term of the vocabulary the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, some, every = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for lengths, terms in zip(*(batch.column(c).to_pylist() for c in ("lengths", "terms"))):
                lengths = np.frombuffer(lengths, "<i4")
                some, every = some + int((lengths > 0).sum()), every + int(lengths.sum(dtype=np.int64))
                held += np.bincount(np.frombuffer(terms, "<i4"), minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *used], pa.int64()), pa.array([some, every, *held[used]], pa.int64())], ["term", "n"])

    sums = mapped(found.select("lengths", "terms"), run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {row["term"]: row["n"] for row in sums.collect()}  # a row for each term of the vocabulary at most
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(size)], np.int64)


class ItemTile:
    """Some items and the weights of their terms: the terms in columns, which are cut into exact parts."""

    def __init__(self, first: int, terms: list[list[int]], weights: np.ndarray):
        self.first = first
        self.terms = np.unique(np.concatenate([np.array(t, np.int64) for t in terms]))
        self.weights = np.zeros((len(terms), len(self.terms)))
        for row, own in zip(self.weights, terms):
            at = np.searchsorted(self.terms, own)
            row[at] = weights[own]
        reach = np.cumsum(weights[self.terms]) * MOST_IMPACT // (EXACT // 2)
        cuts = [0, *(np.flatnonzero(np.diff(reach)) + 1), len(self.terms)]
        self.parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]

    def scores(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n: int) -> np.ndarray:
        """Items times documents, from the impacts of (document, term)."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        own = self.terms[at] == terms
        table = np.zeros((len(self.terms), n))
        table[at[own], documents[own]] = impacts[own]
        total = np.zeros((len(self.weights), n), np.int64)
        for part in self.parts:
            total += (self.weights[:, part] @ table[part]).astype(np.int64)
        return total


def _best(rows: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The k best of each item in (items, ids, scores): high scores first, then small ids."""
    items, ids, scores = rows
    order = np.lexsort((ids, -scores, items))
    starts = np.flatnonzero(np.concatenate([[True], np.diff(items[order]) != 0]))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return tuple(x[order[place < k]] for x in rows)


def ranked(found: DataFrame, tiles: list[ItemTile], n_items: int, documents: int, terms: int, k: int) -> DataFrame:
    """(item: its number, doc_id, score) of each task's k best documents for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best, least = (none, none, none), np.ones(n_items, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array([LAST_ID if i is None else i for i in row["ids"]], np.int64)
                lengths, docs, term, times = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("lengths", "documents", "terms", "times"))
                damping = 10 + 90 * lengths[docs] * documents // max(terms, 1)
                impacts = 1_000_000_000 * times // (1000 * times + 8 * damping)
                hits = [best]
                for tile in tiles:
                    step = max(k, TILE_CELLS // max(len(tile.terms), len(tile.weights)))
                    for start in range(0, len(ids), step):
                        a, b = np.searchsorted(docs, (start, start + step))
                        n = min(step, len(ids) - start)
                        scores = tile.scores(docs[a:b] - start, term[a:b], impacts[a:b], n)
                        own = slice(tile.first, tile.first + len(scores))
                        limit = np.maximum(least[own], np.partition(scores, -k, axis=1)[:, -k] if n > k else 1)
                        item, doc = np.nonzero(scores >= limit[:, None])
                        hits.append((item + tile.first, ids[doc + start], scores[item, doc]))
                best = _best(tuple(np.concatenate(x) for x in zip(*hits)), k)
                counts = np.bincount(best[0], minlength=n_items)
                full = counts >= k
                least[full] = best[2][np.cumsum(counts)[full] - 1]  # ties may still win by their id
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "doc_id", "score"])

    return mapped(found, run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of (doc_id, text) for each item of (item_id, text), with their ranks."""
    spark = docs.sparkSession
    groups = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES) + 1
    results = []
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
        texts: dict[int | None, set[bytes]] = {}
        for row in own.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
            texts.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        names, wanted = zip(*((name, terms) for name, terms in texts.items() if terms)) if any(texts.values()) else ((), ())
        if not names:
            continue
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
        found = written(postings(docs, vocabulary), "lexical-postings")
        n, every, held = corpus_figures(found, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        numbers = [[vocabulary[t] for t in terms] for terms in wanted]
        tiles = [ItemTile(i, numbers[i : i + ITEMS_PER_TILE], weights) for i in range(0, len(numbers), ITEMS_PER_TILE)]
        item_ids = spark.createDataFrame(list(enumerate(names)), "item long, item_id long")
        results.append(ranked(found, tiles, len(names), n, every, k).join(item_ids, "item").drop("item"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", F.nullif("doc_id", F.lit(int(LAST_ID))).alias("doc_id"), "score")
