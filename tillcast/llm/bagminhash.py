"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is the multiset of its runs of `SHINGLE` words, ASCII letters in lower case; a shorter document
is one shingle.  Each shingle drives Poisson processes over its weight, cut into the shells (0,1], (1,2],
(2,4], (4,8] and so on, each with points at a rate equal to its width.  A point lies at a random height in
its shell and counts where the shingle's weight in the document reaches above it.  Every register of the
signature keeps the earliest point that falls to it; two documents agree in a register with a probability
equal to their weighted Jaccard similarity.  Points are drawn in order of time and a process ends as soon as
it is later than every register, so a signature costs little more than one draw a shingle.

Signatures are banded to find candidates.  Documents with equal multisets form one class from the start,
and a class takes part as its smallest document.  Inside a bucket of a band signatures are compared in the
task, and only each class's most similar partners leave it, to be verified by the exact overlap of the two
multisets.  A second pass takes every promising pair of a bucket whose classes are still in different groups,
so a large group costs a few pairs a member, and no link between groups is left untested.  There a finer sketch
decides which pairs leave the bucket, or two large groups that are somewhat alike would send all pairs between
them.  Buckets of more than `PART` classes are spread over tasks: the first pass compares them in parts, the
second one in tiles that bring every pair of different groups together.

Null, empty and blank texts have no shingles and stand alone.  Rows with equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.components import components
from tillcast.llm.tables import mapped, slices, written

SHINGLE = 5
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
SLICE_BYTES = 3 << 20
DRAWS = 60_000
PRIME = 0x9E3779B97F4A7C15
PARTNERS = 4
PART = 4096
LIKELY = 0.66  # 0.8 less about four standard errors of a signature's estimate
BINS = 1024
CLOSE = 0.74  # 0.8 less more than four standard errors of a sketch's estimate
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


LETTER = mixed(np.arange(1, 257, dtype=np.uint64))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts and the text each belongs to, in order."""
    return located_words(texts)[:2]


def located_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Also the start and end of each word in the texts joined by line feeds."""
    raw = np.frombuffer(b"\n".join([*texts, b""]).translate(LOWER), np.uint8)
    none = np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    if not len(raw):
        return none
    word = ~BLANK[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return none
    # a word's hash is a polynomial in its letters: a difference of running sums, shifted back to its start
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTER[raw] * _powers(PRIME, len(raw)), dtype=np.uint64)])
    back = _powers(pow(PRIME, -1, 2**64), len(raw))[starts]
    words = mixed((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))
    limits = np.cumsum([len(t) + 1 for t in texts])
    return words, np.searchsorted(limits, starts, side="right"), starts, ends


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts and the text each belongs to, in order."""
    words, owner = hashed_words(texts)
    if not len(words):
        return words, owner
    hashes = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        inside = np.zeros(len(words), bool)
        inside[: len(words) - i] = owner[i:] == owner[: len(words) - i]
        hashes += np.where(inside, np.roll(words, -i), np.uint64(0)) * np.uint64(PRIME + 2 * i)
        hashes = (hashes << np.uint64(7)) | (hashes >> np.uint64(57))
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    return mixed(hashes)[inside | first], owner[inside | first]


def weighted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, with the text and the number of times."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])) if len(hashes) else np.empty(0, int)
    return hashes[new], owner[new], np.diff(np.append(new, len(hashes)))


def signatures(hashes: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """A row of registers (point times) for each text; infinite where a text has no shingles."""
    registers = np.full(texts * REGISTERS, np.inf)
    latest = np.full(texts, np.inf)
    highest = int(np.ceil(np.log2(weights.max()))) if len(weights) else -1
    for shell in range(highest + 1):
        low, width = (0.0, 1.0) if shell == 0 else (2.0 ** (shell - 1), 2.0 ** (shell - 1))
        own = weights > low
        seed, doc, weight = mixed(hashes[own] + np.uint64(shell * 0x632BE59BD9B4E019 % 2**64)), owner[own], weights[own]
        time, drawn = np.zeros(len(seed)), np.zeros(len(seed), np.uint64)
        while len(seed):
            n = max(1, DRAWS // len(seed))
            draw = mixed(seed[:, None] + (drawn[:, None] + np.arange(1, n + 1, dtype=np.uint64)) * np.uint64(PRIME))
            waits = -np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / width
            times = np.cumsum(np.column_stack([time, waits]), axis=1)[:, 1:]
            other = mixed(draw ^ np.uint64(0xD6E8FEB86659FD93))
            height = low + width * ((other >> np.uint64(32)) * 2.0**-32)
            use = (times < latest[doc][:, None]) & (height < weight[:, None])
            place = doc[:, None] * REGISTERS + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(registers, place[use], times[use])
            latest = registers.reshape(-1, REGISTERS).max(1)
            time, drawn = times[:, -1], drawn + np.uint64(n)
            on = time < latest[doc]
            seed, doc, weight, time, drawn = (x[on] for x in (seed, doc, weight, time, drawn))
    return registers.reshape(-1, REGISTERS)


def _raw(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def signed(docs: DataFrame) -> DataFrame:
    """(doc_id, size: number of shingles, bag, bag2: hash of the multiset, bands, registers: a byte of each)

    of the documents that have shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            hashes, owner, weights = weighted(*shingles(_raw(batch.column("text"))))
            n = batch.num_rows
            table = signatures(hashes, owner, weights, n)
            size = np.bincount(owner, weights, n).astype(np.int64)
            bag = np.zeros((2, n), np.uint64)
            for i in range(2):
                np.add.at(bag[i], owner, mixed(hashes + np.uint64(i + 1)) * weights.astype(np.uint64))
            bits = table.view(np.uint64).reshape(n, BANDS, ROWS)
            bands = np.zeros((n, BANDS), np.uint64)
            for i in range(ROWS):
                bands = mixed(bands * np.uint64(PRIME) + bits[:, :, i])
            bands = (bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(PRIME)).view(np.int64)
            some = np.flatnonzero(size)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(bands[some].ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(some)), pa.array(size[some]), *(pa.array(b[some].view(np.int64)) for b in bag), lists, pa.array([r.tobytes() for r in (bits.reshape(n, -1)[some] & np.uint64(255)).astype(np.uint8)], pa.binary())], ["doc_id", "size", "bag", "bag2", "bands", "registers"])

    return mapped(docs.select("doc_id", "text"), run, "doc_id long, size long, bag long, bag2 long, bands array<long>, registers binary")


def bags(docs: DataFrame) -> DataFrame:
    """(doc_id, bag): a sorted 32-bit hash for each shingle and occurrence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            hashes, owner, weights = weighted(*shingles(_raw(batch.column("text"))))
            nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
            owner = np.repeat(owner, weights)
            keys = mixed(np.repeat(hashes, weights) + nth.astype(np.uint64) * np.uint64(PRIME)) >> np.uint64(32)
            keys = keys[np.lexsort((keys, owner))].astype("<u4")
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["doc_id", "bag"])

    return mapped(docs.select("doc_id", "text"), run, "doc_id long, bag binary")


def similarities(pairs: DataFrame, bag_of: DataFrame) -> DataFrame:
    """The weighted Jaccard similarity of each pair (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                found.append(shared / (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])

    first, second = bag_of.select(F.col("doc_id").alias("a"), F.col("bag").alias("x")), bag_of.select(F.col("doc_id").alias("b"), F.col("bag").alias("y"))
    return mapped(pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y"), run, "a long, b long, similarity double")


def sketches(bag_of: DataFrame) -> DataFrame:
    """(doc_id, sketch): a byte of the least hash in each of `BINS` ranges of hashes, 0 where there is none.

    A short document has hardly two hashes in a range, so its estimates are nearly exact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.zeros((batch.num_rows, BINS), np.uint8)
            for row, bag in zip(table, batch.column("bag").to_pylist()):
                keys = np.frombuffer(bag, "<u4")
                places, first = np.unique(keys // (2**32 // BINS), return_index=True)
                row[places] = keys[first] % 255 + 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([row.tobytes() for row in table], pa.binary())], ["doc_id", "sketch"])

    return mapped(bag_of.select("doc_id", "bag"), run, "doc_id long, sketch binary")


def _close(table: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs (a, b) of rows of a table of sketches may reach the threshold."""
    out = np.zeros(len(a), bool)
    for start in range(0, len(a), 4096):
        x, y = table[a[start : start + 4096]], table[b[start : start + 4096]]
        out[start : start + 4096] = ((x == y) & (x > 0)).sum(1) >= CLOSE * ((x | y) > 0).sum(1)
    return out


def _compared(registers: np.ndarray, groups: np.ndarray, most: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Promising pairs of rows of different groups and their estimates; with `most`, only each row's best partners."""
    left, right, estimates = [], [], []
    for start in range(0, len(groups), 64):
        here = slice(start, start + 64)
        alike = (registers[here, None] == registers).mean(2)
        alike[groups[here, None] == groups] = 0
        if most and len(groups) > most:
            # near copies tie by the thousand: a hash of both classes, less than a register's worth, picks among them
            names = groups.astype(np.uint64)
            chosen = alike + (mixed(mixed(names[here, None]) ^ names) >> np.uint64(11)) * (2.0**-54 / REGISTERS)
            alike[chosen < np.partition(chosen, -most, axis=1)[:, -most, None]] = 0
        a, b = np.nonzero(alike >= LIKELY)
        left.append(a + start)
        right.append(b)
        estimates.append(alike[a, b])
    return np.concatenate(left), np.concatenate(right), np.concatenate(estimates)


def candidates(members: DataFrame, schema: str, choose) -> DataFrame:
    """Pairs that `choose(columns)` finds among the members of each tile (band, tile) of a bucket.

    Each tile is read by one task, whole.  The tile number keeps this shuffle apart from joins on the band before
    it: Spark would drop a shuffle that repeats theirs, and adaptive execution may split a bucket of those.
    """
    names = members.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: list) -> pa.RecordBatch:
            found = choose(dict(zip(names, zip(*rows))))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], [field.split()[0] for field in schema.split(", ")])

        rows: list = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[:2] != rows[-1][:2]:
                    yield pairs(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield pairs(rows)

    return mapped(members.repartition("band", "tile").sortWithinPartitions("band", "tile"), run, schema)


def _table(rows: tuple) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def best_partners(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each class and its `PARTNERS` most similar ones over all bands."""

    def choose(rows: dict) -> tuple:
        ids = np.array(rows["doc_id"])
        a, b, alike = _compared(_table(rows["registers"]), ids, PARTNERS)
        return ids[a], ids[b], alike

    tile = F.pmod(F.xxhash64("doc_id", "band"), F.ceil(F.col("n") / PART)).alias("tile")
    found = candidates(buckets.select("band", tile, "doc_id", "registers"), "a long, b long, alike double", choose)
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("alike"), "b"))
    found = found.distinct().withColumn("n", best).where(F.col("n") <= PARTNERS)
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def tiled(grouped: DataFrame) -> DataFrame:
    """Members (band, doc_id, group) of buckets with several groups, dealt to tiles where all pairs of groups meet.

    A bucket of up to `PART` members is one tile.  In a larger one, members of its largest group are cut into
    `p` blocks and all others into `q`; each block of the others meets each block of either kind in a tile.
    Members of the largest group never meet each other, so a huge group is sent `q` times, which is mostly once.
    """
    sizes = grouped.groupBy("band", "group").agg(F.count("*").alias("n")).groupBy("band").agg(F.sum("n").alias("all"), F.max(F.struct("n", "group")).alias("main"))
    row = grouped.join(sizes.where("main.n < all"), "band")
    row = row.withColumn("p", F.ceil(F.col("main.n") / PART)).withColumn("q", F.ceil((F.col("all") - F.col("main.n")) / PART))
    inside = F.col("group") == F.col("main.group")
    row = row.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.when(inside, F.col("p")).otherwise(F.col("q"))))
    p, q, block = F.col("p"), F.col("q"), F.col("block")
    others, mains = F.sequence(F.lit(0).cast("long"), q - 1), F.sequence(q, q + p - 1)
    met = F.concat(F.transform(others, lambda i: F.least(i, block) * (p + q) + F.greatest(i, block)), F.transform(mains, lambda i: block * (p + q) + i))
    tiles = F.when(F.col("all") <= PART, F.array(F.lit(0).cast("long"))).when(inside, F.transform(others, lambda i: i * (p + q) + q + block)).otherwise(met)
    return row.select("band", F.explode(tiles).alias("tile"), *(c for c in grouped.columns if c != "band"))


def pairs_between_groups(grouped: DataFrame, classes: DataFrame, bag_of: DataFrame) -> DataFrame:
    """All pairs (a, b) of classes in different groups that share a bucket and may reach the threshold.

    A pair leaves the first of its common buckets only.
    """

    def choose(rows: dict) -> tuple:
        ids, bands = np.array(rows["doc_id"]), np.array(rows["bands"])
        a, b, _ = _compared(_table(rows["registers"]), np.array(rows["group"]), None)
        a, b = a[ids[a] > ids[b]], b[ids[a] > ids[b]]
        first = np.zeros(len(a), bool)
        for start in range(0, len(a), 4096):
            here = slice(start, start + 4096)
            same = bands[a[here]] == bands[b[here]]
            first[here] = bands[a[here], same.argmax(1)] == rows["band"][0]
        a, b = a[first], b[first]
        close = _close(_table(rows["sketch"]), a, b)
        return ids[a[close]], ids[b[close]]

    members = tiled(grouped).join(sketches(bag_of), "doc_id").join(classes.select("doc_id", "bands"), "doc_id")
    return candidates(members.select("band", "tile", "doc_id", "group", "registers", "sketch", "bands"), "a long, b long", choose).distinct()


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: the smallest document of its group, and whether it is that document."""
    sizes = written(signed(docs), "signatures")
    bag = ["bag", "bag2", "size"]
    classes = written(sizes.groupBy(*bag).agg(F.min_by(F.struct("doc_id", "bands", "registers"), "doc_id").alias("first")).select(*bag, "first.*"), "classes")
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = written(banded.join(shared, "band").join(classes.select("doc_id", "registers"), "doc_id"), "buckets")
    some = buckets.select("doc_id").distinct()
    # the ids grow with the documents, so they are never broadcast
    bag_of = written(bags(docs.select("doc_id", "text").join(some.hint("merge"), "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "bags")

    pairs = written(best_partners(buckets), "candidates")
    links = written(similarities(pairs, bag_of).where(F.col("similarity") >= threshold), "links")
    groups = components(links)
    grouped = buckets.drop("n").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")).drop("component")
    rest = pairs_between_groups(grouped, classes, bag_of).join(pairs, ["a", "b"], "left_anti")
    more = written(similarities(rest, bag_of).where(F.col("similarity") >= threshold), "links")
    if not more.isEmpty():
        groups = components(links.union(more))
    first = classes.join(groups, classes["doc_id"] == groups["node"], "left").select(*bag, F.coalesce("component", "doc_id").alias("group_id"))
    known = sizes.select("doc_id", *bag).join(first, bag).groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    group = F.coalesce("group_id", "doc_id")
    return docs.select("doc_id").join(known, "doc_id", "left").select("doc_id", group.alias("group_id"), F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))
