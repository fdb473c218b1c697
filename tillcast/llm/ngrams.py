"""Scoring texts with one-, two- and three-word sequences counted in the same corpus.

Words are runs of characters other than ASCII white space, with A-Z in lower case; an end token closes each
text and also stands before its first word.  Texts are packed into slices.  A slice counts its distinct
sequences and sends each once, so a very common word costs one entry a slice.  Sequences are dealt to shards by
the hash of their first two steps (the root and a word, or two words), which spreads the successors of a common word
over all shards.  A shard builds a trie of the training counts and looks up all sequences sent to it:

* level one holds the first two steps, with a monotone pointer to the start of each one's successors, in
  Elias-Fano form;
* level two holds the successors, sorted inside each one's range, and their smoothed probabilities as 16-bit codes.

Both lie in a memory-mapped file without a name.  Counts and codes go back to the slices, where each token is scored,
so neither counts nor trie ever have to fit one machine.  Level one keeps exact counts, from which the probabilities of
single words and pairs follow.

The probability of a token after two words is its share of what followed them, smoothed by imagined tokens
dealt by its probability after one word; that one is smoothed by the token's own (add-one) in the same way.  The
imagined tokens grow with the count of what stands before, as the number of its different successors does.
A code is at most 0.025% off its probability.
Null and empty texts are the end token alone.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.bagminhash import hashed_words, mixed
from tillcast.llm.tables import mapped, slices, written

END = np.uint64(0x5851F42D4C957F2D)
ROOT = np.uint64(0x14057B7EF767814F)
LAST, ALONE = 0, 1  # in place of a successor: the text ends, or the sequence is a single word
GROWTH = 0.8
CODES_PER_E = 2048  # codes for each factor of e between probabilities
SLICE_BYTES = 4 << 20
HASHED_BYTES = 512 << 10  # hashing takes some thirty bytes for each letter
SLICES_PER_SHARD = 2
SHARDS_PER_TASK = 8
SLICES_PER_TASK = 4
PASSES = 2  # the sequences are sent in two parts, so that only one part is on disk at a time
PACKED = "batch long, documents binary"
SENT = "shard int, batch long, firsts binary, kinds binary, successors binary, times binary"
COUNTED = "batch long, shard int, firsts binary, sequences binary, train_tokens long, train_words long"


class EliasFano:
    """A non-decreasing sequence: low bits packed as integers, high bits in unary."""

    def __init__(self, values: np.ndarray):
        top = int(values[-1]) if len(values) else 0
        self.shift = max(0, int(np.log2(max(top, 1) / max(len(values), 1)))) if top > len(values) else 0
        self.low = (values & ((1 << self.shift) - 1)).astype(np.uint8 if self.shift <= 8 else np.uint16 if self.shift <= 16 else np.uint32)
        bits = np.zeros(((top >> self.shift) + len(values)) // 64 * 64 + 64, np.uint8)
        bits[(values >> self.shift) + np.arange(len(values))] = 1
        self.high = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(1, dtype=np.int64))])

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        out = np.empty(len(index), np.int64)
        for start in range(0, len(index), 1 << 16):
            i = index[start : start + (1 << 16)]
            row = np.searchsorted(self.before, i, side="right") - 1
            ones = np.cumsum(np.unpackbits(self.high[row], axis=1, bitorder="little"), axis=1, dtype=np.uint8)
            place = (ones > (i - self.before[row])[:, None]).argmax(1)
            out[start : start + len(i)] = ((row * 64 + place - i) << self.shift) | self.low[i]
        return out


def memory_mapped(array: np.ndarray) -> np.ndarray:
    """The array in a file that has no name and goes with the last use of it."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


def planes(values: np.ndarray) -> bytes:
    """First bytes of all values, then second bytes and so on, which compress better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def imagined(count):
    """Number of imagined tokens after words that were counted so often."""
    return 1 + count**GROWTH


def _left(before):
    """Share of the probability after words that their imagined tokens hold."""
    return imagined(before) / (before + imagined(before))


def coded(probability: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes on a logarithmic scale; 0 stands for nothing seen."""
    return np.maximum(65535 + np.rint(np.log(probability) * CODES_PER_E), 1).astype(np.uint16)


def decoded(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp((codes.astype(np.float64) - 65535) / CODES_PER_E), 0.0)


class Trie:
    """First steps of a shard and their successors, from the training counts of (rank of the first steps, successor)."""

    def __init__(self, ranks: np.ndarray, successors: np.ndarray, times: np.ndarray, firsts: int):
        keys, place = np.unique((ranks.astype(np.uint64) << np.uint64(32)) | successors, return_inverse=True)
        self.counts = np.bincount(ranks, times, firsts).astype(np.int64)
        pointers = EliasFano(np.concatenate([[0], np.cumsum(np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=firsts))]))
        pointers.high, pointers.low = memory_mapped(pointers.high), memory_mapped(pointers.low)
        self.pointers = pointers
        self.successors = memory_mapped((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        before = self.counts[(keys >> np.uint64(32)).astype(np.int64)]
        self.codes = memory_mapped(coded(np.bincount(place, times, len(keys)) / (before + imagined(before))))

    def sequences(self, ranks: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Code of each sequence's last step: its probability without the share of imagined tokens."""
        if not len(self.successors):
            return np.zeros(len(ranks), np.uint16)
        bounds = self.pointers[np.arange(len(self.counts) + 1)]
        low, end = bounds[ranks], bounds[ranks + 1]
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            less = open_ & (self.successors[np.minimum(middle, len(self.successors) - 1)] < successors)
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        at = np.minimum(low, len(self.successors) - 1)
        return np.where((low < end) & (self.successors[at] == successors), self.codes[at], 0).astype(np.uint16)


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and their owners, worked out for a few texts at a time."""
    cuts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // HASHED_BYTES)) + 1
    parts = [(a, *hashed_words(texts[a:b])) for a, b in zip([0, *cuts], [*cuts, len(texts)])]
    return np.concatenate([words for _, words, _ in parts]), np.concatenate([owner + a for a, _, owner in parts])


class Sequences:
    """Distinct sequences of a slice, sorted by the hash of their first two steps, and where its tokens use them."""

    def __init__(self, texts: list[bytes | None]):
        words, owner = _hashed([t or b"" for t in texts])
        self.lengths = np.bincount(owner, minlength=len(texts)) + 1
        self.ends = np.cumsum(self.lengths) - 1
        self.starts = self.ends - self.lengths + 1
        symbols = np.full(self.lengths.sum(), END)
        inner = np.ones(len(symbols), bool)
        inner[self.ends] = False
        symbols[inner] = words
        before = np.roll(symbols, 1)  # an end token stands before each text
        following = np.maximum(np.roll(symbols, -1) >> np.uint64(32), np.uint64(2))
        following[self.ends] = LAST
        firsts = np.concatenate([mixed(symbols ^ ROOT), mixed(mixed(before) + symbols)])
        self.firsts, self.first_of = np.unique(firsts, return_inverse=True)
        successors = np.concatenate([np.full(len(symbols), ALONE, np.uint64), following])
        keys, self.sequence_of = np.unique((self.first_of.astype(np.uint64) << np.uint64(32)) | successors, return_inverse=True)
        self.kinds = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(self.firsts)).astype(np.uint32)
        self.successors = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about SLICE_BYTES from smaller and larger ones."""
    held: list[pa.RecordBatch] = []
    for batch in slices(batches, SLICE_BYTES):
        if held and sum(b.nbytes for b in held) + batch.nbytes > SLICE_BYTES:
            yield pa.concat_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of documents, each compressed into one value."""
    from pyspark import TaskContext

    name = TaskContext.get().partitionId() << 32
    for batch in _gathered(batches):
        name += 1
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["batch", "documents"])


def _unpacked(documents: bytes) -> tuple[pa.Array, np.ndarray, Sequences]:
    """Ids, marks and sequences of a slice."""
    batch = pa.ipc.open_stream(documents).read_next_batch()
    return batch.column("doc_id"), batch.column("held_out").to_numpy() == 1, Sequences(batch.column("text").cast(pa.binary()).to_pylist())


def _sent(shards: int, part: int):
    """Sequences of each slice for every shard of one part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, held_out, found = _unpacked(row["documents"])
            trained = np.tile(np.repeat(~held_out, found.lengths), 2)
            times = np.bincount(found.sequence_of, trained, len(found.successors)).astype(np.uint32)
            # shards are ranges of the hash
            cuts = np.searchsorted(((found.firsts >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32), np.arange(shards + 1))
            places = np.concatenate([[0], np.cumsum(found.kinds, dtype=np.int64)])[cuts]
            # neighbouring hashes share their first bits, so their differences compress better
            rows = [{"shard": s, "batch": row["batch"], "firsts": planes(np.diff(found.firsts[a:b], prepend=np.uint64(0))), "kinds": planes(found.kinds[a:b]),
                     "successors": planes(found.successors[x:y]), "times": planes(times[x:y])}
                    for s, (a, b, x, y) in enumerate(zip(cuts, cuts[1:], places, places[1:])) if b > a and s * PASSES // shards == part]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.int32()), ("batch", pa.int64()), *((c, pa.binary()) for c in ("firsts", "kinds", "successors", "times"))]))

    return run


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the trie of each shard and look up the sequences of each slice."""
    names = [c.split()[0] for c in COUNTED.split(", ")]

    def shard(rows: list[dict]) -> pa.RecordBatch:
        firsts = [np.cumsum(from_planes(r["firsts"], np.uint64), dtype=np.uint64) for r in rows]
        known = np.unique(np.concatenate(firsts))
        own = [np.searchsorted(known, f) for f in firsts]
        ranks = [np.repeat(o, from_planes(r["kinds"], np.uint32)) for o, r in zip(own, rows)]
        successors, times = ([from_planes(r[c], np.uint32) for r in rows] for c in ("successors", "times"))
        every = np.concatenate(ranks), np.concatenate(successors), np.concatenate(times)
        used = every[2] > 0
        trie = Trie(*(x[used] for x in every), len(known))
        alone = used & (every[1] == ALONE)
        totals = int(every[2][alone].sum(dtype=np.int64)), len(np.unique(every[0][alone]))
        # all at once, so that the pointers are read once a shard and not once a slice
        sequences = np.split(trie.sequences(*every[:2]), np.cumsum([len(r) for r in ranks])[:-1])
        columns = [r["batch"] for r in rows], [r["shard"] for r in rows], [planes(trie.counts[o]) for o in own], [planes(c) for c in sequences]
        first_only = [pa.array([t] + [0] * (len(rows) - 1), pa.int64()) for t in totals]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary())), *first_only], names)

    for _, rows in groupby(_rows(batches), itemgetter("shard")):
        yield shard(list(rows))


def _scored(train_tokens: int, train_words: int):
    """Score the documents of each slice, whose row comes before the counts of its sequences."""

    def scored(rows: list[dict]) -> pa.RecordBatch:
        ids, held_out, found = _unpacked(rows[0]["documents"])
        firsts = np.concatenate([from_planes(r["firsts"], np.int64) for r in rows[1:]])
        codes = np.concatenate([from_planes(r["sequences"], np.uint16) for r in rows[1:]])
        n = len(found.first_of) // 2
        one, two = firsts[found.first_of[:n]], firsts[found.first_of[n:]]
        three = np.roll(decoded(codes)[found.sequence_of[n:]], 1)
        base = (one + 1.0) / (train_tokens + train_words + 1)
        before = np.roll(one, 1)
        after_one = two / (before + imagined(before)) + _left(before) * base
        after_two = three + _left(np.roll(two, 1)) * after_one
        after_two[found.starts] = after_one[found.starts]
        sums = [np.add.reduceat(x, found.starts) for x in ((one > 0).astype(np.int64), np.log10(base), np.log10(after_two))]
        return pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(held_out), pa.array(found.lengths), *map(pa.array, sums)],
                                          ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), itemgetter("batch")):
            yield scored(list(rows))

    return run


@contextmanager
def _settings(spark: SparkSession) -> Iterator[None]:
    """Exchange few rows with Python at a time, as rows here hold megabytes, and drop shuffled data once a table is written."""
    own = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES), "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: spark.conf.get(name) for name in own}
    try:
        for name, value in own.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents where `held_out` is false or null, and score all."""
    with _settings(docs.sparkSession):
        return _scores(docs, held_out)


def _scores(docs: DataFrame, held_out: Column) -> DataFrame:
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).cast("int").alias("held_out"))
    packed = written(mapped(marked, _packed, PACKED), "ngram-slices")
    n_slices, partitions = packed.count(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # several shards a task even out what the hash deals to each
    shards = max(SHARDS_PER_TASK * partitions, n_slices // SLICES_PER_SHARD)
    counted = None
    for part in range(PASSES):
        sent = mapped(packed, _sent(shards, part), SENT).repartition(max(partitions, shards // SHARDS_PER_TASK // PASSES), "shard")
        found = written(mapped(sent.sortWithinPartitions("shard", "batch"), _looked_up, COUNTED), "ngram-counts", codec="zstd")
        counted = found if counted is None else counted.unionByName(found)
    total = counted.agg(F.coalesce(F.sum("train_tokens"), F.lit(0)).alias("n"), F.coalesce(F.sum("train_words"), F.lit(0)).alias("v")).first()
    both = packed.withColumn("shard", F.lit(-1)).unionByName(counted.drop("train_tokens", "train_words"), allowMissingColumns=True)
    by_slice = both.repartition(max(partitions, n_slices // SLICES_PER_TASK), "batch").sortWithinPartitions("batch", "shard")
    scored = mapped(by_slice, _scored(total["n"], total["v"]), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return written(scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total["n"]).cast("long").alias("train_tokens"), "base_score", "score"), "ngram-scores")
