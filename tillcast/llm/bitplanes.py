"""Token files of byte planes: ids of all documents in a row, in fixed-size blocks.

A block's ids are written as little-endian unsigned 32-bit integers and transposed, so that all lowest
bytes come first, then all second bytes, and so on (or bit by bit).  Each plane is compressed with
zstandard on its own; planes of high bytes are mostly zeros and nearly vanish.  A shard is a run of
consecutive documents; its table rows are its blocks, each with the chunk index (compressed size of
every plane) and the ids and starts of the documents that begin in it.  Spark's Parquet writer commits
the shards, so a lost or repeated task leaves no half-written file.

Null and empty texts hold the end id alone.  Documents with equal ids follow each other by a hash of their text.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from tillcast.llm.bagminhash import located_words
from tillcast.llm.tables import mapped, slices, written

BLOCK_IDS = 1 << 16
SIGNS = ".,;:!?"
WORD_END = "</w>"
LONG_WORD = 256  # bytes
CACHED_WORDS = 2_000_000  # about 25 bytes each
BLOCKS = "shard int, block int, first_id long, n_ids int, plane_bytes array<int>, planes binary, doc_ids array<long>, doc_starts array<long>"
INDEX = "doc_id long, shard int, start long, n_tokens long, ids_crc32 long"


class WordEncoder:
    """Encodes texts whose tokenizer makes them lower case and drops white space, asking the tokenizers library once for each new word.

    Words are found and told apart by hashes in numpy; their ids lie in one array, from which each text's are gathered.
    Texts that may hold a special token's name, or a very long word, go to the library whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.clear()

    def clear(self) -> None:
        self.words, self.starts, self.ids = np.empty(0, np.uint64), np.zeros(1, np.int64), np.empty(0, "<u4")

    def _asked(self, texts: list[str]) -> list[np.ndarray]:
        found = [e.ids for part in range(0, len(texts), 10_000) for e in self.tokenizer.encode_batch_fast(texts[part : part + 10_000], add_special_tokens=False)]
        return [np.array(ids, "<u4") for ids in found]

    def _asked_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words made of letters: asked for in one text, since each ends with a token that closes a word."""
        found = []
        for start in range(0, len(words), 1000):
            part = words[start : start + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            rows = np.split(ids, np.flatnonzero(self.closing[ids]) + 1)
            found += rows[:-1] if len(rows) == len(part) + 1 else self._asked(part)
        return found

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        """Add new words; a sign at the end of letters is a token of its own, so that a word is asked for once with all its signs."""
        signs = [t[-1] if t[-1] in SIGNS and t[:-1].lower().isalpha() else "" for t in texts]
        bare = [t[:-1] if s else t for t, s in zip(texts, signs)]
        letters = list({t for t, s in zip(bare, signs) if s or t.lower().isalpha()})
        ids_of = dict(zip(letters, self._asked_words(letters)))
        others = list({*SIGNS, *bare}.difference(ids_of))
        ids_of.update(zip(others, self._asked(others)))
        found = [x for t, s in zip(bare, signs) for x in ((ids_of[t], ids_of[s]) if s else (ids_of[t],))]
        lengths = np.fromiter(((len(ids_of[t]) + len(ids_of[s]) if s else len(ids_of[t])) for t, s in zip(bare, signs)), np.int64, len(texts))
        lengths = np.concatenate([np.diff(self.starts), lengths])
        words, ids = np.concatenate([self.words, words]), np.concatenate([self.ids, *found])
        order = np.argsort(words)
        self.words, self.ids = words[order], ids[gathered((np.cumsum(lengths) - lengths)[order], lengths[order])]
        self.starts = np.concatenate([[0], np.cumsum(lengths[order])])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids."""
        words, owner, starts, ends = located_words(texts)
        whole = np.array([b"<|" in t for t in texts], bool)
        whole[owner[ends - starts > LONG_WORD]] = True
        own = ~whole[owner]
        words, owner, starts, ends = (x[own] for x in (words, owner, starts, ends))
        words, first, word_of = np.unique(words, return_index=True, return_inverse=True)
        if len(self.words) > CACHED_WORDS:
            self.clear()
        new = ~np.isin(words, self.words, assume_unique=True)
        if new.any():
            joined = b"\n".join([*texts, b""])
            self._learn(words[new], [joined[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at = np.searchsorted(self.words, words)[word_of]
        lengths = self.starts[at + 1] - self.starts[at]
        ids, counts = self.ids[gathered(self.starts[at], lengths)], np.bincount(owner, lengths, len(texts)).astype(np.int64)
        if whole.any():
            asked = iter(self._asked([texts[i].decode() for i in np.flatnonzero(whole)]))
            rows = [next(asked) if w else part for w, part in zip(whole, np.split(ids, np.cumsum(counts)[:-1]))]
            ids, counts = np.concatenate(rows), np.array(list(map(len, rows)))
        return ids, counts


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of runs of the given lengths, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@functools.lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pack(ids: np.ndarray, bits: bool = False) -> tuple[list[int], bytes]:
    """Compressed planes of a block of ids: the size of each, and their bytes."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        planes = np.packbits(np.unpackbits(raw, axis=1, bitorder="little").T, axis=1)
    else:
        planes = raw.T
    packed = [zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(p).tobytes()) for p in planes]
    return [len(p) for p in packed], b"".join(packed)


def unpack(sizes: list[int], planes: bytes, n_ids: int) -> np.ndarray:
    """The ids of a block."""
    ends = np.cumsum(sizes)
    raw = [np.frombuffer(zstandard.ZstdDecompressor().decompress(planes[end - size : end]), np.uint8) for size, end in zip(sizes, ends)]
    if len(raw) == 32:
        bits = np.array([np.unpackbits(p, count=n_ids) for p in raw]).T
        return np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")
    return np.ascontiguousarray(np.array(raw).T).reshape(-1).view("<u4")


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, bits: bool = False) -> DataFrame:
    """Tokenize (doc_id, text) in ascending order of doc_id and write the blocks; returns the table written."""
    schema = to_arrow_schema(_parse_datatype_string(BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, block, first, held = TaskContext.get().partitionId(), 0, 0, np.empty(0, "<u4")
        waiting: list[tuple[int, int]] = []  # documents whose first id is not yet written

        def blocks(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal block, first, held, waiting
            while len(held) >= BLOCK_IDS or last and len(held):
                ids, held = held[:BLOCK_IDS], held[BLOCK_IDS:]
                here = [w for w in waiting if w[1] < first + len(ids)]
                waiting = waiting[len(here) :]
                sizes, planes = pack(ids, bits)
                row = {"shard": shard, "block": block, "first_id": first, "n_ids": len(ids), "plane_bytes": sizes, "planes": planes}
                yield pa.RecordBatch.from_pylist([row | {"doc_ids": [w[0] for w in here], "doc_starts": [w[1] for w in here]}], schema)
                block, first = block + 1, first + len(ids)

        for batch in slices(batches, 4 << 20):
            ids, counts = word_encoder(tokenizer_path).encode([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
            starts = first + len(held) + np.cumsum([0, *(counts + 1)])
            waiting += zip(batch.column("doc_id").to_pylist(), starts.tolist())
            held = np.concatenate([held, np.insert(ids, np.cumsum(counts), end_id)])
            yield from blocks(False)
        yield from blocks(True)

    order = ["doc_id", "tie"]
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    return written(mapped(ordered, run, BLOCKS), "token-blocks")


def read_documents(blocks: DataFrame) -> DataFrame:
    """Read the blocks back: each document's place, number of ids and their CRC-32."""
    schema = to_arrow_schema(_parse_datatype_string(INDEX))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, done = None, []  # the open document: id, shard, start, ids so far, CRC so far

        def closed() -> dict:
            return dict(zip(("doc_id", "shard", "start", "n_tokens", "ids_crc32"), doc))

        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["plane_bytes"], row["planes"], row["n_ids"])
                if doc and doc[1] != row["shard"]:
                    done.append(closed())
                    doc = None
                cuts = [s - row["first_id"] for s in row["doc_starts"]] + [len(ids)]
                if cuts[0]:
                    doc = (*doc[:3], doc[3] + cuts[0], zlib.crc32(ids[: cuts[0]], doc[4]))
                for doc_id, start, a, b in zip(row["doc_ids"], row["doc_starts"], cuts, cuts[1:]):
                    if doc:
                        done.append(closed())
                    doc = (doc_id, row["shard"], start, b - a, zlib.crc32(ids[a:b]))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if doc:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    places = mapped(blocks.repartition("shard").sortWithinPartitions("shard", "block"), run, INDEX)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    offsets = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return places.join(offsets, "shard").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
