"""Byte-level BPE: encode texts to token ids and decode ids to text.

Each short word is merged on a contiguous rank array: the word's parts and the ranks of its adjacent
pairs lie side by side, the lowest rank is found by scanning, its boundary is deleted and the two
neighbouring ranks are refreshed.  New words of equal length share one matrix, a word to a row, so each
step works on all of them at once.  Words beyond `LONG_WORD` parts take a heap instead, so a text
without spaces costs n log n rather than n squared.

Null and empty texts give no ids.  Strings of special tokens inside a text become those tokens, as the
tokenizer file declares them.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.tables import mapped, slices, texts_of

NO_MERGE = 1 << 60
LONG_WORD = 200
CACHED_WORDS = 300_000

# Unicode white space, spelled out because Python's \s also takes the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
# A space belongs to the word after it; other white space stands alone.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def pieces(chunk: str) -> list[str]:
    """Words, numbers and signs of a chunk, each merged on its own."""
    if chunk.lstrip(" ").isalpha():
        return [chunk]
    if chunk[-1] in ".,;:!?" and chunk[:-1].lstrip(" ").isalpha():
        return [chunk[:-1], chunk[-1]]
    return PIECES.findall(chunk)


class ByteBpe:
    """A byte-level BPE vocabulary read from a `tokenizers` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.byte_ids = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.words: dict[str, bytes] = {}  # ids of the chunks seen so far; when full, only those in use stay
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        # the last entry answers for pairs that do not merge
        self.pairs, self.pair_ranks = np.append(pairs[order], -1), np.append(order, NO_MERGE)
        self.merged_ids = np.array(self.merged, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.searchsorted(self.pairs[:-1], keys)
        return self.pair_ranks[np.where(self.pairs[at] == keys, at, -1)]

    def _merge_short(self, parts: np.ndarray) -> list[bytes]:
        """Merge words of equal length, one to a row of `parts`."""
        out = np.empty(len(parts), object)
        rows = np.arange(len(parts))
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while True:
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), int)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_MERGE)
            done = lowest == NO_MERGE
            if done.any():
                width, whole = parts.shape[1] * 4, np.ascontiguousarray(parts[done], "<u4").tobytes()
                out[rows[done]] = [whole[i : i + width] for i in range(0, len(whole), width)]
                rows, parts, ranks, at, lowest = (x[~done] for x in (rows, parts, ranks, at, lowest))
            if not len(rows):
                return out.tolist()
            each = np.arange(len(rows))
            parts[each, at] = self.merged_ids[lowest]
            keep = np.ones(parts.shape, bool)
            keep[each, at + 1] = False
            parts = parts[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for shift in (-1, 0):  # the pairs that end and start with the merged part
                there = np.flatnonzero((at + shift >= 0) & (at + shift < ranks.shape[1]))
                i = at[there] + shift
                ranks[there, i] = self._ranks(parts[there, i], parts[there, i + 1])

    def _merge_long(self, parts: list[int]) -> bytes:
        n = len(parts)
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        ranks_of = self.ranks.get
        heap = [(rank, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := ranks_of(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (rank := ranks_of(pair := (parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (rank, left, pair))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks that are not known yet."""
        whole = {c for c in chunks if c.lstrip(" ").isalpha()}  # most chunks are one piece
        pieces_of = {c: pieces(c) for c in chunks - whole}
        every = whole.union(*pieces_of.values())
        by_length: dict[int, list[str]] = {}
        for piece in every.difference(self.words):
            by_length.setdefault(len(piece.encode()), []).append(piece)
        ids = {piece: self.words[piece] for piece in every.intersection(self.words)}
        for length, group in by_length.items():
            parts = self.byte_ids[np.frombuffer("".join(group).encode(), np.uint8)].reshape(-1, length)
            ids.update(zip(group, self._merge_short(parts) if length <= LONG_WORD else map(self._merge_long, parts.tolist())))
        self.words.update(zip(whole, map(ids.__getitem__, whole)))
        self.words.update((c, b"".join(map(ids.__getitem__, p))) for c, p in pieces_of.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        split = self.special_pattern.split if self.special_pattern else lambda text: [text]
        chunks = [[c for i, part in enumerate(split(t)) for c in ([part] if i % 2 else CHUNKS.findall(part))] if self._has_special(t) else CHUNKS.findall(t) for t in texts]
        used = set().union(*chunks)
        new = used.difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words = {c: self.words[c] for c in used.intersection(self.words)}
        self._learn(new.difference(self.special))
        self.words.update((token, np.array([i], "<u4").tobytes()) for token, i in self.special.items())
        return [b"".join(map(self.words.__getitem__, c)) for c in chunks]

    def _has_special(self, text: str) -> bool:
        return self.special_pattern is not None and self.special_pattern.search(text) is not None


class ByteTable:
    """The bytes that each id of a byte-level vocabulary stands for."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        bytes_of = {letter: b for b, letter in byte_letters().items()}
        known = {i: bytes(bytes_of[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in special} | special
        self.table = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of an array of id buffers; bytes that are no valid UTF-8 become U+FFFD."""
        buffers = [b or b"" for b in ids.to_pylist()]
        offsets = np.cumsum([0, *(len(b) // 4 for b in buffers)])
        tokens = self.table.take(pa.array(np.frombuffer(b"".join(buffers), "<u4")))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), tokens), pa.scalar(b"", pa.large_binary()))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())


@functools.lru_cache(2)
def byte_table(path: str) -> ByteTable:
    return ByteTable(path)


@functools.lru_cache(2)
def tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path)


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    keep = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), column], [*keep, name])


def encode(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column `ids`: each text's token ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tokenizer_path)
        for batch in slices(batches):
            yield _replaced(batch, ids, pa.array(bpe.encode(texts_of(batch.column(text))), pa.binary()))
        bpe.words.clear()  # the worker may go on to other work

    return mapped(df, run, _with(df, ids, T.BinaryType()))


def decode(df: DataFrame, tokenizer_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column `decoded`: the text that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(tokenizer_path)
        for batch in slices(batches):
            yield _replaced(batch, decoded, table.decode(batch.column(ids)))

    return mapped(df, run, _with(df, decoded, T.StringType()))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    both = decode(encode(docs.select("doc_id", "text"), tokenizer_path).drop("text"), tokenizer_path)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
