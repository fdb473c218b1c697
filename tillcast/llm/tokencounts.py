"""Token counts of texts from a sentencepiece model or a tokenizers file, without keeping the ids.

Texts are encoded by the library in batches of about equal size in bytes, so that a few long texts never make one
batch much heavier than the next, and only lengths leave the task.  A text longer than `LONG` characters is cut first, where no
piece can span the cut: before a single space or a run of them.  That holds for sentencepiece models that leave the text as it
is and have no piece with a space inside; other tokenizers get their texts whole.

Null and empty texts have no tokens.  Repeated rows are counted each.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.tables import mapped, slices, texts_of

LONG = 1 << 16
BATCH_CHARACTERS = 1 << 19
SPACE = "▁"  # how sentencepiece writes a space
# A cut falls on the first space after other text; that space comes back as the mark that starts every text.
CUT = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.DOTALL)
PROBES = ("ﬁ①Ａ", "a  b", " a")  # a ligature, a circled digit and a wide letter; spaces within and in front


def parts(text: str) -> list[str]:
    """The text cut at safe places into parts of `LONG` characters or little more."""
    found, start = [], 0
    while len(text) - start > LONG and (cut := CUT.search(text, start + LONG)):
        found.append(text[start : cut.start()])
        start = cut.end()
    return [*found, text[start:]] if found else [text]


@functools.lru_cache(2)
def counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether texts may be cut."""
    if path.endswith(".json"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], False
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    as_is = all(model.normalize(probe) == SPACE + probe.replace(" ", SPACE) for probe in PROBES)
    return lambda texts: list(map(len, model.encode(texts, num_threads=1))), as_is and not any(SPACE in p.lstrip(SPACE) for p in pieces)


def token_counts(df: DataFrame, tokenizer_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """`df` with the column `out` in place of the text: the number of its tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, may_cut = counter(tokenizer_path)
        for batch in slices(batches):
            texts = texts_of(batch.column(text))
            pieces = [(i, part) for i, t in enumerate(texts) for part in (parts(t) if may_cut else [t])]
            ends = np.cumsum([len(part) for _, part in pieces])
            cuts = [0, *(np.flatnonzero(np.diff(ends // BATCH_CHARACTERS)) + 1), len(pieces)]
            counts = [n for a, b in zip(cuts, cuts[1:]) for n in count([part for _, part in pieces[a:b]])]
            totals = np.bincount([i for i, _ in pieces], counts, len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(totals)], [*keep, out])

    keep = [c for c in df.columns if c not in (text, out)]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(out, T.LongType())])
    return mapped(df, run, schema)


def sized_documents(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more than `limit` tokens."""
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_counts(sized, tokenizer_path).withColumn("over_limit", F.col("n_tokens") > limit)
