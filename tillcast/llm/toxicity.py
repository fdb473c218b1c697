"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another.  Each category's logistic regression reads the words that
tell its labels apart, a few figures of the text's surface, and the probabilities of all earlier categories.
While training, those probabilities come from models that have not seen the row (out of fold), so a later
link learns how far it can trust an earlier one.

Training uses at most `max_labelled` labelled documents, chosen by a hash of their id; every document is
scored, over its whole text.  Null and empty texts have no words and get the base rate.  A category whose
labels are all alike gets that rate everywhere.  Null labels are left out of that category's training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.tables import mapped, slices, written

MAX_LABELLED = 12_000
WORDS_PER_CATEGORY = 150
FOLDS = 5
THRESHOLD = 0.3

# ASCII letters in lower case, other ASCII characters blank, bytes of other letters as they are.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
LETTERS_AND_SPACE = bytes(b for b in range(256) if b > 127 or chr(b).isalpha() or chr(b).isspace())


def words_of(raw: bytes) -> set[bytes]:
    return set(raw.translate(LETTERS).split())


def surface(raw: bytes) -> list[float]:
    """Share of digits and signs, and the length on a log scale."""
    return [len(raw.translate(None, LETTERS_AND_SPACE)) / (len(raw) + 1), float(np.log10(len(raw) + 1)) / 5]


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = (y.sum() + 0.5) / (len(y) + 1)
    w = np.zeros(x.shape[1])
    w[-1] = np.log(rate / (1 - rate))
    if len(y) == 0 or y.min() == y.max():
        return w
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = predict(x[:, :-1], w)
        slope = x.T @ (y - p) - penalty * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class Chain:
    """The categories in order, the words read, and a weight vector for each category."""

    categories: list[str]
    words: dict[bytes, int]
    weights: list[np.ndarray]

    def table(self, raws: list[bytes]) -> np.ndarray:
        x = np.zeros((len(raws), len(self.words) + 2))
        known = self.words.keys()
        for row, raw in enumerate(raws):
            x[row, [self.words[w] for w in known & words_of(raw)]] = 1
            x[row, -2:] = surface(raw)
        return x

    def predict(self, raws: list[bytes]) -> np.ndarray:
        """Probabilities, one column for each category."""
        x = self.table(raws)
        for w in self.weights:
            x = np.column_stack([x, predict(x, w)])
        return x[:, len(self.words) + 2 :]


def telling_words(labelled: DataFrame, categories: list[str], each: int) -> list[bytes]:
    """For each category the words whose presence depends most on its label, by chi-squared.

    The least value asked for rises with the log of the number of words, as chance finds do.
    """
    schema = "word binary, " + ", ".join(f"yes{i} long, no{i} long" for i in range(len(categories)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            labels = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in categories], float)
            seen: dict[bytes, np.ndarray] = {}
            for raw, of_row in zip(batch.column("raw").to_pylist(), np.stack([labels == 1, labels == 0], 1).reshape(-1, labels.shape[1]).T.astype(int)):
                for word in words_of(raw):
                    seen[word] = seen[word] + of_row if word in seen else of_row
            if seen:
                table = np.array(list(seen.values()))
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), *(pa.array(c) for c in table.T.astype(np.int64))], ["word", *(f"{k}{i}" for i in range(len(categories)) for k in ("yes", "no"))])

    counts = written(mapped(labelled, count, schema).groupBy("word").agg(*(F.sum(f"{k}{i}").alias(f"{k}{i}") for i in range(len(categories)) for k in ("yes", "no"))), "word-labels")
    least = 2.8 * np.log(counts.count() + 1)
    totals = labelled.agg(*(F.coalesce(F.sum((F.col(c) == v).cast("long")), F.lit(0)).alias(f"{k}{i}") for i, c in enumerate(categories) for k, v in (("yes", 1), ("no", 0)))).first()
    words: dict[bytes, None] = {}
    for i in range(len(categories)):
        yes, no = totals[f"yes{i}"], totals[f"no{i}"]
        if not yes or not no:
            continue
        a, b = F.col(f"yes{i}").cast("double"), F.col(f"no{i}").cast("double")
        gap = a * (no - b) - b * (yes - a)
        chi2 = F.try_divide(gap * gap * (yes + no), (a + b) * (yes + no - a - b) * yes * no)
        top = counts.select("word", chi2.alias("chi2")).where(F.col("chi2") >= float(least)).orderBy(F.desc("chi2"), "word").limit(each)
        words |= dict.fromkeys(bytes(r["word"]) for r in top.collect())  # `each` words at most
    return list(words)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = MAX_LABELLED) -> Chain:
    """Fit the chain to (doc_id, text) joined with one 0/1 column for each category."""
    sample = labels.select("doc_id", *categories).orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(max_labelled)
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw")).join(F.broadcast(sample), "doc_id")
    labelled = written(joined, "labelled-documents")
    chain = Chain(categories, {w: i for i, w in enumerate(telling_words(labelled, categories, WORDS_PER_CATEGORY))}, [])
    schema = "features binary, labels array<double>, fold long"

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            known = [batch.column(c).cast(pa.float64()) for c in categories]
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in chain.table(batch.column("raw").to_pylist()).astype(np.float32)], pa.binary()), pa.array([list(r) for r in zip(*(c.to_pylist() for c in known))], pa.list_(pa.float64())), batch.column("fold")], ["features", "labels", "fold"])

    folded = labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)))
    rows = mapped(folded, featured, schema).toPandas()  # the bounded sample
    x = np.frombuffer(b"".join(map(bytes, rows["features"])), np.float32).astype(float).reshape(len(rows), len(chain.words) + 2)
    y = np.array([[np.nan if v is None else v for v in r] for r in rows["labels"]], float).reshape(len(rows), len(categories))
    fold = rows["fold"].to_numpy()
    for i in range(len(categories)):
        known = ~np.isnan(y[:, i])
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = predict(x[fold == k], fit(x[known & (fold != k)], y[known & (fold != k), i]))
        chain.weights.append(fit(x[known], y[known, i]))
        x = np.column_stack([x, unseen])
    return chain


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add a column `p_<category>` for each category."""
    names = [f"p_{c}" for c in chain.categories]
    schema = T.StructType([f for f in docs.schema.fields if f.name not in names] + [T.StructField(n, T.DoubleType()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = chain.predict([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
            keep = [n for n in batch.schema.names if n not in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), *map(pa.array, found.T)], [*keep, *names])

    return mapped(docs, run, schema)


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: probabilities of low quality and, given that, of toxicity, and the verdict `toxic`."""
    marked = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = score(docs.select("doc_id", "text"), train(docs, marked, ["low_quality", "toxic"]))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= threshold).alias("toxic"))
