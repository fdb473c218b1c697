"""Ready-to-run jobs over a folder of tables, each `f(spark, folder) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bagminhash, bitplanes, bpe, fairmix, impact, lexical, merkle, ngrams, nndescent, pii, tokencounts, toxicity
from tillcast.llm.tables import read


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again."""
    return bpe.round_trip(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to byte-plane token files and list the documents read back from them."""
    blocks = bitplanes.write_tokens(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return bitplanes.read_documents(blocks)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources by weights 3, 1, 2 to one and a half times all words, each document twice at most."""
    return fairmix.mixed_words(read(spark, folder, "documents"), [3, 1, 2], share=1.5, max_passes=2)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by a chain of classifiers trained on the labelled ones."""
    return toxicity.judge(read(spark, folder, "documents"), read(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail and IP addresses, payment cards and phone numbers in every document."""
    return pii.find(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose multisets of five-word shingles are at least 0.8 alike."""
    return bagminhash.near_duplicates(read(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with word sequences learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return ngrams.scores(read(spark, folder, "documents"), held_out)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    return impact.search(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link vectors of equal label with a cosine of at least 0.93 and keep one of each group."""
    return nndescent.near_duplicates(read(spark, folder, "embeddings"), threshold=0.93)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove for every document that it belongs to the dataset's root; a fifth of them is tested with capitals made small."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return merkle.audited(read(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], altered, {"text": small})


def document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a context of 4,096 tokens."""
    return tokencounts.sized_documents(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)
