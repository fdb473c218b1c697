"""From raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read again before the
next stage.  All stages but the last return the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bagminhash, bpe, fairmix, pii, toxicity
from tillcast.llm.queries import tokenizer_file
from tillcast.llm.tables import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    labels = read(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.train(docs, labels, ["low_quality", "toxic"])
    return toxicity.score(docs, chain).where(F.col("p_toxic") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; exact repeats of a row count once."""
    dropped = bagminhash.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data replaced by its kind."""
    redacted = pii.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at weights 3, 1, 2 in turn and one and a half times all words; a document comes twice at most."""
    sizes = written(docs.select("doc_id", "source", fairmix.word_count().alias("size")), "document-sizes")
    taken, _ = fairmix.mix(sizes, [3, 1, 2], share=1.5, max_passes=2)
    copies = taken.groupBy("doc_id").agg(F.array_repeat(F.lit(True), F.max("pass") + 1).alias("_copies"))
    return docs.join(copies, "doc_id").select(*docs.columns, F.explode("_copies").alias("_copy")).drop("_copy")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    path = tokenizer_file("byte_bpe_50k.json")
    both = bpe.decode(bpe.encode(docs, path), path)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", same.alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
