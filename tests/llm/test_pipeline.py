"""All stages of the corpus pipeline on a small made-up table with nulls, repeated rows and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, passes string, copy int, size int, path string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(120)]
    texts[1:4] = [texts[0], texts[0].upper(), texts[0] + " more"]
    texts[10:30] = [t + " nasty vile filth" * 5 for t in texts[10:30]]  # made up: what the labels below call toxic
    texts[40] = texts[40] + " write to anna@example.org"
    texts += [None, "", "  ", "short"]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "p", 3, 4, None) for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[50], rows[50]], SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i >= 30), int(10 <= i < 30)) for i in range(0, 110)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_works_on_what_the_last_one_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.cache()
        ids[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert not set(ids["toxicity"]) & set(range(10, 30)) and len(set(ids["toxicity"])) >= 100
    assert set(range(4)) & set(ids["near duplicates"]) == {0} and ids["near duplicates"].count(50) == 1
    assert ids["personal data"] == ids["near duplicates"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all("anna@example.org" not in (t or "") for t in texts.values())
    assert set(ids["source mix"]) <= set(ids["personal data"]) and max(map(ids["source mix"].count, ids["source mix"])) == 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.where("not restored").count() == 0


def test_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_whole_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).where(F.col("n_tokens") > 0).count() > 100
