"""The Merkle manifest, token counts and ranked lexical search against plain versions, on small made-up tables."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillcast.llm import lexical, merkle, queries, tokencounts

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, hash string, path int, tree string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return sha(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def tree(nodes: list[str]) -> tuple[str, list[list[str]], list[list[tuple[str, str]]]]:
    """Top, and for each leaf its siblings level by level with what stands before and after it."""
    paths, own, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, own):
            run = i // 16 * 16
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + 16])))
        own = [i // 16 for i in own]
        level = [sha(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], paths


def test_manifest_equals_a_plain_one(spark):
    rng = random.Random(1)
    sizes = {None: 17, "a": 530, "b": 1, "z": 16, "é": 257}
    rows = [{"doc_id": None, "text": rng.choice([None, "", "Tiny", "Größe A", "lower", "X" * 5000]), "lang": rng.choice([None, "de"]), "source": s, "n_chars": 3} for s, n in sizes.items() for _ in range(n)]
    for i, row in enumerate(rng.sample(rows, len(rows))):
        row["doc_id"] = i
    docs = spark.createDataFrame([(*(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")), "extra", 1, None) for r in rows], SCHEMA)
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    got = {r.doc_id: r for r in merkle.audited(docs.repartition(7), FIELDS, altered, {"text": small}).collect()}

    members = {s: sorted((r for r in rows if r["source"] == s), key=lambda r: r["doc_id"]) for s in sizes}
    trees = {s: tree([leaf(r) for r in m]) for s, m in members.items()}
    root, tops = tree([trees[s][0] for s in sizes])
    assert len(got) == len(rows)
    for s, top in zip(sizes, tops):
        for row, path in zip(members[s], trees[s][1]):
            r, path = got[row["doc_id"]], path + top
            change = zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"]
            node = leaf(row | {"text": re.sub("[A-Z]", lambda m: m[0].lower(), row["text"])}) if change else leaf(row)
            for left, right in path:
                node = sha(left, node, right)
            want = (leaf(row), trees[s][0], root, sha(*(x for pair in path for x in pair)), node, node == root)
            assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) == want
    assert 50 < sum(not r.verified for r in got.values()) < len(got) / 4


def test_manifest_of_few_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one", None, "s", 3), (1, "one", None, "s", 3), (None, None, None, "s", None)], "doc_id long, text string, lang string, source string, n_chars int")
    never = F.lit(False)
    assert merkle.audited(docs.limit(0), FIELDS, never, {}).count() == 0
    rows = merkle.audited(docs, FIELDS, never, {}).collect()
    assert len(rows) == 3 and all(r.verified for r in rows)
    single = merkle.audited(docs.limit(1), FIELDS, never, {}).first()
    assert single.leaf == single.subroot == single.root == single.folded_root and single.proof_sha256 == sha()


TEXTS = [None, "", " ", "a", "two  spaces ", "<s> </s> <unk> <0x0A>", "Zeile\n\ttab", "▁ mark ▁a", "ﬁ ① Ａ", "ord " * 40_000, "a   b ▁ c\n d" * 12_000, "ohneleer" * 12_000, "x" + " " * 70_000 + "y "]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in tokencounts.sized_documents(docs, path, limit=4096).collect()}
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        want = [len(model.encode(t or "")) for t in TEXTS]
    else:
        from tokenizers import Tokenizer

        want = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert [got[i].n_tokens for i in range(len(TEXTS))] == want
    assert all(got[i].n_bytes == len((t or "").encode()) and got[i].over_limit == (want[i] > 4096) for i, t in enumerate(TEXTS))
    assert tokencounts.sized_documents(docs.limit(0), path, limit=4096).count() == 0


def test_long_texts_are_cut():
    assert len(tokencounts.parts("word " * 40_000)) > 2 and tokencounts.parts("x" * 200_000) == ["x" * 200_000]


def plain_search(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, every = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n // max(every, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("group_bytes", [lexical.GROUP_BYTES, 300])
def test_search_equals_a_plain_one(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(lexical, "GROUP_BYTES", group_bytes)
    rng = random.Random(2)
    words = ["the", "The", "größe", "x1", "ñandú", "it's", "a_b", "9", "日本", "end."] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 3, 40])))) for i in range(300)]
    docs += [(400 + i, "w1 w2 w3") for i in range(40)] + [(500, None), (501, ""), (502, "--- !"), (503, "w5 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=5))) for i in range(30)] + [(40, "w1 w2 w3"), (41, None), (42, "unseen"), (43, "...")]
    docs_df = spark.createDataFrame(rng.sample(docs, len(docs)), "doc_id long, text string").withColumn("score", F.lit("x")).repartition(6)
    items_df = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    got = lexical.search(docs_df, items_df, k=10)
    assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, items, 10)
    assert lexical.search(docs_df.limit(0), items_df).count() == lexical.search(docs_df, items_df.limit(0)).count() == 0


def test_search_with_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(2, "red"), (2, "red"), (None, "red"), (1, "red"), (3, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "blue"), (None, "red")], "item_id long, text string")
    got = {}
    for r in lexical.search(docs, items).collect():
        got.setdefault(r.item_id, {})[r.rank] = r.doc_id
    assert got == {7: {1: 3, 2: 1, 3: 2, 4: 2, 5: None}, None: {1: 1, 2: 2, 3: 2, 4: None}}


def test_jobs_read_the_whole_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(tuple(r) for r in queries.benchmark_matches(spark, odd_dir).collect()) == plain_search(docs, items, 10)
    assert queries.document_sizes(spark, odd_dir).count() == queries.dataset_manifest(spark, odd_dir).count() == len(docs)
