"""Training-data operators against brute force, exact round trips and odd rows.

All texts, numbers and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import bagminhash, bitplanes, bpe, chat, fairmix, impact, ngrams, nndescent, pii, toxicity

ODD_TEXTS = [None, "", "   ", "a", "word " * 5000, "x" * 3000, "Ünïcödé 漢字 🙂 don't", "same text here is short", "same text here is short", "a<|endoftext|>b"]
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{i % 3}", "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_bpe_equals_the_library_and_decodes(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTE_BPE)
    rows = bpe.decode(bpe.encode(docs, BYTE_BPE), BYTE_BPE).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_hold_every_document_in_order(docs, bits):
    import zlib

    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(WORD_BPE), 0
    found = bitplanes.read_documents(bitplanes.write_tokens(docs, WORD_BPE, 2, bits)).orderBy("doc_id").collect()
    for r, text in zip(found, ODD_TEXTS, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_patterns_equal_plain_search_and_field_adds_spans():
    random.seed(3)
    parts = ["a", "b.", "@", "_", "-", "1", "25", ".", " ", "+", "300", "(", ")", "4111111111111111"]
    import re

    plain = [re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), pii.CARD, pii.PHONE]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(1, 30)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in p.finditer(text) if pii.valid(pii.KINDS[k], m[0]))
        assert pii.pattern_spans(text) == want
    text = "log +1 (826) 555-0181 190.137.223.204 seen"
    base = pii.pattern_spans(text)
    assert pii.listed(base) == "ip:22:37"
    assert pii.listed(pii.field_spans([text], pii.default_field(), [base])[0]) == "phone:4:21"


def test_redaction_keeps_rows_and_columns(spark, docs):
    mail = spark.createDataFrame([(99, "to jo@example.org now", "s", "x")], docs.schema)
    out = pii.redact(docs.union(mail))
    assert out.columns == docs.columns and out.count() == len(ODD_TEXTS) + 1
    assert out.where("doc_id = 99").first()["text"] == "to <email> now"


def _bag(text: str | None) -> Counter:
    words = (text or "").encode().translate(bagminhash.LOWER).split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


@pytest.mark.parametrize("part", [bagminhash.PART, 4])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(bagminhash, "PART", part)
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([30, 150, 400]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(0, len(base) // 20 + 1)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    bags = [_bag(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = bagminhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == dict(enumerate(group))
    assert all(r["kept"] == (r["doc_id"] == r["group_id"]) for r in found)


def test_ngram_base_scores_equal_counts_and_copies_score_high(docs):
    rows = {r["doc_id"]: r for r in ngrams.scores(docs, F.col("doc_id") == 8).collect()}
    tokens = {i: [*(t or "").encode().translate(bagminhash.LOWER).split(), 0] for i, t in enumerate(ODD_TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if i != 8 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["held_out"]) == (len(ws), sum(w in counts for w in ws), total, i == 8)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws))
    assert rows[8]["score"] > rows[8]["base_score"]


def test_ngram_scores_back_off_for_each_token(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randrange(30))) for _ in range(80)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["score"] for r in ngrams.scores(table, F.col("doc_id") % 4 == 0).collect()}
    tokens = [["", *t.split(), ""] for t in texts]
    one, two, three = (Counter(tuple(ws[i : i + n]) for d, ws in enumerate(tokens) if d % 4 for i in range(n == 1, len(ws) - n + 1)) for n in (1, 2, 3))
    for d, ws in enumerate(tokens):
        score = 0.0
        for i in range(1, len(ws)):
            p = (one[ws[i],] + 1) / (one.total() + len(one) + 1)
            for seen, before in [(two, one), (three, two)][: i]:
                context = tuple(ws[i - (1 if before is one else 2) : i])
                more = 1 + before[context] ** ngrams.GROWTH
                own = np.array([seen[*context, ws[i]] / (before[context] + more)])
                if before is two and own[0] > 0:  # stored as codes
                    own, exact = ngrams.decoded(ngrams.coded(own)), own
                    assert own[0] == pytest.approx(exact[0], rel=0.00025)
                p = own[0] + more / (before[context] + more) * p
            score += math.log10(p)
        assert found[d] == pytest.approx(score)


def test_elias_fano_returns_its_values():
    for values in ([0], [0, 0, 5, 5, 9000], np.sort(np.random.default_rng(1).integers(0, 10**7, 5000))):
        values = np.array(values)
        assert (ngrams.EliasFano(values)[np.arange(len(values))] == values).all()


def test_mix_meets_targets_and_repeats(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 7 as int)) as text",
                                        "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else concat('s', id % 4) end as source")
    out = fairmix.mixed_words(rows, [3, 1, 2], 1.5).toPandas()
    assert len(out) == 6000 and (out.taken <= 2 * out["size"]).all()
    per = out.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(per.taken - per.target) <= 8).all() and per.target.sum() == pytest.approx(1.5 * out["size"].sum())
    assert out.equals(fairmix.mixed_words(rows.repartition(5), [3, 1, 2], 1.5).toPandas().set_index("doc_id").loc[out.doc_id].reset_index())


def test_vector_search_with_large_components_and_repeated_rows(spark):
    rng = np.random.default_rng(7)
    vectors = [[round(float(x), 2) for x in rng.standard_normal(8)] for _ in range(300)]
    vectors[3][2], vectors[50][1], vectors[77][2], vectors[100] = 1e8, -3e7, -1e8, [2e11, 1.0]
    rows = list(enumerate(vectors))
    whole = [(i, [math.floor(256 * x) for x in v] + [0] * (8 - len(v))) for i, v in rows]
    table = spark.createDataFrame([*rows, rows[0], rows[50], rows[9]], "vec_id long, embedding array<double>").repartition(4)
    want = set()
    for q, v in whole[::50]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:5]
        want |= {(q, n, i, max(min(-s, 2**63 - 1), 1 - 2**63)) for n, (s, i) in enumerate(best, 1)}
    got = impact.search(table, F.col("vec_id") % 50 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    endless = spark.createDataFrame([(0, [1e308]), (1, [1.0]), (2, [-1e308])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in impact.search(endless, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2]


def test_vector_search_and_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 16)).round(2)
    vectors[100:160] = vectors[0] + rng.standard_normal((60, 16)) * 0.05
    vectors[200] = vectors[201]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [None] * 16, 0), (902, [math.nan] * 16, 1), (903, [0.0] * 16, 1), (904, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    real = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in rows if i < 900 or i > 902]
    want = {(q, n + 1, i, -s) for q, v in real if q % 50 == 0 for n, (s, i) in enumerate(sorted((-int(v @ w), i) for i, w in real if i != q)[:5])}
    assert {tuple(r) for r in impact.search(table, F.col("vec_id") % 50 == 0).select("query_id", "rank", "vec_id", "score").collect()} == want
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    found = {r["vec_id"]: r for r in nndescent.near_duplicates(table).collect()}
    assert len(found) == len(rows) and all(found[i]["n_links"] == linked[i].sum() for i in range(400))
    assert all(found[i]["component_id"] == i and found[i]["kept"] for i in range(900, 905))


def _links(spark, vectors: np.ndarray) -> list[tuple[int, int]]:
    """Links and component of each vector, in order of ids."""
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    return [(r["n_links"], r["component_id"]) for r in nndescent.near_duplicates(table).orderBy("vec_id").collect()]


def test_groups_of_copies_just_above_the_threshold_are_linked(spark, monkeypatch):
    # groups of a few vectors, so that hyperplanes part most pairs
    monkeypatch.setattr(nndescent, "GROUP", 16)
    rng = np.random.default_rng(7)
    first = rng.standard_normal((40, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = rng.standard_normal((40, 32))
    aside -= (aside * first).sum(1, keepdims=True) * first
    second = 0.932 * first + math.sqrt(1 - 0.932**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([np.repeat(first, 12, 0), np.repeat(second, 12, 0)])
    assert _links(spark, vectors) == [(23, i % 480 // 12 * 12) for i in range(960)]


def test_lists_full_of_links_grow(spark):
    # one vector with 20 links, one with 3: (vector, neighbour, cosine)
    pairs = [(1, 100 + i, 0.99 - i / 1000) for i in range(20)] + [(1, 200 + i, 0.5 - i / 1000) for i in range(20)]
    pairs += [(2, 300 + i, 0.99) for i in range(3)] + [(2, 400 + i, 0.5 - i / 1000) for i in range(20)]
    found = spark.createDataFrame(pairs, "a long, b long, cosine double")
    group = spark.createDataFrame([(b, a) for a, b, _ in pairs] + [(1, 1), (2, 2)], "node long, component long")
    for longest, want in (16, 16), (32, 21):
        lists = nndescent._best(found, group, 0.93, longest).collect()
        assert [sum(r["a"] == v for r in lists) for v in (1, 2)] == [want, nndescent.LIST]
    close = np.random.default_rng(1).standard_normal(8) + np.random.default_rng(2).standard_normal((30, 8)) * 0.001
    rows = [(0, i, i, (v / np.linalg.norm(v)).tobytes()) for i, v in enumerate(close)]
    members = spark.createDataFrame(rows, "key long, vec_id long, component long, vector binary")
    for longest in 8, 16, 64:
        seen = nndescent.compared(members, 0.93, longest).where("not linked").distinct().groupBy("a").count().collect()
        assert len(seen) == 30 and all(r["count"] >= min(longest, 29) for r in seen)


def test_a_chain_of_links_is_one_component(spark):
    # in order of angles the ids are 0, 2, 3, 1: the middle link joins two vectors that each have a smaller partner
    angles = np.radians([0, 60, 20, 40])
    assert _links(spark, np.stack([np.cos(angles), np.sin(angles)], 1)) == [(1, 0), (1, 0), (2, 0), (2, 0)]


def test_links_of_small_groups_are_found_beside_a_large_one(spark, monkeypatch):
    # lists and groups so small that one round misses many pairs
    monkeypatch.setattr(nndescent, "GROUP", 4)
    monkeypatch.setattr(nndescent, "LIST", 1)
    rng = np.random.default_rng(3)
    pairs = rng.standard_normal((90, 32))
    vectors = np.concatenate([rng.standard_normal(32) + rng.standard_normal((400, 32)) * 0.02, pairs, pairs + rng.standard_normal((90, 32)) * 0.3])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    assert _links(spark, vectors) == [(row.sum() - 1, row.argmax()) for row in linked]


def test_chat_layouts_give_the_same_turns_and_read_back(spark):
    nasty = "a\\</turn>\n\n</turn>\n<turn user>\\\\"
    records = spark.createDataFrame([
        (1, '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}], "extra": 1}'),
        (2, '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}'),
        (3, '{"instruction": "hi", "output": "yo"}'), (4, '{"prompt": "hi", "response": "yo"}'), (5, '{"other": 1}')], "conv_id long, json string")
    back = chat.read_back(chat.formatted(chat.turns(records.select("conv_id", F.parse_json("json").alias("record")))))
    rows = {r["conv_id"]: r for r in back.collect()}
    assert all([tuple(t) for t in rows[i]["turns"]] == [("user", "hi"), ("assistant", "yo")] and rows[i]["loss_text"] == "yo" for i in range(1, 5))
    assert rows[5]["turns"] == []
    turns = spark.createDataFrame([(7, 0, "user", nasty), (7, 1, "assistant", nasty), (7, 1, "assistant", None), (7, None, "a > b", "")], "conv_id long, turn long, role string, text string")
    records = turns.select("conv_id", F.to_variant_object(F.struct("turn", "role", "text")).alias("record"))
    row = chat.read_back(chat.formatted(chat.turns(records))).first()
    assert [tuple(t) for t in row["turns"]] == [("a > b", ""), ("user", nasty), ("assistant", ""), ("assistant", nasty)]
    assert row["loss_text"] == nasty


def test_chat_layouts_keep_system_texts_and_reject_what_they_do_not_know(spark):
    # made-up records
    known = [
        '{"system": "be kind", "prompt": "hi", "response": "yo"}', '{"system_prompt": "be kind", "question": "hi", "answer": "yo", "id": "x7"}',
        '{"system": "be kind", "messages": [{"role": "user", "content": "hi", "weight": 0.5}, {"role": "assistant", "content": "yo"}], "a b": null}',
        '{"system": "be kind", "instruction": "hi", "input": "", "output": "yo", "score": 3, "checked": true}']
    unknown = ['{"prompt": "hi", "response": "yo", "afterthought": "wait"}', '{"messages": [{"role": "user", "content": [{"text": "hi"}]}]}',
               '{"prompt": "hi", "response": "yo", "more": {"text": "a"}}', '{"messages": []}', '["hi"]', "{}", '{"prompt": "hi", "response": "yo", "c: BIGINT, ": "a"}', None]
    records = spark.createDataFrame(list(enumerate(known + unknown)), "conv_id long, json string").select("conv_id", F.parse_json("json").alias("record"))
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.read_back(chat.formatted(chat.turns(records))).collect()}
    assert all(back[i] == [("system", "be kind"), ("user", "hi"), ("assistant", "yo")] for i in range(len(known)))
    assert all(back[i] == [] for i in range(len(known), len(back)))
    left = {r["conv_id"]: r["record"] for r in chat.rejected(records).collect()}
    assert {i: t and json.loads(t) for i, t in left.items()} == {i: t and json.loads(t) for i, t in enumerate(known + unknown) if i >= len(known)}


def test_formatted_chats_equal_plain_ones(spark):
    # made-up turns
    rng = random.Random(8)
    parts = ["<turn", "</turn", ">", "\\", "\n", "user", " ", "é", "🙂", "</turn>\n"]
    chats = {c: [(t, rng.choice(["user", "assistant"]), rng.choice([None, "".join(rng.choices(parts, k=rng.randint(0, 12)))])) for t in range(rng.randint(1, 6))] for c in range(200)}
    rows = spark.createDataFrame([(c, *t) for c, said in chats.items() for t in said], "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.digests(rows).collect()}
    assert len(found) == len(chats)
    for c, said in chats.items():
        answers = "".join(text or "" for _, role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text or ''}\n" for _, role, text in said)
        want = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(answers), hashlib.sha256(answers.encode()).hexdigest())
        assert tuple(found[c])[1:5] == want


def test_toxicity_on_documents_not_trained_on(spark, docs):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=60)) + (" vile" * (i % 5 == 0)) for i in range(1000)]
    all_docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = all_docs.where("doc_id < 500").selectExpr("doc_id", "1 as quality", "cast(doc_id % 5 = 0 as int) as toxic")
    found = toxicity.judge(all_docs, labels).where("doc_id >= 500").collect()
    assert sum(r["toxic"] == (r["doc_id"] % 5 == 0) for r in found) >= 495
    assert toxicity.judge(docs, labels.limit(0)).count() == len(ODD_TEXTS)


def test_empty_tables(docs):
    none = docs.limit(0)
    vectors = none.selectExpr("doc_id as vec_id", "array(1.0D) as embedding", "1 as label")
    for out in (bpe.round_trip(none, BYTE_BPE), bitplanes.read_documents(bitplanes.write_tokens(none, WORD_BPE, 2)), pii.find(none), bagminhash.near_duplicates(none),
                ngrams.scores(none, F.lit(False)), fairmix.mixed_words(none, [1], 1.0), impact.search(vectors, F.lit(True)), nndescent.near_duplicates(vectors)):
        assert out.count() == 0


def test_tiles_bring_all_pairs_of_different_groups_together(spark, monkeypatch):
    monkeypatch.setattr(bagminhash, "PART", 5)
    groups = {1: [1] * 40 + [2] * 3 + [3], 2: [4] * 9 + list(range(10, 21)), 3: [5] * 30, 4: [6, 7, 7]}  # of the members of each band
    rows = [(band, 100 * band + i, group) for band, members in groups.items() for i, group in enumerate(members)]
    tiles: dict[tuple, list] = {}
    for band, tile, doc_id, group in bagminhash.tiled(spark.createDataFrame(rows, "band long, doc_id long, group long")).collect():
        tiles.setdefault((band, tile), []).append((doc_id, group))
    met = {(a, b) for members in tiles.values() for a, x in members for b, y in members if a < b and x != y}
    assert met == {(a, b) for i, a, x in rows for j, b, y in rows if i == j and a < b and x != y}
    assert sum(map(len, tiles.values())) < 8 * len(rows)
    assert all(band != 3 for band, _ in tiles)


def test_sketches_let_no_pair_at_the_threshold_go(spark):
    rng = np.random.default_rng(5)
    bags = []
    for size in [5, 9, 50, 450, 9_000] * 40:
        keys = rng.choice(2**32, size * 10 // 9 + 1, replace=False)
        shared = math.ceil(0.8 * len(keys))  # the union is all keys, so the pair is just at 0.8
        cut = (len(keys) - shared) // 2
        bags += [keys[: shared + cut], np.concatenate([keys[:shared], keys[shared + cut :]])]
    rows = [(i, np.sort(b).astype("<u4").tobytes()) for i, b in enumerate(bags)]
    found = dict(bagminhash.sketches(spark.createDataFrame(rows, "doc_id long, bag binary")).collect())
    table = np.array([np.frombuffer(found[i], np.uint8) for i in range(len(rows))])
    first = np.arange(0, len(rows), 2)
    assert bagminhash._close(table, first, first + 1).all()
    assert not bagminhash._close(table, first, np.roll(first, -1)).any()


def test_words_in_use_outlast_a_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 4)
    coder, learned = bpe.ByteBpe(BYTE_BPE), []
    learn = coder._learn
    monkeypatch.setattr(coder, "_learn", lambda chunks: (learned.append(set(chunks)), learn(chunks)))
    coder.encode(["one two three"])
    assert coder.encode(["one four, five"]) == bpe.ByteBpe(BYTE_BPE).encode(["one four, five"])
    assert learned == [{"one", " two", " three"}, {" four,", " five"}]
