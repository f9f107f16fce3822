"""Corpus tools on small made-up documents, among them nulls, repeated rows and clashing columns."""

import hashlib
import itertools
import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from marketbars.llm import curriculum, domain_score, exact_dedup, near_duplicates, packing, quality_model, rules
from marketbars.llm.components import components
from tests.conftest import assert_same_rows

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def strange(spark):
    base = [(i, prose(i), "en", f"s{i % 3}", 1) for i in range(12)]
    rows = base + [base[3], base[3], (None, prose(1), None, None, None), (None, None, None, None, None)]
    rows += [(20, None, "en", None, 0), (21, "", "en", "s0", 0), (22, " \n\t ", "en", "s0", 0), (23, prose(5, 60_000), "en", "s1", 0)]
    extra = {name: "x" for name in ("kept", "size", "position", "region", "digest", "block", "sequence_id", "quality", "_id")}
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, SCHEMA).withColumns({k: F.lit(v) for k, v in extra.items()})


def target(docs):
    return docs.filter("doc_id < 4").select("doc_id")


ROW_PER_DOCUMENT = {
    "exact": exact_dedup.duplicate_groups,
    "quality": quality_model.score_quality,
    "near": near_duplicates.near_duplicate_groups,
    "rules": rules.judge,
    "mix": curriculum.plan_mix,
    "likeness": lambda docs: domain_score.score_against_target(docs, target(docs)),
}


@pytest.mark.parametrize("name", ROW_PER_DOCUMENT)
def test_strange_rows_and_empty_tables(strange, name):
    run = ROW_PER_DOCUMENT[name]
    got = run(strange)
    assert got.count() == strange.count()
    assert run(strange.limit(0)).count() == 0


@pytest.mark.parametrize("step", [exact_dedup.drop_duplicates, near_duplicates.drop_near_duplicates, curriculum.mix, quality_model.drop_low_quality])
def test_filters_return_the_columns_they_were_given(strange, step):
    got = step(strange)
    assert got.columns == strange.columns
    assert 0 < got.count() < 3 * strange.count()
    assert step(strange.limit(0)).count() == 0


def test_filters_judge_rows_not_ids(spark):
    def kept(step, *rows):
        docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in rows], SCHEMA)
        return sorted(((r["doc_id"], r["text"]) for r in step(docs).collect()), key=str)

    assert kept(exact_dedup.drop_duplicates, (5, "x"), (5, "y"), (3, "y")) == [(3, "y"), (5, "x")]
    assert kept(exact_dedup.drop_duplicates, (None, "x"), (1, "x"), (None, "z"), (None, "z")) == [(1, "x"), (None, "z")]
    assert kept(curriculum.mix, (1, ""), (1, "a b c"), (None, "d e f")) == [(1, "a b c"), (None, "d e f")]
    good = [(i, prose(i)) for i in range(20)]
    assert (1, "#") not in kept(quality_model.drop_low_quality, *good, (1, "#"), (1, None))
    text = prose(0, 100)
    near = near_duplicates.near_duplicate_groups(documents(spark, [text, text + " end"]).union(spark.createDataFrame([(0, None, "", "", 0)], SCHEMA)))
    assert {r["component_id"] for r in near.collect()} == {0}


def test_every_stage_takes_strange_rows(spark, strange, tmp_path):
    from pyspark.sql import functions as F

    for n, rows in enumerate((strange.withColumn("_row", F.lit(1)), strange.limit(0))):
        docs = rows
        for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
            docs.write.parquet(f"{tmp_path}/{n}{i}")
            docs = stage(spark, spark.read.schema(docs.schema).parquet(f"{tmp_path}/{n}{i}"), str(tmp_path))
            if i < 4:
                assert docs.columns == rows.columns, name
        assert (docs.count() > 0) == (n == 0)


def test_exact_duplicates_match_sql(spark, odd):
    import duckdb

    path = f"{odd}/documents.parquet"
    expected = duckdb.sql(exact_dedup.DUPLICATE_GROUPS_SQL.replace("FROM documents", f"FROM '{path}'")).df()
    assert_same_rows(exact_dedup.duplicate_groups(spark.read.parquet(path)), expected)


def test_colliding_hashes_do_not_merge_texts(spark):
    from pyspark.sql import functions as F

    docs = documents(spark, ["a  b", "a b", "c", "a\nb", "d"])
    got = exact_dedup.duplicate_groups(docs, lambda text: F.lit(0)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == {0: (0, 3), 1: (0, 3), 2: (2, 1), 3: (0, 3), 4: (4, 1)}
    assert {r["text_sha256"] for r in got if r["doc_id"] == 1} == {hashlib.sha256(b"a b").hexdigest()}


def shingle_set(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text, share, rng):
    return " ".join(rng.choice(["x", "y", w]) if rng.random() < share else w for w in text.split())


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["", None, "one two", "ONE\ttwo", "one"]
    for i, size in enumerate((6, 9, 30, 80, 300, 700)):
        text = prose(i, size)
        texts += [text] + [edited(text, share, rng) for share in (0.002, 0.01, 0.02, 0.03, 0.04, 0.05, 0.08) for _ in range(4)]
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    expected = {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected


def test_large_regions_are_joined_in_blocks(spark, monkeypatch):
    rng = random.Random(2)
    text = prose(0, 100)
    docs = documents(spark, [text] + [edited(text, 0.03, rng) for _ in range(60)])
    whole = sorted(near_duplicates.near_duplicate_groups(docs).collect())
    monkeypatch.setattr(near_duplicates, "REGION_DOCUMENTS", 20)
    monkeypatch.setattr(near_duplicates, "REGION_SHINGLES", 1500)
    assert sorted(near_duplicates.near_duplicate_groups(docs).collect()) == whole


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
        assert rules.repeated_words(words) == len(covered)


def test_rule_ledger_and_ablation(spark):
    docs = documents(spark, [prose(1), "short", "# " * 30, prose(2) + " ###### % | <"])
    entries = rules.judge(docs)
    assert {r["doc_id"]: r["kept"] for r in entries.collect()} == {0: True, 1: False, 2: False, 3: False}
    alone = {r["rule"]: (r["failed"], r["only"]) for r in rules.ablation(entries, "v1").collect()}
    assert alone["few_words"] == (1, 1) and alone["symbols"] == (2, 1) and alone["repeated_words"] == (1, 0)


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 50 + i % 40) for i in range(300)]
    docs = documents(spark, texts, ["a"] * 20 + ["b"] * 200 + [None] * 80)
    got = curriculum.plan_mix(docs).toPandas()
    size = got["size"].sum()
    taken = got.groupby("target").agg({"taken": "sum", "source_size": "first"})
    assert (abs(taken["taken"] - taken.index) < 1).all() and abs(taken["taken"].sum() - size) < 3
    assert (got["taken"] <= 3 * got["size"]).all() and got["position"].dropna().between(0, 1).all()
    full = 3 * sum(len(t.split()) for t in texts[:20])
    assert sorted(taken.index) == pytest.approx(sorted([full, (size - full) * 2 / 3, (size - full) / 3]))


def test_repeated_sources_last_for_all_of_training(spark):
    docs = documents(spark, [prose(i, 50) for i in range(330)], ["a"] * 30 + ["b"] * 300)
    plan = curriculum.plan_mix(docs).filter("doc_id < 30").toPandas()
    assert (plan["taken"] == 150).all() and (plan["positions"].map(len) == 3).all()
    order = [r["doc_id"] for r in curriculum.mix(docs).select("doc_id").collect()]
    at = [i / len(order) for i, doc_id in enumerate(order) if doc_id < 30]
    assert len(at) == 90 and all(sum(k / 4 <= x < (k + 1) / 4 for x in at) > 10 for k in range(4))
    assert all(a != b for a, b in zip(order, order[1:]))


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [prose(i, n) for i, n in enumerate((3, 40, 900, 5000, 70))] + [None, "", "it's 12 <|endoftext|> é́ a b !?x", "İstanbul."]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.pack(documents(spark, texts).coalesce(1)).toPandas()
    for doc_id, pieces in got.sort_values("start").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert pieces["length"].sum() == len(ids) == pieces["doc_tokens"].iloc[0]
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces["start"], pieces["length"])] == pieces["ids_crc32"].tolist()
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
    used = got.groupby("sequence_id")["length"].sum()
    assert used.max() <= packing.LENGTH and (packing.LENGTH - used).sum() < packing.LENGTH


@pytest.mark.parametrize("case_matters", [False, True])
def test_words_are_encoded_once_whatever_their_case_and_marks(case_matters):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    if case_matters:
        definition["normalizer"] = None
    definition = json.dumps(definition)
    tokenizer, encoder = Tokenizer.from_str(definition), packing.WordEncoder(definition)

    def check(texts):
        got = encoder.encode(pa.array([text.encode() for text in texts]))
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == expected

    check(["The end. the END, the end", "", "End; THE"])
    if not case_matters:
        assert set(encoder.known) - {b""} == {b"the", b"end", b".", b",", b";"}
    # Corrupted on purpose: control strings, combining marks and lone punctuation, put together at random.
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "H\u0331", "\u0301", "\u0130", "\u03a3", "'S", ").", "...", "e.g.", "A", "b", "\xc9", "7", "\x1c", "\xa0", " ", "\n", "\x0b"]
    rng = random.Random(6)
    check(["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(2000)])


def test_packed_sequences_follow_the_order_of_the_files(spark, tmp_path):
    docs = documents(spark, [prose(i, 20 + 10 * i) for i in range(80)])
    docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.openCostInBytes": "128m"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        stage = corpus_pipeline.sequence_packing(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
        got = stage.toPandas()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    parts = got.groupby(got["sequence_id"] // 2**33)["doc_id"].agg(["min", "max"])
    assert len(parts) > 4 and set(got["doc_id"]) == set(range(80))
    assert (parts["max"].to_numpy()[:-1] < parts["min"].to_numpy()[1:]).all()


def test_likeness_hears_phrases_not_only_spelling(spark):
    rng = random.Random(4)
    words = ["aaaaa" + "".join(rng.choices("bc", k=8)) + "ddddd" for _ in range(60)]

    def phrases(step):
        return " ".join(f"{words[i]} {words[(i + step) % 60]}" for i in rng.choices(range(60), k=80))

    docs = documents(spark, [phrases(1 + i % 2) for i in range(200)])
    for block_bytes in (1 << 24, 100_000):
        got = domain_score.score_against_target(docs, docs.filter("doc_id % 4 = 0").select("doc_id"), block_bytes).toPandas()
        like, unlike = (got.loc[got["doc_id"] % 4 == k, "score"] for k in (2, 1))
        assert like.max() < 0 < unlike.min()
        assert (got["n_tokens"] == 160).all()


def test_models_agree_with_held_out_labels(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.score_quality(docs).join(labels.drop("toxic").withColumnRenamed("quality", "good"), "doc_id").toPandas()
    assert (scored["kept"] == (scored["good"] == 1)).mean() > 0.95
    even = labels.filter("doc_id % 2 = 0 AND quality = 1 AND toxic = 0")
    likeness = domain_score.score_against_target(docs, even).join(labels.filter("doc_id % 2 = 1"), "doc_id").toPandas()
    good, bad = (likeness.loc[likeness["quality"] == q, "score"].dropna().to_numpy() for q in (1, 0))
    assert (good[:, None] < bad[None, :]).mean() > 0.9


def test_losses_match_two_models_counted_by_hand(spark):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices(["a", "b", "ç", "dd", "e-e"], k=rng.randint(0, 30)))) for i in range(20)] + [(3, "a b"), (None, "b ç")]
    target = {1, 3, 5, 8, 13}
    end = "</text>"

    def grams(text):
        words = [end, *text.split(), end] if text.split() else []
        return Counter(words[1:]), Counter(zip(words, words[1:]))

    def model(rows):
        return tuple(sum((grams(text)[k] for _, text in rows), Counter()) for k in (0, 1))

    vocabulary = {word for _, text in docs for word in grams(text)[0]}
    members = [doc for doc in docs if doc[0] in target]
    scale = sum(model(members)[0].values()) / sum(model(docs)[0].values())

    def loss(rows, own, scale):
        words, pairs = model([row for row in rows if row is not own])
        total, said, before = scale * sum(words.values()), [*own[1].split(), end], end
        loss = 0.0
        for word in said:
            alone = (scale * words[word] + 1) / (total + len(vocabulary))
            after = max(scale * pairs[before, word] - 1, 0) / max(scale * words[before], 1)
            loss -= np.log((alone + after) / 2)
            before = word
        return loss / len(said)

    expected = [(own[0], loss(members, own, 1), loss(docs, own, scale)) for own in docs if own[1]]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    wanted = spark.createDataFrame([(i,) for i in target], "doc_id long")
    got = domain_score.score_against_target(rows, wanted, 300).filter("n_tokens > 0").select("doc_id", "target_loss", "background_loss")
    assert [r[0] for r in sorted(got.collect(), key=str)] == [r[0] for r in sorted(expected, key=str)]
    for a, b in zip(sorted(map(tuple, got.collect()), key=str), sorted(expected, key=str)):
        assert a[1:] == pytest.approx(b[1:], rel=1e-6)
