"""Token encoding, periodic runs and the conversation tree, against brute force on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm import bpe, jobs, prefix_tree, repeats

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def lyndon_brute_force(words):
    def is_lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))

    n = len(words)
    return [max(size for size in range(1, n - i + 1) if is_lyndon(words[i : i + size])) for i in range(n)]


def runs_brute_force(words, shortest):
    n, found = len(words), []
    for start in range(n):
        for p in range(1, (n - start) // 2 + 1):
            if start and words[start - 1] == words[start - 1 + p]:
                continue
            end = start + p
            while end < n and words[end] == words[end - p]:
                end += 1
            smaller = any(all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, p))
            if end - start >= max(shortest, 2 * p) and not smaller:
                found.append((start, end - start, p))
    return found


def test_lyndon_words_and_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 20))]
        assert repeats.lyndon_lengths(words) == lyndon_brute_force(words)
        assert [tuple(r) for r in repeats.all_runs(np.array(words)).tolist()] == runs_brute_force(words, 2)


def test_long_runs_match_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = []
        while len(words) < 70:
            words += [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randint(1, 13))] * rng.choice([1, 1, 2, 3, 5])
        for shortest in (12, 7):
            assert [tuple(r) for r in repeats.find_runs(np.array(words), shortest).tolist()] == runs_brute_force(words, shortest)


def test_collapsed_documents(spark):
    line = "one two  three\tfour five"
    docs = [(1, f"before {' '.join([line] * 3)} one after"), (1, None), (None, ""), (2, "a " * 50_000), (3, "no repeats in this text")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("runs", F.lit("a column of the same name"))
    got = {(r["doc_id"], tuple(map(tuple, r["runs"])), r["text"]) for r in repeats.collapse_runs(rows).collect()}
    collapsed = "before one two three four five after"
    assert got == {(1, ((1, 16, 5),), collapsed), (1, (), ""), (None, (), ""), (2, ((0, 50_000, 1),), "a"), (3, (), "no repeats in this text")}
    digests = {r["doc_id"]: r for r in jobs.run_digests(rows).filter("n_runs > 0").collect()}
    assert tuple(digests[1])[1:6] == (1, 1, 16, 5, 3200)
    assert digests[1]["runs_sha256"] == hashlib.sha256(b"1,16,5\n").hexdigest()
    assert repeats.collapse_runs(rows.limit(0)).count() == 0


def odd_texts():
    rng = random.Random(3)
    passage = " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(900))
    texts = [passage, "x" + passage, passage[7:] + passage[:400], "y" * 9000, "ab́c d <|endoftext|>it's 12İ", " \n ", "", None]
    return texts + ["".join(rng.choices("aB \n.'s1é́<|>", k=rng.randint(1, 300))) for _ in range(60)]


def test_chunked_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer, texts = Tokenizer.from_file(TOKENIZER), odd_texts()
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    # Tiny chunks put cuts into most words; a tiny memory forgets chunks between the texts.
    for chunk_bytes, remembered in ((4, 1 << 20), (64, 1000)):
        encoder = bpe.ChunkEncoder(definition, chunk_bytes, remembered)
        for text, ids in zip(texts, expected):
            assert np.frombuffer(encoder.encode([(text or "").encode()])[0], "<u4").tolist() == ids
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = bpe.decode_documents(bpe.encode_documents(docs)).collect()
    assert sorted((r["ids"], r["text"]) for r in got) == sorted((ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in expected)
    assert sorted(bpe.encode_documents(docs, decoded=True).collect(), key=str) == sorted(got, key=str)
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_chunks_of_a_shared_passage_are_encoded_once():
    passage, rng = odd_texts()[0].encode(), random.Random(4)
    chunks = [set(bpe.cut(bytes(rng.choices(b"xyz ", k=50)) + passage, 64)) for _ in range(5)]
    assert len(set.intersection(*chunks)) > 0.9 * min(map(len, chunks))


@pytest.mark.parametrize("fan_out", [3, 4, 5, 16, 17, 48, 49, 256])
def test_radix_tree_layouts(fan_out):
    root, keys = prefix_tree.Node(b""), {}
    for i in random.Random(5).sample(range(256), fan_out):
        for tail in (b"", b"same", b"sane"):
            keys[b"head" + bytes([i]) + tail] = (i, tail)
    for key, value in keys.items():
        prefix_tree.insert(root, key, value)
    found, waiting = {}, [(root, b"")]
    while waiting:
        node, path = waiting.pop()
        path += node.prefix
        if node.value is not None:
            found[path] = node.value
        waiting += [(child, path) for child in node.next.children if child]
    assert found == keys
    head = root.next.get(ord("h"))
    assert head.prefix == b"head"
    kind = prefix_tree.Sorted if fan_out <= 16 else prefix_tree.Indexed if fan_out <= 48 else prefix_tree.Direct
    assert type(head.next) is kind


def tree_brute_force(conversations):
    nodes = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append((conv_id, len(turns)))
    rows = []
    for node, members in nodes.items():
        below = [other for other in nodes if other[: len(node)] == node]
        ends = sorted(c for c, n in members if n == len(node))
        rows.append(
            (
                min(c for c, _ in members),
                len(node),
                min(c for c, _ in nodes[node[:-1]]) if node else None,
                len(members),
                sum(len(b) == len(node) + 1 for b in below),
                sum(not any(len(o) == len(b) + 1 and o[:-1] == b for o in nodes) for b in below),
                sum((len(nodes[b]) - 1) * len(b[-1][1].encode()) for b in below if b),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


@pytest.mark.parametrize("range_keys", [1, 2, 5, 1000])
def test_conversation_tree_matches_brute_force(spark, range_keys):
    rng = random.Random(range_keys)
    # Made-up turns; few different ones, so that many conversations begin alike.
    said = [("user", "hello"), ("user", ""), ("", "hello"), ("assistant", "é" * 9)]
    conversations = [(70_000 * i if i % 3 else i, rng.choices(said, k=rng.choice([0, 1, 2, 3, 6]))) for i in range(80)]
    conversations += [(10**7 + i, [said[0]] * 300) for i in range(3)]
    rows = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role: string, text: string>>")
    got = prefix_tree.conversation_tree(rows.withColumn("depth", F.lit("x")), range_keys)
    assert sorted((tuple(r) for r in got.collect()), key=str) == tree_brute_force(conversations)


def test_conversation_tree_of_odd_rows(spark):
    turns = "conv_id long, turn long, role string, text string"
    # Made-up turns: out of order, without a number, repeated, without an id.
    rows = [(1, 2, "b", None), (1, None, None, "a"), (1, 1, "b", "c"), (2, 0, "", "a"), (2, 0, "", "a"), (None, 0, "", "a")]
    lists = prefix_tree.turn_lists(spark.createDataFrame(rows, turns))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in lists.collect()} == {
        1: [("", "a"), ("b", "c"), ("b", "")],
        2: [("", "a"), ("", "a")],
        None: [("", "a")],
    }
    tree = prefix_tree.conversation_tree(lists.union(spark.createDataFrame([(9, None)], "conv_id long, turns array<struct<role: string, text: string>>")))
    figures = {(r["depth"], r["conv_id"], r["parent_conv_id"], r["n_convs"], r["n_leaves"]) for r in tree.collect()}
    assert figures == {(0, 1, None, 4, 2), (1, 1, 1, 3, 2), (2, 1, 1, 1, 1), (2, 2, 1, 1, 1), (3, 1, 1, 1, 1)}
    assert prefix_tree.conversation_tree(lists.limit(0)).count() == 0
