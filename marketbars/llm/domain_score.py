"""Cross-entropy difference: does a document read more like a target corpus than like all text?

Two models of words and word pairs share one vocabulary, every word of the corpus, and the same
smoothing. One is counted on the target documents, the other on all documents with its counts
scaled to the size of the target, so that neither gains from having seen more text. A document's
score is the mean over its words and its end of its loss under the target model less that under the
background model: below zero, it resembles the target. A document's own words are taken out of both
models before it is scored.

Documents are dealt into blocks of bounded size. A block sends each word and pair that it contains
once, with its counts, to the shard that adds them up over all blocks, and gets the sums back in
the same order. So the models are never held in one place, and a common word costs no more than a
rare one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text import utf8
from marketbars.session import materialize

BLOCK_BYTES = 8 * 1024 * 1024
BLOCKS_PER_SHARD = 2
END = 0
END_HASH = 0x9E3779B97F4A7C15
SPREAD = np.uint64(0xD1342543DE82EF95)

_COUNTS = "block long, shard long, grams binary, in_all binary, in_target binary"
_SUMS = "block long, in_all binary, in_target binary, shard long, vocabulary long, all_words long, target_words long"


class Numbers(dict):
    """Numbers words in the order in which they are met; 0 is ``END``."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def read_block(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted grams of a block, where in them each word and each pair is, and the texts' lengths.

    Grams are 64-bit hashes, the same in all tasks: odd for words, even for pairs. Every text that has
    words is closed by ``END``, which counts as a word and also stands before the first one.
    """
    known, parts, lengths = Numbers(), [], []
    for text in texts:
        split = text.as_py().split()
        lengths.append(len(split) + 1 if split else 0)
        if split:
            parts += [np.fromiter(map(known.__getitem__, split), np.int32, len(split)), [END]]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.array(lengths, dtype=np.int64)
    hashes = [END_HASH, *(int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little") for word in known)]
    hashes, words = np.array(hashes, dtype=np.uint64), np.concatenate(parts, dtype=np.int32, casting="same_kind")
    del known, parts
    pairs, pair_at = np.unique(np.roll(words, 1).astype(np.int64) * len(hashes) + words, return_inverse=True)
    grams = hashes[pairs // len(hashes)] * SPREAD + hashes[pairs % len(hashes)]
    grams = np.concatenate([hashes | np.uint64(1), grams & ~np.uint64(1)])
    order = np.argsort(grams)
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return grams[order], place[words], place[len(hashes) + pair_at], np.array(lengths, dtype=np.int64)


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as their differences, byte by byte, so that the empty high bytes compress."""
    return np.diff(numbers, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    columns = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(columns.T).view(np.uint64).ravel(), dtype=np.uint64)


def _in_target(docs: pa.Table, members: pa.Table) -> np.ndarray:
    target = set(members.column("target_id").drop_null().to_pylist())
    return np.array([doc_id in target for doc_id in docs.column("doc_id").to_pylist()], dtype=bool)


def _sums(docs: DataFrame, members: DataFrame, shards: int) -> DataFrame:
    """For every block and shard, how often all documents and the target have the block's grams.

    Sums are 32-bit floats: exact up to 16 million, and to seven digits beyond. A row holds at least one
    gram, so there are never more rows than grams.
    """

    def count(docs: pa.Table, members: pa.Table) -> pa.Table:
        grams, words, pairs, lengths = read_block(docs.column("text"))
        wanted = np.repeat(_in_target(docs, members), lengths)
        shard = (grams >> np.uint64(32)).astype(np.int64) * shards >> 32
        numbers, starts = np.unique(shard, return_index=True)
        columns = [[pack_sorted(part) for part in np.split(grams, starts[1:])[: len(starts)]]]
        for word_at, pair_at in ((words, pairs), (words[wanted], pairs[wanted])):
            counts = np.bincount(word_at, minlength=len(grams)) + np.bincount(pair_at, minlength=len(grams))
            columns.append([part.astype(np.uint32).tobytes() for part in np.split(counts, starts[1:])[: len(starts)]])
        block = [docs.column("block")[0].as_py()] * len(numbers) if len(numbers) else []
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip((block, numbers, *columns), kinds)], [f.split()[0] for f in _COUNTS.split(", ")])

    def add_up(rows: pa.Table) -> pa.Table:
        parts = [unpack_sorted(data.as_py()) for data in rows.column("grams")]
        ends = np.cumsum([len(part) for part in parts])[:-1]
        grams, at = np.unique(np.concatenate(parts), return_inverse=True)
        del parts
        out, is_word, totals = {"block": rows.column("block")}, grams % 2 == 1, []
        for name in ("in_all", "in_target"):
            counts = np.frombuffer(b"".join(rows.column(name).to_pylist()), dtype=np.uint32)
            sums = np.bincount(at, weights=counts, minlength=len(grams))
            out[name] = pa.array([part.tobytes() for part in np.split(sums.astype(np.float32)[at], ends)], pa.binary())
            totals.append(int(sums[is_word].sum()))
        out["shard"] = rows.column("shard")
        for name, total in zip(("vocabulary", "all_words", "target_words"), (int(is_word.sum()), *totals)):
            out[name] = pa.array([total] + [0] * (rows.num_rows - 1), pa.int64())
        return pa.table(out)

    counts = docs.groupBy("block").cogroup(members.groupBy("block")).applyInArrow(count, _COUNTS)
    return materialize(counts.groupBy("shard").applyInArrow(add_up, _SUMS), "gram_counts")


def losses(words: np.ndarray, pairs: np.ndarray, total: float, vocabulary: int) -> float:
    """Mean loss in nats of a text, given how often a model has seen each of its words and pairs.

    A word's chance is the even mean of its share of all words, with one added to every count, and
    its share of what followed the word before it. There, one is taken off every count: a pair met
    once says little, and the model with more text behind it has met more of them. What is taken off
    goes to no other word, since how many words follow another one is not counted.
    """
    alone = (words + 1) / (total + vocabulary)
    after = np.maximum(pairs - 1, 0) / np.maximum(np.roll(words, 1), 1)
    return float(-np.log((alone + after) / 2).mean())


def _repeats(at: np.ndarray) -> np.ndarray:
    """How often each entry occurs."""
    _, where, counts = np.unique(at, return_inverse=True, return_counts=True)
    return counts[where]


def score_against_target(docs: DataFrame, target: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document against the documents whose doc_id is in ``target``.

    Returns doc_id, n_tokens (words), target_loss, background_loss and score. Null texts and those
    without words have no tokens and null scores. A null id is never in the target; rows that
    repeat an id are scored by their own text. If no document is in the target, both models are
    uniform and scores are 0. Other columns are ignored; an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    rows = docs.select(block, "doc_id", utf8("text").alias("text"))
    members = target.select(block, F.col("doc_id").alias("target_id")).dropna().distinct()
    sums = _sums(rows, members, -(-blocks // BLOCKS_PER_SHARD))
    vocabulary, all_words, target_words = (n or 0 for n in sums.agg(F.sum("vocabulary"), F.sum("all_words"), F.sum("target_words")).first())
    scale = target_words / max(all_words, 1)
    side = sums.select("block", "shard", "in_all", "in_target").unionByName(members, allowMissingColumns=True)
    id_field = docs.schema["doc_id"].dataType.simpleString()

    def score_block(docs: pa.Table, side: pa.Table) -> pa.Table:
        _, words, pairs, lengths = read_block(docs.column("text"))
        member = _in_target(docs, side)
        side = side.filter(side.column("shard").is_valid()).sort_by("shard")
        every, wanted = (np.frombuffer(b"".join(side.column(c).to_pylist()), dtype=np.float32).astype(np.float64) for c in ("in_all", "in_target"))
        out, start = [], 0
        for n, is_member in zip(lengths.tolist(), member.tolist()):
            if not n:
                out.append((0, None, None, None))
                continue
            w, p = words[start : start + n], pairs[start : start + n]
            start += n
            own_w, own_p = _repeats(w), _repeats(p)
            target_loss = losses(wanted[w] - is_member * own_w, wanted[p] - is_member * own_p, target_words - is_member * n, vocabulary)
            background_loss = losses(scale * (every[w] - own_w), scale * (every[p] - own_p), scale * (all_words - n), vocabulary)
            out.append((n - 1, target_loss, background_loss, target_loss - background_loss))
        kinds = (pa.int64(), pa.float64(), pa.float64(), pa.float64())
        columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
        return pa.table([docs.column("doc_id"), *columns], ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    return (
        rows.groupBy("block")
        .cogroup(side.groupBy("block"))
        .applyInArrow(score_block, f"doc_id {id_field}, n_tokens long, target_loss double, background_loss double, score double")
    )
