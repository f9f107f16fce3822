"""Periodic runs: stretches of a text in which a passage is repeated right after itself.

A run is a longest stretch of words with smallest period p that is at least two periods long. Each run
contains a word sequence of length p that is the longest Lyndon word at its place, under an order of
the words or under the reversed one. So both orders' longest Lyndon words give all candidates, and
comparing the text with itself, shifted by the candidate's length, extends them to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketbars.llm.text import utf8

SHORTEST = 12
ROWS = 256
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(words: list[int]) -> list[int]:
    """The length of the longest Lyndon word at every position, by the grouping phase of a suffix sort.

    Blocks partition the text, and equal blocks form a group; groups are kept in the order of the
    suffixes that start in them. The highest group is final: nothing greater follows its blocks, so
    they are longest Lyndon words. Each is then joined to the block before it. That block has grown, so
    it leaves its group for one right above, the higher the more copies it took in.
    """
    n = len(words)
    before, after = list(range(-1, n)), list(range(1, n + 1))
    members = [[] for _ in set(words)]
    rank = {word: i for i, word in enumerate(sorted(set(words)))}
    group = [rank[word] for word in words]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    lengths = [0] * n
    highest = len(members) - 1
    while highest >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        for i in members[highest]:
            if group[i] != highest:
                continue
            lengths[i] = after[i] - i
            left = before[i]
            if left >= 0 and group[left] == highest:
                continue
            copies, end = 1, after[i]
            while end < n and group[end] == highest:
                copies, end = copies + 1, after[end]
            # The inner links of the copies stay, since their lengths are still to be read.
            before[end] = left
            if left >= 0:
                after[left] = end
                grown.setdefault((group[left], copies), []).append(left)
        for old, copies in sorted(grown, reverse=True):
            new = len(members)
            members.append(grown[old, copies])
            for i in members[new]:
                group[i] = new
            up = above[old]
            below.append(old)
            above.append(up)
            above[old] = new
            below[up] = new
        highest = below[highest]
    return lengths


class Extension:
    """How far two places of a text agree, by equal numbers for equal stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray):
        self.size, self.names = len(words), [words]
        while 2 << (len(self.names) - 1) <= self.size:
            last, width = self.names[-1], 1 << (len(self.names) - 1)
            pairs = last[:-width].astype(np.int64) * (int(last.max()) + 1) + last[width:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; ``b`` is the later place."""
        shared = np.zeros_like(a)
        for k in reversed(range(len(self.names))):
            fits = np.flatnonzero(b + shared + (1 << k) <= self.size)
            equal = self.names[k][a[fits] + shared[fits]] == self.names[k][b[fits] + shared[fits]]
            shared[fits[equal]] += 1 << k
        return shared

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """As ``forwards``, for the words before ``a`` and those before ``b``."""
        shared = np.zeros_like(a)
        for k in reversed(range(len(self.names))):
            fits = np.flatnonzero(a - shared - (1 << k) >= 0)
            low = a[fits] - shared[fits] - (1 << k)
            equal = self.names[k][low] == self.names[k][low + b[fits] - a[fits]]
            shared[fits[equal]] += 1 << k
        return shared


def all_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run of at least two periods, in this order."""
    if len(words) < 2:
        return np.zeros((0, 3), dtype=np.int64)
    extension, at, found = Extension(words), np.arange(len(words)), []
    for order in (words, -words):
        period = np.array(lyndon_lengths(order.tolist()))
        left = extension.backwards(at, at + period)
        length = left + period + extension.forwards(at, at + period)
        run = length >= 2 * period
        found.append(np.stack([at - left, length, period], axis=1)[run])
    # Of two runs with one start, the one with the greater period is longer.
    return np.unique(np.concatenate(found), axis=0)


def repeated_stretches(words: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Longest stretches in which every word belongs to ``width`` words that stand in the text twice."""
    if len(words) <= width:
        return []
    hashes, numbers = np.zeros(len(words) - width + 1, dtype=np.uint64), words.astype(np.uint64) + np.uint64(1)
    for k in range(width):
        hashes = hashes * SPREAD + numbers[k : k + len(hashes)]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    twice = np.unique(twice)
    starts = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes)
    apart = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.r_[0, apart + 1]].tolist(), (starts[np.r_[apart, len(starts) - 1]] + width).tolist()))


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and period of every run of at least ``shortest`` words, in this order.

    A run of this length repeats stretches of half of it, so only repeated stretches are searched:
    one after another, with a word between them that occurs nowhere else.
    """
    stretches = repeated_stretches(words, (shortest + 1) // 2)
    if not stretches:
        return np.zeros((0, 3), dtype=np.int64)
    parts, shifts, size, top = [], [], 0, int(words.max()) + 1
    for k, (a, b) in enumerate(stretches):
        parts += [words[a:b], [top + k]]
        shifts.append((size, a - size))
        size += b - a + 1
    runs = all_runs(np.concatenate(parts))
    runs = runs[runs[:, 1] >= shortest]
    firsts, moves = np.array(shifts).T
    runs[:, 0] += moves[np.searchsorted(firsts, runs[:, 0], side="right") - 1]
    return runs


def numbered(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)


def repeated_words(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run after its first period."""
    edges = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every document's runs, and its text with one period left of each.

    Returns doc_id, runs (array of start, length and period, counted in words and in this order) and
    text, the words that stay, joined by one space.

    A null text counts as empty; it has no runs. Every row is treated alone, also with a null or
    repeated doc_id. Other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("start", "length", "period")
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part, found, texts = batch.slice(i, ROWS), [], []
                for text in part.column(1).to_pylist():
                    words = text.split()
                    runs = find_runs(numbered(words), shortest) if len(words) >= shortest else ()
                    if len(runs):
                        dropped = repeated_words(runs, len(words)).tolist()
                        words = [word for word, drop in zip(words, dropped) if not drop]
                    found.append(runs)
                    texts.append(b" ".join(words))
                ends = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32))
                every = np.concatenate([np.zeros((0, 3), dtype=np.int64), *(f for f in found if len(f))])
                runs = pa.StructArray.from_arrays([pa.array(every[:, k].copy()) for k in range(3)], fields)
                columns = [part.column(0), pa.ListArray.from_arrays(ends, runs), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(run, schema)
