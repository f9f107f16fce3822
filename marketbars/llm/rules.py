"""Quality rules as a ledger: every rule is evaluated once per document and its verdict stored.

``measure`` reads each whole text once and stores plain counts. ``ledger`` turns them into one
number per document in which bit *i* says that rule *i* failed. A policy is a versioned set of
rules; applying one, or asking what a rule contributes to it, only needs the bits, so policies
can be compared without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text import utf8

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = UPPER.lower()
WINDOW = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_lower",
    "n_marks",
)

#: Rules in the order of their bits: name and the condition under which a document fails.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("shouting", "2 * n_upper > n_upper + n_lower"),
    ("exclamations", "5 * n_marks > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("long_words", "word_chars > 20 * n_words"),
)

#: Policies by version; a document is kept when none of the policy's rules failed.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(name for name, _ in RULES),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words (a power of two) found twice or more.

    Windows are compared exactly: equal neighbours get equal numbers, pairs of numbers are
    numbered again, and so on until a number stands for a whole window.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    step = 1
    while step < window:
        pairs = codes[:-step] * (int(codes.max()) + 1) + codes[step:]
        values, codes = np.unique(pairs, return_inverse=True)
        if len(values) == len(pairs):
            return 0
        step *= 2
    again = np.bincount(codes)[codes] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[: len(again)] += again
    edges[window : window + len(again)] -= again
    return int((np.cumsum(edges) > 0).sum())


def count_all(raw: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, UPPER)),
        len(raw) - len(raw.translate(None, LOWER)),
        raw.count(b"!") + raw.count(b"?"),
    )


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([count_all(raw.as_py()) for raw in batch.column(1)], dtype=np.int64)
        columns = counts.reshape(-1, len(MEASURES)).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in columns)], ["doc_id", *MEASURES]
        )


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of ``MEASURES``, one row per document."""
    rows = docs.select("doc_id", utf8("text").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(_measure_batches, schema)


def ledger(docs: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """The measurements of every document and ``failed``, the bits of the rules it fails.

    A null text has no words, so it fails ``few_words`` alone. Ids may be null or repeated: every
    row gets its own line. Other columns are ignored; an empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, condition) in enumerate(rules)]
    return measure(docs).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: str, rules=RULES, policies=POLICIES) -> int:
    return sum(1 << i for i, (name, _) in enumerate(rules) if name in policies[policy])


def passes(policy: str) -> Column:
    """Whether a row of a ledger is kept under a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: how many documents fail it, and how many fail it alone.

    Documents are first counted by their pattern of failed rules, of which there are at most
    2^rules; ``only`` is how many documents would return if the rule were dropped.
    """
    mask = policy_mask(policy)
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    names = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit")) for i, (name, _) in enumerate(RULES) if mask >> i & 1]
    )
    return (
        patterns.select("bits", "count", F.inline(names))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.expr("bits & bit != 0"), F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.expr("bits = bit"), F.col("count")).otherwise(0)).alias("only"),
        )
    )


def judge(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and the policy's verdict ``kept``."""
    return ledger(docs).withColumns({"base_failed": ~passes("base"), "kept": passes("base") & passes(policy)})
