"""A quality classifier trained without labels.

Several heuristics vote on every document: good, bad, or no opinion. None is reliable and they
overlap, so expectation-maximisation estimates how often each is right from the patterns in which
they agree. The resulting probabilities label a sample of documents, and a linear model over hashed
features learns to score any text from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.rules import MEASURES, count_all
from marketbars.llm.text import utf8

BUCKETS = 1024
TRAINING_ROWS = 8_000
FALSE_ALARMS = 0.001
GOOD, BAD, SILENT = 1, 0, 2

#: Share of a text that a heuristic measures, the most a good text has, and the least a bad one has.
HEURISTICS: tuple[tuple[str, str, str, float, float], ...] = (
    ("symbols", "n_symbols", "n_words", 0.02, 0.1),
    ("shouting", "n_upper", "n_letters", 0.15, 0.5),
    ("exclamations", "n_marks", "n_words", 0.05, 0.2),
    ("repetition", "n_repeat_words", "n_words", 0.1, 0.3),
    ("same_neighbours", "n_same", "n_words", 0.05, 0.2),
)

#: Bytes by kind: letters by case, digits, white space; every other byte stands for itself.
SHAPES = np.arange(256, dtype=np.uint32)
SHAPES[ord("a") : ord("z") + 1] = SHAPES[128:] = ord("a")
SHAPES[ord("A") : ord("Z") + 1] = ord("A")
SHAPES[ord("0") : ord("9") + 1] = ord("0")
SHAPES[9:14] = ord(" ")


def _read(raw: bytes) -> dict[str, int]:
    counts = dict(zip(MEASURES, count_all(raw)))
    words = raw.split()
    counts["n_same"] = sum(a == b for a, b in zip(words, words[1:]))
    counts["n_letters"] = counts["n_upper"] + counts["n_lower"]
    return counts


def votes(counts: dict[str, int]) -> list[int]:
    """One vote per heuristic; a text with nothing to measure gets no opinions."""
    out = []
    for _, part, whole, most, least in HEURISTICS:
        share = counts[part] / counts[whole] if counts[whole] else None
        out.append(SILENT if share is None or most < share < least else GOOD if share <= most else BAD)
    return out


def features(raw: bytes, counts: dict[str, int]) -> np.ndarray:
    """Hashed features: the text's shape in runs of three bytes, and its repetition in tenths."""
    shape = SHAPES[np.frombuffer(raw, dtype=np.uint8)]
    runs = (shape[:-2] * 65_536 + shape[1:-1] * 256 + shape[2:]) * np.uint32(2_654_435_761) >> np.uint32(22)
    out = np.bincount(runs, minlength=BUCKETS).astype(np.float32)
    out /= max(float(np.sqrt((out * out).sum())), 1.0)
    for i, part in enumerate(("n_repeat_words", "n_same")):
        tenth = 10 * counts[part] // max(counts["n_words"], 1)
        out[(i * 31 + tenth * 7 + 1) * 2_654_435_761 % 2**32 >> 22] += 1
    return out


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many documents have each.

    Returns the share of good documents and ``rates[class, heuristic, vote]``, how often a heuristic
    casts each vote on documents of a class. Starts from "bad if any heuristic says so", and holds
    that no heuristic calls more than ``FALSE_ALARMS`` of the good documents bad: without that, a kind
    of bad text that only one heuristic sees would pass for good text on which it errs.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    cast = patterns[:, :, None] == np.arange(3)
    share, rates = 0.5, np.full((2, patterns.shape[1], 3), 1 / 3)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        share = (weight[GOOD].sum() + 1) / (counts.sum() + 2)
        rates = np.einsum("kp,phv->khv", weight, cast) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        rates[GOOD, :, BAD] = np.minimum(rates[GOOD, :, BAD], FALSE_ALARMS)
        new = posterior(patterns, share, rates)
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return share, rates


def posterior(patterns: np.ndarray, share: float, rates: np.ndarray) -> np.ndarray:
    """Probability that documents with these votes are good."""
    heuristics = np.arange(patterns.shape[1])
    log = np.log(rates[:, heuristics, patterns]).sum(axis=2) + np.log([1 - share, share])[:, None]
    return 1 / (1 + np.exp(log[BAD] - log[GOOD]))


def fit_linear(x: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model on soft labels, the last being the constant; both classes weigh alike."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    weight = np.where(y > 0.5, 0.5 / max((y > 0.5).mean(), 1e-3), 0.5 / max((y <= 0.5).mean(), 1e-3)) / len(y)
    w, scale = np.zeros(x.shape[1], dtype=np.float32), np.full(x.shape[1], 1e-8, dtype=np.float32)
    for _ in range(rounds):
        slope = x.T @ ((1 / (1 + np.exp(-(x @ w))) - y) * weight).astype(np.float32) + decay * w
        scale += slope * slope
        w -= rate * slope / np.sqrt(scale)
    return w


def _vote_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = 3 ** np.arange(len(HEURISTICS))
    for batch in batches:
        codes = [int(places @ votes(_read(raw.as_py()))) for raw in batch.column(0)]
        yield pa.RecordBatch.from_pydict({"pattern": pa.array(codes, pa.int64())})


def _feature_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [(raw.as_py(), _read(raw.as_py())) for raw in batch.column(0)]
        yield pa.RecordBatch.from_pydict(
            {
                "votes": pa.array([bytes(votes(c)) for _, c in read], pa.binary()),
                "features": pa.array([features(raw, c).tobytes() for raw, c in read], pa.binary()),
            }
        )


def train(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of the linear model.

    All documents take part in estimating the heuristics, as counts of the 3^heuristics vote
    patterns. The linear model is fitted on at most about ``training_rows`` documents, chosen by a
    hash of their text.
    """
    texts = docs.select(utf8("text").alias("text"))
    counted = texts.mapInArrow(_vote_batches, "pattern long").groupBy("pattern").count().toPandas()
    if counted.empty:
        return np.zeros(BUCKETS + 1, dtype=np.float32)
    patterns = counted["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    share, rates = fit_labellers(patterns, counted["count"].to_numpy(dtype=float))
    slots = 1 << 30
    chosen = min(slots, int(slots * training_rows / counted["count"].sum()))
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(slots)) < chosen).mapInArrow(_feature_batches, "votes binary, features binary")
    rows = sample.limit(2 * training_rows).toPandas()
    if rows.empty:
        return np.zeros(BUCKETS + 1, dtype=np.float32)
    x = np.stack([np.frombuffer(f, dtype=np.float32) for f in rows["features"]])
    labels = posterior(np.stack([np.frombuffer(v, dtype=np.uint8) for v in rows["votes"]]), share, rates)
    return fit_linear(x, labels)


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(texts))
    for i, raw in enumerate(value.as_py() for value in texts):
        if raw:
            scores[i] = 1 / (1 + np.exp(-(features(raw, _read(raw)) @ weights[:-1] + weights[-1])))
    return scores


def score_quality(docs: DataFrame, threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, quality (a probability) and kept, one row per document.

    The model is trained on ``docs`` itself. Null and empty texts score 0 and are not kept. Ids may
    be null or repeated: every row is scored by its text. Other columns are ignored; an empty table
    gives an empty result.
    """
    weights = train(docs, training_rows)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), weights))], ["doc_id", "quality"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", utf8("text").alias("text")).mapInArrow(run, f"doc_id {kind}, quality double")
    return scored.withColumn("kept", F.col("quality") >= threshold)


def drop_low_quality(docs: DataFrame, threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` without the rows that the classifier rejects, judged as by ``score_quality``.

    Every row is judged by its own text, also with a null or repeated id. Null and empty texts go.
    """
    weights, text = train(docs, training_rows), docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text).cast(pa.binary()), weights) >= threshold))

    return docs.mapInArrow(run, docs.schema)
