"""Near duplicates: an exact join of all documents whose shingle sets have a Jaccard index of 0.8 or more.

The join works in a metric space. Two sets within the limit differ in at most a ninth of their
joint size, and that difference obeys the triangle inequality, which is used three times:

1.  Shingles are dealt into more buckets than two linked sets can differ in, so linked sets agree in
    at least one whole bucket. The lowest document with a given bucket content is a pivot; all
    documents that share the content lie in its region, and a document on the boundary of several
    regions is in each of them.
2.  Within a region, documents are compared by their distances to fixed reference sets, of which
    longer documents have more. These bound the difference of two documents from below, so pairs
    that are too far apart are ruled out without their texts. What remains connected forms much
    smaller regions.
3.  Each of those is joined exactly, by the sizes of all intersections.

A region that is too large for a task is dealt into blocks, and every pair of blocks is joined in a
task of its own. Documents with equal sets are one document throughout. Tasks report only as many
links as hold a group together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.components import components
from marketbars.llm.text import WORD, keep_ids, utf8
from marketbars.session import materialize

WORDS = 5
REFERENCE_SETS = 128
MOST_REFERENCE_SETS = 4096
REGION_DOCUMENTS = 4096
REGION_SHINGLES = 4_000_000
SHINGLES_AT_ONCE = 1_000_000
MATRIX_CELLS = 8_000_000
FIRST_LEVEL = 8

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(raw: bytes) -> np.ndarray:
    """The text's set of five-word shingles as sorted 64-bit hashes; fewer words are one shingle."""
    words = raw.lower().split()
    width = min(len(words), WORDS)
    if not width:
        return np.zeros(0, dtype=np.uint64)
    codes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype=np.uint64)
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = total * _GOLDEN + codes[i : len(total) + i]
    items = np.sort(_mix(total))
    return items[np.append(True, items[1:] != items[:-1])]


def bucket_contents(items: np.ndarray) -> np.ndarray:
    """Numbers of which two sets have at least one in common if they are within the limit.

    Sets are handled by size class; a set that can have a partner in the next class takes part
    there too. In a class whose linked sets differ in at most ``d`` shingles there are somewhat more
    than ``d`` buckets, and each bucket's content gives one number. Where too many buckets stay
    empty for the argument to hold, as in small sets, the set's lowest shingles are added: two
    linked sets always share one of these.
    """
    size, bound, level, out = len(items), FIRST_LEVEL, 0, []
    while size > bound:
        bound, level = 2 * bound, level + 1
    for bound, level in ((bound, level), (2 * bound, level + 1)):
        if 5 * size < 4 * (bound // 2 + 1) and out:
            break
        buckets = np.uint64(2 * bound // 9 + bound // 80 + 2)
        place = (items >> np.uint64(32)) * buckets >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        content = np.add.reduceat(_mix(items + np.uint64(level)), starts)
        out.append(_mix(content + place[starts] * _GOLDEN))
        if 9 * len(starts) <= size + min(bound, 5 * size // 4) + 9:
            out.append(_mix(items[: size - (4 * size + 4) // 5 + 1] ^ np.uint64(level + 1)))
    return np.concatenate(out)


def reference_counts(items: np.ndarray) -> bytes:
    """The set's size, and how many of its shingles lie in each of the reference sets, up to 255.

    Larger sets are measured against more reference sets, since a few cannot tell them apart.
    """
    sets = REFERENCE_SETS
    while 2 * sets <= min(len(items), MOST_REFERENCE_SETS):
        sets *= 2
    counts = np.bincount((items & np.uint64(sets - 1)).astype(np.int64), minlength=sets)
    return np.int64(len(items)).tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes()


def _merged(counts: list[np.ndarray], sets: int) -> np.ndarray:
    """Counts for ``sets`` reference sets, each the union of some of those that were measured."""
    return np.stack([c.reshape(-1, sets).sum(axis=0, dtype=np.int32) for c in counts])


def maybe_connected(described: list[bytes]) -> np.ndarray:
    """For each set, the first that it is connected to by pairs that ``reference_counts`` do not rule out.

    Sets within the limit have sizes so close that the numbers of their reference sets differ by a
    factor of two at most, so half as many as a set has itself serve for all its comparisons.
    """
    sizes = np.array([np.frombuffer(d, np.int64, 1)[0] for d in described])
    counts = [np.frombuffer(d, np.uint8, offset=8) for d in described]
    measured = np.array([len(c) for c in counts])
    few, more = _merged(counts, REFERENCE_SETS), {}
    for sets in np.unique(measured[measured > 2 * REFERENCE_SETS] // 2).tolist():
        rows = np.flatnonzero((measured >= sets) & (measured <= 4 * sets))
        place = np.zeros(len(counts), dtype=np.int64)
        place[rows] = np.arange(len(rows))
        more[sets] = place, _merged([counts[i] for i in rows], sets)
    root = np.full(len(counts), -1)
    for i in range(len(counts)):
        waiting = [i] if root[i] < 0 else []
        while waiting:
            one = waiting.pop()
            root[one] = i
            left = np.flatnonzero((root < 0) & (5 * sizes >= 4 * sizes[one]) & (4 * sizes <= 5 * sizes[one]))
            left = left[9 * np.abs(few[left] - few[one]).sum(axis=1) <= sizes[left] + sizes[one]]
            if len(left) and measured[one] // 2 in more:
                place, merged = more[measured[one] // 2]
                apart = np.abs(merged[place[left]] - merged[place[one]]).sum(axis=1)
                left = left[9 * apart <= sizes[left] + sizes[one]]
            root[left] = i
            waiting += left.tolist()
    return root


def shared_shingles(sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which sets have which of the shingles that several sets have, a range of hashes at a time.

    Yields set numbers and column numbers in pairs, and for each column how many sets have it.
    """
    parts = sum(map(len, sets)) // SHINGLES_AT_ONCE + 1
    edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    cuts = [[0, *np.searchsorted(s, edges).tolist(), len(s)] for s in sets]
    for i in range(parts):
        pieces = [s[cut[i] : cut[i + 1]] for s, cut in zip(sets, cuts)]
        _, column, count = np.unique(np.concatenate(pieces), return_inverse=True, return_counts=True)
        row, several = np.repeat(np.arange(len(sets)), [len(p) for p in pieces]), count > 1
        shared = several[column]
        yield row[shared], (np.cumsum(several) - 1)[column[shared]], count[several]


def intersections(sets: list[np.ndarray], some: np.ndarray) -> np.ndarray:
    """How many shingles each of ``some`` sets has in common with every other set."""
    common = np.zeros((len(some), len(sets)), dtype=np.float32)
    chosen = np.isin(np.arange(len(sets)), some)
    width = max(1, MATRIX_CELLS // len(sets))
    for row, column, count in shared_shingles(sets):
        needed = np.zeros(len(count), dtype=bool)
        needed[column[chosen[row]]] = True
        row, column = row[needed[column]], (np.cumsum(needed) - 1)[column[needed[column]]]
        order = np.argsort(column, kind="stable")
        row, column, columns = row[order], column[order], int(needed.sum())
        for start in range(0, columns, width):
            a, b = np.searchsorted(column, (start, start + width))
            part = np.zeros((len(sets), min(width, columns - start)), dtype=np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part[some] @ part.T
    return common


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first that it is connected to by links of 100 * intersection >= 80 * union.

    The set whose shingles are the most common is the pivot. What is linked to the pivot is one group
    already, so only the rest is compared with all sets, as many at a time as fit a bounded matrix.
    """
    sizes = np.array([len(s) for s in sets])
    row, column, count = next(shared_shingles(sets))
    pivot = int(np.argmax(np.bincount(row, count[column], len(sets)) / sizes))
    centre = sets[pivot]
    common = np.array([(centre[np.searchsorted(centre[:-1], s)] == s).sum() for s in sets])
    ball = 9 * common >= 4 * (sizes + sizes[pivot])
    root = np.where(ball, np.argmax(ball), np.arange(len(sets)))
    rest, at_once = np.flatnonzero(~ball), max(1, MATRIX_CELLS // len(sets))
    for start in range(0, len(rest), at_once):
        some = rest[start : start + at_once]
        for i, common in zip(some, intersections(sets, some)):
            near = 9 * common.astype(np.int64) >= 4 * (sizes[i] + sizes)
            near[i] = True
            groups = np.unique(root[near])
            if len(groups) > 1:
                root[np.isin(root, groups)] = groups[0]
    return root


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal first columns, from batches sorted by it."""
    held, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != key:
                yield pa.Table.from_batches(held)
                held = []
            key = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _links(members: DataFrame, limit: int, data: DataFrame, group: Callable[[pa.ChunkedArray], np.ndarray]) -> DataFrame:
    """Links that hold together what ``group`` finds connected within each region.

    ``members`` has region, doc_id and size, of which a task may hold up to ``limit`` in sum; a larger
    region is dealt into blocks, and each pair of blocks goes to a task. ``data`` has doc_id and data.
    """
    totals = members.groupBy("region").agg(F.ceil(F.sum("size") / limit).alias("blocks"), F.count("*").alias("members"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(F.least(own, b), F.greatest(own, b)))
    tasks = members.join(totals.filter("members > 1"), "region").select("region", "doc_id", F.explode(pairs).alias("pair"))
    dealt = data.join(tasks.select("doc_id", F.xxhash64("region", "pair").alias("task")).hint("merge"), "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for rows in _groups(batches):
            if rows.num_rows > 1:
                ids = rows.column("doc_id").to_numpy()
                root = ids[group(rows.column("data"))]
                a.append(ids[ids != root])
                b.append(root[ids != root])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])

    dealt = dealt.select("task", "doc_id", "data").repartition("task").sortWithinPartitions("task", "doc_id")
    return dealt.mapInArrow(run, "a long, b long")


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes, counts = [], [], []
        for raw in batch.column(1):
            items = shingles(raw.as_py())
            sizes.append(len(items))
            hashes.append(np.array([_mix(items).sum(), _mix(items ^ _GOLDEN).sum()], dtype=np.uint64).tobytes())
            counts.append(reference_counts(items))
        columns = [pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "set_hash", "data"])


def _contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part, seen, ids, found = batch.slice(start, 1000), set(), [], []
            for doc_id, raw in zip(part.column(0).to_pylist(), part.column(1)):
                items = shingles(raw.as_py())
                if len(items) and (key := items.tobytes()) not in seen:
                    seen.add(key)
                    found.append(bucket_contents(items).view(np.int64))
                    ids.append(np.full(len(found[-1]), doc_id))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (found, ids)], ["content", "doc_id"])


def _regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pivot and member for every content that several documents share; rows come sorted by both."""
    content, pivot = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.append(keys[0] != content, keys[1:] != keys[:-1])
        run = np.cumsum(new)
        first = np.append(ids[0] if new[0] or pivot is None else pivot, ids[new] if not new[0] else ids[new][1:])
        pivots = first[run - run[0]]
        content, pivot = keys[-1], pivots[-1]
        found = np.stack([pivots, ids], axis=1)[pivots != ids]
        found = np.unique(np.concatenate([found, found[:, [0, 0]]]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (found[:, 0], found[:, 1])], ["region", "doc_id"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group of near duplicates.

    Returns doc_id, n_shingles and component_id: the smallest doc_id that can be reached from the
    document through links, itself included. ``doc_id`` must be a whole number.

    Null and empty texts have no shingles and are linked with nothing, and so are rows without an
    id, whose component_id is null. Rows that repeat an id are one document that has the links of
    each. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    known = docs.filter("doc_id IS NOT NULL")
    described = materialize(docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_hash binary, data binary"), "shingle_sets")
    filled = described.filter("doc_id IS NOT NULL AND n_shingles > 0")
    first = filled.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    copies = filled.join(first.filter("n > 1"), "set_hash").filter("doc_id != first_id").select("doc_id", "first_id")
    copies = materialize(copies.distinct(), "equal_sets")

    contents = known.mapInArrow(_contents, "content long, doc_id long")
    regions = contents.repartition("content").sortWithinPartitions("content", "doc_id").mapInArrow(_regions, "region long, doc_id long")
    first_id = F.coalesce("first_id", "doc_id").alias("doc_id")
    members = regions.distinct().join(copies, "doc_id", "left").select("region", first_id).distinct().withColumn("size", F.lit(1))
    members = materialize(members, "regions")
    coarse = components(_links(members, REGION_DOCUMENTS, filled.select("doc_id", "data"), _group_by_counts))

    inside = coarse.select(F.col("node").alias("doc_id"), F.col("root").alias("region"))
    inside = inside.union(coarse.select("root", "root").distinct()).join(filled.select("doc_id", F.col("n_shingles").alias("size")), "doc_id")
    # A row without words may share its id with one that has some; only the latter can be linked.
    texts = known.filter(F.col("text").cast("string").rlike(WORD)).select("doc_id", F.col("text").alias("data"))
    grouped = components(_links(inside, REGION_SHINGLES, texts, _group_by_texts).union(copies))
    return described.join(grouped, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def _group_by_counts(data: pa.ChunkedArray) -> np.ndarray:
    return maybe_connected(data.to_pylist())


def _group_by_texts(data: pa.ChunkedArray) -> np.ndarray:
    return linked([shingles(row.as_py()) for row in data])


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of smallest id from each group; rows without an id all stay."""
    groups = near_duplicate_groups(docs)
    return keep_ids(docs, groups.filter("doc_id <=> component_id").select("doc_id"))
