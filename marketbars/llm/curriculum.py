"""Mixing sources to target weights, with a weight schedule for every source.

Each source gets a share of all words in proportion to its weight. A source is repeated at most
``max_repeats`` times; what it cannot fill goes to the others by weight. During training a
source's weight moves linearly from ``1 - tilt`` to ``1 + tilt`` times its mean. The integral of
that schedule says how much of the source has been used at any time, and its inverse gives every
document the positions in training at which its words are due, one for each pass over the source.

Only DataFrame functions are used. Running totals are taken in slices of a source, with the
totals of earlier slices added, so one large source is never handled by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketbars.llm.text import WORD
from marketbars.session import materialize

WEIGHTS = (5, 2, 1)
TILTS = (-0.5, 0.0, 0.5)
SLICES = 4096


def _cycle(values: tuple[float, ...], rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.pmod(rank - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS, max_repeats: int = 3
) -> DataFrame:
    """source, source_size, target and tilt, one row per source.

    Sources take the weights in turn, in code-point order with null last. With the sources in
    order of the level at which they reach their limit, one that reaches it below the common
    level takes its limit; the rest share what remains by weight.
    """
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
        .withColumns({"weight": _cycle(weights, F.col("rank")), "tilt": _cycle(tilts, F.col("rank"))})
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", F.col("limit") / F.col("weight"))
    )
    every = W.orderBy(F.lit(0)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = W.orderBy("level", "rank").rowsBetween(W.unboundedPreceding, -1)

    def earlier(name: str) -> Column:
        return F.coalesce(F.sum(name).over(before), F.lit(0.0))

    full = F.col("limit_before") + F.col("level") * (F.col("all_weight") - F.col("weight_before")) <= F.col("all_size")
    return (
        ranked.withColumns({"limit_before": earlier("limit"), "weight_before": earlier("weight")})
        .withColumns({"all_size": F.sum("source_size").over(every), "all_weight": F.sum("weight").over(every)})
        .withColumn("full", full)
        .withColumns(
            {
                "left_size": F.col("all_size") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every),
                "left_weight": F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every),
            }
        )
        .select(
            "source",
            "source_size",
            "tilt",
            F.when(F.col("full"), F.col("limit"))
            .otherwise(F.try_divide(F.col("left_size") * F.col("weight"), F.col("left_weight")))
            .alias("target"),
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _due(fraction: Column, tilt: Column) -> Column:
    """The time at which a source has used ``fraction`` of its target: the inverse of (1 - a) t + a t^2."""
    start = 1 - tilt
    return 2 * fraction / (start + F.sqrt(F.greatest(start * start + 4 * tilt * fraction, F.lit(0.0))))


def plan_mix(docs: DataFrame, weights=WEIGHTS, tilts=TILTS, max_repeats: int = 3, slices: int = SLICES) -> DataFrame:
    """What the mix takes of every document and when.

    Returns doc_id, size (words), source_size, target, taken (words, repeats counted), positions
    (from 0 to 1, one for each time the document is taken) and position, the first of them, by
    which the rows are sorted. Both are null if the mix does not reach the document. Documents of
    a source stand in an order given by a hash of their id; the mix goes round that order until
    the target is met, so only the last document of a source can be taken in part.

    A null text has size 0. Null is a source of its own. Rows that repeat an id are separate
    documents. Other columns are ignored; an empty table gives an empty plan.
    """
    key = F.xxhash64("doc_id")
    sizes = materialize(
        docs.select("doc_id", "source", _words(F.col("text")).alias("size")),
        "source_sizes",
    ).withColumns({"slice": F.pmod(key, F.lit(slices)), "key": key})
    targets = source_targets(sizes, weights, tilts, max_repeats)
    offsets = (
        sizes.groupBy("source", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .withColumn("offset", F.sum("slice_size").over(W.partitionBy("source").orderBy("slice")) - F.col("slice_size"))
    )
    parts = offsets.join(targets, offsets["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    parts = parts.withColumnsRenamed({"source": "part_source", "slice": "part_slice"})
    inside = W.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    numbered = sizes.withColumn("within", F.sum("size").over(inside) - F.col("size")).join(
        parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("slice") == F.col("part_slice"))
    )
    rounds = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")
    start = F.col("offset") + F.col("within")
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(start + F.col("size"), rest) - start)
    passes = F.ceil(F.col("taken") / F.col("size")).cast("int")

    def due_in(number: Column) -> Column:
        return _due(F.least((start + number * F.col("source_size")) / F.col("target"), F.lit(1.0)), F.col("tilt"))

    return (
        numbered.withColumn("rounds", rounds)
        .withColumn("taken", taken.cast("long"))
        .withColumn("positions", F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0), passes - 1), due_in)))
        .select("doc_id", "size", "source_size", "target", "taken", "positions", F.col("positions")[0].alias("position"))
        .repartitionByRange("position", "doc_id")
        .sortWithinPartitions("position", "doc_id")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix has them: repeated or left out whole, in the order of training.

    A document is repeated as often as its taken words fill it, rounded, so the one that a source
    takes in part is in if at least half of it is. Every copy stands where its own pass over the
    source is due. Documents without words have no place in a mix. Rows that repeat an id are told
    apart by their number of words; those that share it too stand together, at the earliest place.
    """
    plan = plan_mix(docs, **options)
    copies = plan.select(
        F.col("doc_id").alias("_mix_id"),
        F.col("size").alias("_mix_size"),
        F.col("positions").alias("_mix_positions"),
        F.round(F.try_divide("taken", "size")).cast("int").alias("_mix_copies"),
    )
    plans = F.min(F.struct("_mix_positions", "_mix_copies"))
    copies = copies.filter("_mix_copies > 0").groupBy("_mix_id", "_mix_size").agg(plans.alias("_mix")).select("_mix_id", "_mix_size", "_mix.*")
    return (
        docs.join(copies, docs["doc_id"].eqNullSafe(copies["_mix_id"]) & (_words(docs["text"]) == copies["_mix_size"]))
        .withColumn("_mix_position", F.explode(F.slice("_mix_positions", F.lit(1), F.col("_mix_copies"))))
        .repartitionByRange("_mix_position", "_mix_id")
        .sortWithinPartitions("_mix_position", "_mix_id")
        .select(*[docs[c] for c in docs.columns])
    )
