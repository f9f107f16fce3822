"""The corpus tools as jobs of (spark, folder), over the tables that the folder holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import bpe, chat, curriculum, domain_score, exact_dedup, near_duplicates as near, packing, quality_model, repeats, rules, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality classifier's score and verdict for every document."""
    return quality_model.score_quality(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near.near_duplicate_groups(_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents with the current policy's verdict."""
    return rules.judge(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document, and when in training."""
    return curriculum.plan_mix(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents and the training sequences they lie in."""
    return packing.pack(_table(spark, folder, "documents"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled good and not toxic."""
    target = _table(spark, folder, "labels").filter("quality = 1 AND toxic = 0")
    return domain_score.score_against_target(_table(spark, folder, "documents"), target)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report what the archives hold of each."""
    return warc.read_pages(warc.write_pages(_table(spark, folder, "pages")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back from the formatted texts, and summarise what was read.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars and
    loss_sha256 (the text under the loss mask, unescaped) and formatted_chars.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = chat.read_turns(text)
                loss = "".join(chat.unescape(text[span["start"] : span["end"]]) for span in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, loss)]
                rows.append((len(turns), digests[0], len(loss), digests[1], len(text)))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *names])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat.format_conversations(conversations).mapInArrow(run, schema)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by spaces) and decoded_sha256.
    """
    return bpe.encode_documents(_table(spark, folder, "documents"), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Every document's longest periodic run, and digests of all its runs and of the text without repeats.

    Returns doc_id, n_runs, the longest run's start, length, period and exponent_milli (of equally
    long ones the first), runs_sha256 (a line ``start,length,period`` for each) and collapsed_sha256.
    """
    places = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    longest = F.array_max(places)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repeats.collapse_runs(documents).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
