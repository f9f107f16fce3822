"""Exact deduplication: equal texts share one row that stays.

Texts are equal when they are identical after every run of white space has become one space.
Rows are grouped by a 128-bit content hash together with the text itself, so Spark compares the
bytes of texts whose hashes agree and a hash collision cannot merge two texts. Copies are
combined before the shuffle, so a text that fills a third of the corpus is one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text import WHITE_SPACE


def content_hash(text: Column) -> Column:
    """128 bits of the text's content."""
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, hash_text: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Every document with the one that stands for its text.

    Returns one row per row of ``docs``: doc_id, keep_id (the smallest doc_id with that text),
    group_size, kept (whether this row stays) and text_sha256 of the normalised text.

    A null text counts as empty. A null id never wins over another id; if a text has null ids
    only, its rows all stay. Rows that repeat both an id and its text share one verdict. Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    groups = (
        texts.groupBy(hash_text(F.col("text")).alias("content_hash"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(digest.alias("digest"), "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", digest.alias("digest"))
        .join(groups, "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one with the smallest doc_id, in its own columns.

    A null text counts as empty. A row with a null id stays only if all rows with its text have none;
    of rows that also share the id, any one stays. An empty table gives an empty result.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    row = F.struct(*[docs[c] for c in docs.columns])
    rows = docs.select(text.alias("text"), F.struct(F.isnull("doc_id"), "doc_id").alias("rank"), row.alias("row"))
    return rows.groupBy(content_hash(F.col("text")), "text").agg(F.min_by("row", "rank").alias("row")).select("row.*")


DUPLICATE_GROUPS_SQL = r"""
WITH t AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
