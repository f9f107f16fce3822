"""What the text jobs share: the definition of a word, and joins on ids that may be null.

Words are runs of characters other than the six ASCII white-space characters. ``bytes.split()``
cuts at exactly these, so tasks work on UTF-8 bytes; ``str.split()`` would cut at more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in the one column of ``ids``; a null id matches null."""
    kept = ids.select(F.col(ids.columns[0]).alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
