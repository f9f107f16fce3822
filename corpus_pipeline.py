"""From raw documents to packed training sequences, one written stage after another.

Each stage reads what its predecessor wrote, so a run that breaks off loses one stage at most.

    spark-submit corpus_pipeline.py <folder with documents.parquet>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import curriculum, exact_dedup, near_duplicates, packing, quality_model
from marketbars.session import materialize


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the quality classifier rejects."""
    return quality_model.drop_low_quality(docs)


def exact_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_duplicates(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out to meet the sources' weights, in training order."""
    return curriculum.mix(docs)


def as_written(docs: DataFrame) -> DataFrame:
    """The rows of Parquet files in the order of files and rows; Spark reads large files first.

    Longer names come later, because file numbers get more digits when they need them.
    """
    name = F.col("_metadata.file_name")
    # Longer than every column's name, so none is the same.
    spare = "_" * max(map(len, docs.columns))
    order = {f"{spare}1": F.length(name), f"{spare}2": name, f"{spare}3": F.col("_metadata.row_index")}
    return docs.select("*", *[c.alias(k) for k, c in order.items()]).repartitionByRange(*order).sortWithinPartitions(*order).drop(*order)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and the training sequences they lie in, in training order."""
    return packing.pack(as_written(docs))


STAGES = [
    ("quality classifier", quality_classifier),
    ("exact deduplication", exact_deduplication),
    ("near deduplication", near_deduplication),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
