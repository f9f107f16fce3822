"""Read the feed and result tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.schemas import TABLES
from marketbars.session import is_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the schema declared for ``name``.

    Parquet lets Catalyst push filters and column pruning down into the scan, so callers select
    only what they use.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of a table as a stream, for jobs that consume a landed topic incrementally.

    The table is ``<folder>/<name>.parquet``: either a folder of part files, or a single file
    beside other tables (then only that file is taken).
    """
    path = table_path(folder, name)
    if is_dir(spark, path):
        return stream_folder(spark, path, name, max_files_per_trigger)
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_folder(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file landed in ``path`` as a stream, with the schema declared for ``name``."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
