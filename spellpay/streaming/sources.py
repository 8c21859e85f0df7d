"""Streaming reads of the raw episode extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spellpay.schemas import RAW_EPISODE_SCHEMA


def stream_path(path: str) -> str:
    """A file-stream path for ``path``: a one-character glob matching exactly that path.

    The streaming file source only accepts folders or globs; a glob on the
    last character matches the path itself, whether it is a folder of files
    or a single stored file, on any file system.
    """
    trimmed = path.rstrip("/")
    if any(ch in trimmed for ch in "*?[]{}"):
        return trimmed
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def read_episode_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The extract as a stream of 34 text columns with the declared raw schema."""
    reader = spark.readStream.schema(RAW_EPISODE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(stream_path(path))
