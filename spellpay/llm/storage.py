"""Shared locations for tables that cut a job's lineage, and small helpers on rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.sources.sinks import output_root


def run_location(spark: SparkSession, job: str) -> str:
    """A new folder on the session's shared storage for the tables of one run of a job."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """df as a table written to path: lost executors cost no recomputation of what came before."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """Stable fold 0..folds-1 of a row by the CRC-32 of its id written as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def share(key: str, seed: int = 0) -> Column:
    """A number from 0 to 1 for each row by a seeded hash of its id, to draw the same rows each time."""
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(0xFFFFFFFF)) / float(1 << 32)
