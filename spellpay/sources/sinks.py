"""Where and how result tables are written.

Tables are Parquet folders under one output root, chosen from the session so
that a cluster's shared storage is used:

1. ``spellpay.output.dir`` when set;
2. otherwise ``<spark.checkpoint.dir>/spellpay``, the cluster's shared folder;
3. otherwise ``<spark.sql.warehouse.dir>/spellpay``.

Each job's tables live in ``<root>/<job>/<input tag>/``, the tag being a
short hash of the input location, so runs over different inputs stay apart.

A table is always replaced as a whole (``mode("overwrite")``), never appended
to, so a rerun gives the same table and a rerun after a failed write rebuilds
it completely.  Jobs validate their rows before they replace a result table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spellpay.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder holding every table the jobs write."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/spellpay"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/spellpay"


def source_tag(source: str) -> str:
    """Short stable name for an input location, so runs over different inputs never share tables."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_location(spark: SparkSession, job: str, table: str, source: str | None = None) -> str:
    """Location of one of a job's tables; with ``source``, the tables of that input's runs."""
    scope = f"{job}/{source_tag(source)}" if source else job
    return f"{output_root(spark)}/{scope}/{table}"


@contextmanager
def working_database(spark: SparkSession) -> Iterator[str]:
    """Name of a new database for the working tables of one run, which are dropped with it at the end."""
    name = f"spellpay_run_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{output_root(spark)}/working/{name}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def replace_table(df: DataFrame, path: str, sort_within: tuple[str, ...] = ()) -> None:
    """Write df as the whole content of the table at path, replacing what was there."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """df as a new table of a job, for results that read it more than once."""
    path = f"{output_root(df.sparkSession)}/{job}/{uuid.uuid4().hex}"
    replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(df: DataFrame, path: str, keys: tuple[str, ...], partitions: int | None = None) -> None:
    """Write df range-partitioned and sorted by keys, so files and rows follow key order.

    Range partitioning samples the keys to pick boundaries, so each output
    file holds one contiguous key range and Parquet min/max statistics let
    readers skip row groups on those keys.  Without ``partitions`` the
    session's shuffle partition count applies; because the boundaries cover
    all keys, a code holding many rows is split across files by its second
    key instead of landing in one file.
    """
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
