"""Dense surrogate keys over inputs spread across many partitions."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from spellpay.operators.ids import with_dense_ids


def test_dense_ids_over_many_files(spark):
    folder = tempfile.mkdtemp(prefix="spellpay-ids-") + "/table"
    spark.range(0, 10_000, numPartitions=13).withColumn("v", F.col("id") * 3).write.parquet(folder)
    source = spark.read.parquet(folder)
    numbered = with_dense_ids(source, "rid").collect()
    assert sorted(r["rid"] for r in numbered) == list(range(1, 10_001))
    assert sorted(r["id"] for r in numbered) == list(range(10_000))


def test_dense_ids_with_empty_partitions(spark):
    folder = tempfile.mkdtemp(prefix="spellpay-ids-") + "/table"
    spark.range(0, 50, numPartitions=4).where("id % 2 = 0").write.parquet(folder)
    numbered = with_dense_ids(spark.read.parquet(folder).where("id > 30"), "rid").collect()
    assert sorted(r["rid"] for r in numbered) == list(range(1, len(numbered) + 1))
