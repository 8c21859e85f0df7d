"""Prepare a training corpus from the documents of a data folder, stage by stage.

Each stage takes (spark, docs, data folder) and works on all documents that the one before it
kept; run() writes each stage's result to shared storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellpay.llm import contamination, near_duplicates, quality_classifier, source_mixture, token_files
from spellpay.llm.storage import documents, run_location, written


def with_keys(docs: DataFrame, location: str) -> DataFrame:
    """(doc_id, row) for each row of docs: a number of its own, and all its columns.

    That is its doc_id, unless an id is missing or repeated; then every row gets a new number.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    odd = docs.groupBy("doc_id").count().where(F.col("doc_id").isNull() | (F.col("count") > 1))
    if odd.isEmpty():
        return docs.select("doc_id", row)
    # Written, so that the numbers stay the same whenever they are read.
    return written(docs.select(F.monotonically_increasing_id().alias("doc_id"), row), f"{location}/keyed")


def texts(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "row.text", "row.source")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the folder's labels, finds of low quality."""
    return quality_classifier.keep_good(docs, *quality_classifier.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id where all ids differ."""
    location = run_location(spark, "near_duplicates")
    rows = with_keys(docs, location)
    groups = near_duplicates.near_duplicates(texts(rows), location)
    return rows.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    rows = with_keys(docs, run_location(spark, "contamination"))
    found = contamination.find_contamination(texts(rows), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return rows.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for, which may be never."""
    location = run_location(spark, "source_mixture")
    rows = with_keys(docs, location)
    mixed = source_mixture.mix_sources(texts(rows), location).where("copies > 0").select("doc_id", "copies")
    return rows.join(mixed, "doc_id").select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place in them."""
    return token_files.encode_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's result."""
    location, docs = run_location(spark, "corpus_pipeline"), documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, data_dir), f"{location}/stage={number}")
    return docs
