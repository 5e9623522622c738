"""A corpus pipeline: toxic and low-quality documents go, one of each group of near
duplicates stays, and what is left is packed into training sequences.

Each stage takes the documents that the one before kept, written as Parquet, and decides on
all of them. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs, simhash
from strata.llm.columns import named, numbered
from strata.llm.files import new_folder
from strata.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    scored = jobs.score_toxic(spark, sf_dir, numbered(docs, "doc_id", "text"))
    return named(scored.where(F.col("toxic") < jobs.TOXIC), docs.columns, "doc_id", "text")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    scored = jobs.score_good(spark, sf_dir, numbered(docs, "doc_id", "text"))
    return named(scored.where(F.col("score") >= jobs.GOOD), docs.columns, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, distance=2, shingle=3)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_junk),
    ("simhash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
