"""Preparing a corpus for training: from raw documents to shards.

Five stages, each over all that the one before it kept: toxic documents go, one document
of each group of near copies stays, documents that hold benchmark text go, sources are
mixed to their target weights, and the rest is spread over shards of near equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import decontaminated
from quarry.llm.mixing import mixed_documents
from quarry.llm.near_duplicates import one_of_each_group
from quarry.llm.sharding import assign_shards
from quarry.llm.toxicity import REJECT, held_out, learn, toxicity
from quarry.session import work_path
from quarry.sources.tables import load


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject. It learns from the labels of ``sf_dir``."""
    model = learn(docs, load(spark, sf_dir, "labels").where(~held_out()))
    return toxicity(docs, model).where(F.col("score") < REJECT).select("_row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share most runs of five words."""
    return one_of_each_group(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    return decontaminated(docs, load(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources near their targets."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard, out of eight, that holds each."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs, folder = load(spark, sf_dir, "documents"), work_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
