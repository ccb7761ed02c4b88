"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, documents, data folder) and returns a DataFrame, which is written
as Parquet and read again for the next one. All but the last return the columns of the
documents they were given; the last puts them into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specklepair.llm import decontamination, mixing, near_duplicates, quality, sharding
from specklepair.llm.common import documents
from specklepair.session import work_path
from specklepair.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling keeps."""
    return quality.drop_rejected(docs, load_table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, words=3, radius=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window with a benchmark item."""
    return decontamination.drop_contaminated(docs, load_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's budget takes them."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and place of every document."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
