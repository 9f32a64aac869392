"""Turn a table of raw documents into a sharded training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of
``docs``. ``run`` writes every stage's result as Parquet under the session's
checkpoint folder and gives the next stage that table, so a lost executor costs
no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import without_leaks
from quarry.llm.jobs import NEAR_COPY, SHARDS, table
from quarry.llm.mixing import Mix
from quarry.llm.sharding import with_shard
from quarry.llm.simhash import keep_one_of_each
from quarry.llm.toxicity import learn_toxicity, toxicity
from quarry.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a classifier fitted on the folder's labels finds toxic."""
    model = learn_toxicity(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity("text", model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    return keep_one_of_each(docs, **NEAR_COPY)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain an item of the folder's benchmark."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target weights: documents come once or twice, whole or in part, or not at all."""
    mixed = Mix(docs).texts()
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the name of the shard that each document goes to."""
    return with_shard(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded corpus made from the folder's ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
