"""Jobs ``job(spark, data_dir)`` that run the corpus operators over whole tables of a folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import quality as quality_model
from quarry.llm import simhash
from quarry.llm import toxicity as toxicity_model
from quarry.llm.alignment import TokenizerFile, aligned_tokens, with_link_support
from quarry.llm.decontamination import find_leaks
from quarry.llm.embeddings import near_duplicate_vectors
from quarry.llm.licenses import find_licenses, known_licenses
from quarry.llm.lines import repeated_lines
from quarry.llm.mixing import Mix
from quarry.llm.periodic import periodic_runs
from quarry.llm.privacy import KINDS, find_personal_data
from quarry.llm.rules import quality_rules
from quarry.llm.sharding import with_shard

#: Shingle length and greatest bit distance of near-duplicate documents.
NEAR_COPY = {"shingle_words": 3, "max_distance": 3}
#: Names of the shards that a corpus is written to.
SHARDS = [f"shard-{i:03d}" for i in range(128)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is marked ``held_out``."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held = _fold("doc_id", 5) == 0
    model = toxicity_model.learn_toxicity(docs, labels.where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity_model.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the rest is marked ``held_out``."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held = _fold("doc_id", 4) == 2
    model = quality_model.learn_quality(docs, labels.where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), quality_model.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), **NEAR_COPY)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return Mix(table(spark, data_dir, "documents")).taken().withColumnRenamed("_id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain at least four fifths of a benchmark item's five-word shingles."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def line_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of any document, up to one word."""
    return repeated_lines(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences in every document."""
    return find_licenses(table(spark, data_dir, "documents"), known_licenses(spark))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return with_shard(table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS).select("doc_id", "shard")


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind, and where it and the terms that reveal it stand."""
    found = find_personal_data(table(spark, data_dir, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", _is_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined(F.concat("base", "terms")).alias("spans"),
    )


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def longest_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of words in each document, its longest run, and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    # The greatest length first, then the smallest start and period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best")["col2"]).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best")["col3"]).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best")["col3"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how well the corpus supports their links.

    The tokenizer files come from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [TokenizerFile.read(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = table(spark, data_dir, "documents").select("doc_id", aligned_tokens("text", *files).alias("found"))

    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = found.select("doc_id", "found.*").withColumn("groups_sha256", digest).drop("groups")
    longs = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return with_link_support(aligned).select("doc_id", *[F.col(c).cast("long").alias(c) for c in longs], "groups_sha256")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether rules and its like in language and source keep it."""
    return quality_rules(table(spark, data_dir, "documents"))
