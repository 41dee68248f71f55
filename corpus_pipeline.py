"""Prepares a folder's documents for training, stage by stage.

Toxic documents go, then lines that repeat earlier lines, near-duplicate
documents and documents that hold benchmark items. What is left is mixed from
its sources by weight. Each stage is stored as Parquet and read again by the
next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marea.llm.decontamination import benchmark_leaks
from marea.llm.lines import without_repeated_lines
from marea.llm.mixing import Mix
from marea.llm.near_duplicates import without_near_duplicates
from marea.llm.toxicity import learned_toxicity, score_toxicity
from marea.session import pin


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scored = score_toxicity(docs, learned_toxicity(spark, sf_dir))
    return scored.where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; n_chars follows the text."""
    cleaned = without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row per copy of a document, with its output shard."""
    return Mix(docs).texts()


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
