"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's result
as Parquet under ``spark.checkpoint.dir`` and reads it back as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import without_leaks
from tessera.llm.mixing import mix_sources
from tessera.llm.near_copies import one_of_each
from tessera.llm.quality import keep_good
from tessera.llm.repeated_lines import without_repeated_lines
from tessera.llm.storage import saved
from tessera.llm.words import WORD


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which no word is left."""
    left = without_repeated_lines(docs)
    words_left = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    return (left.filter((F.col("lines_removed") == 0) | words_left)
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its part in the mix of sources, in training order. Documents that the
    mix has no room for are dropped."""
    return mix_sources(docs).filter("taken > 0")


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
