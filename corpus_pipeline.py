"""From raw documents to training shards, stage by stage.

Each stage takes the documents that the one before it kept.  `run` writes every stage's result as
Parquet below the session's checkpoint folder and reads it again, so a stage never repeats the work
of those before it and a lost executor costs only the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import decontamination, language_id, sharding, simhash_dedup, source_mixing
from kestrel.llm.text import documents
from kestrel.session import stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable main language."""
    return language_id.with_known_language(docs, language_id.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark(docs, decontamination.benchmark(spark, folder))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; documents of small sources repeat."""
    return source_mixing.mixed(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the mix out to shuffled shards: adds shard, slot and grown_shard."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of `folder`; returns the sharded training set."""
    docs = documents(spark, folder)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "_"))
    return docs
