"""Prepare a training corpus from raw documents, one stage after the other.

Every stage reads what its predecessor kept and hands on the columns of
``documents``; the last one adds the shard. Each result is written before the next
stage begins, so a lost executor costs one stage at most.

Documents without text or without a word pass the first three stages, each row for
itself; so do rows without id or source. Of repeated rows the near-duplicate stage keeps
one. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulark.llm import decontamination, jaccard_join, queries, sharding, source_mixing, toxicity
from tabulark.llm.common import source_table, text_session, written


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    labels = source_table(spark, source_dir, "labels")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    text_session(spark)
    return jaccard_join.one_of_each_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_items(docs, queries.benchmark_index(spark, source_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    text_session(spark)
    return source_mixing.mixed(docs, source_mixing.fit(docs))


def put_into_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their shard."""
    text_session(spark)
    return sharding.sharded_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("source_mix", mix_sources),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = source_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
