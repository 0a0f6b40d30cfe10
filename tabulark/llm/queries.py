"""The operators of this package applied to whole source tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm import decontamination, html_wrappers, jaccard_join, language_id, piece_codec, sharding, source_mixing, token_counts, token_files, toxicity, vector_search
from tabulark.llm.common import source_table


def _remainder(column: str, parts: int) -> Column:
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def _tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_wrappers.extract(source_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_index(spark: SparkSession, source_dir: str) -> list[list[decontamination.ItemIndex]]:
    """The index of all benchmark items; their last sentence is taken as the answer."""
    items = source_table(spark, source_dir, "benchmark")
    question, answer = decontamination.split_item(F.col("text"))
    return decontamination.build_index(items.select("item_id", question.alias("question"), answer.alias("answer")))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    docs = source_table(spark, source_dir, "documents")
    return decontamination.find_items(docs, benchmark_index(spark, source_dir))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and return the index read back from them."""
    docs = source_table(spark, source_dir, "documents")
    definition = _tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    return token_files.read_index(token_files.write_token_files(docs, definition, end_id=2))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of the ids is held out from learning."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder("doc_id", 5) == 0
    found = language_id.predict(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    mix = source_mixing.apply(docs, source_mixing.fit(docs))
    return mix.select(F.col("row.c0").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    found = jaccard_join.classes(source_table(spark, source_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near-equal bytes."""
    placed = sharding.shard_index(source_table(spark, source_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece model."""
    docs = source_table(spark, source_dir, "documents")
    return token_counts.count_tokens(docs, _tokenizer_file("piece_bpe_32k.model").read_bytes())


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity; labels of a quarter of the ids are held out."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 4) == 2
    model = toxicity.train(docs, source_table(spark, source_dir, "labels").where(~held_out))
    found = toxicity.score(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id by inner product."""
    return vector_search.nearest(source_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_piece_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document under the 32k piece model with an end id, and decode it again."""
    docs = source_table(spark, source_dir, "documents")
    return piece_codec.round_trips(docs, _tokenizer_file("piece_bpe_32k.model").read_bytes(), end_id=2)
