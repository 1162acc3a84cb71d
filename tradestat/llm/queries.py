"""The operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.llm import ngram_trie, toxicity
from tradestat.llm.exact import duplicates
from tradestat.llm.line_templates import drop_recurring_lines
from tradestat.llm.neighbours import nearest
from tradestat.llm.packing import pack_documents
from tradestat.llm.sharding import shard
from tradestat.llm.simhash import near_duplicates
from tradestat.llm.tokens import round_trip


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the others can measure it.

    A label is held out if the CRC-32 of its document's id, as text, is divisible by 5.
    """
    documents = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(documents, _table(spark, sf_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.sentences",
    )


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that recur across documents."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents, dropped_column="dropped_lines")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences: where each piece of every document goes."""
    return pack_documents(_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place in it; shards hold nearly the same number of bytes.

    Documents are ordered by a hash of their text, so copies mostly share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("order"),
    )
    placed = shard(rows, shards, F.col("order"), F.col("doc_id"), F.col("size"))
    return placed.drop("order").withColumn("grown_shard", F.lit(None).cast("int"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they stand for, as digests."""
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoded = _table(spark, sf_dir, "documents").select("doc_id", round_trip(F.col("text"), path).alias("found"))
    return encoded.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("found.ids", " "), 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    found = nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document; about a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = ngram_trie.score_documents(_table(spark, sf_dir, "documents"), ~held_out)
    return scored.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text, whatever the case of A to Z."""
    return duplicates(_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")
