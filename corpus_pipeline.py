"""Turn the documents table into packed training sequences.

The stages run in order.  Each takes every document that the one before has
kept, and its result is written as Parquet before the next one reads it, so a failure
repeats one stage at most.  All but the last return documents with the columns they came
with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestat.llm import toxicity
from tradestat.llm.line_templates import drop_recurring_lines
from tradestat.llm.packing import pack_documents
from tradestat.llm.simhash import near_duplicates
from tradestat.session import work_root

TOXIC = 0.5
COPIED = 0.8


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; the model learns from all labels."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(docs["text"], model)["score"] < TOXIC)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, less the lines that recur across documents.

    Copies and near copies stay whole, so that the next stage still finds them.
    """
    kept = drop_recurring_lines(docs, copied_share=COPIED)
    return kept.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without an id stay.
    """
    groups = near_duplicates(docs, shingle_words=4, max_distance=4)
    return docs.join(groups.where("id <> component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document goes in the training sequences."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_recurring_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last result is returned."""
    folder = work_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
