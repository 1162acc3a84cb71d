"""Exact duplicates: one document of each group of equal texts stays.

Texts are known by digests.  A few texts may be held by very many documents, and an exchange by digest would send
each of these groups to one task.  So frequent digests are found first: every task
keeps a bounded number of counters (Misra-Gries), and the counters of all tasks together hold every digest that has
more than a fixed share of the rows.  These few are counted exactly and broadcast with the document that stays, which
settles their documents where they are.  Only the others are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.session import materialize

COUNTERS = 2000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text, in which A to Z count as a to z; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Without other letters, lower() changes A to Z alone and is much faster.
    ascii_only = F.octet_length(text) == F.length(text)
    return F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower())), 256)


def count_down(counts: pd.Series, counters: int) -> pd.Series:
    """At most ``counters`` of the counts, all lowered by the largest count that must go."""
    if len(counts) <= counters:
        return counts
    gone = np.partition(counts.to_numpy(), -counters - 1)[-counters - 1]
    return (counts - gone)[counts > gone]


def frequent_keys(rows: DataFrame, key: str, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` keys, among them every key with more than ``2 / counters`` of all rows.

    Nulls are no keys.  Each task returns its counters alone.
    """

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = pd.Series(dtype="int64"), 0
        for batch in batches:
            found = batch["key"].value_counts()
            seen += int(found.sum())
            counts = count_down(counts.add(found, fill_value=0).astype("int64"), counters)
        yield pd.DataFrame({"key": counts.index.astype(object), "count": counts.to_numpy(), "seen": 0})
        yield pd.DataFrame({"key": [None], "count": [0], "seen": [seen]})

    kept = materialize(rows.select(F.col(key).alias("key")).mapInPandas(of_batches, "key string, count long, seen long"))
    # A key's count is too low by at most 1 / counters of the rows, so one with twice that share still has half of it.
    least = (kept.agg(F.sum("seen")).first()[0] or 0) / counters
    sums = kept.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("count"))
    return sums.where(F.col("count") > least).select(F.col("key").alias(key))


def duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS
) -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row.

    Of rows with equal texts, where A to Z count as a to z and null as empty, the one with the largest id stays
    (``kept``), and its id is the others' ``keep_id``.  Of several rows with that id one stays.  Rows without an id
    come last.  An empty table gives no rows.

    The broadcast table has at most ``counters`` rows.
    """
    rows = materialize(
        documents.select(
            F.col(id_column).alias("id"),
            text_digest(F.col(text_column)).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    best, size = F.max(F.struct("id", "row")).alias("best"), F.count(F.lit(1)).alias("group_size")
    frequent = frequent_keys(rows, "text_sha256", counters)
    settled = materialize(rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(best, size))
    there = rows.join(F.broadcast(settled), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(settled), "text_sha256", "left_anti").select(
        "text_sha256", "id", "row", F.max(F.struct("id", "row")).over(group).alias("best"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    return there.select(*others.columns).union(others).select(
        "id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
