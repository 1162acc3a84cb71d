"""Nearest vectors by inner product, searched only where a classifier expects them.

The index is learnt from a bounded sample: its neighbour graph is halved again and again, always into
equal parts with few links between them, and a small classifier learns to tell a
vector's part from its components.  Every vector is then stored in the part it most probably
belongs to, and a query looks into its most probable parts and compares their
vectors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.session import materialize

SAMPLE = 8192
GRAPH_LINKS = 12
ROWS_IN_BLOCK = 2048
QUERIES_IN_BLOCK = 512


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """For each vector the numbers of those with the largest inner product."""
    found = []
    for at in range(0, len(vectors), 512):
        near = vectors[at : at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, links - 1, axis=1)[:, :links].copy())  # a slice would keep all of it
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, halvings: int, rounds: int = 60) -> np.ndarray:
    """A part number for each node; parts are equal in size and few links leave them.

    Each halving smooths random values over the links until they vary slowly along the graph,
    then parts the nodes at the median.
    """
    number = len(graph)
    a, b = np.repeat(np.arange(number), graph.shape[1]), graph.ravel()
    parts = np.zeros(number, np.int64)
    chance = np.random.default_rng(0)
    for _ in range(halvings):
        inside = parts[a] == parts[b]
        ends, others = np.concatenate([a[inside], b[inside]]), np.concatenate([b[inside], a[inside]])
        degree = np.bincount(ends, minlength=number) + 1.0
        weight, size = np.bincount(parts, degree), np.bincount(parts)
        values = chance.normal(size=number)
        for _ in range(rounds):
            values -= (np.bincount(parts, values * degree) / weight)[parts]
            values = (values + np.bincount(ends, values[others], number)) / degree
            values /= np.sqrt(np.bincount(parts, values**2) / size)[parts] + 1e-12
        order = np.lexsort((values, parts))
        place = np.empty(number, np.int64)
        place[order] = np.arange(number) - np.repeat(np.cumsum(size) - size, size)
        parts = parts * 2 + (place >= (size[parts] + 1) // 2)
    return parts


@dataclass(frozen=True)
class Router:
    """Log-odds of each part for a vector: one hidden layer."""

    inner: np.ndarray
    outer: np.ndarray

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum(_with_one(_even(vectors)) @ self.inner, 0)
        return _with_one(hidden) @ self.outer


def _even(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(vectors.shape[1])


def _with_one(values: np.ndarray) -> np.ndarray:
    return np.hstack([values, np.ones((len(values), 1))])


def train_router(vectors: np.ndarray, graph: np.ndarray, parts: np.ndarray, hidden: int = 128, rounds: int = 250) -> Router:
    """Learn where a vector and its neighbours are."""
    number = int(parts.max(initial=0)) + 1
    chance = np.random.default_rng(1)
    inputs = _with_one(_even(vectors))
    wanted = np.zeros((len(vectors), number))
    for column in (np.arange(len(vectors)), *graph.T):
        wanted[np.arange(len(vectors)), parts[column]] += 1 / (graph.shape[1] + 1)
    weights = [
        chance.normal(size=(inputs.shape[1], hidden)) * np.sqrt(2 / inputs.shape[1]),
        chance.normal(size=(hidden + 1, number)) * np.sqrt(1 / hidden),
    ]
    means, spreads = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        rows = chance.integers(0, len(vectors), min(len(vectors), 2048))
        middle = np.maximum(inputs[rows] @ weights[0], 0)
        odds = _with_one(middle) @ weights[1]
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
        miss = (share / share.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
        back = (miss @ weights[1][:-1].T) * (middle > 0)
        for i, slope in enumerate((inputs[rows].T @ back, _with_one(middle).T @ miss)):
            means[i] = 0.9 * means[i] + 0.1 * slope
            spreads[i] = 0.99 * spreads[i] + 0.01 * slope**2
            weights[i] -= 0.01 * (means[i] / (1 - 0.9**step)) / (np.sqrt(spreads[i] / (1 - 0.99**step)) + 1e-8)
    return Router(*weights)


def _usable(vector: Column) -> Column:
    return (
        vector.isNotNull()
        & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )


def _best_parts(router: Router, vector: Column, held: np.ndarray | None, probes: int, wanted: int) -> Column:
    """The most probable part; for queries, as many parts as hold ``wanted`` vectors, but ``probes`` at least."""

    @F.pandas_udf("array<int>")
    def routed(vectors: pd.Series) -> pd.Series:
        odds = router.odds(np.stack(vectors.to_numpy()).astype(float))
        if held is None:
            return pd.Series(list(odds.argmax(axis=1)[:, None].astype(np.int32)))
        order = np.argsort(-odds, axis=1, kind="stable").astype(np.int32)
        enough = np.maximum((np.cumsum(held[order], axis=1) < wanted).sum(axis=1) + 1, probes)
        return pd.Series([o[:n] for o, n in zip(order, enough)])

    return routed(vector)


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of each part packed into blocks of about ``size``."""
    counts = rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    spread = rows.join(F.broadcast(counts), "part")  # one row for each part
    packed = spread.groupBy("part", F.pmod(F.xxhash64("key"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("key", "vector")).alias("rows")
    )
    return packed.select("part", F.col("rows.key").alias(f"{name}_keys"), F.flatten("rows.vector").alias(f"{name}_vectors"))


def _compare(pairs: DataFrame, wanted: int) -> DataFrame:
    """``query, key, score``: for each query of a block its ``wanted`` best of another block."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, values, other_ids, others = (batch.column(i)[row].values.to_numpy(zero_copy_only=False) for i in range(4))
                values = values.astype(float).reshape(len(ids), -1)
                others = others.astype(float).reshape(len(other_ids), -1)
                near = values @ others.T
                take = min(wanted, len(other_ids))
                least = np.partition(near, -take, axis=1)[:, -take]
                # A product of matrices may round equal scores apart; so near misses come along.
                query, found = np.nonzero(near >= (least - 1e-9 * np.abs(least))[:, None])
                scores = (values[query] * others[found]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), pa.array(other_ids[found]), pa.array(scores)], ["query", "key", "score"]
                )

    return pairs.select("query_keys", "query_vectors", "row_keys", "row_vectors").mapInArrow(
        of_batches, "query long, key long, score double"
    )


def nearest(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    halvings: int = 6,
    probes: int = 48,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, id, score``: for each query row its nearest other rows, best first.

    Nearness is the inner product in double precision, ties go to the smaller id.  Every row that can
    be compared is a candidate; if there are no more than ``neighbours``, all are returned.
    Rows take no part if their id or vector is null, or if the vector is zero, holds null or non-finite
    components, or has another length than most.

    How many of its parts a query must look into depends on the vectors.  The default, three quarters, finds
    nine in ten neighbours even among vectors spread evenly in all directions; for
    vectors that form clusters an eighth and less is enough.

    The index is fitted on ``SAMPLE`` vectors at most and has ``2**halvings`` parts.  Equal vectors are
    compared once and only their first ids kept, so a vector held by a third of all rows costs no more
    than others.  Parts are compared in blocks of bounded size.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length[0] if length else 0))

    # No query needs more than the first copies of a vector, and one for itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    firsts = rows.select("id", "vector").withColumn("copy", copy).where(F.col("copy") <= neighbours + 1)
    distinct = firsts.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = materialize(distinct.select(F.col("ids")[0].alias("key"), "ids", "vector"))

    sample = distinct.select("vector", "key").orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toPandas()
    known = np.stack(sample["vector"].to_numpy()).astype(float) if len(sample) else np.ones((1, 1))
    halvings = max(0, min(halvings, int(np.log2(max(1, len(known) / 64)))))
    graph = neighbour_graph(known, min(GRAPH_LINKS, len(known) - 1)) if len(known) > 1 else np.zeros((1, 1), int)
    router = train_router(known, graph, balanced_parts(graph, halvings))

    stored = materialize(
        distinct.select("key", "vector", _best_parts(router, F.col("vector"), None, 1, 1)[0].alias("part"))
    )
    held = np.zeros(2**halvings, np.int64)
    for part, number in stored.groupBy("part").count().collect():  # one row for each part
        held[part] = number
    asking = materialize(rows.where("asks").select("id", "vector").join(distinct.select("key", "vector"), "vector").select("id", "key"))
    asked = distinct.join(asking.select("key").distinct(), "key", "left_semi").select(
        "key", "vector", F.explode(_best_parts(router, F.col("vector"), held, probes, neighbours + 1)).alias("part")
    )
    pairs = _blocks(asked, QUERIES_IN_BLOCK, "query").join(_blocks(stored, ROWS_IN_BLOCK, "row"), "part")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    best = _compare(pairs, neighbours + 1).withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= neighbours + 1)
    # With its copies, each vector found stands for up to neighbours + 1 rows.
    spread = best.join(distinct.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("found"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    spread = spread.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= neighbours + 1)
    lists = spread.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "found", "score"))).alias("best"))

    others = F.slice(F.filter("best", lambda x: x["found"] != F.col("id")), 1, neighbours)
    return (
        asking.join(lists, F.col("key") == F.col("query"))
        .select("id", F.posexplode(others).alias("place", "hit"))
        .select(F.col("id").alias("query_id"), (F.col("place") + 1).alias("rank"), "hit.found", "hit.score")
        .withColumnRenamed("found", "id")
    )
