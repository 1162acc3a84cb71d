"""Whitening, the dataset manifest and exact dedup against plain computations.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradestat.llm import exact, manifest, whitening


@pytest.mark.parametrize("spread", [[3, 3, 2, 1, 1e-3, 0], [1, 1, 1, 1], [5], [0, 0]])
@pytest.mark.parametrize("turned", [False, True])
def test_widest_directions_are_singular_vectors(spread, turned):
    size = len(spread)
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0] if turned else np.eye(size)
    matrix = np.diag(spread).astype(float) @ turn
    directions, squares = whitening.widest_directions(matrix, size)
    wanted = sorted((x * x for x in spread if x), reverse=True)
    assert squares == pytest.approx(wanted, rel=1e-12)
    assert np.allclose(directions @ directions.T, np.eye(len(wanted)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions.T), directions.T * squares, atol=1e-12)


def test_small_singular_values_keep_their_digits():
    matrix = np.random.default_rng(0).normal(size=(40, 40)) * np.logspace(0, -9, 40)
    diagonal, above, _ = whitening.bidiagonal(matrix)
    found = whitening.squared_singular_values(diagonal, above)
    assert np.sqrt(found) == pytest.approx(np.linalg.svd(np.diag(diagonal) + np.diag(above, 1), compute_uv=False), rel=1e-7)


def test_whitened_rows_have_unit_covariance(spark):
    chance = np.random.default_rng(1)
    vectors = (chance.normal(size=(500, 6)) @ chance.normal(size=(6, 6)) + 1e6).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0], [1e300] * 6]
    rows = [(i % 499, v, "x") for i, v in enumerate(vectors + odd)]  # two ids stand twice
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    found, model = whitening.whiten(frame, components=4)
    exact_rows = np.array(vectors) - np.mean(vectors, axis=0)
    values, directions = np.linalg.eigh(exact_rows.T @ exact_rows / 500)
    got = found.toPandas()
    assert len(got) == 500 * 4 and model.count == 500
    assert got["identity_error"].max() < 1e-9
    assert sorted(got["explained"].unique(), reverse=True) == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-8)
    first = got[(got["component"] == 1) & (got["id"] > 5)].set_index("id")["whitened"].abs().sort_index()
    wanted = np.abs(exact_rows @ directions[:, -1] / np.sqrt(values[-1]))
    assert first.to_numpy() == pytest.approx(wanted[first.index], abs=1e-6)


def test_whitening_without_anything_to_whiten(spark):
    frame = spark.createDataFrame([(1, [2.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<double>")
    for rows in (frame.limit(0), frame):  # no rows, and rows that do not differ
        found, _ = whitening.whiten(rows)
        assert found.columns == ["id", "component", "vector", "whitened", "explained", "identity_error"] and found.count() == 0


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 13])
def test_positions_in_the_log(leaves):
    levels = (leaves - 1).bit_length()
    names = [hashed(str(i)) for i in range(leaves)]
    log = manifest.write_log(names, levels)
    nodes = names
    for level in range(levels + 1):
        assert [log[manifest.position(level, i, leaves)] for i in range(len(nodes))] == nodes
        nodes = [hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    assert log[-1] == root_of(names)


def test_manifest_proves_every_record(spark):
    # 2,500 records of one language take three builders and a tier above them.
    rows = [(i, "en", f"text {i}") for i in range(2500)] + [(7, None, None), (8, "", "é"), (8, "", "é"), (None, "de", "x"), (3, "de", "")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clash")).repartition(4)
    leaf = manifest.digest(F.col("doc_id"), F.col("text"))
    claim = F.when(F.col("doc_id") % 7 == 0, manifest.digest(F.col("doc_id"), F.lit("altered"))).otherwise(leaf)
    found = manifest.manifest(frame, F.col("lang"), F.col("doc_id"), leaf, claim)
    found = found.select("*", manifest.folded(F.col("leaf"), F.col("path")).alias("own"), manifest.folded(F.col("claim"), F.col("path")).alias("claimed"))

    def written(i, text):
        return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    trees = [[r for r in rows if r[1] == lang] for lang in (None, "", "de", "en")]
    subroots = [root_of([written(i, t) for i, _, t in sorted(tree, key=lambda r: -1 if r[0] is None else r[0])]) for tree in trees]
    got = found.collect()
    assert len(got) == len(rows) and {r.root for r in got} == {root_of(subroots)} and {r.subroot for r in got} == set(subroots)
    for r in got:
        assert r.own == r.root and (r.claimed == r.root) == (r.id is None or r.id % 7 != 0)
    assert manifest.manifest(frame.limit(0), F.col("lang"), F.col("doc_id"), leaf).count() == 0


def test_the_largest_id_of_equal_texts_stays(spark):
    texts = ["Same Text"] * 300 + ["same text"] * 50 + [f"text {i % 40}" for i in range(100)] + [None, "", "É", "é", "x" * 200_000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "text 1"), (None, "alone"), (None, "alone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(0)).repartition(6)
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = {}
    for i, t in rows:
        groups.setdefault(hashed((t or "").translate(capitals)), []).append(i)
    for counters in (4, 2000):  # one frequent text, or none that needs a broadcast of many
        found = exact.duplicates(frame, counters=counters).collect()
        assert len(found) == len(rows)
        kept = [r for r in found if r.kept]
        assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
        for r in found:
            group = groups[r.text_sha256]
            assert r.id in group and r.group_size == len(group)
            assert r.keep_id == max((i for i in group if i is not None), default=None)
            assert not r.kept or r.id == r.keep_id
    assert exact.duplicates(frame.limit(0)).count() == 0


def test_frequent_keys_are_found(spark):
    keys = ["a"] * 400 + ["b"] * 300 + [str(i) for i in range(1000)] + [None] * 50
    frame = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    found = {r.key for r in exact.frequent_keys(frame, "key", counters=10).collect()}
    assert {"a"} <= found and len(found) <= 10 and None not in found
    assert exact.frequent_keys(frame.limit(0), "key").count() == 0
