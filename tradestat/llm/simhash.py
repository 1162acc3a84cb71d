"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits.  Two fingerprints at most ``max_distance`` bits
apart are linked, and linked documents form groups.  Links are found by
equality, not by comparing all pairs: the bits are cut into so few segments
that one of them differs by at most one bit.  Every segment is indexed once per
bit with that bit deleted, so such a segment gives both fingerprints one equal
key.  Fingerprints with an equal key are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.llm.components import connected_components
from tradestat.session import materialize

BITS = 64
HASH_SEED = 42
# Buckets up to this size are compared with whole-column operations, larger
# ones by growing groups.  Both find the same groups.
SMALL_BUCKET = 24
SHINGLES_AT_ONCE = 200_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as an unsigned number.

    Letters A-Z are lowered; words are runs of anything but ASCII white space.
    Each shingle of ``shingle_words`` words, joined by single blanks and
    counted as often as it occurs, is hashed with XXH64 (seed 42).  A bit is 1
    if it is set in more than half of the hashes.  A text with fewer words has one
    shingle, all its words; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined = b" ".join(words)
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    number = len(last)
    hashed = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, number, SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), last[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([hashed(joined[a:b]) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > number).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint`` (a signed long) of every row; a null text counts as empty."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.array([simhash(t, shingle_words) for t in rows["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": rows["id"], "fingerprint": found.view(np.int64)})

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(of_batches, "id long, fingerprint long")


def segments(max_distance: int) -> list[tuple[int, int]]:
    """Bit ranges, as few as can be while one must differ by at most one bit."""
    number = max_distance // 2 + 1
    cuts = [BITS * i // number for i in range(number + 1)]
    return list(zip(cuts, cuts[1:]))


def _group_bucket(prints: np.ndarray, groups: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the groups of one bucket: one for each group that a growing group takes in."""
    names, groups = np.unique(groups, return_inverse=True)
    order = np.argsort(groups, kind="stable")
    prints, groups = prints[order], groups[order]
    first, size = np.unique(groups, return_index=True)[1], np.bincount(groups)
    left = np.ones(len(size), bool)
    rest = np.arange(len(prints))
    for seed in np.argsort(-size, kind="stable"):
        if not left[seed]:
            continue
        left[seed] = False
        growing = [seed]
        rest = rest[groups[rest] != seed]
        while growing and len(rest):
            g = growing.pop()
            for x in prints[first[g] : first[g] + size[g]]:
                near = rest[np.bitwise_count(prints[rest] ^ x) <= max_distance]
                if len(near):
                    taken = np.unique(groups[near])
                    yield from ((int(names[g]), int(names[t])) for t in taken)
                    left[taken] = False
                    growing.extend(taken)
                    rest = rest[left[groups[rest]]]
                    if not len(rest):
                        break


def _links(keys: np.ndarray, prints: np.ndarray, groups: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs of different groups with near fingerprints under one key; rows are ordered by key."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    found = []
    for step in range(1, min(SMALL_BUCKET, int(sizes.max(initial=0)))):
        hit = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:] & (groups[step:] != groups[:-step]))
        hit = hit[np.bitwise_count(prints[hit] ^ prints[hit + step]) <= max_distance]
        found.append(np.stack([groups[hit], groups[hit + step]], axis=1))
    for at in np.flatnonzero(sizes > SMALL_BUCKET):
        part = slice(starts[at], starts[at] + sizes[at])
        links = list(_group_bucket(prints[part], groups[part], max_distance))
        found.append(np.array(links, np.int64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)


def _link_rows(keyed: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: different components with near fingerprints that share a key."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the last key, which may go on in the next batch
        for rows in batches:
            if rows.empty:
                continue
            keys = rows["key"].to_numpy()
            if held and held[0]["key"].iloc[0] != keys[-1] or keys[0] != keys[-1]:
                done = int(np.searchsorted(keys, keys[-1]))
                yield linked(pd.concat([*held, rows.iloc[:done]]))
                held, rows = [], rows.iloc[done:]
            held.append(rows)
        if held:
            yield linked(pd.concat(held))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        found = _links(
            rows["key"].to_numpy(),
            rows["fingerprint"].to_numpy().view(np.uint64),
            rows["component"].to_numpy(),
            max_distance,
        )
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(of_batches, "a long, b long")


def _whole_segments(max_distance: int) -> F.Column:
    """A key for each segment: its number and its bits."""
    return F.array(
        *(
            F.struct(F.lit(n).alias("place"), _bits(low, high).alias("bits"))
            for n, (low, high) in enumerate(segments(max_distance))
        )
    )


def _deletion_variants(max_distance: int) -> F.Column:
    """A key for each bit: its place and its segment's bits without it."""
    return F.array(
        *(
            F.struct(F.lit(bit).alias("place"), _bits(low, high).bitwiseAND(~(1 << (bit - low))).alias("bits"))
            for low, high in segments(max_distance)
            for bit in range(low, high)
        )
    )


def _bits(low: int, high: int) -> F.Column:
    return F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)


def _join_groups(nodes: DataFrame, keys: F.Column, max_distance: int) -> DataFrame:
    """``fingerprint, component`` after joining components over links that ``keys`` bring together."""
    keyed = nodes.withColumn("_key", F.explode(keys)).select(
        F.shiftleft(F.col("_key.place").cast("long"), 56).bitwiseOR(F.col("_key.bits")).alias("key"),
        "fingerprint",
        "component",
    )
    joined = connected_components(_link_rows(keyed, max_distance)).withColumnRenamed("component", "_joined")
    return nodes.join(joined, F.col("component") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("_joined", "component").alias("component")
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row.

    ``component_id`` is the smallest id among the documents that can be reached over
    links, the document itself included.  Rows with equal fingerprints are in one
    group from the start, so copies cost one comparison together.  A null
    text counts as empty, and empty texts are linked like any others.  A row
    without an id stays; its component has an id if another row of it has one.  An empty table
    gives an empty result.

    Links are searched twice.  The first pass uses whole segments as keys and joins
    most near copies.  The second pass adds the deletion variants and compares only
    fingerprints that are still apart, so that a large group of near copies
    gives few links rather than all its pairs.
    """
    prints = materialize(fingerprints(documents, shingle_words, id_column, text_column))
    alone = prints.select("fingerprint").distinct().withColumn("component", F.col("fingerprint"))
    joined = materialize(_join_groups(alone, _whole_segments(max_distance), max_distance))
    joined = materialize(_join_groups(joined, _deletion_variants(max_distance), max_distance))
    lowest = prints.groupBy("fingerprint").agg(F.min("id").alias("low")).join(joined, "fingerprint")
    named = joined.join(lowest.groupBy("component").agg(F.min("low").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id"
    )
