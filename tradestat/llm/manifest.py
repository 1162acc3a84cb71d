"""A manifest that proves what a dataset holds: one hash tree over all records.

Every record is a leaf; two nodes together give the hash of the node above, and the root stands for the whole
dataset.  Whoever knows the root can check a single record with the few hashes beside its way up.

The tree is written as a log.  Builders each take an aligned run of leaves and append a node as soon as its last
leaf is in, so every subtree lies together, its root last (postorder).  Where a node lies follows from the sizes of the
subtrees before it; so siblings are read by position, and no pointers are stored.  The last nodes of all
builders are the leaves of the next tier of builders, until one node is left.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.llm.ranks import ranked
from tradestat.session import materialize

LEVELS = 10  # a builder takes 2 to the power of so many leaves
LEFT, RIGHT = "<", ">"


def digest(*values: Column) -> Column:
    """The hash of a record: each value as its length in bytes, a colon and its text, ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def position(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with so many leaves holds a node: the ``index``-th of its level, all from 0.

    Before a node come all nodes that are complete with the leaves before its last one, and those below it on
    its right edge.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def write_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete; the last one is its root.

    A node without a partner is hashed alone.
    """
    log: list[str] = []
    for number, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(1, levels + 1):
            if (number + 1) % (1 << level) and number + 1 < len(leaves):
                break
            below = (number >> level) * 2
            pair = (below + 1) << (level - 1) <= number
            left = log[position(level - 1, below, len(leaves))] if pair else ""
            log.append(sha256((left + log[-1]).encode()).hexdigest())
    return log


def siblings(log: list[str], leaf: int, leaves: int, levels: int) -> list[str]:
    """For each level the hash beside the leaf's way up, marked with its side; empty where there is none."""
    found = []
    for level in range(levels):
        other = (leaf >> level) ^ 1
        if other << level < leaves:
            found.append((RIGHT if other & 1 else LEFT) + log[position(level, other, leaves)])
        else:
            found.append("")
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that a record's hash and its path lead to."""

    def step(below: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        is_left = F.startswith(beside, F.lit(LEFT))
        return F.sha2(F.when(is_left, F.concat(other, below)).otherwise(F.concat(below, other)), 256)

    return F.aggregate(path, leaf, step)


def proof(path: Column) -> Column:
    """The hashes of a path, from the leaf up, without marks and gaps."""
    return F.transform(F.filter(path, lambda x: x != ""), lambda x: F.substring(x, 2, 64))


def _levels(total: int) -> int:
    """Levels that a builder adds: all of its own while others work beside it, else only up to the root."""
    return min(LEVELS, (int(total) - 1).bit_length())


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The builders' logs, tier by tier: ``tree, block, total, log``; nodes have ``tree, rank, total, node``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        first = rows.iloc[0]
        log = write_log(rows["node"].tolist(), _levels(first["total"]))
        return pd.DataFrame({"tree": [first["tree"]], "block": [first["rank"] >> LEVELS], "total": [first["total"]], "log": [log]})

    most = nodes.agg(F.max("total")).first()[0] or 1
    tiers = []
    while True:
        blocks = nodes.select("tree", "rank", "total", "node").groupBy("tree", F.shiftright("rank", LEVELS))
        tiers.append(materialize(blocks.applyInPandas(build, "tree string, block long, total long, log array<string>")))
        if most <= 1 << LEVELS:
            return tiers
        most = -(-most >> LEVELS)
        above = F.ceil(F.col("total") / (1 << LEVELS)).alias("total")
        nodes = tiers[-1].select("tree", F.col("block").alias("rank"), above, F.element_at("log", -1).alias("node"))


def _paths(nodes: DataFrame, tier: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes with their ``path`` to the root, and ``subroot`` and ``root``.

    ``above`` has these for the last node of each builder of the tier.
    """

    def extract(rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        block = blocks.iloc[0]
        levels, log = _levels(block["total"]), list(block["log"])
        leaves = min(1 << LEVELS, int(block["total"] - (block["block"] << LEVELS)))
        rest = list(block["path"])
        paths = [siblings(log, int(rank) % (1 << LEVELS), leaves, levels) + rest for rank in rows["rank"]]
        return rows.drop(columns="block").assign(path=paths, subroot=block["subroot"], root=block["root"])

    kind = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
    known = tier.join(above.withColumnRenamed("rank", "block"), ["tree", "block"])
    return (
        nodes.withColumn("block", F.shiftright("rank", LEVELS))
        .groupBy("tree", "block")
        .cogroup(known.groupBy("tree", "block"))
        .applyInPandas(extract, f"{kind}, path array<string>, subroot string, root string")
    )


def _down(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the last nodes of the lowest tier's builders, from those of the trees' roots."""
    for lower, upper in zip(tiers[-2::-1], tiers[:0:-1]):
        tops = lower.select("tree", F.col("block").alias("rank"))
        above = materialize(_paths(tops, upper, above))
    return above


def manifest(
    records: DataFrame, tree: Column, order: Column, leaf: Column, claim: Column | None = None
) -> DataFrame:
    """``id, leaf, claim, subroot, root, path`` for each row: the hashes that prove it.

    ``leaf`` is the hash of a row, see :func:`digest`; ``claim`` is a hash to hold against the root, such as that
    of a copy of the record, and by default the leaf itself.  :func:`folded` leads from such a hash and the row's ``path``
    to the root, if the hash is right.

    Rows with an equal text in ``tree``, for example of one language, make a tree, ordered by ``order`` (the
    ``id`` of the result), nulls first, then by hash; so the result does not depend on how rows are stored.  The roots of these
    trees, ordered by the bytes of that text, again null first, are the leaves of the tree that gives the root.

    Repeated rows are leaves of their own.  An empty table gives no rows.  Each builder takes at most 1,024 nodes,
    whatever the trees' sizes.
    """
    named = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    leaves = records.select(named.alias("tree"), order.alias("id"), leaf.alias("node"), (leaf if claim is None else claim).alias("claim"))
    kind = leaves.schema["id"].dataType
    # As text, for pandas turns whole numbers with nulls among them into floating-point ones.
    leaves = materialize(ranked(leaves, "tree", "id", "node").withColumn("id", F.col("id").cast("string")))
    tiers = _tiers(leaves)

    tops = tiers[-1].select(F.col("tree").alias("name"), F.element_at("log", -1).alias("node"), F.lit("").alias("tree"))
    tops = materialize(ranked(tops, "tree", "name"))
    top_tiers = _tiers(tops)
    first, no_path = F.lit(0).cast("long").alias("rank"), F.array().cast("array<string>").alias("path")
    root = top_tiers[-1].select("tree", first, no_path, F.lit("").alias("subroot"), F.element_at("log", -1).alias("root"))
    found = _paths(tops, top_tiers[0], _down(top_tiers, root))
    above = materialize(found.select(F.col("name").alias("tree"), first, "path", F.col("node").alias("subroot"), "root"))
    return _paths(leaves, tiers[0], _down(tiers, above)).select(
        F.col("id").cast(kind).alias("id"), F.col("node").alias("leaf"), "claim", "subroot", "root", "path"
    )
