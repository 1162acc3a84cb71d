"""Connected components of a link table, computed by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.session import materialize


def _each(rows: DataFrame, names: tuple[str, str], *pairs: tuple[Column, Column]) -> DataFrame:
    """Several rows of two columns for each row."""
    first, second = names
    return rows.select(F.inline(F.array(*(F.struct(x.alias(first), y.alias(second)) for x, y in pairs))))


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just this one, and no larger one."""
    ends = _each(pairs, ("node", "below"), (F.col("a"), F.col("b")), (F.col("b"), F.lit(None).cast("long")))
    nodes = ends.groupBy("node").agg(
        F.min("below").alias("lowest"), F.max("below").alias("highest"), F.max(F.col("below").isNull()).alias("has_larger")
    )
    return nodes.where("lowest < highest or (lowest is not null and has_larger)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    links of a node to itself do not matter.  ``component`` is the smallest
    node that can be reached.

    Each round replaces links by links to the smallest neighbour, first from
    larger neighbours, then from smaller ones, until every component is a star
    around its smallest node.  The number of rounds grows with the logarithm
    of the longest path.  Minima are combined before each shuffle, and the joins
    can be split, so a node with very many links needs no task of its own.
    """
    a, b, low = F.col("a"), F.col("b"), F.col("low")
    pairs = materialize(links.where("a <> b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    while not _are_stars(pairs):
        both = _each(pairs, ("a", "b"), (a, b), (b, a))
        lowest = both.groupBy("a").agg(F.least(a, F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(b.alias("a"), low.alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        pairs = materialize(_each(larger.join(lowest, "a"), ("a", "b"), (a, low), (b, low)).where("a <> b").distinct())
    return _each(pairs, ("node", "component"), (a, b), (b, b)).distinct()
