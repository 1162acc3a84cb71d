"""Cut a table into shards of nearly equal size by ranges of a key.

The borders are found by counting, not by sorting: one pass sums the exact sizes
below 65,536 possible borders.  A border close enough to its target is taken; for the others
the next pass looks only at the rows between the two nearest borders, 65,536
times finer.  Most tables need one pass.  With all borders known, rows are exchanged once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.session import materialize

DIGIT_BITS = 16
KEY_BITS = 128
SIGN = 1 << 63


def _at_least(high: Column, low: Column, border: int) -> Column:
    """Whether a two-part key lies at or above a border; keys count from the smallest long."""
    first, second = (border >> 64) - SIGN, (border & (2**64 - 1)) - SIGN
    if border >= 1 << KEY_BITS:
        return F.lit(False)
    return (high > first) | ((high == first) & (low >= second))


def find_borders(rows: DataFrame, shards: int, tolerance: float, group_tolerance: float) -> list[int]:
    """Borders between shards of rows with ``high``, ``low`` (a key of two longs) and ``size``.

    Each is off its target by at most ``tolerance`` of a shard, or as near as whole keys allow.  A border does not part rows
    equal in ``high`` if it is then off by at most ``group_tolerance``.
    """
    total = int(rows.agg(F.sum("size")).first()[0] or 0)
    if not total:
        return [0] * (shards - 1)
    slack, slack_of_group = (x * total / shards for x in (tolerance, max(tolerance, group_tolerance)))
    borders = [0] * (shards - 1)
    # Ranges to look into: first key, sum of sizes below it, and the targets within.
    ranges = [(0, 0, [total * n / shards for n in range(1, shards)], list(range(shards - 1)))]
    bits = KEY_BITS
    while ranges and bits:
        bits -= DIGIT_BITS
        part, shift = ("high", bits - 64) if bits >= 64 else ("low", bits)
        digit = F.shiftrightunsigned(F.col(part).bitwiseXOR(F.lit(-SIGN)), shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        within = [
            (_at_least(F.col("high"), F.col("low"), start) & ~_at_least(F.col("high"), F.col("low"), start + (1 << (bits + DIGIT_BITS))))
            for start, *_ in ranges
        ]
        which = reduce(lambda rest, n: F.when(within[n], n).otherwise(rest), range(len(ranges)), F.lit(None).cast("int"))
        # At most 65,536 sums for each border still searched.
        sums = rows.select(which.alias("range"), digit.alias("digit"), "size").dropna(subset=["range"])
        found = sums.groupBy("range", "digit").agg(F.sum("size")).collect()
        finer = []
        for n, (start, below, targets, numbers) in enumerate(ranges):
            open_targets: dict[int, tuple[int, int, list, list]] = {}
            steps = sorted((d, int(s)) for r, d, s in found if r == n)
            for target, number in zip(targets, numbers):
                under = below
                for d, s in steps:
                    if under + s >= target:
                        break
                    under += s
                here = start + (d << bits)
                misses = [(target - under, here), (under + s - target, here + (1 << bits))]
                miss, borders[number] = min(misses)
                # With these bits, the first part of the key is known in full.
                if miss > (slack_of_group if bits == 64 else slack):
                    open_targets.setdefault(d, (here, under, [], []))
                    open_targets[d][2].append(target)
                    open_targets[d][3].append(number)
            finer += open_targets.values()
        ranges = finer
    return borders


def shard(
    rows: DataFrame,
    shards: int,
    high: Column,
    low: Column,
    size: Column,
    tolerance: float = 0.002,
    group_tolerance: float = 0.01,
    shard_column: str = "shard",
    slot_column: str = "slot",
) -> DataFrame:
    """All rows with the number of their shard, from 0, and their place in it, from 0 without gaps.

    Rows are ordered by the longs ``high``, then ``low``; shards are consecutive ranges of that
    order, and ``size`` sums up to nearly the same in each.  Rows equal in ``high`` stay in one shard, unless a border between
    them is needed to keep sizes within ``group_tolerance``.  Rows equal in both can't be parted, so ``low`` should tell rows
    apart.  Null keys come first and null sizes count 0.  An empty table stays empty.
    """
    smallest = F.lit(-SIGN).cast("long")
    keyed = materialize(
        rows.select(
            F.struct("*").alias("row"),
            F.coalesce(high, smallest).alias("high"),
            F.coalesce(low, smallest).alias("low"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        )
    )
    borders = find_borders(keyed.select("high", "low", "size"), shards, tolerance, group_tolerance) if shards > 1 else []
    number = sum((_at_least(F.col("high"), F.col("low"), b).cast("int") for b in borders), F.lit(0))
    ordered = materialize(
        keyed.select("row", "high", "low", number.alias("shard"))
        .repartitionByRange("shard", "high", "low")
        .sortWithinPartitions("shard", "high", "low")
        .select("row", "shard", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    )
    # One row for each task and shard in it.
    counts = ordered.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "shard", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("start")
    )
    return ordered.join(F.broadcast(starts), ["shard", "part"]).select(
        "row.*", F.col("shard").alias(shard_column), (F.col("at") + F.col("start")).alias(slot_column)
    )
