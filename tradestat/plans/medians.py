"""Exact medians of groups of any size.

An exact median needs its group in order, which one task cannot do for a group that holds a third of a very large
table.  So large groups are narrowed first: a quantile summary of fixed size gives two values that the median lies
between, and an exact count tells how many rows lie below and between them.  Each pass leaves under a hundredth of
the rows in question; a few passes leave so few that they can be put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.session import store

# Groups with more rows in question are narrowed again.
ROWS_IN_ORDER = 100_000

# Rank error of a quantile summary, as a share of its rows, and the margin taken on either side of a median.
ACCURACY = 1_000
MARGIN = 2 / ACCURACY


def _counts(low: Column, high: Column) -> list[Column]:
    """How many rows lie below a band, up to its lower limit, and between its limits."""
    value = F.col("value")
    return [
        F.count_if(value < low).alias("below"),
        F.count_if(value <= low).alias("up_to_low"),
        F.count_if((value > low) & (value < high)).alias("inside"),
    ]


def _narrowed(rows: DataFrame, bands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The bands with closer limits, taken from the rows between them.

    Rows equal to a limit are left out of the summary, so a value that fills much of a group does not hold it up.
    """
    within = rows.join(bands, list(keys)).where((F.col("value") > F.col("low")) & (F.col("value") < F.col("high")))
    steps = 128
    summaries = within.groupBy(*keys).agg(
        F.percentile_approx("value", [i / steps for i in range(steps + 1)], ACCURACY).alias("grid")
    )
    # The middle ranks as shares of the rows between the limits; outside of 0 to 1 the median is a limit itself.
    first, last = ((F.col(c) - F.col("up_to_low")) / F.col("inside") for c in ("lower_rank", "upper_rank"))
    low_step = F.floor((first - MARGIN) * steps).cast("int")
    high_step = F.ceil((last + MARGIN) * steps).cast("int")
    closer = bands.join(summaries, list(keys)).select(
        *keys,
        "records",
        "lower_rank",
        "upper_rank",
        F.when(low_step < 0, F.col("low")).otherwise(F.get("grid", F.least(low_step, F.lit(steps)))).alias("low"),
        F.when(high_step > steps, F.col("high")).otherwise(F.get("grid", F.greatest(high_step, F.lit(0)))).alias("high"),
    )
    closer = store(closer, "closer")
    limits = closer.select(*keys, "low", "high")
    counts = rows.join(limits, list(keys)).groupBy(*keys).agg(*_counts(F.col("low"), F.col("high")))
    return store(closer.join(counts, list(keys)), "bands")


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value: Column, rows_in_order: int = ROWS_IN_ORDER
) -> DataFrame:
    """``keys, records, median`` for every group of rows: the middle value, or the mean of the two middle ones.

    ``value`` may not be null or NaN, and neither may the keys be null.  No task puts more than ``rows_in_order``
    different values of a group in order, and the two limits, however large the group is.
    """
    rows = rows.select(*keys, value.cast("double").alias("value"))
    lowest, highest = F.lit(float("-inf")), F.lit(float("inf"))
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), *_counts(lowest, highest))
    groups = store(
        groups.select(
            *keys,
            "records",
            F.floor((F.col("records") + 1) / 2).alias("lower_rank"),
            (F.floor(F.col("records") / 2) + 1).alias("upper_rank"),
            lowest.alias("low"),
            highest.alias("high"),
            "below",
            "up_to_low",
            "inside",
        ),
        "groups",
    )
    too_many = F.col("inside") > rows_in_order
    ready, wide = groups.where(~too_many), groups.where(too_many)
    while not wide.isEmpty():
        narrower = _narrowed(rows, wide, keys)
        ready, wide = ready.unionByName(narrower.where(~too_many)), narrower.where(too_many)

    # Equal values are counted, not listed, so a value that half of a group has takes one row.
    counted = rows.join(ready, list(keys)).where(F.col("value").between(F.col("low"), F.col("high"))).groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("rows"), *(F.first(c).alias(c) for c in ("records", "lower_rank", "upper_rank", "below"))
    )
    lists = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("value", "rows"))).alias("values"),
        *(F.first(c).alias(c) for c in ("records", "lower_rank", "upper_rank", "below")),
    )

    def at(rank: str) -> Column:
        """The value that holds a rank, walking up from the smallest value listed."""
        start = F.struct(F.col("below").alias("passed"), F.lit(None).cast("double").alias("value"))

        def step(state: Column, one: Column) -> Column:
            passed = state["passed"] + one["rows"]
            reached = (state["passed"] < F.col(rank)) & (passed >= F.col(rank))
            return F.struct(passed.alias("passed"), F.when(reached, one["value"]).otherwise(state["value"]).alias("value"))

        return F.aggregate("values", start, step, lambda state: state["value"])

    middle = F.when(F.col("lower_rank") == F.col("upper_rank"), at("lower_rank")).otherwise(
        at("lower_rank") / 2 + at("upper_rank") / 2
    )
    return lists.select(*keys, "records", middle.alias("median"))
