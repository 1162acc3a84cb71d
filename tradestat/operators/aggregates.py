"""Grouped aggregates.

All of them are ``groupBy().agg()`` with built-in functions, so Spark plans a
partial aggregate before the shuffle and a final one after it: each task
sends at most one row per key, which also defuses a hot key (one country can
hold a third of all rows and still costs one row per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.functions.numbers import nan_to_null


def _keys(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per key, duplicates counted."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str | Column], x: Column, name: str = "avg_value") -> DataFrame:
    """Unweighted mean of ``x`` per key; a NaN value makes its group's mean NaN."""
    return df.groupBy(*_keys(keys)).agg(F.avg(x).alias(name))


def min_max_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    x: Column,
    lo: str = "min_value",
    hi: str = "max_value",
) -> DataFrame:
    """Smallest and largest ``x`` per key in one pass, NaN ignored.

    A group whose values are all NaN gets NULL extremes.  The maximum is the
    true one, also when every value is zero or negative.
    """
    v = nan_to_null(x)
    return df.groupBy(*_keys(keys)).agg(F.min(v).alias(lo), F.max(v).alias(hi))


def aggregate_slice(df: DataFrame, label: str, aggs: Sequence[Column], name: str = "label") -> DataFrame:
    """Aggregates of all rows under one constant key; no rows give no output row."""
    return df.groupBy(F.lit(label).alias(name)).agg(*aggs)


def unpivot_stats(df: DataFrame, ids: Sequence[str], stats: Sequence[str], stat: str = "stat", value: str = "value") -> DataFrame:
    """One labelled row per statistic column, in the order of ``stats``."""
    return df.unpivot(list(ids), list(stats), stat, value)
