"""Trade records whose value for each kilogram is far from what is usual for their commodity and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.plans.medians import ROWS_IN_ORDER, exact_medians
from tradestat.session import store

KEYS = ("commodity_code", "year")
INFINITE = float("inf")


def unit_value_outliers(facts: DataFrame, factor: float = 10.0, rows_in_order: int = ROWS_IN_ORDER) -> DataFrame:
    """Records whose unit value is more than ``factor`` times the median, or less than the median over ``factor``.

    The unit value is ``trade_value / weight``, the median that of all records with the same commodity code and
    year.  A misplaced digit or a wrong unit shows up here.  Records take part if both numbers are finite and above 0
    and the code and year are present.

    Columns: ``country, year, commodity_code, flow, trade_value, weight, unit_value, median_unit_value, ratio,
    records``; the last is the number of records that the median is taken from.
    """
    usable = [(F.col(c) > 0) & (F.col(c) < INFINITE) for c in ("trade_value", "weight")]
    used = facts.where(F.col("commodity_code").isNotNull() & F.col("year").isNotNull() & usable[0] & usable[1]).select(
        "country", "year", "commodity_code", "flow", "trade_value", "weight", (F.col("trade_value") / F.col("weight")).alias("unit_value")
    )
    medians = exact_medians(used, KEYS, F.col("unit_value"), rows_in_order).withColumnRenamed("median", "median_unit_value")
    # One row for each commodity and year; stored, so that its size decides whether it is broadcast.
    rated = used.join(store(medians, "medians"), list(KEYS)).withColumn("ratio", F.col("unit_value") / F.col("median_unit_value"))
    far = (F.col("unit_value") > factor * F.col("median_unit_value")) | (F.col("unit_value") < F.col("median_unit_value") / factor)
    return rated.where(far).select(
        "country", "year", "commodity_code", "flow", "trade_value", "weight", "unit_value", "median_unit_value", "ratio", "records"
    )
