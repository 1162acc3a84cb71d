"""How much of a change in trade value comes from prices and how much from quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestat.plans.facts import TOTAL_CODE


def trade_price_index(facts: DataFrame) -> DataFrame:
    """``country, flow, year, commodities, value_ratio, price_index, quantity_index``.

    Each year is compared with the calendar year before it, over the commodity codes traded in both.  A
    commodity's price is its value per kilogram.  ``price_index`` is the Fisher index: the mean of the price change at
    the old and at the new quantities.  Price and quantity index multiply to ``value_ratio``.

    Records without a finite value and weight above 0 are left out, and so are total rows.  Records are added up
    once; a year then finds the one before it among the few years of its commodity.
    """
    infinity = F.lit(float("inf"))
    used = facts.where(
        F.col("country").isNotNull()
        & F.col("flow").isNotNull()
        & F.col("year").isNotNull()
        & (F.col("commodity_code") != TOTAL_CODE)
        & (F.col("trade_value") > 0)
        & (F.col("trade_value") < infinity)
        & (F.col("weight") > 0)
        & (F.col("weight") < infinity)
    )
    sums = used.groupBy("country", "flow", "year", "commodity_code").agg(
        F.sum("trade_value").alias("value"), F.sum("weight").alias("weight")
    )
    in_time = Window.partitionBy("country", "flow", "commodity_code").orderBy("year")
    before = F.lag(F.struct("year", "value", "weight")).over(in_time)
    both = sums.withColumn("before", before).where(F.col("year").cast("long") - F.col("before.year") == 1)
    old_value, old_weight = F.col("before.value"), F.col("before.weight")
    indexes = both.groupBy("country", "flow", "year").agg(
        F.count(F.lit(1)).alias("commodities"),
        (F.sum("value") / F.sum(old_value)).alias("value_ratio"),
        (F.sum(F.col("value") / F.col("weight") * old_weight) / F.sum(old_value)).alias("at_old_quantities"),
        (F.sum("value") / F.sum(old_value / old_weight * F.col("weight"))).alias("at_new_quantities"),
    )
    price = F.sqrt(F.col("at_old_quantities") * F.col("at_new_quantities"))
    return indexes.select(
        "country", "flow", "year", "commodities", "value_ratio", price.alias("price_index"), (F.col("value_ratio") / price).alias("quantity_index")
    )
