"""What countries export: their specialities, and which countries export alike.

Both work on typed records and add them up once, in one exchange of a row for each group and task.  Everything after
that works on these sums, which are few whatever the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.plans.facts import TOTAL_CODE
from tradestat.session import store

EXPORT = "Export"


def _is_finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))


def revealed_comparative_advantage(facts: DataFrame) -> DataFrame:
    """``country, year, category, export_value, country_share, world_share, advantage``.

    A category's share of a country's exports in a year is held against its share of all exports of that
    year; an advantage above 1 shows a speciality.  Total rows are left out, for they would count trade twice.  A share
    is NULL if its whole is 0.
    """
    used = facts.where(
        (F.col("flow") == EXPORT)
        & F.col("country").isNotNull()
        & F.col("year").isNotNull()
        & F.col("category").isNotNull()
        & _is_finite("trade_value")
        & (F.coalesce("commodity_code", F.lit("")) != TOTAL_CODE)
    )
    sums = used.groupBy("country", "year", "category").agg(F.sum("trade_value").alias("export_value"))
    sums = store(sums, "exports")

    def added(name: str, *by: str) -> DataFrame:
        return sums.groupBy(*by).agg(F.sum("export_value").alias(name))

    shares = (
        sums.join(added("of_country", "country", "year"), ["country", "year"])
        .join(added("of_category", "category", "year"), ["category", "year"])
        .join(added("of_year", "year"), "year")
        .select(
            "country",
            "year",
            "category",
            "export_value",
            F.try_divide("export_value", "of_country").alias("country_share"),
            F.try_divide("of_category", "of_year").alias("world_share"),
        )
    )
    return shares.withColumn("advantage", F.try_divide("country_share", "world_share"))


def similar_exporters(facts: DataFrame, k: int = 10) -> DataFrame:
    """``year, country, rank, peer, similarity, shared``: the ``k`` countries whose exports are most alike.

    A country's exports in a year are its values for each commodity code; their likeness is the cosine of the
    angle between them, rounded to 6 decimals, so the size of a country does not matter.  ``shared`` counts the codes
    that both export.  Ties go to the peer whose name comes first in byte order.

    Countries meet through the codes they share.  A code exported by ``n`` countries brings ``n * n`` products, which
    is bounded by the number of countries, not by that of records.
    """
    used = facts.where(
        (F.col("flow") == EXPORT)
        & F.col("country").isNotNull()
        & F.col("year").isNotNull()
        & (F.col("commodity_code") != TOTAL_CODE)
        & _is_finite("trade_value")
        & (F.col("trade_value") > 0)
    )
    sums = used.groupBy("year", "country", "commodity_code").agg(F.sum("trade_value").alias("value"))
    sums = store(sums, "exports")
    # Values are scaled by the largest one first, so that their squares stay in range.
    largest = sums.groupBy("year", "country").agg(F.max("value").alias("largest"))
    scaled = sums.join(largest, ["year", "country"]).withColumn("value", F.col("value") / F.col("largest"))
    lengths = scaled.groupBy("year", "country").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    unit = store(
        scaled.join(lengths, ["year", "country"]).select("year", "country", "commodity_code", (F.col("value") / F.col("length")).alias("part")),
        "export_shares",
    )
    other = unit.select("year", "commodity_code", F.col("country").alias("peer"), F.col("part").alias("peer_part"))
    # Each pair is added up once and then read in both directions, so both get the very same number.
    pairs = (
        unit.join(other, ["year", "commodity_code"])
        .where(F.col("country") < F.col("peer"))
        .groupBy("year", "country", "peer")
        .agg(
            F.round(F.least(F.sum(F.col("part") * F.col("peer_part")), F.lit(1.0)), 6).alias("similarity"),
            F.count(F.lit(1)).alias("shared"),
        )
    )
    both = F.array(
        F.struct(F.col("country").alias("country"), F.col("peer").alias("peer")),
        F.struct(F.col("peer").alias("country"), F.col("country").alias("peer")),
    )
    directed = pairs.select("year", "similarity", "shared", F.inline(both))
    best = Window.partitionBy("year", "country").orderBy(F.desc("similarity"), "peer")
    ranked = directed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("year", "country", "rank", "peer", "similarity", "shared")
