"""Years in which a country's mean trade value moved to a new level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.plans.facts import country_year_mean_value

PENALTY = 1.0


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _best_cuts(penalty: float) -> Column:
    """Where the periods of ``entries`` start in the cheapest cut, as places counted from 0.

    The cheapest cut of the first ``end`` entries is the cheapest one up to the start of its last period, and that
    period.  So the list of cheapest cuts grows by one entry at a time, and no cut is tried twice.
    """

    def spread(start: Column, end: Column) -> Column:
        """Sum of squared differences from the mean of entries ``start`` to ``end - 1``."""
        total = F.get("sums", end)["total"] - F.get("sums", start)["total"]
        squares = F.get("sums", end)["squares"] - F.get("sums", start)["squares"]
        return F.greatest(squares - total * total / (end - start), F.lit(0.0))

    def longer(found: Column, end: Column) -> Column:
        last_periods = F.transform(
            F.sequence(F.lit(0), end - 1),
            lambda start: F.struct((F.get(found, start)["cost"] + spread(start, end) + penalty).alias("cost"), start.alias("start")),
        )
        best = _named(
            F.array_min(last_periods),
            lambda one: F.struct(
                one["cost"].alias("cost"),
                F.concat(F.get(found, one["start"])["starts"], F.array(one["start"])).alias("starts"),
            ),
        )
        return F.concat(found, F.array(best))

    nothing = F.array(F.struct(F.lit(0.0).alias("cost"), F.array().cast("array<int>").alias("starts")))
    return F.aggregate(F.sequence(F.lit(1), F.size("entries")), nothing, longer, lambda found: F.element_at(found, -1)["starts"])


def value_level_shifts(facts: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``country, first_year, last_year, years, level, change``: one row for each period of a steady level.

    A country's yearly mean values are cut into periods so that the logarithms differ least from the mean of their period;
    each period costs ``penalty``, so a higher one gives fewer periods.  ``level`` is the geometric mean of a
    period, ``change`` its ratio to the level before, NULL in the first.  Years without a finite mean above 0 are left out.

    Only one row for each country and year is gathered by country, never its records.
    """
    means = country_year_mean_value(facts).where((F.col("avg_value") > 0) & (F.col("avg_value") < float("inf")))
    value = F.log("avg_value")
    series = means.groupBy("country").agg(
        F.avg(value).alias("centre"), F.sort_array(F.collect_list(F.struct("year", value.alias("log")))).alias("entries")
    )
    # Running sums of the distance to the country's mean, which is small, so that squares lose no digits.
    zero = F.array(F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("squares")))

    def added(sums: Column, entry: Column) -> Column:
        last, off = F.element_at(sums, -1), entry["log"] - F.col("centre")
        return F.concat(sums, F.array(F.struct((last["total"] + off).alias("total"), (last["squares"] + off * off).alias("squares"))))

    cut = series.withColumn("sums", F.aggregate("entries", zero, added)).withColumn("starts", _best_cuts(penalty))

    def mean(place: Column) -> Column:
        """Mean logarithm of the period at a place, NULL before the first."""
        start, end = F.get("starts", place), F.coalesce(F.get("starts", place + 1), F.size("entries"))
        return (F.get("sums", end)["total"] - F.get("sums", start)["total"]) / (end - start) + F.col("centre")

    # No list is empty.  The outer form keeps Spark from testing that first, which would compute every cut once more.
    periods = cut.select("*", F.posexplode_outer("starts").alias("place", "start")).withColumn(
        "end", F.coalesce(F.get("starts", F.col("place") + 1), F.size("entries"))
    )
    return periods.select(
        "country",
        F.get("entries", F.col("start"))["year"].alias("first_year"),
        F.get("entries", F.col("end") - 1)["year"].alias("last_year"),
        (F.col("end") - F.col("start")).alias("years"),
        F.exp(mean(F.col("place"))).alias("level"),
        F.when(F.col("place") > 0, F.exp(mean(F.col("place")) - mean(F.col("place") - 1))).alias("change"),
    )
