"""Approximate queries against exact answers computed by brute force."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradestat.plans import facts as FA
from tradestat.sources.records import load_table


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    return load_table(spark, f"{data_dir}/sf0.1", "trade_facts")


@pytest.fixture(scope="module")
def facts_pd(facts):
    return facts.toPandas()


def test_distinct_commodities_within_five_percent(facts, facts_pd):
    got = {(r.country, r.year): r.n_codes for r in FA.approx_distinct_commodities(facts).collect()}
    rows = facts_pd.dropna(subset=["country", "year", "commodity_code"])
    exact = rows.groupby(["country", "year"])["commodity_code"].nunique()
    assert len(got) == len(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(0.05 * n, 1), (key, got[key], n)


def _rank_ok(values: list[float], value: float, target: int) -> bool:
    """True when some occurrence of ``value`` has a rank within tolerance of ``target``."""
    n = len(values)
    tol = max(0.01 * n, 1)
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_median_is_a_value_near_the_middle_rank(facts, facts_pd):
    rows = facts_pd.dropna(subset=["country", "year", "trade_value"])
    rows = rows[~rows["trade_value"].isna()]
    groups = {k: list(g["trade_value"]) for k, g in rows.groupby(["country", "year"])}
    got = {(r.country, r.year): r.median_value for r in FA.approx_value_median(facts).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert _rank_ok(values, got[key], math.ceil(len(values) / 2)), key


def test_deciles_are_ordered_values_near_their_ranks(facts, facts_pd):
    rows = facts_pd.dropna(subset=["year", "trade_value"])
    rows = rows[~rows["trade_value"].isna()]
    out = pd.DataFrame([r.asDict() for r in FA.approx_value_deciles_per_year(facts).collect()])
    for year, g in rows.groupby("year"):
        values = list(g["trade_value"])
        mine = out[out["year"] == year].sort_values("q")
        assert list(mine["q"]) == list(range(1, 10))
        assert list(mine["value"]) == sorted(mine["value"])
        for q, v in zip(mine["q"], mine["value"]):
            assert _rank_ok(values, v, math.ceil(q * len(values) / 10)), (year, q)


def test_distinct_codes_of_thousands_of_small_groups(spark):
    groups = spark.range(4000).select(F.col("id").cast("int").alias("year"), (20 + F.col("id") % 41).cast("int").alias("exact"))
    facts = groups.select(
        F.lit("Brazil").alias("country"),
        "year",
        F.explode(F.transform(F.sequence(F.lit(1), "exact"), lambda i: F.sha1(F.concat_ws(":", "year", i)))).alias("commodity_code"),
    )
    found = FA.approx_distinct_commodities(facts).join(groups, "year")
    assert found.where(F.abs(F.col("n_codes") - F.col("exact")) > F.greatest(F.lit(1), F.col("exact") * 0.05)).count() == 0
