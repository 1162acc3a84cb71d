"""Exact medians and what builds on them, with groups narrowed down as very large ones are."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows
from tradestat.plans.medians import exact_medians
from tradestat.plans.outliers import unit_value_outliers
from tradestat.plans.specialisation import revealed_comparative_advantage


@pytest.mark.parametrize("rows_in_order", [20, 100_000])
def test_medians_equal_sorting_each_group(spark, rows_in_order):
    chance = random.Random(0)
    groups = {
        "hot": [chance.lognormvariate(0, 3) for _ in range(9_000)],  # a third of all rows
        "even": [chance.random() for _ in range(4_000)],
        "steps": [float(chance.randrange(3)) for _ in range(3_000)],
        "half": [1.0] * 2_000 + [2.0] * 2_000,
        "equal": [7.0] * 3_000,
        **{f"small{i}": [chance.random() for _ in range(i)] for i in range(1, 60)},
    }
    rows = [(name, v) for name, values in groups.items() for v in values]
    chance.shuffle(rows)
    frame = spark.createDataFrame(rows, "name string, v double").repartition(6)
    found = exact_medians(frame, ["name"], F.col("v"), rows_in_order).collect()
    assert {r.name: r.records for r in found} == {name: len(v) for name, v in groups.items()}
    for r in found:
        assert r.median == pytest.approx(statistics.median(groups[r.name]), rel=1e-15), r.name


def test_outliers_do_not_depend_on_how_medians_are_found(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/sf0.01/trade_facts.parquet").withColumn("commodity_code", F.lit("1"))
    usual, narrowed = ([tuple(r) for r in unit_value_outliers(facts, rows_in_order=n).collect()] for n in (100_000, 30))
    assert usual and not diff_rows(usual, narrowed)
    assert unit_value_outliers(facts.limit(0)).count() == 0


def test_shares_do_not_depend_on_the_currency(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/sf0.001/trade_facts.parquet")
    frames = (facts, facts.withColumn("trade_value", F.col("trade_value") * 4))
    first, second = ([tuple(r) for r in revealed_comparative_advantage(f).drop("export_value").collect()] for f in frames)
    assert first and not diff_rows(first, second)
