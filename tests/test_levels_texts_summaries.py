"""Level shifts, alike commodity texts, price indexes and stored month summaries, against plain computations.

All records built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from unicodedata import normalize

import pytest

from tests.compare import duckdb_rows
from tests.sample import HEADER, lines_frame
from tradestat.plans import commodity_texts, deliveries, levels, prices
from tradestat.plans import on_tables as T
from tradestat.plans import reference_sql as SQL

FACTS = "country string, year int, commodity_code string, commodity string, flow string, trade_value double, weight double"


def facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def cost(logs, starts, penalty):
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(logs)]):
        mean = sum(logs[a:b]) / (b - a)
        total += penalty + sum((x - mean) ** 2 for x in logs[a:b])
    return total


def least_cost(logs, penalty):
    """The cost of the best of all possible cuts."""
    inner = range(1, len(logs))
    return min(cost(logs, [0, *cuts], penalty) for k in range(len(logs)) for cuts in combinations(inner, k))


@pytest.mark.parametrize("penalty", [0.05, 1.0])
def test_level_shifts_equal_trying_every_split(spark, penalty):
    pick = random.Random(5)
    series = {}
    for number in range(40):
        years = sorted(pick.sample(range(1988, 2017), pick.randint(1, 10)))
        series[f"c{number}"] = {y: math.exp(pick.choice([5, 5, 7, 12]) + pick.gauss(0, 0.4)) for y in years}
    series["even"] = dict.fromkeys(range(2000, 2008), 7.0)
    rows = [(c, y, "1", "x", "Export", v, None) for c, s in series.items() for y, v in s.items()]
    odd = [("none", 2000, "1", "x", "Export", v, None) for v in (float("nan"), 1.0)] + [("none", 2001, "1", "x", "Export", -3.0, None)]
    odd += [(None, 2000, "1", "x", "Export", 1.0, None), ("c0", None, "1", "x", "Export", 1.0, None), ("none", 2002, "1", "x", "Export", None, None)]
    found = {}
    for r in levels.value_level_shifts(facts(spark, rows + odd), penalty).collect():
        found.setdefault(r.country, []).append(r)
    assert found.keys() == series.keys()
    for country, periods in found.items():
        periods.sort(key=lambda r: r.first_year)
        years = list(series[country])
        logs = [math.log(v) for v in series[country].values()]
        starts = [years.index(p.first_year) for p in periods]
        assert cost(logs, starts, penalty) == pytest.approx(least_cost(logs, penalty))
        before = None
        for p, a, b in zip(periods, starts, [*starts[1:], len(years)]):
            level = math.exp(sum(logs[a:b]) / (b - a))
            assert (p.last_year, p.years, p.level) == (years[b - 1], b - a, pytest.approx(level))
            assert p.change == (before and pytest.approx(level / before))
            before = level
    assert len(found["even"]) == 1


def test_alike_texts_equal_all_pairs(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(14)]
    texts = {" ".join(pick.sample(words, pick.randint(1, 12))) for _ in range(150)}
    texts |= {"Wheat, durum; seed", "SEED durum wheat wheat", "--", "", "Café crème", "café CRÈME", "a b c d e", "a b c d"}
    rows = [("Chile", 2016, "1", t, "Export", 1.0, 1.0) for t in sorted(texts)]
    rows += [("Chile", 2016, "2", "a b c d", "Export", 1.0, 1.0), ("Chile", 2016, "2", None, "Export", 1.0, 1.0)]
    spelt = {t: set(t.lower().replace("é", "é").replace(",", " ").replace(";", " ").replace("-", " ").split()) for t in texts}
    for limit in (0.5, 0.8, 1.0):
        expected = {}
        for a, b in combinations(sorted(texts, key=str.encode), 2):
            if spelt[a] and spelt[b] and len(spelt[a] & spelt[b]) / len(spelt[a] | spelt[b]) >= limit:
                expected[a, b] = (len(spelt[a] & spelt[b]) / len(spelt[a] | spelt[b]), 1 + (a == "a b c d"), 1 + (b == "a b c d"))
        got = commodity_texts.commodity_text_variants(facts(spark, rows), limit).collect()
        assert len(got) == len(expected)
        assert {(r.text_a, r.text_b): (r.similarity, r.n_a, r.n_b) for r in got} == expected
    with pytest.raises(ValueError, match="similarity"):
        commodity_texts.commodity_text_variants(facts(spark, rows), 0)


def test_doubled_prices_double_the_index(spark):
    rows = []
    for year, factor in ((2014, 1), (2015, 2), (2017, 9)):
        rows += [("Chile", year, c, c, "Export", v * factor, w) for c, v, w in (("1", 10.0, 5.0), ("2", 30.0, 2.0))]
    rows += [("Chile", 2015, "TOTAL", "x", "Export", 1e9, 1.0), ("Chile", 2015, "3", "x", "Export", 5.0, None)]
    (got,) = prices.trade_price_index(facts(spark, rows)).collect()
    assert tuple(got)[:4] == ("Chile", "Export", 2015, 2)
    assert tuple(got)[4:] == pytest.approx((2.0, 2.0, 1.0))


def test_no_records_give_no_rows(spark):
    empty = facts(spark, [])
    for query in (levels.value_level_shifts, commodity_texts.commodity_text_variants, prices.trade_price_index):
        assert query(empty).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_figures_from_stored_summaries(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    first, last = dt.date(2017, 3, 9), dt.date(2019, 1, 31)
    got = {r.country: r for r in T.summaries_by_delivery(spark, root, first, last).collect()}
    sql = SQL.over_lines(
        "SELECT country, count(*), avg(trade_value::DOUBLE), list_sort(list(trade_value::DOUBLE) FILTER (trade_value::DOUBLE < 'inf')),\n"
        "  count(DISTINCT commodity_code) FROM accepted JOIN (SELECT DISTINCT file_name, delivered_at FROM trade_lines)\n"
        "  USING (file_name) WHERE delivered_at >= '2017-03-01' AND delivered_at < '2019-02-01' AND country IS NOT NULL GROUP BY country"
    )
    _, expected = duckdb_rows(root, sql)
    assert len(got) == len(expected) > 100
    for country, n, mean, values, codes in expected:
        r = got[country]
        assert r.n == n and abs(r.n_codes - codes) <= max(1, 0.05 * codes)
        if mean is None:
            assert r.avg_value is None
        else:
            assert r.avg_value == pytest.approx(mean, rel=1e-9, nan_ok=True)
        if not values:
            assert (r.min_value, r.max_value, r.median_value) == (None, None, None)
            continue
        assert (r.min_value, r.max_value) == (values[0], values[-1])
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_value]
        assert min(abs(i - math.ceil(len(values) / 2)) for i in ranks) <= max(1, 0.01 * len(values))


def test_a_month_is_replaced_and_others_stay(spark, scratch):
    def line(value):
        return f"Chile;2016;1001;Wheat;Export;{value};5;kg;1;10_cereals"

    def figures(first, last):
        found = deliveries.figures_of_months(deliveries.read_month_summaries(spark, scratch), first, last).collect()
        return [(r.n, r.avg_value, r.median_value) for r in found]

    july, august = dt.date(2017, 7, 1), dt.date(2017, 8, 1)
    one = lines_frame(spark, [HEADER, line(1), line(3)], "a.csv", "2017-07-31 23:59:59")
    two = lines_frame(spark, [HEADER, line(5)], "b.csv", "2017-08-01 00:00:00")
    deliveries.store_month_summaries(one.union(two), scratch)
    assert figures(july, july) == [(2, 2.0, 1.0)]
    assert figures(july, august) == [(3, 3.0, 3.0)]
    late = lines_frame(spark, [HEADER, line(7), line("NaN"), line("")], "late.csv", "2017-08-20")
    for _ in range(2):  # once more changes nothing
        deliveries.store_month_summaries(two.union(late), scratch)
    assert figures(july, july) == [(2, 2.0, 1.0)]
    ((n, mean, median),) = figures(august, august)
    assert (n, median) == (4, 5.0) and math.isnan(mean)
    bad = lines_frame(spark, [HEADER, line("1,5")], "bad.csv", "2017-09-01")
    with pytest.raises(Exception, match="not a number in trade_value"):
        deliveries.store_month_summaries(bad, scratch)
    assert figures(july, july) == [(2, 2.0, 1.0)]
