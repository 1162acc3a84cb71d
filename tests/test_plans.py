"""Plan shape: one scan, one shuffle, pushed filters and no Python in the reports."""

from __future__ import annotations

import pytest

from tradestat.plans import facts as FA
from tradestat.plans import reports as R
from tradestat.sources.records import facts_as_records, load_table, text_records


def physical_plan(df) -> str:
    """The executed plan; with adaptive execution, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", list(R.REPORTS))
def test_report_plan_has_one_shuffle_and_no_python(spark, data_dir, name):
    """Each report: one scan, a partial aggregate, one shuffle, no Python."""
    records = text_records(load_table(spark, f"{data_dir}/sf0.01", "trade_rows"))
    df = R.REPORTS[name][0](records)
    df.collect()
    plan = physical_plan(df)
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


@pytest.mark.parametrize("table", ["trade_facts", "trade_rows"])
def test_country_and_flow_filters_reach_the_scan(spark, data_dir, table):
    raw = load_table(spark, f"{data_dir}/sf0.01", table)
    records = facts_as_records(raw) if table == "trade_facts" else text_records(raw)
    text = R.avg_flow_value_per_year(records)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(country,Brazil)" in pushed and "EqualTo(flow,Expo" in pushed, pushed


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    facts = load_table(spark, f"{data_dir}/sf0.01", "trade_facts")
    text = FA.trade_balance(facts)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<country:string,year:int,flow:string,trade_value:double>" in text


@pytest.mark.parametrize("name", list(R.REPORTS))
def test_reports_combine_per_task_before_the_shuffle(spark, data_dir, name):
    """A hot key costs one partial row per task: the map side aggregates first."""
    records = text_records(load_table(spark, f"{data_dir}/sf0.01", "trade_rows"))
    df = R.REPORTS[name][0](records)
    df.collect()
    plan = physical_plan(df)
    below_exchange = plan.split("Exchange hashpartitioning", 1)[1]
    assert "partial_" in below_exchange, plan


def test_all_reports_in_one_pass_have_one_shuffle(spark, data_dir):
    from tradestat.plans.combined import combined_aggregate
    from tradestat.sources.lines import accepted_records

    lines = load_table(spark, f"{data_dir}/sf0.01", "trade_lines")
    df = combined_aggregate(accepted_records(lines, keep=()))
    df.collect()
    plan = physical_plan(df)
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert plan.count("FileScan parquet") == 1
    # Only the line number (for the header) and the text are read.
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan


def test_no_query_evaluates_python_in_tasks(spark, data_dir):
    """Every batch query runs JVM-side: no Python or Arrow evaluation node in its plan."""
    import inspect

    from tradestat.plans import on_tables

    root = f"{data_dir}/sf0.001"
    names = [n for n, f in inspect.getmembers(on_tables, inspect.isfunction) if f.__module__ == on_tables.__name__ and not n.startswith("_")]
    assert len(names) >= 45
    for name in names:
        df = getattr(on_tables, name)(spark, root)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
