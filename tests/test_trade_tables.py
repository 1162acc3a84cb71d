"""Jobs that keep tables: the typed trade table, compaction, the history and report changes.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.sample import HEADER, LINES, lines_frame
from tradestat.cli import run
from tradestat.plans import changes, history, trade_table
from tradestat.plans.jobs import REPORT_NAMES, all_reports_job, reports_from_stored_table
from tradestat.sinks import compaction, tables
from tradestat.sinks.tables import publish_together, read_batches, read_together, write_snapshot
from tradestat.sources.lines import read_trade_files

BAD_NUMBERS = [
    HEADER,
    "Chile;2O16;1001;Wheat;Export;100;5 kg;kg;1;10_cereals",
    "Chile;2016;1001;Wheat;Export;1,000;5;kg;-;10_cereals",
    "Chile;99999999999;1001;Wheat;Export;10;5;kg;1;10_cereals",
    "Chile;02016;1001;Wheat;Export;NaN;5 kg;kg;.5;10_cereals",
    "Chile;2016;1001;Wheat;Export;10;;kg;;10_cereals",
]


def delivered(spark, *files):
    """Delivered lines of several files: name, lines, time."""
    return reduce(lambda a, b: a.union(b), (lines_frame(spark, lines, name, at) for name, lines, at in files))


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_every_record_is_in_one_place(spark, scratch):
    lines = delivered(spark, ("a.csv", BAD_NUMBERS, "2017-01-01"), ("a-resend.csv", BAD_NUMBERS, "2017-02-01"), ("b.csv", LINES, "2017-03-01"))
    first = trade_table.build_trade_table(spark, lines, scratch)
    table, bad = trade_table.read_trade_table(spark, scratch), trade_table.read_quarantine(spark, scratch)
    assert {(r.file_name, r.line_no, r.field, r.value) for r in bad.collect()} == {
        ("a.csv", 2, "year", "2O16"),
        ("a.csv", 3, "trade_value", "1,000"),
        ("a.csv", 3, "amount", "-"),
        ("a.csv", 4, "year", "99999999999"),
        ("b.csv", 13, "trade_value", "n/a"),
    }
    places = table.select("file_name", "line_no").union(bad.select("file_name", "line_no").distinct())
    accepted = read_trade_files(lines).where("file_name <> 'a-resend.csv'").select("file_name", "line_no")
    assert rows_of(places) == rows_of(accepted)
    typed = table.where("file_name = 'a.csv' and line_no = 5").first()
    assert (typed.year, str(typed.trade_value), typed.weight, typed.amount) == (2016, "nan", None, 0.5)
    # Another run replaces the table, and the reports read it.
    assert trade_table.build_trade_table(spark, lines, scratch) > first
    assert rows_of(trade_table.read_trade_table(spark, scratch)) == rows_of(table)
    assert reports_from_stored_table(spark, trade_table.read_trade_table(spark, scratch), f"{scratch}/reports").ok


def test_tables_are_published_together_or_not_at_all(spark, scratch):
    publish_together(spark, {"a": spark.range(3), "b": spark.range(4)}, scratch)
    failing = spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(RuntimeError, match="stopped"):
        publish_together(spark, {"a": spark.range(9), "b": failing}, scratch)
    assert [read_together(spark, scratch, name).count() for name in "ab"] == [3, 4]


def test_compaction_while_the_table_is_read_and_written(spark, scratch, monkeypatch):
    def batch(number, attempt="x"):
        rows = spark.range(number * 100, number * 100 + 100, 1, 5)
        write_snapshot(rows, scratch, f"{number:012d}-{attempt}")

    def ids():
        return sorted(r.id for r in read_batches(spark, scratch).collect())

    for number in range(3):
        batch(number)
    batch(2, "y")  # written twice: the stream stopped before it noted the first attempt
    reader = read_batches(spark, scratch)

    # A job that is stopped while it writes leaves nothing that is read.
    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "write_snapshot", lambda rows, path, name: rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/snapshot={name}"))
        compaction.compact(spark, scratch)
    assert ids() == list(range(300)) and len(tables.current_batches(spark, scratch)) == 3

    # A batch that arrives while the job runs is kept.
    def write_meanwhile(rows, path, name):
        batch(3)
        return write_snapshot(rows, path, name)

    with monkeypatch.context() as busy:
        busy.setattr(compaction, "write_snapshot", write_meanwhile)
        assert len(compaction.compact(spark, scratch)) == 1
    assert ids() == list(range(400)) and len(tables.current_batches(spark, scratch)) == 2
    assert reader.count() == 300  # a reader that started before still finds its files
    assert len(compaction.replaced_snapshots(spark, scratch)) == 4

    batch(2, "z")  # the stream repeats a batch that was merged
    batch(4)
    compaction.compact(spark, scratch)
    assert ids() == list(range(500)) == sorted(r.id for r in tables.read_stored(spark, scratch).collect())
    assert len(read_batches(spark, scratch).inputFiles()) == 1
    assert compaction.compact(spark, scratch) == []


def test_large_files_are_left_alone():
    def stored(size, files):
        return compaction.Stored(tables.Batches(0, 0, ""), size, files)

    small, large = stored(10, 5), stored(900, 9)
    assert compaction.runs_to_merge([small, small, large, small, stored(3, 1), large], 100) == [[small, small], [small, stored(3, 1)]]
    assert compaction.runs_to_merge([large, stored(3, 1), large], 100) == []


def test_changes_equal_running_the_reports_twice(spark, scratch):
    clean = [x for x in LINES if "n/a" not in x]
    files = [("a.csv", clean[:9], "2018-01-01"), ("b.csv", clean, "2018-06-30 23:59:59"), ("c.csv", clean[:4] + clean[12:], "2018-07-01")]
    lines = delivered(spark, *files)

    def items(frame, name):
        found = all_reports_job(spark, frame, f"{scratch}/{name}").lines.collect()
        return {(r.report, r.line.rpartition("\t")[0]): r.line.rpartition("\t")[2] for r in found}

    old, new = items(delivered(spark, *files[:2]), "old"), items(lines, "new")
    found = changes.report_changes_since(lines, dt.datetime(2018, 7, 1))
    assert not found.failed
    assert {(r.report, r.item): (r.old_value, r.new_value) for r in found.rows.collect()} == {
        k: (old.get(k), v) for k, v in new.items() if old.get(k) != v
    }
    assert changes.report_changes_since(lines, dt.datetime(2018, 7, 2)).rows.count() == 0
    everything = changes.report_changes_since(lines, dt.datetime(2017, 1, 1)).rows
    assert everything.where("old_value is null").count() == everything.count() == len(new)


def test_a_failing_report_does_not_stop_the_others(spark, scratch, capsys):
    lines = delivered(spark, ("a.csv", LINES, "2018-01-01"), ("b.csv", [*LINES, "Brazil;2016;1;Wheat;Export;bad;1;kg;1;10_cereals"], "2019-01-01"))
    found = changes.report_changes_since(lines, dt.datetime(2018, 7, 1))
    assert set(found.failed) == {"country_mean_value_report", "country_value_extremes_report", "country_flow_mean_value_report"}
    assert {r.report for r in found.rows.select("report").distinct().collect()} <= set(REPORT_NAMES) - set(found.failed)
    lines.write.parquet(f"{scratch}/lines")
    arguments = ["changes", "--format", "lines", "--input", f"{scratch}/lines", "--since", "2018-07-01"]
    assert run(spark, arguments) == 1 and "year_count_report\t2016\t8\t17" in capsys.readouterr().out
    assert run(spark, [*arguments, "--reports", "year_count_report"]) == 0


def test_any_past_state_can_be_looked_up(spark, scratch):
    def line(value, code="1001"):
        return f"Chile;2016;{code};Wheat;Export;{value};5;kg;1;10_cereals"

    files = [
        ("a.csv", [HEADER, line(1), line(9, "2002"), line(2)], "2018-01-01"),
        ("b.csv", [HEADER, line(2)], "2018-02-01"),
        ("c.csv", [HEADER, line(3)], "2018-03-01"),
        ("late.csv", [HEADER, line(4)], "2018-02-15"),
    ]
    for file in files:  # the last one arrives late, and the first again
        history.add_deliveries(spark, delivered(spark, file), scratch)
    history.add_deliveries(spark, delivered(spark, files[0]), scratch)
    found = history.read_history(spark, scratch)
    assert rows_of(found) == rows_of(history.versions(history.delivered_states(delivered(spark, *files))))

    def values(day):
        known = history.valid_at(found, dt.datetime.fromisoformat(day))
        return {r.commodity_code: r.trade_value for r in known.collect()}

    assert values("2017-12-31") == {}
    assert values("2018-02-14") == {"1001": "2", "2002": "9"}
    assert values("2018-02-15") == {"1001": "4", "2002": "9"}
    assert values("2018-03-01") == {"1001": "3", "2002": "9"}
    assert found.count() == 4
