"""Withdrawing files from a stored record table.  All lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.sample import HEADER
from tradestat.plans import withdrawal


def delivered(spark, *names):
    line = "Chile;2016;1001;Wheat;Export;1;5;kg;1;cereals"
    rows = [(n, i, text, dt.datetime(2020, 1, 1)) for n in names for i, text in enumerate([HEADER, line, line], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, delivered_at timestamp")


def stored(spark, path):
    return sorted((r.file_name, r.line_no) for r in withdrawal.read_records(spark, path).collect())


def records_of(*names):
    return [(n, i) for n in names for i in (2, 3)]


def test_withdrawn_files_stay_out(spark, scratch):
    withdrawal.add_files(spark, delivered(spark, "a", "b", "c"), scratch)
    assert stored(spark, scratch) == records_of("a", "b", "c")
    names = spark.createDataFrame([("a",), ("c",), ("unknown",), ("a",)], "file_name string")
    # A withdrawal that stopped before its marker was written is not seen.
    names.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/withdrawn/snapshot=0")
    assert stored(spark, scratch) == records_of("a", "b", "c")
    for _ in range(2):
        withdrawal.withdraw_files(spark, names, scratch)
        assert stored(spark, scratch) == records_of("b")
    withdrawal.add_files(spark, delivered(spark, "a", "b", "c", "d"), scratch)
    assert stored(spark, scratch) == records_of("b", "d")
    withdrawal.withdraw_files(spark, names.limit(0), scratch)
    assert stored(spark, scratch) == records_of("b", "d")
