"""Ordered output files, snapshot tables and the re-sent file check."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.sample import LINES, lines_frame
from tradestat.plans import jobs as J
from tradestat.plans import quality as Q
from tradestat.schema import LINES_SCHEMA
from tradestat.sinks.tables import read_batches, read_snapshot, snapshot_ids, write_snapshot
from tradestat.sources.records import load_table


def test_sorted_transactions_files_concatenate_in_order(spark, data_dir, scratch):
    facts = load_table(spark, f"{data_dir}/sf0.01", "trade_facts")
    # A hot key: many copies of one row must still spread over partitions.
    hot = facts.where(F.col("country").isNotNull() & F.col("year").isNotNull() & F.col("trade_value").isNotNull()).limit(1)
    facts = facts.unionByName(hot.crossJoin(spark.range(3000)).drop("id"))
    out = os.path.join(scratch, "sorted")
    J.write_sorted_transactions(facts, out, num_partitions=6)
    parts = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    assert len(parts) > 1
    frames = [pq.read_table(p).to_pandas() for p in parts]
    rows = [tuple(r) for f in frames for r in f[["pos", "year", "country", "trade_value"]].itertuples(index=False)]
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r[1], r[2].encode("utf-8"), r[3]) for r in rows]
    assert keys == sorted(keys)


def test_snapshots_replace_instead_of_appending(spark, scratch):
    table = os.path.join(scratch, "records")
    df = spark.range(5)
    first = write_snapshot(df, table)
    second = write_snapshot(df, table)
    assert snapshot_ids(spark, table) == sorted([first, second])
    assert read_snapshot(spark, table).count() == 5
    assert read_snapshot(spark, table, first).count() == 5


def test_ingest_rerun_gives_one_copy(spark, scratch):
    lines = lines_frame(spark)
    recs, quar = os.path.join(scratch, "records"), os.path.join(scratch, "quarantine")
    J.ingest_trade_files(spark, lines, recs, quar)
    again = J.ingest_trade_files(spark, lines, recs, quar)
    assert read_snapshot(spark, recs).count() == 13
    assert again.quarantine.count() == 3


def _files_frame(spark, files):
    rows = []
    for name, at, body in files:
        for i, text in enumerate(body):
            rows.append((name, i + 1, text, at))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_resent_files_against_brute_force(spark):
    day = dt.datetime(2018, 1, 1)
    body = LINES[1:6]
    files = [
        ("a.csv", day, ["h"] + body),
        ("b-resend.csv", day + dt.timedelta(days=3), ["other header"] + [line + "\r" for line in body]),
        ("c.csv", day - dt.timedelta(days=1), ["h"] + body[:4]),
        ("d.csv", day + dt.timedelta(days=5), ["h"] + body[::-1]),
        ("e.csv", day + dt.timedelta(days=2), ["h"] + body),
        ("f.csv", day, ["h"]),
        ("g.csv", day, ["h"]),
    ]
    got = sorted(tuple(r) for r in Q.resent_files(_files_frame(spark, files)).collect())
    # Brute force: group files by their exact data lines, without line ends.
    content = {n: tuple(t.rstrip("\r") for t in b[1:]) for n, _, b in files}
    at = {n: a for n, a, _ in files}
    expected = []
    for name in content:
        same = [m for m in content if content[m] == content[name]]
        original = min(same, key=lambda m: (at[m], m.encode()))
        if len(same) > 1 and name != original:
            expected.append((name, at[name], original, len(content[name])))
    assert got == sorted(expected)


def test_unfinished_snapshots_are_not_read(spark, scratch):
    table = f"{scratch}/table"
    write_snapshot(spark.range(5), table, "000000000000-a")  # what a crash left: no marker
    os.remove(f"{table}/snapshot=000000000000-a/_SUCCESS")
    write_snapshot(spark.range(10), table, "000000000000-b")
    assert snapshot_ids(spark, table) == ["000000000000-b"]
    assert read_batches(spark, table).count() == 10
