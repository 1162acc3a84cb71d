"""Streaming ingest and running reports: exactly-once across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.sample import LINES, lines_frame
from tradestat.plans import reports as R
from tradestat.sources.lines import quarantined_lines, read_trade_files
from tradestat.streaming import current_result, start_ingest, start_report, stream_lines


def land(spark, landing, name, lines, when):
    """Deliver one file into the landing folder, in the delivered-lines form."""
    lines_frame(spark, lines, file_name=name, delivered_at=when).coalesce(1).write.mode("append").parquet(landing)


def deliveries():
    body = LINES[1:]
    return [
        ("landing/2017-03/a.csv", [LINES[0]] + body[:8], "2017-03-01 10:00:00"),
        ("landing/2017-04/b.csv", [LINES[0]] + body[8:], "2017-04-02 09:00:00"),
        ("landing/2017-03/late.csv", [LINES[0]] + body[:5], "2017-03-20 23:59:59"),
        ("landing/2017-04/b-resend.csv", [LINES[0]] + body[8:], "2017-05-01 00:00:00"),
    ]


def all_lines(spark):
    frames = [lines_frame(spark, lines, file_name=n, delivered_at=w) for n, lines, w in deliveries()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_once(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None, q.exception()


def test_ingest_survives_stops_and_restarts(spark, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    recs, quar = os.path.join(scratch, "records"), os.path.join(scratch, "quarantine")
    files = deliveries()
    for n, lines, w in files[:2]:
        land(spark, landing, n, lines, w)
    run_once(start_ingest(stream_lines(spark, landing, max_files_per_trigger=1), recs, quar, ckpt))
    # Restart with nothing new: no line is added twice.
    run_once(start_ingest(stream_lines(spark, landing), recs, quar, ckpt))
    for n, lines, w in files[2:]:
        land(spark, landing, n, lines, w)
    run_once(start_ingest(stream_lines(spark, landing), recs, quar, ckpt))
    expected = read_trade_files(all_lines(spark))
    stored = spark.read.parquet(recs)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
    expected_q = quarantined_lines(all_lines(spark))
    assert sorted(map(tuple, spark.read.parquet(quar).collect())) == sorted(map(tuple, expected_q.collect()))


@pytest.mark.parametrize(
    "name,batch",
    [
        ("stream_year_counts", R.transactions_per_year),
        ("stream_country_mean_value", R.avg_value_per_year),
        ("stream_value_extremes", R.value_extremes),
        ("stream_amount_ranges", R.amount_range_per_year_country),
    ],
)
def test_running_report_equals_the_batch_report(spark, scratch, name, batch):
    landing, ckpt, out = (os.path.join(scratch, d) for d in ("landing", "ckpt", "result"))
    files = deliveries()
    land(spark, landing, *files[0])
    run_once([start_report(stream_lines(spark, landing), name, out, ckpt)])
    for f in files[1:]:
        land(spark, landing, *f)
    run_once([start_report(stream_lines(spark, landing, max_files_per_trigger=1), name, out, ckpt)])
    got = sorted(map(tuple, current_result(spark, out).collect()), key=repr)
    expected = sorted(map(tuple, batch(read_trade_files(all_lines(spark))).collect()), key=repr)
    assert got == expected


def test_month_counts_keep_late_files_in_their_month(spark, scratch):
    landing, ckpt, out = (os.path.join(scratch, d) for d in ("landing", "ckpt", "result"))
    files = deliveries()
    for f in [files[0], files[1], files[3]]:
        land(spark, landing, *f)
    run_once([start_report(stream_lines(spark, landing), "delivery_month_line_counts", out, ckpt)])
    land(spark, landing, *files[2])
    run_once([start_report(stream_lines(spark, landing), "delivery_month_line_counts", out, ckpt)])
    rows = {r.month_start: (r.files, r.accepted, r.rejected) for r in current_result(spark, out).collect()}
    assert rows == {
        # a.csv: sample lines 2-9, all accepted; late.csv: lines 2-6.
        dt.datetime(2017, 3, 1): (2, 8 + 5, 0),
        # b.csv and its re-send: lines 10-17, five accepted and three rejected.
        dt.datetime(2017, 4, 1): (1, 5, 3),
        dt.datetime(2017, 5, 1): (1, 5, 3),
    }


def test_text_ingest_stores_each_line_once(spark, scratch):
    from tests.test_files import write_file
    from tradestat.sinks.tables import read_batches
    from tradestat.sources.files import scan_lines
    from tradestat.streaming import start_text_ingest

    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    recs, quar = os.path.join(scratch, "records"), os.path.join(scratch, "quarantine")
    os.makedirs(landing)
    files = deliveries()
    for name, lines, _ in files[:2]:
        write_file(landing, os.path.basename(name), lines, ending="\r\n" if "b" in name else "\n")
    run_once([start_text_ingest(spark, landing, recs, quar, ckpt, max_files_per_trigger=1)])
    run_once([start_text_ingest(spark, landing, recs, quar, ckpt)])
    for name, lines, _ in files[2:]:
        write_file(landing, os.path.basename(name), lines)
    run_once([start_text_ingest(spark, landing, recs, quar, ckpt)])
    expected = read_trade_files(scan_lines(spark, landing))
    assert sorted(map(tuple, read_batches(spark, recs).collect())) == sorted(map(tuple, expected.collect()))
    assert read_batches(spark, quar).count() == quarantined_lines(scan_lines(spark, landing)).count() == 6


@pytest.mark.parametrize(
    "name,batch",
    [
        ("stream_country_count", R.country_transaction_count),
        ("stream_flow_mean_value", R.avg_flow_value_per_year),
        ("stream_value_extremes", R.value_extremes),
        ("stream_amount_ranges", R.amount_range_per_year_country),
    ],
)
def test_running_report_over_text_files(spark, scratch, name, batch):
    from tests.test_files import write_file
    from tradestat.sources.files import scan_lines
    from tradestat.streaming import current_text_result, start_text_report

    landing, ckpt, out = (os.path.join(scratch, d) for d in ("landing", "ckpt", "result"))
    os.makedirs(landing)
    files = deliveries()
    for n, lines, _ in files[:2]:
        write_file(landing, os.path.basename(n), lines)
    run_once([start_text_report(spark, landing, name, out, ckpt, max_files_per_trigger=1)])
    for n, lines, _ in files[2:]:
        write_file(landing, os.path.basename(n), lines, ending="\r\n")
    run_once([start_text_report(spark, landing, name, out, ckpt)])
    got = sorted(map(tuple, current_text_result(spark, out, name).collect()), key=repr)
    expected = sorted(map(tuple, batch(read_trade_files(scan_lines(spark, landing))).collect()), key=repr)
    assert got == expected


def test_running_text_report_stops_on_a_bad_number(spark, scratch):
    from tests.test_files import write_file
    from tradestat.streaming import start_text_report

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    write_file(landing, "bad.csv", [LINES[0], LINES[1].replace(";100;", ";abc;")])
    q = start_text_report(spark, landing, "stream_country_mean_value", os.path.join(scratch, "r"), os.path.join(scratch, "c"))
    with pytest.raises(Exception):
        q.awaitTermination()


def test_month_start_is_utc_whatever_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from tradestat.streaming.aggregates import utc_month_start

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.sql(
                "SELECT timestamp_seconds(col) AS ts FROM VALUES (1488326400L), (1488326399L), (1490997599L) AS t(col)"
            )
            got = df.select(F.unix_timestamp(utc_month_start(F.col("ts"), tz)).alias("s")).collect()
            # 2017-03-01 00:00:00 UTC, 2017-02-28 23:59:59 UTC, 2017-03-31 21:59:59 UTC.
            assert [r.s for r in got] == [1488326400, 1485907200, 1488326400], tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_month_counts_over_text_files(spark, scratch):
    import time as _time

    from tests.test_files import write_file
    from tradestat.sources.files import scan_lines
    from tradestat.streaming import current_text_result, start_text_report
    from tradestat.streaming.aggregates import delivery_month_counts

    landing, ckpt, out = (os.path.join(scratch, d) for d in ("landing", "ckpt", "result"))
    os.makedirs(landing)
    files = deliveries()
    for i, (n, lines, _) in enumerate(files):
        path = write_file(landing, os.path.basename(n), lines)
        # Made-up delivery times, one file per month.
        stamp = _time.mktime((2017, 3 + i, 10, 12, 0, 0, 0, 0, 0))
        os.utime(path, (stamp, stamp))
        run_once([start_text_report(spark, landing, "delivery_month_line_counts", out, ckpt)])
    got = sorted(map(tuple, current_text_result(spark, out, "delivery_month_line_counts").collect()))
    expected = sorted(map(tuple, delivery_month_counts(scan_lines(spark, landing)).collect()))
    assert got == expected and len(got) == 4
