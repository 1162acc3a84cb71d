"""Reading delivered text files: numbering lines across input splits."""

from __future__ import annotations

import gzip
import os

from tests.sample import ACCEPTED_LINES, HEADER, LINES
from tradestat.sources.files import read_text_folder, scan_lines
from tradestat.sources.lines import read_trade_files


def write_file(folder: str, name: str, lines: list[str], ending: str = "\n", compress: bool = False) -> str:
    path = os.path.join(folder, name)
    data = "".join(line + ending for line in lines).encode("utf-8")
    if compress:
        path += ".gz"
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)
    return path


def test_sample_file_gives_the_same_records(spark, scratch):
    write_file(scratch, "a.csv", LINES)
    lines = scan_lines(spark, scratch)
    assert sorted(r.line_no for r in lines.collect()) == list(range(1, len(LINES) + 1))
    assert read_trade_files(lines).count() == ACCEPTED_LINES


def test_crlf_and_gzip_files(spark, scratch):
    write_file(scratch, "crlf.csv", LINES, ending="\r\n")
    write_file(scratch, "zipped.csv", LINES, compress=True)
    assert read_trade_files(scan_lines(spark, scratch)).count() == 2 * ACCEPTED_LINES


def test_line_numbers_survive_many_input_splits(spark, scratch):
    # Made-up records, enough to span many 32 KB splits.
    rows = [f"Land{i % 37};{1990 + i % 27};{i:06d};Item {i};Export;{i};1;kg;{i}.5;cat_{i % 11}" for i in range(50_000)]
    write_file(scratch, "big.csv", [HEADER] + rows)
    write_file(scratch, "small.csv", [HEADER] + rows[:10])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        lines = scan_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 10
        numbered = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(numbered) == 50_001 + 11
    for i in (0, 1, 4_999, 25_000, 49_999):
        assert numbered[("big.csv", i + 2)] == rows[i]
    assert numbered[("big.csv", 1)] == HEADER
    assert numbered[("small.csv", 11)] == rows[9]


def test_line_numbers_do_not_depend_on_parallelism(spark, scratch):
    write_file(scratch, "big.csv", [f"line {i}" for i in range(80_000)])
    key = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(key, "4")
        lines = scan_lines(spark, scratch)
        spark.conf.set(key, "16")
        rows = lines.select("line_no", "line").collect()
    finally:
        spark.conf.unset(key)
    assert sorted(rows) == [(i + 1, f"line {i}") for i in range(80_000)]


def test_folder_of_text_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "in", "a b+c", "2017%"))
    write_file(os.path.join(scratch, "in"), "a b+c/2017%/é.csv", LINES)
    rows = read_text_folder(spark, os.path.join(scratch, "in")).collect()
    assert {r.file_name for r in rows} == {"a b+c/2017%/é.csv"}
    assert len(rows) == ACCEPTED_LINES
