"""Data-quality reports on small hand-made deliveries."""

from __future__ import annotations

from tests.sample import HEADER, lines_frame
from tradestat.plans import quality as Q

# Made-up records; the bad number texts are deliberate.
LINES_A = [
    HEADER,
    "Peru;2016;1;x;Export;10;n/a;kg;5;c",
    "Peru;20x6;1;x;Export;1,5;1;kg; 5;c",
    "Peru;2016;1;x;Export;.5;1;kg;5.;c",
    "Peru;2016;1;x;Export;1e-3;-Infinity;kg;NaN;c",
    "Peru;2016;1;x;Export;10;n/a;kg;5;c",
]
LINES_B = [HEADER, "Peru;2016;1;x;Export;10;n/a;kg;5;c", "Peru;2016;1;x;Export;7;;kg;;c"]


def frame(spark):
    return lines_frame(spark, LINES_A, "a.csv").unionByName(lines_frame(spark, LINES_B, "b.csv"))


def test_number_text_check(spark):
    rows = {(r.field, r.value): (r.n, r.files) for r in Q.number_text_check(frame(spark)).collect()}
    assert rows == {
        ("weight", "n/a"): (3, 2),
        ("year", "20x6"): (1, 1),
        ("trade_value", "1,5"): (1, 1),
        ("amount", " 5"): (1, 1),
    }


def test_duplicate_lines_count_occurrences_and_files(spark):
    rows = [r.asDict() for r in Q.duplicate_lines_report(frame(spark)).collect()]
    assert len(rows) == 1
    assert rows[0]["weight"] == "n/a" and rows[0]["occurrences"] == 3 and rows[0]["files"] == 2


def test_duplicate_lines_tell_apart_fields_that_moved(spark):
    # Made-up records: the same texts in other fields are other records, and a line stored twice counts twice.
    lines = lines_frame(spark, [HEADER, "Peru;2016;1;x;Export;10;;kg;5;c", "Peru;2016;1;x;Export;;10;kg;5;c"], "a.csv")
    assert Q.duplicate_lines_report(lines).count() == 0
    twice = Q.duplicate_lines_report(lines.union(lines)).collect()
    assert sorted((r.trade_value or "", r.weight or "", r.occurrences, r.files) for r in twice) == [("", "10", 2, 1), ("10", "", 2, 1)]


def test_duplicate_lines_are_not_grouped_by_their_long_texts_in_each_file(spark):
    plan = Q.duplicate_lines_report(frame(spark))._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert grouped and not any("commodity" in line and "file_name" in line for line in grouped)


def test_rejected_line_summary_lists_header_only_files(spark):
    lines = frame(spark).unionByName(lines_frame(spark, [HEADER], "empty.csv"))
    lines = lines.unionByName(lines_frame(spark, [HEADER, "short;line", "", "a;b;c;d;e;f;g;h;i;j;k"], "bad.csv"))
    rows = {r.file_name: (r.data_lines, r.accepted, r.too_few, r.too_many) for r in Q.rejected_line_summary(lines).collect()}
    assert rows == {"a.csv": (5, 5, 0, 0), "b.csv": (2, 2, 0, 0), "empty.csv": (0, 0, 0, 0), "bad.csv": (3, 0, 2, 1)}


def test_country_name_variants(spark):
    # Made-up names: composed (U+00F4) and decomposed (o + U+0302) forms, case and blank variants.
    composed, decomposed = "C\u00f4te d'Ivoire", "Co\u0302te d'Ivoire"
    names = [composed, decomposed, decomposed, " c\u00f4te d'ivoire", "Peru", "PERU ", "Chile"]
    lines = [HEADER] + [f"{n};2016;1;x;Export;1;1;kg;1;c" for n in names]
    rows = {r.country: (r.folded, r.n) for r in Q.country_name_variants(lines_frame(spark, lines)).collect()}
    folded = "c\u00f4te d'ivoire"
    assert rows == {
        composed: (folded, 1),
        decomposed: (folded, 2),
        " c\u00f4te d'ivoire": (folded, 1),
        "Peru": ("peru", 1),
        "PERU ": ("peru", 1),
    }
