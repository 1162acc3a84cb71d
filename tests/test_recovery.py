"""Records won back from rejected lines.  All lines are made up for the test."""

from __future__ import annotations

from tests.sample import HEADER, lines_frame
from tradestat.plans import recovery
from tradestat.sources.lines import quarantined_lines

LINES = [
    HEADER,
    "Chile;2016;1001;Wheat;Export;1;5;kg;1;b_cereals",
    "Chile;2016;1001;Wheat;Export;2;5;kg;1;a_cereals",
    "Chile;2016;1001;Wheat;Export;3;5;kg;1;",  # the tie goes to a_cereals
    'Chile;2016;1001;"Wheat; durum";Export;4;5;kg;1;c_cereals\r',
    'Chile;2016;1001;say "a;b" twice;Export;5;5;kg;1;""',
    "Chile;2016;9999;Unknown;Export;6;5;kg;1;",  # no accepted record of this code
    "Chile;2016;;Wheat;Export;7;5;kg;1;",
    'Chile;2016;1001;"Wheat; durum;Export;8;5;kg;1;c_cereals',  # a mark without partner
    "Chile;2016;1001;Wheat;Export;9;5;kg;1;c_cereals;more",
    "Chile;2016;short",
    "",
    ";;1001;;;;;;;",
    "x" * 50_000 + '""' * 50_000,
]


def test_each_rejected_line_is_recovered_or_stays(spark, scratch):
    lines = lines_frame(spark, LINES)
    state = recovery.recover_rejected_lines(spark, lines, scratch)
    got = {r.line_no: r for r in recovery.read_recovered(spark, scratch, state).collect()}
    assert {n: (r.commodity, r.category, r.category_filled) for n, r in got.items()} == {
        4: ("Wheat", "a_cereals", True),
        5: ("Wheat; durum", "c_cereals", False),
        6: ('say "a;b" twice', "a_cereals", True),
        13: (None, "a_cereals", True),
    }
    stay = recovery.read_still_rejected(spark, scratch)
    rejected = quarantined_lines(lines)
    assert stay.columns == rejected.columns
    assert {r.line_no for r in stay.collect()} == {r.line_no for r in rejected.collect()} - got.keys()
