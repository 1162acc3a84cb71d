"""A small delivered file covering the parsing and report rules.

The records are made up for the tests.  Each line exercises one rule:

* line 4: a total row with a value printed in scientific notation and an
  empty amount, left out of the amount ranges only;
* line 5: ``Re-Export`` counts in the all-flow mean but not the Export mean;
* line 6: amount 2.675 prints as ``2,68``;
* line 7: an empty value is counted but left out of a mean;
* lines 8 and 9: an empty year or country leaves a record out of the year
  counts but not the category or flow counts;
* line 10: matching is case-sensitive; an empty flow is not counted by flow;
* lines 11, 12 and 17: rejected -- empty category, a quoted separator giving
  eleven fields, a short line;
* line 13: trailing ``;;`` is accepted, and a bad value that no report
  selects is harmless;
* line 14: non-ASCII country order and an all-negative group;
* lines 15 and 16: duplicates count twice.
"""

HEADER = "country;year;commodity_code;commodity;flow;trade_value;weight;unit;amount;category"

LINES = [
    HEADER,
    "Brazil;2016;0101;Horses;Export;100;10;kg;4;01_live_animals",
    "Brazil;2016;0102;Cattle;Import;5;10;kg;0;01_live_animals",
    "Brazil;2016;TOTAL;All;Export;185235399101;;none;;all_commodities",
    "Brazil;2016;1001;Wheat;Re-Export;50;10;kg;7;10_cereals",
    "Brazil;2015;1001;Wheat;Export;30;10;kg;2.675;10_cereals",
    "Brazil;2015;1001;Wheat;Export;;10;kg;9;10_cereals",
    "Brazil;;1001;Wheat;Import;70;10;kg;1;10_cereals",
    ";2015;1001;Wheat;Import;70;10;kg;1;10_cereals",
    "brazil;2016;1001;Wheat;;70;10;kg;3;10_cereals",
    "Brazil;2016;1001;Wheat;Export;70;10;kg;1;",
    'Brazil;2016;1001;"Wheat; durum";Export;70;10;kg;1;10_cereals',
    "Chile;2015;1001;Wheat;Import;n/a;10;kg;0;10_cereals;;",
    "Côte d'Ivoire;2016;1801;Cocoa, raw;Re-Import;8;10;kg;-2;18_cocoa",
    "Czech Rep.;2016;1801;Cocoa;Import;8;10;kg;6;18_cocoa",
    "Czech Rep.;2016;1801;Cocoa;Import;8;10;kg;6;18_cocoa",
    "Brazil;2016;short",
]

ACCEPTED_LINES = 13

# The text each report job writes for the sample, line by line.
EXPECTED_REPORTS = {
    "country_count_report": ["Brazil\t7"],
    "year_count_report": ["2015\t3", "2016\t8"],
    "category_count_report": ["01_live_animals\t2", "10_cereals\t7", "18_cocoa\t3", "all_commodities\t1"],
    "flow_count_report": ["Export\t4", "Import\t6", "Re-Export\t1", "Re-Import\t1"],
    "country_mean_value_report": ["2015\t30.0", "2016\t4.6308849814E10"],
    "country_value_extremes_report": [
        "Max Transaction in 2016 for Brazil\t1.85235399101E11",
        "Min Transaction in 2016 for Brazil\t5.0",
    ],
    "country_flow_mean_value_report": ["2015\t30.0", "2016\t9.26176996005E10"],
    "amount_range_report": [
        "2015\tBrazil\tMin: 2,68, Max: 9,00",
        "2015\tChile\tMin: 0,00, Max: 0,00",
        "2016\tBrazil\tMin: 0,00, Max: 7,00",
        "2016\tCzech Rep.\tMin: 6,00, Max: 6,00",
        "2016\tCôte d'Ivoire\tMin: -2,00, Max: -2,00",
        "2016\tbrazil\tMin: 3,00, Max: 3,00",
    ],
}


def lines_frame(spark, lines=LINES, file_name="landing/sample.csv", delivered_at="2017-03-01 10:00:00"):
    """The lines as a delivered-lines DataFrame of one file."""
    import datetime as dt

    from tradestat.schema import LINES_SCHEMA

    at = dt.datetime.fromisoformat(delivered_at)
    rows = [(file_name, i + 1, text, at) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)
