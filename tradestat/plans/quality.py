"""Data-quality checks over delivered lines and accepted records.

They report problems without changing any report: rejected lines per file,
records delivered more than once, re-sent files, number fields that would
fail a report, and country names that differ only in case, blanks or
Unicode form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.functions.numbers import is_decimal_text, is_integer_text
from tradestat.functions.text import compose, strip_line_end
from tradestat.schema import FIELDS, HEADER_LINE_NO
from tradestat.session import materialize, store
from tradestat.sources.lines import (
    ACCEPTED,
    SEPARATOR,
    TOO_FEW,
    TOO_MANY,
    accepted_records,
    parsed_lines,
    read_trade_files,
)


def rejected_line_summary(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Per file: delivered_at, data lines, accepted, too few and too many fields.

    Every file has a row, also one holding only its header.
    """
    status = F.col("_status")
    return (
        parsed_lines(lines, sep, keep=("file_name", "delivered_at"), with_header=True)
        .groupBy("file_name")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            F.count(status).alias("data_lines"),
            F.count(F.when(status == ACCEPTED, F.lit(1))).alias("accepted"),
            F.count(F.when(status == TOO_FEW, F.lit(1))).alias("too_few"),
            F.count(F.when(status == TOO_MANY, F.lit(1))).alias("too_many"),
        )
    )


def duplicate_lines_report(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Records accepted more than once: their fields, occurrences and files.

    Two records are the same when all ten fields are equal (NULL equal to
    NULL).  Descriptions can be long, so records are counted by a SHA-256 digest of
    their fields, and only one record of each repeated digest is looked up for its fields.
    """
    # A field is never empty and never holds the separator, so different records give different texts.
    text = F.concat_ws(sep, *[F.coalesce(F.col(name), F.lit("")) for name in FIELDS])
    records = read_trade_files(lines, sep).select(
        "*", F.unhex(F.sha2(text, 256)).alias("_digest"), F.xxhash64("file_name", "line_no").alias("_place")
    )
    in_files = records.groupBy("_digest", "file_name").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_place"))
    counted = in_files.groupBy("_digest").agg(
        F.sum("_n").alias("occurrences"), F.count("file_name").alias("files"), F.min("_place").alias("_place")
    )
    repeated = store(counted.where(F.col("occurrences") > 1), "repeated")
    # Places alone are small enough to be sent to every task far longer than digests are.
    examples = records.join(repeated.select("_place"), "_place", "left_semi")
    # Copies of one line share its place.
    return examples.join(repeated, ["_digest", "_place"]).select(*FIELDS, "occurrences", "files").distinct()


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose data lines repeat an earlier delivered file exactly.

    A file's content is its lines after line 1, in order, without a final
    carriage return.  Each file gets a fingerprint -- its data line count and
    two independent 64-bit hashes XOR-ed over ``(line_no, line)`` -- by a
    grouped aggregate (no file is gathered into one task).  Files sharing a
    fingerprint are candidates; the original of a set is the earliest
    delivery (then the smaller name).  Each candidate is then verified line
    by line against its original, so a hash collision cannot produce a false
    match.

    Only lines of files in some candidate pair take part in the verification:
    a semi-join with the per-file candidate table (one row per file) drops all
    other lines.
    """
    data = F.col("line_no") != HEADER_LINE_NO
    text = strip_line_end(F.col("line"))
    h1 = F.xxhash64(F.lit("content-a"), F.col("line_no"), text)
    h2 = F.xxhash64(F.lit("content-b"), F.col("line_no"), text)
    files = lines.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.when(data, F.lit(1))).alias("data_lines"),
        F.coalesce(F.bit_xor(F.when(data, h1)), F.lit(0)).alias("_h1"),
        F.coalesce(F.bit_xor(F.when(data, h2)), F.lit(0)).alias("_h2"),
    )
    files = materialize(files)  # one row for each file, used on both sides of a join
    fingerprint = ["data_lines", "_h1", "_h2"]
    originals = files.groupBy(*fingerprint).agg(
        F.min(F.struct("delivered_at", "file_name")).alias("_orig"), F.count(F.lit(1)).alias("_members")
    )
    candidates = (
        files.join(originals.where(F.col("_members") > 1), fingerprint)
        .where(F.col("file_name") != F.col("_orig.file_name"))
        .select("file_name", "delivered_at", F.col("_orig.file_name").alias("copy_of"), "data_lines")
    )
    candidates = store(candidates, "candidates")
    pairs = candidates.select("file_name", "copy_of")
    originals = candidates.select(F.col("copy_of").alias("file_name")).distinct()
    involved = store(candidates.select("file_name").union(originals).distinct(), "involved")
    body = (
        lines.where(data)
        .join(involved, "file_name", "left_semi")
        .select("file_name", "line_no", text.alias("_text"))
    )
    copy_lines = body.join(pairs, "file_name")
    orig_lines = body.join(originals, "file_name", "left_semi").select(F.col("file_name").alias("copy_of"), "line_no", F.col("_text").alias("_orig_text"))
    matched = (
        copy_lines.join(orig_lines, ["copy_of", "line_no"])
        .where(F.col("_text") == F.col("_orig_text"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return (
        candidates.join(matched, "file_name", "left")
        .where(F.coalesce(F.col("_matched"), F.lit(0)) == F.col("data_lines"))
        .select("file_name", "delivered_at", "copy_of", "data_lines")
    )


# Number fields checked by number_text_check and the rule each must follow.
NUMBER_FIELDS = (
    ("year", "integer"),
    ("trade_value", "decimal"),
    ("weight", "decimal"),
    ("amount", "decimal"),
)


def bad_number_texts(records: DataFrame) -> DataFrame:
    """``file_name, field, value`` for each non-empty number field that is not a valid number."""
    failing = {}
    for name, kind in NUMBER_FIELDS:
        valid = is_integer_text(name) if kind == "integer" else is_decimal_text(name)
        failing[name] = F.col(name).isNotNull() & ~valid
    # Every record gets the four compiled pattern tests; only the rare
    # records with a failing field are expanded into (field, text) rows.
    suspects = records.where(reduce(lambda a, b: a | b, failing.values())).select("file_name", *failing)
    tags = [F.when(cond, F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))) for name, cond in failing.items()]
    bad = suspects.select("file_name", F.explode(F.array(*tags)).alias("_b")).where(F.col("_b").isNotNull())
    return bad.select("file_name", "_b.field", "_b.value")


def number_text_check(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Non-empty number fields of accepted records that are not valid numbers.

    One row per (field, text): how many accepted records hold it and in how
    many files.
    """
    return bad_number_texts(read_trade_files(lines, sep)).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("file_name").alias("files")
    )


# Unicode white space at either end (Java's (?U) makes \s Unicode-aware).
_OUTER_SPACE = r"^(?U)\s+|(?U)\s+$"


def fold_country(country: Column) -> Column:
    """Folded form of a country name: NFC, surrounding white space removed, lower case.

    The normalization is a reflective JVM call made once per row it is
    applied to, so apply it to distinct names rather than to every record.
    """
    return F.lower(F.regexp_replace(compose(country), _OUTER_SPACE, ""))


def country_name_variants(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Country texts whose folded form is shared with another country text.

    Records are counted per exact country text first and that table (one
    row per distinct country) is materialized, so the folding (a reflective
    JVM call for the Unicode normalization, which Spark has no function for)
    runs once per distinct country, not once per record.  A window over the
    folded form then finds the shared ones.
    """
    records = accepted_records(lines, sep, keep=())
    per_country = materialize(
        records.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    )
    folded = per_country.withColumn("folded", fold_country(F.col("country")))
    texts = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return folded.withColumn("_texts", texts).where(F.col("_texts") > 1).select("folded", "country", "n")
