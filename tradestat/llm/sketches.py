"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is an ascending array of the ``size`` smallest distinct 64-bit hashes of all runs of
``shingle_words`` words.  Two fingerprints merge into that of both texts together, so the
parts of a very long text, or the documents of a source, can be sketched
apart.  From fingerprints alone one can estimate how alike two texts are, how much of
one the other holds, and how many different shingles a text has.

All functions give Spark columns made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 128


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The text's fingerprint.

    Words are divided by white space.  A text with fewer words than a shingle has one shingle of all its words;
    a null text, or one without words, has an empty fingerprint.
    """
    even = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    words = F.transform(F.split(even, " "), lambda w: F.xxhash64(w))

    def shingles(hashes: Column) -> Column:
        whole = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - shingle_words),
            lambda i: F.xxhash64(*(F.get(hashes, i + n) for n in range(shingle_words))),
        )
        return F.when(F.size(hashes) >= shingle_words, whole).otherwise(F.array(F.xxhash64(hashes)))

    # The one-element transform names the word hashes, so that they are computed once.
    found = F.element_at(F.transform(F.array(words), shingles), 1)
    smallest = F.slice(F.sort_array(F.array_distinct(found)), 1, size)
    return F.when(even == "", F.array().cast("array<bigint>")).otherwise(smallest)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of both texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles in common, of all shingles of either text, 0 to 1.

    Two texts without words are alike (1).
    """
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    # Hashes are spread evenly from -2^63 to 2^63.
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b holds, 0 to 1; 1 if a has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def merged_fingerprints(rows: DataFrame, sketch_column: str, *by: str, size: int = SIZE) -> DataFrame:
    """One fingerprint for all rows of each group, for example for every source.

    Each task passes on at most ``size`` hashes of a group, so groups may be of any size.
    """
    hashes = rows.select(*by, F.explode(sketch_column).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*by).orderBy("_hash"))
    kept = hashes.withColumn("_place", place).where(F.col("_place") <= size)
    return kept.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_column))


def as_text(a: Column) -> Column:
    """The fingerprint as hexadecimal digits, 16 for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
