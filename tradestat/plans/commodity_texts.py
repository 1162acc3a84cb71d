"""Commodity descriptions that use nearly the same words, and so may name one commodity in two ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestat.functions.text import compose
from tradestat.session import store

SIMILARITY = 0.8

_WORD = r"[\p{L}\p{M}\p{N}]+"


def distinct_words(text: Column) -> Column:
    """The different words of a text, in lower case and composed Unicode form."""
    return F.array_distinct(F.regexp_extract_all(compose(F.lower(text)), F.lit(_WORD), F.lit(0)))


def commodity_text_variants(facts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_a, text_b, similarity, n_a, n_b``: pairs of different texts that share most of their words.

    The similarity is the number of words in both texts divided by that of words in either; pairs at the limit count.
    ``n_a`` and ``n_b`` are the numbers of records with exactly that text.

    Texts with the same words are compared as one.  Two sets of words can only reach the limit if they share one of
    their rarest words, so sets meet at these alone: as many as may be missing from the other set, and one more.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    counted = facts.where(F.col("commodity").isNotNull()).groupBy("commodity").agg(F.count(F.lit(1)).alias("n"))
    counted = store(counted, "commodities")  # so that words are found once for each text
    texts = counted.withColumn("words", F.array_sort(distinct_words(F.col("commodity")))).where(F.size("words") > 0)
    texts = store(texts, "commodity_words")

    sets = texts.select("words").distinct()
    places = sets.select("words", F.explode("words").alias("word"))
    common = places.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    rarest_first = F.transform(F.sort_array(F.collect_list(F.struct("sets", "word"))), lambda w: w["word"])
    # The small amount keeps a product such as 5 * 0.8 from being rounded up to the next whole number.
    needed = F.ceil(F.size("words") * F.lit(similarity) - 1e-9)
    marked = places.join(common, "word").groupBy("words").agg(rarest_first.alias("ordered"))
    marked = store(
        marked.select("words", F.slice("ordered", F.lit(1), (F.size("words") - needed + 1).cast("int")).alias("marks")), "marked_words"
    )

    one = marked.select(F.explode("marks").alias("mark"), F.struct("words", "marks").alias("a"))
    other = marked.select(F.explode("marks").alias("mark"), F.struct("words", "marks").alias("b"))
    a, b = F.col("a.words"), F.col("b.words")
    shared = F.size(F.array_intersect(a, b))
    met = one.join(other, "mark").where(
        (a < b)
        & (F.size(a) >= F.size(b) * similarity - 1e-9)
        & (F.size(b) >= F.size(a) * similarity - 1e-9)
        # Sets that meet at several words are compared at the first one only.
        & (F.col("mark") == F.array_min(F.array_intersect("a.marks", "b.marks")))
    )
    alike = met.select(a.alias("words"), b.alias("other_words"), (shared / (F.size(a) + F.size(b) - shared)).alias("similarity"))
    alike = alike.where(F.col("similarity") >= similarity).union(
        sets.select("words", F.col("words").alias("other_words"), F.lit(1.0))
    )
    first = texts.select("words", F.col("commodity").alias("x"), F.col("n").alias("n_x"))
    second = texts.select(F.col("words").alias("other_words"), F.col("commodity").alias("y"), F.col("n").alias("n_y"))
    pairs = alike.join(first, "words").join(second, "other_words")
    # Texts with the same words meet in both orders, others in one.
    pairs = pairs.where((F.col("words") != F.col("other_words")) | (F.col("x") < F.col("y")))
    in_order = F.col("x") < F.col("y")
    return pairs.select(
        F.least("x", "y").alias("text_a"),
        F.greatest("x", "y").alias("text_b"),
        "similarity",
        F.when(in_order, F.col("n_x")).otherwise(F.col("n_y")).alias("n_a"),
        F.when(in_order, F.col("n_y")).otherwise(F.col("n_x")).alias("n_b"),
    )
