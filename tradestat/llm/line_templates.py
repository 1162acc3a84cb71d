"""Drop lines that recur across documents, also when parts of them vary.

Licence notes, navigation and other boilerplate come in lines such as
``This is page 3 of the printed book`` that differ in a few fields only.  Lines are sorted into a tree of fixed
depth: first by their number of words, then by their leading words, where a word
with a digit counts as a variable field.  Within a leaf, the words of a line that stand at their places in the
most documents are its template, the others further variable fields.  How many words vary is not known
beforehand, so a line has several templates, each with one more variable field, as long as enough words are constant.
A template found in enough documents is boilerplate.  Variable fields never make a template: rows of a table
that hold little but numbers differ in what they say, and recur only if they are equal word for word.
A long passage hardly occurs twice by chance, so two documents with the very same one are enough.

Everything is expressed with Spark's own functions.  Only the words of lines in
leaves that recur are looked at one by one; the other lines are
known by hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestat.session import materialize, store, work_root

LEADING_WORDS = 3
FIELD = "<*>"
PASSAGE_WORDS = 50  # a line of more words is a passage
PASSAGE_DOCUMENTS = 2


def _masked(line: Column) -> Column:
    """The line with every word that holds a digit replaced by a mark."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", FIELD)).otherwise(line)


def _leaf(words: Column) -> Column:
    return F.xxhash64(F.size(words), *(F.get(words, F.lit(i)) for i in range(LEADING_WORDS)))


def _exploded(documents: DataFrame, min_words: int) -> DataFrame:
    """One row for each line of enough words: its document's row, its number, its words, a hash of it as it stands."""
    lines = documents.select("id", "row", F.posexplode("lines").alias("number", "line"))
    masked = lines.select(
        "id", "row", "number", F.xxhash64("line").alias("exact"), _masked(F.col("line")).alias("line")
    )
    return masked.withColumn("words", F.split("line", " ")).where(F.size("words") >= min_words)


def _least_constant(constant_share: float) -> Column:
    """How many words of a line must be constant.

    In ``Page 3 of 17`` numbers take up more than the share left for fields.  Such a line is still a template if all other words are
    constant, they are as many as the numbers, and no two numbers stand side by side as in a table.
    """
    usual, plain = F.ceil(F.lit(constant_share) * F.col("size")), F.col("size") - F.col("numbers")
    spread = (plain >= 2) & (F.col("numbers") <= plain) & ~F.col("side_by_side")
    return F.when(spread, F.least(usual, plain)).otherwise(usual).cast("int")


def _recurring_lines(
    lines: DataFrame, exploded: DataFrame, min_documents: int, constant_share: float
) -> DataFrame:
    """``line, keep``: hashes of lines to drop, and where the first line of their templates occurs."""
    often = lines.select("leaf", "row").distinct().groupBy("leaf").count().where(F.col("count") >= min_documents)
    # Written out, so that the join below knows the size before it starts and need not shuffle texts.
    path = work_root(lines.sparkSession, "leaves")
    often.select("leaf").write.parquet(path)
    leaves = lines.sparkSession.read.parquet(path)

    # Documents are told apart, so that one with many lines of a pattern counts once.  For a line in very many
    # documents, the first ``min_documents`` are enough to know that its words and its template have as many.
    in_order = Window.partitionBy("line", "leaf").orderBy("first")
    known = (
        lines.join(leaves, "leaf", "left_semi")
        .groupBy("line", "leaf", "row")
        .agg(F.min(F.struct("id", "row", "number")).alias("first"))
        .withColumn("rank", F.row_number().over(in_order))
        .where(F.col("rank") <= min_documents)
        .groupBy("line", "leaf")
        .agg(F.collect_list("row").alias("holders"), F.min("first").alias("first"))
    )
    words = (
        exploded.select(F.xxhash64("line").alias("line"), _leaf(F.col("words")).alias("leaf"), "words")
        .join(leaves, "leaf", "left_semi")
        .groupBy("line")
        .agg(F.any_value("words").alias("words"))
    )
    known = materialize(known.join(words, "line"))
    placed = known.select("line", "leaf", "holders", F.posexplode("words").alias("place", "word")).select(
        "line", "holders", "place", (F.col("word") != FIELD).alias("fixed"), F.xxhash64("leaf", "place", "word").alias("spot")
    )
    shared = (
        placed.where("fixed")
        .select("spot", F.explode("holders").alias("row"))
        .distinct()
        .groupBy("spot")
        .count()
        .where(F.col("count") >= min_documents)
    )
    # The most frequent words come first; a template is known by its first words and their places, and xor needs no order.
    constant = (
        placed.where("fixed")
        .join(shared, "spot")
        .groupBy("line")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("often"), "place", "spot"))).alias("spots"))
    )
    is_number = F.transform("words", lambda word: word == FIELD)
    pairs = F.zip_with(is_number, F.slice(is_number, 2, F.size("words")), lambda a, b: a & b)
    shaped = known.join(constant, "line").select(
        "leaf", "line", "holders", "first", "spots",
        F.size("words").alias("size"),
        F.size(F.filter(is_number, lambda x: x)).alias("numbers"),
        F.exists(pairs, lambda x: F.coalesce(x, F.lit(False))).alias("side_by_side"),
    )
    least = _least_constant(constant_share)
    templates = materialize(
        shaped.where(F.size("spots") >= least)
        .withColumn("constant", F.explode(F.sequence(least, F.size("spots"))))
        .select(
            "leaf", "line", "holders", "first",
            F.aggregate(
                F.slice("spots", 1, F.col("constant")), F.col("constant").cast("long"), lambda whole, one: whole.bitwiseXOR(one["spot"])
            ).alias("template"),
        )
    )
    boilerplate = (
        templates.select("leaf", "template", "first", F.explode("holders").alias("row"))
        .groupBy("leaf", "template", "row")
        .agg(F.min("first").alias("first"))
        .groupBy("leaf", "template")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("first").alias("keep"))
        .where(F.col("documents") >= min_documents)
    )
    found = templates.select("line", "leaf", "template").join(boilerplate, ["leaf", "template"])
    return found.groupBy("line").agg(F.min("keep").alias("keep"))


def _repeated_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """``line, keep``: as above, for passages and lines with numbers that stand word for word in enough documents."""
    enough = F.when(F.col("passage"), PASSAGE_DOCUMENTS).otherwise(min_documents)
    return (
        lines.where("passage or exact <> line")
        .groupBy("exact", "row")
        .agg(F.min(F.struct("id", "row", "number")).alias("first"), F.any_value("passage").alias("passage"))
        .groupBy("exact")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("first").alias("keep"),
            F.any_value("passage").alias("passage"),
        )
        .where(F.col("documents") >= enough)
        .select(F.col("exact").alias("line"), "keep")
    )


def _without_copies(lines: DataFrame, dropped: DataFrame, copied_share: float) -> DataFrame:
    """The lines to drop, less those that a document shares with one that it nearly repeats."""
    sizes = lines.groupBy("row", "id").agg(F.sum("size").alias("words")).groupBy("row").agg(F.first("words").alias("words"))
    shared = (
        dropped.select("row", "number", "size", F.col("keep.row").alias("other"))
        .distinct()
        .groupBy("row", "other")
        .agg(F.sum("size").alias("shared"), F.count(F.lit(1)).alias("lines"))
        .where("lines > 1 and row <> other")
    )
    others = sizes.select(F.col("row").alias("other"), F.col("words").alias("other_words"))
    alike = F.col("shared") >= copied_share * F.greatest("words", "other_words")
    copies = shared.join(sizes, "row").join(others, "other").where(alike).select("row", "other")
    return dropped.withColumn("other", F.col("keep.row")).join(copies, ["row", "other"], "left_anti")


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_words: int = 3,
    constant_share: float = 0.7,
    copied_share: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    dropped_column: str | None = None,
) -> DataFrame:
    """Every row with its text less the lines that recur.

    ``dropped_column`` names a further column with the numbers of the dropped lines, from 0.

    A template recurs if at least ``min_documents`` documents hold it and at least ``constant_share`` of its
    words are constant, or if so many documents hold the very same line.
    For a line of over 50 words, two documents with the very same line are enough.  Its first occurrence, by id and line, stays, so nothing is lost from the corpus.
    Lines of fewer than ``min_words`` words always stay.

    Copies of one document should be removed whole, not line by line; so documents with equal texts count as one and
    lose the same lines.  With ``copied_share``, that also holds for a document that shares several lines with an
    earlier one, if these make up at least that share of the words of both.  Otherwise only the whole text decides:
    documents that share a passage, however long, count apart.

    A text without such lines comes back unchanged, null included.  Rows that are equal in id and
    text are treated alike.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.struct(*(c for c in documents.columns if c != text_column)).alias("document"),
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(text).alias("row"),
    )
    split = rows.select("id", "row", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    exploded = _exploded(split, min_words)
    lines = materialize(
        exploded.select(
            "id",
            "row",
            "number",
            "exact",
            F.xxhash64("line").alias("line"),
            _leaf(F.col("words")).alias("leaf"),
            F.size("words").alias("size"),
            (F.size("words") > PASSAGE_WORDS).alias("passage"),
        )
    )
    recurring = store(
        _recurring_lines(lines, exploded, min_documents, constant_share).union(_repeated_lines(lines, min_documents)),
        "recurring",
    )
    either = F.explode(F.array_distinct(F.array("line", "exact"))).alias("line")
    # Copies have equal row hashes, so what the first of them keeps all of them keep.
    dropped = (
        lines.select("id", "row", "number", "size", either)
        .join(recurring, "line")
        .where(~((F.col("row") == F.col("keep.row")) & (F.col("number") == F.col("keep.number"))))
    )
    if copied_share is not None:
        dropped = _without_copies(lines, materialize(dropped), copied_share)
    dropped = (
        dropped.groupBy("id", "row")
        .agg(F.array_sort(F.collect_set("number")).alias("dropped"))
        .select(F.col("id").alias("in_id"), F.col("row").alias("in_row"), "dropped")
    )
    kept = F.array_join(
        F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("dropped", number)), "\n"
    )
    changed = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept)
    joined = rows.join(dropped, F.col("id").eqNullSafe(F.col("in_id")) & (F.col("row") == F.col("in_row")), "left")
    result = [changed.alias(c) if c == text_column else F.col("document")[c].alias(c) for c in documents.columns]
    if dropped_column:
        result.append(F.coalesce("dropped", F.array().cast("array<int>")).alias(dropped_column))
    return joined.select(*result)
