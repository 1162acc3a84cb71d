"""Reading delivered text files as numbered lines.

``scan_lines`` turns a file, folder or glob of text files (compressed by
extension or not) into the delivered-lines form ``file_name, line_no, line,
delivered_at`` that the rest of the package works on; ``number_lines`` does
the numbering for any text scan, including one micro-batch of a stream.

Numbering lines without passing a file through one task: Spark splits large
files into blocks and reads each block in one task, in order.  Within a task,
``monotonically_increasing_id`` numbers rows consecutively, so a line's
position in its block is its id minus the smallest id of the block.  A small
per-block table (one row per input split, not per line) holds each block's
line count; a running sum over the blocks of a file, ordered by their byte
offset, gives the number of lines before each block.  Joining that table back
gives every line its 1-based number within its file.

Where a file is split depends on the cores at hand, which may change between two scans.  So the text is
read once and stored with its blocks and row ids under the shared working folder; everything
else works on that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestat.session import store
from tradestat.sources.lines import SEPARATOR, read_trade_files


def number_lines(raw: DataFrame) -> DataFrame:
    """Give every line of a text scan its 1-based number within its file.

    ``raw`` must be a text scan with ``file_name``, ``_block`` (the byte
    offset of the input split, ``_metadata.file_block_start``) and ``line``,
    with no shuffle between the scan and this call, so that row ids follow
    the order of lines within each split.  Other columns are kept.
    """
    extra = [c for c in raw.columns if c not in ("file_name", "_block", "line")]
    with_id = store(raw.withColumn("_rid", F.monotonically_increasing_id()), "lines")
    blocks = with_id.groupBy("file_name", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = store(
        blocks.select("file_name", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")),
        "blocks",
    )
    return with_id.join(blocks, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_before") + (F.col("_rid") - F.col("_first")) + 1).alias("line_no"),
        "line",
        *extra,
    )


def text_scan_columns() -> list:
    """Columns of a text-file scan needed to number its lines, plus the file's time."""
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
    ]


def scan_lines(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """Lines of text files with their file and 1-based line number.

    Returns ``file_name`` (the file's path), ``line_no``, ``line`` (without its
    line end) and ``delivered_at`` (the file's modification time).  With ``recursive``
    the files of all folders below are read too.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    raw = reader.text(paths).select(*text_scan_columns())
    return number_lines(raw)


def read_text_folder(spark: SparkSession, folder: str, sep: str = SEPARATOR) -> DataFrame:
    """Records of all delivered text files below a folder, with their file and line number.

    ``file_name`` is the file's path below the folder.  Fails if the folder does not exist.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    # The scan gives escaped paths, in which a plus sign stands for itself.
    whole = F.url_decode(F.replace(F.col("file_name"), F.lit("+"), F.lit("%2B")))
    below = F.substring(whole, F.locate(root, whole) + len(root), F.length(whole))
    records = read_trade_files(scan_lines(spark, folder, recursive=True), sep)
    return records.withColumn("file_name", below)
