"""Text files as numbered lines.

Spark's text source has no line index. Lines are numbered per file without a
global sort: within one split of a file (a ``file_block_start``) rows keep
file order and sit in one task, so ``monotonically_increasing_id`` numbers
them; each split then adds the line count of the earlier splits of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def plain_path(escaped: Column) -> Column:
    """A path without its percent escapes; a plus sign is a plus sign."""
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """``file_name, line_no, value`` for every line of the text files under ``path``.

    Only a line feed ends a line, so a carriage return stays part of its line.
    ``line_no`` is 1-based and counts every line, empty ones included.
    ``file_name`` is the file's path, relative to ``root`` when given. Files
    in sub-folders of ``path`` are read too.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    raw = reader.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "file_path",
        "block_start",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    lines = raw.join(blocks, ["file_path", "block_start"])
    name = plain_path(F.col("file_path"))
    if root is not None:
        prefix = root.rstrip("/") + "/"
        name = F.when(name.contains(prefix), F.substring_index(name, prefix, -1)).otherwise(name)
    return lines.select(
        name.alias("file_name"),
        (F.col("_rid") - F.col("_first") + F.col("_before") + 1).cast("long").alias("line_no"),
        "value",
    )
