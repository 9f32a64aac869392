"""Ingest of table-of-contents text lines into a chapter table.

A line is ``id;name;length;parent`` (parent empty for a top-level chapter).
Lines are validated in bulk: accepted lines become chapter rows and rejected
ones are quarantined with a reason, so one bad line never aborts a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.toc import is_blank, leading_int, split_fields

LINE_KEY = ["file_name", "line_no"]


def _parsed(lines: DataFrame) -> DataFrame:
    """Non-skipped lines with their fields, parsed length and first broken rule."""
    value = F.col("value")
    kept = lines.where(~((value == "") | value.startswith("#")))
    f = F.col("fields")
    length = leading_int(F.get(f, 2))
    reason = (
        F.when(F.size(f) != 4, F.lit("expected 4 fields"))
        .when(is_blank(F.get(f, 0)), F.lit("empty id"))
        .when(is_blank(F.get(f, 1)), F.lit("empty name"))
        .when(length.isNull(), F.lit("length is not a 32-bit integer"))
        .when(length == -1, F.lit("length is -1"))
    )
    return kept.select(*LINE_KEY, "value", split_fields(value).alias("fields")).select(
        *LINE_KEY, "value", "fields", length.alias("length"), reason.alias("reason")
    )


class BadLineError(ValueError):
    """Raised by ``ingest(mode="fail")`` for the first line that fails validation."""


def ingest(lines: DataFrame, mode: str = "quarantine") -> DataFrame:
    """Accepted lines as chapter rows: ``file_name, line_no, id, name, length, parent_id``.

    ``mode="quarantine"`` drops rejected lines (``rejects`` lists them);
    ``mode="fail"`` raises ``BadLineError`` naming the first rejected line (by
    file name, then line number) if there is one.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError("mode must be 'quarantine' or 'fail'")
    if mode == "fail":
        first = rejects(lines).orderBy("file_name", "line_no").limit(1).collect()
        if first:
            bad = first[0]
            raise BadLineError(f"{bad.file_name}:{bad.line_no}: {bad.reason}: {bad.line!r}")
    p = _parsed(lines).where(F.col("reason").isNull())
    parent = F.get(F.col("fields"), 3)
    return p.select(
        *LINE_KEY,
        F.get(F.col("fields"), 0).alias("id"),
        F.get(F.col("fields"), 1).alias("name"),
        "length",
        F.when(parent != "", parent).alias("parent_id"),
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor accepted, with the first rule they break."""
    return (
        _parsed(lines)
        .where(F.col("reason").isNotNull())
        .select(*LINE_KEY, F.col("value").alias("line"), "reason")
    )


def repeated_ids(accepted: DataFrame) -> DataFrame:
    """Ids accepted on more than one line of the same file."""
    return (
        accepted.groupBy("file_name", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no"))
        .where(F.col("occurrences") >= 2)
    )


def chapter_table(accepted: DataFrame) -> DataFrame:
    """Per file: first line of each id; parent kept only if it is an id of the same file.

    ``ord`` is the line number. Forward references resolve because linking
    happens after all lines are read. Cycles are not broken here.
    """
    first = accepted.groupBy("file_name", "id").agg(
        F.min_by(F.struct("name", "length", "parent_id", "line_no"), "line_no").alias("r")
    )
    nodes = first.select(
        "file_name",
        "id",
        F.col("r.name").alias("name"),
        F.col("r.length").alias("length"),
        F.col("r.parent_id").alias("parent_ref"),
        F.col("r.line_no").alias("ord"),
    )
    known = nodes.select(F.col("file_name").alias("_f"), F.col("id").alias("_pid"))
    on = (nodes["file_name"] == known["_f"]) & (nodes["parent_ref"] == known["_pid"])
    return nodes.join(known, on, "left").select(
        "file_name", "id", "name", "length", F.col("_pid").alias("parent_id"), "ord"
    )
