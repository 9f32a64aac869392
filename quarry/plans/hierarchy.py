"""Hierarchy jobs over the ``chapters`` and ``toc_lines`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import hierarchy as H
from quarry.operators import toc
from quarry.operators.repeated_parts import repeated_parts
from quarry.session import checkpointed
from quarry.sources.tables import read_typed

# Chapters whose names start with this prefix are the targets of the open and close jobs.
TARGET_PREFIX = "Appendix"


def _chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, data_dir, "chapters")


def _linked(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.link(_chapters(spark, data_dir))


def _forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.forest(_chapters(spark, data_dir))


def tree_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.duplicates(_chapters(spark, data_dir))


def tree_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.link(_chapters(spark, data_dir))


def tree_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.lookup(_chapters(spark, data_dir))


def tree_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.name_index(_linked(spark, data_dir))


def tree_open_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.open_all(_linked(spark, data_dir))


def tree_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.cycles(_linked(spark, data_dir))


def tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.paths(_linked(spark, data_dir))


def tree_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.closure(H.paths(_linked(spark, data_dir)))


def tree_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.ancestors(_forest(spark, data_dir), 3)


def tree_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.descendants(_forest(spark, data_dir), 2)


def tree_descendants_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.descendants(_linked(spark, data_dir), 2, as_coded=True)


def tree_total_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.total_length(_linked(spark, data_dir))


def tree_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.extreme_in_subtree(_linked(spark, data_dir), longest=True)


def tree_shortest(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.extreme_in_subtree(_linked(spark, data_dir), longest=False)


def tree_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.siblings(_forest(spark, data_dir))


def tree_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.contents(_linked(spark, data_dir))


def tree_contents_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline after closing the target chapters: their subtrees are hidden."""
    nodes = checkpointed(_linked(spark, data_dir))
    return H.contents(nodes, H.close(nodes, H.targets_by_name_prefix(nodes, TARGET_PREFIX)))


def tree_contents_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline under the saved states: what lies below a closed chapter is hidden."""
    return H.contents(_linked(spark, data_dir), read_typed(spark, data_dir, "chapter_states"))


def tree_contents_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline after closing every top-level chapter and opening it again."""
    nodes = _forest(spark, data_dir)
    roots = nodes.where("parent_id is null")
    return H.contents(nodes, H.open_nodes(nodes, roots, H.close(nodes, roots)))


def tree_chapter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, relatives, total length and extremes of the chapters saved as closed."""
    closed = read_typed(spark, data_dir, "chapter_states").where(~F.col("is_open"))
    return H.node_report(_linked(spark, data_dir), closed)


def tree_close(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = _linked(spark, data_dir)
    return H.close(nodes, H.targets_by_name_prefix(nodes, TARGET_PREFIX))


def tree_open(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _forest(spark, data_dir)
    return H.open_nodes(f, H.targets_by_name_prefix(f, TARGET_PREFIX))


def tree_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return toc.ingest(read_typed(spark, data_dir, "toc_lines"))


def tree_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return toc.rejects(read_typed(spark, data_dir, "toc_lines"))


def file_chapters(lines: DataFrame) -> DataFrame:
    """Linked chapters of table-of-contents lines; ids and parents are structs (file_name, id), unique in all files."""
    table = toc.chapter_table(checkpointed(toc.ingest(lines)))  # used twice: lines are parsed once
    parent = F.when(F.col("parent_id").isNotNull(), F.struct("file_name", F.col("parent_id").alias("id")))
    return table.withColumns({"id": F.struct("file_name", "id"), "parent_id": parent})


def toc_repeated_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest parts that several books share, by titles and structure."""
    return repeated_parts(file_chapters(read_typed(spark, data_dir, "toc_lines")))
