"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    longest: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> pd.DataFrame:
    """At most ``rows_per_class`` labelled texts of class 0 and of class 1, as columns text and label.

    The sample is drawn by a hash of the id from rows labelled 0 or 1 whose
    text has 1 to ``longest`` characters, so its size is bounded at any input
    size. Copies of a text count once. Ids that are NULL are not used.
    """
    marks = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where(
        F.length("text").between(1, longest)
    )
    usable = marks.where("label in (0, 1)").dropDuplicates().join(texts.select("_id"), "_id", "left_semi")
    first, second = (
        usable.where(F.col("label") == c).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class) for c in (0, 1)
    )
    picked = checkpointed(first.unionByName(second))
    rows = texts.join(F.broadcast(picked), "_id").dropDuplicates(["_id", "label"])
    found = rows.toPandas().sort_values(["_id", "label"])
    return found.drop_duplicates(["text", "label"])[["text", "label"]]
