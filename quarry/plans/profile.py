"""Profile of the six input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.profile import table_profile as profile
from quarry.sources.tables import read_table

INPUT_TABLES = ["game_sales", "shots", "article_lines", "buildings", "toc_lines", "chapters"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read without a schema so the profile reports the columns exactly as stored.
    return profile({name: read_table(spark, data_dir, name) for name in INPUT_TABLES})
