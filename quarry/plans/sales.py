"""Sales jobs over the ``game_sales`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import sales
from quarry.sources.tables import read_typed


def sales_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.typed_sales(read_typed(spark, data_dir, "game_sales"))


def sales_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_publisher(read_typed(spark, data_dir, "game_sales"))


def sales_top_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_publisher(read_typed(spark, data_dir, "game_sales"))


def sales_top_publisher_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_publisher_yearly(read_typed(spark, data_dir, "game_sales")).drop(
        "Publisher"
    )


def sales_by_publisher_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_publisher_year(read_typed(spark, data_dir, "game_sales"))
