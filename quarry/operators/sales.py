"""Sales operators over the video game sales export.

Sales figures are two-place values delivered as doubles. Sums are taken as
``DECIMAL`` so totals are exact and do not depend on the order in which
partitions are combined; they are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
SALES_COLUMNS = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales"]


def year_number(year: Column) -> Column:
    """The release year as an int when written as digits only, else NULL ('N/A')."""
    return F.when(year.rlike(r"^[0-9]+\z"), year.try_cast("int"))


def typed_sales(raw: DataFrame) -> DataFrame:
    """Typed view of the export: numeric ``Year``, everything else unchanged."""
    return raw.select(
        "Rank",
        "Name",
        "Platform",
        year_number(F.col("Year")).alias("Year"),
        "Genre",
        "Publisher",
        *[F.col(c).cast("double").alias(c) for c in SALES_COLUMNS],
    )


def _pushable_year_range(year: Column, lo: int, hi: int) -> Column | None:
    """A plain string range on ``Year`` that keeps every row whose year is in
    ``[lo, hi]``, so Parquet statistics can skip row groups.

    With bounds of equal digit count, such years are either written without
    leading zeros (then string order equals numeric order) or start with
    '0', which sorts below every bound. Returns None when no such range holds.
    """
    if lo <= 0 or len(str(lo)) != len(str(hi)):
        return None
    return (year >= F.lit("0")) & (year <= F.lit(str(hi)))


def counted_rows(raw: DataFrame, lo: int = 2000, hi: int = 2009) -> DataFrame:
    """Rows whose numeric year lies in ``[lo, hi]``; each occurrence counts."""
    year = year_number(F.col("Year"))
    rows = raw
    coarse = _pushable_year_range(F.col("Year"), lo, hi)
    if coarse is not None:
        rows = rows.where(coarse)
    return rows.where(year.between(lo, hi)).select(
        "Publisher",
        year.alias("Year"),
        F.col("EU_Sales").cast(MONEY).alias("eu"),
        F.col("Global_Sales").cast(MONEY).alias("glob"),
    )


def _publisher_totals(raw: DataFrame, lo: int, hi: int) -> DataFrame:
    return (
        counted_rows(raw, lo, hi)
        .groupBy("Publisher")
        .agg(F.sum("eu").alias("eu"), F.sum("glob").alias("glob"))
    )


def sales_by_publisher(raw: DataFrame, lo: int = 2000, hi: int = 2009) -> DataFrame:
    """EU and global totals per publisher over ``[lo, hi]``, unrounded."""
    return _publisher_totals(raw, lo, hi).select(
        "Publisher",
        F.col("eu").cast("double").alias("EU_sales"),
        F.col("glob").cast("double").alias("Global_sales"),
    )


def top_publisher(raw: DataFrame, lo: int = 2000, hi: int = 2009) -> DataFrame:
    """At most one row: the publisher with the greatest EU total.

    NULL totals never win and ties go to the smallest publisher name. The
    ordering is on the exact decimal totals and runs as a top-1 over the
    per-publisher aggregate.
    """
    return (
        _publisher_totals(raw, lo, hi)
        .where(F.col("eu").isNotNull())
        .orderBy(F.col("eu").desc(), F.col("Publisher").asc_nulls_first())
        .limit(1)
        .select("Publisher")
    )


def top_publisher_yearly(raw: DataFrame, lo: int = 2000, hi: int = 2009) -> DataFrame:
    """Yearly EU and global totals of the top publisher, rounded after summing.

    The top publisher is a single row, so it is broadcast into a semi-join and
    the counted rows are never shuffled for it. A NULL winner matches nothing.
    """
    top = top_publisher(raw, lo, hi)
    rows = counted_rows(raw, lo, hi).join(F.broadcast(top), "Publisher", "left_semi")
    return (
        rows.groupBy("Publisher", "Year")
        .agg(F.sum("eu").alias("eu"), F.sum("glob").alias("glob"))
        .select(
            "Publisher",
            "Year",
            F.round("eu", 2).cast("double").alias("EU_sales"),
            F.round("glob", 2).cast("double").alias("Global_sales"),
        )
    )


def sales_by_publisher_year(raw: DataFrame, lo: int = 2000, hi: int = 2009) -> DataFrame:
    """EU and global totals for every publisher and year in ``[lo, hi]``."""
    return (
        counted_rows(raw, lo, hi)
        .groupBy("Publisher", "Year")
        .agg(
            F.sum("eu").alias("eu"),
            F.sum("glob").alias("glob"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(
            "Publisher",
            "Year",
            F.round("eu", 2).cast("double").alias("EU_sales"),
            F.round("glob", 2).cast("double").alias("Global_sales"),
            "n_rows",
        )
    )


def market_report(raw: DataFrame, lo: int = 2000, hi: int = 2009) -> DataFrame:
    """Regional sales by platform, genre and year, with subtotals for every subset of the three; NULL means all.

    Rows are summed by all three first, so that subtotals add up groups instead of sales.
    """
    by = ["Platform", "Genre", "Year"]
    rows = raw.withColumn("Year", year_number(F.col("Year"))).where(F.col("Year").between(lo, hi))
    fine = rows.groupBy(*by).agg(F.count("*").alias("records"), *[F.sum(F.col(c).cast(MONEY)).alias(c) for c in SALES_COLUMNS])
    sums = [F.sum(c).cast("double").alias(c.replace("Sales", "sales")) for c in SALES_COLUMNS]
    return fine.cube(*by).agg(F.sum("records").alias("records"), *sums)
