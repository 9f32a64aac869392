"""Sales operators: a worked example, the CSV source and SQL checks."""

from __future__ import annotations

import pytest

from quarry.operators import sales, sales_sql
from quarry.plans import sales as plans
from quarry.sources.tables import SALES_SCHEMA, read_sales_csv

from .conftest import duck_rows, rows_of


def rec(rank, pub, year, eu, glob):
    return (rank, "Title", "PC", year, "Action", pub, 0.0, eu, 0.0, 0.0, glob)


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        rec(1, "A", "1999", 100.0, 100.0),
        rec(2, "A", "2000", 1.25, 2.0),
        rec(3, "A", "2010", 100.0, 100.0),
        rec(4, "B", "2000", 1.0, 3.0),
        rec(5, "B", "2009", 0.5, 1.5),
        rec(6, "B", "2009", None, 1.0),
        rec(7, "C", "2005", None, 9.0),
        rec(8, "B ", "2004", 50.0, 50.0),  # trailing space: a publisher of its own
        rec(9, "A", "N/A", 99.0, 99.0),
        rec(9, "A", "N/A", 99.0, 99.0),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_totals_and_top(raw):
    got = {r.Publisher: (r.EU_sales, r.Global_sales) for r in sales.sales_by_publisher(raw).collect()}
    assert got == {"A": (1.25, 2.0), "B": (1.5, 5.5), "C": (None, 9.0), "B ": (50.0, 50.0)}
    assert [r.Publisher for r in sales.top_publisher(raw).collect()] == ["B "]


def test_top_yearly_without_space_variant(raw):
    from pyspark.sql import functions as F

    trimmed = raw.where(F.col("Publisher") != "B ")
    yearly = sorted((r.Year, r.EU_sales, r.Global_sales) for r in sales.top_publisher_yearly(trimmed).collect())
    assert yearly == [(2000, 1.0, 3.0), (2009, 0.5, 2.5)]


def test_typed_year(raw):
    years = {r.Rank: r.Year for r in sales.typed_sales(raw).collect()}
    assert years[9] is None and years[2] == 2000


def test_csv_source_round_trip(spark, raw, tmp_path):
    path = str(tmp_path / "sales_csv")
    raw.coalesce(1).write.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    back = read_sales_csv(spark, path)
    assert rows_of(back) == rows_of(raw)


@pytest.mark.parametrize(
    "name",
    ["sales_typed_scan", "sales_by_publisher", "sales_top_publisher", "sales_top_publisher_yearly", "sales_by_publisher_year"],
)
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(getattr(plans, name)(spark, sf001))
    assert got == duck_rows(sf001, getattr(sales_sql, name.upper() + "_SQL"))


def test_csv_source_with_inference(spark, raw, tmp_path):
    path = str(tmp_path / "sales_inferred")
    raw.coalesce(1).write.csv(path, header=True)
    back = read_sales_csv(spark, path, schema=None)
    assert back.columns == raw.columns and back.count() == raw.count()
    assert dict(back.dtypes)["EU_Sales"] == "double"
