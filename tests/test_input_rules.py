"""Input rules on values that exports rarely hold, and reports on rows worked out by hand. All rows are made up."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from quarry.functions.geo import haversine_km
from quarry.operators import geo, league, text, toc
from quarry.operators.sales import typed_sales
from quarry.sources.tables import SALES_SCHEMA, read_sales_csv
from quarry.sources.text_files import read_numbered_lines


def test_carriage_return_is_no_blank_field(spark):
    rows = [("f", i, v) for i, v in enumerate(["1;\r;3;", "\r;Name;3;", "2;  ;3;", " ;Name;3;"], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string").withColumn("line_id", F.col("line_no"))
    assert [r.line_no for r in toc.ingest(lines).orderBy("line_no").collect()] == [1, 2]


def test_sales_export_keeps_quotes_empty_text_and_null(spark, tmp_path):
    names = ['The "Best", Game', "", None, "trailing ", 'a,"b"']
    rows = [(i, n, "PC", "2005\n" if i == 4 else "2005", "g", n, 1.0, None, 0.0, 0.5, 1.5) for i, n in enumerate(names)]
    table = spark.createDataFrame(rows, SALES_SCHEMA)
    years = {r.Rank: r.Year for r in typed_sales(table).collect()}
    assert years == {0: 2005, 1: 2005, 2: 2005, 3: 2005, 4: None}
    out = f"{tmp_path}/sales"
    table.where("Rank < 4").write.csv(
        out, header=True, escape='"', nullValue="\\N", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    assert sorted(map(tuple, read_sales_csv(spark, out).collect())) == sorted(rows[:4])


def test_file_names_come_back_as_they_are(spark, tmp_path):
    names = ["My Book.txt", "a+b.txt", "50%25.txt", "é.txt"]
    for name in names:
        with open(os.path.join(tmp_path, name), "w", encoding="utf-8") as file:
            file.write("x\n")
    found = read_numbered_lines(spark, str(tmp_path), root=str(tmp_path)).collect()
    assert sorted(r.file_name for r in found) == sorted(names)


def test_nan_coordinate_gives_nan(spark):
    row = spark.range(1).select(haversine_km(*[F.lit(x) for x in (float("nan"), 23.0, 61.0, 24.0)]).alias("km")).first()
    assert math.isnan(row.km)


def test_small_postal_codes_are_counted_exactly(spark):
    rows = spark.range(45_000).selectExpr("string(id) building_id", "string(id div 15) postal_code")
    counts = geo.approx_distinct_buildings(rows)
    assert counts.where("abs(n_buildings - 15) > 0.75").count() == 0 and counts.count() == 3000


def test_lines_of_other_folders_have_no_language(spark):
    lines = spark.createDataFrame(
        [(1, "en", 1, "a day"), (2, "sv", 1, "en dag")], "line_id long, folder string, article_id long, text string"
    )
    assert {r.line_id: r.language for r in text.text_scan(lines).collect()} == {1: "English", 2: None}
    assert {r.line_id for r in text.tokens(lines).collect()} == {1}


def test_article_keywords(spark):
    rows = [(1, "en", 1, "river river the bank"), (2, "en", 1, "The bank"), (3, "en", 2, "the stone"), (4, "en", 3, "...")]
    lines = spark.createDataFrame(rows, "line_id long, folder string, article_id long, text string")
    found = text.article_keywords(lines, k=2).orderBy("article_id", "rank").collect()
    log2 = round(2 * math.log(2), 6)
    assert [tuple(r) for r in found] == [
        ("English", 1, 1, "bank", 2, log2),
        ("English", 1, 2, "river", 2, log2),
        ("English", 2, 1, "stone", 1, round(math.log(2), 6)),
        ("English", 2, 2, "the", 1, 0.0),
    ]


def test_team_shot_report(spark):
    events = [(1, "HOME", "GOAL"), (1, "HOME", "GOAL"), (2, "HOME", "MISS"), (3, "AWAY", "SHOT"), (4, "HOME", "SHOT"), (5, "?", "GOAL")]
    shots = spark.createDataFrame(
        [(i, 2020, 0, t, "AAA", "BBB", e) for i, t, e in events],
        "shotID long, season int, isPlayOffGame int, team string, homeTeamCode string, awayTeamCode string, event string",
    )
    found = {r.teamCode: tuple(r)[3:] for r in league.team_shot_report(shots).collect()}
    assert found == {"AAA": (3, 2, 1, 1, 0, 50.0, 100.0), "BBB": (1, 1, 0, 2, 1, 0.0, 50.0)}
