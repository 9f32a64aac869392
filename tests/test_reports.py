"""Report jobs write their tables; a rerun replaces them instead of appending."""

from __future__ import annotations

import os

import pytest

from quarry.plans import hierarchy, league, reports, text
from quarry.operators import hierarchy_sql, league_sql, sales_sql

from .conftest import duck_rows, rows_of


@pytest.mark.parametrize(
    "job, expected",
    [
        (reports.shots_to_games_load, league.games),
        (reports.regular_season_report, league.regular_standings),
        (reports.playoff_report, league.playoff_best),
        (reports.article_word_statistics, text.word_counts),
    ],
)
def test_rerun_replaces_output(spark, sf001, tmp_path, job, expected):
    out = str(tmp_path / "out")
    first = rows_of(job(spark, sf001, out_dir=out))
    second = rows_of(job(spark, sf001, out_dir=out))
    assert first == second == rows_of(expected(spark, sf001))


def test_games_written_by_season(spark, sf001, tmp_path):
    out = str(tmp_path / "games")
    reports.shots_to_games_load(spark, sf001, out_dir=out)
    folders = sorted(os.listdir(os.path.join(out, "games")))
    seasons = sorted(f"season={r.season}" for r in league.games(spark, sf001).select("season").distinct().collect())
    assert [f for f in folders if f.startswith("season=")] == seasons


def test_summary_tables_of_word_statistics(spark, sf001, tmp_path):
    out = str(tmp_path / "words")
    reports.article_word_statistics(spark, sf001, out_dir=out)
    top = spark.read.parquet(f"{out}/top_english_words")
    assert rows_of(top) == rows_of(text.top_words(spark, sf001))
    avg = spark.read.parquet(f"{out}/average_word_length")
    assert rows_of(avg) == rows_of(text.avg_word_length(spark, sf001))


def test_eu_report_and_toc_load_match_sql(spark, sf001, tmp_path):
    got = rows_of(reports.eu_publisher_report(spark, sf001, out_dir=str(tmp_path / "eu")))
    assert got == duck_rows(sf001, sales_sql.EU_PUBLISHER_REPORT_SQL)
    out = str(tmp_path / "toc")
    chapters = reports.toc_load(spark, sf001, out_dir=out)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rows_of(rejects) == rows_of(hierarchy.tree_rejects(spark, sf001))
    assert chapters.count() == chapters.select("file_name", "id").distinct().count()


def test_anchor_cluster_report(spark, sf001, tmp_path):
    row = reports.anchor_cluster_report(spark, sf001, out_dir=str(tmp_path / "geo")).first()
    assert row.radius_km <= 3.0 and row.k == max(2, 8 - row.rounds)
    assert 0 <= row.matching <= row.total and row.percent == round(100 * row.matching / row.total, 2)


def test_games_sql_for_loaded_table(spark, sf001, tmp_path):
    got = rows_of(reports.shots_to_games_load(spark, sf001, out_dir=str(tmp_path / "g")))
    assert got == duck_rows(sf001, league_sql.GAMES_SQL)


def test_outline_of_every_file(spark, sf001, tmp_path):
    out = str(tmp_path / "outline")
    got = rows_of(reports.toc_outline(spark, sf001, out_dir=out))
    assert got == duck_rows(sf001, hierarchy_sql.TOC_OUTLINE_SQL)
    looping = spark.read.parquet(f"{out}/looping_chapters").count()
    assert len(got) + looping == spark.read.parquet(f"{out}/chapters").count()
