"""Article search and phrases, compared with reference SQL and on small odd tables."""

from __future__ import annotations

import math

import pytest

from quarry.operators import geo_sql, sales_sql, search, text_sql
from quarry.plans import reports
from quarry.plans import text as plans
from quarry.sources.tables import ARTICLE_LINES_SCHEMA

from .conftest import duck_rows, rows_of


@pytest.fixture(scope="module")
def articles(spark):
    lines = [
        ("en", 1, "The old mill -- the old\tmill"),
        ("en", 1, ""),
        ("en", 2, "a new mill 7 by the river\r"),
        ("en", 3, "..."),  # no word, so no article
        ("en", 4, "the river the river"),
        ("fi", 5, "vanha mylly"),
        ("sv", 6, "the mill"),
    ]
    rows = [(i, folder, f"{article}.txt", article, i, text) for i, (folder, article, text) in enumerate(lines)]
    return spark.createDataFrame(rows, ARTICLE_LINES_SCHEMA)


def test_search_scores(spark, articles):
    requests = spark.createDataFrame([(1, "Mill mill!"), (2, "unheard"), (3, None), (4, ""), (5, "river the")], "item_id long, text string")
    got = {(r.item_id, r.rank): (r.article_id, r.score) for r in search.search(search.postings(articles), requests, 2).collect()}
    # "old\tmill" loses its tab, so article 1 has the words: the old mill the oldmill.
    sizes = {1: 5, 2: 6, 4: 4}
    mean = sum(sizes.values()) / 3
    score = {a: math.log(1 + 1.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * sizes[a] / mean)) for a in (1, 2)}
    assert got[1, 1] == (1, pytest.approx(score[1], abs=1e-6)) and got[1, 2] == (2, pytest.approx(score[2], abs=1e-6))
    assert {key for key in got} == {(1, 1), (1, 2), (5, 1), (5, 2)} and got[5, 1][0] == 4
    assert search.search(search.postings(articles.limit(0)), requests).count() == 0


def test_a_task_adds_up_few_scores_of_whole_articles(spark, articles):
    requests = spark.createDataFrame([(1, "the mill"), (2, "river"), (3, "old new")], "item_id long, text string")
    index = search.postings(articles)
    found = [rows_of(search.search(index, requests, scores_per_task=n, few_words=w)) for n, w in ((500_000, 9), (1, 9), (1, 0))]
    assert found[0] and found[0] == found[1] == found[2]
    plan = search.search(index, requests, scores_per_task=1)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(article_id" in plan and "hashpartitioning(item_id" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(item_id" in line and "article_id" in line]


def test_pairs_skip_dropped_pieces_and_stay_in_their_line(articles):
    got = {(r.language, r.word, r.next_word): r["count"] for r in search.neighbours(articles).collect()}
    assert got["English", "mill", "the"] == 1  # across the dropped "--"
    assert got["English", "mill", "by"] == 1
    assert ("English", "river", "the") in got and ("English", "oldmill", "a") not in got
    assert got["Finnish", "vanha", "mylly"] == 1 and len({k[0] for k in got}) == 2
    assert search.phrases(search.neighbours(articles.limit(0))).count() == 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.article_search, text_sql.ARTICLE_SEARCH_SQL),
        (plans.article_phrases, text_sql.ARTICLE_PHRASES_SQL),
        (reports.sales_market_report, sales_sql.SALES_MARKET_REPORT_SQL),
        (reports.building_register_load, geo_sql.BUILDING_REGISTER_SQL),
    ],
)
def test_whole_tables_match_reference_sql(spark, sf001, job, sql):
    def rounded(rows):
        return sorted((tuple(round(v, 5) if isinstance(v, float) else v for v in row) for row in rows), key=str)

    assert rounded(rows_of(job(spark, sf001))) == rounded(duck_rows(sf001, sql))
