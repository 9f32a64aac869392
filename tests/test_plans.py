"""Physical plan checks: native expressions only, no Cartesian products,
pruned columns and pushed filters at the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans import geo, hierarchy, league, sales, text


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_QUERIES = [
    (league, "games"), (league, "regular_standings"), (league, "team_season_summary"),
    (league, "game_goal_audit"), (league, "playoff_best_as_coded"), (league, "standings_ranked"),
    (sales, "sales_top_publisher_yearly"), (sales, "sales_by_publisher_year"),
    (text, "word_counts"), (text, "top_words"), (text, "avg_word_length"),
    (geo, "geo_distance"), (geo, "geo_radius"), (geo, "geo_share"),
    (hierarchy, "tree_link"), (hierarchy, "tree_lookup"), (hierarchy, "tree_ingest"),
]


@pytest.mark.parametrize("module, name", LAZY_QUERIES)
def test_native_plan_without_pairs(spark, sf001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIR_NODES), name


@pytest.mark.parametrize("name", ["tree_contents", "tree_close", "tree_siblings", "tree_total_length"])
def test_tree_plans_without_pairs(spark, sf001, name):
    plan = plan_of(getattr(hierarchy, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES + PAIR_NODES), name


def test_standings_scan_shots_once_and_prune_columns(spark, sf001):
    plan = plan_of(league.regular_standings(spark, sf001))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(scans) == 1
    for unused in ("location", "shotType", "period", "homeTeamWon"):
        assert unused not in scans[0]


def test_team_summary_reduces_games_once(spark, sf001):
    plan = plan_of(league.team_season_summary(spark, sf001))
    assert sum(line.startswith("ReadSchema") for line in plan.splitlines()) == 1


def test_filters_reach_the_scan(spark, sf001):
    sales_plan = plan_of(sales.sales_by_publisher(spark, sf001))
    assert "LessThanOrEqual(Year,2009)" in sales_plan
    text_plan = plan_of(text.text_tokens(spark, sf001))
    assert "In(folder, [en,fi])" in text_plan


def test_the_sketch_stays_native(spark, sf001):
    plan = plan_of(text.approx_top_words(spark, sf001))
    assert "Pandas" not in plan and "Python" not in plan


@pytest.mark.parametrize("module, name", [(text, "article_keywords"), (league, "regular_worst"), (league, "playoff_best")])
def test_top_k_windows_limit_before_the_shuffle(spark, sf001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
