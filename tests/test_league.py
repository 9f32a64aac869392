"""League operators: worked examples with odd rows, rules, properties and SQL checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import league, league_sql
from quarry.plans import league as plans
from quarry.sources.tables import SHOTS_SCHEMA

from .conftest import duck_rows, rows_of


def shot(shot_id, game, event, team, time, hg, ag, season=2022, playoff=0, home="AAA", away="BBB"):
    return (
        shot_id, home, away, season, playoff, game, time, 1, team, "HOMEZONE", event,
        hg, ag, 0, "WRIST",
    )


@pytest.fixture(scope="module")
def shots(spark):
    rows = [
        # game 1: home wins 2-1 in regulation; one row delivered twice
        shot(1, 1, "GOAL", "HOME", 100, 0, 0),
        shot(2, 1, "GOAL", "AWAY", 200, 1, 0),
        shot(2, 1, "GOAL", "AWAY", 200, 1, 0),
        shot(3, 1, "SHOT", "HOME", 300, 1, 1),
        shot(4, 1, "GOAL", "HOME", 3000, 1, 1),
        # game 2: goalless; the last shot is a miss at 0-0
        shot(10, 2, "SHOT", "HOME", 100, 0, 0),
        shot(11, 2, "MISS", "AWAY", 3500, 0, 0),
        # game 3: away wins in overtime; a late correction with higher shotID but earlier time
        shot(20, 3, "GOAL", "HOME", 500, 0, 0),
        shot(21, 3, "GOAL", "AWAY", 3650, 1, 0),
        shot(99, 3, "SHOT", "HOME", 1000, 1, 1),
        shot(22, 3, "GOAL", "AWAY", 3600, 1, 1),
        # game 4: level 1-1 after a goal at exactly 3600 (overtime), no winner rows afterwards
        shot(30, 4, "GOAL", "HOME", 1000, 0, 0),
        shot(31, 4, "GOAL", "AWAY", 3600, 1, 0),
        # game 5: score jumps (missing goal rows): last shot says 2-0 but there are no goal rows
        shot(40, 5, "SHOT", "HOME", 1200, 2, 0),
        # game 6: playoff game, away wins
        shot(50, 6, "GOAL", "AWAY", 400, 0, 0, playoff=1),
        shot(51, 6, "SHOT", "HOME", 500, 0, 1, playoff=1),
    ]
    return spark.createDataFrame(rows, SHOTS_SCHEMA)


def test_games_worked_example(shots):
    got = {(r.game_id): r for r in league.games(shots).collect()}
    assert (got[1].homeTeamGoals, got[1].awayTeamGoals, got[1].lastGoalTime) == (2, 1, 3000)
    assert (got[2].homeTeamGoals, got[2].awayTeamGoals, got[2].lastGoalTime) == (0, 0, 0)
    # shotID 99 is the last shot even though its time is earlier
    assert (got[3].homeTeamGoals, got[3].awayTeamGoals, got[3].lastGoalTime) == (1, 1, 3650)
    assert (got[4].homeTeamGoals, got[4].awayTeamGoals, got[4].lastGoalTime) == (1, 1, 3600)
    assert (got[5].homeTeamGoals, got[5].awayTeamGoals, got[5].lastGoalTime) == (2, 0, None)
    assert got[6].isPlayOffGame == 1 and got[6].awayTeamGoals == 1


def test_points_rules(shots):
    games = league.games(shots)
    pts = {(r.game_id, r.venue): r.points for r in league.game_points(games).collect()}
    coded = {(r.game_id, r.venue): r.points for r in league.game_points(games, as_coded=True).collect()}
    assert pts[(1, "home")] == 3 and pts[(1, "away")] == 0
    assert pts[(2, "home")] == 1 and pts[(2, "away")] == 1
    # level game decided at or after 3600 gives 1 each; the original rule gives 0
    assert pts[(4, "home")] == 1 and coded[(4, "home")] == 0
    # unknown goal time counts as regulation; the original rule gives 0 to both
    assert pts[(5, "home")] == 3 and pts[(5, "away")] == 0
    assert coded[(5, "home")] == 0
    # playoff games are not scored
    assert not any(k[0] == 6 for k in pts)


def test_standings_and_records(shots):
    games = league.games(shots)
    st = {r.teamCode: r for r in league.regular_standings(league.game_points(games)).collect()}
    # games 1-5 are regular: AAA wins 1 and 5; 2, 3 (its late row leaves 1-1) and 4 are level
    a = st["AAA"]
    assert (a.games, a.wins, a.losses, a.points) == (5, 2, 3, 3 + 1 + 1 + 1 + 3)
    rec = {r.teamCode: r for r in league.playoff_records(games).collect()}
    assert (rec["BBB"].wins, rec["BBB"].losses, rec["AAA"].losses) == (1, 0, 1)


def test_goal_audit_counts_distinct_rows(shots):
    audit = {r.game_id: r for r in league.game_goal_audit(shots, league.games(shots)).collect()}
    assert (audit[1].home_goal_rows, audit[1].away_goal_rows, audit[1].consistent) == (2, 1, True)
    assert audit[5].consistent is False


def test_goals_balance_per_season(spark, sf001):
    st = plans.regular_standings(spark, sf001)
    bal = st.groupBy("season").agg(F.sum("goalsScored").alias("s"), F.sum("goalsConceded").alias("c"))
    assert bal.where(F.col("s") != F.col("c")).count() == 0
    rec = plans.playoff_records(spark, sf001)
    assert rec.agg(F.sum("wins")).first()[0] == rec.agg(F.sum("losses")).first()[0]


def test_quantiles_within_rank_error(spark, sf001):
    q = {r.season: r for r in plans.approx_last_goal_time_quantiles(spark, sf001).collect()}
    games = plans.games(spark, sf001).where(F.col("lastGoalTime").isNotNull())
    values = {}
    for r in games.select("season", "lastGoalTime").collect():
        values.setdefault(r.season, []).append(r.lastGoalTime)
    for season, vals in values.items():
        n = len(vals)
        assert q[season].n_games == n
        for p, got in ((0.5, q[season].p50), (0.9, q[season].p90)):
            assert sum(v <= got for v in vals) >= (p - 0.01) * n
            assert sum(v >= got for v in vals) >= (1 - p - 0.01) * n


@pytest.mark.parametrize(
    "name",
    [
        "games", "game_points", "game_points_as_coded", "venue_splits", "regular_standings",
        "regular_worst", "regular_worst_in_season", "standings_ranked", "playoff_records",
        "playoff_best", "playoff_best_as_coded", "playoff_best_in_season",
        "team_season_summary", "game_goal_audit",
    ],
)
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(getattr(plans, name)(spark, sf001))
    assert got == duck_rows(sf001, getattr(league_sql, name.upper() + "_SQL"))
