"""Team strengths, scoring runs and goal chances."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import goal_chance, league_sql, ratings
from quarry.plans import league as plans
from quarry.plans import reports
from quarry.sources.tables import SHOTS_SCHEMA

from .conftest import duck_rows, rows_of


def test_strengths_satisfy_the_win_equation(spark, sf001):
    games = plans.games(spark, sf001).toPandas()
    found = {(r.season, r.teamCode): r for r in plans.team_strength_report(spark, sf001).collect()}
    expected, games_of, wins = ({key: 0.0 for key in found} for _ in range(3))
    for g in games.itertuples():
        if g.homeTeamCode == g.awayTeamCode:
            continue
        home, away = (g.season, g.homeTeamCode), (g.season, g.awayTeamCode)
        chance = found[home].strength / (found[home].strength + found[away].strength)
        result = 0.5 + 0.5 * np.sign(g.homeTeamGoals - g.awayTeamGoals)
        for key, p, win in ((home, chance, result), (away, 1 - chance, 1 - result)):
            expected[key] += p
            games_of[key] += 1
            wins[key] += win
    for key, r in found.items():
        assert (r.games, r.wins) == (games_of[key], wins[key])
        assert r.wins + 0.5 == pytest.approx(r.strength / (r.strength + 1) + expected[key], abs=1e-6)


def test_teams_that_won_or_lost_everything_stay_finite():
    team, opponent = np.array([0, 1, 0, 2]), np.array([1, 0, 2, 0])
    strength = ratings.fit_strengths(team, opponent, np.array([400.0, 400, 9, 9]), np.array([400.0, 0, 9, 0]))
    assert np.isfinite(strength).all() and strength[0] > 1 > strength[2] > strength[1] > 0


def test_scoring_runs(spark, sf001):
    assert rows_of(plans.scoring_runs(spark, sf001)) == duck_rows(sf001, league_sql.SCORING_RUNS_SQL)


def test_goal_chances_of_unseen_seasons(spark, sf001, tmp_path):
    chances = reports.shot_goal_chance(spark, sf001, str(tmp_path))
    shots = spark.read.parquet(f"{sf001}/shots.parquet")
    assert chances.count() == shots.select("shotID").distinct().count()
    assert chances.where("goal_chance is null or goal_chance <= 0 or goal_chance >= 1").count() == 0
    losses = spark.read.parquet(f"{tmp_path}/log_losses").first()
    assert losses.log_loss < 1.01 * losses.overall_share_log_loss
    levels = spark.read.parquet(f"{tmp_path}/calibration").collect()
    assert sum(r.attempts for r in levels) == losses.attempts
    assert all(abs(r.mean_chance - r.goal_share) < 0.03 for r in levels if r.attempts > 3000)


def test_goal_chances_of_few_shots(spark, sf001):
    shots = spark.read.schema(SHOTS_SCHEMA).parquet(f"{sf001}/shots.parquet")
    one = shots.where("season = 2015").limit(300)
    assert goal_chance.goal_chances(one).where("goal_chance between 0 and 1").count() == one.select("shotID").distinct().count()
    assert goal_chance.goal_chances(one.withColumn("event", F.lit("MISS"))).select("goal_chance").distinct().count() == 1
    assert goal_chance.goal_chances(one.limit(0)).count() == 0
