"""League jobs over the shot log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import league, ratings
from quarry.sources.tables import read_typed


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.games(read_typed(spark, data_dir, "shots"))


def _standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.regular_standings(league.game_points(_games(spark, data_dir)))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.playoff_records(_games(spark, data_dir))


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return _games(spark, data_dir)


def game_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.game_points(_games(spark, data_dir))


def game_points_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.game_points(_games(spark, data_dir), as_coded=True)


def venue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.venue_splits(league.game_points(_games(spark, data_dir)))


def regular_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _standings(spark, data_dir)


def regular_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.regular_worst(_standings(spark, data_dir))


def regular_worst_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.worst_in_season(_standings(spark, data_dir), season=2022)


def standings_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.standings_ranked(_standings(spark, data_dir))


def playoff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir)


def playoff_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.playoff_best(_records(spark, data_dir))


def playoff_best_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.playoff_best(_records(spark, data_dir), as_coded=True)


def playoff_best_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.best_in_season(_records(spark, data_dir), season=2022)


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.team_season_summary(_games(spark, data_dir))


def game_goal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    shots = read_typed(spark, data_dir, "shots")
    return league.game_goal_audit(shots, league.games(shots))


def approx_last_goal_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.last_goal_time_quantiles(_games(spark, data_dir))


def team_shot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.team_shot_report(read_typed(spark, data_dir, "shots"))


def team_strength_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's strength in each season, from all its results and whom it played."""
    return ratings.team_strengths(_games(spark, data_dir))


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of unanswered goals of each side in every game."""
    return ratings.scoring_runs(read_typed(spark, data_dir, "shots"), _games(spark, data_dir))
