"""Strength of teams from all their results, and runs of unanswered goals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.league import team_sides


def meetings(games_df: DataFrame) -> DataFrame:
    """One row per season, team and opponent: games, and wins with level games as halves. Games of a team against itself are ignored."""
    sides = games_df.where("homeTeamCode != awayTeamCode").select(
        "season",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col(f"{own}TeamCode").alias("teamCode"),
                        F.col(f"{other}TeamCode").alias("opponent"),
                        ((1 + F.signum(F.col(f"{own}TeamGoals") - F.col(f"{other}TeamGoals"))) / 2).alias("win"),
                    )
                    for own, other in (("home", "away"), ("away", "home"))
                ]
            )
        ),
    )
    return sides.groupBy("season", "teamCode", "opponent").agg(F.count("*").alias("games"), F.sum("win").alias("wins"))


def fit_strengths(
    team: np.ndarray, opponent: np.ndarray, games: np.ndarray, wins: np.ndarray, tolerance: float = 1e-10, most_steps: int = 1_000_000
) -> np.ndarray:
    """Strengths s of teams 0, 1, ... that make results likeliest if team i beats team j with chance s_i / (s_i + s_j).

    Each team also has one level game against a team of strength 1, which keeps strengths finite. Every step divides a team's
    wins by its games, each weighed by the sum of both strengths, until expected and real wins agree to ``tolerance``.
    """
    n = int(team.max()) + 1
    won = np.bincount(team, wins, n) + 0.5
    strength = np.ones(n)
    for _ in range(most_steps):
        weight = np.bincount(team, games / (strength[team] + strength[opponent]), n) + 1 / (strength + 1)
        if np.abs(won - strength * weight).max() < tolerance * won.max():
            return strength
        strength = won / weight
    raise RuntimeError(f"strengths did not settle in {most_steps} steps")


def team_strengths(games_df: DataFrame) -> DataFrame:
    """One row per season and team: games, wins (halves included) and strength (see ``fit_strengths``).

    Games are counted for each pair of teams first. A season is fitted in one task, which
    reads a row for each pair of teams that met, however many games they played.
    """

    def fit(season: pd.DataFrame) -> pd.DataFrame:
        codes, places = np.unique(season[["teamCode", "opponent"]].to_numpy(str), return_inverse=True)
        team, opponent = places.reshape(-1, 2).T
        games, wins = season["games"].to_numpy(float), season["wins"].to_numpy(float)
        strength = fit_strengths(team, opponent, games, wins)
        return pd.DataFrame(
            {
                "season": season["season"].iloc[0],
                "teamCode": codes,
                "games": np.bincount(team, games).astype(int),
                "wins": np.bincount(team, wins),
                "strength": strength,
            }
        )

    schema = "season int, teamCode string, games bigint, wins double, strength double"
    return meetings(games_df).groupBy("season").applyInPandas(fit, schema)


def scoring_runs(shots: DataFrame, games_df: DataFrame) -> DataFrame:
    """Each side's longest run of goals in every game without one of the other side, with the times of its first and last goal.

    Goals are ordered by time, then shotID, so late corrections take their place. Copies of a shot count once; of
    equally long runs the earliest counts. A side without goals has a run of 0 and no times.
    """
    goals = shots.where((F.col("event") == "GOAL") & F.col("team").isin("HOME", "AWAY"))
    goals = goals.dropDuplicates(["season", "game_id", "shotID"])
    in_order = Window.partitionBy("season", "game_id").orderBy("time", "shotID")
    starts = F.when(F.col("team") == F.lag("team").over(in_order), 0).otherwise(1)
    runs = (
        goals.withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy("season", "game_id", F.lower("team").alias("venue"), "run")
        .agg(F.count("*").alias("goals"), F.min("time").alias("first"), F.max("time").alias("last"))
    )
    longest = runs.groupBy("season", "game_id", "venue").agg(F.max(F.struct("goals", -F.col("run"), "first", "last")).alias("best"))
    sides = team_sides(games_df).select("season", "game_id", "venue", "teamCode")
    return sides.join(longest, ["season", "game_id", "venue"], "left").select(
        "season",
        "game_id",
        "venue",
        "teamCode",
        F.coalesce("best.goals", F.lit(0)).cast("long").alias("longest_run"),
        F.col("best.first").alias("run_start"),
        F.col("best.last").alias("run_end"),
    )
