"""Hockey league operators: shot log -> games -> points -> standings.

The shot log has one row per attempt and repeats some rows verbatim, so every
step is written to be idempotent under repeated rows (max, max_by, distinct
counts) instead of counting rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGULATION_SECONDS = 3600

GAME_COLUMNS = [
    "season",
    "game_id",
    "homeTeamCode",
    "awayTeamCode",
    "isPlayOffGame",
    "homeTeamGoals",
    "awayTeamGoals",
    "lastGoalTime",
]

STANDINGS_COLUMNS = [
    "season",
    "teamCode",
    "games",
    "wins",
    "losses",
    "goalsScored",
    "goalsConceded",
    "points",
]

RECORD_COLUMNS = ["season", "teamCode", "games", "wins", "losses"]


def games(shots: DataFrame) -> DataFrame:
    """One row per ``(season, game_id)``.

    The last shot is the one with the greatest ``shotID`` (not the latest
    time); its scores are the score before the shot, so a final goal adds one
    to the shooting side. ``lastGoalTime`` is 0 for a goalless 0-0 ending,
    otherwise the greatest goal time (NULL when the game has no goal rows).
    A single hash-partitioned aggregation does the work, with map-side
    partial aggregation, so the shot log is shuffled once.
    """
    is_goal = F.col("event") == "GOAL"
    per_game = shots.groupBy("season", "game_id").agg(
        F.max_by(
            F.struct(
                "homeTeamCode",
                "awayTeamCode",
                "isPlayOffGame",
                "homeTeamGoals",
                "awayTeamGoals",
                "event",
                "team",
            ),
            "shotID",
        ).alias("last"),
        F.max(F.when(is_goal, F.col("time"))).alias("maxGoalTime"),
    )
    last = F.col("last")
    last_goal = last["event"] == "GOAL"
    return per_game.select(
        "season",
        "game_id",
        last["homeTeamCode"].alias("homeTeamCode"),
        last["awayTeamCode"].alias("awayTeamCode"),
        last["isPlayOffGame"].alias("isPlayOffGame"),
        (
            last["homeTeamGoals"]
            + F.when(last_goal & (last["team"] == "HOME"), 1).otherwise(0)
        ).alias("homeTeamGoals"),
        (
            last["awayTeamGoals"]
            + F.when(last_goal & (last["team"] == "AWAY"), 1).otherwise(0)
        ).alias("awayTeamGoals"),
        F.when(
            ~last_goal & (last["homeTeamGoals"] == 0) & (last["awayTeamGoals"] == 0),
            F.lit(0),
        )
        .otherwise(F.col("maxGoalTime"))
        .cast("int")
        .alias("lastGoalTime"),
    )


def team_sides(games_df: DataFrame) -> DataFrame:
    """Two rows per game, one per side: teamCode, venue, goalsScored, goalsConceded."""
    sides = F.array(
        F.struct(
            F.col("homeTeamCode").alias("teamCode"),
            F.lit("home").alias("venue"),
            F.col("homeTeamGoals").alias("goalsScored"),
            F.col("awayTeamGoals").alias("goalsConceded"),
        ),
        F.struct(
            F.col("awayTeamCode").alias("teamCode"),
            F.lit("away").alias("venue"),
            F.col("awayTeamGoals").alias("goalsScored"),
            F.col("homeTeamGoals").alias("goalsConceded"),
        ),
    )
    return games_df.select(
        "season", "game_id", "isPlayOffGame", "lastGoalTime", F.inline(sides)
    )


def points_expr(
    scored: Column,
    conceded: Column,
    last_goal_time: Column,
    regulation: int = REGULATION_SECONDS,
    as_coded: bool = False,
) -> Column:
    """Points for one side of a game.

    A win in regulation gives 3, in overtime 2; an overtime loss gives 1; a
    level game gives 1. A last goal at exactly ``regulation`` is overtime.
    ``as_coded=True`` reproduces the original rule, under which a level game
    decided at or after regulation, or a game without a known goal time,
    gives 0 to both sides.
    """
    overtime = last_goal_time >= regulation
    if as_coded:
        regular = last_goal_time < regulation
        return (
            F.when((scored > conceded) & regular, 3)
            .when((scored > conceded) & overtime, 2)
            .when((scored == conceded) & regular, 1)
            .when((scored < conceded) & overtime, 1)
            .otherwise(0)
        )
    ot = F.coalesce(overtime, F.lit(False))
    return (
        F.when(scored > conceded, F.when(ot, 2).otherwise(3))
        .when(scored == conceded, 1)
        .otherwise(F.when(ot, 1).otherwise(0))
    )


def game_points(
    games_df: DataFrame, regulation: int = REGULATION_SECONDS, as_coded: bool = False
) -> DataFrame:
    """Points each side earns in every regular-season game."""
    sides = team_sides(games_df.where(F.col("isPlayOffGame") == 0))
    return sides.select(
        "season",
        "game_id",
        "teamCode",
        "venue",
        "goalsScored",
        "goalsConceded",
        points_expr(
            F.col("goalsScored"),
            F.col("goalsConceded"),
            F.col("lastGoalTime"),
            regulation,
            as_coded,
        )
        .cast("int")
        .alias("points"),
    )


def _totals() -> list[Column]:
    won = F.col("points") >= 2
    return [
        F.count_if(won).alias("wins"),
        F.count_if(~won).alias("losses"),
        F.sum("goalsScored").cast("long").alias("goalsScored"),
        F.sum("goalsConceded").cast("long").alias("goalsConceded"),
        F.sum("points").cast("long").alias("points"),
    ]


def venue_splits(points_df: DataFrame) -> DataFrame:
    """Home and away totals per team and season."""
    return points_df.groupBy("season", "teamCode", "venue").agg(*_totals())


def regular_standings(points_df: DataFrame) -> DataFrame:
    """Standings per team and season over both venues; a level game is a loss."""
    return (
        points_df.groupBy("season", "teamCode")
        .agg(F.count(F.lit(1)).alias("games"), *_totals())
        .select(*STANDINGS_COLUMNS)
    )


def regular_worst(standings: DataFrame) -> DataFrame:
    """Teams with the fewest points in each season; ties kept.

    The per-season window holds one row per team of that season, so its
    partitions stay small however many games were played.
    """
    w = Window.partitionBy("season").orderBy(F.col("points").asc())
    return (
        standings.where(F.col("points").isNotNull())
        .withColumn("_r", F.rank().over(w))
        .where(F.col("_r") == 1)
        .drop("_r")
    )


def worst_in_season(standings: DataFrame, season: int = 2022) -> DataFrame:
    """The single team with the fewest points of ``season``; ties by team code."""
    return (
        standings.where((F.col("season") == season) & F.col("points").isNotNull())
        .orderBy(F.col("points").asc(), F.col("teamCode").asc())
        .limit(1)
    )


def standings_ranked(standings: DataFrame) -> DataFrame:
    """League table with each team's place by points (1, 2, 2, 4 on ties)."""
    w = Window.partitionBy("season").orderBy(F.col("points").desc())
    return standings.select(
        "season",
        "teamCode",
        F.rank().over(w).cast("int").alias("place"),
        *STANDINGS_COLUMNS[2:],
    )


def playoff_records(games_df: DataFrame) -> DataFrame:
    """Playoff wins and losses per team and season; level games are not counted."""
    sides = team_sides(games_df.where(F.col("isPlayOffGame") == 1))
    wins = F.count_if(F.col("goalsScored") > F.col("goalsConceded"))
    losses = F.count_if(F.col("goalsScored") < F.col("goalsConceded"))
    return (
        sides.groupBy("season", "teamCode")
        .agg(wins.alias("wins"), losses.alias("losses"))
        .select(
            "season",
            "teamCode",
            (F.col("wins") + F.col("losses")).alias("games"),
            "wins",
            "losses",
        )
    )


def playoff_best(records: DataFrame, as_coded: bool = False) -> DataFrame:
    """Teams with the most playoff wins in each season; ties kept.

    ``as_coded=True`` matches wins against the maximum of *any* season, as
    the original selection did; each qualifying record appears once.
    """
    if as_coded:
        maxima = records.groupBy("season").agg(F.max("wins").alias("wins"))
        return records.join(maxima.select("wins").distinct(), "wins", "left_semi").select(
            *RECORD_COLUMNS
        )
    w = Window.partitionBy("season").orderBy(F.col("wins").desc())
    return (
        records.withColumn("_r", F.rank().over(w))
        .where(F.col("_r") == 1)
        .select(*RECORD_COLUMNS)
    )


def best_in_season(records: DataFrame, season: int = 2022) -> DataFrame:
    """The single team with the most playoff wins of ``season``; ties by team code."""
    return (
        records.where(F.col("season") == season)
        .orderBy(F.col("wins").desc(), F.col("teamCode").asc())
        .limit(1)
        .select(*RECORD_COLUMNS)
    )


def team_season_summary(games_df: DataFrame, regulation: int = REGULATION_SECONDS) -> DataFrame:
    """One row per team and season seen in any game, regular and playoff side by side.

    Both records come from one aggregate over the side rows of all games, so
    games are reduced and shuffled once; measures a team lacks are 0.
    """
    sides = team_sides(games_df)
    regular = F.col("isPlayOffGame") == 0
    playoff = F.col("isPlayOffGame") == 1
    pts = points_expr(F.col("goalsScored"), F.col("goalsConceded"), F.col("lastGoalTime"), regulation)
    agg = sides.groupBy("season", "teamCode").agg(
        F.count_if(regular).alias("regular_games"),
        F.count_if(regular & (pts >= 2)).alias("regular_wins"),
        F.coalesce(F.sum(F.when(regular, pts)), F.lit(0)).cast("long").alias("regular_points"),
        F.count_if(playoff & (F.col("goalsScored") > F.col("goalsConceded"))).alias("playoff_wins"),
        F.count_if(playoff & (F.col("goalsScored") < F.col("goalsConceded"))).alias("playoff_losses"),
    )
    return agg.select(
        "season",
        "teamCode",
        "regular_games",
        "regular_wins",
        "regular_points",
        (F.col("playoff_wins") + F.col("playoff_losses")).alias("playoff_games"),
        "playoff_wins",
        "playoff_losses",
    )


def game_goal_audit(shots: DataFrame, games_df: DataFrame) -> DataFrame:
    """Compare each game's final score with its recorded goal rows.

    Goal rows are deduplicated on ``shotID`` before counting, so repeated
    deliveries count once. Only goal rows are shuffled for the counts.
    """
    goals = (
        shots.where(F.col("event") == "GOAL")
        .select("season", "game_id", "shotID", "team")
        .distinct()
        .groupBy("season", "game_id")
        .agg(
            F.count_if(F.col("team") == "HOME").alias("home_goal_rows"),
            F.count_if(F.col("team") == "AWAY").alias("away_goal_rows"),
        )
    )
    out = games_df.select("season", "game_id", "homeTeamGoals", "awayTeamGoals").join(
        goals, ["season", "game_id"], "left"
    )
    home = F.coalesce(F.col("home_goal_rows"), F.lit(0)).cast("long")
    away = F.coalesce(F.col("away_goal_rows"), F.lit(0)).cast("long")
    return out.select(
        "season",
        "game_id",
        home.alias("home_goal_rows"),
        away.alias("away_goal_rows"),
        "homeTeamGoals",
        "awayTeamGoals",
        ((home == F.col("homeTeamGoals")) & (away == F.col("awayTeamGoals"))).alias(
            "consistent"
        ),
    )


def last_goal_time_quantiles(
    games_df: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``lastGoalTime`` per season (bounded-memory sketch).

    ``percentile_approx`` keeps a mergeable summary per group; its rank error
    is about ``1 / accuracy`` of the group size.
    """
    known = games_df.where(F.col("lastGoalTime").isNotNull())
    q = F.percentile_approx("lastGoalTime", list(quantiles), accuracy)
    agg = known.groupBy("season").agg(F.count(F.lit(1)).alias("n_games"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select(
        "season",
        "n_games",
        *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)],
    )


def team_shot_report(shots: DataFrame) -> DataFrame:
    """Shooting and goalkeeping per season, playoff flag and team: one row for each team that took or faced a shot.

    Repeated deliveries of a shot count once. Percentages are NULL where nothing was shot on goal.
    """
    once = shots.select(
        "shotID", "season", "isPlayOffGame", "team", "homeTeamCode", "awayTeamCode", "event"
    ).dropDuplicates(["shotID"])
    home = F.col("team") == "HOME"
    on_goal, goal = F.col("event").isin("SHOT", "GOAL"), F.col("event") == "GOAL"
    sides = once.where(F.col("team").isin("HOME", "AWAY")).select(
        "season",
        "isPlayOffGame",
        F.coalesce(on_goal, F.lit(False)).alias("on"),
        F.coalesce(goal, F.lit(False)).alias("goal"),
        F.inline(
            F.array(
                F.struct(F.when(home, F.col("homeTeamCode")).otherwise(F.col("awayTeamCode")).alias("teamCode"), F.lit(True).alias("took")),
                F.struct(F.when(home, F.col("awayTeamCode")).otherwise(F.col("homeTeamCode")).alias("teamCode"), F.lit(False).alias("took")),
            )
        ),
    )
    took = F.col("took")
    totals = sides.groupBy("season", "isPlayOffGame", "teamCode").agg(
        F.count_if(took).alias("attempts"),
        F.count_if(took & F.col("on")).alias("on_goal"),
        F.count_if(took & F.col("goal")).alias("goals"),
        F.count_if(~took & F.col("on")).alias("on_goal_against"),
        F.count_if(~took & F.col("goal")).alias("goals_against"),
    )
    saved = F.col("on_goal_against") - F.col("goals_against")
    return totals.select(
        "*",
        F.try_divide(F.lit(100.0) * F.col("goals"), F.col("on_goal")).alias("shooting_percent"),
        F.try_divide(F.lit(100.0) * saved, F.col("on_goal_against")).alias("save_percent"),
    )
