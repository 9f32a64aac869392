"""The chance that a shot attempt becomes a goal, by models that have not seen the attempt's season."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

SITUATION = ["team", "period", "location", "shotType", "playoff", "lead"]


def _situation() -> dict[str, Column]:
    """What is known when an attempt is made, as words; NULL is a word of its own."""
    own_lead = F.when(F.col("team") == "HOME", 1).otherwise(-1) * (F.col("homeTeamGoals") - F.col("awayTeamGoals"))
    known = {
        "team": F.col("team"),
        "period": F.least("period", F.lit(5)),
        "location": F.col("location"),
        "shotType": F.col("shotType"),
        "playoff": F.col("isPlayOffGame"),
        "lead": F.greatest(F.least(own_lead, F.lit(3)), F.lit(-3)),
    }
    return {name: F.coalesce(value.cast("string"), F.lit("unknown")) for name, value in known.items()}


def _model(counts: DataFrame) -> Pipeline:
    """Logistic regression on counted situations: a row for goals and one for other attempts, weighed by their number."""
    rows = counts.select(
        *SITUATION,
        F.inline(
            F.array(
                F.struct(F.lit(1.0).alias("label"), F.col("goals").cast("double").alias("weight")),
                F.struct(F.lit(0.0).alias("label"), (F.col("attempts") - F.col("goals")).cast("double").alias("weight")),
            )
        ),
    ).where("weight > 0")
    indexed, hot = [f"{c}_index" for c in SITUATION], [f"{c}_hot" for c in SITUATION]
    steps = [
        StringIndexer(inputCols=SITUATION, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=hot),
        VectorAssembler(inputCols=hot, outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-6, maxIter=60),
    ]
    return Pipeline(stages=steps).fit(rows)


def goal_chances(shots: DataFrame, folds: int = 3) -> DataFrame:
    """One row per shotID: season, is_goal and goal_chance, strictly between 0 and 1.

    Seasons are dealt to ``folds`` groups in turn, and each group's chances come from a model fitted to the others. With
    a single season, the model has seen it. Without any goal, or with nothing but goals, to learn from, all chances are alike.
    Attempts are counted by situation first, so that models are fitted to a few thousand rows at any size of the log.
    """
    wanted = {"is_goal": F.coalesce(F.col("event") == "GOAL", F.lit(False)), **_situation()}
    attempts = shots.dropDuplicates(["shotID"]).select("shotID", "season", *[v.alias(k) for k, v in wanted.items()])
    counts = checkpointed(
        attempts.groupBy("season", *SITUATION).agg(F.count("*").alias("attempts"), F.count_if("is_goal").alias("goals"))
    )
    seasons = sorted((r.season for r in counts.select("season").distinct().collect()), key=lambda s: (s is None, s or 0))
    folds = min(folds, len(seasons))
    parts = []
    for fold in range(folds):
        own = reduce(lambda a, b: a | b, [F.col("season").eqNullSafe(s) for s in seasons[fold::folds]])
        others = counts.where(~own) if folds > 1 else counts
        total = others.agg(F.sum("attempts").alias("attempts"), F.sum("goals").alias("goals")).first()
        rows = counts.where(own).select("season", *SITUATION)
        if 0 < total.goals < total.attempts:
            scored = _model(others).transform(rows)
            parts.append(scored.select("season", *SITUATION, vector_to_array("probability")[1].alias("goal_chance")))
        else:
            share = (total.goals + 0.5) / (total.attempts + 1)
            parts.append(rows.withColumn("goal_chance", F.lit(share)))
    if not parts:
        return attempts.select("shotID", "season", "is_goal", F.lit(0.5).alias("goal_chance"))
    chances = checkpointed(reduce(DataFrame.unionByName, parts)).withColumnRenamed("season", "_season")
    on = [attempts[c] == chances[c] for c in SITUATION] + [attempts["season"].eqNullSafe(chances["_season"])]
    return attempts.join(chances, on).select("shotID", "season", "is_goal", F.greatest(F.least("goal_chance", F.lit(1 - 1e-9)), F.lit(1e-9)).alias("goal_chance"))


def log_losses(chances: DataFrame) -> DataFrame:
    """One row: mean log loss of the chances, and that of giving every attempt the overall share of goals."""
    loss = -F.log(F.when(F.col("is_goal"), F.col("goal_chance")).otherwise(1 - F.col("goal_chance")))
    p = F.avg(F.col("is_goal").cast("double"))
    overall = F.when(p.isin(0.0, 1.0), 0.0).otherwise(-(p * F.log(p) + (1 - p) * F.log(1 - p)))
    return chances.agg(F.count("*").alias("attempts"), F.avg(loss).alias("log_loss"), overall.alias("overall_share_log_loss"))


def calibration(chances: DataFrame, width: float = 0.02) -> DataFrame:
    """Mean chance and share of goals by level of chance, in levels of ``width``."""
    return chances.groupBy((F.floor(F.col("goal_chance") / width) * width).alias("level")).agg(
        F.count("*").alias("attempts"),
        F.avg("goal_chance").alias("mean_chance"),
        F.avg(F.col("is_goal").cast("double")).alias("goal_share"),
    )
