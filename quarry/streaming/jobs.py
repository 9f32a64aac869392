"""Streaming versions of the games, standings, word-count and session jobs.

Each job runs a stateful streaming aggregation in ``update`` mode: the state
store keeps one row per game (or per word) and every micro-batch emits only
the keys that changed. ``foreachBatch`` merges those into a versioned output
table (see ``versions``), and the query's checkpoint records which input files
were consumed, so a stop and restart resumes without loss or double counting.

Late shot rows with a higher ``shotID`` replace a game's last shot inside the
state (``max_by``), and the standings job subtracts a game's previous
contribution before adding its new one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from quarry.operators import league, sessions, text
from quarry.session import scratch_path
from quarry.sources.tables import SCHEMAS, stream_table
from quarry.streaming.versions import (
    previous,
    read_latest,
    read_partitioned,
    upsert,
    version_path,
    write_partitioned_version,
)

GAMES_SCHEMA = StructType(
    [f for f in SCHEMAS["shots"].fields if f.name in ("season", "game_id")]
    + [
        StructField("homeTeamCode", StringType()),
        StructField("awayTeamCode", StringType()),
    ]
    + [f for f in SCHEMAS["shots"].fields if f.name == "isPlayOffGame"]
    + [
        StructField("homeTeamGoals", SCHEMAS["shots"]["homeTeamGoals"].dataType),
        StructField("awayTeamGoals", SCHEMAS["shots"]["awayTeamGoals"].dataType),
        StructField("lastGoalTime", SCHEMAS["shots"]["time"].dataType),
    ]
)

STANDINGS_SCHEMA = StructType(
    [
        StructField("season", SCHEMAS["shots"]["season"].dataType),
        StructField("teamCode", StringType()),
    ]
    + [
        StructField(c, LongType())
        for c in ("games", "wins", "losses", "goalsScored", "goalsConceded", "points")
    ]
)

WORD_COUNTS_SCHEMA = StructType(
    [
        StructField("language", StringType()),
        StructField("word", StringType()),
        StructField("count", LongType()),
    ]
)

SESSIONS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("session_start", TimestampNTZType()),
        StructField("session_end", TimestampNTZType()),
        StructField("events", LongType()),
    ]
)
#: As stored: ``day`` is the date of ``session_start``.
DATED_SESSIONS_SCHEMA = StructType([*SESSIONS_SCHEMA.fields, StructField("day", DateType())])

GAME_KEY = ["season", "game_id"]
STANDINGS_KEY = ["season", "teamCode"]
WORD_KEY = ["language", "word"]


def _run(query_df: DataFrame, checkpoint: str, handler, available_now: bool = True):
    writer = (
        query_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _stage(batch: DataFrame, folder: str, batch_id: int, schema: StructType) -> DataFrame:
    """Store a micro-batch's changed rows once and read them back.

    Every later step reads the stored copy, so the stateful aggregation runs
    once per batch and a replay sees the same rows.
    """
    path = version_path(folder, batch_id)
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(schema).parquet(path)


def _paths(spark: SparkSession, out_dir: str | None, name: str) -> tuple[str, str]:
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, name)
    return base, f"{base}/_checkpoint"


def games_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep ``<out_dir>/games`` equal to the batch games table as shots stream in.

    Each micro-batch rewrites only the seasons its changed games belong to.
    """
    base, checkpoint = _paths(spark, out_dir, "games_stream")
    table = f"{base}/games"
    shots = stream_table(spark, data_dir, "shots", max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = _stage(batch, f"{base}/changed_games", batch_id, GAMES_SCHEMA)
        write_partitioned_version(changed, table, batch_id, GAMES_SCHEMA, GAME_KEY, "season")

    q = _run(league.games(shots), checkpoint, merge, available_now)
    if not available_now:
        return q
    return read_partitioned(spark, table, GAMES_SCHEMA, "season")


def _signed_contributions(games_df: DataFrame, sign: int) -> DataFrame:
    pts = league.game_points(games_df)
    won = F.col("points") >= 2
    s = F.lit(sign)
    return pts.select(
        "season",
        "teamCode",
        s.cast("long").alias("games"),
        (F.when(won, s).otherwise(0)).cast("long").alias("wins"),
        (F.when(~won, s).otherwise(0)).cast("long").alias("losses"),
        (F.col("goalsScored") * s).cast("long").alias("goalsScored"),
        (F.col("goalsConceded") * s).cast("long").alias("goalsConceded"),
        (F.col("points") * s).cast("long").alias("points"),
    )


def revise_standings(prev_standings: DataFrame, old_games: DataFrame, new_games: DataFrame) -> DataFrame:
    """Standings after replacing ``old_games`` (their previous state) with ``new_games``.

    Old contributions are subtracted and new ones added per team and season;
    a team left with no games disappears.
    """
    measures = ["games", "wins", "losses", "goalsScored", "goalsConceded", "points"]
    delta = (
        _signed_contributions(old_games, -1)
        .unionByName(_signed_contributions(new_games, 1))
        .unionByName(prev_standings.select(*STANDINGS_KEY, *measures))
        .groupBy(*STANDINGS_KEY)
        .agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    )
    return delta.where(F.col("games") > 0)


def regular_standings_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep ``<out_dir>/standings`` equal to the batch regular-season standings."""
    base, checkpoint = _paths(spark, out_dir, "regular_standings_stream")
    games_table, standings_table = f"{base}/games", f"{base}/standings"
    shots = stream_table(spark, data_dir, "shots", max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = _stage(batch, f"{base}/changed_games", batch_id, GAMES_SCHEMA)
        prev_standings = previous(session, standings_table, batch_id, STANDINGS_SCHEMA)
        old = write_partitioned_version(
            changed, games_table, batch_id, GAMES_SCHEMA, GAME_KEY, "season"
        )
        revise_standings(prev_standings, old, changed).write.mode("overwrite").parquet(
            version_path(standings_table, batch_id)
        )

    q = _run(league.games(shots), checkpoint, merge, available_now)
    if not available_now:
        return q
    return read_latest(spark, standings_table, STANDINGS_SCHEMA).select(*league.STANDINGS_COLUMNS)


def word_counts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep ``<out_dir>/word_counts`` equal to the batch word counts as lines stream in."""
    base, checkpoint = _paths(spark, out_dir, "word_counts_stream")
    table = f"{base}/word_counts"
    lines = stream_table(
        spark, data_dir, "article_lines", max_files_per_trigger=max_files_per_trigger
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = _stage(batch, f"{base}/changed_counts", batch_id, WORD_COUNTS_SCHEMA)
        prev = previous(batch.sparkSession, table, batch_id, WORD_COUNTS_SCHEMA)
        upsert(prev, changed, WORD_KEY).write.mode("overwrite").parquet(
            version_path(table, batch_id)
        )

    q = _run(text.word_counts(text.tokens(lines)), checkpoint, merge, available_now)
    if not available_now:
        return q
    return read_latest(spark, table, WORD_COUNTS_SCHEMA)


def _day_spans(table: DataFrame) -> list[tuple]:
    """(day, first start, last end) of the sessions of each day: one row per calendar day."""
    spans = table.groupBy("day").agg(F.min("session_start").alias("first"), F.max("session_end").alias("last"))
    return [tuple(r) for r in spans.collect()]


def merge_sessions(arrived: DataFrame, table: str, batch_id: int) -> None:
    """Write version ``batch_id`` of a sessions table: the days that ``arrived`` pieces of sessions change.

    These are the days the pieces start on, and those with a session that a piece may
    extend or join to another. Each is written with a row without events, so that a day whose sessions have all
    been joined to earlier ones replaces its older version too.
    """
    spark = arrived.sparkSession
    pause = timedelta(minutes=sessions.PAUSE_MINUTES)
    dated = arrived.withColumn("day", F.to_date("session_start"))
    new = _day_spans(dated)
    stored = read_partitioned(spark, table, DATED_SESSIONS_SCHEMA, "day", before=batch_id).where("events > 0")
    days = {day for day, _, _ in new} | {
        day for day, first, last in _day_spans(stored) if any(first <= b + pause and last >= a - pause for _, a, b in new)
    }
    prev = read_partitioned(spark, table, DATED_SESSIONS_SCHEMA, "day", sorted(days), before=batch_id).where("events > 0")
    merged = sessions.join_pieces(prev.select(*SESSIONS_SCHEMA.names).unionByName(arrived.select(*SESSIONS_SCHEMA.names)))
    written = spark.createDataFrame([(None, None, None, 0, day) for day in sorted(days)], DATED_SESSIONS_SCHEMA)
    merged.withColumn("day", F.to_date("session_start")).unionByName(written).write.mode("overwrite").partitionBy(
        "day"
    ).parquet(version_path(table, batch_id))


def user_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep ``<out_dir>/sessions`` equal to the sessions of all events so far, however late they come.

    Events have no latest arrival, so there is no watermark: the state store remembers every
    different event to count copies once, and a late one still extends or joins sessions. A batch rewrites
    only the days it changes.
    """
    base, checkpoint = _paths(spark, out_dir, "user_sessions_stream")
    table = f"{base}/sessions"
    events = stream_table(spark, data_dir, "events", max_files_per_trigger=max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        arrived = _stage(sessions.session_pieces(batch), f"{base}/arrived", batch_id, SESSIONS_SCHEMA)
        merge_sessions(arrived, table, batch_id)

    q = _run(events.where("user_id is not null and ts is not null").dropDuplicates(), checkpoint, merge, available_now)
    if not available_now:
        return q
    found = read_partitioned(spark, table, DATED_SESSIONS_SCHEMA, "day")
    return found.where("events > 0").select(*SESSIONS_SCHEMA.names)
