"""User sessions: events of one user that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The longest pause within a session.
PAUSE_MINUTES = 30


def session_pieces(events: DataFrame) -> DataFrame:
    """(user_id, session_start, session_end, events): one row per user and half hour with events.

    Events of the same half hour belong to one session in any case, so even a user with most of the
    events comes down to 48 rows a day before anything is sorted. Rows without a user or
    time don't count. Copies must have been removed before.
    """
    slot = F.window("ts", f"{PAUSE_MINUTES} minutes")
    return (
        events.where("user_id is not null and ts is not null")
        .groupBy("user_id", slot.alias("slot"))
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"))
        .drop("slot")
    )


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Join a user's pieces of sessions, in any order and overlapping or not, wherever no pause parts them.

    A pause of exactly ``PAUSE_MINUTES`` does not end a session.
    """
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    so_far = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.make_dt_interval(mins=F.lit(PAUSE_MINUTES))
    numbered = pieces.withColumn("fresh", (F.col("session_start") > so_far + pause).cast("int")).withColumn(
        "number", F.sum(F.coalesce("fresh", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("user_id", "number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("number")
    )


def user_sessions(events: DataFrame) -> DataFrame:
    """One row per session of a whole table of events. Rows equal in every column count once."""
    return join_pieces(session_pieces(events.distinct()))
