"""User sessions, as a table and as a stream with late events and a restart, against a walk over each user's events."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from quarry.operators.sessions import user_sessions
from quarry.operators.sessions_sql import USER_SESSIONS_SQL
from quarry.sources.tables import EVENTS_SCHEMA, read_typed
from quarry.streaming import jobs

from .conftest import duck_rows, rows_of

START = datetime(2024, 2, 28, 20)


def _event(no, minutes, user, kind="view"):
    ts = None if minutes is None else START + timedelta(minutes=minutes)
    return no, ts, user, kind, 1.0, None


def _walk(rows):
    found, last = [], {}
    for _, ts, user, *_ in sorted({r for r in rows if r[1] and r[2] is not None}, key=lambda r: r[1]):
        session = last.get(user)
        if session and ts - session[2] <= timedelta(minutes=30):
            session[2], session[3] = ts, session[3] + 1
        else:
            last[user] = session = [user, ts, ts, 1]
            found.append(session)
    return sorted(map(tuple, found))


def _found(df):
    return sorted(map(tuple, df.collect()))


def _rows():
    rng = random.Random(7)
    rows = [_event(i, rng.randrange(0, 6000, 5), rng.choice([1, 1, 1, 2, 3, 4])) for i in range(500)]
    rows += [_event(900, 7000, 5), _event(901, 7030, 5), _event(902, 7061, 5), _event(901, 7030, 5, "click")]
    rows += [_event(910, None, 1), _event(911, 5, None), *rows[:20]]
    rng.shuffle(rows)
    return rows


def test_sessions_of_a_table(spark):
    rows = _rows()
    assert _found(user_sessions(spark.createDataFrame(rows, EVENTS_SCHEMA))) == _walk(rows)
    assert user_sessions(spark.createDataFrame([], EVENTS_SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sessions_match_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert rows_of(user_sessions(read_typed(spark, path, "events"))) == duck_rows(path, USER_SESSIONS_SQL)


def _stream(spark, folder, parts):
    """Run the stream after each part has arrived, each time as a new query."""
    for i, part in enumerate(parts):
        file = f"{folder}/new{i}"
        spark.createDataFrame(part, EVENTS_SCHEMA).coalesce(1).write.parquet(file)
        name = next(n for n in os.listdir(file) if n.endswith(".parquet"))
        os.makedirs(f"{folder}/in/events.parquet", exist_ok=True)
        os.rename(f"{file}/{name}", f"{folder}/in/events.parquet/{i}.parquet")
        yield _found(jobs.user_sessions_stream(spark, f"{folder}/in", out_dir=f"{folder}/out"))


def test_stream_in_any_order_with_restarts(spark, tmp_path):
    rows = _rows()
    parts = [rows[:200], rows[200:350], rows[300:]]
    seen = []
    for part, found in zip(parts, _stream(spark, str(tmp_path), parts)):
        seen += part
        assert found == _walk(seen)


def test_a_late_event_joins_sessions_across_midnight(spark, tmp_path):
    parts = [[_event(1, 225, 1), _event(2, 265, 1), _event(3, 9000, 1)], [_event(4, 239, 1)]]
    first, last = _stream(spark, str(tmp_path), parts)
    assert [r[3] for r in first] == [1, 1, 1]
    assert last == _walk(parts[0] + parts[1]) and [r[3] for r in last] == [3, 1]
