"""Streaming jobs: inputs arrive as files in order, with a restart in the middle."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from quarry.plans import league as league_plans
from quarry.plans import text as text_plans
from quarry.streaming import jobs

from .conftest import rows_of


def _chunks(src: str, n: int):
    table = pq.read_table(src)
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _drop(folder: str, name: str, chunks, start: int) -> None:
    """Add chunk files to ``folder/<name>.parquet/`` with increasing modification times."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for i, chunk in enumerate(chunks, start=start):
        path = os.path.join(target, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize(
    "job, table, batch",
    [
        (jobs.games_stream, "shots", league_plans.games),
        (jobs.regular_standings_stream, "shots", league_plans.regular_standings),
        (jobs.word_counts_stream, "article_lines", text_plans.word_counts),
    ],
)
def test_stream_with_restart_equals_batch(spark, sf001, tmp_path, job, table, batch):
    parts = _chunks(f"{sf001}/{table}.parquet", 4)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    _drop(source, table, parts[:2], 0)
    first = rows_of(job(spark, source, out_dir=out, max_files_per_trigger=1))
    assert first == rows_of(batch(spark, source))
    _drop(source, table, parts[2:], 2)
    final = rows_of(job(spark, source, out_dir=out, max_files_per_trigger=1))
    assert final == rows_of(batch(spark, sf001))
    # a third run with no new files changes nothing
    assert rows_of(job(spark, source, out_dir=out)) == final


def test_partitioned_versions_rewrite_only_touched_seasons(spark, tmp_path):
    from quarry.streaming.jobs import GAMES_SCHEMA, GAME_KEY
    from quarry.streaming.versions import read_partitioned, write_partitioned_version

    table = str(tmp_path / "games")
    g = lambda season, game, hg: (season, game, "AAA", "BBB", 0, hg, 0, 100)
    first = spark.createDataFrame([g(2020, 1, 1), g(2021, 2, 1), g(2021, 3, 2)], GAMES_SCHEMA)
    write_partitioned_version(first, table, 0, GAMES_SCHEMA, GAME_KEY, "season")
    change = spark.createDataFrame([g(2021, 3, 5), g(2021, 4, 0)], GAMES_SCHEMA)
    old = write_partitioned_version(change, table, 1, GAMES_SCHEMA, GAME_KEY, "season")
    assert [(r.game_id, r.homeTeamGoals) for r in old.collect()] == [(3, 2)]
    assert sorted(n for n in os.listdir(os.path.join(table, "v000000000001")) if n.startswith("season=")) == ["season=2021"]
    now = sorted((r.season, r.game_id, r.homeTeamGoals) for r in read_partitioned(spark, table, GAMES_SCHEMA, "season").collect())
    assert now == [(2020, 1, 1), (2021, 2, 1), (2021, 3, 5), (2021, 4, 0)]
    # a replay of batch 1 gives the same table
    write_partitioned_version(change, table, 1, GAMES_SCHEMA, GAME_KEY, "season")
    again = sorted((r.season, r.game_id, r.homeTeamGoals) for r in read_partitioned(spark, table, GAMES_SCHEMA, "season").collect())
    assert again == now
