"""Round trips through the file sources."""

from __future__ import annotations

import os

from quarry.sources.tables import read_typed
from quarry.sources.text_files import read_numbered_lines

from .conftest import rows_of


def test_numbered_lines_round_trip(spark, sf001, tmp_path):
    table = read_typed(spark, sf001, "toc_lines")
    root = str(tmp_path / "books")
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in table.select("file_name", "line_no", "value").collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.value))
    for name, rows in by_file.items():
        target = os.path.join(root, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(v + "\n" for _, v in sorted(rows)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small splits force files across several blocks, so block offsets are exercised.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_numbered_lines(spark, root, root=root)
        assert rows_of(got) == rows_of(table.select("file_name", "line_no", "value"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
