"""Results must not depend on how the data is partitioned."""

from __future__ import annotations

import pytest

from quarry.plans import hierarchy, league, sales, text

from .conftest import rows_of

QUERIES = [
    (league, "games"), (league, "regular_standings"), (league, "team_season_summary"),
    (sales, "sales_by_publisher"), (sales, "sales_top_publisher_yearly"),
    (text, "word_counts"), (text, "top_words"),
    (hierarchy, "tree_paths"), (hierarchy, "tree_contents"),
]


@pytest.mark.parametrize("module, name", QUERIES)
def test_same_result_for_other_partition_counts(spark, sf001, module, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(getattr(module, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of(getattr(module, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
