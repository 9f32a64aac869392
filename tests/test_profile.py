"""Table profile against the stored Parquet metadata."""

from __future__ import annotations

import pyarrow.parquet as pq

from quarry.plans.profile import INPUT_TABLES, table_profile


def test_profile_matches_parquet_metadata(spark, sf001):
    got = {r.table_name: r for r in table_profile(spark, sf001).collect()}
    assert set(got) == set(INPUT_TABLES)
    for name in INPUT_TABLES:
        meta = pq.ParquetFile(f"{sf001}/{name}.parquet")
        names = meta.schema_arrow.names
        assert got[name].n_rows == meta.metadata.num_rows
        assert got[name].n_cols == len(names)
        assert list(got[name].column_names) == names
